"""Built-in corpus reports. Each takes a Spark session and a data directory, and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    toxicity,
)
from milepost.llm.tables import LABEL_FOLDS, CorpusTables, held_out

LANGUAGE_MODEL_FOLDS = 10
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, and report the highest-coverage item and its matching tiles."""
    tables = CorpusTables(spark, data_dir)
    flagged = decontamination.flag_contamination(tables.documents(), tables.benchmark())
    return flagged.select(
        "doc_id", "contaminated", "n_items", "coverage", "item_id", "tiles"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's log10 probability under a trigram model fit on 90% of the corpus, with a unigram baseline."""
    documents = CorpusTables(spark, data_dir).documents()
    scored = language_model.score_corpus(
        documents, training=~held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scored.scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(scored.totals.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.expr("power(10, -score / n_tokens) AS perplexity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a word budget of 150% of the corpus across documents, cycling through source weights 5, 2 and 1."""
    documents = CorpusTables(spark, data_dir).documents()
    allocated = mixing.allocate_word_budget(
        documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates, identified by the member deduplication keeps."""
    return near_duplicates.find_duplicate_clusters(
        CorpusTables(spark, data_dir).documents()
    ).drop("key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and contributing passages. Use held-out rows for evaluation."""
    tables = CorpusTables(spark, data_dir)
    documents = tables.documents()
    scored = toxicity.fit_toxicity(documents, tables.training_labels()).score(documents)
    return scored.select(*_prediction_columns(toxicity.REJECT_THRESHOLD), "passages")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of good quality and the 1-based index of its highest-attention passage."""
    tables = CorpusTables(spark, data_dir)
    documents = tables.documents()
    scored = quality.fit_quality(documents, tables.training_labels()).score(documents)
    return scored.select(
        *_prediction_columns(QUALITY_THRESHOLD),
        F.size("attention").alias("n_passages"),
        F.expr("array_position(attention, array_max(attention)) AS deciding_passage"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data (PII) per document: counts and a digest for the four base kinds, and spans for all kinds."""
    annotated = personal_data.find_personal_data(
        CorpusTables(spark, data_dir).documents()
    )
    base_kinds = [
        recognizer.kind
        for recognizer in personal_data.RECOGNIZERS
        if recognizer.always_reported
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return annotated.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("highest_score"),
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        held_out(LABEL_FOLDS).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
