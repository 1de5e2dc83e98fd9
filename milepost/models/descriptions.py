"""Milestone type classification from task descriptions, trained on labels from the title rules."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.classify import OTHER
from milepost.models.training import TRAINING_CUTOFF, new_model_folder, split_by_cutoff
from milepost.operators.joins import lookup_join
from milepost.plans.milestones import load_typed_tasks
from milepost.sources.folders import escape_glob
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

log = logging.getLogger(__name__)

# This token is prepended to every description, so its row in the model can hold the class priors.
START_MARKER = "^"


def explode_distinct_words(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` with one row per distinct `word` in the full lowercased description.

    Words are deduplicated per description so that a long pasted log does not outweigh many short texts.
    """
    words = F.regexp_extract_all(
        F.lower("task_description"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return tasks.select(
        *columns,
        F.explode(F.array_prepend(F.array_distinct(words), START_MARKER)).alias("word"),
    )


def fit_naive_bayes(typed_tasks: DataFrame) -> DataFrame:
    """Fit naive Bayes as a table with one row per `word` and one log-probability column per milestone type."""
    counts = materialize(
        explode_distinct_words(typed_tasks, "milestone_type")
        .groupBy("word", "milestone_type")
        .count(),
        "words",
    )
    totals = dict(counts.groupBy("milestone_type").sum("count").collect())
    counts_by_word = (
        counts.groupBy("word")
        .pivot("milestone_type", sorted(totals))
        .sum("count")
        .fillna(0)
    )
    vocab_size = counts_by_word.count()

    def log_probability(milestone: str) -> Column:
        prior = F.when(F.col("word") == START_MARKER, F.log1p(milestone)).otherwise(0)
        return (
            F.log1p(milestone) - math.log(totals[milestone] + vocab_size) + prior
        ).alias(milestone)

    return counts_by_word.select("word", *map(log_probability, sorted(totals)))


def score(model: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add `predicted_type`. Out-of-vocabulary words are ignored."""
    class_scores = [
        F.struct(F.sum(name).alias("score"), F.lit(name).alias("type"))
        for name in model.columns[1:]
    ]
    prediction = F.array_max(F.array(*class_scores))["type"].alias("predicted_type")
    return tasks.join(
        lookup_join(explode_distinct_words(tasks, "task_id"), model, "word")
        .groupBy("task_id")
        .agg(prediction),
        "task_id",
    )


def classify_descriptions(
    typed_tasks: DataFrame, cutoff: datetime, model_dir: str | None = None
) -> DataFrame:
    """For tasks with a description, train on those created before `cutoff` and predict the type of later ones."""
    train_df, test_df = split_by_cutoff(
        typed_tasks.filter("task_description != ''"), "created_at", cutoff
    )
    if train_df.isEmpty():
        return test_df.withColumn("predicted_type", F.lit(OTHER))
    model_path = new_model_folder(typed_tasks.sparkSession, "milestone-type", model_dir)
    fit_naive_bayes(train_df).write.parquet(model_path)
    return score(
        typed_tasks.sparkSession.read.parquet(escape_glob(model_path)), test_df
    )


def predict_milestone_from_description(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict recent tasks' milestone types from their descriptions to find those the title rules miss."""
    tasks = load_typed_tasks(
        InputTables(spark, data_dir), "task_id", "created_at", "task_description"
    )
    classified = classify_descriptions(tasks.drop("task_title"), cutoff, model_dir)
    predictions = classified.selectExpr(
        "task_id", "milestone_type AS rule_type", "predicted_type"
    )
    agreement = predictions.selectExpr(
        "count(*) AS tasks", "avg(int(rule_type = predicted_type)) AS share"
    )
    log.info(
        "agreement of descriptions with the title rules: %s", agreement.first().asDict()
    )
    return predictions
