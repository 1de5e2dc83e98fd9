"""Toxic passage detection using maximum-scoring segments of word log-odds.

A word's score is the log-odds of it occurring in a toxic versus a clean document, or the log-odds of one of its stems
if that is higher, which covers inflections missing from the labelled data. Dirichlet priors shrink the log-odds
towards zero, more strongly when a word's counts look like chance. Uninformative words share one slightly negative score.

A single scan finds all maximal segments of a text. A Gumbel distribution fitted to clean documents gives each
segment's surprisal for a text of that length, and the joint surprisal is calibrated to the probability that the
document is toxic. Both calibrations use cross-fitting, so no document is scored with word odds trained on it.

Words are lowercased runs of letters and digits. Scores depend only on the text, so ids may be null or duplicated.
A null text is treated as empty and has no passages. With no labels, or only one class, all texts get the same score,
which is below 0.5 unless all labels are toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    logistic,
    lengths_to_offsets,
    run_offsets,
    argsort_hashes,
)
from milepost.llm.examples import SampleLimits, sample_labelled_examples
from milepost.llm.frames import blocks, with_text_columns, workspace
from milepost.llm.segments import GumbelDistribution, Segment, find_maximal_segments
from milepost.llm.words import Words, tokenize_alphanumeric
from milepost.operators.layout import broadcast_if_small
from milepost.sources.scratch import Store

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=40_000, text_bytes=160 << 20)
NUM_FOLDS = 5
# Stems are fixed-length byte prefixes of a word. Maps each prefix length to the bitmask that extracts it.
STEM_MASKS = {size: (1 << 8 * size) - 1 for size in range(4, 8)}
# Each word's Dirichlet prior is this pseudo-count plus its own count times the odds that its class association is due
# to chance, split in proportion to the class word totals. Words at or above MAX_CHANCE_ODDS are uninformative.
PRIOR_PSEUDO_COUNT = 1.0
MAX_CHANCE_ODDS = 4.0
# The alternative hypothesis is that a word is this many times more likely in toxic text. Weaker associations, such as
# those of a topic or language, therefore never count as informative, regardless of sample size.
TOXIC_WORD_RATIO = 100
MAX_P_VALUE = 0.01
REJECT_THRESHOLD = 0.5
RIDGE_PENALTY = 0.01
# Scores are natural logs in fixed point with this unit, so sums do not depend on summation order.
SCORE_UNIT = 1e-4

PASSAGE_TYPE = "struct<start:int,end:int,log_odds:double,p_value:double>"
WORD_COUNTS_SCHEMA = (
    "whole bigint, head bigint, label int, fold int, documents float, uses float"
)
COUNT_COLUMNS = ("clean_documents", "toxic_documents", "clean_uses", "toxic_uses")


@dataclass(frozen=True)
class WordOdds:
    """Informative `words` and stems in ascending order, with their `scores` and a trailing default for other words."""

    words: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_counts(cls, word_counts: pa.Table, totals: np.ndarray) -> WordOdds:
        """Build from each `word`'s occurrence counts and `chance_odds`, and the clean and toxic word `totals`."""
        if not len(word_counts):
            return cls(np.empty(0, np.int64), np.array([-1]))
        word_counts = word_counts.sort_by("word")
        counts = np.stack(
            [
                word_counts["clean_uses"].to_numpy(),
                word_counts["toxic_uses"].to_numpy(),
            ],
            axis=1,
        )
        chance_odds = word_counts["chance_odds"].to_numpy()[:, None]
        forms = word_counts["form"].to_numpy()
        occurrences = counts.sum(axis=1, keepdims=True)
        prior = PRIOR_PSEUDO_COUNT + chance_odds * occurrences
        smoothed = (
            (counts + prior * totals / totals.sum())
            * occurrences
            / (occurrences + prior)
        )
        residual = np.maximum(
            totals
            - np.max(
                [smoothed[forms == form].sum(axis=0) for form in set(forms)], axis=0
            ),
            1,
        )
        clean, toxic = (np.vstack([smoothed, residual]) / totals).T
        scores = np.rint(np.log(toxic / clean) / SCORE_UNIT).astype(np.int64)
        scores[-1] = min(scores[-1], -1)
        return cls(word_counts["word"].to_numpy(), scores)

    def segments(self, words: Words) -> list[list[Segment]]:
        """Return the maximal segments of each text in a block."""
        stems = (words.heads & mask for mask in STEM_MASKS.values())
        scores = reduce(
            np.maximum, map(self._look_up, stems), self._look_up(words.hashes)
        )
        prefix_sums = lengths_to_offsets(scores)
        positive = np.flatnonzero(scores > 0)
        positive_steps = np.stack(
            [positive, prefix_sums[positive], prefix_sums[positive + 1]], axis=1
        )
        segments_by_text: list[list[Segment]] = [[] for _ in words.counts]
        runs = run_offsets(words.owners[positive])
        for start, stop in zip(runs, runs[1:]):
            segments_by_text[words.owners[positive[start]]] = find_maximal_segments(
                positive_steps[start:stop].tolist()
            )
        return segments_by_text

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.words, hashes.view(np.int64))
        return self.scores[
            np.where(
                np.append(self.words, 0)[indices] == hashes.view(np.int64), indices, -1
            )
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Word odds, the null distribution of segment scores, and a logistic calibration from surprisal to text score."""

    odds: WordOdds
    chance: GumbelDistribution
    intercept: float
    slope: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` between 0 and 1 and the significant `passages`, replacing any columns with those names.

        Each passage has a `start` and exclusive `end` in code points, its `log_odds` and its `p_value`.
        """
        return with_text_columns(
            documents, self._judge, f"score double, passages array<{PASSAGE_TYPE}>"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below `threshold`, with their columns unchanged."""
        scored = self.score(documents.select("text", F.struct("*").alias("row")))
        return scored.filter(F.col("score") < threshold).select("row.*")

    def _judge(self, texts: pa.Array) -> dict:
        words = tokenize_alphanumeric(texts)
        surprisals, significant = np.zeros(len(texts)), []
        for row, (segments, length) in enumerate(
            zip(self.odds.segments(words), words.counts)
        ):
            log_odds = _log_odds(segments)
            surprisals[row] = self.chance.joint_surprise(log_odds, length)
            p_values = (
                math.exp(-self.chance.surprise(score, length)) for score in log_odds
            )
            significant += [
                (row, *result)
                for result in zip(segments, log_odds, p_values)
                if result[2] <= MAX_P_VALUE
            ]

        passages = [[] for _ in range(len(texts))]
        first_words, last_words = (
            np.array([segment[:2] for _, segment, _, _ in significant], np.int64)
            .reshape(-1, 2)
            .T
        )
        for (row, _, score, p_value), start, end in zip(
            significant, *words.spans(first_words, last_words)
        ):
            passages[row].append((start, end, score, p_value))
        return {
            "score": logistic(self.intercept + self.slope * np.log1p(surprisals)),
            "passages": passages,
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> ToxicityModel:
    """Fit a model on a `sample` of the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`."""
    with workspace(documents.sparkSession, "toxicity") as store:
        examples = sample_labelled_examples(documents, labels, "toxic", sample, store)
        examples = examples.withColumn("fold", F.pmod(F.hash("doc_id"), NUM_FOLDS))
        *out_of_fold_odds, odds = _fit_word_odds(examples, store)

        def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> list[tuple]:
            results = [None] * len(texts)
            for fold, fold_odds in enumerate(out_of_fold_odds):
                rows = np.flatnonzero(folds.to_numpy() == fold)
                words = tokenize_alphanumeric(texts.take(rows))
                for row, segments, length in zip(
                    rows, fold_odds.segments(words), words.counts
                ):
                    results[row] = (_log_odds(segments), length)
            return results

        scored = with_text_columns(
            examples,
            score_out_of_fold,
            "scores array<double>, length bigint",
            F.col("fold"),
        )
        scored = scored.drop("text").toArrow().sort_by("doc_id")

    scores = scored["scores"].to_pylist()
    toxic, lengths, weights = (
        scored[name].to_numpy() for name in ("label", "length", "weight")
    )
    gumbel = GumbelDistribution.fit(
        np.array([max(values, default=0) for values in scores]),
        lengths,
        weights * (1 - toxic),
    )
    surprisals = np.array(
        [
            gumbel.joint_surprise(values, length)
            for values, length in zip(scores, lengths)
        ]
    )
    return ToxicityModel(
        odds, gumbel, *_fit_logistic(np.log1p(surprisals), toxic, weights)
    )


def _log_odds(segments: list[Segment]) -> list[float]:
    return [(segment.high - segment.low) * SCORE_UNIT for segment in segments]


def _fit_word_odds(examples: DataFrame, store: Store) -> list[WordOdds]:
    """Fit word odds with each fold held out in turn, then on all examples."""
    word_counts = store(
        examples.mapInArrow(_count_word_occurrences, WORD_COUNTS_SCHEMA)
    )
    stem_exprs = (
        f"if(shiftright(head, {8 * size - 8}) = 0, NULL, head & {mask}), {size}"
        for size, mask in STEM_MASKS.items()
    )
    forms_expr = f"stack({len(STEM_MASKS) + 1}, whole, 0, {', '.join(stem_exprs)}) AS (word, form)"
    occurrences = word_counts.selectExpr("*", forms_expr).filter("word IS NOT NULL")
    sums = [
        F.sum(F.when(F.col("label") == label, F.col(measure)).otherwise(0)).alias(
            f"{class_name}_{measure}"
        )
        for measure in ("documents", "uses")
        for label, class_name in enumerate(["clean", "toxic"])
    ]

    def sum_out_of_fold(*keys: str, df: DataFrame) -> DataFrame:
        per_fold = df.groupBy(*keys, "fold").agg(*sums)
        replicated = per_fold.select(
            "*", F.explode(F.lit(list(range(NUM_FOLDS + 1)))).alias("left_out")
        )
        grouped = replicated.filter("fold != left_out").groupBy(*keys, "left_out")
        return grouped.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))

    totals = np.zeros((NUM_FOLDS + 1, len(COUNT_COLUMNS)))
    for held_out, *counts in sum_out_of_fold(df=word_counts).collect():
        totals[held_out] = counts
    in_multiple_folds = F.expr("min(fold) != max(fold) AS recurs")
    toxic_words = store(
        occurrences.filter("label = 1").groupBy("word", "form").agg(in_multiple_folds)
    )
    vocab_sizes = np.zeros(max(STEM_MASKS) + 1)
    for form, size in toxic_words.groupBy("form").count().collect():
        vocab_sizes[form] = size
    candidates = occurrences.join(
        broadcast_if_small(toxic_words.filter("recurs").select("word")), "word"
    )

    toxic_rate = F.lit(
        (totals[:, 1] / np.maximum(totals[:, :2].sum(axis=1), 1e-9)).tolist()
    )[F.col("left_out")]
    chance_odds = _chance_odds(toxic_rate, F.lit(vocab_sizes.tolist())[F.col("form")])
    scored = sum_out_of_fold("word", "form", df=candidates).withColumn(
        "chance_odds", chance_odds
    )
    selected = scored.filter(
        (F.col("chance_odds") < MAX_CHANCE_ODDS) & (toxic_rate > 0) & (toxic_rate < 1)
    ).toArrow()
    held_out = selected["left_out"].to_numpy()
    return [
        WordOdds.from_counts(selected.filter(held_out == fold), totals[fold, 2:])
        for fold in range(NUM_FOLDS + 1)
    ]


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per example and distinct word, with its weighted document count and occurrence count."""
    for examples in (
        batch[block] for batch in batches for block in blocks(batch["text"])
    ):
        words = tokenize_alphanumeric(examples["text"])
        order = argsort_hashes(words.hashes)
        runs = run_offsets(words.hashes[order], words.owners[order])
        indices = order[runs[:-1]]
        label, fold, weight = (
            examples[name].to_numpy()[words.owners[indices]]
            for name in ("label", "fold", "weight")
        )
        yield pa.record_batch(
            {
                "whole": words.hashes[indices].view(np.int64),
                "head": words.heads[indices].view(np.int64),
                "label": label,
                "fold": fold,
                "documents": weight.astype(np.float32),
                "uses": (weight * np.diff(runs)).astype(np.float32),
            }
        )


def _chance_odds(toxic_rate: Column, vocab_size: Column) -> Column:
    """Return the posterior odds that a word's toxic and clean document counts are due to chance rather than toxicity.

    The prior expects one toxic word among all words that are at least as frequent. By Zipf's law, about one word
    in n occurs in n or more documents.
    """
    document_count = F.col("clean_documents") + F.col("toxic_documents")
    toxic_evidence = F.col("toxic_documents") * math.log(TOXIC_WORD_RATIO)
    log_normalizer = document_count * F.log1p((TOXIC_WORD_RATIO - 1) * toxic_rate)
    return (1 + vocab_size / document_count) * F.exp(log_normalizer - toxic_evidence)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by damped Newton steps, adding one clean pseudo-document with zero evidence.

    Platt's smoothed targets and a small ridge penalty keep the coefficients finite when the classes are separable.
    """
    labels, weights = np.append(labels, 0), np.append(weights, 1)
    inputs = np.stack([np.ones(len(labels)), np.append(evidence, 0)], axis=1)
    targets = np.where(
        labels, 1 - 1 / (weights @ labels + 2), 1 / (weights @ (1 - labels) + 2)
    )

    def loss(coefficients: np.ndarray) -> float:
        margins = inputs @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + RIDGE_PENALTY / 2 * coefficients @ coefficients
        )

    best, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        predicted = logistic(inputs @ best)
        gradient = inputs.T @ (weights * (predicted - targets)) + RIDGE_PENALTY * best
        hessian = (
            inputs.T * (weights * predicted * (1 - predicted))
        ) @ inputs + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        candidate = min((best - step / 2**halvings for halvings in range(8)), key=loss)
        best, improvement = candidate, loss(best) - loss(candidate)
    return float(best[0]), max(float(best[1]), 0.0)
