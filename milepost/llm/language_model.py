"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each
order. Mixture weights are bucketed by the length of the longest context seen in training and by that context's
log2 frequency. The weights are fitted by leave-one-out estimation: each training document is subtracted from
the counts and treated as held-out text, and expectation-maximisation (EM) maximises the held-out likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import lengths_to_offsets, reduce_each
from milepost.llm.frames import workspace
from milepost.llm.ngram_counts import TokenBlock, count_ngrams
from milepost.sources.scratch import materialize

MAX_ORDER = 3
FREQUENCY_LEVELS = 64
UNIGRAM_PSEUDO_COUNT = 0.1
TOLERANCE = 1e-7

# A held-out token affects the weights only through the ratios of its estimates. Ratios to its largest estimate are
# quantized in log2 steps of 0.5, with the last step meaning zero, so the histogram size is bounded for any corpus.
RATIO_STEPS = 32
STEPS_PER_OCTAVE = 2

SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


class CorpusTotals(NamedTuple):
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores with the fitted interpolation weights and training totals.

    `weights[n, f]` holds the weights of the uniform and per-order estimates for tokens whose longest seen
    context has n - 1 tokens and a frequency of bit length f. For n < 2, f is 0.
    """

    scores: DataFrame
    weights: np.ndarray
    totals: CorpusTotals


def score_corpus(
    documents: DataFrame, training: Column, *, order: int = MAX_ORDER
) -> ScoredCorpus:
    """Fit the model on documents where `training` is true, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. `scores` has one row
    per input row: `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in training), `score` (the log10
    probability of the text) and `unigram_score` (the same under an add-0.1 unigram baseline). All
    out-of-vocabulary tokens share a single vocabulary entry.

    Null text is treated as empty and so has one token; a null `training` is treated as false. IDs are only
    passed through, so duplicate rows are each counted and scored. Other columns are ignored. With no training
    documents every score is 0, and empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    with workspace(documents.sparkSession, "ngrams") as store:
        counts = count_ngrams(documents, training, order, store)
        totals = CorpusTotals(counts.documents, counts.tokens, counts.vocabulary)
        block_histograms = counts.map_blocks(
            partial(_count_held_out_tokens, totals=totals),
            "cell bigint, tokens bigint",
            leave_own_out=True,
        )
        histogram = (
            block_histograms.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
            .sort_by("cell")
        )
        weights = _fit_interpolation_weights(
            histogram["cell"].to_numpy(), histogram["tokens"].to_numpy(), order
        )
        scores = counts.map_blocks(
            partial(_score_block, totals=totals, weights=weights), SCORES_SCHEMA
        )
        return ScoredCorpus(materialize(scores, "scores"), weights, totals)


def _estimate_probabilities(
    block: TokenBlock, counts: list[np.ndarray], totals: CorpusTotals, deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and probability estimates, with one row per order and 0 for unseen contexts.

    A context's count is that of the (n - 1)-gram ending at the previous token. For the first token of a
    document, it is the number of training documents.
    """
    is_held_out = block.training & deleted
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    estimates = np.empty((len(counts) + 1, len(block.tokens)))
    estimates[0] = 1 / (totals.vocabulary + 1)
    buckets = np.zeros(len(block.tokens), np.int32)
    context_counts = np.repeat(
        totals.tokens - is_held_out * block.lengths, block.lengths
    )
    for width, ngram_counts in enumerate(counts, 1):
        estimates[width] = ngram_counts / np.maximum(context_counts, 1)
        frequency_level = np.frexp(context_counts)[1] if width > 1 else 0
        np.copyto(
            buckets,
            width * FREQUENCY_LEVELS + frequency_level,
            where=context_counts > 0,
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[doc_starts] = totals.documents - is_held_out
    return buckets, estimates


def _count_held_out_tokens(
    block: TokenBlock, counts: list[np.ndarray], totals: CorpusTotals
) -> pa.Table:
    """Count held-out tokens per histogram cell. A cell encodes a bucket and one quantized ratio per estimate."""
    buckets, estimates = _estimate_probabilities(block, counts, totals, deleted=True)
    cells = buckets.astype(np.int64)
    max_estimates = estimates.max(axis=0)
    min_ratio = 2 ** (-(RATIO_STEPS - 1) / STEPS_PER_OCTAVE)
    for estimate in estimates:
        neg_log_ratios = -np.log2(
            np.maximum(estimate / max_estimates, min_ratio), dtype=np.float32
        )
        cells = cells * RATIO_STEPS + np.rint(neg_log_ratios * STEPS_PER_OCTAVE).astype(
            np.int64
        )
    cells, token_counts = np.unique(
        cells[np.repeat(block.training, block.lengths)], return_counts=True
    )
    return pa.table({"cell": cells, "tokens": token_counts})


def _fit_interpolation_weights(
    cells: np.ndarray, token_counts: np.ndarray, order: int
) -> np.ndarray:
    """Run EM until the log-likelihood stops improving, which is guaranteed because it is bounded.

    Each bucket gets a pseudo-count of one, distributed like all tokens with the same context length, so that
    sparse buckets have sensible weights and no token has probability 0.
    """
    num_components = order + 1
    num_buckets = num_components * FREQUENCY_LEVELS
    buckets, *steps = np.unravel_index(
        cells, (num_buckets, *[RATIO_STEPS] * num_components)
    )
    estimates = np.where(
        np.less(steps, RATIO_STEPS - 1), 2 ** (-np.array(steps) / STEPS_PER_OCTAVE), 0
    )
    component_mask = np.tri(num_components)[:, None, :]

    expected_counts = np.zeros((num_components, FREQUENCY_LEVELS, num_components))
    prev_log_likelihood = -np.inf
    while True:
        weights = _normalize(
            expected_counts
            + _normalize(expected_counts.sum(axis=1, keepdims=True) + component_mask)
        )
        joint = weights.reshape(num_buckets, num_components).T[:, buckets] * estimates
        likelihoods = joint.sum(axis=0)
        log_likelihood = token_counts @ np.log(likelihoods) / max(token_counts.sum(), 1)
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            return weights
        responsibilities = joint * (token_counts / likelihoods)
        expected_counts = np.stack(
            [np.bincount(buckets, row, num_buckets) for row in responsibilities], axis=1
        ).reshape(weights.shape)
        prev_log_likelihood = log_likelihood


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _score_block(
    block: TokenBlock,
    counts: list[np.ndarray],
    totals: CorpusTotals,
    weights: np.ndarray,
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(block, counts, totals, deleted=False)
    interpolated_probs = sum(
        weights[..., component].ravel()[buckets] * estimate
        for component, estimate in enumerate(estimates)
    )
    unigram_probs = (counts[0] + UNIGRAM_PSEUDO_COUNT) / (
        totals.tokens + UNIGRAM_PSEUDO_COUNT * (totals.vocabulary + 1)
    )
    sum_per_document = partial(
        reduce_each, np.add, offsets=lengths_to_offsets(block.lengths)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": block.lengths,
            "n_known": sum_per_document(np.sign(counts[0])),
            "unigram_score": sum_per_document(np.log10(unigram_probs)),
            "score": sum_per_document(np.log10(interpolated_probs)),
        }
    )
