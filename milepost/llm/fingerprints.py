"""Document fingerprints based on consistent weighted sampling (Ioffe, 2010).

A text is a weighted set of its lowercased, whitespace-delimited words, weighted by term frequency. A sample
is a word paired with its randomly quantised log weight, drawn using gamma variates that depend only on the
word. Two texts produce the same sample with probability equal to their generalised Jaccard similarity: the sum
of the minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    SPLITMIX_INCREMENT,
    parent_indices,
    run_offsets,
    mix64,
    argsort_hashes,
    seed_increments,
)
from milepost.llm.frames import ARROW_BATCH_BYTES, with_text_columns
from milepost.llm.words import Bags, build_bags, tokenize_whitespace

NUM_SAMPLES = 64
HEX_DIGITS_PER_SAMPLE = 4
# Sized so that the random variates for one batch of terms fit in the CPU cache.
TERMS_PER_BATCH = 1 << 13


def with_fingerprints(documents: DataFrame, *, samples: int = NUM_SAMPLES) -> DataFrame:
    """Add or replace the `fingerprint` column, which has four hexadecimal digits per sample.

    The fingerprint depends only on the text, so ids may be null or duplicated. Null text is treated as empty,
    and text without words gets an all-zero fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        words = tokenize_whitespace(pc.utf8_lower(texts))
        signatures = compute_weighted_minhashes(
            build_bags(words.hashes, words.owners, len(texts)), samples
        )
        return {
            "fingerprint": [row.tobytes().hex() for row in signatures.astype(">u2")]
        }

    return with_text_columns(
        documents,
        compute_fingerprints,
        "fingerprint string",
        block_bytes=ARROW_BATCH_BYTES,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(HEX_DIGITS_PER_SAMPLE))
    width = F.lit(HEX_DIGITS_PER_SAMPLE)
    return F.size(
        F.filter(
            starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
        )
    ) / F.size(starts)


def compute_weighted_minhashes(bags: Bags, samples: int) -> np.ndarray:
    """Return one row of hashed samples per bag, or zeros for an empty bag. Weights may be any positive numbers.

    Variates are drawn once per distinct (element, weight) pair and shared across bags.
    """
    signatures = np.zeros((len(bags), samples), np.uint64)
    non_empty = np.flatnonzero(np.diff(bags.offsets))
    log_weights = np.log(bags.weights).astype(np.float32)
    pair_hashes = mix64(
        bags.elements + log_weights.view(np.uint32) * SPLITMIX_INCREMENT
    )
    order = argsort_hashes(pair_hashes)
    runs = run_offsets(pair_hashes[order])
    term_indices = np.empty(len(pair_hashes), np.int64)
    term_indices[order] = parent_indices(np.diff(runs))
    terms = bags.elements[order[runs[:-1]]]
    log_weights = log_weights[order[runs[:-1]]]

    # Viewed as an int64, each record sorts by rank and holds the term index in its low 32 bits.
    ranked = np.empty(len(terms), [("term", "<i4"), ("rank", "<f4")])
    ranked["term"], levels = np.arange(len(terms)), np.empty(len(terms), np.float32)
    for sample_index, seeds in enumerate(
        seed_increments(0, 2 * samples).reshape(-1, 2)
    ):
        for start in range(0, len(terms), TERMS_PER_BATCH):
            batch = slice(start, start + TERMS_PER_BATCH)
            ranked["rank"][batch], levels[batch] = _draw_weighted_sample(
                terms[batch], log_weights[batch], seeds
            )
        min_indices = (
            np.minimum.reduceat(
                ranked.view("<i8").take(term_indices), bags.offsets[non_empty]
            )
            & 0xFFFFFFFF
        )
        signatures[non_empty, sample_index] = mix64(
            terms[min_indices]
            + levels[min_indices].astype(np.int64).view(np.uint64) * SPLITMIX_INCREMENT
        )
    return signatures


def _draw_weighted_sample(
    terms: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's rank and quantised log weight for one sample. The term with the minimum rank is selected."""
    spacing_bits = mix64(terms + seeds[0])
    rank_bits = mix64(terms + seeds[1])
    spacing = _sample_gamma(spacing_bits)
    shift = (spacing_bits ^ rank_bits).astype(np.uint16) * np.float32(2**-16)
    levels = np.floor(log_weights / spacing + shift)
    return _sample_gamma(rank_bits) * np.exp(spacing * (shift - levels - 1)), levels


def _sample_gamma(bits: np.ndarray) -> np.ndarray:
    """Sample Gamma(2, 1) variates as the negative log of the product of two uniforms, scaled to stay below 1."""
    uniforms = bits.view(np.uint32).astype(np.float32) + 0.5
    return -np.log(uniforms[0::2] * uniforms[1::2] * np.float32(2**-64 * (1 - 1e-6)))
