"""Document quality classifier using attention-based multiple instance learning over passages.

Each passage is featurized by character classes, word lengths, hashed words and repetition. A gated attention
network encodes the passages, pools them by attention weight and scores the result, so one low-quality passage
can determine the score of a long document even though labels exist only at the document level.

Scores depend only on the text, so ids may be null or duplicated. Null text is treated as empty, and a text with
no words counts as one blank passage. A model fitted without labels scores every text 0.5.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm import attention
from milepost.llm.arrays import (
    ragged_indices,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    mix64,
    argsort_hashes,
    to_list_array,
)
from milepost.llm.examples import SampleLimits, sample_labelled_examples
from milepost.llm.frames import with_text_columns, workspace
from milepost.llm.words import Words, tokenize_whitespace

DEFAULT_SAMPLE_LIMITS = SampleLimits(documents=5_000, text_bytes=16 << 20)
PASSAGE_WORDS = 64
MAX_WORD_LENGTH = 16
WORD_HASH_BUCKETS = 128
PHRASE_WORDS = 3
# Added to each feature's standard deviation so that standardisation does not amplify near-constant features.
MIN_FEATURE_SCALE = 0.05

# Classes for the byte histogram. All other bytes, mostly from non-ASCII letters, share one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\r\n",
    "\t",
    *string.punctuation,
)
BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
NUM_FEATURES = len(BYTE_CLASSES) + 1 + MAX_WORD_LENGTH + WORD_HASH_BUCKETS + 3 * 2 + 1


@dataclass(frozen=True)
class QualityModel:
    network: attention.Network
    centre: np.ndarray
    spread: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability of good quality, and `attention`, the weight of each passage.

        Each text is split evenly into passages of at most `PASSAGE_WORDS` words. Existing columns with these
        names are replaced.
        """
        return with_text_columns(
            documents, self._judge, "score double, attention array<float>"
        )

    def _judge(self, texts: pa.Array) -> dict:
        features, passage_counts = extract_passage_features(texts)
        output = attention.forward(
            self.network, (features - self.centre) / self.spread, passage_counts
        )
        attention_weights = to_list_array(
            output.shares[:, 0].astype(np.float32), lengths_to_offsets(passage_counts)
        )
        # Round so identical texts get the same score: floating-point error in a matrix product varies with the batch.
        return {"score": output.probabilities.round(10), "attention": attention_weights}


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> QualityModel:
    """Fit the model on a `sample` of the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Passage features are extracted on the executors and held in driver memory while the network is trained.
    """

    def featurize(texts: pa.Array) -> dict:
        features, counts = extract_passage_features(texts)
        return {
            "features": to_list_array(
                features.ravel(), lengths_to_offsets(counts) * NUM_FEATURES
            ),
            "passages": counts,
        }

    with workspace(documents.sparkSession, "quality") as materialize:
        examples = sample_labelled_examples(
            documents, labels, "quality", sample, materialize
        )
        featurized = with_text_columns(
            examples, featurize, "features array<float>, passages bigint"
        )
        bags = featurized.drop("text").toArrow().sort_by("doc_id")

    features = (
        bags["features"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    )
    stats_input = features if len(features) else np.zeros((1, NUM_FEATURES), np.float32)
    mean = stats_input.mean(axis=0)
    scale = stats_input.std(axis=0) + MIN_FEATURE_SCALE
    columns = (bags[name].to_numpy() for name in ("passages", "label", "weight"))
    return QualityModel(
        attention.train((features - mean) / scale, *columns), mean, scale
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage in the batch, and the passage count of each text."""
    words = tokenize_whitespace(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx, passage_idx = ragged_indices(passage_counts)
    first_words = (
        words.offsets[text_idx]
        + words.counts[text_idx] * passage_idx // passage_counts[text_idx]
    )
    first_bytes = np.where(
        passage_idx == 0,
        words.text_offsets[text_idx],
        np.append(words.starts, 0)[first_words],
    )
    word_counts = np.diff(first_words, append=len(words.starts))
    word_to_passage = parent_indices(word_counts)

    is_repeated_ngram = np.zeros(len(words.starts), bool)
    ngram_hashes, last_words = words.ngrams(PHRASE_WORDS)
    is_repeated_ngram[last_words] = _is_repeat_in_group(
        ngram_hashes, words.owners[last_words]
    )
    word_features = (
        (np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH),
        (words.hashes.view(np.int64) % WORD_HASH_BUCKETS, WORD_HASH_BUCKETS),
        (_is_consecutive_repeat(words), 2),
        (_is_repeat_in_group(words.hashes, word_to_passage), 2),
        (is_repeated_ngram, 2),
    )
    word_hists = [
        _sqrt_histogram(bin_ids, num_bins, word_counts)
        for bin_ids, num_bins in word_features
    ]
    byte_hist = _sqrt_histogram(
        BYTE_TO_CLASS[words.data],
        len(BYTE_CLASSES) + 1,
        np.diff(first_bytes, append=len(words.data)),
    )
    return (
        np.column_stack([byte_hist, *word_hists, word_counts / PASSAGE_WORDS]).astype(
            np.float32
        ),
        passage_counts,
    )


def _sqrt_histogram(
    bin_ids: np.ndarray, num_bins: int, lengths: np.ndarray
) -> np.ndarray:
    """Return the square root of each passage's normalised histogram. The square root stabilises the variance."""
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths) + bin_ids
    counts = np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None], dtype=np.float32)


def _is_consecutive_repeat(words: Words) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    is_repeat = np.ones(len(words.starts), bool)
    is_repeat[run_offsets(words.hashes, words.owners)[:-1]] = False
    return is_repeat


def _is_repeat_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same group."""
    salted_hashes = mix64(hashes + group_ids.view(np.uint64))
    order = argsort_hashes(salted_hashes)
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[order[run_offsets(salted_hashes[order])[:-1]]] = False
    return is_repeat
