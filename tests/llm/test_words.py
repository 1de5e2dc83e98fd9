"""Tests that vectorized word tokenization matches processing each text individually."""

from collections import Counter

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm.arrays import argsort_hashes
from milepost.llm.frames import blocks, with_text_columns
from milepost.llm.words import (
    MAX_BLOCK_TEXTS,
    build_bags,
    tokenize_alphanumeric,
    tokenize_whitespace,
)
from tests.llm.corpora import split_on_whitespace

TEXTS = st.lists(st.text("abAB19 \t\n\x0b\x00.,éÉ— 漢😀", max_size=40), max_size=6)


def assert_hashes_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(TEXTS)
@settings(deadline=None)
def test_tokenize_whitespace_returns_words_and_spans(texts):
    words = tokenize_whitespace(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    word_indices = np.arange(len(words.starts))
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert [
        texts[i][start:end]
        for i, start, end in zip(words.owners, *words.spans(word_indices, word_indices))
    ] == expected
    assert_hashes_one_to_one(words.hashes.tolist(), expected)


@given(TEXTS)
@settings(deadline=None)
def test_tokenize_alphanumeric_ignores_unicode_case_and_punctuation(texts):
    expected = [
        word
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    ]
    assert_hashes_one_to_one(
        tokenize_alphanumeric(pa.array(texts, pa.string())).hashes.tolist(), expected
    )


@given(st.lists(st.text("ab ", max_size=30), max_size=5), st.integers(1, 4))
@settings(deadline=None)
def test_ngrams_respect_text_boundaries_and_are_counted_per_text(texts, n):
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    tokenized = [text.split() for text in texts]
    expected = [
        [
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    hashes, last_word_indices = words.ngrams(n, keep_short=True)
    assert_hashes_one_to_one(
        hashes.tolist(), [ngram for ngrams in expected for ngram in ngrams]
    )
    bags = build_bags(hashes, words.owners[last_word_indices], len(texts))
    weights = [
        sorted(bags.weights[start:end])
        for start, end in zip(bags.offsets, bags.offsets[1:])
    ]
    assert weights == [sorted(Counter(ngrams).values()) for ngrams in expected]


@given(st.lists(st.integers(0, 7) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_matches_stable_argsort(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_blocks_cover_all_texts_and_respect_size_limits():
    assert list(blocks(pa.array(["aaa", "bb", "c" * 20, "", "d"]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert [
        block.stop - block.start
        for block in blocks(pa.array([""] * (MAX_BLOCK_TEXTS + 1)))
    ] == [MAX_BLOCK_TEXTS, 1]


def test_handles_invalid_utf8(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    corrupt_df = spark.range(1).select(
        F.unhex(F.lit("6120FFC3206220C3")).cast("string").alias("text")
    )
    counts_df = with_text_columns(
        corrupt_df,
        lambda texts: {"words": tokenize_alphanumeric(texts).counts},
        "words bigint",
    )
    assert counts_df.select("words").collect()[0][0] == 2
