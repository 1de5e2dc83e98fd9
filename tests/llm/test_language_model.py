"""Test scores and mixture weights against a dictionary-based n-gram reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.llm import jobs, ngram_counts
from milepost.llm.language_model import score_corpus
from tests.helpers import assert_same_rows, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def tokenize(text):
    return [word.encode().lower() for word in split_on_whitespace(text)] + ["end"]


def ngrams_per_token(text, order):
    """Return the n-grams ending at each token, shortest first."""
    padded = ["start"] * order + tokenize(text)
    return [
        [tuple(padded[i - width : i + 1]) for width in range(order)]
        for i in range(order, len(padded))
    ]


def count(texts, order):
    ngrams = Counter(
        ngram
        for text in texts
        for token_ngrams in ngrams_per_token(text, order)
        for ngram in token_ngrams
    )
    return ngrams, Counter(ngram[:-1] for ngram in ngrams.elements())


def estimate_token_probabilities(token_ngrams, ngram_count, context_count, vocab_size):
    """Return a token's mixture-weight bucket and its probability estimate for each n-gram order."""
    nonzero_counts = [
        context_count(ngram[:-1]) for ngram in token_ngrams if context_count(ngram[:-1])
    ]
    bucket = len(nonzero_counts), (
        nonzero_counts[-1].bit_length() if len(nonzero_counts) > 1 else 0
    )
    return bucket, [
        1 / (vocab_size + 1),
        *(
            ngram_count(ngram) / max(context_count(ngram[:-1]), 1)
            for ngram in token_ngrams
        ),
    ]


def generate_phrase_text(doc_id):
    rng = random.Random(doc_id)
    return " ".join(
        generate_text(rng.randint(1, 5), rng.randrange(400)) for _ in range(12)
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_brute_force_on_edge_cases(spark, order):
    rows = [
        (doc_id, generate_phrase_text(doc_id).title(), "a") for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    scored = score_corpus(
        with_conflicting_columns(corpus(spark, rows)),
        F.col("doc_id") % 4 != 0,
        order=order,
    )

    train_texts = [
        text for doc_id, text, _ in rows if doc_id is not None and doc_id % 4
    ]
    ngrams, contexts = count(train_texts, order)
    vocab_size = sum(len(ngram) == 1 for ngram in ngrams)
    assert scored.totals == (len(train_texts), contexts[()], vocab_size)
    expected = []
    for doc_id, text, _ in rows:
        counts = [ngrams[token,] for token in tokenize(text)]
        base_score = sum(
            math.log10((freq + 0.1) / (contexts[()] + 0.1 * (vocab_size + 1)))
            for freq in counts
        )
        mixtures = (
            estimate_token_probabilities(
                token_ngrams, ngrams.__getitem__, contexts.__getitem__, vocab_size
            )
            for token_ngrams in ngrams_per_token(text, order)
        )
        score = sum(
            math.log10(scored.weights[bucket] @ probs) for bucket, probs in mixtures
        )
        expected.append(
            (
                doc_id,
                bool(doc_id and doc_id % 4),
                len(counts),
                sum(map(bool, counts)),
                base_score,
                score,
            )
        )
    assert_same_rows(scored.scores, expected)


def test_weights_maximise_leave_one_out_likelihood(spark):
    texts = [generate_phrase_text(doc_id) for doc_id in range(150)]
    scored = score_corpus(corpus(spark, enumerate(texts)), F.lit(True))
    ngrams, contexts = count(texts, 3)
    held_out = defaultdict(list)
    for text in texts:
        doc_ngrams, doc_contexts = count([text], 3)
        leave_one_out = (lambda key: ngrams[key] - doc_ngrams[key]), (
            lambda key: contexts[key] - doc_contexts[key]
        )
        for token_ngrams in ngrams_per_token(text, 3):
            bucket, probs = estimate_token_probabilities(
                token_ngrams, *leave_one_out, scored.totals.vocabulary
            )
            held_out[bucket].append(probs)

    loglik = max_loglik = 0
    for bucket, probs in held_out.items():
        probs, weights = np.array(probs), np.full(4, 0.25)
        for _ in range(500):
            weights = (probs * weights / (probs @ weights)[:, None]).mean(axis=0)
        loglik = loglik + np.log(probs @ scored.weights[bucket]).sum()
        max_loglik = max_loglik + np.log(probs @ weights).sum()
    assert len(held_out) > 10 and loglik == pytest.approx(max_loglik, rel=1e-3)
    assert (
        np.allclose(scored.weights.sum(axis=2), 1)
        and (scored.weights[..., 0] > 0).all()
    )
    assert not scored.weights[2, :, 3].any() and not scored.weights[1, :, 2:].any()


def test_handles_empty_training_set(spark):
    untrained = score_corpus(
        corpus(spark, [(1, "a b"), (2, None)]), F.lit(False)
    ).scores
    assert_same_rows(
        untrained, [(1, False, 3, 0, 0.0, 0.0), (2, False, 1, 0, 0.0, 0.0)]
    )
    assert score_corpus(corpus(spark, []), F.lit(True)).scores.isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = records(jobs.language_model_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)
        for row in scores
    )
    assert {row["train_tokens"] for row in scores} == {
        sum(row["n_tokens"] for row in scores if not row["held_out"])
    }
    assert (
        sum(row["score"] - row["base_score"] for row in scores if row["held_out"]) > 0
    )


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**62)))
def test_varint_encoding_round_trips(numbers):
    data, offsets = ngram_counts._encode_varints(np.array(numbers, np.int64))
    assert ngram_counts._decode_varints(data).tolist() == numbers
    assert (
        ngram_counts._decode_varints(data[offsets[len(numbers) // 2] :]).tolist()
        == numbers[len(numbers) // 2 :]
    )
