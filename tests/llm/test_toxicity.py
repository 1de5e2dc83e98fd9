"""Tests for maximal segments (against brute force), p-value calibration and held-out toxicity classification."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import jobs
from milepost.llm.examples import SampleLimits, sample_labelled_examples
from milepost.llm.frames import workspace
from milepost.llm.segments import GumbelDistribution, find_maximal_segments
from milepost.llm.toxicity import fit_toxicity
from tests.helpers import assert_same_table, make_df, read_table, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    corpus,
    generate_text,
    with_conflicting_columns,
)

# Made-up words that stand in for toxic language.
INSULT = "grax vorn"


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [(first, end) for end in range(len(scores) + 1) for first in range(end)]
    first, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[first:end]) <= 0:
        return []
    best = (offset + first, offset + end - 1, sum(scores[first:end]))
    return [
        *brute_force_segments(scores[:first], offset),
        best,
        *brute_force_segments(scores[end:], offset + end),
    ]


def find_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    segments = find_maximal_segments(
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    )
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
@settings(max_examples=500, deadline=None)
def test_maximal_segments_match_brute_force(scores):
    assert find_segments(scores) == brute_force_segments(scores)


def test_p_values_are_calibrated_on_random_sequences():
    rng = np.random.default_rng(1)
    lengths = rng.integers(200, 2000, 1500)
    # Scores are the log-odds of a unit normal shifted by 1, so the theoretical decay is 1.
    max_scores = np.array(
        [
            max(score for *_, score in find_segments(rng.normal(-0.5, 1, n).tolist()))
            for n in lengths
        ]
    )
    null_distribution = GumbelDistribution.fit(
        max_scores, lengths, np.ones(len(max_scores))
    )
    p_values = np.exp(
        [
            -null_distribution.surprise(score, length)
            for score, length in zip(max_scores, lengths)
        ]
    )
    assert null_distribution.decay == pytest.approx(1, abs=0.1)
    assert (p_values < 0.1).mean() == pytest.approx(0.1, abs=0.03)
    assert (
        null_distribution.joint_surprise([12, 12, 1], 500)
        > null_distribution.joint_surprise([12], 500)
        > null_distribution.joint_surprise([12], 5000)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            f"{generate_text(80, i)} {INSULT if i % 5 == 0 else ''} {generate_text(20, -i)}",
        )
        for i in range(1, 300)
    ]
    labels = [(i, None, int(i % 5 == 0)) for i in range(1, 300)] + [
        (None, 1, 1),
        (900, 1, 0),
        (903, 1, None),
        (5, 1, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(corpus(spark, rows + EDGE_CASE_ROWS)),
        make_df(spark, SCHEMAS["labels"], labels),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"é {generate_text(20_000, 'a')} Grax, you VORN! {generate_text(20_000, 'b')} {INSULT}"
    (row,) = records(model.score(corpus(spark, [(1, text)])))
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        "Grax, you VORN",
        INSULT,
    ]
    assert row["score"] > 0.9


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    toxic_rows = [(None, INSULT), (904, f"{generate_text(30, 1)} {INSULT}")]
    filtered_df = model.drop_toxic(
        with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS + toxic_rows))
    )
    assert_same_table(
        filtered_df, with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
    )
    assert model.score(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(903, 1, 0), (904, 1, 0)]])
def test_model_fit_without_toxic_examples_flags_nothing(spark, labels):
    documents_df = corpus(spark, EDGE_CASE_ROWS)
    scores = {
        row["score"]
        for row in records(
            fit_toxicity(documents_df, make_df(spark, SCHEMAS["labels"], labels)).score(
                documents_df
            )
        )
    }
    assert len(scores) == 1 and 0 < scores.pop() < 0.5


def test_sampling_respects_limits_and_downweights_near_duplicates(spark):
    rows = [(i, f"{generate_text(200, 'copied')} {i}") for i in range(20)] + [
        (i, generate_text(200, i)) for i in range(20, 40)
    ]
    documents_df = corpus(spark, rows)
    labels_df = make_df(spark, SCHEMAS["labels"], [(i, 1, 1) for i in range(40)])
    with workspace(spark, "sample") as store:
        full_sample, row_limited, byte_limited = (
            records(
                sample_labelled_examples(
                    documents_df, labels_df, "toxic", SampleLimits(*limits), store
                )
            )
            for limits in [(99, 10**6), (7, 10**6), (99, 5000)]
        )
    assert sum(row["weight"] for row in full_sample) == pytest.approx(
        20 + 1 + np.log(20)
    )
    assert (
        len(row_limited) == 7
        and 3500 < sum(len(row["text"].encode()) for row in byte_limited) <= 5000
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")}
    predictions = [
        row
        for row in records(jobs.toxicity_scores(spark, sample_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in predictions
                    if labels[row["doc_id"]] == label
                ]
            )
            >= 0.95
        )
