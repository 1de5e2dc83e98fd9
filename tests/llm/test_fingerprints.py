"""Test that the weighted MinHash collision rate matches the weighted Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.llm.arrays import lengths_to_offsets, mix64
from milepost.llm.fingerprints import (
    fingerprint_similarity,
    compute_weighted_minhashes,
    with_fingerprints,
)
from milepost.llm.words import Bags
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    split_on_whitespace,
    weighted_jaccard,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "left, right",
    [
        (Counter({1: 1}), Counter({1: 4})),
        (Counter({1: 0.2, 2: 35.5, 3: 1}), Counter({1: 0.7, 2: 20.25, 4: 9})),
        (Counter(range(1, 600)), Counter(range(200, 700)) + Counter(range(500, 800))),
        (Counter({1: 2}), Counter({2: 2})),
    ],
)
def test_collision_rate_matches_weighted_jaccard(left, right):
    elements = mix64(np.array([*left, *right], np.uint64))
    bags = Bags(
        elements,
        np.array([*left.values(), *right.values()]),
        lengths_to_offsets([len(left), len(right)]),
    )
    left_signature, right_signature = compute_weighted_minhashes(bags, 4096)
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(left, right), abs=0.025
    )


def test_fingerprint_similarity_approximates_weighted_jaccard(spark):
    base = generate_text(400, "base").split()
    texts = [
        " ".join(base[:overlap] + generate_text(400 - overlap, overlap).split())
        for overlap in (400, 360, 200, 0)
    ]
    fingerprints = dict(
        collect_tuples(
            with_fingerprints(corpus(spark, enumerate(texts)), samples=512).select(
                "doc_id", "fingerprint"
            )
        )
    )
    pairs = make_df(
        spark, "other string", [(fingerprints[doc_id],) for doc_id in range(4)]
    )
    estimates = [
        value
        for value, in collect_tuples(
            pairs.select(fingerprint_similarity(F.lit(fingerprints[0]), F.col("other")))
        )
    ]
    assert estimates == pytest.approx(
        [
            weighted_jaccard(Counter(base), Counter(split_on_whitespace(text)))
            for text in texts
        ],
        abs=0.07,
    )
    assert estimates[0] == 1


def test_fingerprint_depends_only_on_full_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(60_000, "very long") + " end" * 30_000)]
    single_partition = collect_tuples(
        with_fingerprints(corpus(spark, rows, 1)).select("text", "fingerprint")
    )
    multi_partition = collect_tuples(
        with_fingerprints(with_conflicting_columns(corpus(spark, rows, 8))).select(
            "text", "fingerprint"
        )
    )
    assert len(single_partition) == len(rows) and Counter(single_partition) == Counter(
        multi_partition
    )
    fingerprints = dict(single_partition)
    assert fingerprints[None] == fingerprints[""] == "0" * 256
    assert len(set(fingerprints.values())) == len(
        {tuple(split_on_whitespace(text)) for text in fingerprints}
    )
    assert with_fingerprints(corpus(spark, [])).isEmpty()
