"""Test that MinHash signatures are unbiased and duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from milepost.llm import near_duplicates
from milepost.llm.arrays import lengths_to_offsets, mix64
from milepost.llm.bag_minhash import compute_bag_signatures
from milepost.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from milepost.llm.words import Bags
from milepost.operators import layout
from tests.helpers import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    split_on_whitespace,
    weighted_jaccard,
    with_conflicting_columns,
)


def make_bags(*counters):
    elements = np.array(
        [element for counter in counters for element in counter], np.uint64
    )
    weights = np.array(
        [weight for counter in counters for weight in counter.values()], np.int64
    )
    return Bags(mix64(elements), weights, lengths_to_offsets(list(map(len, counters))))


def brute_force_clusters(texts):
    tokenized = [split_on_whitespace(text.lower()) for text in texts]
    bags = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            labels[left] != labels[right]
            and weighted_jaccard(bags[left], bags[right]) >= 0.8
        ):
            new_label, old_label = sorted((labels[left], labels[right]))
            labels = [new_label if label == old_label else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicate_texts():
    """Generate texts with cumulative edits, a shared prefix, repeated phrases or similarity near the threshold."""
    rng, texts = random.Random(11), []
    for seed in range(6):
        versions = [generate_text(70, seed).split()]
        for version in range(25):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"edit{version % 3}"
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(60, 'common')} {generate_text(rng.randint(3, 40), ('own', i))}"
        for i in range(60)
    ]
    texts += [
        " ".join([generate_text(8, "refrain")] * repeats) for repeats in (3, 10, 11, 30)
    ]
    numbers = list(map(str, range(104)))
    texts += [" ".join(numbers[:length]) for length in (104, 84, 67)] + [
        "Few words",
        "few  WORDS",
        "few words more",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "left, right",
    [
        (Counter({1: 1}), Counter({1: 3})),
        (Counter({1: 5, 2: 100, 3: 1}), Counter({1: 7, 2: 61, 4: 30})),
        (Counter(range(1, 900)), Counter(range(100, 1000))),
        (Counter({1: 2}), Counter({2: 2})),
    ],
)
def test_signature_collision_rate_matches_weighted_jaccard(left, right):
    left_signature, right_signature = compute_bag_signatures(
        make_bags(left, right), 8192
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(left, right), abs=0.02
    )


def test_signature_is_independent_of_other_bags():
    bag = Counter({1: 4, 2: 1, 3: 9})
    batch_signatures = compute_bag_signatures(
        make_bags(Counter(range(5, 400_000)), Counter(), bag), 240
    )
    assert (batch_signatures[2] == compute_bag_signatures(make_bags(bag), 240)[0]).all()


def test_clusters_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    assert_same_rows(
        find_duplicate_clusters(corpus(spark, enumerate(texts))).drop("key"),
        brute_force_clusters(texts),
    )


def test_clusters_match_brute_force_with_single_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda signatures, bands: np.zeros((len(signatures), bands), np.uint64),
    )
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", -1)
    texts = generate_near_duplicate_texts()
    clusters_df = find_duplicate_clusters(
        corpus(spark, enumerate(texts)), near_duplicates.SimilarityConfig(bands=1)
    )
    assert_same_rows(clusters_df.drop("key"), brute_force_clusters(texts))


def test_keeps_one_row_per_cluster_on_edge_cases(spark):
    duplicates = [
        (5, generate_text(30, "no id"), "d"),
        (906, generate_text(60_000, "very long") + " and more", "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS + duplicates))
    )
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (None, 901, 902)
    ] + duplicates[:1]
    assert_same_table(
        deduplicated_df, with_conflicting_columns(corpus(spark, expected))
    )


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
