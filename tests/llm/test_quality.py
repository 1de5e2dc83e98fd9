"""Test the quality classifier's gradients, passage-level attention and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import attention, jobs
from milepost.llm.quality import (
    NUM_FEATURES,
    PASSAGE_WORDS,
    extract_passage_features,
    fit_quality,
)
from tests.helpers import make_df, read_table, records
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMAS,
    corpus,
    generate_text,
    with_conflicting_columns,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    network = attention.Network(
        *(rng.normal(0, 0.5, layer.shape) for layer in attention.init_network(5, rng))
    )
    instances = rng.normal(size=(9, 5))
    sizes = np.array([3, 1, 5])
    labels = np.array([1, 0, 1])

    def loss(layers):
        probabilities = attention.forward(
            attention.Network(*layers), instances, sizes
        ).probabilities
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for layer_idx, gradient in enumerate(
        attention.compute_gradients(network, instances, sizes, labels)
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        layers_plus, layers_minus = (
            [
                layer + sign * delta if i == layer_idx else layer
                for i, layer in enumerate(network)
            ]
            for sign in (1, -1)
        )
        assert (loss(layers_plus) - loss(layers_minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = ["", "one", generate_text(PASSAGE_WORDS + 1, 1), "  ", "one one\n", ""]
    batch_features, sizes = extract_passage_features(pa.array(texts))
    assert sizes.tolist() == [1, 1, 2, 1, 1, 1] and batch_features.shape == (
        7,
        NUM_FEATURES,
    )
    assert (
        batch_features
        == np.vstack([extract_passage_features(pa.array([text]))[0] for text in texts])
    ).all()


def generate_mixed_quality_text(doc_id):
    """Generate eight passages. In every third document, one is uppercased and filled with exclamation marks."""
    passages = [generate_text(PASSAGE_WORDS, (doc_id, i)) for i in range(8)]
    if doc_id % 3 == 0:
        passages[doc_id % 8] = passages[doc_id % 8].upper().replace(" ", "!! ")
    return " ".join(passages)


def test_attention_identifies_low_quality_passage_and_edge_cases_are_scored(spark):
    rows = [(doc_id, generate_mixed_quality_text(doc_id)) for doc_id in range(260)]
    labels = [(doc_id, int(doc_id % 3 > 0), None) for doc_id in range(200)] + [
        (None, 0, 0),
        (900, 1, 0),
        (903, None, 0),
    ]
    documents = with_conflicting_columns(corpus(spark, rows + EDGE_CASE_ROWS))
    model = fit_quality(documents, make_df(spark, SCHEMAS["labels"], labels))
    scored = records(model.score(documents).select("doc_id", "score", "attention"))
    assert len(scored) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1, abs=1e-4)
        for row in scored
    )
    for row in scored:
        if row["doc_id"] in range(200, 260):
            assert (row["score"] >= 0.5) == (row["doc_id"] % 3 > 0)
            assert row["doc_id"] % 3 or np.argmax(row["attention"]) == row["doc_id"] % 8
    assert model.score(corpus(spark, [])).isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality(corpus(spark, []), make_df(spark, SCHEMAS["labels"], []))
    assert {
        row["score"] for row in records(model.score(corpus(spark, EDGE_CASE_ROWS)))
    } == {0.5}


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")
    }
    eval_rows = [
        row
        for row in records(jobs.quality_scores(spark, sample_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in eval_rows
                    if true_labels[row["doc_id"]] == label
                ]
            )
            >= 0.9
        )
