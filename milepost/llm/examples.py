"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import reduce_each, mix64, seed_increments, to_list_array
from milepost.llm.frames import sanitized_text, with_text_columns
from milepost.llm.words import tokenize_whitespace
from milepost.sources.scratch import Store

NUM_MINHASHES = 9
SHINGLE_WIDTH = 3


@dataclass(frozen=True)
class SampleLimits:
    """Sample size limits. Whole documents are selected in id hash order until either limit is reached."""

    documents: int
    text_bytes: int


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    store: Store,
) -> DataFrame:
    """Return a sample with `doc_id`, `text`, a binary `label` taken from `labels[label_col]`, and a `weight`.

    Null labels and ids are dropped. Duplicate ids keep the maximum label and text. Near-duplicates are not
    independent evidence, so a group of n in the sample gets a total weight of 1 + ln n.
    """
    sort_key = F.xxhash64("doc_id").alias("order")
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(sort_key)
        .limit(limits.documents)
    )
    labelled_docs = documents.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = store(
        labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )

    with_minhashes = with_text_columns(
        examples, _compute_minhashes, "marks array<bigint>"
    )
    sample = with_minhashes.select(
        "doc_id", "label", "marks", F.octet_length("text").alias("bytes"), sort_key
    ).toArrow()
    sample = sample.filter(sample["bytes"].to_numpy() <= limits.text_bytes).sort_by(
        "order"
    )
    sample = sample.filter(
        np.cumsum(sample["bytes"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    )
    weights = pa.table(
        {"doc_id": sample["doc_id"], "weight": _compute_sample_weights(sample)}
    )
    return examples.join(
        F.broadcast(documents.sparkSession.createDataFrame(weights)), "doc_id"
    )


def _compute_minhashes(texts: pa.Array) -> dict:
    """Compute a short MinHash signature for each text. Near-duplicates share most of their values."""
    words = tokenize_whitespace(texts)
    shingles, last_word_indices = words.ngrams(SHINGLE_WIDTH, keep_short=True)
    offsets = np.searchsorted(last_word_indices, words.offsets)
    minhashes = np.stack(
        [
            reduce_each(np.minimum, mix64(shingles + seed), offsets)
            for seed in seed_increments(0, NUM_MINHASHES)
        ]
    )
    return {
        "marks": to_list_array(
            minhashes.T.ravel(), np.arange(len(texts) + 1) * NUM_MINHASHES
        )
    }


def _compute_sample_weights(sample: pa.Table) -> np.ndarray:
    minhashes = (
        sample["marks"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_MINHASHES)
        .T
        + sample["label"].to_numpy()
    )
    value_counts = (
        np.unique(component, return_inverse=True, return_counts=True)
        for component in minhashes
    )
    group_sizes = np.median(
        [counts[inverse] for _, inverse, counts in value_counts], axis=0
    )
    return (1 + np.log(group_sizes)) / group_sizes
