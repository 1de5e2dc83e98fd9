"""Near-duplicate document clustering by weighted Jaccard similarity of shingles.

Each text is lowercased, split on whitespace and represented as a multiset of five-word shingles; a shorter text
is a single shingle. Two texts match if their weighted Jaccard similarity is at least 0.8. Matches form the edges
of a graph whose connected components are the clusters.

1. Identical multisets are deduplicated into one node, whose BagMinHash signature is split into LSH bands.
2. Nodes in the same band bucket are compared only with the bucket's pivot, so the number of comparisons is
   linear in the bucket size. Every comparison computes the exact multiset overlap.
3. If a bucket's non-pivot members end up in different clusters, an edge between them may have been missed. These
   nodes go through an exact prefix filter, which prunes boilerplate shared by many documents.

With the default bands, a pair exactly at the threshold shares no bucket with probability 5e-6.

Null text is treated as empty, and all texts without words form one cluster. A cluster's representative has the
lowest `doc_id` (nulls last), with ties broken by text hash. Repeated rows are duplicates of each other. Empty
input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    SPLITMIX_INCREMENT,
    ragged_indices,
    reduce_each,
    mix64,
    to_list_array,
)
from milepost.llm.bag_minhash import compute_bag_signatures, band_keys
from milepost.llm.frames import (
    document_key,
    join_by_key,
    temp_column_name,
    with_text_columns,
    workspace,
)
from milepost.llm.words import Bags, build_bags, tokenize_whitespace
from milepost.operators.components import find_component_roots
from milepost.operators.joins import many_to_many_join
from milepost.operators.layout import broadcast_if_small
from milepost.sources.scratch import Store, materialize

SIGNATURE_BLOCK_BYTES = 1 << 18
# Split a large cluster into small cells before joining it to its remaining candidates, as every pair is shuffled.
PAIRS_PER_CELL = 100
# Floating-point tolerance so that pairs exactly at the threshold still match.
EPSILON = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6


def find_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one cluster assignment per row of `documents`, using only its `doc_id` and `text`.

    The output has `doc_id`, the document's `key`, `class_id` (the ID of the cluster's representative),
    `class_size` and `is_representative`, which is true for exactly one row per cluster.
    """
    with workspace(documents.sparkSession, "duplicates") as store:
        signatures = store(_compute_signatures(documents, config))
        sort_key = F.struct(
            F.isnull("key.doc_id").alias("no_id"), "key", "row", "bands"
        )
        digest_groups = signatures.groupBy("digest").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
        nodes = store(
            digest_groups.select("digest", "copies", "first.*").withColumnRenamed(
                "row", "node"
            )
        )

        clustered_nodes = store(
            _with_roots(
                nodes.drop("bands"),
                _cluster_similar_nodes(documents, nodes, config, store),
            )
        )
        representative = F.min(F.struct("no_id", "key", "node")).alias("first")
        size = F.sum("copies").alias("class_size")
        clusters = clustered_nodes.select("digest", "root").join(
            store(clustered_nodes.groupBy("root").agg(representative, size)), "root"
        )
        assignments = signatures.join(clusters, "digest").selectExpr(
            "key.doc_id",
            "key",
            "first.key.doc_id AS class_id",
            "class_size",
            "row = first.node AS is_representative",
        )
        return materialize(assignments, "classes")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the representative of each cluster, with its columns unchanged.

    Among rows with the same ID and text, keep the one that sorts first when cast to a string.
    """
    duplicates_by_key = (
        find_duplicate_clusters(documents, config)
        .filter("class_size > 1")
        .groupBy("key")
    )
    keep_flags = duplicates_by_key.agg(
        F.bool_or("is_representative").alias("one_stays"),
        F.bool_and("is_representative").alias("all_stay"),
    )
    duplicate_keys = materialize(keep_flags.filter("NOT all_stay"), "thinned")
    unaffected_docs = join_by_key(documents, duplicate_keys.select("key"), "left_anti")
    if duplicate_keys.filter("one_stays").isEmpty():
        return unaffected_docs
    tied_docs = join_by_key(
        documents, duplicate_keys.filter("one_stays").select("key"), "left_semi"
    )
    rank_col = temp_column_name()
    window = Window.partitionBy(document_key(tied_docs)).orderBy(
        F.struct(tied_docs["*"]).cast("string")
    )
    return unaffected_docs.union(
        tied_docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _build_shingle_bags(
    texts: pa.Array, width: int
) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Return a block's shingle multisets, its shingles in text order, and their per-document offsets."""
    words = tokenize_whitespace(pc.utf8_lower(texts))
    shingles, end_indices = words.ngrams(width, keep_short=True)
    offsets = np.searchsorted(end_indices, words.offsets)
    return (
        build_bags(shingles, words.owners[end_indices], len(texts)),
        shingles,
        offsets,
    )


def _compute_signatures(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's unique `row` ID, `key`, 128-bit shingle multiset `digest` and LSH `bands`."""

    def compute_signature_columns(texts: pa.Array) -> dict:
        bags, shingles, offsets = _build_shingle_bags(texts, config.shingle_words)
        bands = band_keys(
            compute_bag_signatures(bags, config.bands * config.band_size), config.bands
        )
        return {
            "low": reduce_each(np.add, shingles, offsets).view(np.int64),
            "high": reduce_each(np.add, mix64(shingles), offsets).view(np.int64),
            "bands": to_list_array(
                bands.ravel(), np.arange(len(texts) + 1) * config.bands
            ),
        }

    keyed_texts = documents.select(document_key(documents).alias("key"), "text")
    schema = "low bigint, high bigint, bands array<bigint>"
    signatures = with_text_columns(
        keyed_texts,
        compute_signature_columns,
        schema,
        block_bytes=SIGNATURE_BLOCK_BYTES,
    )
    return signatures.selectExpr(
        "monotonically_increasing_id() AS row",
        "key",
        "struct(low, high) AS digest",
        "bands",
    )


def _cluster_similar_nodes(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the connected component `root` of each `node` that has at least one match."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("members")
    )
    bucket_pivots = broadcast_if_small(
        store(buckets.filter("members > 1").drop("members"))
    )
    pivot_pairs = store(
        entries.join(bucket_pivots, "bucket").filter("node != neighbour")
    )
    candidates = store(pivot_pairs.select("node", "neighbour").distinct())

    candidate_nodes = candidates.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()
    shingle_sets = store(
        _build_shingle_sets(
            documents,
            store(nodes.select("node", "key").join(candidate_nodes, "node")),
            config,
        )
    )
    edges = store(_verify_candidate_pairs(candidates, shingle_sets, config.threshold))
    roots = find_component_roots(edges)

    bucket_members = store(_with_roots(pivot_pairs.drop("neighbour"), roots))
    multi_cluster_buckets = (
        bucket_members.groupBy("bucket")
        .agg(_spans_multiple_clusters())
        .filter("divided")
    )
    unresolved_nodes = (
        bucket_members.join(broadcast_if_small(store(multi_cluster_buckets)), "bucket")
        .select("node", "root")
        .distinct()
    )
    prefixes = _build_prefix_index(
        shingle_sets.join(broadcast_if_small(store(unresolved_nodes)), "node"),
        config.threshold,
        store,
    )
    for find_pairs in (_find_pivot_pairs, _find_remaining_pairs):
        if prefixes.isEmpty():
            break
        entries = store(_with_roots(prefixes, roots))
        entries_with_stats = entries.join(
            broadcast_if_small(store(_summarize_prefix_groups(entries))), "shingle"
        )
        prefixes = store(
            entries_with_stats.filter(
                "size <= longest_reach AND reach >= smallest_size"
            )
        )
        new_edges = store(
            _verify_candidate_pairs(
                find_pairs(prefixes).distinct(), shingle_sets, config.threshold
            )
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            roots = find_component_roots(edges)
        prefixes = prefixes.select("shingle", "node", "size", "reach")
    return roots


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _build_shingle_sets(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each node's `shingles`, hashing every occurrence separately so set overlap equals multiset overlap."""

    def hash_occurrences(texts: pa.Array) -> dict:
        bags, _, offsets = _build_shingle_bags(texts, config.shingle_words)
        element_indices, occurrence_indices = ragged_indices(bags.weights)
        return {
            "shingles": to_list_array(
                bags.elements[element_indices]
                + occurrence_indices.astype(np.uint64) * SPLITMIX_INCREMENT,
                offsets,
            )
        }

    texts = join_by_key(
        documents.select("doc_id", "text"), nodes, "inner"
    ).dropDuplicates(["node"])
    return with_text_columns(texts, hash_occurrences, "shingles array<bigint>").select(
        "node", "shingles"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the (`node`, `neighbour`) pairs whose exact Jaccard similarity meets the threshold."""
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.selectExpr("node AS neighbour", "shingles AS others"), "neighbour"
    )
    min_overlap = (F.size("shingles") + F.size("others")) * (
        threshold / (1 + threshold) - EPSILON
    )
    return joined.filter(
        F.size(F.array_intersect("shingles", "others")) >= min_overlap
    ).select("node", "neighbour")


def _build_prefix_index(
    shingle_sets: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Index each shingle that could be the rarest one a node shares with a match in another cluster.

    The shingle's frequency rank bounds the possible overlap, which gives `reach`, the maximum `size` of such a
    match. Shingles unique to one cluster cannot add to the overlap, which prunes most nodes.
    """
    occurrences = shingle_sets.select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        F.count("*").alias("nodes"), _spans_multiple_clusters()
    )
    shared_shingles = broadcast_if_small(
        store(shingle_stats.filter("divided").drop("divided"))
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("nodes", "shingle")), asc=False
    )["shingle"]
    ranked = (
        occurrences.join(shared_shingles, "shingle")
        .groupBy("node", "size")
        .agg(by_frequency_desc.alias("shingles"))
    )
    exploded = ranked.select(
        "node", "size", F.posexplode("shingles").alias("commoner", "shingle")
    )
    size = F.col("size")
    max_overlap = F.col("commoner") + 1
    min_similarity = threshold - EPSILON
    max_match_size = F.floor(max_overlap * (1 + min_similarity) / min_similarity) - size
    return store(
        exploded.filter(max_overlap >= size * min_similarity).select(
            "shingle", "node", "size", max_match_size.alias("reach")
        )
    )


def _spans_multiple_clusters() -> Column:
    """Return an aggregate expression that is true if a group has nodes from more than one cluster."""
    return F.expr("min(root) != max(root) AS divided")


def _summarize_prefix_groups(entries: DataFrame) -> DataFrame:
    """Return the size bounds and `pivot` (the easiest member to match) of each prefix shingle that spans clusters."""
    pivot = F.max(
        F.struct(F.expr("reach - size AS ease"), "node", "root", "size", "reach")
    ).alias("pivot")
    size_bounds = (
        F.max("reach").alias("longest_reach"),
        F.min("size").alias("smallest_size"),
    )
    return (
        entries.groupBy("shingle")
        .agg(pivot, *size_bounds, _spans_multiple_clusters())
        .filter("divided")
    )


def _find_pivot_pairs(entries: DataFrame) -> DataFrame:
    candidates = entries.filter(
        "root != pivot.root AND size <= pivot.reach AND pivot.size <= reach"
    )
    return candidates.selectExpr("node", "pivot.node AS neighbour")


def _find_remaining_pairs(entries: DataFrame) -> DataFrame:
    """Return the candidate pairs left after the pivot pass; each has a node outside the pivot's cluster."""
    other_cluster_members = entries.filter("root != pivot.root").selectExpr(
        "shingle", "struct(node, root, size, reach) AS other"
    )
    members = entries.select("shingle", "node", "root", "size", "reach")
    pairs = many_to_many_join(
        members,
        other_cluster_members,
        "shingle",
        left_key="node",
        right_key="other",
        pairs_per_cell=PAIRS_PER_CELL,
    )
    candidates = pairs.filter(
        "root != other.root AND size <= other.reach AND other.size <= reach"
    )
    return candidates.selectExpr(
        "least(node, other.node) AS node", "greatest(node, other.node) AS neighbour"
    )
