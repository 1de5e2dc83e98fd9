"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its own chunk of edges. A node assigned
different roots in different tasks links those roots, and these links form the next, smaller graph.
Roots are chosen by a hash that is reseeded each iteration, so a constant fraction of nodes is expected
to be eliminated each time, and a chain of any length takes a logarithmic number of iterations. The final
iteration runs once the remaining edges fit in a single chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join
from milepost.sources.scratch import materialize, scratch_tables

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    *aggregations: Column,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Compute `aggregations` per connected component and add them to each row of `nodes`.

    `nodes` has a unique string column `node`, and `edges` has `node` and `neighbour`. An edge may end
    at a virtual node that is not in `nodes`, which connects a group without enumerating its pairs.
    """
    with_roots = _update_roots(
        nodes.withColumn("root", F.col("node")),
        find_component_roots(edges, edges_in_memory=edges_in_memory),
    )
    return lookup_join(
        with_roots, with_roots.groupBy("root").agg(*aggregations), "root"
    ).drop("root")


def find_component_roots(
    edges: DataFrame, *, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each `node` that appears in an edge to a `root` that uniquely identifies its component."""
    with scratch_tables(edges.sparkSession, "components") as store:
        root_maps = []
        while not root_maps or edges.count() > edges_in_memory:
            contracted = store(_contract_edges(edges, len(root_maps), edges_in_memory))
            root_maps.append(contracted.select("node", "root"))
            edges = contracted.select(
                F.col("root").alias("node"), F.explode("other_roots").alias("neighbour")
            )
        root_maps.append(
            _merge_within_partitions(
                edges.repartition(1), len(root_maps), edges_in_memory
            )
        )
        return materialize(
            reduce(
                lambda acc, root_map: _update_roots(root_map, acc), reversed(root_maps)
            ),
            "roots",
        )


def _update_roots(nodes: DataFrame, root_map: DataFrame) -> DataFrame:
    """Remap each node's `root` through `root_map`, leaving unmatched roots unchanged."""
    next_roots = root_map.selectExpr("node AS root", "root AS next_root")
    joined = nodes.join(next_roots, "root", "left")
    return joined.withColumn("root", F.coalesce("next_root", "root")).drop("next_root")


def _contract_edges(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Return each node's `root` and any `other_roots` assigned to it, at most one per edge chunk.

    Range partitioning keeps a typical node's edges in one task and spreads a high-degree node's across many.
    """
    bidirectional_expr = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    partitioned_edges = (
        edges.selectExpr(bidirectional_expr)
        .distinct()
        .repartitionByRange("node", "neighbour")
    )
    return (
        _merge_within_partitions(
            partitioned_edges.sortWithinPartitions("node", "neighbour"),
            seed,
            edges_in_memory,
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("root")).alias("roots"))
        .selectExpr(
            "node", "roots[0] AS root", "slice(roots, 2, size(roots)) AS other_roots"
        )
    )


def _merge_within_partitions(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    rank_exprs = (
        f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank"
        for endpoint in ("node", "neighbour")
    )
    merge = partial(_merge_edge_chunks, edges_in_memory=edges_in_memory)
    return edges.selectExpr("*", *rank_exprs).mapInArrow(
        merge, f"node {node_type}, root {node_type}"
    )


def _merge_edge_chunks(
    batches: Iterator[pa.RecordBatch], edges_in_memory: int
) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= edges_in_memory:
            yield _find_local_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in an edge chunk to the lowest-ranked node of its component within that chunk."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["neighbour"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["node_rank"].to_numpy(), edges["neighbour_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks, kind="stable")
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)

    root = np.arange(len(ranks))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    node_ids = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": node_ids, "root": node_ids.take(root)})
