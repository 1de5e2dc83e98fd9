"""Weighted PageRank by power iteration with extrapolation.

Teleportation and the scores of dangling nodes are routed through a virtual hub node, which redistributes
them uniformly. Each iteration is then a join and a sum with no global aggregate, so a cycle of several
iterations runs as one Spark plan. PageRank is the final distribution normalized over the real nodes.

After each cycle, the iterates are linearly combined to minimize the residual (reduced rank extrapolation).
This removes the slow convergence caused by closed subgraphs and saves most of the iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join, union_all
from milepost.operators.layout import broadcast_if_small
from milepost.sources.scratch import materialize, scratch_tables

STEPS_PER_CYCLE = 8
MAX_CYCLES = 200
SLICE_ROWS = 5_000

# The hub is the node with a null id. Its self-loop prevents its score from oscillating.
_HUB = "CAST(NULL AS string)"
_HUB_SELF_LOOP_WEIGHT = 0.25


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    rows_per_salt: int = SLICE_ROWS,
) -> DataFrame:
    """Return each `node` and its PageRank `score`, iterating until no relative change exceeds `tolerance`.

    `edges` must have one row per `source` and `target`, both present in `nodes`, with a positive `weight`.
    """
    with scratch_tables(nodes.sparkSession, "rank") as checkpoint:
        transitions = checkpoint(
            _build_transitions(nodes, edges, damping, rows_per_salt)
        )
        scores = transitions.filter("own_slices > 0").selectExpr(
            "target AS node", "own_slices AS slices", "1D AS score_0"
        )
        transitions = broadcast_if_small(transitions)
        for _ in range(MAX_CYCLES):
            for step in range(STEPS_PER_CYCLE):
                scores = _run_iteration(scores, transitions, step)
            score_history = checkpoint(scores)
            real_nodes = score_history.filter("node IS NOT NULL")
            score_expr, total, max_delta = _select_best_estimate(real_nodes)
            if max_delta <= tolerance:
                return materialize(
                    real_nodes.selectExpr(
                        "node", f"{score_expr} / {total!r}D AS score"
                    ),
                    "ranks",
                )
            scores = score_history.selectExpr(
                "node", "slices", f"{score_expr} AS score_0"
            )
    raise RuntimeError(
        f"scores still change by {max_delta:.1e} after {MAX_CYCLES * STEPS_PER_CYCLE} steps"
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, rows_per_salt: int
) -> DataFrame:
    """Build the transition table: the `share` of a `source`'s score sent to each `target` per iteration.

    Transitions from nodes with a high out-degree, especially the hub, are salted. Each node also has a
    self-loop, the only transition with `own_slices` set: the number of salts to replicate its score across.
    """

    def transition_sql(
        source: str,
        target: str,
        share: object,
        num_salts: object = 1,
        node_salts: object = "NULL",
    ) -> str:
        return (
            f"struct({source} AS source, pmod(xxhash64({target}), {num_salts}) AS slice, {target} AS target, "
            f"double({share}) AS share, bigint({node_salts}) AS own_slices)"
        )

    node_count = max(nodes.count(), 1)
    hub_salts = node_count // rows_per_salt + 1
    outgoing = edges.groupBy("source").agg(
        F.sum("weight").alias("sent"), F.count("*").alias("targets")
    )
    sources = (
        nodes.selectExpr("node AS source")
        .join(outgoing, "source", "left")
        .selectExpr(
            "source",
            "sent",
            f"coalesce(targets, 0) div {rows_per_salt:d} + 1 AS slices",
        )
    )
    edge_exprs = [
        transition_sql("source", "target", f"weight / sent * {damping}", "slices")
    ]
    node_exprs = [
        transition_sql("source", "source", 0, node_salts="slices"),
        transition_sql("source", _HUB, f"if(sent IS NULL, 1, 1 - {damping})"),
        transition_sql(
            _HUB, "source", (1 - _HUB_SELF_LOOP_WEIGHT) / node_count, hub_salts
        ),
    ]
    hub_exprs = [
        transition_sql(_HUB, _HUB, _HUB_SELF_LOOP_WEIGHT, node_salts=hub_salts)
    ]
    transition_specs = [
        (lookup_join(edges, sources, "source"), edge_exprs),
        (sources, node_exprs),
        (nodes.sparkSession.range(1, numPartitions=1), hub_exprs),
    ]
    return union_all(
        df.selectExpr(f"inline(array({', '.join(exprs)}))")
        for df, exprs in transition_specs
    )


def _run_iteration(scores: DataFrame, transitions: DataFrame, step: int) -> DataFrame:
    """Add the next iteration's score column, carrying earlier scores forward through each node's self-loop."""
    history_exprs = [
        f"max(score_{i}) FILTER (WHERE own_slices > 0) AS score_{i}"
        for i in range(step + 1)
    ]
    agg_exprs = [
        "max(own_slices) AS slices",
        *history_exprs,
        f"sum(share * score_{step}) AS score_{step + 1}",
    ]
    return (
        scores.selectExpr("*", "explode(sequence(0L, slices - 1)) AS fed_slice")
        .join(transitions, F.expr("node <=> source AND fed_slice = slice"))
        .groupBy(F.expr("target AS node"))
        .agg(*map(F.expr, agg_exprs))
    )


def _select_best_estimate(score_history: DataFrame) -> tuple[str, float, float]:
    """Return the SQL expression for a cycle's best scores, their total and their maximum relative change.

    The extrapolated estimate is used only if its residual is below the last iteration's, so it cannot stall.
    """

    def weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
        return (
            "abs("
            + " + ".join(
                f"{float(weight)!r}D * {term}" for weight, term in zip(weights, terms)
            )
            + ")"
        )

    scores = [f"score_{step + 1}" for step in range(STEPS_PER_CYCLE)]
    deltas = [f"(score_{step + 1} - score_{step})" for step in range(STEPS_PER_CYCLE)]
    weights = _solve_extrapolation_weights(
        score_history, [f"{delta} / {scores[-1]}" for delta in deltas]
    )
    candidates = [
        (scores[-1], f"abs{deltas[-1]}"),
        (weighted_sum_sql(weights, scores), weighted_sum_sql(weights, deltas)),
    ]
    metric_exprs = [
        f"struct(sum({delta}), sum({score}), max({delta} / {scores[-1]}))"
        for score, delta in candidates
    ]
    metrics = [
        [value or 0.0 for value in result]
        for result in score_history.selectExpr(*metric_exprs).first()
    ]
    (_, total, max_delta), (score, _) = min(zip(metrics, candidates))
    return score, total, max_delta


def _solve_extrapolation_weights(
    score_history: DataFrame, deltas: Sequence[str]
) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the squared norm of the weighted sum of `deltas`."""
    index_pairs = list(combinations_with_replacement(range(len(deltas)), 2))
    dot_products = score_history.selectExpr(
        *(f"sum({deltas[i]} * {deltas[j]})" for i, j in index_pairs)
    ).first()
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    for (i, j), value in zip(index_pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    norms = np.sqrt(gram_matrix.diagonal()) + 1e-30
    scaled = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(deltas))
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return weights / weights.sum()
