"""Tests that flows have minimum cost and that resharding moves only the data the flow specifies."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from milepost.llm.flow import min_cost_flow
from milepost.llm.sharding import ShardedCorpus
from milepost.session import changed_settings
from milepost.sources.folders import Folder
from tests.helpers import assert_same_rows, assert_same_table, records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)

AMOUNT_TRIPLES = st.lists(st.integers(0, 3), min_size=3, max_size=3)


def flow_to_matrix(flow, num_suppliers, num_receivers):
    matrix = np.zeros((num_suppliers, num_receivers), np.int64)
    for edge, amount in flow.items():
        matrix[edge] = amount
    return matrix


@given(
    AMOUNT_TRIPLES, AMOUNT_TRIPLES, st.lists(st.integers(0, 9), min_size=9, max_size=9)
)
@settings(max_examples=150, deadline=None)
def test_flow_cost_matches_brute_force_minimum(supplies, capacities, flat_costs):
    assume(sum(supplies) <= min(sum(capacities), 7))
    costs = np.reshape(flat_costs, (3, 3))
    units = [
        supplier for supplier, supply in enumerate(supplies) for _ in range(supply)
    ]
    min_cost = min(
        sum(
            flat_costs[3 * supplier + receiver]
            for supplier, receiver in zip(units, assignment)
        )
        for assignment in product(range(3), repeat=len(units))
        if all(
            assignment.count(receiver) <= capacity
            for receiver, capacity in enumerate(capacities)
        )
    )
    flow = flow_to_matrix(min_cost_flow(supplies, capacities, costs), 3, 3)
    assert (
        flow.sum(axis=1).tolist() == supplies
        and (flow.sum(axis=0) <= capacities).all()
        and (flow >= 0).all()
    )
    assert (flow * costs).sum() == min_cost


@given(
    st.lists(st.integers(0, 9), max_size=7), st.lists(st.integers(0, 20), max_size=7)
)
@settings(max_examples=150, deadline=None)
def test_default_costs_move_only_excess_supply(supplies, capacities):
    assume(sum(supplies) <= sum(capacities))
    flow = flow_to_matrix(
        min_cost_flow(supplies, capacities), len(supplies), len(capacities)
    )
    assert (
        flow.sum(axis=1).tolist() == supplies and (flow.sum(axis=0) <= capacities).all()
    )
    assert flow.diagonal().tolist() == list(map(min, supplies, capacities))


def test_flow_stays_sparse_for_large_shard_counts():
    sizes = random.Random(1).choices(range(9 * 10**8, 11 * 10**8), k=20_000)
    capacity = -(-sum(sizes) // 30_000)
    flow = min_cost_flow(sizes, [capacity] * 30_000)
    assert (
        sum(amount for (old, new), amount in flow.items() if old != new)
        == sum(sizes) - 20_000 * capacity
    )
    assert len(flow) <= 50_000


def assert_contiguous_slots(shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_tuples(shards.read().select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_growing_and_shrinking_minimize_moved_bytes(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng.randint(5, 80), doc_id)) for doc_id in range(1200)
    ]
    rows += [(2000 + doc_id, text) for doc_id, text in rows[:100]]
    shards = ShardedCorpus.create(corpus(spark, rows), str(tmp_path / "a [b] 100%"), 4)
    old_sizes = shards.sizes()
    old_files = set(collect_tuples(shards.manifest().select("file")))
    old_shard_by_doc = dict(collect_tuples(shards.read().select("doc_id", "shard")))

    capacities = shards.even_capacities(5)
    result = shards.reshard(capacities)
    resharded_rows = records(shards.read())
    moved_bytes = sum(
        row["size"]
        for row in resharded_rows
        if row["shard"] != old_shard_by_doc[row["doc_id"]]
    )
    assert (
        moved_bytes
        == result.moved_bytes
        == pytest.approx(sum(size - capacities[0] for size in old_sizes), rel=0.02)
    )
    assert shards.sizes() == pytest.approx(capacities, rel=0.02)
    assert (
        len(old_files - set(collect_tuples(shards.manifest().select("file"))))
        == result.rewritten_files
        < 0.8 * len(old_files)
    )
    assert len({(row["text"], row["shard"]) for row in resharded_rows}) == 1200
    assert_contiguous_slots(shards)

    total_bytes = sum(old_sizes)
    shards.reshard([total_bytes // 4 + 1, 0, 3 * total_bytes // 4 + 1])
    assert shards.sizes() == pytest.approx(
        [total_bytes / 4, 0, 3 * total_bytes / 4], rel=0.02
    )
    assert_same_rows(shards.read().select("doc_id", "text"), rows)
    assert shards.reshard([total_bytes] * 3).rewritten_files == 0
    with pytest.raises(ValueError, match="cannot hold"):
        shards.reshard([total_bytes - 1])


@pytest.mark.parametrize("rows_per_file", ["0", "35"])
def test_duplicates_exceeding_shard_capacity_are_split_across_shards(
    spark, tmp_path, rows_per_file
):
    rows = [(1, generate_text(20, "hot"))] * 600 + [
        (doc_id, generate_text(20, doc_id)) for doc_id in range(200)
    ]
    with changed_settings(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
        shards = ShardedCorpus.create(corpus(spark, rows), str(tmp_path), 4)
    capacities = shards.even_capacities(4)
    shards.reshard(capacities)
    assert shards.sizes() == pytest.approx(capacities, rel=0.02)
    assert Counter(collect_tuples(shards.read().select("doc_id", "text"))) == Counter(
        rows
    )
    assert_contiguous_slots(shards)


def test_reshard_is_atomic_and_preserves_edge_case_rows(spark, tmp_path, monkeypatch):
    documents_df = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
    shards = ShardedCorpus.create(documents_df, str(tmp_path), 1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "touch", lambda folder, path: 1 / 0)
        shards.reshard(shards.even_capacities(3))
    assert len(shards.sizes()) == 1

    shards.reshard(shards.even_capacities(3))
    stored_df = shards.read()
    reserved_columns = ("size", "block", "part", "shard", "slot")
    assert len(shards.sizes()) == 3
    assert_same_table(
        stored_df.drop(*reserved_columns), documents_df.drop(*reserved_columns)
    )
    assert_same_rows(
        stored_df.select("doc_id", "size"),
        [(i, len((text or "").encode()) + 8) for i, text, _ in EDGE_CASE_ROWS],
    )
    with pytest.raises(FileExistsError):
        ShardedCorpus.create(documents_df, str(tmp_path), 2)


def test_reshard_handles_empty_corpus(spark, tmp_path):
    shards = ShardedCorpus.create(corpus(spark, []), str(tmp_path), 2)
    assert shards.reshard(shards.even_capacities(3)).moved_bytes == 0
    assert shards.read().isEmpty() and shards.read().columns == [
        "doc_id",
        "text",
        "source",
        "size",
        "shard",
        "slot",
    ]
