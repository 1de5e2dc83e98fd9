"""Test how much data a streaming refresh copies, decodes and shuffles."""

import pyarrow.parquet as pq
import pytest

from milepost.operators import layout, snapshots
from milepost.sources.scratch import scratch_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    collect_tuples,
    utc,
)


def task(run, id, name=None, day=1):
    return {"id": id, "run": run, "name": name, "updated_at": utc(f"2025-01-{day:02d}")}


@pytest.mark.parametrize(
    "broadcast_bytes, aggregated_ids", [(1000, "aabb"), (-1, "aabbcd")]
)
def test_aggregates_only_duplicate_ids_when_broadcastable(
    spark, monkeypatch, broadcast_bytes, aggregated_ids
):
    expected_rows = [
        ("a", 2, None),
        ("b", 1, False),
        ("c", 1, False),
        ("d", None, None),
    ]
    dropped_rows = [("a", 1, False), ("b", 1, False), ("c", 2, True), (None, 1, False)]
    input_df = make_df(
        spark,
        "id string, version int, is_archived boolean",
        expected_rows + dropped_rows,
    )
    agg_inputs, original_fn = [], snapshots.newest
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        snapshots,
        "newest",
        lambda df, *args: agg_inputs.append(df) or original_fn(df, *args),
    )
    with scratch_tables(spark, "repeated-ids") as store:
        assert_same_rows(
            snapshots.build_snapshot_from_materialized(input_df, store), expected_rows
        )
        assert_same_rows(agg_inputs[0].select("id"), list(zip(aggregated_ids)))
