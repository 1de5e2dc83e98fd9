"""Deduplicate raw tables containing multiple full-load runs into snapshots with one row per record.

A raw table has the columns `id` and `run`. Its other columns, starting with the modification time, are
ordered by sort precedence, which determines the latest row among duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.layout import is_broadcastable
from milepost.sources.scratch import Store

# Number of consecutive runs per record that are pivoted into one aggregation group.
RUNS_PER_BLOCK = 6

_RUN_HINT = "latest_run_hint"


def _get_tiebreak_columns(
    rows: DataFrame, keys: Sequence[str], output_columns: Sequence[str]
) -> list[str]:
    """Return the non-key columns up to the last output column. Later columns cannot affect the result."""
    sort_columns = [name for name in rows.columns if name not in keys]
    while sort_columns and sort_columns[-1] not in output_columns:
        sort_columns.pop()
    return sort_columns


def newest(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by the non-key columns (left to right, nulls lowest).

    Partial aggregation collapses duplicates before the shuffle, however many there are. Columns after
    the last requested one are not read.
    """
    columns = list(columns or rows.columns)
    sort_columns = _get_tiebreak_columns(rows, keys, columns)
    if not sort_columns:
        return rows.select(*keys).distinct().select(*columns)
    latest_df = rows.groupBy(*keys).agg(F.max(F.struct(*sort_columns)).alias("newest"))
    return latest_df.select(
        *(name if name in keys else f"newest.{name}" for name in columns)
    )


def with_run_hint(raw_df: DataFrame, run: str) -> DataFrame:
    """Record the table's likely latest run, such as that of its newest folder, in the column metadata."""
    return raw_df.withMetadata("run", {_RUN_HINT: run})


def latest_run_id(raw_df: DataFrame) -> Column:
    """Return the table's latest run id as a scalar subquery, which is null for an empty table.

    Runs before the hinted run are skipped only if a row exists at or after it. A hint invalidated by an
    empty folder or a later filter therefore costs time but never changes the result.
    """
    hint = raw_df.schema["run"].metadata.get(_RUN_HINT)
    if (
        hint
        and not (
            recent_df := raw_df.select("run").filter(F.col("run") >= hint)
        ).isEmpty()
    ):
        raw_df = recent_df
    return raw_df.select(F.max("run")).scalar()


def filter_latest_run(raw_df: DataFrame) -> DataFrame:
    """Return all rows of the latest run. The filter is pushed down, so the scan skips other runs' files."""
    return raw_df.filter(F.col("run") == latest_run_id(raw_df))


def drop_null_ids(rows: DataFrame) -> DataFrame:
    return rows.filter("id IS NOT NULL")


def is_archived(rows: DataFrame) -> Column:
    """Return a predicate for archived rows. A missing or null flag counts as not archived."""
    return F.expr("is_archived IS TRUE" if "is_archived" in rows.columns else "false")


def live(rows: DataFrame) -> DataFrame:
    """Return the rows that have a non-null id and are not archived."""
    return drop_null_ids(rows).filter(~is_archived(rows))


def build_snapshot(run_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest non-archived row per id within one run, even if a newer archived duplicate exists."""
    return newest(live(run_df).drop("run"), ["id"], columns)


def build_snapshot_from_materialized(run_df: DataFrame, store: Store) -> DataFrame:
    """Like `build_snapshot`, but for stored or cached input: rows with a unique id are not sorted or shuffled.

    Ids are counted by hash; a collision only sends more rows through the aggregation. If there are too
    many duplicate ids to broadcast, all rows are aggregated.
    """
    live_df = live(run_df).drop("run")
    hashed_df = live_df.withColumn("_id_hash", F.xxhash64("id"))
    dup_hashes = store(
        hashed_df.groupBy("_id_hash").count().filter("count > 1").select("_id_hash")
    )
    if not is_broadcastable(dup_hashes):
        return build_snapshot(live_df)
    unique_df, duplicates_df = (
        hashed_df.join(F.broadcast(dup_hashes), "_id_hash", how).select(
            *live_df.columns
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(build_snapshot(duplicates_df))


def build_current_snapshot(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Build the snapshot of the latest run. An empty snapshot does not fall back to an older run."""
    return build_snapshot(filter_latest_run(raw_df), *columns)


def build_all_snapshots(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Build the snapshot of every run, with one row per `id` and `run`."""
    return newest(live(raw_df), ["id", "run"], columns)


def retained_run_ids(raw_df: DataFrame) -> Column:
    """Return the table's sorted run ids as a scalar subquery.

    The number of runs is bounded by the schedule and the retention period, regardless of data volume.
    """
    return (
        raw_df.select("run")
        .distinct()
        .agg(F.sort_array(F.collect_list("run")))
        .scalar()
    )


def pair_consecutive_snapshots(
    raw_df: DataFrame, columns: Sequence[str], runs_per_block: int = RUNS_PER_BLOCK
) -> DataFrame:
    """Pair each record's `columns` in a `run` (struct `now`) with those in the `previous_run` (struct `before`).

    A struct is null if the record is absent from that snapshot; rows where both are null are dropped. A
    single aggregation deduplicates a block of runs and pivots them into columns, avoiding the second
    shuffle a window would need. Blocks overlap: a block's last run is also at offset 0 of the next block.
    """
    run_ids = retained_run_ids(raw_df)
    sort_columns = _get_tiebreak_columns(raw_df, ["id", "run"], columns)
    tie_breakers = [name for name in sort_columns if name not in columns]

    def get_snapshot_at(offset: int) -> Column:
        row = F.expr(
            f"max(row) FILTER (WHERE place = block * {runs_per_block:d} + {offset})"
        )
        return (row.dropFields(*tie_breakers) if tie_breakers else row).alias(
            f"seat_{offset}"
        )

    blocks_expr = (
        f"sequence((place - 1) div {runs_per_block:d}, place div {runs_per_block:d})"
    )
    adjacent_pairs = ", ".join(
        f"{offset}, seat_{offset}, seat_{offset + 1}"
        for offset in range(runs_per_block)
    )
    index = F.expr(f"int(block * {runs_per_block:d} + seat)")
    return (
        live(raw_df)
        .select(
            "id",
            F.array_position(run_ids, F.col("run")).alias("place"),
            F.struct(*sort_columns).alias("row"),
        )
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .groupBy("id", "block")
        .agg(*map(get_snapshot_at, range(runs_per_block + 1)))
        .selectExpr(
            "id",
            "block",
            f"stack({runs_per_block:d}, {adjacent_pairs}) AS (seat, before, now)",
        )
        .filter("before IS NOT NULL OR now IS NOT NULL")
        .select(
            "id",
            F.get(run_ids, index).alias("run"),
            F.get(run_ids, index - 1).alias("previous_run"),
            "before",
            "now",
        )
        .filter("run IS NOT NULL")
    )
