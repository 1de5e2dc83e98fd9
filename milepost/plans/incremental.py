"""Load tasks incrementally from deltas instead of full snapshots.

A snapshot represents a delete by omitting the record. A delta cannot, so archived rows are treated as
soft deletes: they are stored like any other row and filtered out on read. Incoming rows are compared with
the stored ids and timestamps only, and just the new or more recent rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.entities import PM_TASKS, Entity
from milepost.functions.times import run_time
from milepost.operators.snapshots import (
    latest_run_id,
    drop_null_ids,
    filter_latest_run,
    live,
    newest,
)
from milepost.plans import silver
from milepost.plans.marks import default_watermark
from milepost.sources.scratch import scratch_tables
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse

MERGED_TASKS_TABLE = "silver/pm_tasks_merged"


def get_changes_since_watermark(
    raw: DataFrame, entity: Entity, watermarks: DataFrame, *columns: str
) -> DataFrame:
    """Return each record's latest row in the latest run, archived or not, if modified after the entity's watermark."""
    stored_watermark = (
        watermarks.filter(F.col("entity") == entity.landing_name)
        .select(F.max("updated_after"))
        .scalar()
    )
    watermark = F.coalesce(stored_watermark, default_watermark(latest_run_id(raw)))
    # Safe to filter before deduplicating: a record's latest row is past the watermark iff any of its rows is.
    changed = drop_null_ids(filter_latest_run(raw)).filter(
        F.col("updated_at") > watermark
    )
    return newest(changed.drop("run"), ["id"], columns)


def deduplicate_deltas(deltas: DataFrame) -> DataFrame:
    """Keep the latest raw row per id; timestamp ties go to the earlier run, as if runs were applied in order."""
    tiebreaker = -F.unix_seconds(run_time("run"))
    other_columns = [
        name for name in deltas.columns if name not in ("id", "updated_at")
    ]
    candidates = drop_null_ids(deltas).select(
        "id", "updated_at", tiebreaker.alias("earliness"), *other_columns
    )
    return newest(candidates, ["id"], deltas.columns)


def upsert(warehouse: Warehouse, table: str, deltas: DataFrame) -> DataFrame:
    """Upsert deltas into a table; readers see the previous version until the merge completes.

    A row replaces an existing one only if its `updated_at` is strictly greater, so the merge is idempotent.
    """
    target = warehouse.read_state(table)
    updates = deduplicate_deltas(deltas)
    with scratch_tables(
        warehouse.spark, "delta"
    ) as write_scratch, warehouse.release() as release:
        if target is not None:
            joined = updates.join(
                target.select("id", F.struct("updated_at").alias("stored")),
                "id",
                "left",
            )
            updates = write_scratch(
                joined.filter("stored IS NULL OR struct(updated_at) > stored").drop(
                    "stored"
                )
            )
        return release.upsert(table, updates, ["id"])


def tasks_changed_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delta for an incremental load: tasks modified after the stored watermark."""
    tables = InputTables(spark, data_dir)
    detail_columns = ("pm_company_id", "task_title", "task_status_id", "completed_at")
    raw_columns = (
        "id",
        "updated_at",
        "is_archived",
        *silver.TASKS.inputs(*detail_columns),
    )
    changed = get_changes_since_watermark(
        tables.raw(PM_TASKS), PM_TASKS, tables.sync_marks(), *raw_columns
    )
    return changed.select(
        *silver.TASKS.expressions("task_id", "updated_at"),
        F.expr("is_archived IS TRUE AS is_archived"),
        *silver.TASKS.expressions(*detail_columns),
    )


def tasks_incremental_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert runs into the task table, treating archiving as a soft delete, and return the active tasks.

    Earlier runs are backfilled in a single merge. The latest run is then merged separately, the same way
    future runs will be.
    """
    raw = InputTables(spark, data_dir).raw(PM_TASKS)
    warehouse = Warehouse(spark, warehouse_dir)
    upsert(warehouse, MERGED_TASKS_TABLE, raw.filter(F.col("run") < latest_run_id(raw)))
    merged = upsert(warehouse, MERGED_TASKS_TABLE, filter_latest_run(raw))
    detail_columns = (
        "updated_at",
        "pm_company_id",
        "task_title",
        "task_status_id",
        "assigned_user_id",
        "completed_at",
    )
    return live(merged).select(
        F.col("id").alias("task_id"),
        F.col("run").alias("source_run"),
        *silver.TASKS.expressions(*detail_columns),
    )
