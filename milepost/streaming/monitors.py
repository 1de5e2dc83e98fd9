"""Stateful Structured Streaming jobs: a task version log and two streaming aggregations.

Every run repeats old records and an old run can arrive last, so lateness is unbounded and none of
these jobs uses a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.entities import PM_TASKS
from milepost.functions.times import period_start
from milepost.operators.layout import deduplicate_within_batches
from milepost.operators.snapshots import drop_null_ids, live
from milepost.plans.milestones import filter_milestone_tasks, with_milestone_type
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse
from milepost.streaming.running import cached, replay

WEEKLY_COMPLETIONS_TABLE = "gold/weekly_milestone_completions"
API_ERRORS_TABLE = "gold/api_error_windows"

_VERSION_COLUMNS = (
    "id",
    "updated_at",
    "is_archived",
    "status_id",
    "assigned_user_id",
    "close_date",
)


def first_sightings(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it."""
    return deduplicate_within_batches(rows).dropDuplicates()


def task_versions(raw_tasks: DataFrame) -> DataFrame:
    """Return each task's distinct versions by update time, archived flag, status, assignee and close date."""
    versions = (
        drop_null_ids(raw_tasks)
        .select(*_VERSION_COLUMNS)
        .fillna({"is_archived": False})
    )
    return first_sightings(versions.withColumnRenamed("id", "task_id"))


def weekly_completions(raw_tasks: DataFrame) -> DataFrame:
    """Count distinct completed tasks and their distinct companies per week and milestone type.

    Streaming queries do not support distinct aggregations, so the task and company IDs are unpivoted
    into separate rows, deduplicated and then counted.
    """
    completed = (
        live(raw_tasks)
        .filter("close_date IS NOT NULL")
        .withColumnRenamed("name", "task_title")
    )
    unpivoted_ids = F.expr(
        "stack(2, 'task', id, 'company', assigned_company_id) AS (kind, name)"
    )
    return (
        filter_milestone_tasks(with_milestone_type(completed))
        .select(
            period_start("close_date", "week").alias("week_start"),
            "milestone_type",
            unpivoted_ids,
        )
        .filter("name IS NOT NULL")
        .transform(first_sightings)
        .groupBy("week_start", "milestone_type")
        .agg(
            F.expr("count_if(kind = 'task') AS tasks"),
            F.expr("count_if(kind = 'company') AS companies"),
        )
    )


def api_error_windows(
    responses: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Aggregate response, rate-limit and error metrics per resource and sliding window over `fetched_at`."""
    return responses.groupBy(
        "resource", F.window("fetched_at", length, slide)["start"].alias("window_start")
    ).agg(
        F.count("*").alias("responses"),
        F.expr("count_if(status = 429) AS rate_limited"),
        F.expr("count_if(status >= 500) AS server_errors"),
        F.expr("count_if(status >= 400) / count(*) AS error_share"),
    )


def append_to_log(rows: DataFrame, log_dir: str) -> DataStreamWriter:
    """Build a writer that appends a stream to a Parquet directory with exactly-once semantics."""
    return rows.writeStream.format("parquet").option("path", str(log_dir))


def build_upsert_writer(
    agg_df: DataFrame, warehouse: Warehouse, table: str, num_key_cols: int = 2
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate's updated rows, keyed on the first `num_key_cols` columns."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), warehouse.release() as release:
            release.upsert(table, batch_df, agg_df.columns[:num_key_cols])

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _replay_aggregation(
    aggregate: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    warehouse: Warehouse,
    table: str,
) -> DataFrame:
    replay(
        lambda stream: build_upsert_writer(aggregate(stream), warehouse, table), rows
    )
    stored_df = warehouse.read_state(table)
    return aggregate(rows.limit(0)) if stored_df is None else stored_df


def stream_task_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay task snapshots into a new deduplicated version log and return the log."""
    raw = InputTables(spark, data_dir).raw(PM_TASKS).select("run", *_VERSION_COLUMNS)
    log_dir = create_scratch_folder(spark, "task-versions")
    replay(lambda tasks: append_to_log(task_versions(tasks), log_dir), raw)
    return spark.read.schema(task_versions(raw).schema).parquet(log_dir)


def stream_milestone_completions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the raw tasks as a stream and return the weekly milestone completion counts."""
    columns = ("id", "run", "is_archived", "assigned_company_id", "name", "close_date")
    raw = InputTables(spark, data_dir).raw(PM_TASKS).select(*columns)
    return _replay_aggregation(
        weekly_completions,
        raw,
        Warehouse(spark, warehouse_dir),
        WEEKLY_COMPLETIONS_TABLE,
    )


def stream_api_error_windows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the response log as a stream and return the rate-limit and error metrics for all windows."""
    responses = (
        InputTables(spark, data_dir)
        .responses()
        .select("response_id", "resource", "fetched_at", "status")
    )
    return _replay_aggregation(
        api_error_windows, responses, Warehouse(spark, warehouse_dir), API_ERRORS_TABLE
    )
