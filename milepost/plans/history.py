"""Reconstruct the history lost by full refreshes, using the snapshots of all retained runs.

Most records do not change between runs, so snapshots are first reduced to their changes. Window functions
then process at most one row per record and run, regardless of duplicates in the raw data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.entities import CRM_DEALS, PM_TASKS
from milepost.functions.classify import STATUS_DATES, implementation_status, presence
from milepost.operators.joins import enrich, many_to_many_join, union_all
from milepost.operators.snapshots import pair_consecutive_snapshots
from milepost.plans import silver
from milepost.plans.milestones import pivot_milestone_dates, with_milestone_type
from milepost.plans.refresh import raw_inputs
from milepost.plans.silver import SilverTable
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse

DEAL_HISTORY_TABLE = "silver/crm_deal_history"
TRACKED_DEAL_COLUMNS = ("company_id", "closedate", "amount", "daily_routes")


def _detect_changes(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record and run in which the record was added, removed or changed."""
    return pair_consecutive_snapshots(raw, columns).filter(
        "now IS DISTINCT FROM before"
    )


def build_change_feed(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the records added, removed or changed in `columns` since the previous run, per run and id."""
    changed_columns_sql = ", ".join(
        f"if(now.`{name}` <=> before.`{name}`, NULL, '{name}')" for name in columns
    )
    return (
        _detect_changes(raw, columns)
        .filter("previous_run IS NOT NULL")
        .selectExpr(
            "run",
            "id",
            "previous_run",
            "CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
            f"if(before IS NULL OR now IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        )
    )


def build_version_history(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per id and maximal range of consecutive runs with `columns` unchanged."""
    history_window = Window.partitionBy("id").orderBy("run")
    value_exprs = [f"now.`{name}`" for name in columns]
    return (
        _detect_changes(raw, columns)
        .withColumns(
            {
                "version_no": F.count("now").over(history_window),
                "to_run": F.lead("run").over(history_window),
            }
        )
        .filter("now IS NOT NULL")
        .selectExpr(
            "id",
            "version_no",
            "run AS from_run",
            "to_run",
            "to_run IS NULL AS is_current",
            *value_exprs,
        )
    )


def count_status_transitions(raw_tasks: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count status transitions per run, comparing each task with its last known status."""
    # If a task reappears after a gap, take its last known state from the change that removed it.
    last_known_state = F.coalesce(
        "before", F.lag("before").over(Window.partitionBy("id").orderBy("run"))
    )
    counts = (
        _detect_changes(raw_tasks, ["status_id", "close_date"])
        .withColumn("before", last_known_state)
        .filter(
            "before IS NOT NULL AND now IS NOT NULL AND before.status_id IS DISTINCT FROM now.status_id"
        )
        .groupBy(
            "run",
            F.expr("before.status_id AS from_status_id"),
            F.expr("now.status_id AS to_status_id"),
        )
        .agg(
            F.count("*").alias("tasks"),
            F.expr(
                "count_if(before.close_date IS NOT NULL AND now.close_date IS NULL) AS reopened"
            ),
        )
    )
    state_lookups = [
        (
            statuses.selectExpr(
                f"status_id AS {side}_status_id", f"status_state AS {side}_state"
            ),
            f"{side}_status_id",
        )
        for side in ("from", "to")
    ]
    return enrich(counts, state_lookups).select(
        "run",
        "from_status_id",
        "to_status_id",
        "from_state",
        "to_state",
        "tasks",
        "reopened",
    )


def _resolve_as_of_runs(raw_dfs: Mapping[SilverTable, DataFrame]) -> DataFrame:
    """For each task run (`as_of_run`), return one column per table with its latest run at or before that run."""
    runs = union_all(
        raw.select("run", F.lit(table.entity.name).alias("name"))
        for table, raw in raw_dfs.items()
    )
    entity_names = [table.entity.name for table in raw_dfs]
    run_list_exprs = [
        F.expr(f"collect_list(run) FILTER (WHERE name = '{name}') AS {name}")
        for name in entity_names
    ]
    runs_by_entity = runs.distinct().agg(*run_list_exprs)
    return runs_by_entity.withColumn("as_of_run", F.explode(PM_TASKS.name)).selectExpr(
        "as_of_run",
        *(
            f"array_max(filter({name}, run -> run <= as_of_run)) AS {name}"
            for name in entity_names
        ),
    )


def build_status_history(raw_dfs: Mapping[SilverTable, DataFrame]) -> DataFrame:
    """Count journey rows and deals per implementation status as of each task run.

    All runs are evaluated in one query plan. Deals and PM companies are counted per CRM company and the counts
    are multiplied, which avoids generating the individual journey rows.
    """
    as_of_runs = materialize(_resolve_as_of_runs(raw_dfs), "runs-in-force")

    def load_snapshots(table: SilverTable, *columns: str) -> DataFrame:
        runs = as_of_runs.select("as_of_run", F.col(table.entity.name).alias("run"))
        snapshots = many_to_many_join(
            table.per_run(raw_dfs[table], *columns),
            runs,
            "run",
            left_key=columns,
            right_key="as_of_run",
        )
        return snapshots.filter("as_of_run IS NOT NULL").drop("run")

    crm_keys = ["crm_company_id", "as_of_run"]
    pm_keys = ["pm_company_id", "as_of_run"]
    tasks = with_milestone_type(
        load_snapshots(silver.TASKS, "pm_company_id", "task_title", "completed_at")
    )
    milestone_columns = [
        column for column in STATUS_DATES.values() if column != "close_date"
    ]
    progress = (
        load_snapshots(silver.PM_COMPANIES, "pm_company_id", "crm_company_id")
        .join(pivot_milestone_dates(tasks, pm_keys), pm_keys, "left")
        .groupBy(*crm_keys, *(presence(column) for column in milestone_columns))
        .agg(F.count("*").alias("companies"))
        .join(
            load_snapshots(silver.CRM_COMPANIES, "crm_company_id"),
            crm_keys,
            "left_semi",
        )
        .withColumn(
            "rows_per_deal",
            F.col("companies") * F.sum("companies").over(Window.partitionBy(*crm_keys)),
        )
    )
    deal_counts = (
        load_snapshots(silver.DEALS, "crm_company_id", "close_date")
        .groupBy(*crm_keys, presence("close_date"))
        .agg(F.count("*").alias("deals"))
    )
    return (
        deal_counts.join(progress, crm_keys, "left")
        .groupBy(
            *deal_counts.columns, implementation_status().alias("implementation_status")
        )
        .agg(F.coalesce(F.sum("rows_per_deal"), F.lit(1)).alias("rows_per_deal"))
        .groupBy(F.col("as_of_run").alias("run"), "implementation_status")
        .agg(
            F.expr("sum(deals * rows_per_deal) AS journey_rows"),
            F.sum("deals").alias("deals"),
        )
    )


def task_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, changed and removed tasks by comparing consecutive full snapshots."""
    tracked_columns = [
        name
        for name in PM_TASKS.fields
        if name not in ("id", "updated_at", "is_archived")
    ]
    return build_change_feed(
        InputTables(spark, data_dir).raw(PM_TASKS), tracked_columns
    ).withColumnRenamed("id", "task_id")


def deal_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each deal's company, close date, amount and fleet size."""
    history = build_version_history(
        InputTables(spark, data_dir).raw(CRM_DEALS), TRACKED_DEAL_COLUMNS
    )
    return Warehouse(spark, warehouse_dir).replace(
        DEAL_HISTORY_TABLE, history.withColumnRenamed("id", "deal_id")
    )


def task_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count task status transitions between runs, including reopened tasks."""
    tables = InputTables(spark, data_dir)
    return count_status_transitions(
        tables.raw(PM_TASKS), silver.TASK_STATUSES.load(tables)
    )


def journey_status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill journey status counts for every retained run so they can be charted over time."""
    return build_status_history(
        raw_inputs(InputTables(spark, data_dir), silver.JOURNEY_TABLES)
    )
