"""Recovery drills: inject a failure at a job's most vulnerable point, restart it and report what readers saw.

The drills run in scratch directories on the cluster's own shared storage, verifying that its list and
rename semantics allow the jobs to recover.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.entities import PM_LISTS
from milepost.functions.paths import original_path
from milepost.functions.text import null_safe_isin
from milepost.operators.joins import union_all
from milepost.operators.layout import create_string_df
from milepost.plans import refresh, silver
from milepost.plans.landing import with_committed
from milepost.plans.marks import WATERMARKS_TABLE, RUN_LOG_TABLE, sync_pm
from milepost.plans.pm_extract import (
    EndpointsFailed,
    PageReader,
    landing_name,
    of_endpoints,
    read_pages,
    resources_in,
)
from milepost.sources.landing import LandedRun, LandingZone
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Notes, Warehouse


class SimulatedCrash(Exception):
    """Simulates an application crash that aborts a job without cleanup."""


class CrashingLandingZone(LandingZone):
    """Crashes the job after writing the last run's data but before writing its commit marker."""

    _last_run: LandedRun | None = None

    def stage_runs(
        self, source: str, records: DataFrame, staging: str
    ) -> dict[LandedRun, str]:
        staged_runs = super().stage_runs(source, records, staging)
        self._last_run = max(staged_runs, default=None)
        return staged_runs

    def commit(self, run: LandedRun) -> None:
        if run == self._last_run:
            raise SimulatedCrash(run.folder)
        super().commit(run)


class CrashingWarehouse(Warehouse):
    """Crashes the job after writing every gold table except the milestone fact table."""

    def write_version(
        self, table: str, version: str, rows: DataFrame, notes: Notes
    ) -> DataFrame:
        if table == refresh.FACT_MILESTONES:
            raise SimulatedCrash(table)
        return super().write_version(table, version, rows, notes)


def pm_extract_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the PM extraction between a run's write and its commit, restart it and report the landed runs."""
    tables = InputTables(spark, data_dir)
    zone = LandingZone(spark)
    warehouse = Warehouse(spark)
    with suppress(SimulatedCrash):
        sync_pm(
            tables.responses(),
            CrashingLandingZone(spark, zone.files.location),
            warehouse,
            tables.sync_marks(),
        )
    run_log = sync_pm(tables.responses(), zone, warehouse, tables.sync_marks())
    return with_committed(run_log, zone).select(
        "entity", "run", "folder", "records", "committed", "mark_after"
    )


def pm_extract_isolation(
    spark: SparkSession, data_dir: str, faulty_resource: str = PM_LISTS.resource
) -> DataFrame:
    """Inject a fault into one PM endpoint, rerun without the fault and report each entity's state after each pass."""
    tables = InputTables(spark, data_dir)
    zone = LandingZone(spark)
    warehouse = Warehouse(spark)
    resources = create_string_df(
        spark, resource=resources_in(of_endpoints(tables.responses()))
    )

    def read_with_fault(responses: DataFrame) -> DataFrame:
        fault = F.when(
            F.col("resource") == faulty_resource,
            F.raise_error("the drill's deliberate error"),
        )
        return read_pages(responses).withColumn(
            "failed", fault.otherwise(F.col("failed"))
        )

    def run_extraction(phase: str, page_reader: PageReader) -> DataFrame:
        errors = {}
        previous_runs = set(zone.published_runs("pm"))
        try:
            sync_pm(
                tables.responses(),
                zone,
                warehouse,
                tables.sync_marks(),
                read=page_reader,
            )
        except EndpointsFailed as exc:
            errors = exc.errors
        run_counts = _count_records_per_run(
            zone, warehouse.read_state(RUN_LOG_TABLE), previous_runs
        )
        has_error = null_safe_isin(F.col("resource"), list(errors))
        metrics = (
            F.count_distinct("run").alias("committed_runs"),
            F.sum("records").alias("records"),
        )
        summary_df = (
            resources.select(
                landing_name("resource").alias("entity"), has_error.alias("raised")
            )
            .join(run_counts.groupBy("entity").agg(*metrics), "entity", "left")
            .join(
                warehouse.read_state(WATERMARKS_TABLE).withColumnRenamed(
                    "updated_after", "mark"
                ),
                "entity",
                "left",
            )
        )
        return materialize(
            summary_df.fillna(0).select(F.lit(phase).alias("phase"), "*"), "isolation"
        )

    return run_extraction("faulty", read_with_fault).union(
        run_extraction("repaired", read_pages)
    )


def _count_records_per_run(
    zone: LandingZone, run_log: DataFrame, previous_runs: Collection[LandedRun]
) -> DataFrame:
    """Return the `entity`, `run` and number of readable `records` for each committed PM run after a pass.

    New runs use the run log, since the pass has just read them back to log them. Previous runs are reread, because
    their log entries would not show whether the pass dropped or duplicated any of their records.
    """
    committed_runs = zone.published_runs("pm")
    new_folders = [
        original_path(run.folder) for run in committed_runs if run not in previous_runs
    ]
    logged_counts = run_log.filter(F.col("folder").isin(new_folders)).select(
        "entity", "run", "records"
    )
    previous_records = zone.read_runs(
        run for run in committed_runs if run in previous_runs
    )
    return logged_counts.union(previous_records.groupBy("entity", "run").count())


def warehouse_refresh_restart(
    spark: SparkSession, data_dir: str, new_runs_from: str = "20250630"
) -> DataFrame:
    """Report journey status counts before a refresh, after a crash partway through gold, and after recovery.

    The warehouse is seeded with the runs that sort before `new_runs_from`; the refresh loads the rest.
    """
    raw_dfs = refresh.raw_inputs(InputTables(spark, data_dir), silver.JOURNEY_TABLES)
    warehouse = Warehouse(spark)
    initial_dfs = {
        table: df.filter(F.col("run") < new_runs_from) for table, df in raw_dfs.items()
    }
    refresh.refresh_silver(initial_dfs, warehouse)
    refresh.refresh_gold(warehouse)
    journeys = {"before": refresh.stored_journey(warehouse)}

    with suppress(SimulatedCrash):
        crashing_warehouse = CrashingWarehouse(spark, warehouse.location)
        refresh.refresh_silver(raw_dfs, crashing_warehouse)
        refresh.refresh_gold(crashing_warehouse)
    journeys["stopped"] = refresh.stored_journey(warehouse)

    refresh.catch_up_gold(warehouse)
    journeys["after"] = refresh.stored_journey(warehouse)
    return (
        union_all(
            journey.withColumn("phase", F.lit(phase))
            for phase, journey in journeys.items()
        )
        .groupBy("phase", "implementation_status")
        .agg(
            F.count("*").alias("journey_rows"),
            F.count_distinct("deal_id").alias("deals"),
        )
    )
