"""Watermarks: the latest modification timestamp extracted for each PM entity.

Watermarks never decrease. An entity without one defaults to a week before its first non-empty run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.entities import TEXT, Entity, to_ddl
from milepost.functions.paths import parent_folder
from milepost.functions.text import null_if_empty
from milepost.functions.times import days, parse_time, run_time
from milepost.operators.joins import union_all, null_safe_anti_join
from milepost.operators.layout import create_string_df
from milepost.operators.paging import is_offset_paged, extract_page_records
from milepost.plans.pm_extract import (
    EndpointsFailed,
    PageReader,
    extract_pm,
    landing_name,
    read_pages,
)
from milepost.sources.landing import LandedRun, LandingZone
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse

WATERMARKS_TABLE = "state/sync_marks"
RUN_LOG_TABLE = "state/landed_runs"
INITIAL_LOOKBACK_DAYS = 7
_RUN_KEY = ["entity", "run"]

# Field names that may hold a record's modification timestamp, in order of precedence.
TIME_KEYS = ("updated_at", "updatedAt", "modifiedAt")
_TIME_FIELDS = to_ddl(dict.fromkeys(TIME_KEYS, TEXT))


def default_watermark(run: Column | str) -> Column:
    return run_time(run) - days(INITIAL_LOOKBACK_DAYS)


def parse_record_timestamp(record: Column) -> Column:
    """Parse the record's first non-empty `TIME_KEYS` field; return null if that value cannot be parsed."""
    return parse_time(F.coalesce(*(null_if_empty(record[key]) for key in TIME_KEYS)))


def load_watermarks(state: Warehouse, initial_watermarks: DataFrame) -> DataFrame:
    """Load the stored watermarks, falling back to `initial_watermarks` if none exist yet."""
    stored = state.read_state(WATERMARKS_TABLE)
    return initial_watermarks if stored is None else stored


def merge_watermarks(watermarks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return `records`, `previous_mark` and `new_mark` for each entity with a watermark or records in `responses`."""
    entity_stats = (
        extract_page_records(responses.filter(is_offset_paged()), _TIME_FIELDS)
        .groupBy("resource", "run")
        .agg(
            F.count("*").alias("records"),
            F.max(parse_record_timestamp(F.col("record"))).alias("newest"),
        )
        .groupBy(landing_name("resource").alias("entity"))
        .agg(
            F.sum("records").alias("records"),
            F.max("newest").alias("newest"),
            F.min("run").alias("run"),
        )
    )
    return watermarks.join(entity_stats, "entity", "full").select(
        "entity",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.col("updated_after").alias("previous_mark"),
        F.greatest(
            "newest", F.coalesce("updated_after", default_watermark("run"))
        ).alias("new_mark"),
    )


def advance_watermarks(
    responses: DataFrame, state: Warehouse, initial_watermarks: DataFrame
) -> DataFrame:
    """Upsert the result of `merge_watermarks` into the stored watermarks and return it."""
    merged = materialize(
        merge_watermarks(load_watermarks(state, initial_watermarks), responses), "marks"
    )
    state.replace(
        WATERMARKS_TABLE, merged.selectExpr("entity", "new_mark AS updated_after")
    )
    return merged


def compute_run_watermarks(landed_lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each landed run's folder, record count and resulting entity watermark (`mark_after`)."""
    max_updated_at = F.max(
        parse_record_timestamp(F.from_json("line_text", _TIME_FIELDS))
    )
    run_stats = landed_lines.groupBy(
        "entity", "run", parent_folder("source_file").alias("folder")
    ).agg(F.count("*").alias("records"), max_updated_at.alias("newest"))
    cumulative_window = Window.partitionBy("entity").orderBy("run")
    start_watermark = F.coalesce(
        "updated_after", default_watermark(F.min("run").over(cumulative_window))
    )
    new_watermark = F.greatest(start_watermark, F.max("newest").over(cumulative_window))
    return run_stats.join(watermarks, "entity", "left").select(
        "entity", "run", "folder", "records", new_watermark.alias("mark_after")
    )


def sync_pm(
    responses: DataFrame,
    zone: LandingZone,
    state: Warehouse,
    initial_watermarks: DataFrame,
    endpoints: Sequence[Entity] | None = None,
    read: PageReader = read_pages,
) -> DataFrame:
    """Run the restartable PM extraction: write data, then commit markers, then watermarks. Return the run log.

    Pending work is derived from storage alone. A run with no commit marker or log entry is landed from scratch,
    and a committed run missing from the log advances the watermarks, so an interruption at any point causes
    no data loss or duplication. Logged runs that have since been archived are not landed again.
    If some endpoints fail, the rest complete and update their watermarks before `EndpointsFailed` is raised.
    """
    run_log = state.read_state(RUN_LOG_TABLE)
    completed_runs = _build_run_table(zone, zone.published_runs("pm"))
    if run_log is not None:
        completed_runs = completed_runs.unionByName(
            run_log.select(completed_runs.columns)
        )
    pending = null_safe_anti_join(
        responses.withColumn("entity", landing_name("resource")),
        completed_runs,
        _RUN_KEY,
    )
    extraction = extract_pm(pending.drop("entity"), zone, endpoints, read)

    unlogged_runs = _find_unlogged_runs(zone, run_log)
    watermarks = load_watermarks(state, initial_watermarks)
    log_entries = materialize(
        compute_run_watermarks(zone.read_runs(unlogged_runs), watermarks), "run-log"
    )
    candidate_watermarks = watermarks.unionByName(
        log_entries.selectExpr("entity", "mark_after AS updated_after")
    )
    state_tables = state.replace_all(
        {
            WATERMARKS_TABLE: candidate_watermarks.groupBy("entity").agg(
                F.max("updated_after").alias("updated_after")
            ),
            RUN_LOG_TABLE: (
                log_entries if run_log is None else union_all([run_log, log_entries])
            ),
        }
    )
    if extraction.errors:
        raise EndpointsFailed(extraction.errors)
    return state_tables[RUN_LOG_TABLE]


def _build_run_table(zone: LandingZone, runs: Sequence[LandedRun]) -> DataFrame:
    return create_string_df(
        zone.spark,
        entity=[landed.entity for landed in runs],
        run=[landed.run for landed in runs],
    )


def _find_unlogged_runs(
    zone: LandingZone, run_log: DataFrame | None
) -> list[LandedRun]:
    """Return committed runs missing from the log. The log outlives the landed runs, so it is joined, not collected."""
    published_runs = zone.published_runs("pm")
    if run_log is None:
        return published_runs
    unlogged_keys = set(
        _build_run_table(zone, published_runs)
        .join(run_log, _RUN_KEY, "left_anti")
        .collect()
    )
    return [
        landed
        for landed in published_runs
        if (landed.entity, landed.run) in unlogged_keys
    ]


def advance_sync_marks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge each PM entity's latest modification timestamp into the stored watermarks."""
    tables = InputTables(spark, data_dir)
    return advance_watermarks(
        tables.responses(), Warehouse(spark, warehouse_dir), tables.sync_marks()
    )
