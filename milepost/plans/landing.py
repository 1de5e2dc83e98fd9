"""Landing zone jobs: publish runs and load them back as raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.entities import PM_TASKS, RAW_ENTITIES, Entity
from milepost.functions.json_values import to_json_line
from milepost.functions.paths import original_path, parent_folder
from milepost.functions.text import null_safe_isin
from milepost.functions.times import parse_time
from milepost.operators.joins import union_all
from milepost.operators.layout import spread
from milepost.sources.archive import archived_path, restore
from milepost.sources.landing import LandedRun, LandingZone
from milepost.sources.raw import (
    MAX_BAD_LINES,
    enforce_error_budget,
    select_valid_rows,
    parse_lines,
    register_tables_with_undeclared_fields,
    register_raw_tables,
    find_runs_over_error_budget,
)
from milepost.sources.tables import InputTables

log = logging.getLogger(__name__)


def publish_rows(df: DataFrame, entity: Entity, zone: LandingZone) -> list[LandedRun]:
    """Write each typed row to its run's landing folder as a JSON line of all columns except `run`."""
    json_line = to_json_line(*(name for name in df.columns if name != "run"))
    return zone.publish(
        entity.source,
        df.withColumns({"entity": F.lit(entity.landing_name), "record": json_line}),
    )


def with_committed(df: DataFrame, zone: LandingZone) -> DataFrame:
    """Add a `committed` flag indicating whether each row's `folder` has a commit marker."""
    return df.withColumn(
        "committed",
        null_safe_isin(
            F.col("folder"), list(map(original_path, zone.committed_folders()))
        ),
    )


def build_load_report(
    zone: LandingZone, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Report file counts, valid and invalid line counts, and error budget and commit status per entity and run."""
    file_stats = (
        parse_lines(zone.read_entities(RAW_ENTITIES))
        .groupBy("source", "entity", "run", archived_path("source_file").alias("file"))
        .agg(
            F.count_if(F.isnull("reason")).alias("good_lines"),
            F.count("reason").alias("bad_lines"),
        )
        .withColumn("folder", parent_folder("file"))
    )
    return (
        with_committed(file_stats, zone)
        .groupBy("source", "entity", "run")
        .agg(
            F.count("*").alias("files"),
            F.sum("good_lines").alias("good_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            (F.sum("bad_lines") <= max_bad_lines).alias("within_budget"),
            F.bool_and("committed").alias("committed"),
        )
    )


def read_within_error_budget(
    zone: LandingZone, entity: Entity, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Read an entity's valid rows, logging and skipping runs that exceed the error budget."""
    lines = zone.read_entities([entity])
    rejected_runs = find_runs_over_error_budget(
        parse_lines(lines, [entity]), max_bad_lines
    )
    for row in rejected_runs:
        log.warning(
            "refused run %s of %s: %d bad lines", row.run, row.entity, row.bad_lines
        )
    accepted_lines = lines.filter(
        ~null_safe_isin(F.col("run"), [row.run for row in rejected_runs])
    )
    return select_valid_rows(parse_lines(accepted_lines, [entity]), entity)


def compute_task_run_checksums(lines: DataFrame) -> DataFrame:
    """Compute per-run control totals for landed tasks to detect loss of rows, nulls, microsecond precision or text."""
    schema = "id string, updated_at string, close_date variant, description string"
    return (
        lines.select(
            "run", "source_file", F.inline(F.array(F.from_json("line_text", schema)))
        )
        .groupBy("run", parent_folder("source_file").alias("folder"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_if(F.is_variant_null("close_date")).alias("null_close_dates"),
            F.max(parse_time("updated_at")).alias("max_updated_at"),
            F.coalesce(F.sum(F.length("description")), F.lit(0)).alias(
                "description_chars"
            ),
        )
    )


def landing_publish_runs(
    spark: SparkSession, data_dir: str, landing_root: str | None = None
) -> DataFrame:
    """Publish the raw task table to the landing zone, then read each run back and report its control totals."""
    zone = LandingZone(spark, landing_root)
    landed_runs = publish_rows(
        spread(InputTables(spark, data_dir).raw(PM_TASKS)), PM_TASKS, zone
    )
    return with_committed(compute_task_run_checksums(zone.read_runs(landed_runs)), zone)


def raw_tables_load(
    spark: SparkSession,
    data_dir: str,
    landing_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Restore the archived landing zone, register the nine raw tables and check each run's error budget.

    A run over budget is flagged in the returned report, or fails the load if `strict` is set.
    """
    zone = restore(InputTables(spark, data_dir).landing_lines(), landing_root)
    if strict:
        enforce_error_budget(parse_lines(zone.read_entities(RAW_ENTITIES)))
    register_raw_tables(zone)
    return build_load_report(zone)


def raw_tasks_read(
    spark: SparkSession, data_dir: str, landing_root: str | None = None
) -> DataFrame:
    """Restore the archived task files and parse them into typed rows with source file lineage."""
    archive = InputTables(spark, data_dir).landing_lines()
    zone = restore(
        archive.filter(F.col("file_path").startswith(f"{PM_TASKS.folder}/")),
        landing_root,
    )
    return read_within_error_budget(zone, PM_TASKS).select(
        "source_file",
        "dt",
        "hr",
        "run",
        "id",
        "updated_at",
        "is_archived",
        "assigned_company_id",
        "name",
        "close_date",
        "creation_date",
        "number",
        "list_ids",
        "description",
    )


def raw_undeclared_fields(
    spark: SparkSession, data_dir: str, landing_root: str | None = None
) -> DataFrame:
    """Register raw tables with all landed fields and return the values of undeclared fields (schema drift)."""
    zone = restore(InputTables(spark, data_dir).landing_lines(), landing_root)
    undeclared_values = union_all(
        spark.table(table_name).select(
            F.lit(entity.landing_name).alias("entity"),
            "source_file",
            "id",
            F.explode("undeclared"),
        )
        for entity, table_name in zip(
            RAW_ENTITIES, register_tables_with_undeclared_fields(zone)
        )
    )
    return undeclared_values.filter("value.text IS NOT NULL").selectExpr(
        "entity",
        "source_file",
        "id",
        "key AS field",
        "if(value.is_nested, NULL, value.text) AS scalar_text",
        "if(value.is_nested, value.text, NULL) AS nested_json",
    )
