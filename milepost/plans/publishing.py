"""Publish gold tables under stable names in the Spark catalog for SQL-only clients.

The six tables are external, so the catalog never owns or deletes their files; a refresh points them at the new
version's directories. Catalog entries last for the lifetime of the application unless a metastore persists them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.classify import MILESTONE_DATES, STATUS_DATES, UNKNOWN
from milepost.plans import refresh, silver
from milepost.plans.journey import JOURNEY_COLUMNS, JOURNEY_VIEW
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse


def publish_gold(warehouse: Warehouse, namespace: str) -> None:
    """Register the current gold table versions in `namespace` and create the journey view over them.

    A session that has already read a table sees the change immediately if the application sets
    spark.sql.filesourceTableRelationCacheSize=0, as `build_session` does. Otherwise it must run REFRESH TABLE.
    """
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError(f"{namespace!r} is no name for a namespace")
    spark = warehouse.spark
    versions = warehouse.versions(*refresh.GOLD_SOURCES)
    if versions.keys() != refresh.GOLD_SOURCES.keys():
        raise FileNotFoundError(f"{warehouse.location} has no gold tables yet")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_literal(f'{warehouse.location}/_catalog')}"
    )
    for table, version in versions.items():
        qualified_name = _catalog_name(namespace, table)
        location = _quote_sql_literal(warehouse.locate(table, version))
        if spark.catalog.tableExists(qualified_name):
            spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
        else:
            spark.sql(
                f"CREATE TABLE {qualified_name} USING parquet LOCATION {location}"
            )
    spark.sql(
        f"CREATE OR REPLACE VIEW {namespace}.{JOURNEY_VIEW} AS {journey_view_sql(namespace)}"
    )


def journey_view_sql(namespace: str) -> str:
    """Build the journey summary SQL over the published tables, using UTC days regardless of session time zone."""

    def utc_datediff_sql(start: str, end: str) -> str:
        return (
            f"floor(unix_seconds({end}) / 86400) - floor(unix_seconds({start}) / 86400)"
        )

    deals, customers, milestones = (
        _catalog_name(namespace, table) for table in refresh.JOURNEY_SOURCES
    )
    date_exprs = (
        f"max(completed_at) FILTER (WHERE milestone_type = '{label}') AS {date_col}"
        for label, date_col in MILESTONE_DATES.items()
    )
    status_cases = " ".join(
        f"WHEN {date_col} IS NOT NULL THEN '{status}'"
        for status, date_col in STATUS_DATES.items()
    )
    derived_exprs = {
        "implementation_status": f"CASE {status_cases} ELSE '{UNKNOWN}' END",
        "days_close_to_golive": utc_datediff_sql("close_date", "golive_date"),
        "days_golive_to_cs": utc_datediff_sql("golive_date", "cs_handoff_date"),
    }
    select_exprs = (
        f"{derived_exprs[name]} AS {name}" if name in derived_exprs else name
        for name in JOURNEY_COLUMNS
    )
    return f"""
        WITH dates AS (SELECT pm_company_id, {", ".join(date_exprs)} FROM {milestones} GROUP BY pm_company_id),
        links AS (SELECT pm_company_id, crm_company_id FROM {customers} WHERE pm_company_id IS NOT NULL),
        progress AS (SELECT * FROM links LEFT JOIN dates USING (pm_company_id))
        SELECT {", ".join(select_exprs)} FROM {deals} LEFT JOIN progress USING (crm_company_id)
    """


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return row and non-null counts for each column of every table and view in a namespace, using plain SQL."""
    views = {row.viewName for row in spark.sql(f"SHOW VIEWS IN {namespace}").collect()}
    queries = []
    for _, name, _ in (
        spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").collect()
    ):
        columns = spark.sql(f"SELECT * FROM {namespace}.{name}").columns
        non_null_counts = ", ".join(
            f"'{column}', count(`{column}`)" for column in columns
        )
        queries.append(
            f"SELECT '{name}' AS table_name, column_name, {name in views} AS is_view, row_count, filled_rows "
            f"FROM (SELECT count(*) AS row_count, map({non_null_counts}) AS filled FROM {namespace}.{name}) "
            "LATERAL VIEW explode(filled) AS column_name, filled_rows"
        )
    return spark.sql(" UNION ALL ".join(queries))


def _catalog_name(namespace: str, table: str) -> str:
    return f"{namespace}.{table.removeprefix('gold/')}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def gold_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    namespace: str | None = None,
    new_runs_from: str = "20250630",
) -> DataFrame:
    """Publish gold to the catalog, refresh it, and report what a separate session reads after each phase.

    The first phase loads the runs that sort before `new_runs_from`. If `namespace` is omitted, one is generated.
    """
    warehouse, namespace = (
        Warehouse(spark, warehouse_dir),
        namespace or f"gold_{uuid.uuid4().hex[:12]}",
    )
    raw_dfs = refresh.raw_inputs(
        InputTables(spark, data_dir),
        (*silver.JOURNEY_TABLES, *refresh.PLAIN_DIMENSIONS.values()),
    )

    def run_phase(
        phase: str,
        raw_dfs: dict[silver.SilverTable, DataFrame],
        runs: dict[silver.SilverTable, list[str]],
    ) -> DataFrame:
        refresh.refresh_silver(raw_dfs, warehouse, runs=runs)
        refresh.refresh_gold(warehouse)
        publish_gold(warehouse, namespace)
        column_stats = describe_namespace(spark.newSession(), namespace).toArrow()
        return spark.createDataFrame(column_stats).select(
            F.lit(phase).alias("phase"), "*"
        )

    initial_dfs = {
        table: df.filter(F.col("run") < new_runs_from) for table, df in raw_dfs.items()
    }
    runs = refresh.list_runs(raw_dfs)
    initial_runs = {
        table: [run for run in runs[table] if run < new_runs_from] for table in runs
    }
    return run_phase("first", initial_dfs, initial_runs).union(
        run_phase("second", raw_dfs, runs)
    )
