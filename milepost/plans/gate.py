"""Quality gate that rejects truncated runs before they reach silver, so the dashboard keeps the last good data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.operators.joins import union_all
from milepost.operators.snapshots import is_archived
from milepost.plans.refresh import SILVER_TABLES, raw_inputs, replace_silver, stored_run
from milepost.plans.silver import SilverTable
from milepost.session import run_concurrently
from milepost.sources.tables import LOOKUP_ENTITIES, InputTables
from milepost.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERDICTS_TABLE = "state/run_verdicts"
VERDICTS_SCHEMA = (
    "table_name string, run string, snapshot_rows bigint, baseline_rows bigint, accepted boolean, "
    "serving_run string, silver_rows bigint"
)
MIN_ROW_SHARE = 0.5


def count_snapshot_rows(raw_dfs: Mapping[SilverTable, DataFrame]) -> DataFrame:
    """Count the distinct non-archived ids per `table_name` and `run` as `snapshot_rows`."""
    ids_df = union_all(
        df.select(
            F.lit(table.entity.name).alias("table_name"),
            "run",
            F.when(~is_archived(df), df.id).alias("id"),
        )
        for table, df in raw_dfs.items()
    )
    return ids_df.groupBy("table_name", "run").agg(
        F.count_distinct("id").alias("snapshot_rows")
    )


def apply_quality_gate(
    raw_dfs: Mapping[SilverTable, DataFrame],
    warehouse: Warehouse,
    min_row_share: float = MIN_ROW_SHARE,
) -> DataFrame:
    """Evaluate each table's runs in order, starting after the last evaluated one, and return all stored verdicts.

    A run replaces the table if it is non-empty and has at least `min_row_share` times the rows of the last
    accepted run. A rejected run affects neither the table nor later verdicts.
    """
    history_df = warehouse.read_state(VERDICTS_TABLE)
    last_evaluated_runs = {}
    baselines = {}
    if history_df is not None:
        last_accepted_count = F.expr(
            "max_by(snapshot_rows, run) FILTER (WHERE accepted)"
        )
        for name, run, row_count in (
            history_df.groupBy("table_name")
            .agg(F.max("run"), last_accepted_count)
            .collect()
        ):
            last_evaluated_runs[name], baselines[name] = run, row_count
    pending_dfs = {
        table: df.where(F.col("run") > last_evaluated_runs.get(table.entity.name, ""))
        for table, df in raw_dfs.items()
    }
    snapshot_counts = sorted(count_snapshot_rows(pending_dfs).collect())

    def evaluate_runs(table: SilverTable) -> list[tuple]:
        verdicts = []
        baseline = baselines.get(table.entity.name)
        for name, run, row_count in (
            row for row in snapshot_counts if row.table_name == table.entity.name
        ):
            accepted = row_count > 0 and row_count >= min_row_share * (baseline or 0)
            if accepted:
                silver_df = replace_silver(raw_dfs, {table: run}, warehouse)[table.name]
            else:
                log.warning(
                    "held run %s of %s: %d rows after %s",
                    run,
                    name,
                    row_count,
                    baseline,
                )
                silver_df = warehouse.read_state(table.name)
            serving_state = (
                stored_run(warehouse, table) or None,
                silver_df.count() if silver_df else 0,
            )
            verdicts.append((name, run, row_count, baseline, accepted, *serving_state))
            baseline = row_count if accepted else baseline
        return verdicts

    verdicts = [
        verdict
        for results in run_concurrently(warehouse.spark, evaluate_runs, raw_dfs)
        for verdict in results
    ]
    arrow_rows = pa.array(
        verdicts, pa.struct(to_arrow_schema(StructType.fromDDL(VERDICTS_SCHEMA)))
    )
    verdicts_df = warehouse.spark.createDataFrame(
        pa.Table.from_struct_array(arrow_rows)
    ).coalesce(1)
    return warehouse.replace(
        VERDICTS_TABLE,
        verdicts_df if history_df is None else history_df.union(verdicts_df),
    )


def silver_quality_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_row_share: float = MIN_ROW_SHARE,
) -> DataFrame:
    """Promote each run to silver unless it is much smaller than the last accepted run, and return the verdicts."""
    tables = [table for table in SILVER_TABLES if table.entity not in LOOKUP_ENTITIES]
    return apply_quality_gate(
        raw_inputs(InputTables(spark, data_dir), tables),
        Warehouse(spark, warehouse_dir),
        min_row_share,
    )
