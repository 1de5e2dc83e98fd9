"""Maintain the latest version of every deal ever landed, including deals absent from recent runs.

Each run contains all recent deals and therefore advances their `last_run`. Only those deals are merged and
written. Deals that have aged out, which eventually form the majority, are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milepost.entities import CRM_DEALS
from milepost.operators.joins import null_safe_semi_join
from milepost.operators.snapshots import drop_null_ids
from milepost.plans import silver
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse
from milepost.streaming.running import cached, replay

KNOWN_DEALS_TABLE = "silver/crm_deals_ever_seen"
DEAL_VERSIONS_TABLE = "state/deal_versions"

_DETAIL_COLUMNS = (
    "crm_company_id",
    "deal_name",
    "deal_amount",
    "daily_routes",
    "close_date",
    "last_modified_date",
)


def merge_versions(incoming_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Merge incoming deals into the stored version state.

    Each deal has one key-only row per modification time, plus a row with a null timestamp that holds its
    `first_run` and `last_row`, so history adds only a timestamp per version. The merge uses only distinct keys,
    minimums and maximums, making it idempotent and independent of arrival order.
    """
    last_row_sql = ", ".join(name for name in CRM_DEALS.raw_columns if name != "id")
    stack_sql = (
        f"stack(2, lastmodifieddate, NULL, NULL, NULL, run, struct({last_row_sql}))"
    )
    candidates_df = drop_null_ids(incoming_df).selectExpr(
        "id", f"{stack_sql} AS (lastmodifieddate, first_run, last_row)"
    )
    if existing_df is not None:
        candidates_df = candidates_df.unionByName(existing_df)
    return candidates_df.groupBy("id", "lastmodifieddate").agg(
        F.min("first_run").alias("first_run"), F.max("last_row").alias("last_row")
    )


def get_latest_deals(versions_df: DataFrame) -> DataFrame:
    """Return one row per deal from the latest run containing it, with silver column names and conversions."""
    deals_df = versions_df.groupBy("id").agg(
        F.min("first_run").alias("first_run"),
        F.count("lastmodifieddate").alias("versions"),
        F.max("last_row").alias("last_row"),
    )
    return deals_df.selectExpr(
        "id AS deal_id", "first_run", "versions", "last_row.*"
    ).select(
        "deal_id",
        "first_run",
        F.col("run").alias("last_run"),
        "versions",
        *silver.DEALS.expressions(*_DETAIL_COLUMNS),
    )


def upsert_deals(deals_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a stream writer that upserts raw deals into the table of all known deals."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), warehouse.release() as release:
            versions_df = release.upsert(
                DEAL_VERSIONS_TABLE,
                batch_df,
                ["id"],
                lambda existing_df: merge_versions(batch_df, existing_df),
            )
            with cached(
                get_latest_deals(null_safe_semi_join(versions_df, batch_df, "id"))
            ) as updates_df:
                release.upsert(KNOWN_DEALS_TABLE, updates_df, ["deal_id"])

    return deals_df.writeStream.foreachBatch(upsert_batch)


def stream_deal_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the raw deals through the upsert job and return the latest version of each deal."""
    raw_df = InputTables(spark, data_dir).raw(CRM_DEALS)
    warehouse = Warehouse(spark, warehouse_dir)
    replay(lambda deals_df: upsert_deals(deals_df, warehouse), raw_df)
    known_deals_df = warehouse.read_state(KNOWN_DEALS_TABLE)
    return (
        get_latest_deals(merge_versions(raw_df.limit(0), None))
        if known_deals_df is None
        else known_deals_df
    )
