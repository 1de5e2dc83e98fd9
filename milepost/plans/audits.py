"""Data-quality audits: referential integrity, run volume anomalies and numeric cast failures."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost import entities
from milepost.entities import TEXT_ARRAY, Entity
from milepost.functions.numbers import safe_double, safe_long
from milepost.functions.text import is_not_blank
from milepost.functions.times import run_time
from milepost.operators.joins import lookup_join, union_all
from milepost.operators.layout import create_string_df
from milepost.operators.snapshots import build_current_snapshot, latest_run_id
from milepost.plans import silver
from milepost.sources.tables import LOOKUP_ENTITIES, InputTables


class ForeignKey(NamedTuple):
    """A scalar or array column that references the ids of another entity."""

    holder: Entity
    column: str
    target: Entity

    @property
    def name(self) -> str:
        return f"{self.holder.name}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey(entities.CRM_DEALS, "company_id", entities.CRM_COMPANIES),
    ForeignKey(entities.PM_COMPANIES, "crm_id", entities.CRM_COMPANIES),
    ForeignKey(entities.PM_COMPANY_USERS, "company_id", entities.PM_COMPANIES),
    ForeignKey(entities.PM_TASKS, "assigned_company_id", entities.PM_COMPANIES),
    ForeignKey(entities.PM_TASKS, "assigned_user_id", entities.PM_USERS),
    ForeignKey(entities.PM_TASKS, "created_by_user_id", entities.PM_USERS),
    ForeignKey(entities.PM_TASKS, "closed_by_user_id", entities.PM_USERS),
    ForeignKey(entities.PM_TASKS, "status_id", entities.PM_TASK_STATUSES),
    ForeignKey(entities.PM_TASKS, "type_id", entities.PM_TASK_TYPES),
    ForeignKey(entities.PM_TASKS, "list_ids", entities.PM_LISTS),
)

DEAL_NUMERIC_CASTS = {
    "amount": safe_double,
    "implementation_cost": safe_double,
    "daily_routes": safe_long,
}


def _extract_foreign_key_values(
    raw_df: DataFrame, foreign_keys: list[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key value in the table's current snapshot, covering all keys in a single pass."""
    struct_exprs = []
    for fk in foreign_keys:
        is_array = fk.holder.fields[fk.column] == TEXT_ARRAY
        ids_expr = fk.column if is_array else f"array({fk.column})"
        struct_exprs.append(
            f"struct('{fk.name}' AS relation, '{fk.target.name}' AS target, {ids_expr} AS ids)"
        )
    df = build_current_snapshot(raw_df, *(fk.column for fk in foreign_keys))
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").selectExpr(
        "relation", "target", "explode(ids) AS id"
    )


def count_orphans(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the null references and the orphaned ones (matching no current record) for each foreign key."""
    child_entities = dict.fromkeys(fk.holder for fk in FOREIGN_KEYS)
    references = union_all(
        _extract_foreign_key_values(
            raw_dfs[child], [fk for fk in FOREIGN_KEYS if fk.holder is child]
        )
        for child in child_entities
    )
    target_ids = union_all(
        build_current_snapshot(raw_dfs[target], "id").selectExpr(
            "id", f"'{target.name}' AS target", "true AS is_known"
        )
        for target in dict.fromkeys(fk.target for fk in FOREIGN_KEYS)
    )
    counts = (
        references.groupBy("id", "target", "relation")
        .count()
        .join(target_ids, ["id", "target"], "left")
        .withColumn("is_orphan", F.expr("id IS NOT NULL AND is_known IS NULL"))
        .groupBy("relation")
        .agg(
            F.expr("sum(count) AS refs"),
            F.expr("sum(count) FILTER (WHERE id IS NULL) AS null_refs"),
            F.expr("sum(count) FILTER (WHERE is_orphan) AS orphan_refs"),
            F.expr("count_if(is_orphan) AS orphan_values"),
        )
    )
    fk_names = create_string_df(
        counts.sparkSession, relation=[fk.name for fk in FOREIGN_KEYS]
    )
    return fk_names.join(counts, "relation", "left").fillna(0)


def find_link_issues(
    pm_companies: DataFrame, crm_companies: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return the PM companies whose CRM id is missing, unmatched or shared, with the number of affected deals."""
    source_dfs = {"pm": pm_companies, "crm": crm_companies, "deal": deals}
    crm_id_stats = (
        union_all(
            df.selectExpr("crm_company_id", f"'{source}' AS side")
            for source, df in source_dfs.items()
        )
        .filter("crm_company_id != ''")
        .groupBy("crm_company_id")
        .agg(
            F.expr("count_if(side = 'pm') AS sharing_companies"),
            F.expr("count_if(side = 'deal') AS deals"),
            F.expr("bool_or(side = 'crm') AS is_known"),
        )
    )
    issue = (
        F.when(F.isnull("is_known"), "no_link")
        .when(~F.col("is_known"), "unmatched")
        .when(F.col("sharing_companies") > 1, "shared")
    )
    return (
        lookup_join(pm_companies, crm_id_stats, "crm_company_id")
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
        .selectExpr(
            "pm_company_id",
            "crm_company_id AS crm_id",
            "issue",
            "sharing_companies",
            "deals",
        )
        .fillna(0)
    )


def compute_run_volumes(raw_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count rows and ids per table and run, and compare with the previous run and the latest run of any table."""
    ids_df = union_all(
        df.selectExpr(f"'{entity.name}' AS table_name", "run", "id")
        for entity, df in raw_dfs.items()
    )
    run_stats = (
        ids_df.groupBy("id", "run", "table_name")
        .count()
        .groupBy("table_name", "run")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(id IS NULL, count, 0)) AS null_ids"),
            F.expr("count(id) AS distinct_ids"),
            F.expr("max(if(id IS NULL, 0, count)) AS max_copies"),
        )
    )
    table_window = Window.partitionBy("table_name").orderBy("run")
    return run_stats.withColumns(
        {
            "id_ratio": F.try_divide(
                "distinct_ids", F.lag("distinct_ids").over(table_window)
            ),
            "is_latest": F.lead("run").over(table_window).isNull(),
            "seconds_behind": F.unix_seconds(run_time(latest_run_id(ids_df)))
            - F.unix_seconds(run_time("run")),
        }
    )


def find_numeric_cast_failures(raw_deals: DataFrame) -> DataFrame:
    """Return one row per current deal and numeric field whose non-blank value fails to cast."""
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("raw_text"),
            cast_fn(name).isNull().alias("is_lost"),
        )
        for name, cast_fn in DEAL_NUMERIC_CASTS.items()
    ]
    return (
        build_current_snapshot(raw_deals, "id", "deal_url", *DEAL_NUMERIC_CASTS)
        .select("id", "deal_url", F.inline(F.array(*fields)))
        .filter(F.col("is_lost") & is_not_blank("raw_text"))
        .selectExpr("id AS deal_id", "field", "raw_text", "deal_url")
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned references for each of the ten foreign keys between silver tables."""
    tables = InputTables(spark, data_dir)
    return count_orphans(
        {entity: tables.raw(entity) for entity in entities.RAW_ENTITIES}
    )


def customer_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PM companies whose CRM join key is missing, unmatched or shared, which drops or duplicates deals."""
    tables = InputTables(spark, data_dir)
    return find_link_issues(
        silver.PM_COMPANIES.load(tables, "pm_company_id", "crm_company_id"),
        silver.CRM_COMPANIES.load(tables, "crm_company_id"),
        silver.DEALS.load(tables, "crm_company_id"),
    )


def snapshot_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and id counts per raw table and run, to detect duplicates, truncated runs and stale tables."""
    tables = InputTables(spark, data_dir)
    non_lookup_entities = [
        entity for entity in entities.RAW_ENTITIES if entity not in LOOKUP_ENTITIES
    ]
    return compute_run_volumes(
        {entity: tables.raw(entity) for entity in non_lookup_entities}
    )


def deal_number_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts and fleet sizes that silver silently casts to null, for the sales team to correct."""
    return find_numeric_cast_failures(
        InputTables(spark, data_dir).raw(entities.CRM_DEALS)
    )
