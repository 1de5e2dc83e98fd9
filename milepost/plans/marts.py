"""Gold data marts: linked customers, user roles, task timeliness, go-live forecasts and two bridge tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.classify import is_overdue
from milepost.functions.times import REPORT_TIME, days, days_between
from milepost.operators.joins import lookup_join
from milepost.plans import gold, silver
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse

# Rule-of-thumb estimate of the time from deal close to go-live.
EXPECTED_GOLIVE_DAYS = 30

_TASK_TIME_COLUMNS = (
    "timeframe_start",
    "timeframe_end",
    "due_date",
    "completed_at",
    "created_at",
    "updated_at",
)


def build_linked_customers(
    crm_companies: DataFrame, pm_companies: DataFrame
) -> DataFrame:
    """Build the customer dimension with prior software and PM creation time, excluding PM companies with no CRM id."""
    return gold.match_companies(
        crm_companies, pm_companies.filter("crm_company_id IS NOT NULL")
    ).select(
        "customer_key",
        "crm_company_id",
        "pm_company_id",
        "customer_name",
        "domain",
        "current_software",
        "crm_created_at",
        "pm_created_at",
        "customer_stage",
    )


def compute_task_timeliness(
    tasks: DataFrame, dimensions: dict[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Return each task with its planned and actual timestamps, days to complete and overdue flag."""
    return gold.enrich_tasks(tasks, dimensions).select(
        "task_id",
        "pm_company_id",
        "crm_company_id",
        "customer_name",
        "task_title",
        "task_description",
        "task_status",
        "status_state",
        "task_type",
        "assigned_to",
        *_TASK_TIME_COLUMNS,
        days_between("created_at", "completed_at").alias("days_to_complete"),
        is_overdue("completed_at", "due_date", as_of).alias("is_overdue"),
    )


def build_deal_forecasts(
    deals: DataFrame, customers: DataFrame, golive_days: int = EXPECTED_GOLIVE_DAYS
) -> DataFrame:
    """Build the deal fact table with an expected go-live date `golive_days` after each close date."""
    deal_facts = gold.fact_deals(deals, customers)
    base_facts = deal_facts.drop(
        "customer_stage", "customer_size_cohort", "deal_url", "company_url"
    )
    return base_facts.withColumn(
        "expected_golive_date", F.col("close_date") + days(golive_days)
    )


def explode_distinct(df: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode `array_col` into one row per distinct, non-null element, replacing it with `item_col`."""
    return (
        df.withColumn(item_col, F.explode(F.array_distinct(array_col)))
        .dropna(subset=item_col)
        .drop(array_col)
    )


def build_task_list_bridge(tasks: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one row per task and referenced list; unmatched lists are kept with `list_known` set to false."""
    pairs = explode_distinct(tasks.select("task_id", "list_ids"), "list_ids", "list_id")
    list_lookup = lists.selectExpr(
        "list_id", "true AS list_known", "list_name", "project_id"
    )
    return lookup_join(pairs, list_lookup, "list_id").selectExpr(
        "task_id",
        "list_id",
        "list_known IS TRUE AS list_known",
        "list_name",
        "project_id",
    )


def build_list_owner_bridge(lists: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per list and owner; unmatched owners are kept with a null `owner_name`."""
    pairs = explode_distinct(
        lists.select("list_id", "owner_user_ids"), "owner_user_ids", "user_id"
    )
    owner_lookup = users.selectExpr("user_id", "full_name AS owner_name")
    return lookup_join(pairs, owner_lookup, "user_id").select(
        "list_id", "user_id", "owner_name"
    )


def enrich_users_with_roles(users: DataFrame, lists: DataFrame) -> DataFrame:
    """Add each user's owned list count, role counts and most frequent role, breaking ties alphabetically."""
    owners = explode_distinct(
        lists.select("owner_user_ids"), "owner_user_ids", "user_id"
    )
    list_counts = owners.groupBy("user_id").agg(F.count("*").alias("owned_lists"))
    role_stats = (
        explode_distinct(lists.select("roles_users"), "roles_users", "entry")
        .selectExpr("entry.value AS user_id", "entry.key AS role")
        .dropna()
        .groupBy("user_id", "role")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("role_assignments"),
            F.count("*").alias("distinct_roles"),
            F.min_by("role", F.struct(-F.col("count"), "role")).alias("main_role"),
        )
    )
    user_details = users.select("user_id", "full_name", "email")
    return (
        user_details.join(list_counts, "user_id", "left")
        .join(role_stats, "user_id", "left")
        .fillna(0)
    )


def _load_linked_customers(tables: InputTables) -> DataFrame:
    crm_columns = (
        "crm_company_id",
        "company_name",
        "domain",
        "create_date",
        "current_software",
    )
    return build_linked_customers(
        silver.CRM_COMPANIES.load(tables, *crm_columns),
        silver.PM_COMPANIES.load(
            tables, "pm_company_id", "crm_company_id", "company_name", "created_at"
        ),
    )


def dim_customers_linked(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customers that have a CRM id, with their prior software and CRM and PM creation times."""
    customers = _load_linked_customers(InputTables(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace(
        "gold/dim_customers_linked", customers
    )


def dim_user_roles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the user dimension enriched with project list ownership and roles."""
    tables = InputTables(spark, data_dir)
    users = enrich_users_with_roles(
        silver.USERS.load(tables),
        silver.LISTS.load(tables, "owner_user_ids", "roles_users"),
    )
    return Warehouse(spark, warehouse_dir).replace("gold/dim_user_roles", users)


def fact_task_timeliness(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Write every current task with its timeframe, days to complete and overdue flag."""
    tables = InputTables(spark, data_dir)
    id_columns = (
        "task_id",
        "pm_company_id",
        "task_status_id",
        "task_type_id",
        "assigned_user_id",
    )
    tasks = silver.TASKS.load(
        tables, *id_columns, "task_title", "task_description", *_TASK_TIME_COLUMNS
    )
    dimensions = gold.load_task_dimensions(tables, _load_linked_customers(tables))
    timeliness = compute_task_timeliness(tasks, dimensions, as_of)
    return Warehouse(spark, warehouse_dir).replace(
        "gold/fact_task_timeliness", timeliness
    )


def fact_deals_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every won deal with its customer and an expected go-live date 30 days after close."""
    tables = InputTables(spark, data_dir)
    forecasts = build_deal_forecasts(
        silver.DEALS.load(tables), _load_linked_customers(tables)
    )
    return Warehouse(spark, warehouse_dir).replace(
        "gold/fact_deals_forecast", forecasts
    )


def bridge_task_list(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the many-to-many bridge table between tasks and project lists."""
    tables = InputTables(spark, data_dir)
    bridge = build_task_list_bridge(
        silver.TASKS.load(tables, "task_id", "list_ids"),
        silver.LISTS.load(tables, "list_id", "project_id", "list_name"),
    )
    return Warehouse(spark, warehouse_dir).replace("gold/bridge_task_list", bridge)


def bridge_list_owner(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the many-to-many bridge table between project lists and their owners."""
    tables = InputTables(spark, data_dir)
    bridge = build_list_owner_bridge(
        silver.LISTS.load(tables, "list_id", "owner_user_ids"),
        silver.USERS.load(tables),
    )
    return Warehouse(spark, warehouse_dir).replace("gold/bridge_list_owner", bridge)
