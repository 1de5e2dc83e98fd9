"""Gold layer: the star schema of customers, deals and milestones, built from silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.classify import customer_stage, milestone_status, size_cohort
from milepost.operators.joins import (
    enrich,
    enrich_wide,
    many_to_many_join,
    semi_join,
    many_to_one_outer_join,
    union_all,
)
from milepost.plans import silver
from milepost.plans.milestones import with_milestone_type
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

CUSTOMER_COLUMNS = (
    "customer_key",
    "crm_company_id",
    "pm_company_id",
    "customer_name",
    "domain",
    "crm_created_at",
    "customer_stage",
)
DEAL_FACT_COLUMNS = (
    "deal_id",
    "crm_company_id",
    "customer_name",
    "customer_stage",
    "deal_name",
    "deal_amount",
    "implementation_cost",
    "daily_routes",
    "deal_stage",
    "pipeline",
    "close_date",
    "create_date",
    "last_modified_date",
    "customer_size_cohort",
    "deal_url",
    "company_url",
)
MILESTONE_FACT_COLUMNS = (
    "task_id",
    "pm_company_id",
    "crm_company_id",
    "customer_name",
    "customer_stage",
    "task_title",
    "task_description",
    "task_number",
    "project_id",
    "project_stage_id",
    "task_status",
    "status_state",
    "task_type",
    "assigned_user_id",
    "assigned_to",
    "assigned_to_email",
    "created_by_user_id",
    "created_by",
    "closed_by_user_id",
    "closed_by",
    "timeframe",
    "created_at",
    "completed_at",
    "milestone_status",
    "milestone_type",
    "visibility",
    "ticket_key",
    "list_ids",
    "foreign_list_ids",
)


def match_companies(crm_companies: DataFrame, pm_companies: DataFrame) -> DataFrame:
    """Outer join PM and CRM companies: one row per PM company, plus one per unmatched CRM company.

    `crm_company_id` is set only if the company exists in the CRM, while `customer_key` holds the id
    as entered. The PM name takes precedence because the onboarding team keeps it up to date.
    """
    crm = crm_companies.withColumnsRenamed(
        {"company_name": "crm_name", "create_date": "crm_created_at"}
    )
    pm = pm_companies.withColumnsRenamed(
        {
            "crm_company_id": "customer_key",
            "company_name": "pm_name",
            "created_at": "pm_created_at",
        }
    )
    keyed_crm = crm.selectExpr("*", "crm_company_id AS customer_key")
    return many_to_one_outer_join(pm, keyed_crm, "customer_key").withColumns(
        {
            "customer_name": F.coalesce("pm_name", "crm_name"),
            "customer_stage": customer_stage("pm_company_id"),
        }
    )


def dim_customers(crm_companies: DataFrame, pm_companies: DataFrame) -> DataFrame:
    """Build the customer dimension, classifying each customer as sold only or in implementation."""
    return match_companies(crm_companies, pm_companies).select(*CUSTOMER_COLUMNS)


def get_company_links(customers: DataFrame) -> DataFrame:
    """Return the `pm_company_id` to `crm_company_id` mapping for customers present in both systems."""
    matched_customers = customers.filter(
        "pm_company_id IS NOT NULL AND crm_company_id IS NOT NULL"
    )
    return matched_customers.select("pm_company_id", "crm_company_id")


def with_cohort(deals: DataFrame) -> DataFrame:
    return deals.withColumn("customer_size_cohort", size_cohort(F.col("daily_routes")))


def fact_deals(deals: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich deals with customer and cohort; a deal fans out to k rows if its CRM company has k PM companies."""
    customer_lookup = customers.select(
        "crm_company_id", "pm_company_id", "customer_name", "customer_stage"
    )
    joined = many_to_many_join(
        deals,
        customer_lookup,
        "crm_company_id",
        left_key="deal_id",
        right_key="pm_company_id",
    )
    return with_cohort(joined).select(*DEAL_FACT_COLUMNS)


def build_task_dimensions(
    customers: DataFrame, users: DataFrame, statuses: DataFrame, types: DataFrame
) -> dict[str, DataFrame]:
    """Map each task foreign key column to its dimension table."""
    return {
        "task_status_id": statuses.selectExpr(
            "status_id AS task_status_id", "status_name AS task_status", "status_state"
        ),
        "task_type_id": types.selectExpr(
            "type_id AS task_type_id", "type_name AS task_type"
        ),
        "pm_company_id": customers.select(
            "pm_company_id", "crm_company_id", "customer_name", "customer_stage"
        ),
        "assigned_user_id": users.selectExpr(
            "user_id AS assigned_user_id",
            "full_name AS assigned_to",
            "email AS assigned_to_email",
        ),
        "created_by_user_id": users.selectExpr(
            "user_id AS created_by_user_id", "full_name AS created_by"
        ),
        "closed_by_user_id": users.selectExpr(
            "user_id AS closed_by_user_id", "full_name AS closed_by"
        ),
    }


def enrich_tasks(
    tasks: DataFrame, dimensions: dict[str, DataFrame], join_full_rows: bool = False
) -> DataFrame:
    """Join a dimension for each foreign key present in `tasks`; null or unmatched keys yield nulls.

    Setting `join_full_rows` is cheaper when at most one dimension requires a shuffle.
    """
    lookups = [
        (dimension, join_key)
        for join_key, dimension in dimensions.items()
        if join_key in tasks.columns
    ]
    return (
        enrich(tasks, lookups)
        if join_full_rows
        else enrich_wide(tasks, lookups, row_key="task_id")
    )


def fact_milestones(
    tasks: DataFrame, dimensions: dict[str, DataFrame], join_full_rows: bool = False
) -> DataFrame:
    """Enrich tasks with customer, status, type, assignee, creator, closer, and milestone status and type."""
    status_expr = milestone_status(F.col("completed_at"), F.col("status_state"))
    enriched_tasks = with_milestone_type(
        enrich_tasks(tasks, dimensions, join_full_rows)
    )
    return enriched_tasks.withColumn("milestone_status", status_expr).select(
        *MILESTONE_FACT_COLUMNS
    )


def count_customers_by_stage(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_stage").agg(F.count("*").alias("customer_count"))


def load_customers(tables: InputTables) -> DataFrame:
    """Build the customer dimension from the input tables."""
    return dim_customers(
        silver.CRM_COMPANIES.load(
            tables, "crm_company_id", "company_name", "domain", "create_date"
        ),
        silver.PM_COMPANIES.load(
            tables, "pm_company_id", "crm_company_id", "company_name"
        ),
    )


def load_company_links(tables: InputTables) -> DataFrame:
    """Compute the `get_company_links` mapping from the input ids alone, without building the dimension."""
    pm_companies = silver.PM_COMPANIES.load(tables, "pm_company_id", "crm_company_id")
    crm_companies = silver.CRM_COMPANIES.load(tables, "crm_company_id")
    return semi_join(pm_companies, crm_companies, "crm_company_id")


def load_task_dimensions(
    tables: InputTables, customers: DataFrame
) -> dict[str, DataFrame]:
    """Build the task dimensions, loading users, statuses and types from the input tables."""
    users = materialize(silver.USERS.load(tables), "users")
    return build_task_dimensions(
        customers,
        users,
        silver.TASK_STATUSES.load(tables),
        silver.TASK_TYPES.load(tables),
    )


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CRM and PM companies into a single customer dimension."""
    return load_customers(InputTables(spark, data_dir))


def gold_task_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of task statuses and task types, each from its own latest run."""
    tables = InputTables(spark, data_dir)
    statuses = silver.TASK_STATUSES.load(tables).toDF("id", "name", "icon", "state")
    types = silver.TASK_TYPES.load(tables).toDF("id", "name", "icon")
    return union_all(
        [
            statuses.selectExpr("'task_statuses' AS entity", "*"),
            types.selectExpr("'task_types' AS entity", "*"),
        ]
    )


def gold_fact_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deal fact table: won deals with their customer and fleet-size cohort."""
    tables = InputTables(spark, data_dir)
    return fact_deals(silver.DEALS.load(tables), load_customers(tables))


def gold_fact_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the milestone fact table: one enriched row per current task."""
    tables = InputTables(spark, data_dir)
    return fact_milestones(
        silver.TASKS.load(tables), load_task_dimensions(tables, load_customers(tables))
    )


def customer_stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per stage as a sanity check after a gold refresh."""
    return count_customers_by_stage(gold_dim_customers(spark, data_dir))
