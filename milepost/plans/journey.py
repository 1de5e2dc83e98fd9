"""Customer journey: onboarding status and cycle times for each won deal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.classify import MILESTONE_DATES, implementation_status
from milepost.functions.times import days_between
from milepost.operators.joins import Keys, many_to_many_join
from milepost.plans import gold, silver
from milepost.plans.milestones import load_typed_tasks, pivot_milestone_dates
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

JOURNEY_VIEW = "view_customer_journey_summary"

_DEAL_METRIC_COLUMNS = (
    "deal_amount",
    "implementation_cost",
    "daily_routes",
    "close_date",
)
_PROGRESS_COLUMNS = (
    *MILESTONE_DATES.values(),
    "implementation_status",
    "days_close_to_golive",
    "days_golive_to_cs",
)
_ID_COLUMNS = ("deal_id", "crm_company_id", "pm_company_id")

ONBOARDING_COLUMNS = (
    *_ID_COLUMNS,
    "customer_size_cohort",
    *_DEAL_METRIC_COLUMNS,
    *_PROGRESS_COLUMNS,
)
JOURNEY_COLUMNS = (
    *_ID_COLUMNS,
    "customer_name",
    "customer_size_cohort",
    *_DEAL_METRIC_COLUMNS,
    *_PROGRESS_COLUMNS,
    "deal_url",
    "company_url",
)


def build_company_progress(
    company_links: DataFrame,
    milestone_facts: DataFrame,
    date_columns: Mapping[str, str] = MILESTONE_DATES,
) -> DataFrame:
    """Add milestone dates to each PM-to-CRM company link."""
    return company_links.join(
        pivot_milestone_dates(milestone_facts, dates=date_columns),
        "pm_company_id",
        "left",
    )


def with_progress(
    deals: DataFrame, progress: DataFrame, row_key: Keys = "deal_id"
) -> DataFrame:
    """Join deals to the output of `build_company_progress` and add the implementation status and cycle times."""
    return many_to_many_join(
        deals, progress, "crm_company_id", left_key=row_key, right_key="pm_company_id"
    ).withColumns(
        {
            "implementation_status": implementation_status(),
            "days_close_to_golive": days_between("close_date", "golive_date"),
            "days_golive_to_cs": days_between("golive_date", "cs_handoff_date"),
        }
    )


def build_journey_summary(
    deal_facts: DataFrame, customers: DataFrame, milestone_facts: DataFrame
) -> DataFrame:
    """Build the dashboard view by joining each deal fact row to the progress of each of its PM companies.

    The deal fact already has one row per PM company, so a deal fans out to k * k rows if its CRM company
    has k PM companies. Use `onboardings` for counts and averages.
    """
    progress = build_company_progress(
        gold.get_company_links(customers), milestone_facts
    )
    return with_progress(
        deal_facts, progress, row_key=["deal_id", "customer_name"]
    ).select(*JOURNEY_COLUMNS)


def onboardings(deals: DataFrame, progress: DataFrame) -> DataFrame:
    """Return exactly one journey row per silver deal and PM company; a deal with no PM company gets one row."""
    return with_progress(gold.with_cohort(deals), progress).select(*ONBOARDING_COLUMNS)


def compute_handoff_lags(
    deals: DataFrame, company_links: DataFrame, milestone_facts: DataFrame
) -> DataFrame:
    """Compute the days from deal close to sales handoff, and from handoff to first contact, per onboarding."""
    date_columns = {**MILESTONE_DATES, "Sales Handoff": "sales_handoff_date"}
    first_contact = F.least("welcome_email_date", "welcome_call_date")
    return with_progress(
        deals, build_company_progress(company_links, milestone_facts, date_columns)
    ).select(
        "deal_id",
        "pm_company_id",
        "close_date",
        "sales_handoff_date",
        first_contact.alias("first_contact_date"),
        days_between("close_date", "sales_handoff_date").alias("days_close_to_handoff"),
        days_between("sales_handoff_date", first_contact).alias(
            "days_handoff_to_contact"
        ),
    )


def publish_view(journey: DataFrame) -> DataFrame:
    """Register the journey as a temporary view for SQL users; the view is evaluated on read."""
    journey.createOrReplaceTempView(JOURNEY_VIEW)
    return journey


def load_milestone_tasks(tables: InputTables) -> DataFrame:
    """Compute only the milestone fact columns that the journey needs from the input tables."""
    return load_typed_tasks(tables, "pm_company_id", "completed_at")


def load_deal_metrics(tables: InputTables) -> DataFrame:
    """Load the ids, amounts, fleet size and close date of the current deals."""
    return silver.DEALS.load(tables, "deal_id", "crm_company_id", *_DEAL_METRIC_COLUMNS)


def load_company_progress(tables: InputTables) -> DataFrame:
    return build_company_progress(
        gold.load_company_links(tables), load_milestone_tasks(tables)
    )


def customer_journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the journey view: milestone dates, implementation status and cycle times of won deals."""
    tables = InputTables(spark, data_dir)
    customers = materialize(gold.load_customers(tables), "customers")
    deal_facts = gold.fact_deals(silver.DEALS.load(tables), customers)
    return publish_view(
        build_journey_summary(deal_facts, customers, load_milestone_tasks(tables))
    )


def customer_onboardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one journey row per deal and PM company, a grain that is safe for counts and averages."""
    tables = InputTables(spark, data_dir)
    return onboardings(load_deal_metrics(tables), load_company_progress(tables))


def sales_handoff_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between sales and onboarding using the Sales Handoff milestone, which the journey omits."""
    tables = InputTables(spark, data_dir)
    return compute_handoff_lags(
        load_deal_metrics(tables),
        gold.load_company_links(tables),
        load_milestone_tasks(tables),
    )


def company_milestone_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest completion date for the nine milestones, one column per milestone."""
    tables = InputTables(spark, data_dir)
    milestone_dates = pivot_milestone_dates(load_milestone_tasks(tables))
    joined = milestone_dates.join(
        gold.load_company_links(tables), "pm_company_id", "left"
    )
    return joined.select("pm_company_id", "crm_company_id", *MILESTONE_DATES.values())
