"""Dashboard reports on sales and onboarding. An onboarding is a deal paired with one of its PM companies.

The reports take silver deals and company progress. Deals and PM companies are many-to-many within a
customer, so the summaries use weighted counts to avoid materialising every pair.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.classify import (
    MILESTONE_DATES,
    STATUS_DATES,
    implementation_status,
    is_overdue,
    presence,
)
from milepost.functions.times import REPORT_TIME, days, days_between, period_start
from milepost.operators.joins import many_to_many_join, lookup_join
from milepost.plans import gold
from milepost.plans.journey import (
    build_company_progress,
    load_company_progress,
    load_deal_metrics,
    with_progress,
)
from milepost.plans.marts import EXPECTED_GOLIVE_DAYS
from milepost.plans.milestones import load_typed_tasks
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

COHORT = "customer_size_cohort"
MAX_IDLE_DAYS = 30

# Maps each funnel step to the minimum status required to reach it.
FUNNEL_STEPS = {
    "started": "Started",
    "reached_call": "In Progress",
    "reached_golive": "Go Live Complete",
    "handed_off": "Complete",
}


def days_to_golive() -> Column:
    """Return the days from deal close to go-live, or null if the customer is not live or went live before close."""
    return F.expr("if(days_close_to_golive >= 0, days_close_to_golive, NULL)")


def has_reached(status: str) -> Column:
    """Check whether an onboarding is at or beyond the given status."""
    statuses = list(STATUS_DATES)
    return F.col("implementation_status").isin(statuses[: statuses.index(status) + 1])


def group_onboardings(
    deals: DataFrame, companies: DataFrame, *extra_deal_keys: Column
) -> DataFrame:
    """Pre-aggregate each customer's onboardings by cohort, close date, go-live date and status.

    `weight` is the group size. `handoffs` counts those handed off on or after go-live, and `handoff_days`
    sums their days from go-live to handoff. `extra_deal_keys` are additional grouping columns for deals.
    """
    deal_groups = (
        gold.with_cohort(deals)
        .groupBy(
            "crm_company_id",
            COHORT,
            F.to_date("close_date").alias("close_date"),
            *extra_deal_keys,
        )
        .agg(F.count("*").alias("deals"))
    )
    days_to_handoff = days_between("golive_date", "cs_handoff_date")
    presence_cols = map(
        presence, ("cs_handoff_date", "welcome_call_date", "welcome_email_date")
    )
    progress = companies.groupBy(
        "crm_company_id", F.to_date("golive_date").alias("golive_date"), *presence_cols
    ).agg(
        F.count("*").alias("companies"),
        F.count_if(days_to_handoff >= 0).alias("handoffs"),
        F.sum(F.when(days_to_handoff >= 0, days_to_handoff.cast("double"))).alias(
            "handoff_days"
        ),
    )
    return many_to_many_join(
        deal_groups,
        progress,
        "crm_company_id",
        left_key=deal_groups.columns,
        right_key="golive_date",
    ).withColumns(
        {
            "weight": F.expr("deals * coalesce(companies, 1)"),
            "handoffs": F.expr("deals * handoffs"),
            "handoff_days": F.expr("deals * handoff_days"),
            "implementation_status": implementation_status(),
            "days_close_to_golive": days_between("close_date", "golive_date"),
        }
    )


def _weighted_count(condition: Column) -> Column:
    """Count onboardings by summing the weights of the groups that match `condition`."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def _weighted_mean(value: Column) -> Column:
    """Compute the mean of `value` weighted by group size, ignoring nulls."""
    return F.try_divide(
        F.sum(value.cast("double") * F.col("weight")),
        _weighted_count(value.isNotNull()),
    )


def compute_cycle_times(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to go-live, and mean days to handoff, per cohort.

    The exact percentiles keep one counter per distinct number of days, so the aggregation state stays small.
    """
    quantiles = F.percentile(days_to_golive(), [0.5, 0.9], F.col("weight"))
    return (
        group_onboardings(deals, companies)
        .groupBy(COHORT)
        .agg(
            F.sum("weight").alias("onboardings"),
            _weighted_count(F.expr("days_close_to_golive >= 0")).alias("live"),
            _weighted_count(F.expr("days_close_to_golive < 0")).alias(
                "live_before_close"
            ),
            _weighted_mean(days_to_golive()).alias("avg_days_to_golive"),
            F.get(quantiles, 0).alias("median_days_to_golive"),
            F.get(quantiles, 1).alias("p90_days_to_golive"),
            F.try_divide(F.sum("handoff_days"), F.sum("handoffs")).alias(
                "avg_days_to_cs"
            ),
        )
    )


def build_monthly_funnel(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Count the onboardings that reached each funnel step, by close month."""
    step_counts = [
        _weighted_count(has_reached(status)).alias(step)
        for step, status in FUNNEL_STEPS.items()
    ]
    return (
        group_onboardings(deals, companies)
        .groupBy(period_start("close_date", "month").alias("close_month"))
        .agg(F.sum("weight").alias("onboardings"), *step_counts)
        .withColumn("golive_rate", F.expr("reached_golive / onboardings"))
    )


def compute_forecast_accuracy(
    deals: DataFrame,
    companies: DataFrame,
    as_of: datetime,
    forecast_days: int = EXPECTED_GOLIVE_DAYS,
) -> DataFrame:
    """Compute error metrics for a fixed-duration go-live forecast, by cohort and close quarter."""
    error_days = days_to_golive() - forecast_days
    is_due = F.col("close_date") + days(forecast_days) < F.lit(as_of)
    return (
        group_onboardings(
            deals.filter("close_date IS NOT NULL"), companies, is_due.alias("is_due")
        )
        .groupBy(COHORT, period_start("close_date", "quarter").alias("close_quarter"))
        .agg(
            _weighted_count(error_days.isNotNull()).alias("measured"),
            _weighted_count(error_days <= 0).alias("on_time"),
            _weighted_mean(error_days).alias("mean_error_days"),
            _weighted_mean(F.abs(error_days)).alias("mean_abs_error_days"),
            _weighted_count(F.expr("is_due AND golive_date IS NULL")).alias("past_due"),
        )
    )


def estimate_survival_curve(
    deals: DataFrame, companies: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share not yet live, by cohort and days since deal close."""
    duration = days_between(
        "close_date", F.coalesce("golive_date", F.to_date(F.lit(as_of)))
    )
    counts_by_duration = (
        group_onboardings(deals, companies)
        .groupBy(COHORT, duration.alias("days_since_close"))
        .agg(
            F.sum("weight").alias("ended"),
            _weighted_count(F.isnotnull("golive_date")).alias("went_live"),
        )
        .filter("days_since_close >= 0")
    )
    window = Window.partitionBy(COHORT)
    survival_probability = F.product(F.expr("1 - went_live / at_risk")).over(
        window.orderBy("days_since_close")
    )
    return (
        counts_by_duration.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("days_since_close")))
        )
        .filter("went_live > 0")
        .select(
            COHORT,
            "days_since_close",
            "at_risk",
            "went_live",
            survival_probability.alias("share_waiting"),
        )
    )


def _top_n_per_key(
    df: DataFrame, n: int, partition_keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows per key, ranked in `place`. Each Spark task applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def find_slowest_golives(
    deals: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each cohort's slowest go-lives and the days by which they exceed the cohort mean.

    Only a customer's `top_n` earliest deals and `top_n` latest go-lives are joined. Any other pair is outranked
    by at least `top_n` pairs of the same customer, so the result is exact.
    """
    live_companies = materialize(
        companies.filter("golive_date IS NOT NULL"), "live-companies"
    )
    averages = (
        group_onboardings(deals, live_companies)
        .groupBy(COHORT)
        .agg(_weighted_mean(days_to_golive()).alias("average"))
    )
    closed_deals = gold.with_cohort(deals).filter("close_date IS NOT NULL")
    earliest_deals = _top_n_per_key(
        closed_deals,
        top_n,
        ["crm_company_id", COHORT],
        F.to_date("close_date"),
        "deal_id",
    )
    latest_golives = _top_n_per_key(
        live_companies,
        top_n,
        ["crm_company_id"],
        F.to_date("golive_date").desc(),
        "pm_company_id",
    )
    candidates = (
        earliest_deals.drop("place")
        .join(latest_golives.drop("place"), "crm_company_id")
        .withColumn("days_close_to_golive", days_between("close_date", "golive_date"))
        .filter("days_close_to_golive >= 0")
    )
    slowest = _top_n_per_key(
        candidates,
        top_n,
        [COHORT],
        F.desc("days_close_to_golive"),
        "deal_id",
        "pm_company_id",
    )
    return slowest.join(averages, COHORT).selectExpr(
        COHORT,
        "place",
        "deal_id",
        "pm_company_id",
        "days_close_to_golive",
        "days_close_to_golive - average AS days_over_average",
    )


def find_stalled_onboardings(
    deals: DataFrame,
    companies: DataFrame,
    tasks: DataFrame,
    as_of: datetime,
    max_idle_days: int = MAX_IDLE_DAYS,
) -> DataFrame:
    """Return onboardings that are not live and have been idle for over `max_idle_days`, with overdue task counts.

    A customer's live or recently active companies are collapsed into one row before the join with deals, so
    the cost scales with the number of stalled onboardings rather than all onboardings.
    """

    def is_recent(timestamp: Column | str) -> Column:
        return (days_between(timestamp, F.lit(as_of)) <= max_idle_days).eqNullSafe(True)

    is_live = F.expr("golive_date IS NOT NULL OR cs_handoff_date IS NOT NULL")
    is_idle = ~is_live & ~is_recent(F.greatest(*MILESTONE_DATES.values()))
    idle_progress = F.when(
        is_idle, F.struct("pm_company_id", *MILESTONE_DATES.values())
    )
    candidates = (
        companies.select("crm_company_id", idle_progress.alias("waiting"))
        .distinct()
        .selectExpr(
            "crm_company_id", "waiting IS NULL AS is_live_or_moving", "waiting.*"
        )
    )
    stalled = (
        with_progress(deals.filter(~is_recent("close_date")), candidates)
        .filter(has_reached("Pending Start") & F.expr("is_live_or_moving IS NOT TRUE"))
        .withColumn(
            "last_progress_at", F.greatest("close_date", *MILESTONE_DATES.values())
        )
        .withColumn("idle_days", days_between("last_progress_at", F.lit(as_of)))
    )
    overdue_counts = (
        tasks.filter(is_overdue("completed_at", "due_date", as_of))
        .groupBy("pm_company_id")
        .count()
    )
    return lookup_join(stalled, overdue_counts, "pm_company_id").selectExpr(
        "deal_id",
        "pm_company_id",
        "implementation_status",
        "deal_amount",
        "last_progress_at",
        "idle_days",
        "coalesce(count, 0) AS overdue_tasks",
    )


def aggregate_bookings(deals: DataFrame) -> DataFrame:
    """Roll up deals by month and cohort, with monthly subtotals and a grand total."""
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'month_cohort' WHEN 1 THEN 'month' ELSE 'total' END"
    )
    metrics = {
        "deals": F.count("*"),
        "companies": F.count_distinct("crm_company_id"),
        "priced_deals": F.count("deal_amount"),
        "total_amount": F.sum("deal_amount"),
        "total_implementation_cost": F.sum("implementation_cost"),
    }
    return (
        gold.with_cohort(deals)
        .withColumn("close_month", period_start("close_date", "month"))
        .rollup("close_month", COHORT)
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter("deals > 0")
        .select("grain", "close_month", COHORT, *metrics)
    )


def _load_deals_and_companies(tables: InputTables) -> tuple[DataFrame, DataFrame]:
    return load_deal_metrics(tables), load_company_progress(tables)


def cycle_times_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cycle times from deal close to go-live and from go-live to handoff, per fleet-size cohort."""
    return compute_cycle_times(*_load_deals_and_companies(InputTables(spark, data_dir)))


def onboarding_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report onboarding funnel progress by deal close month."""
    return build_monthly_funnel(
        *_load_deals_and_companies(InputTables(spark, data_dir))
    )


def golive_forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compare the fixed 30-day go-live forecast with actuals, by cohort and close quarter."""
    return compute_forecast_accuracy(
        *_load_deals_and_companies(InputTables(spark, data_dir)), as_of
    )


def golive_survival_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Estimate the share of customers not yet live, treating unfinished onboardings as right-censored."""
    return estimate_survival_curve(
        *_load_deals_and_companies(InputTables(spark, data_dir)), as_of
    )


def slowest_golives_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten slowest go-lives in each cohort and how far they exceed the cohort average."""
    return find_slowest_golives(
        *_load_deals_and_companies(InputTables(spark, data_dir))
    )


def stalled_implementations(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report customers with a won deal that are not live and have reached no milestone for over 30 days."""
    tables = InputTables(spark, data_dir)
    tasks = load_typed_tasks(tables, "pm_company_id", "completed_at", "due_date")
    return find_stalled_onboardings(
        load_deal_metrics(tables),
        build_company_progress(gold.load_company_links(tables), tasks),
        tasks,
        as_of,
    )


def bookings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report won deals, amounts and implementation costs by month and cohort, counting each deal once."""
    return aggregate_bookings(load_deal_metrics(InputTables(spark, data_dir)))
