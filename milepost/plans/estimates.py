"""Approximate aggregations using mergeable sketches: tasks are scanned once and only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.entities import PM_TASKS
from milepost.functions.times import period_start
from milepost.plans.milestones import load_typed_tasks
from milepost.sources.tables import InputTables

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Bounds the quantile rank error at 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
# Maximum error in a heavy hitter's count, as a fraction of the frequency threshold.
FREQUENCY_ERROR = 0.1

TASK_SOURCES = ("assigned_company_id", "assigned_user_id", "created_by_user_id")


def active_customers(raw_tasks: DataFrame) -> DataFrame:
    """Estimate the monthly and trailing three-month active company counts for each month with activity."""
    months = F.array(
        *(
            period_start(column, "month")
            for column in ("creation_date", "close_date", "updated_at")
        )
    )
    # Hash the id because the sketch ignores empty strings.
    company_sketch = F.hll_sketch_agg(
        F.xxhash64("assigned_company_id"), DISTINCT_SKETCH_BITS
    )
    monthly_sketches = (
        raw_tasks.select(
            "assigned_company_id", F.explode(F.array_distinct(months)).alias("month")
        )
        .dropna()
        .groupBy("month")
        .agg(company_sketch.alias("sketch"))
    )
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 2)) AS months_later")
        .groupBy(F.add_months("month", "months_later").alias("activity_month"))
        .agg(
            F.expr(
                "hll_sketch_estimate(hll_union_agg(if(months_later = 0, sketch, NULL))) AS active_customers"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS active_3_months"),
        )
        .filter("active_customers > 0")
    )


def estimate_duration_quantiles(typed_tasks: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from task creation to completion for each milestone type."""
    percentiles = (50, 90, 99)
    duration_hours = F.expr(
        "(unix_micros(completed_at) - unix_micros(created_at)) / 3600e6"
    )
    quantiles = F.percentile_approx(
        duration_hours,
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        typed_tasks.filter("completed_at >= created_at")
        .groupBy("milestone_type")
        .agg(
            F.count("*").alias("tasks"),
            *(
                F.get(quantiles, index).alias(f"p{percentile}_hours")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each string column's non-null values found in at least `min_share` of all rows, with estimated counts.

    The threshold is lowered by a tenth of `min_share` to allow for sketch error.
    """
    max_error = FREQUENCY_ERROR * min_share
    max_tracked = round(3 / max_error)
    return (
        df.select(*columns)
        .unpivot([], list(columns), "field", "value")
        .groupBy("field")
        .agg(
            F.count("*").alias("all_rows"),
            F.expr(
                f"approx_top_k(value, {max_tracked}, {max_tracked}) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .select("field", "all_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("all_rows") * (min_share - max_error))
        .selectExpr("field", "item AS field_value", "count AS estimated_rows")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers with task activity per month and per trailing three-month window."""
    return active_customers(InputTables(spark, data_dir).raw(PM_TASKS))


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of task completion time for each milestone type."""
    return estimate_duration_quantiles(
        load_typed_tasks(InputTables(spark, data_dir), "created_at", "completed_at")
    )


def approx_dominant_task_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and staff accounts each make up at least 1% of all landed task rows."""
    return find_heavy_hitters(InputTables(spark, data_dir).raw(PM_TASKS), TASK_SOURCES)
