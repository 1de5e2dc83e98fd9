"""Milestone sequence analysis: order violations, step durations and attribution to preceding deals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.classify import MILESTONE_DATES
from milepost.functions.times import days_between
from milepost.operators.asof import asof_join
from milepost.operators.joins import lookup_join
from milepost.operators.medians import exact_median
from milepost.plans import gold, silver
from milepost.plans.journey import load_milestone_tasks
from milepost.plans.milestones import (
    load_typed_tasks,
    pivot_milestone_dates,
    filter_milestone_tasks,
)
from milepost.sources.scratch import materialize
from milepost.sources.tables import InputTables

_MICROSECONDS_PER_HOUR = 3_600_000_000


def find_order_violations(dates: DataFrame) -> DataFrame:
    """Return one row per company and pair of milestones completed out of order, comparing calendar dates."""
    comparisons = ", ".join(
        f"'{earlier}', '{later}', bigint(datediff({earlier_date}, {later_date}))"
        for (earlier, earlier_date), (later, later_date) in combinations(
            MILESTONE_DATES.items(), 2
        )
    )
    num_pairs = len(MILESTONE_DATES) * (len(MILESTONE_DATES) - 1) // 2
    return (
        dates.filter("pm_company_id IS NOT NULL")
        .selectExpr(
            "pm_company_id",
            f"stack({num_pairs}, {comparisons}) AS (expected_earlier, expected_later, days_early)",
        )
        .filter("days_early > 0")
    )


def steps(dates: DataFrame) -> DataFrame:
    """Return one row per company and pair of consecutively completed milestones, with the elapsed `hours`."""
    milestone_structs = ", ".join(
        f"struct({date_col} AS time, {position} AS place, '{label}' AS label)"
        for position, (label, date_col) in enumerate(MILESTONE_DATES.items())
    )
    return (
        dates.filter("pm_company_id IS NOT NULL")
        .selectExpr("pm_company_id", f"sort_array(array({milestone_structs})) AS path")
        .selectExpr(
            "*", "posexplode(slice(path, 2, size(path))) AS (previous, reached)"
        )
        .filter("path[previous].time IS NOT NULL")
        .selectExpr(
            "pm_company_id",
            "path[previous].label AS from_milestone",
            "reached.label AS to_milestone",
            f"(unix_micros(reached.time) - unix_micros(path[previous].time)) / {_MICROSECONDS_PER_HOUR} AS hours",
        )
    )


def compute_step_durations(dates: DataFrame) -> DataFrame:
    """Compute the company count and the mean and exact median duration for each milestone transition."""
    group_keys = ["from_milestone", "to_milestone"]
    transitions = materialize(steps(dates).drop("pm_company_id"), "steps")
    means = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("companies"), F.avg("hours").alias("avg_hours")
    )
    medians = exact_median(transitions, group_keys, "hours", bucket_width=1 / 60)
    return means.join(medians.withColumnRenamed("median", "median_hours"), group_keys)


def attribute_to_deals(
    typed_tasks: DataFrame, links: DataFrame, deals: DataFrame
) -> DataFrame:
    """Aggregate completed tasks by deal and milestone type, using the customer's latest deal as of completion."""
    completed_tasks = filter_milestone_tasks(typed_tasks).filter(
        "completed_at IS NOT NULL"
    )
    completion_counts = (
        lookup_join(completed_tasks, links, "pm_company_id")
        .filter("crm_company_id IS NOT NULL")
        .groupBy(
            "crm_company_id", F.col("completed_at").alias("time"), "milestone_type"
        )
        .count()
    )
    deal_closes = deals.selectExpr("crm_company_id", "close_date AS time", "deal_id")
    return (
        asof_join(
            materialize(completion_counts, "completions"),
            deal_closes,
            on="crm_company_id",
            time="time",
        )
        .filter("version IS NOT NULL")
        .groupBy("version.deal_id", "milestone_type")
        .agg(
            F.sum("count").alias("tasks"),
            F.min("time").alias("first_completed_at"),
            F.max("time").alias("last_completed_at"),
            F.max(days_between("version.time", "time")).alias("days_from_close"),
        )
    )


def milestone_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose milestones were completed out of order, such as going live before data sign-off."""
    return find_order_violations(
        pivot_milestone_dates(load_milestone_tasks(InputTables(spark, data_dir)))
    )


def milestone_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed milestone transitions and their durations to identify bottlenecks."""
    return compute_step_durations(
        pivot_milestone_dates(load_milestone_tasks(InputTables(spark, data_dir)))
    )


def deal_milestone_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute milestones to the preceding deal, avoiding negative durations for repeat customers."""
    tables = InputTables(spark, data_dir)
    return attribute_to_deals(
        load_typed_tasks(tables, "task_id", "pm_company_id", "completed_at"),
        gold.load_company_links(tables),
        silver.DEALS.load(tables, "deal_id", "crm_company_id", "close_date"),
    )
