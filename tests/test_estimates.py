"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from milepost.plans import estimates
from tests.brute_force import group_by
from tests.helpers import read_table, run_crosscheck_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_counts_are_within_five_percent(spark, data_dir):
    customers_by_month = defaultdict(set)
    for task in read_table(data_dir, "pm_tasks"):
        for timestamp in (
            task["creation_date"],
            task["close_date"],
            task["updated_at"],
        ):
            if timestamp and task["assigned_company_id"] is not None:
                customers_by_month[12 * timestamp.year + timestamp.month].add(
                    task["assigned_company_id"]
                )
    rows = estimates.approx_active_customers(spark, data_dir).collect()
    assert sorted(12 * day.year + day.month for day, _, _ in rows) == sorted(
        customers_by_month
    )
    for day, monthly_count, three_month_count in rows:
        customer_sets = [
            customers_by_month.get(12 * day.year + day.month - lag, set())
            for lag in range(3)
        ]
        assert monthly_count == pytest.approx(len(customer_sets[0]), rel=0.05, abs=2)
        assert three_month_count == pytest.approx(
            len(set.union(*customer_sets)), rel=0.05, abs=2
        )


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    closed_tasks = [
        (
            task["milestone_type"],
            (task["close_date"] - task["creation_date"]).total_seconds() / 3600,
        )
        for task in run_crosscheck_sql("current_tasks", data_dir)
        if task["close_date"]
        and task["creation_date"]
        and task["close_date"] >= task["creation_date"]
    ]
    tasks_by_milestone = group_by(closed_tasks, lambda row: row[0])
    durations = {
        milestone: sorted(hours for _, hours in rows)
        for milestone, rows in tasks_by_milestone.items()
    }
    rows = estimates.approx_task_duration_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (milestone, len(hours)) for milestone, hours in durations.items()
    )
    for milestone, count, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                durations[milestone][min_rank - 1] - 1e-9
                <= estimate
                <= durations[milestone][max_rank - 1] + 1e-9
            )


def test_dominant_sources_include_all_heavy_hitters_and_no_rare_values(spark, data_dir):
    tasks = read_table(data_dir, "pm_tasks")
    sources = (
        (field, task[field]) for task in tasks for field in estimates.TASK_SOURCES
    )
    exact_counts = Counter(
        (field, value) for field, value in sources if value is not None
    )
    rows = estimates.approx_dominant_task_sources(spark, data_dir).collect()
    approx_counts = {(field, value): count for field, value, count in rows}
    assert {
        source for source, count in exact_counts.items() if count >= 0.01 * len(tasks)
    } <= approx_counts.keys()
    for source, count in approx_counts.items():
        assert exact_counts[source] >= 0.005 * len(tasks)
        assert count == pytest.approx(exact_counts[source], abs=0.005 * len(tasks))


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    value = F.expr(
        "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    )
    rows = estimates.find_heavy_hitters(
        spark.range(500_000).select(value.alias("source")), ["source"]
    ).collect()
    assert [(row.field_value, row.estimated_rows) for row in rows] == [
        ("one percent", pytest.approx(5_000, abs=500))
    ]


def test_low_min_share_returns_thousands_of_heavy_hitters(spark):
    df = spark.range(8_000).selectExpr("string(id % 4000) AS source")
    assert (
        estimates.find_heavy_hitters(df, ["source"], min_share=1 / 4000).count() == 4000
    )
