"""Tests for the main jobs' physical plans without broadcast joins and with join fan-out from a skewed customer."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.plans import gold, journey, onboarding
from tests.helpers import physical_plan, settings, get_shuffle_columns, write_tables


def test_skewed_customer_is_partitioned_across_all_cores_with_default_config(
    spark, tmp_path
):
    run = {"run": "20250630T140003Z"}
    data_dir = write_tables(
        tmp_path,
        crm_companies=[{**run, "id": "1"}],
        crm_deals=[{**run, "id": f"d{i}", "company_id": "1"} for i in range(100)],
        pm_companies=[{**run, "id": f"c{i}", "crm_id": "1"} for i in range(300)],
    )
    partition_counts_df = (
        journey.customer_journey_summary(spark, data_dir)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    cores = spark.sparkContext.defaultParallelism
    assert (
        sum(sizes) == 9_000_000
        and len(sizes) >= cores
        and max(sizes) <= sum(sizes) * 1.5 / cores
    )


@pytest.mark.parametrize(
    "job",
    [
        journey.customer_journey_summary,
        onboarding.stalled_implementations,
        gold.gold_fact_milestones,
    ],
)
def test_no_input_is_scanned_more_than_twice(spark, odd_dir, as_if_large, job):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = re.findall(
            r"FileScan parquet \[(.*?)\] .*?/(\w+)\.parquet",
            physical_plan(job(spark, odd_dir)),
        )
    # Exclude the latest-run subquery: it reads only the run column, and Spark evaluates it once.
    scan_counts = Counter(
        table for columns, table in scans if re.search(r"\bid#", columns)
    )
    assert scan_counts["pm_tasks"] and max(scan_counts.values()) <= 2


def test_task_descriptions_are_shuffled_at_most_twice(spark, odd_dir, as_if_large):
    shuffles = get_shuffle_columns(gold.gold_fact_milestones(spark, odd_dir))
    # Deduplication shuffles descriptions once in a struct. Only the final join may shuffle them as a top-level column.
    assert (
        len(shuffles) > 12
        and sum("task_description#" in columns for columns in shuffles) <= 1
    )
