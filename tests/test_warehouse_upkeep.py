"""Test batch and streaming on a shared warehouse, small deltas, the silver quality gate and gold catalog publishing."""

import pytest
from pyspark.sql import functions as F
from milepost.plans import gate, incremental, publishing, silver
from milepost.plans.journey import JOURNEY_VIEW
from milepost.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    make_df,
    records,
    get_shuffle_columns,
    collect_tuples,
    utc,
    write_tables,
    written_frames,
)


def tasks(run, ids, name="task", day=1):
    return [
        {
            "id": str(id),
            "run": run,
            "name": name,
            "updated_at": utc(f"2025-01-{day:02d}"),
        }
        for id in ids
    ]


def test_small_deltas_are_written_as_patches_until_compaction(spark):
    warehouse, expected = Warehouse(spark), {}
    for day, ids, expected_write_count in [
        (1, range(100), 100),
        (2, range(95, 105), 10),
        (3, range(90, 100), 15),
        (4, range(20), 105),
    ]:
        stale_rows = tasks(f"2025010{day}T000000Z", expected, "stale")
        with written_frames() as written_dfs:
            delta_df = make_df(
                spark,
                "pm_tasks",
                tasks(f"2025010{day}T000000Z", ids, f"day {day}", day) + stale_rows,
            )
            incremental.upsert(warehouse, "t/tasks", delta_df)
        expected |= dict.fromkeys(map(str, ids), f"day {day}")
        assert_same_rows(
            Warehouse(spark, warehouse.location).read("t/tasks").select("id", "name"),
            expected.items(),
        )
        assert (
            warehouse.read_folder(
                "t/tasks", warehouse.versions("t/tasks")["t/tasks"]
            ).count()
            == expected_write_count
        )
        if expected_write_count < 100:
            assert not get_shuffle_columns(written_dfs[-1])
            assert len(warehouse.superseded("t/tasks")) == day - 2


def test_quality_gate_rejects_low_row_counts_and_resumes_from_saved_results(spark):
    rows = [
        {"id": "gone", "run": "1", "is_archived": True},
        *tasks("2", range(10)),
        *tasks("3", "aaaaabcd"),
    ]
    warehouse = Warehouse(spark)
    gate.apply_quality_gate({silver.TASKS: make_df(spark, "pm_tasks", rows)}, warehouse)
    rows += tasks("4", range(4)) + tasks("5", range(5)) + tasks("6", range(3))
    assert_same_rows(
        gate.apply_quality_gate(
            {silver.TASKS: make_df(spark, "pm_tasks", rows)}, warehouse
        ).drop("table_name"),
        [
            ("1", 0, None, False, None, 0),
            ("2", 10, None, True, "2", 10),
            ("3", 4, 10, False, "2", 10),
            ("4", 4, 10, False, "2", 10),
            ("5", 5, 10, True, "5", 5),
            ("6", 3, 5, True, "6", 3),
        ],
    )


def test_empty_input_produces_no_gate_results_and_empty_published_tables(
    spark, empty_dir
):
    assert gate.silver_quality_gate(spark, empty_dir).isEmpty()
    published_df = publishing.gold_catalog_publish(spark, empty_dir)
    assert collect_tuples(
        published_df.agg(F.count_distinct("phase", "table_name"), F.max("row_count"))
    ) == [(14, 0)]


def test_both_publish_phases_share_one_latest_run_query(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        pm_tasks=[
            *tasks("1", "abcd"),
            *tasks("2", "aab"),
            {"run": "2"},
            *tasks("3", "abc"),
            *tasks(None, "z"),
        ],
        crm_deals=[{"id": "only new", "run": "4"}],
        pm_users=[{"id": "only old", "run": ""}],
    )
    source_queries = []
    original_collect = type(spark.range(0)).collect

    def spy_collect(df):
        if any(data_dir in path for path in df.inputFiles()):
            source_queries.append(df)
        return original_collect(df)

    monkeypatch.setattr(type(spark.range(0)), "collect", spy_collect)
    published_df = publishing.gold_catalog_publish(spark, data_dir, new_runs_from="3")
    assert_same_rows(
        published_df.filter("row_count > 0")
        .select("phase", "table_name", "row_count")
        .distinct(),
        [
            ("first", "fact_implementation_milestones", 2),
            ("first", "dim_users", 1),
            ("second", "fact_implementation_milestones", 3),
            ("second", "dim_users", 1),
            ("second", "fact_deals", 1),
            ("second", JOURNEY_VIEW, 1),
        ],
    )
    assert len(source_queries) == 1
