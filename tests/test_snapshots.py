from random import Random

import pytest

from milepost.entities import PM_USERS
from milepost.operators.snapshots import (
    build_all_snapshots,
    pair_consecutive_snapshots,
    build_current_snapshot,
    newest,
)
from milepost.plans import history, incremental, journey, silver
from milepost.sources.tables import InputTables
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    make_df,
    physical_plan,
    get_shuffle_columns,
)

RAW_SCHEMA = "id string, run string, updated_at int, is_archived boolean, name string"


def test_deduplication_breaks_ties_by_greatest_value_with_nulls_lowest(spark):
    ascending = [
        (None, ["z"]),
        (False, None),
        (False, []),
        (False, [None]),
        (False, ["a"]),
        (False, ["a", None]),
    ]
    ascending += [(False, ["～"]), (False, ["\U0001f69a"]), (True, None)]
    rows = [
        (key, *row) for key in range(len(ascending)) for row in ascending[: key + 1] * 2
    ]
    Random(1).shuffle(rows)
    result_df = newest(
        make_df(spark, "key int, flag boolean, names array<string>", rows), ["key"]
    )
    assert_same_rows(result_df, [(key, *row) for key, row in enumerate(ascending)])


def test_unselected_columns_still_affect_deduplication(spark):
    raw_df = make_df(
        spark, RAW_SCHEMA, [("a", "1", 2, None, "new"), ("a", "1", 1, None, "old")]
    )
    assert_same_rows(build_current_snapshot(raw_df, "name"), [("new",)])


def test_active_record_is_kept_over_newer_archived_duplicate(spark):
    rows = [
        ("a", "1", 1, None, "live"),
        ("a", "1", 2, True, "archived"),
        ("b", "1", 1, True, "archived"),
    ]
    assert_same_rows(
        build_current_snapshot(make_df(spark, RAW_SCHEMA, rows), "id", "name"),
        [("a", "live")],
    )


def test_current_snapshot_is_empty_when_latest_run_has_no_valid_rows(spark):
    raw_df = make_df(
        spark, RAW_SCHEMA, [("a", "1", 1, None, "old"), (None, "2", 1, None, "no id")]
    )
    assert build_current_snapshot(raw_df).isEmpty()
    assert_same_rows(build_all_snapshots(raw_df, "run", "id"), [("1", "a")])
    pairs_df = pair_consecutive_snapshots(raw_df, ["name"]).select(
        "run", "previous_run", "now.name"
    )
    assert_same_rows(pairs_df, [("1", None, "old"), ("2", "1", None)])


@pytest.mark.parametrize("runs_per_block", [1, 3, 6])
def test_pairs_consecutive_snapshots_across_blocks(spark, runs_per_block):
    rng = Random(2)
    runs = [f"r{i:02d}" for i in range(12)]
    rows = [
        (
            rng.choice(["hot", "hot", "a", "b", "c", None]),
            run,
            updated_at,
            rng.random() < 0.2,
            rng.choice("xy"),
        )
        for run in runs
        for updated_at in range(4)
    ]
    names = {
        (key, run): name
        for key, run, _, is_archived, name in rows
        if key and not is_archived
    }
    expected = [
        (key, run, previous_run, names.get((key, previous_run)), names.get((key, run)))
        for key in {key for key, _ in names}
        for previous_run, run in zip([None, *runs], runs)
        if (key, previous_run) in names or (key, run) in names
    ]
    pairs_df = pair_consecutive_snapshots(
        make_df(spark, RAW_SCHEMA, rows), ["name"], runs_per_block
    )
    assert_same_rows(
        pairs_df.selectExpr(
            "id", "run", "previous_run", "before.name AS was", "now.name"
        ),
        expected,
    )


def test_run_filter_is_pushed_down_and_partial_aggregation_precedes_shuffle(
    spark, sample_dir
):
    plan = physical_plan(silver.silver_pm_users(spark, sample_dir))
    assert "EqualTo(run,ScalarSubquery" in plan
    assert plan.index("Exchange hashpartitioning(id") < plan.index(
        "partial_max(struct("
    )


def test_partitioning_by_run_preserves_results_and_enables_pruning(
    spark, odd_dir, tmp_path
):
    spark.read.parquet(f"{odd_dir}/pm_tasks.parquet").write.partitionBy("run").parquet(
        f"{tmp_path}/pm_tasks.parquet"
    )
    assert "PartitionFilters: [isnotnull(run" in physical_plan(
        silver.silver_pm_tasks(spark, str(tmp_path))
    )
    for job in (
        silver.silver_pm_tasks,
        incremental.tasks_incremental_merge,
        history.task_snapshot_changes,
    ):
        assert_same_table(job(spark, str(tmp_path)), job(spark, odd_dir))


def write_users_by_run(spark, folder):
    rows = [{"id": "old", "run": "r1"}, {"id": "new", "run": "r2"}, {"id": "no run"}]
    make_df(spark, "pm_users", rows).write.partitionBy("run").parquet(
        f"{folder}/pm_users.parquet"
    )
    return folder / "pm_users.parquet"


def test_older_run_partitions_are_not_read(spark, tmp_path):
    for part_file in write_users_by_run(spark, tmp_path).glob("run=r1/*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        part_file.write_bytes(b"not a Parquet file")
    assert_same_rows(
        silver.silver_pm_users(spark, str(tmp_path)).select("user_id"), [("new",)]
    )


def test_latest_run_ignores_filtered_out_and_empty_partitions(spark, tmp_path):
    table_path = write_users_by_run(spark, tmp_path)
    earlier_runs_df = (
        InputTables(spark, str(tmp_path)).raw(PM_USERS).filter("run < 'r2'")
    )
    assert_same_rows(build_current_snapshot(earlier_runs_df, "id"), [("old",)])
    (table_path / "run=r3").mkdir()
    assert_same_rows(
        silver.silver_pm_users(spark, str(tmp_path)).select("user_id"), [("new",)]
    )


def test_journey_summary_prunes_description_columns(spark, sample_dir):
    assert "description" not in physical_plan(
        journey.customer_journey_summary(spark, sample_dir)
    )


def test_change_feed_shuffles_tasks_once(spark, sample_dir):
    shuffles = get_shuffle_columns(history.task_snapshot_changes(spark, sample_dir))
    assert sum(columns.startswith("[id#") for columns in shuffles) == 1
