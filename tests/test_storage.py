"""Test idempotency and failure recovery for the landing zone, warehouse and watermarks."""

import gzip
import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from milepost.entities import PM_TASKS, PM_USERS
from milepost.plans import crm_extract, incremental, marks
from milepost.plans.drills import SimulatedCrash, CrashingLandingZone
from milepost.plans.landing import publish_rows, read_within_error_budget
from milepost.plans.retention import RunArchive, archive_runs
from milepost.sources.landing import REPLACED, LandingZone
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    make_df,
    collect_tuples,
    utc,
)

FIRST = "20250601T060000Z"
SECOND = "20250602T180000Z"
THIRD = "20250603T060000Z"


def make_user_pages(spark, *runs_and_times):
    pages = [
        {
            "response_id": response_id,
            "resource": "users/search",
            "run": run,
            "shard": 0,
            "page_no": 0,
            "page_size": 9,
        }
        | {
            "status": 200,
            "body": json.dumps([{"id": "u", "updated_at": time} for time in times]),
        }
        for response_id, (run, *times) in enumerate(runs_and_times)
    ]
    return make_df(spark, "api_responses", pages)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob("[!.]*")
        if path.is_file()
    }


def test_published_rows_round_trip(spark, data_dir):
    tasks = InputTables(spark, data_dir).raw(PM_TASKS)
    zone = LandingZone(spark)
    publish_rows(tasks, PM_TASKS, zone)
    assert_same_table(
        read_within_error_budget(zone, PM_TASKS).select(*tasks.columns), tasks
    )


def test_publish_writes_compact_gzipped_json_with_nulls_then_success_marker(
    spark, tmp_path
):
    users = make_df(spark, "id string, run string, email string", [("u", FIRST, None)])
    publish_rows(users, PM_USERS, LandingZone(spark, str(tmp_path)))
    (marker, marker_mtime), (part, part_mtime) = sorted(
        get_file_mtimes(tmp_path).items()
    )
    assert (
        marker
        == tmp_path / f"raw/pm/users_search/dt=2025-06-01/hr=06/run={FIRST}/_SUCCESS"
    )
    assert (
        part.parent == marker.parent
        and part.name.endswith(".json.gz")
        and part_mtime <= marker_mtime
    )
    assert gzip.decompress(part.read_bytes()) == b'{"id":"u","email":null}\n'


def test_publishing_empty_input_writes_no_files(spark, tmp_path):
    assert (
        publish_rows(
            make_df(spark, "pm_users", []), PM_USERS, LandingZone(spark, str(tmp_path))
        )
        == []
    )
    assert not list(tmp_path.iterdir())


def test_republishing_a_run_overwrites_only_that_run(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "a [b] 100%"))
    publish_rows(
        make_df(spark, "id string, run string", [("a", FIRST), ("b", SECOND)]),
        PM_USERS,
        zone,
    )
    publish_rows(
        make_df(spark, "id string, run string", [("c", SECOND)]), PM_USERS, zone
    )
    assert_same_rows(
        read_within_error_budget(zone, PM_USERS).select("id", "run"),
        [("a", FIRST), ("c", SECOND)],
    )
    assert [landed.run for landed in zone.committed_runs()] == [FIRST, SECOND]


def test_overwrite_keeps_existing_run_on_failure_and_backs_it_up_on_success(
    spark, tmp_path
):
    zone = LandingZone(spark, str(tmp_path))
    users = make_df(spark, "id string, run string", [("a", FIRST)])
    publish_rows(users, PM_USERS, zone)
    mtimes_before = get_file_mtimes(tmp_path)
    failing_df = spark.range(1).select(
        F.raise_error("lost").cast("string").alias("id"), F.lit(FIRST).alias("run")
    )
    with pytest.raises(PySparkException):
        publish_rows(failing_df, PM_USERS, zone)
    assert get_file_mtimes(tmp_path) == mtimes_before

    publish_rows(users.withColumn("id", F.lit("b")), PM_USERS, zone)
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [REPLACED, "raw"]
    (backup_file,) = (tmp_path / REPLACED).rglob("part-*.json.gz")
    assert gzip.decompress(backup_file.read_bytes()) == b'{"id":"a"}\n'


def test_crm_extraction_writes_returned_rows_and_logs_skipped_records(
    spark, sample_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "milepost")
    settings = crm_extract.CrmSettings(
        lookback_days=300, link_base="https://other.example/1"
    )
    companies = crm_extract.crm_extract_companies(
        spark, sample_dir, str(tmp_path), settings
    ).collect()
    landed_rows = [
        (part.parent.name.removeprefix("run="), *json.loads(line).values())
        for part in tmp_path.glob("raw/crm/companies/*/*/*/part*.json.gz")
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]
    assert_same_rows(landed_rows, companies)
    assert all(
        row.company_url == f"https://other.example/1/record/0-2/{row.id}"
        for row in companies
    )
    assert "'too_old':" in caplog.text
    assert (
        0
        < len(companies)
        < crm_extract.crm_extract_companies(spark, sample_dir).count()
    )
    assert "could not be fetched" in caplog.text


def test_crashed_sync_leaves_data_without_success_marker_or_watermark_until_restart(
    spark, tmp_path
):
    responses = make_user_pages(
        spark,
        (FIRST, "2025-05-30T10:00:00.5Z", "2025-05-30T10:00:00Z"),
        (SECOND, "2025-06-02"),
    )
    zone = LandingZone(spark, str(tmp_path))
    state = Warehouse(spark)
    empty_watermarks = make_df(spark, "sync_marks", [])
    with pytest.raises(SimulatedCrash):
        marks.sync_pm(
            responses,
            CrashingLandingZone(spark, str(tmp_path)),
            state,
            empty_watermarks,
        )
    assert zone.read_entities([PM_USERS]).count() == 3
    assert [landed.run for landed in zone.committed_runs()] == [FIRST]
    assert state.read_state(marks.WATERMARKS_TABLE) is None
    committed_mtimes = get_file_mtimes(tmp_path / zone.committed_runs()[0].folder)

    run_log = marks.sync_pm(responses, zone, state, empty_watermarks).select(
        "run", "records", "mark_after"
    )
    assert_same_rows(
        run_log,
        [(FIRST, 2, utc("2025-05-30 10:00:00.5")), (SECOND, 1, utc("2025-06-02"))],
    )
    assert zone.read_entities([PM_USERS]).count() == 3
    assert committed_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_empty_and_stale_runs_leave_watermark_unchanged(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    state = Warehouse(spark)
    empty_watermarks = make_df(spark, "sync_marks", [])
    marks.sync_pm(
        make_user_pages(spark, (FIRST, "2020-01-01")), zone, state, empty_watermarks
    )
    mtimes_before = get_file_mtimes(tmp_path)
    marks.sync_pm(
        make_user_pages(spark, (FIRST, "2020-01-01"), (SECOND,)),
        zone,
        state,
        empty_watermarks,
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    run_log = marks.sync_pm(
        make_user_pages(spark, (THIRD, "2021-01-01")), zone, state, empty_watermarks
    )
    week_before_first = utc("2025-05-25 06:00")
    assert_same_rows(
        run_log.select("run", "mark_after"),
        [(FIRST, week_before_first), (THIRD, week_before_first)],
    )
    assert collect_tuples(state.read_state(marks.WATERMARKS_TABLE)) == [
        ("users_search", week_before_first)
    ]


def test_sync_does_not_reingest_archived_runs(spark):
    zone = LandingZone(spark)
    state = Warehouse(spark)
    empty_watermarks = make_df(spark, "sync_marks", [])
    runs_and_times = [
        (FIRST, "2025-06-01"),
        (SECOND, "2025-06-02"),
        (THIRD, "2025-06-03"),
    ]
    marks.sync_pm(
        make_user_pages(spark, *runs_and_times[:2]), zone, state, empty_watermarks
    )
    assert [landed.run for landed in archive_runs(zone, RunArchive(spark))] == [FIRST]

    run_log = marks.sync_pm(
        make_user_pages(spark, *runs_and_times), zone, state, empty_watermarks
    )
    assert [landed.run for landed in zone.committed_runs()] == [SECOND, THIRD]
    assert_same_rows(
        run_log.select("run", "mark_after"),
        [(run, utc(time)) for run, time in runs_and_times],
    )


def test_advancing_watermarks_is_idempotent(spark, sample_dir, tmp_path):
    first_df, second_df = (
        marks.advance_sync_marks(spark, sample_dir, str(tmp_path)) for _ in range(2)
    )
    expected_df = first_df.selectExpr(
        "entity", "records", "new_mark AS previous_mark", "new_mark"
    )
    assert_same_table(second_df, expected_df)


def test_release_commits_tables_atomically(spark):
    warehouse = Warehouse(spark)
    warehouse.replace_all({"t/a": spark.range(1), "t/b": spark.range(1)})
    with pytest.raises(PySparkException), warehouse.release() as release:
        release.write({"t/a": spark.range(2)})
        assert warehouse.read("t/a").count() == 1
        release.write({"t/b": spark.range(2).select((1 / F.col("id")).alias("id"))})
    assert [df.count() for df in warehouse.read_existing("t/a", "t/b").values()] == [
        1,
        1,
    ]

    snapshot_df = warehouse.read("t/a")
    warehouse.replace("t/a", spark.range(3))
    assert (
        snapshot_df.count(),
        Warehouse(spark, warehouse.location).read("t/a").count(),
    ) == (1, 3)
    assert (len(warehouse.superseded("t/a")), warehouse.superseded("t/b")) == (2, [])
    with pytest.raises(FileNotFoundError):
        warehouse.read("t/c")


def test_incremental_upserts_with_replays_match_batch_deduplication(spark, odd_dir):
    tasks = InputTables(spark, odd_dir).raw(PM_TASKS)
    warehouse = Warehouse(spark)
    runs = sorted(row.run for row in tasks.select("run").distinct().collect())
    for run in runs + runs[:2]:
        merged_df = incremental.upsert(
            warehouse, "t/tasks", tasks.filter(F.col("run") == run)
        )
    assert_same_table(merged_df, incremental.deduplicate_deltas(tasks))


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").strip("/") in create_scratch_folder(
        spark, "test"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
