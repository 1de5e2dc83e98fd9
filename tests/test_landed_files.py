"""Oddly named files, undeclared fields and the archive of superseded runs. All lines are made up for the tests."""

import gzip
import json
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.entities import CRM_DEALS, RAW_ENTITIES
from milepost.functions.paths import original_path, escape_path
from milepost.plans import landing, retention
from milepost.plans.drills import SimulatedCrash
from milepost.sources.archive import restore
from milepost.sources.folders import Folder
from milepost.sources.landing import HiddenFilesError, LandingZone
from milepost.streaming.ingest import stream_landing_ingest
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table,
    collect_tuples,
    write_tables,
)

DEALS_PATH = "raw/crm/deals"


def make_line_rows(files):
    return [
        (path, line_no, None, text)
        for path, texts in files.items()
        for line_no, text in enumerate(texts)
    ]


@given(
    st.lists(st.sampled_from(["/", "_", ".", ":", "~", "x", "~x5F", "~x7E", "a"])).map(
        "".join
    )
)
def test_escape_path_escapes_special_characters_and_round_trips(suffix):
    path = f"raw/{suffix}"
    assert original_path(escape_path(path)) == path
    assert ":" not in escape_path(path) and "/_" not in escape_path(path)


def test_external_hidden_files_are_reported_and_can_be_unhidden(spark, tmp_path):
    paths = [f"{DEALS_PATH}/run=1/_a.json.gz", f"{DEALS_PATH}/.manual/_b/.c.json.gz"]
    for path in [
        *paths,
        f"{DEALS_PATH}/run=1/_SUCCESS",
        f"{DEALS_PATH}/run=1/.upload.tmp",
    ]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(gzip.compress(b"{}\n"))
    zone = LandingZone(spark, str(tmp_path))
    with pytest.raises(HiddenFilesError, match=r"\.manual.*_a\.json\.gz"):
        zone.read_entities(RAW_ENTITIES)
    with pytest.raises(HiddenFilesError, match=r"_a\.json\.gz"):
        zone.read_runs(zone.latest_committed_run(CRM_DEALS))
    zone.reveal_hidden_files()
    assert_same_rows(zone.read_entities([CRM_DEALS]).select("source_file"), zip(paths))


def test_undeclared_fields_are_queryable_and_preserve_values(spark, tmp_path):
    texts = [
        '{"id":1,"tier":"gold","Tier":1.50,"run":true,"a.b":[1, {"c":null}],"gone":null,"amount":"7"}',
        '{"tier":1,"tier":{"level":2e0},"ID":""}',
        '{"id":3,"tier":"of a bad line","closedate":"soon"}',
    ]
    data_dir = write_tables(
        tmp_path, landing_lines=make_line_rows({f"{DEALS_PATH}/run=1/a.json.gz": texts})
    )
    expected = [
        ("1", "tier", "gold", None),
        ("1", "Tier", "1.50", None),
        ("1", "run", "true", None),
    ]
    expected += [
        ("1", "a.b", None, '[1,{"c":null}]'),
        (None, "tier", None, '{"level":2e0}'),
        (None, "ID", "", None),
    ]
    assert_same_rows(
        landing.raw_undeclared_fields(spark, data_dir).drop("entity", "source_file"),
        expected,
    )
    result_df = spark.sql(
        "SELECT tier, Tier_, run, run_, gone, amount FROM raw_crm_deals WHERE id = '1'"
    )
    assert collect_tuples(result_df) == [("gold", "1.50", "1", "true", None, "7")]


def test_undeclared_fields_match_brute_force(spark, data_dir):
    expected = [
        (line.path, field)
        for line in brute_force.parse_data_lines(read_table(data_dir, "landing_lines"))
        if not line.reason
        for field, value in line.document.items()
        if field not in line.entity.fields and value is not None
    ]
    assert_same_rows(
        landing.raw_undeclared_fields(spark, data_dir).select("source_file", "field"),
        expected,
    )


def test_inventory_after_archiving_matches_brute_force(spark, data_dir):
    files = defaultdict(list)
    for row in read_table(data_dir, "landing_lines"):
        files[row["file_path"]] += (
            [row["line_text"]] if (row["line_text"] or "").strip(" \t\r\n") else []
        )
    run_keys = {
        path: (path.split("/")[2], path.partition("run=")[2].partition("/")[0] or None)
        for path in files
    }
    committed_files = {
        path: run_key
        for path, run_key in run_keys.items()
        if run_key[1]
        and path.endswith(".json.gz")
        and f"{path.rpartition('/')[0]}/_SUCCESS" in files
    }
    latest_runs = dict(sorted(committed_files.values()))
    archived_paths = {
        path
        for path, (entity, run) in committed_files.items()
        if run < latest_runs[entity]
    }
    expected = [
        (
            path,
            *run_keys[path],
            "archive" if path in archived_paths else "landing",
            len(texts),
            sum(map(len, texts)),
        )
        for path, texts in files.items()
        if not path.endswith("/_SUCCESS")
    ]
    assert_same_rows(retention.landing_archive_runs(spark, data_dir), expected)


@pytest.mark.parametrize("moves_before_the_stop", [1, 2])
def test_interrupted_archiving_can_be_retried_and_run_restored(
    spark, monkeypatch, moves_before_the_stop
):
    texts = [f'{{"id":{i % 7}}}' for i in range(30)] + ["", "bad"]
    files = {
        f"{DEALS_PATH}/run={run}/{name}": texts
        for run in "123"
        for name in ("_a.json.gz", "b.tmp", "_SUCCESS")
    }
    zone = restore(make_df(spark, "landing_lines", make_line_rows(files)))
    archive = retention.RunArchive(spark)
    remaining_moves = iter(range(moves_before_the_stop))
    original_move = Folder.move

    def move_or_crash(*args):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", move_or_crash)
        retention.archive_runs(zone, archive, runs_to_keep=2)
    retention.archive_runs(zone, archive, runs_to_keep=2)
    assert [landed_run.run for landed_run in zone.committed_runs()] == ["2", "3"]
    assert retention.archive_runs(zone, archive, runs_to_keep=2) == []
    expected = [
        (path, "archive" if "run=1/_a" in path else "landing", 31)
        for path in files
        if "_SUCCESS" not in path
    ]
    assert_same_rows(
        retention.build_file_inventory(zone, archive).select(
            "file_path", "place", "lines"
        ),
        expected,
    )

    archive.restore("deals", "1", zone.files.location)
    restored_df = zone.read_runs(zone.committed_runs()[:1]).select(
        "source_file", "line_text"
    )
    assert collect_tuples(restored_df) == [
        (f"{DEALS_PATH}/run=1/_a.json.gz", text) for text in texts
    ]


@pytest.mark.parametrize(
    "texts", [['{"id":1}', '{"id":1}', None, "", " ", "b\u00e4d"], []]
)
def test_archiving_reads_each_landed_line_once(spark, texts):
    path = f"{DEALS_PATH}/run=1/a.json.gz"
    read_count = spark.sparkContext.accumulator(0)
    landed_df = make_df(
        spark, "source_file string, line_text string", [(path, text) for text in texts]
    )
    instrumented_col = F.udf(lambda text: read_count.add(1) or text, "string")(
        "line_text"
    )
    archive = retention.RunArchive(spark)
    archive.add(landed_df.withColumn("line_text", instrumented_col))
    assert_same_rows(
        archive.lines().drop("folder"), [(path, *line) for line in enumerate(texts)]
    )
    assert read_count.value == len(texts)


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("line_no > 0"),
        lambda df: df.withColumn("line_text", F.upper("line_text")),
        lambda df: df.withColumn("line_no", 1 - F.col("line_no")),
    ],
    ids=["lost", "altered", "swapped"],
)
def test_run_is_retained_when_archive_verification_fails(spark, monkeypatch, damage):
    files = {
        f"{DEALS_PATH}/run={run}/{name}": ["a", "b"]
        for run in "12"
        for name in ("a.json.gz", "_SUCCESS")
    }
    zone = restore(make_df(spark, "landing_lines", make_line_rows(files)))
    archive = retention.RunArchive(spark)
    original_read = archive._read
    with monkeypatch.context() as patch, pytest.raises(retention.ArchiveMismatchError):
        # Simulate corruption when the archive is read back.
        patch.setattr(archive, "_read", lambda path: damage(original_read(path)))
        retention.archive_runs(zone, archive)
    assert [landed_run.run for landed_run in zone.committed_runs()] == ["1", "2"]
    assert archive.lines().isEmpty()


def test_run_with_only_empty_files_is_archived(spark, tmp_path):
    for run in "12":
        (folder := tmp_path / DEALS_PATH / f"run={run}").mkdir(parents=True)
        (folder / "a.json.gz").write_bytes(gzip.compress(b""))
        (folder / "_SUCCESS").touch()
    zone = LandingZone(spark, str(tmp_path))
    archive = retention.RunArchive(spark)
    assert [landed_run.run for landed_run in retention.archive_runs(zone, archive)] == [
        "1"
    ]
    assert [landed_run.run for landed_run in zone.committed_runs()] == [
        "2"
    ] and archive.lines().isEmpty()
