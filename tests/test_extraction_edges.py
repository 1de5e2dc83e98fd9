"""Exact digits, deep records, failing endpoints and repeated runs. All JSON here is made up for the tests."""

import json
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.entities import CRM_DEALS, PM_USERS
from milepost.operators import nested
from milepost.operators.joins import union_all
from milepost.plans import drills, landing, marks
from milepost.sources.folders import Folder
from milepost.sources.landing import LandingZone
from tests.helpers import (
    assert_same_rows,
    collect_tuples,
    utc,
    write_tables,
    written_frames,
)

RUN = "20250630T140000Z"
NEXT_RUN = "20250701T140000Z"
CLOSED_WON_PROPERTIES = '"closedate":"2025-06-01","dealstage":"closedwon"'


def responses(*specs):
    """Build API response rows from (resource, body) or (resource, body, overrides) tuples."""
    defaults = {"run": RUN, "shard": 0, "page_no": 0, "page_size": 99, "status": 200}
    return [
        {
            **defaults,
            "response_id": response_id,
            "resource": resource,
            "body": body,
            **dict(*overrides),
        }
        for response_id, (resource, body, *overrides) in enumerate(specs)
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "[",
                "]",
                "{",
                "}",
                ",",
                ":",
                " ",
                '"a"',
                '"a":',
                "1.50",
                "null",
                "[1,",
                '{"b":',
                "]}",
            ]
        ),
        max_size=12,
    )
)
@settings(max_examples=3000, deadline=None)
def test_iterative_parser_matches_stdlib_decoder(fragments):
    decoder = json.JSONDecoder(object_pairs_hook=tuple)

    def try_parse(parse, *args):
        try:
            return parse("".join(fragments), *args)
        except ValueError:
            return "not JSON"

    assert try_parse(nested._parse_iteratively, decoder) == try_parse(decoder.decode)


def test_driver_filesystem_calls_do_not_scale_with_file_count(
    spark, tmp_path, monkeypatch
):
    calls, locate = Counter(), Folder.locate
    monkeypatch.setattr(
        Folder,
        "locate",
        lambda folder, path: calls.update([folder.location]) or locate(folder, path),
    )
    for num_files in (1, 30):
        users_df = spark.range(60, numPartitions=num_files).select(
            "id", F.lit(RUN).alias("run")
        )
        landing.publish_rows(
            users_df, PM_USERS, LandingZone(spark, str(tmp_path / str(num_files)))
        )
        assert (
            len(list((tmp_path / str(num_files)).rglob("part-*.json.gz"))) == num_files
        )
    single_file_calls, multi_file_calls = calls.values()
    assert single_file_calls == multi_file_calls


def test_endpoint_failure_does_not_block_other_endpoints(spark, tmp_path):
    log = responses(
        ("lists/search", '[{"id":"l","updated_at":"2025-06-29"}]'),
        ("tasks/search", '[{"id":"t","updated_at":"2025-06-28"},{}]'),
        ("tasks/search", '[{"id":"t"}]', {"run": NEXT_RUN}),
        ("tags/search", None, {"status": 403}),
    )
    data_dir = write_tables(
        tmp_path, api_responses=log, sync_marks=[("lists_search", utc("2025-01-01"))]
    )
    unaffected = [
        ("tasks_search", False, 2, 3, utc("2025-06-28")),
        ("tags_search", False, 0, 0, None),
    ]
    expected = [(phase, *row) for phase in ("faulty", "repaired") for row in unaffected]
    expected += [("faulty", "lists_search", True, 0, 0, utc("2025-01-01"))]
    expected += [("repaired", "lists_search", False, 1, 1, utc("2025-06-29"))]
    assert_same_rows(drills.pm_extract_isolation(spark, data_dir), expected)
    baseline_df = marks.advance_sync_marks(spark, data_dir).select("entity", "new_mark")
    assert_same_rows(
        baseline_df,
        [(row[1], row[-1]) for row in expected if row[0] == "repaired" and row[-1]],
    )


def inject_error_for(resource, column):
    error_expr = F.when(
        F.col("resource") == resource, F.raise_error("made up for the test")
    )
    return error_expr.otherwise(F.col(column))


@pytest.fixture
def uneven_dir(spark, tmp_path):
    """Write a log with duplicate and null ids, a retry, an ignored page, an unusual resource and empty endpoints."""
    log = responses(
        ("lists/search", '[{"id":"l"}]'),
        ("tasks/search", '[{"id":"retried"}]'),
        ("tasks/search", '[{"id":"t"},{"id":"t"},{"id":null},7]'),
        ("tasks/search", '[{"id":"void"}]', {"page_no": 1}),
        ("users/search", '[{"id":"u"}]'),
        ("a%2F b=1/search", "[{}]"),
        ("fields/search", "[]"),
        ("tags/search", None),
        (None, '[{"id":"of no endpoint"}]'),
    )
    return write_tables(tmp_path, api_responses=log)


EDGE_CASE_RECORDS = [
    ("tasks_search", '{"id":"t"}'),
    ("tasks_search", '{"id":"t"}'),
    ("tasks_search", '{"id":null}'),
    ("a%2F b=1_search", "{}"),
    ("users_search", '{"id":"u"}'),
    ("lists_search", '{"id":"l"}'),
]


def assert_all_landed_except(failed_resources, extraction, zone):
    expected = [
        row
        for row in EDGE_CASE_RECORDS
        if row[0].replace("_", "/") not in failed_resources
    ]
    assert list(extraction.errors) == failed_resources
    assert_same_rows(
        zone.read_runs(zone.committed_runs()).select("entity", "line_text"), expected
    )
    assert_same_rows(union_all(extraction.records).select("entity", "record"), expected)


def test_isolation_report_does_not_rescan_response_log_or_new_runs(spark, uneven_dir):
    with written_frames() as written_dfs:
        report_df = drills.pm_extract_isolation(spark, uneven_dir).select(
            "phase", "entity", "committed_runs", "records"
        )
    unaffected = [
        ("tasks_search", 1, 3),
        ("users_search", 1, 1),
        ("a%2F b=1_search", 1, 1),
    ]
    unaffected += [("fields_search", 0, 0), ("tags_search", 0, 0)]
    expected = [(phase, *row) for phase in ("faulty", "repaired") for row in unaffected]
    assert_same_rows(
        report_df,
        [
            *expected,
            ("faulty", "lists_search", 0, 0),
            ("repaired", "lists_search", 1, 1),
        ],
    )
    faulty_inputs, repaired_inputs = (
        " ".join(df.inputFiles()) for df in written_dfs if "phase" in df.columns
    )
    assert (
        "api_responses" not in faulty_inputs + repaired_inputs
        and "/raw/pm/" not in faulty_inputs
    )
    assert (
        "/raw/pm/tasks_search/" in repaired_inputs
        and "/raw/pm/lists_search/" not in repaired_inputs
    )


def test_isolation_report_counts_records_duplicated_by_rerun(
    spark, tmp_path, monkeypatch
):
    def sync_with_duplicates(log, zone, *args, **kwargs):
        for path in zone.files.find("raw", "*.json.gz"):
            part_file = Path(zone.files.locate(path).removeprefix("file:"))
            part_file.with_name(f"again-{part_file.name}").write_bytes(
                part_file.read_bytes()
            )
        return marks.sync_pm(log, zone, *args, **kwargs)

    monkeypatch.setattr(drills, "sync_pm", sync_with_duplicates)
    data_dir = write_tables(
        tmp_path, api_responses=responses(("tasks/search", '[{"id":"t"}]'))
    )
    report_df = drills.pm_extract_isolation(spark, data_dir).select(
        "phase", "committed_runs", "records"
    )
    assert_same_rows(report_df, [("faulty", 1, 1), ("repaired", 1, 2)])
