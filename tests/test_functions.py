"""Column functions at their edges. The malformed texts are made up for the tests."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.functions import classify, json_values, numbers, paths, text, times
from tests import brute_force
from tests.helpers import evaluate_expression, make_df, collect_tuples, utc


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_safe_double(spark):
    valid = {
        "12": 12.0,
        " 1.5\t": 1.5,
        "-.5": -0.5,
        "+7.": 7.0,
        "1.2e4": 12000.0,
        "3\n": 3.0,
    }
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1,200",
        "$9",
        "12d",
        "0x1A",
        "1 2",
        " 1",
        "٣",
        ".",
        "1e",
    ]
    assert_expression_results(
        spark, numbers.safe_double("value"), valid | dict.fromkeys(invalid)
    )


def test_safe_long(spark):
    valid = {
        "3": 3,
        " -1\r\n": -1,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", "3.0", "1e3", "1,200", "10-15", str(2**63), "٣", "\x0b3", "-"]
    assert_expression_results(
        spark, numbers.safe_long("value"), valid | dict.fromkeys(invalid)
    )


def test_parse_time_honours_offsets(spark):
    valid = {
        "2024-01-15": utc("2024-01-15"),
        "2024-01-15 10:00:00": utc("2024-01-15 10:00"),
        "2024-01-15T23:30:00-08:00": utc("2024-01-16 07:30"),
        "2024-01-15T10:00:00.123456789Z": utc("2024-01-15 10:00:00.123456"),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-1-5",
        "2024-02-30",
        "2024-01-15T10:00",
        "2024-01-15T24:00:00",
        "2024-01-15\n",
        "now",
    ]
    assert_expression_results(
        spark, times.parse_time("value"), valid | dict.fromkeys(invalid)
    )


def test_parse_close_date_drops_offsets(spark):
    valid = {
        "2024-01-15T23:30:00-08:00": utc("2024-01-15 23:30"),
        "2024-01-15T23:30:00.5Z": utc("2024-01-15 23:30:00.5"),
        "2024-01-15T23:30": utc("2024-01-15 23:30"),
        "2024-01-15 10:00:00": utc("2024-01-15"),
        "2024-01-15junk": utc("2024-01-15"),
    }
    invalid = [
        None,
        "",
        "TBD",
        "2024",
        "2024-02-30",
        "1705321234000",
        "2024-01-15 TBD",
        "2024-01-15T25:00:00",
    ]
    assert_expression_results(
        spark, times.parse_close_date("value"), valid | dict.fromkeys(invalid)
    )


def test_timeframes_are_truncated_to_seconds_and_not_reordered(spark):
    timeframes = [
        None,
        [],
        ["2024-03-01T16:59:59.9-08:00", "2024-02-01", "2030-01-01"],
        [None, "2024-03-01 10:00:00"],
    ]
    assert evaluate_expression(
        spark, times.timeframe_start("value"), timeframes, "array<string>"
    ) == [*(None, None, utc("2024-03-01 16:59:59"), None)]
    assert evaluate_expression(
        spark, times.timeframe_end("value"), timeframes, "array<string>"
    ) == [*(None, None, utc("2024-02-01"), None)]


def test_days_between_counts_utc_calendar_days(spark):
    start = F.lit(utc("2024-01-10 23:00"))
    cases = {
        utc("2024-01-11 00:01"): 1,
        utc("2024-01-10 00:00"): 0,
        utc("2024-01-08 23:59"): -2,
        None: None,
    }
    assert_expression_results(
        spark, times.days_between(start, "value"), cases, "timestamp"
    )


def test_weeks_start_on_monday(spark):
    cases = {
        utc("2025-06-29 23:59:59"): date(2025, 6, 23),
        utc("2025-06-30"): date(2025, 6, 30),
    }
    assert_expression_results(
        spark, times.period_start("value", "week"), cases, "timestamp"
    )


def test_parses_run_ids_and_paths(spark):
    run = "20250630T060003Z"
    path = f"raw/pm/tasks_search/dt=2025-06-30/hr=06/run={run}/part.json.gz"
    result_df = make_df(spark, "run string, path string", [(run, path)]).select(
        times.run_time("run"),
        paths.run_day("run"),
        paths.run_hour("run"),
        paths.path_segment("path", 3),
        paths.path_value("path", "hr"),
        paths.path_value("path", "shard"),
        paths.parent_folder("path"),
    )
    folder = path.removesuffix("/part.json.gz")
    assert collect_tuples(result_df) == [
        (
            utc("2025-06-30 06:00:03"),
            "2025-06-30",
            "06",
            "tasks_search",
            "06",
            None,
            folder,
        )
    ]


def test_full_name_always_includes_space_separator(spark):
    assert_expression_results(
        spark,
        text.full_name("value", F.lit(None)),
        {"Ann": "Ann ", " ": "  ", None: " "},
    )


def test_record_url_is_null_without_id(spark):
    url = text.record_url("https://crm.example/a/", "0-3", "value")
    assert_expression_results(
        spark, url, {"7": "https://crm.example/a/record/0-3/7", None: None}
    )


def test_size_cohorts(spark):
    cohorts = {
        "1-2 trucks": (-1, 0, 2),
        "3-14 trucks": (3, 14),
        "15-49 trucks": (15, 49),
        "50+ trucks": (50,),
    }
    cases = {routes: cohort for cohort, sizes in cohorts.items() for routes in sizes}
    assert_expression_results(
        spark, classify.size_cohort(F.col("value")), cases | {None: "Unknown"}, "bigint"
    )


def test_title_rules_apply_in_order_and_ignore_word_boundaries(spark):
    cases = {
        "Welcome email and call": "Welcome Call",
        "Welcome\nEMAIL": "Welcome Email",
        "Call to welcome": "Other",
        "CS Handoff kickoff": "CS Handoff",
        "Analytics handoff": "CS Handoff",
        "Go Live Training": "Training",
        "Kick off": "Other",
        "go  live": "Other",
        None: "Other",
    }
    assert_expression_results(spark, classify.milestone_type(F.lower("value")), cases)


@pytest.mark.parametrize(
    "pattern, fitting, other",
    [
        ("a_c", "a\nc", "ac"),
        ("a\\%", "a\\b", "a%"),
        ("%.*", "x.*", "xy"),
        ("_", "\U0001f69a", ""),
        ("a%a", "aa", "a"),
    ],
)
def test_only_percent_and_underscore_are_special_in_like_patterns(
    spark, pattern, fitting, other
):
    assert_expression_results(
        spark,
        classify.matches_like_pattern(F.col("value"), pattern),
        {fitting: True, other: False, None: None},
    )


def test_milestone_status_is_case_sensitive(spark):
    cases = {
        "done": "Completed",
        "Done": "Not Started",
        "in_progress": "In Progress",
        None: "Not Started",
    }
    assert_expression_results(
        spark, classify.milestone_status(F.lit(None), F.col("value")), cases
    )


def test_is_overdue_is_never_null(spark):
    cases = {utc("2025-06-30 23:59:59"): True, times.REPORT_TIME: False, None: False}
    assert_expression_results(
        spark,
        classify.is_overdue(F.lit(None), "value", times.REPORT_TIME),
        cases,
        "timestamp",
    )


def test_json_type_of(spark):
    cases = {
        "[]": "array",
        "true": "boolean",
        "null": "null",
        "{}": "object",
        '"{}"': "string",
    }
    cases |= dict.fromkeys(["1", "1.5", "1e9", "1" * 30], "number")
    assert_expression_results(
        spark, json_values.json_type_of(json_values.parse_value("value")), cases
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a"\\]}{,é', max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["id", "x"]), children),
    max_leaves=6,
)
CORRUPTION_FRAGMENTS = st.sampled_from(
    [
        "",
        "",
        "",
        " ",
        ",",
        "]",
        "}",
        '"',
        "'",
        "\\",
        "\t",
        "0",
        "NaN",
        ",{}",
        '],"x":[1',
        "/**/",
    ]
)


@st.composite
def damaged_json(draw):
    text = json.dumps(
        draw(JSON_VALUES | st.fixed_dictionaries({"id": JSON_VALUES, "x": JSON_VALUES}))
    )
    start = draw(st.integers(0, len(text)) | st.just(len(text)))
    return (
        text[:start]
        + draw(CORRUPTION_FRAGMENTS)
        + text[start + draw(st.sampled_from([0, 0, 1, 99])) :]
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_json(), min_size=40, max_size=40))
def test_strict_parsers_match_reference_json_parser(spark, texts):
    documents = [brute_force.load(text) for text in texts]
    is_json = json_values.parse_value("value").isNotNull()
    assert evaluate_expression(spark, is_json, texts) == [
        document is not brute_force.INVALID_JSON for document in documents
    ]
    for document, parsed in zip(
        documents,
        evaluate_expression(
            spark, json_values.parse_object("value", {"id": "string"}), texts
        ),
    ):
        if not isinstance(document, dict):
            assert parsed is None
        elif isinstance(document.get("id"), (dict, list)):
            assert json.loads(parsed["id"]) == document["id"]
        else:
            assert parsed == {"id": brute_force.to_json_text(document.get("id"))}
