"""Unwrapping and normalising PM records. The broken and odd JSON here is made up for the tests."""

import json

from milepost.entities import PM_TASKS
from milepost.operators.nested import normalize_page
from milepost.operators.paging import extract_page_records
from milepost.sources.tables import InputTables
from tests import brute_force
from tests.helpers import (
    make_df,
    read_table,
    records,
    get_shuffle_columns,
    collect_tuples,
)


def expected_items(data_dir):
    return list(brute_force.iter_pm_items(read_table(data_dir, "api_responses")))


def normalize(spark, record_json):
    return (
        make_df(spark, "body string", [(f"[{record_json}]",)])
        .select(normalize_page("body"))
        .first()[0][0]
        .record
    )


def to_canonical_json(record):
    return json.dumps(record, sort_keys=True)


def test_response_bodies_are_not_shuffled_when_projecting_fields(
    spark, odd_dir, as_if_large
):
    shuffles = get_shuffle_columns(
        extract_page_records(
            InputTables(spark, odd_dir).responses(), "updated_at string"
        )
    )
    assert any("items#" in columns for columns in shuffles)
    assert not any("body#" in columns for columns in shuffles)


def test_strips_one_trailing_question_mark_from_keys_and_prefixes_flags(spark):
    raw_json = '{"archived?":1,"done?":2,"a?b":3,"hidden??":4,"Active?":5,"x":[{"required\\u003f":"keep?"}]}'
    expected = '{"is_archived":1,"done":2,"a?b":3,"hidden?":4,"Active":5,"x":[{"is_required":"keep?"}]}'
    assert normalize(spark, raw_json) == expected


def test_key_collision_keeps_last_value(spark):
    assert (
        normalize(spark, '{"archived?":true,"is_archived":false}')
        == '{"is_archived":false}'
    )
    assert (
        normalize(spark, '{"is_archived":false,"archived?":true}')
        == '{"is_archived":true}'
    )


def test_converts_role_maps_to_entries_and_only_renames_nested_keys(spark):
    raw_json = '{"roles_users":{"default?":{"enabled?":1,"roles_users":{"a":2}}},"s":[{"roles_users":{}}]}'
    entries = [
        {"key": "is_default", "value": {"is_enabled": 1, "roles_users": {"a": 2}}}
    ]
    assert json.loads(normalize(spark, raw_json)) == {
        "roles_users": entries,
        "s": [{"roles_users": []}],
    }


def test_preserves_numeric_literals(spark):
    record = '{"id":123456789012345678901234567890123456789012,"price":1.50,"far":1e999,"zero":-0}'
    assert normalize(spark, record) == record
