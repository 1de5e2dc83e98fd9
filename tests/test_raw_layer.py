"""Reading landed lines. The broken JSON here is made up for the tests."""

import gzip
import json
from collections import Counter

import pytest

from milepost import crosscheck
from milepost.entities import CRM_DEALS, PM_TASKS, RAW_ENTITIES
from milepost.plans import landing, raw_reports, silver
from milepost.sources.archive import commit_staged_files, restore, stage_files
from milepost.sources.landing import LandingZone
from milepost.sources.raw import TooManyBadLinesError, read_strict
from milepost.sources.tables import InputTables
from milepost.streaming.ingest import stream_landing_ingest
from tests import brute_force
from tests.brute_force import group_by
from tests.helpers import (
    assert_same_rows,
    make_df,
    read_table,
    run_sql,
    utc,
    write_tables,
)


@pytest.fixture
def lines(data_dir):
    return brute_force.parse_data_lines(read_table(data_dir, "landing_lines"))


def group_by_run(lines):
    return group_by(lines, lambda line: (line.entity, line.run)).items()


def bad(lines):
    return [line for line in lines if line.reason]


def filter_valid_lines(lines):
    return [line for line in lines if not line.reason]


def archive(spark, files):
    now = utc("2025-06-30")
    rows = [
        (path, line_no, now, text)
        for path, texts in files.items()
        for line_no, text in enumerate(texts)
    ]
    return make_df(spark, "landing_lines", rows)


def make_deal_run_files(run, texts, hour="02", committed=True):
    folder = f"raw/crm/deals/dt=2025-06-30/hr={hour}/run={run}"
    return {
        f"{folder}/part-0.json.gz": texts,
        f"{folder}/_SUCCESS": [None] if committed else [],
    }


def test_load_report_and_raw_views_match_brute_force(spark, data_dir, lines):
    expected = [
        (
            *(
                entity.source,
                entity.landing_name,
                run,
                len({line.path for line in group}),
            ),
            *(
                len(filter_valid_lines(group)),
                len(bad(group)),
                len(bad(group)) <= 100,
                all(line.is_committed for line in group),
            ),
        )
        for (entity, run), group in group_by_run(lines)
    ]
    assert_same_rows(landing.raw_tables_load(spark, data_dir), expected)
    for entity in RAW_ENTITIES:
        rows = [
            (line.path, *line.record.values())
            for line in filter_valid_lines(lines)
            if line.entity is entity
        ]
        assert_same_rows(
            spark.table(f"raw_{entity.name}").select("source_file", *entity.fields),
            rows,
        )


def test_task_scan_matches_brute_force(spark, data_dir, lines):
    result_df = landing.raw_tasks_read(spark, data_dir)
    expected = [
        (
            line.path,
            *map(line.path_value, ("dt", "hr", "run")),
            *map(line.record.get, result_df.columns[4:]),
        )
        for (entity, _), group in group_by_run(lines)
        if entity is PM_TASKS and len(bad(group)) <= 100
        for line in filter_valid_lines(group)
    ]
    assert_same_rows(result_df, expected)


def test_quarantine_matches_brute_force(spark, data_dir, lines):
    expected = [
        (
            line.path,
            line.line_no,
            line.entity.landing_name,
            line.run,
            line.reason,
            line.bad_field,
            line.text,
        )
        for line in bad(lines)
    ]
    assert_same_rows(raw_reports.raw_bad_line_quarantine(spark, data_dir), expected)


def test_preview_returns_one_valid_line_per_entity(spark, data_dir, lines):
    valid_rows = {
        (
            line.entity.source,
            line.entity.landing_name,
            line.path,
            line.text,
            tuple(sorted(line.document)),
        )
        for line in filter_valid_lines(lines)
    }
    preview_rows = [
        (*row[:-1], tuple(row.fields))
        for row in raw_reports.raw_preview(spark, data_dir).collect()
    ]
    assert set(preview_rows) <= valid_rows
    assert sorted(row[:2] for row in preview_rows) == sorted(
        {row[:2] for row in valid_rows}
    )


def test_field_drift_matches_brute_force(spark, data_dir, lines):
    expected = []
    for (entity, run), group in group_by_run(
        line for line in lines if line.run and line.document is not None
    ):
        for field in set(entity.fields).union(*(line.document for line in group)):
            values = [line.document[field] for line in group if field in line.document]
            json_types = ",".join(
                sorted(
                    {
                        brute_force.JSON_TYPE_NAMES[type(value)]
                        for value in values
                        if value is not None
                    }
                )
            )
            counts = (len(values), sum(value is None for value in values))
            expected.append(
                (
                    entity.landing_name,
                    run,
                    field,
                    field in entity.fields,
                    *counts,
                    json_types,
                )
            )
    assert_same_rows(raw_reports.raw_field_drift(spark, data_dir), expected)


def test_schema_inference_counts_match_brute_force(spark, data_dir, lines):
    entries = [
        (line, field, value)
        for line in lines
        for field, value in (line.document or {}).items()
    ]
    expected = []
    for (entity, field), group in group_by(
        entries, lambda entry: (entry[0].entity, entry[1])
    ).items():
        type_counts = Counter(
            brute_force.JSON_TYPE_NAMES[type(value)]
            for _, _, value in group
            if value is not None
        )
        runs = [line.run for line, _, _ in group if line.run]
        counts = (
            len(group),
            len(group) - type_counts.total(),
            type_counts.total() - max(type_counts.values(), default=0),
        )
        expected.append(
            (
                entity.landing_name,
                field,
                *counts,
                min(runs, default=None),
                max(runs, default=None),
            )
        )
    assert_same_rows(
        raw_reports.raw_schema_inference(spark, data_dir).drop("source", "data_type"),
        expected,
    )


def test_streaming_ingest_matches_brute_force(spark, data_dir, lines):
    expected = []
    for (entity, run), group in group_by_run(line for line in lines if line.run):
        ids = {line.record["id"] for line in filter_valid_lines(group)} - {None}
        expected.append(
            (
                entity.landing_name,
                run,
                len(filter_valid_lines(group)),
                len(ids),
                len(bad(group)),
            )
        )
    assert_same_rows(stream_landing_ingest(spark, data_dir), expected)


def compute_expected_journey(lines, folder):
    """Compute the customer journey summary in SQL from the valid lines of each entity's latest committed run."""
    tables = {}
    committed_lines = [line for line in lines if line.is_committed and line.run]
    for entity, group in group_by(committed_lines, lambda line: line.entity).items():
        if entity in [table.entity for table in silver.JOURNEY_TABLES]:
            latest_run = max(line.run for line in group)
            tables[entity.name] = [
                {**line.record, "run": latest_run}
                for line in filter_valid_lines(group)
                if line.run == latest_run
            ]
    return run_sql(
        crosscheck.build_sql_statement("customer_journey_summary"),
        write_tables(folder, **tables),
    )


def test_error_budget_allows_at_most_100_bad_lines_per_run(spark):
    files = (
        make_deal_run_files("1", ['{"id": 1}'] + ["{"] * 100)
        | make_deal_run_files("2", ["{"] * 60)
        | make_deal_run_files("2", ["{"] * 41, "03")
    )
    zone = restore(archive(spark, files))
    within_budget, *over_budget = zone.committed_runs()
    assert read_strict(zone, [within_budget])[CRM_DEALS].count() == 1
    with pytest.raises(TooManyBadLinesError, match="run 2 of deals has 101"):
        read_strict(zone, over_budget)


def test_strict_load_fails_when_run_exceeds_error_budget(spark, large_sample_dir):
    with pytest.raises(TooManyBadLinesError, match="of tasks_search"):
        landing.raw_tables_load(spark, large_sample_dir, strict=True)


def test_latest_committed_run_requires_success_marker_and_data(spark):
    files = {
        **make_deal_run_files("1", ["{}"]),
        **make_deal_run_files("2", ["{}"]),
        **make_deal_run_files("2", ["{}"], hour="03"),
        **make_deal_run_files("2", ["{}"], hour="04", committed=False),
        **make_deal_run_files("3", ["{}"], committed=False),
        **make_deal_run_files("4", []),
    }
    latest = restore(archive(spark, files)).latest_committed_run(CRM_DEALS)
    assert sorted(run.folder[-11:] for run in latest) == ["hr=02/run=2", "hr=03/run=2"]


def test_large_file_is_split_on_restore_and_read_as_one_source_file(spark, tmp_path):
    texts = [f'{{"id": {i}}}' for i in range(10)]
    files = make_deal_run_files("1", texts)
    zone = LandingZone(spark, str(tmp_path))
    commit_staged_files(
        stage_files(archive(spark, files), zone, lines_per_file=4), zone
    )
    part_files = sorted(tmp_path.glob("raw/**/part-*.json.gz"))
    assert [
        gzip.decompress(part_file.read_bytes()).decode().splitlines()
        for part_file in part_files
    ] == [
        texts[:4],
        texts[4:8],
        texts[8:],
    ]
    assert_same_rows(
        landing.build_load_report(zone), [("crm", "deals", "1", 1, 10, 0, True, True)]
    )
    assert {
        row.source_file
        for row in landing.read_within_error_budget(zone, CRM_DEALS).collect()
    } == {next(iter(files))}


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leads out of"):
        restore(
            archive(spark, {"raw/crm/deals/../../../../x.json.gz": ["{}"]}),
            str(tmp_path / "zone"),
        )


def test_restore_does_not_overwrite_existing_files(spark, tmp_path):
    restore(archive(spark, make_deal_run_files("1", ["{}"])), str(tmp_path))
    with pytest.raises(FileExistsError):
        restore(archive(spark, make_deal_run_files("1", ["[]"])), str(tmp_path))


def test_schema_inference_handles_nested_fields_and_type_mismatches(spark):
    first_run = [
        '{"n": 1, "at": "2025-01-01", "tree": {"a": [{"x": 1}], "VOID": null}, "none": null}',
        '{"n": "x"}',
        "7",
    ]
    second_run = [
        '{"n": 2, "at": "", "tree": {"a": [{"y": true}], "b c": 2.5}, "mixed": [1, "a"]}'
    ]
    lines_df = raw_reports.get_archived_lines(
        archive(
            spark,
            {
                **make_deal_run_files("1", first_run),
                **make_deal_run_files("2", second_run),
            },
        )
    )
    tree_schema = "STRUCT<VOID: STRING, a: ARRAY<STRUCT<x: BIGINT, y: BOOLEAN>>, `b c`: DECIMAL(2,1)>"
    assert_same_rows(
        raw_reports.infer_columns(lines_df).drop("source", "entity"),
        [
            ("n", "BIGINT", 3, 0, 1, "1", "2"),
            ("at", "TIMESTAMP", 2, 0, 0, "1", "2"),
            ("tree", tree_schema, 2, 0, 0, "1", "2"),
            ("none", "STRING", 1, 1, 0, "1", "1"),
            ("mixed", "ARRAY<VARIANT>", 1, 0, 0, "2", "2"),
        ],
    )


def test_landed_files_are_readable_with_inferred_schemas(spark, sample_dir):
    zone = restore(InputTables(spark, sample_dir).landing_lines())
    lines = brute_force.parse_data_lines(read_table(sample_dir, "landing_lines"))
    schemas = raw_reports.build_table_schemas(
        raw_reports.raw_schema_inference(spark, sample_dir)
    ).collect()
    assert len(schemas) == len(RAW_ENTITIES)
    for source, entity, schema in schemas:
        documents = [
            line.document
            for line in lines
            if line.entity.landing_name == entity and line.document
        ]
        reader = spark.read.schema(schema).options(
            recursiveFileLookup=True, pathGlobFilter="*.json.gz"
        )
        df = reader.json(zone.files.locate(f"raw/{source}/{entity}"))
        assert set(df.columns) == set().union(*documents)
        assert {row.id for row in df.select("id").collect()} >= {
            document.get("id") for document in documents
        }
