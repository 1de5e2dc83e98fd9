"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost import crosscheck
from milepost.entities import RAW_ENTITIES, to_ddl
from milepost.sources import tables

TABLE_SCHEMAS = {
    **{
        entity.name: to_ddl(entity.raw_columns)
        for entity in RAW_ENTITIES
        if entity not in tables.LOOKUP_ENTITIES
    },
    "pm_lookups": tables.LOOKUPS_SCHEMA,
    "api_responses": tables.RESPONSES_SCHEMA,
    "landing_lines": tables.LANDING_LINES_SCHEMA,
    "sync_marks": tables.MARKS_SCHEMA,
    "milestone_rules": tables.RULES_SCHEMA,
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_params_concurrently(
    request: pytest.FixtureRequest, test: Callable, func: Callable
) -> dict[object, Future]:
    """Run `func` concurrently on the selected parameters of a test, because small jobs leave most cores idle."""
    selected = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            value: pool.submit(func, value)
            for item in selected
            for value in item.callspec.params.values()
        }


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame, where `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def write_tables(folder: Path, **rows: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not rows, f"unknown tables: {sorted(rows)}"
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return records(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def run_crosscheck_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named cross-check query and return its rows."""
    return records(run_sql(crosscheck.build_sql_statement(name), data_dir))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _as_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _as_utc(value: object) -> object:
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in records(result)]


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, dtype: str = "string"
) -> list:
    """Evaluate an expression on the `value` column for each input and return the results in input order."""
    df = make_df(spark, f"place int, value {dtype}", enumerate(values))
    return [
        result for _, result in sorted(collect_tuples(df.select("place", expression)))
    ]


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture each DataFrame written in the block, so tests can inspect its plan and not just a scan of the output."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer: DataFrameWriter, rows: DataFrame) -> None:
        written_dfs.append(rows)
        original_init(writer, rows)

    with patch.object(DataFrameWriter, "__init__", capture_write):
        yield written_dfs


def get_shuffle_columns(result: DataFrame) -> list[str]:
    """Return the input columns of each shuffle. Call before execution, as Spark lists each shuffle twice afterwards."""
    with redirect_stdout(StringIO()) as plan:
        result.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = (
        collect_tuples(actual)
        if isinstance(actual, (DataFrame, pa.Table))
        else list(actual)
    )

    def sort_key(row: Sequence) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [
            repr(0.0 if isinstance(value, float) else value) for value in row
        ], floats

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    expected = list(expected)
    for got, want in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, collect_tuples(expected))
