"""Parse landed JSON lines into raw tables using each entity's declared schema.

Blank lines are ignored. Any other line is bad if it is not a single JSON object, or if a declared field
has a value of the wrong type. Unknown fields are ignored and missing fields are null, so added or removed
fields do not break parsing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from milepost.entities import RAW_ENTITIES, TEXT, TIME, Entity, to_ddl
from milepost.functions.json_values import parse_object
from milepost.functions.paths import path_value
from milepost.functions.text import is_not_blank
from milepost.functions.times import parse_time
from milepost.operators.layout import with_column_computed_once
from milepost.operators.nested import extract_unknown_fields
from milepost.session import run_concurrently
from milepost.sources.archive import archived_path
from milepost.sources.landing import LandedRun, LandingZone
from milepost.sources.scratch import materialize

MAX_BAD_LINES = 100
# Per-entity limit on undeclared fields promoted to columns, most frequent first. The `undeclared` map holds them all.
MAX_UNDECLARED_COLUMNS = 1_000


class TooManyBadLinesError(ValueError):
    """Raised when a run has more bad lines than its error budget allows."""


def parse_lines(
    lines_df: DataFrame, entities: Sequence[Entity] = RAW_ENTITIES
) -> DataFrame:
    """Parse and validate each non-blank `line_text` against the declared schema of its `entity`.

    Adds a `record` struct with the fields of all the entities, so mixed input is parsed in a single
    pass. For a bad line, `reason` is 'not_object' or 'wrong_type', and `bad_field` is the first
    field, in name order, with a type mismatch.
    """
    fields = merge_entity_fields(entities)
    strict_schema = {
        name: TEXT if dtype == TIME else dtype for name, dtype in fields.items()
    }
    fallback_schema = {
        name: TEXT if dtype == TEXT else "variant"
        for name, dtype in strict_schema.items()
    }
    timestamp_columns = [
        parse_time(f"read.`{name}`").alias(name)
        for name, dtype in fields.items()
        if dtype == TIME
    ]

    # Reparse only the lines that fail strict parsing, to determine their actual types.
    parsed_df = with_column_computed_once(
        lines_df.filter(is_not_blank("line_text")),
        "read",
        parse_object("line_text", strict_schema),
    )
    parsed_df = with_column_computed_once(
        parsed_df,
        "given",
        F.when(F.isnull("read"), parse_object("line_text", fallback_schema)),
    )
    parsed_df = parsed_df.withColumn(
        "read",
        F.expr(f"coalesce(read, try_cast(given AS struct<{to_ddl(strict_schema)}>))"),
    )
    parsed_df = with_column_computed_once(
        parsed_df, "times", F.struct(*timestamp_columns)
    )

    record_sql = ", ".join(
        f"{'times' if dtype == TIME else 'read'}.`{name}`"
        for name, dtype in fields.items()
    )
    non_text_fields = sorted(name for name, dtype in fields.items() if dtype != TEXT)
    type_checks_sql = " ".join(
        f"WHEN {_is_mistyped(name, fields[name], entities)} THEN '{name}'"
        for name in non_text_fields
    )
    reason_sql = "CASE WHEN read IS NULL THEN 'not_object' WHEN bad_field IS NOT NULL THEN 'wrong_type' END"
    return parsed_df.withColumn(
        "bad_field", F.expr(f"CASE {type_checks_sql} END")
    ).selectExpr(
        *lines_df.columns,
        f"struct({record_sql}) AS record",
        "bad_field",
        f"{reason_sql} AS reason",
    )


def merge_entity_fields(entities: Sequence[Entity]) -> dict[str, str]:
    """Merge the entities' declared fields into one schema, raising `ValueError` on conflicting types."""
    merged: dict[str, str] = {}
    for entity in entities:
        for name, dtype in entity.fields.items():
            if merged.setdefault(name, dtype) != dtype:
                raise ValueError(
                    f"entities disagree on the type of {name!r}; parse them separately"
                )
    return merged


def _is_mistyped(name: str, dtype: str, entities: Sequence[Entity]) -> str:
    """Build a SQL predicate that detects a type mismatch in a field declared by the line's entity."""
    if dtype == TIME:
        mismatch_sql = f"times.`{name}` IS NULL AND read.`{name}` != ''"
    else:
        actual_type_sql = (
            f"lower(substring_index(schema_of_variant(given.`{name}`), '<', 1))"
        )
        mismatch_sql = f"{actual_type_sql} NOT IN ('void', '{dtype.partition('<')[0]}')"
    entity_names_sql = ", ".join(
        f"'{entity.landing_name}'" for entity in entities if name in entity.fields
    )
    return f"{mismatch_sql} AND entity IN ({entity_names_sql})"


def select_valid_rows(
    parsed_df: DataFrame, entity: Entity, *extra_columns: str
) -> DataFrame:
    """Return an entity's valid rows with its raw columns, then `source_file`, `dt`, `hr` and any extra columns."""
    columns = [
        f"record.`{name}`" if name in entity.fields else name
        for name in entity.raw_columns
    ]
    return parsed_df.filter(
        f"entity = '{entity.landing_name}' AND reason IS NULL"
    ).select(
        *columns,
        archived_path("source_file").alias("source_file"),
        *(path_value("source_file", key).alias(key) for key in ("dt", "hr")),
        *extra_columns,
    )


def find_runs_over_error_budget(
    parsed_df: DataFrame, max_bad_lines: int = MAX_BAD_LINES
) -> list[Row]:
    """Return the `entity`, `run` and `bad_lines` count of each run that exceeds `max_bad_lines`."""
    counts_df = (
        parsed_df.filter("reason IS NOT NULL")
        .groupBy("entity", "run")
        .agg(F.count("*").alias("bad_lines"))
    )
    return counts_df.filter(F.col("bad_lines") > max_bad_lines).collect()


def enforce_error_budget(
    parsed_df: DataFrame, max_bad_lines: int = MAX_BAD_LINES
) -> None:
    """Raise `TooManyBadLinesError`, listing the affected runs, if any run exceeds the error budget."""
    if rejected_runs := find_runs_over_error_budget(parsed_df, max_bad_lines):
        details = "; ".join(
            f"run {row.run} of {row.entity} has {row.bad_lines}"
            for row in rejected_runs
        )
        raise TooManyBadLinesError(
            f"at most {max_bad_lines} bad lines are allowed per run, but {details}"
        )


def read_strict(
    zone: LandingZone,
    runs: Iterable[LandedRun],
    entities: Sequence[Entity] = RAW_ENTITIES,
    max_bad_lines: int = MAX_BAD_LINES,
) -> dict[Entity, DataFrame]:
    """Read runs into one raw table per entity, raising `TooManyBadLinesError` if any exceeds the error budget.

    Files are decompressed and parsed once into a columnar scratch table, which backs both the validation
    and the returned DataFrames.
    """
    lines_df = parse_lines(zone.read_runs(runs), entities)
    parsed_df = materialize(
        lines_df.select("source_file", "run", "reason", "record", "entity"),
        "raw",
        "entity",
    )
    enforce_error_budget(parsed_df, max_bad_lines)
    return {
        entity: select_valid_rows(parsed_df, entity).select(*entity.raw_columns)
        for entity in entities
    }


def register_raw_tables(
    zone: LandingZone, entities: Sequence[Entity] = RAW_ENTITIES
) -> list[str]:
    """Register each entity's valid rows from all runs as a temp view (e.g. raw_crm_deals) and return the view names."""

    def register_view(entity: Entity) -> str:
        view_name = f"raw_{entity.name}"
        select_valid_rows(
            parse_lines(zone.read_entities([entity]), [entity]), entity
        ).createOrReplaceTempView(view_name)
        return view_name

    return run_concurrently(zone.spark, register_view, entities)


def register_tables_with_undeclared_fields(
    zone: LandingZone, entities: Sequence[Entity] = RAW_ENTITIES
) -> list[str]:
    """Like `register_raw_tables`, but add a string column for each undeclared field in the landed data.

    Name collisions (case-insensitive) are resolved by appending '_' until the name is unique. The
    `undeclared` column maps each original field name to its `text` value and `is_nested` flag.
    """
    declared_fields = {entity.landing_name: set(entity.fields) for entity in entities}
    valid_df = parse_lines(zone.read_entities(entities), entities).filter(
        "reason IS NULL"
    )
    undeclared = extract_unknown_fields("line_text", "entity", declared_fields).alias(
        "undeclared"
    )
    parsed_df = materialize(
        valid_df.select("source_file", "run", "reason", "record", undeclared, "entity"),
        "raw",
        "entity",
    )
    counts_df = (
        parsed_df.selectExpr("entity", "explode(map_keys(undeclared)) AS field")
        .groupBy("entity", "field")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("entity").orderBy(F.desc("count"), "field")
    )
    ranked_df = counts_df.select("entity", rank.alias("rank"), "field")
    top_fields = ranked_df.filter(F.col("rank") <= MAX_UNDECLARED_COLUMNS).collect()

    def register_view(entity: Entity) -> str:
        entity_df = select_valid_rows(parsed_df, entity, "undeclared")
        extra_columns = {}
        used_names = set(entity_df.columns)
        for _, _, field in sorted(
            row for row in top_fields if row.entity == entity.landing_name
        ):
            name = field
            while not name or name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            extra_columns[name] = F.try_element_at("undeclared", F.lit(field))["text"]
        entity_df.withColumns(extra_columns).createOrReplaceTempView(
            f"raw_{entity.name}"
        )
        return f"raw_{entity.name}"

    return run_concurrently(zone.spark, register_view, entities)
