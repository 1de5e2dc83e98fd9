"""Profiling reports for landed files: invalid lines, record previews, schema drift and schema inference.

The transformations take lines with `source_file`, `source`, `entity`, `run` and `line_text`, from a
landing zone or from its archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.entities import RAW_ENTITIES, Entity
from milepost.functions.classify import case_when
from milepost.functions.json_values import as_map, as_text, json_type_of, parse_value
from milepost.functions.paths import path_segment, path_value
from milepost.functions.times import parse_time
from milepost.operators.layout import with_column_computed_once, spread
from milepost.sources.landing import DATA_SUFFIX
from milepost.sources.raw import parse_lines
from milepost.sources.tables import InputTables
from milepost.sources.warehouse import Warehouse

QUARANTINE_TABLE = "raw/quarantine"


def get_archived_lines(
    archive: DataFrame, entities: Sequence[Entity] = RAW_ENTITIES
) -> DataFrame:
    """Select the lines of the entities' data files directly from the archive, including their `line_no`."""
    in_entity_folder = F.substring_index("file_path", "/", 3).isin(
        [entity.folder for entity in entities]
    )
    data_lines = archive.filter(
        F.col("file_path").endswith(DATA_SUFFIX) & in_entity_folder
    )
    return spread(data_lines, "file_path", "line_no").select(
        F.col("file_path").alias("source_file"),
        path_segment("file_path", 2).alias("source"),
        path_segment("file_path", 3).alias("entity"),
        path_value("file_path", "run").alias("run"),
        "line_no",
        "line_text",
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected from the raw tables, with the `reason` and `bad_field`."""
    return parse_lines(lines).filter("reason IS NOT NULL").drop("record")


def preview(lines: DataFrame) -> DataFrame:
    """Return one valid line per entity from its latest run, with that line's top-level `fields`."""
    valid_lines = parse_lines(lines).filter("reason IS NULL")
    samples = valid_lines.groupBy("source", "entity").agg(
        F.max(F.struct("run", "source_file", "line_text")).alias("line")
    )
    fields = F.sort_array(F.array_distinct(F.json_object_keys("line.line_text")))
    return samples.select(
        "source",
        "entity",
        F.col("line.source_file").alias("file_path"),
        "line.line_text",
        fields.alias("fields"),
    )


def _explode_json_fields(lines: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per top-level `field` and variant `value`; `{}` yields a null field."""
    objects = with_column_computed_once(
        lines, "members", as_map(parse_value("line_text"))
    ).filter("members IS NOT NULL")
    fields = objects.select(
        "source", "entity", "run", F.explode_outer("members").alias("field", "value")
    )
    return fields.withColumn("kind", json_type_of("value"))


def _declared_fields(entities: Sequence[Entity]) -> Column:
    """Return an array of the field names declared by each row's entity."""
    entity_names = F.lit([entity.landing_name for entity in entities])
    field_lists = F.lit([",".join(entity.fields) for entity in entities])
    return F.split(F.map_from_arrays(entity_names, field_lists)[F.col("entity")], ",")


def field_drift(
    lines: DataFrame, entities: Sequence[Entity] = RAW_ENTITIES
) -> DataFrame:
    """Return line counts and JSON types for each observed or declared field, by entity and run."""
    fields = _explode_json_fields(lines.filter("run IS NOT NULL"))
    observed_counts = fields.groupBy("entity", "run", "field", "kind").agg(
        F.count("*").alias("lines")
    )
    declared_fields = _declared_fields(entities)
    # Emit the declared fields alongside each observed field so missing fields get a row without a second scan.
    observed_and_declared = F.posexplode(
        F.concat(F.array("field"), declared_fields)
    ).alias("place", "field")
    return (
        observed_counts.select("entity", "run", "kind", "lines", observed_and_declared)
        .filter("field IS NOT NULL")
        .groupBy("entity", "run", "field")
        .agg(
            F.expr("bool_or(place > 0) AS declared"),
            F.expr("sum(if(place = 0, lines, 0)) AS lines_with"),
            F.expr("sum(if(place = 0 AND kind = 'null', lines, 0)) AS lines_null"),
            F.expr(
                "collect_set(kind) FILTER (WHERE place = 0 AND kind != 'null') AS kinds"
            ),
        )
        .withColumn("kinds", F.array_join(F.sort_array("kinds"), ","))
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each entity's columns and their fully nested `data_type` across all runs.

    Each column takes its most frequent JSON type, so a few mistyped lines do not affect the result, and
    `misfits` counts the values of other types. A string column is a TIMESTAMP if all its non-empty values
    parse as timestamps. Nested fields with conflicting types become VARIANT.
    """
    string_value = F.when(
        F.col("kind") == "string", F.nullif(as_text("value"), F.lit(""))
    )
    type_stats = (
        _explode_json_fields(lines)
        .filter("field IS NOT NULL")
        .groupBy("source", "entity", "field", "kind")
        .agg(
            F.count("*").alias("lines"),
            F.expr(
                "schema_of_variant_agg(value) FILTER (WHERE kind != 'string') AS shape"
            ),
            F.bool_and(
                F.when(string_value.isNotNull(), parse_time(string_value).isNotNull())
            ).alias("is_time"),
            F.min("run").alias("first_run"),
            F.max("run").alias("last_run"),
        )
    )
    string_type_cases = [
        (F.col("is_time"), "TIMESTAMP"),
        (F.col("kind") == "string", "STRING"),
    ]
    data_type = case_when(string_type_cases, default=_as_table_type("shape"))
    dominant_type = F.max(
        F.when(F.col("kind") != "null", F.struct("lines", data_type.alias("data_type")))
    )
    null_count = F.expr("sum(if(kind = 'null', lines, 0))")
    return type_stats.groupBy("source", "entity", "field").agg(
        F.coalesce(dominant_type["data_type"], F.lit("STRING")).alias("data_type"),
        F.sum("lines").alias("lines_with"),
        null_count.alias("lines_null"),
        F.coalesce(
            F.sum("lines") - null_count - dominant_type["lines"], F.lit(0)
        ).alias("misfits"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )


def _as_table_type(variant_schema: str) -> Column:
    """Convert a variant schema to a DDL type, mapping OBJECT to STRUCT and always-null (VOID) fields to STRING."""
    outside_backticks = "(?=(?:[^`]*+`[^`]*+`)*+[^`]*+$)"
    struct_schema = F.regexp_replace(
        variant_schema, f"OBJECT<{outside_backticks}", "STRUCT<"
    )
    return F.regexp_replace(
        struct_schema, rf"\bVOID(?=[,>]|$){outside_backticks}", "STRING"
    )


def build_table_schemas(inferred_columns: DataFrame) -> DataFrame:
    """Combine inferred columns into one `table_schema` DDL string per entity, for use with `spark.read.schema`."""
    column_ddl = F.format_string(
        "`%s` %s", F.replace("field", F.lit("`"), F.lit("``")), "data_type"
    )
    schema_ddl = F.array_join(F.sort_array(F.collect_list(column_ddl)), ", ")
    return inferred_columns.groupBy("source", "entity").agg(
        schema_ddl.alias("table_schema")
    )


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_archived_lines(InputTables(spark, data_dir).landing_lines())


def raw_bad_line_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine every landed line that the raw tables would reject, with its location and rejection reason."""
    rejected_lines = bad_lines(_load_lines(spark, data_dir)).selectExpr(
        "source_file AS file_path",
        "line_no",
        "entity",
        "run",
        "reason",
        "bad_field",
        "line_text",
    )
    return Warehouse(spark, warehouse_dir).replace(QUARANTINE_TABLE, rejected_lines)


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sample record per raw table to help debug missing-field errors during a refresh."""
    return preview(_load_lines(spark, data_dir))


def raw_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes across landed runs before they break a refresh."""
    return field_drift(_load_lines(spark, data_dir))


def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw table's full nested schema from all its landed runs, returning one row per column."""
    return infer_columns(_load_lines(spark, data_dir))
