"""Strict JSON parsing with Spark's built-in parsers.

Spark stops reading after the first value, so it accepts `{"id": 1} and more` as well as concatenated
records. These parsers wrap the input in an array with a trailing sentinel, and accept it only if
the sentinel is parsed as the second and last element.

Parsing with a schema skips unrequested fields and is several times faster than parsing to a variant,
so variants are reserved for values of unknown structure and the few records that violate their schema.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_SENTINEL = "end_7f3a9c1e5b"
_STRICT_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# JSON numbers that Spark reformats when reading them as strings, and the other scalars an array can contain.
_LOSSY_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?+|[eE][+-]?\d++)|-0|-?[1-9]\d{38,}+"
)
_LOSSLESS_SCALAR_PATTERN = r'"(?:[^"\\]++|\\.)*+"|0|-?[1-9]\d{0,37}+|true|false|null'


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def quote_numeric_literals(text: Column | str, schema: str) -> Column:
    """Quote numbers that `schema` reads as strings, so that 1200.50 does not become 1200.5."""
    string_fields, array_fields = (
        "|".join(re.findall(rf"(\w+)`?[ :]{data_type}", schema))
        for data_type in ("string", "array<string>")
    )
    prefixes = [rf'"(?:{string_fields})"\s*+:\s*+']
    if array_fields:
        prefixes.append(
            rf'(?:"(?:{array_fields})"\s*+:\s*+\[|\G(?!\A)\s*+,)\s*+(?:(?:{_LOSSLESS_SCALAR_PATTERN})\s*+,\s*+)*+'
        )
    return F.regexp_replace(
        text,
        rf"({'|'.join(prefixes)})({_LOSSY_NUMBER_PATTERN})(?=\s*+[,}}\]])",
        '$1"$2"',
    )


def _struct_fields_ddl(fields: Mapping[str, str]) -> str:
    return ",".join(f"`{name}`:{data_type}" for name, data_type in fields.items())


def parse_value(text: Column | str) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value."""
    values = as_array(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
    )
    return _let(
        values,
        lambda pair: F.when(
            (F.size(pair) == 2) & (as_text(F.get(pair, 1)) == _END_SENTINEL),
            F.get(pair, 0),
        ),
    )


def parse_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse the top-level `fields` into a struct; null unless the input is exactly one JSON object with matching types.

    The 'string' and 'variant' types accept any JSON value.
    """
    text = quote_numeric_literals(text, _struct_fields_ddl(fields))
    schema = f"{_END_SENTINEL} array<struct<{_struct_fields_ddl(fields)},{_END_SENTINEL}:boolean>>, unreadable string"
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        pair = parsed[_END_SENTINEL]
        is_valid = (
            F.isnull(parsed["unreadable"])
            & (F.size(pair) == 2)
            & F.get(pair, 1)[_END_SENTINEL]
        )
        return F.when(is_valid, F.get(pair, 0).dropFields(_END_SENTINEL))

    return _let(F.from_json(wrapped, schema, _STRICT_READ_OPTIONS), unwrap)


def parse_leniently(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse like `parse_object`, but return null only for invalid JSON; fields that fail to cast become null."""

    def try_cast_fields(value: Column) -> Column:
        field_cols = (
            F.try_variant_get(value, f"$.{name}", data_type).alias(name)
            for name, data_type in fields.items()
        )
        return F.when(value.isNotNull(), F.struct(*field_cols))

    return F.coalesce(
        parse_object(text, fields),
        _let(
            parse_value(quote_numeric_literals(text, _struct_fields_ddl(fields))),
            try_cast_fields,
        ),
    )


def to_json_line(*columns: Column | str) -> Column:
    """Serialize columns as one compact JSON object, preserving null fields and microsecond precision."""
    return F.to_json(F.struct(*columns), _LOSSLESS_WRITE_OPTIONS)


def as_text(value: Column | str, path: str = "$") -> Column:
    """Cast a variant to a string: strings are unquoted, null stays null and other values are serialized as JSON."""
    return F.try_variant_get(value, path, "string")


def as_array(value: Column | str, path: str = "$") -> Column:
    """Return the elements of a variant array, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def as_map(value: Column | str, path: str = "$") -> Column:
    """Return the fields of a variant object as a map, or null for any other type."""
    return F.try_variant_get(value, path, "map<string,variant>")


def as_strict_type(value: Column | str, data_type: str) -> Column:
    """Extract a 'bigint', 'boolean' or 'string' from a variant without coercion; null if the type differs."""
    return F.when(
        F.schema_of_variant(value) == data_type.upper(),
        F.try_variant_get(value, "$", data_type),
    )


def json_type_of(value: Column | str) -> Column:
    """Return a variant's JSON type: 'array', 'boolean', 'null', 'number', 'object' or 'string'."""
    json_types = {
        "ARRAY": "array",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "STRING": "string",
        "VOID": "null",
    }
    type_map = F.map_from_arrays(
        F.lit(list(json_types)), F.lit(list(json_types.values()))
    )
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_map, type_name), F.lit("number"))
