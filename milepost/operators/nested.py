"""Normalize arbitrarily nested JSON records and profile their keys.

Spark expressions cannot recurse through a document with an unknown schema, so these operators pass
Arrow batches to small Python helpers. All other processing stays in the JVM.

The helpers represent objects as tuples of key-value pairs, arrays as lists and numbers as raw bytes, preserving
duplicate keys and numeric precision. They traverse with explicit stacks to avoid the recursion limit.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from itertools import repeat
from json.encoder import encode_basestring_ascii as quoted

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The project management (PM) tool suffixes its boolean keys with '?'. These flags are renamed to is_NAME for clarity.
FLAG_NAMES = (
    "archived",
    "published",
    "active",
    "enabled",
    "disabled",
    "show_resources",
    "published_for_web",
    "visible",
    "hidden",
    "required",
    "optional",
    "default",
)
_FLAG_KEYS = {f"{name}?": f"is_{name}" for name in FLAG_NAMES}

# Objects with dynamic keys, which a table schema can only represent as an array of key-value entries.
MAP_FIELDS = ("roles_users",)

# Parsed records use several times the memory of their source text, so parse in chunks of about this size.
MAX_CHUNK_CHARS = 256 << 10

Members = tuple[tuple[str, object], ...]

_JSON_LITERALS = {None: "null", True: "true", False: "false"}
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_WHITESPACE = re.compile(r"[ \t\r\n]*")


def _refuse(text: str) -> None:
    raise ValueError(f"not JSON at {text[:20]!r}")


def _make_json_parser() -> Callable[[str], object]:
    """Return a function that parses exactly one JSON value or raises ValueError."""
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_refuse,
    )

    def parse(text: str) -> object:
        try:
            return decoder.decode(text)
        except RecursionError:
            return _parse_iteratively(text, decoder)

    return parse


def _parse_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Parse JSON with an explicit stack. This slower fallback uses `decoder` only for scalars and empty containers."""
    stack: list[tuple[str, list]] = []
    pos = _WHITESPACE.match(text).end()
    while True:
        closing = _CLOSING_BRACKETS.get(text[pos : pos + 1])
        content_start = _WHITESPACE.match(text, pos + 1).end()
        if closing and not text.startswith(closing, content_start):
            stack.append((closing, []))
            pos = content_start
            continue
        value, pos = decoder.raw_decode(text, pos)
        pos = _WHITESPACE.match(text, pos).end()
        while stack:
            closing, elements = stack[-1]
            elements.append(value)
            is_key = closing == "}" and len(elements) % 2
            delimiter = text[pos : pos + 1]
            pos = _WHITESPACE.match(text, pos + 1).end()
            if (
                (delimiter == ":" and type(value) is str)
                if is_key
                else delimiter == ","
            ):
                break
            if is_key or delimiter != closing:
                _refuse(delimiter)
            stack.pop()
            value = (
                elements
                if closing == "]"
                else tuple(zip(elements[::2], elements[1::2]))
            )
        else:
            return _refuse(text[pos:]) if pos < len(text) else value


def _normalize_keys(members: Members) -> dict[str, object]:
    return {
        _FLAG_KEYS.get(key) or key.removesuffix("?"): value for key, value in members
    }


def _serialize_json(
    value: object,
    to_dict: Callable[[Members], dict] = dict,
    map_fields: Collection[str] = (),
) -> str:
    """Serialize to compact JSON, converting objects with `to_dict` and writing `map_fields` objects as entry arrays."""
    fragments: list[str] = []
    stack = [(iter([(None, value)]), "", map_fields)]
    while stack:
        children, closing, active_map_fields = stack[-1]
        for key, child in children:
            prefix = "" if key is None else f"{quoted(key)}:"
            child_type = type(child)
            if child_type is str:
                fragments.append(f"{prefix}{quoted(child)},")
            elif child_type is bytes:
                fragments.append(f"{prefix}{child.decode()},")
            elif child_type is tuple and key not in active_map_fields:
                fragments.append(f"{prefix}{{")
                stack.append((iter(to_dict(child).items()), "},", active_map_fields))
                break
            elif child_type is tuple or child_type is list:
                if child_type is tuple:
                    child, active_map_fields = [
                        (("key", k), ("value", v)) for k, v in to_dict(child).items()
                    ], ()
                fragments.append(f"{prefix}[")
                stack.append((zip(repeat(None), child), "],", active_map_fields))
                break
            else:
                fragments.append(f"{prefix}{_JSON_LITERALS[child]},")
        else:
            fragments[-1] = fragments[-1].removesuffix(",")
            fragments.append(closing)
            stack.pop()
    return "".join(fragments)


def _as_text(value: object) -> str | None:
    """Return strings with any lone surrogates replaced, None unchanged, and all other values as JSON."""
    if type(value) is str:
        return value.encode(errors="replace").decode()
    return None if value is None else _serialize_json(value)


def _extract_page_items(document: object) -> list:
    """Return a page's items from the top-level array, a non-empty `data` array or `items`, in that order."""
    envelope = dict(document) if type(document) is tuple else {}
    candidates = (document, envelope.get("data"), envelope.get("items"))
    return next((items for items in candidates if type(items) is list and items), [])


def _iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """Yield each batch's strings in order, ending a chunk once it reaches `MAX_CHUNK_CHARS`.

    Strings are never split, and nulls become empty strings.
    """
    for batch in batches:
        chunk, char_count = [], 0
        for text in batch:
            chunk.append(text.as_py() or "")
            char_count += len(chunk[-1])
            if char_count >= MAX_CHUNK_CHARS:
                yield chunk
                chunk, char_count = [], 0
        if chunk:
            yield chunk


def normalize_page(
    body: Column | str, map_fields: Collection[str] = MAP_FIELDS
) -> Column:
    """Parse a PM page into normalized items. Non-object items become null; an invalid JSON body returns null.

    Each item has a string `id`, `is_archived` (null unless boolean), and `record`, a JSON line compatible with a
    table schema. Keys lose a trailing '?' and known flags gain an 'is_' prefix; colliding keys keep the last value.
    """

    def normalize_item(item: Members) -> tuple:
        fields = _normalize_keys(item)
        is_archived = flag if type(flag := fields.get("is_archived")) is bool else None
        return (
            _as_text(fields.get("id")),
            is_archived,
            _serialize_json(item, _normalize_keys, map_fields),
        )

    def parse_page(text: str, parse: Callable[[str], object]) -> list | None:
        try:
            items = _extract_page_items(parse(text))
        except ValueError:
            return None
        return [normalize_item(item) if type(item) is tuple else None for item in items]

    def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse = _make_json_parser()
        page_type = pa.list_(
            pa.struct({"id": pa.utf8(), "is_archived": pa.bool_(), "record": pa.utf8()})
        )
        for chunk in _iter_text_chunks(batches):
            yield pa.array([parse_page(text, parse) for text in chunk], page_type)

    return F.arrow_udf(
        normalize, "array<struct<id:string,is_archived:boolean,record:string>>"
    )(body)


def extract_unknown_fields(
    line: Column | str,
    record_type: Column | str,
    known_fields: Mapping[str, Collection[str]],
) -> Column:
    """Return a map of a JSON object's fields that are not in `known_fields` for its `record_type`.

    Each value has `text`, which preserves numbers verbatim, and an `is_nested` flag. Duplicate keys keep
    the last value.
    """

    def find_unknown_fields(lines: pa.Array, record_types: pa.Array) -> pa.Array:
        parse = _make_json_parser()
        unknown_fields = [
            [
                (_as_text(key), (_as_text(value), type(value) in (tuple, list)))
                for key, value in dict(parse(text)).items()
                if key not in known_fields[type_name]
            ]
            for text, type_name in zip(lines.to_pylist(), record_types.to_pylist())
        ]
        return pa.array(
            unknown_fields,
            pa.map_(pa.utf8(), pa.struct({"text": pa.utf8(), "is_nested": pa.bool_()})),
        )

    return F.arrow_udf(
        find_unknown_fields, "map<string,struct<text:string,is_nested:boolean>>"
    )(F.make_valid_utf8(line), record_type)


def _extract_key_paths(record: Members) -> tuple[str, ...]:
    paths, stack = [], [(record, "")]
    while stack:
        value, path = stack.pop()
        if type(value) is list:
            stack += zip(value, repeat(f"{path}[]"))
        elif type(value) is tuple:
            for key, child in value:
                paths.append(f"{path}.{key}")
                if type(child) in (list, tuple):
                    stack.append((child, paths[-1]))
    return tuple(paths)


def _count_key_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse = _make_json_parser()
    for batch in batches:
        groups, lines = (column.to_pylist() for column in batch.columns)
        schema_counts = Counter(zip(groups, map(_extract_key_paths, map(parse, lines))))
        path_counts = [
            {
                "group": group,
                "key_path": _as_text(path[1:]),
                "occurrences": count * num_records,
                "records": num_records,
            }
            for (group, paths), num_records in schema_counts.items()
            for path, count in Counter(paths).items()
        ]
        if path_counts:
            yield pa.RecordBatch.from_pylist(path_counts)


def profile_key_paths(df: DataFrame, group_col: str, record: str) -> DataFrame:
    """Count `occurrences` and `records` per non-null `group_col` and `key_path`, such as 'checklist[].rule'."""
    partial_counts = df.select(group_col, record).mapInArrow(
        _count_key_paths,
        "group string, key_path string, occurrences bigint, records bigint",
    )
    return partial_counts.groupBy(F.col("group").alias(group_col), "key_path").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records")
    )
