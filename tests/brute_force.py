"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np

from milepost.entities import (
    KEY_VALUE_ARRAY,
    FLAG,
    INTEGER,
    RAW_ENTITIES,
    TEXT,
    TIME,
    Entity,
)
from milepost.operators.nested import FLAG_NAMES

INVALID_JSON = object()
JSON_TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    str: "string",
}


def load(text: str | None) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def to_json_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_timestamp(text: object) -> datetime:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?", str(text)
    ):
        raise ValueError(text)
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def iter_pm_items(responses: list[dict]) -> Iterator[tuple[dict, int, dict]]:
    """Yield (page, position, record) for each PM record, following each pagination chain from its first page."""
    chains = defaultdict(dict)
    for response in sorted(responses, key=lambda response: response["response_id"]):
        if response["resource"].endswith("/search"):
            chains[response["resource"], response["run"], response["shard"]][
                response["page_no"]
            ] = response
    for chain in chains.values():
        for _, page in sorted(chain.items()):
            body = load(page["body"]) if page["status"] < 400 else None
            candidates = (
                [body.get("data"), body.get("items")]
                if isinstance(body, dict)
                else [body]
            )
            items = next(
                (
                    candidate
                    for candidate in candidates
                    if isinstance(candidate, list) and candidate
                ),
                [],
            )
            yield from (
                (page, pos, item)
                for pos, item in enumerate(items)
                if isinstance(item, dict)
            )
            if not items or len(items) < page["page_size"]:
                break


def rename_keys(record: dict) -> dict:
    """Rename a record's keys by rewriting its serialised JSON."""
    text = re.sub(
        rf'([{{,]")({"|".join(FLAG_NAMES)})\?":', r'\1is_\2":', to_json_text(record)
    )
    return json.loads(text.replace('?":', '":'))


def normalize_record(record: dict) -> dict:
    result = rename_keys(record)
    stack: list = [result]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            stack += value
        elif isinstance(value, dict):
            roles = value.get("roles_users")
            stack += [
                member
                for member in value.values()
                if member is not roles or isinstance(roles, list)
            ]
            if isinstance(roles, dict):
                value["roles_users"] = [
                    dict(zip(("key", "value"), entry)) for entry in roles.items()
                ]
    return result


def key_paths(value: object, prefix: str = "") -> list[str]:
    if isinstance(value, list):
        return [
            path
            for element in value
            for path in key_paths(element, prefix[:-1] + "[].")
        ]
    if isinstance(value, dict):
        return [
            path
            for key, member in value.items()
            for path in [prefix + key, *key_paths(member, f"{prefix}{key}.")]
        ]
    return []


def cast_json_value(value: object, dtype: str) -> object:
    """Cast a JSON value to the declared type, raising ValueError on a type mismatch."""
    if value is None or dtype == TEXT:
        return to_json_text(value)
    if dtype == TIME:
        return None if value == "" else parse_timestamp(value)
    if type(value) is not {FLAG: bool, INTEGER: int}.get(dtype, list):
        raise ValueError(value)
    if dtype == INTEGER and not -(2**63) <= value < 2**63:
        raise ValueError(value)
    if dtype == KEY_VALUE_ARRAY:
        return [
            (
                {key: entry.get(key) for key in ("key", "value")}
                if type(entry) is dict
                else None
            )
            for entry in value
        ]
    return (
        [to_json_text(element) for element in value]
        if isinstance(value, list)
        else value
    )


@dataclass
class DataLine:
    """A non-blank line of a data file."""

    path: str
    line_no: int
    text: str
    entity: Entity
    is_committed: bool

    def __post_init__(self) -> None:
        document = load(self.text)
        self.document = document if isinstance(document, dict) else None
        self.record, invalid_fields = {}, []
        for name, dtype in self.entity.fields.items():
            try:
                self.record[name] = cast_json_value(
                    (self.document or {}).get(name), dtype
                )
            except ValueError:
                invalid_fields.append(name)
        self.bad_field = min(invalid_fields, default=None)
        self.reason = (
            "not_object"
            if self.document is None
            else "wrong_type" if invalid_fields else None
        )
        self.run = self.path_value("run")

    def path_value(self, key: str) -> str | None:
        return (
            self.path.split(f"{key}=")[1].split("/")[0]
            if f"{key}=" in self.path
            else None
        )


def parse_data_lines(landing_lines: list[dict]) -> list[DataLine]:
    paths = {row["file_path"] for row in landing_lines}
    return [
        DataLine(
            path,
            row["line_no"],
            row["line_text"],
            entity,
            path.rpartition("/")[0] + "/_SUCCESS" in paths,
        )
        for row in landing_lines
        for entity in RAW_ENTITIES
        if (path := row["file_path"]).startswith(entity.folder + "/")
        if path.endswith(".json.gz") and (row["line_text"] or "").strip(" \t\r\n")
    ]


def group_by(items: Iterable, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def components(
    nodes: Iterable[str], linked_sets: Iterable[Iterable[str]]
) -> dict[str, set[str]]:
    """Map each node to its connected component, connecting all nodes in each set and ignoring unknown nodes."""
    component_by_node = {node: {node} for node in nodes}
    for linked_nodes in linked_sets:
        merged = set().union(
            *(
                component_by_node[node]
                for node in linked_nodes
                if node in component_by_node
            )
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pagerank(
    nodes: list[str], edges: Iterable[tuple[str, str, int]]
) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    n = len(nodes)
    weights = np.zeros((n, n))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15) / n
            ),
        )
    )


def find_similar_pairs(
    left: dict[str, str], right: dict[str, str], threshold: float
) -> list[tuple[str, str, float]]:
    def extract_trigrams(texts: dict[str, str]) -> dict[str, set[str]]:
        return {
            key: {text[start : start + 3] for start in range(len(text or "") - 2)}
            for key, text in texts.items()
        }

    right_sets = extract_trigrams(right)
    return [
        (left_id, right_id, similarity)
        for left_id, left_set in extract_trigrams(left).items()
        for right_id, right_set in right_sets.items()
        if left_set
        and (similarity := len(left_set & right_set) / len(left_set | right_set))
        >= threshold
    ]
