"""Fuzz typed JSON parsing against a brute-force reference, using synthetic, deliberately corrupted input."""

import json
from random import Random

from milepost.entities import PM_LISTS, PM_TASKS
from milepost.sources.raw import parse_lines
from tests import brute_force
from tests.helpers import make_df, records

NUM_TEXTS = 20_000
VALUES = [
    *[
        None,
        True,
        7,
        -(2**63),
        2**63,
        1.5,
        "",
        "7",
        "true",
        "[]",
        "{}",
        'é"\\',
        "2025-06-01",
        "2025-06-31",
    ],
    *[
        [],
        {},
        ["a", None],
        [7, [], {}],
        {"id": [1]},
        [{"key": "a", "value": "b"}],
        [{"key": "a"}, 7, [{}]],
    ],
]
CORRUPTION_FRAGMENTS = [
    "",
    " ",
    ",",
    ":",
    "[",
    "]",
    "{",
    "}",
    '"',
    "\\",
    "null",
    "{}",
    ",{}",
    '],"x":[1',
    '},{"id":1',
]


def corrupt_json(rng, document):
    text = json.dumps(document, separators=(",", ":"))
    if rng.random() < 0.5:
        return text
    start = rng.choice([rng.randint(0, len(text)), 0, len(text)])
    return (
        text[:start]
        + rng.choice(CORRUPTION_FRAGMENTS)
        + text[start + rng.choice([0, 0, 1, 999]) :]
    )


def test_line_validation_and_parsing_match_brute_force(spark):
    rng, lines = Random(8), []
    for line_no in range(NUM_TEXTS):
        entity = rng.choice([PM_TASKS, PM_LISTS])
        field_names = rng.sample(
            [
                "id",
                "updated_at",
                "is_archived",
                "number",
                "timeframe",
                "roles_users",
                "extra",
            ],
            2,
        )
        text = corrupt_json(rng, {name: rng.choice(VALUES) for name in field_names})
        lines.append(brute_force.DataLine("", line_no, text, entity, is_committed=True))
    rows = [(line.line_no, line.entity.landing_name, line.text) for line in lines]
    parsed = records(
        parse_lines(
            make_df(spark, "line_no int, entity string, line_text string", rows)
        )
    )

    assert sorted(row["line_no"] for row in parsed) == [
        line.line_no for line in lines if line.text.strip()
    ]
    assert {row["reason"] for row in parsed} == {None, "not_object", "wrong_type"}
    for row in parsed:
        line = lines[row["line_no"]]
        assert (row["reason"], row["bad_field"]) == (
            line.reason,
            line.bad_field,
        ), line.text
        if not line.reason:
            assert {
                name: row["record"][name] for name in line.entity.fields
            } == line.record, line.text
