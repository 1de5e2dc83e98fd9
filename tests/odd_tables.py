"""Small, hostile input tables. All values are made up for the tests, and the broken JSON is deliberate.

Values come from tiny pools, so ties, shared keys, nulls and dangling ids are the rule and not the exception.
"""

from __future__ import annotations

import json
from random import Random

from milepost.entities import PM_ENDPOINTS, RAW_ENTITIES, TIME
from milepost.sources.tables import LOOKUP_ENTITIES
from tests.helpers import utc

RUNS = [
    "20250601T020000Z",
    "20250615T140001Z",
    "20250629T235959Z",
    "20250630T020000Z",
    "20250630T140003Z",
]
TIMES = [
    None,
    *map(
        utc,
        [
            "2024-02-29 23:59:59.999999",
            "2024-03-01",
            "2024-12-31 12:00",
            "2025-01-01",
            "2025-03-09 08:30",
        ],
    ),
    *map(
        utc,
        [
            "2025-05-31 23:59:59",
            "2025-06-01",
            "2025-06-30 23:59:59.5",
            "2025-07-01",
            "2025-08-15 06:00",
        ],
    ),
]
TEXTS = [None, "", " ", "a", "B", "é", "\U0001f69a", "\uff5e"]
NUMBERS = [
    None,
    "",
    " ",
    "2",
    " 14\t",
    "+15",
    "49",
    "50",
    "-1",
    "3.0",
    "1.2e4",
    "1,500",
    "n/a",
    "NaN",
    "1e999",
    "12d",
]
TITLES = [
    *[
        None,
        "",
        " \t",
        "Kick off",
        "kick  OFF ",
        "Order 100% \\ tablets",
        "Analytics handoff",
        "Sales Handoff",
    ],
    *[
        "Welcome\nemail",
        "welcome email and call",
        "IM ASSIGNMENT",
        "project plan",
        "Data cut",
        "data sign-off",
    ],
    *["Go Live Training", "GO-LIVE", "golive", "go live", "Kickoff", "Welcome Email"],
]
COMPANY_NAMES = [
    None,
    "",
    "Al",
    "Abc",
    "Acme Hauling",
    "ACME hauling!",
    "Acme Hauling Co",
    "Ácme Hauling",
    "Birch 24",
]
TIME_TEXTS = [
    *[
        None,
        "",
        "soon",
        "2024",
        "2024-02-30",
        "2025-06-01",
        "2025-06-01 10:00:00",
        "2025-06-01T25:00:00Z",
    ],
    *[
        "2025-06-01T23:30:00-08:00",
        "2025-06-30T10:00:00.123456Z",
        "2025-07-02T01:00:00+05:30",
        "2025-06-01junk",
    ],
]
GOOD_TIME_TEXTS = [
    None,
    "",
    "2025-06-01",
    "2025-06-01 10:00:00",
    "2025-06-01T23:30:00.25-08:00",
]


def _make_id_pool(prefix: str, count: int) -> list[str | None]:
    """Return a pool of ids skewed toward the first id, plus a null and an empty string."""
    return [
        None,
        "",
        *[f"{prefix}0"] * (count // 3),
        *(f"{prefix}{number}" for number in range(count)),
    ]


IDS = {
    "crm_deals": _make_id_pool("6", 40),
    "crm_companies": _make_id_pool("4", 12),
    "pm_companies": _make_id_pool("c", 16),
    "pm_users": _make_id_pool("u", 8),
    "pm_company_users": _make_id_pool("p", 14),
    "pm_lists": _make_id_pool("l", 12),
    "pm_tasks": _make_id_pool("t", 240),
    **{entity.name: _make_id_pool("k", 4) for entity in LOOKUP_ENTITIES},
}
_ARRAY_ELEMENT_POOLS = {
    "list_ids": IDS["pm_lists"],
    "foreign_list_ids": [None, "l1", "gone"],
    "owner_user_ids": IDS["pm_users"],
    "timeframe": TIME_TEXTS,
    "roles_users": [
        None,
        {"key": "lead", "value": "u1"},
        {"key": "lead", "value": None},
    ],
}
_VALUE_POOLS = {
    "is_archived": [None, False, False, True],
    "crm_deals.company_id": IDS["crm_companies"] + ["499"],
    "crm_id": IDS["crm_companies"] + [" 41", "499", "499"],
    "pm_company_users.company_id": IDS["pm_companies"],
    "assigned_company_id": IDS["pm_companies"] + ["gone"],
    "pm_tasks.name": TITLES,
    "crm_companies.name": COMPANY_NAMES,
    "pm_companies.name": COMPANY_NAMES,
    "domain": [
        None,
        "",
        " ",
        "a.example",
        " A.Example\t",
        *(f"{letter}.example" for letter in "bcdefgh"),
    ],
    "email": [
        None,
        "",
        "ann@a.example",
        "ANN@a.example\n",
        *(f"{letter}@b.example" for letter in "bcdefgh"),
    ],
    "state": [None, "todo", "in_progress", "done", "Done"],
    "number": [None, -1, 2**63 - 1],
    **dict.fromkeys(["amount", "implementation_cost", "daily_routes"], NUMBERS),
    **dict.fromkeys(
        ["assigned_user_id", "created_by_user_id", "closed_by_user_id"],
        IDS["pm_users"] + ["gone"],
    ),
    **dict.fromkeys(
        ["status_id", "type_id", "field_id", "field_group_id"], _make_id_pool("k", 5)
    ),
}


def _generate_record(rng: Random, table: str, fields: dict[str, str]) -> dict:
    def generate_value(name: str, data_type: str) -> object:
        if name in _ARRAY_ELEMENT_POOLS:
            return rng.choice(
                [
                    None,
                    *(
                        rng.choices(_ARRAY_ELEMENT_POOLS[name], k=length)
                        for length in (0, 1, 1, 2, 3)
                    ),
                ]
            )
        default_pool = (
            IDS[table] if name == "id" else TIMES if data_type == TIME else TEXTS
        )
        return rng.choice(
            _VALUE_POOLS.get(f"{table}.{name}")
            or _VALUE_POOLS.get(name)
            or default_pool
        )

    return {name: generate_value(name, data_type) for name, data_type in fields.items()}


def _generate_raw_rows(rng: Random, table: str, fields: dict[str, str]) -> list[dict]:
    """Generate runs that mostly repeat the previous run, with exact duplicates and single-column conflicts."""
    rows = []
    records = [_generate_record(rng, table, fields) for _ in IDS[table]]
    for run in sorted(rng.sample(RUNS, 4)):
        records = [
            record if rng.random() < 0.7 else _generate_record(rng, table, fields)
            for record in records
        ]
        for record in records:
            changed_field = rng.choice(list(fields)[1:])
            conflicting = {
                **record,
                changed_field: _generate_record(rng, table, fields)[changed_field],
            }
            rows += [
                {**row, "run": run}
                for row in rng.choice(
                    [[record], [record] * 3, [record, conflicting], []]
                )
            ]
    rng.shuffle(rows)
    return rows


def _generate_json_record(rng: Random, table: str, fields: dict[str, str]) -> dict:
    """Generate an API-style record with string timestamps, some numeric ids and some missing fields."""
    record = _generate_record(rng, table, fields)
    record.update(
        {
            name: rng.choice(GOOD_TIME_TEXTS)
            for name, data_type in fields.items()
            if data_type == TIME
        }
    )
    for name in ("id", "company_id", "crm_id"):
        if (record.get(name) or "").isdigit() and rng.random() < 0.5:
            record[name] = int(record[name])
    return {name: value for name, value in record.items() if rng.random() < 0.95}


def _generate_pm_item(rng: Random, table: str, fields: dict[str, str]) -> object:
    extras = [
        ("archived?", rng.choice([True, False, None])),
        ("updatedAt", rng.choice(TIME_TEXTS)),
        ("modifiedAt", rng.choice([*TIME_TEXTS, 20250601])),
        (
            "roles_users",
            rng.choice(
                [
                    None,
                    {},
                    [],
                    {"backup?": "u1", "backup": "u2", "default?": 7, "x": None},
                ]
            ),
        ),
        (
            "form",
            {
                "why?not": '"a?":',
                "visible??": 2**70,
                "a.b": [[{"roles_users": {"guest": {"roles_users": {}}}}]],
            },
        ),
        (
            "checklist",
            [{"done?": True, "rule": {"required?": 0.25}}, {"done?": None}, "text", []],
        ),
    ]
    entries = list(_generate_json_record(rng, table, fields).items()) + rng.sample(
        extras, rng.randint(0, 4)
    )
    rng.shuffle(entries)
    return rng.choice(
        [dict(entries)] * 12 + [{}, None, 7, '{"id": "t1"}', [{"id": "t1"}]]
    )


def _generate_deal_item(rng: Random) -> object:
    close_dates = [
        *TIME_TEXTS,
        "2024-01-07T14:00:03+09:00",
        "2024-01-07T14:00:02-09:00",
        "2030-01-01",
        "1705321234000",
    ]
    properties = {
        "closedate": rng.choice(
            [text for text in close_dates if text != "2025-06-01junk"]
        ),
        "dealstage": rng.choice(
            ["closedwon"] * 4 + ["ClosedWon", " closedwon", "closedlost", None]
        ),
        "amount": rng.choice([*NUMBERS, 1200]),
        "daily_routes": rng.choice(NUMBERS),
        "lastmodifieddate": rng.choice(GOOD_TIME_TEXTS),
        "dealname": rng.choice(TEXTS),
        "unrequested": "x",
    }
    deal = {"id": rng.choice([*IDS["crm_deals"], 2**53 + 1]), "properties": properties}
    return rng.choice(
        [deal] * 12 + [{"id": "61"}, {"id": "62", "properties": "none"}, None, "text"]
    )


def _generate_responses(rng: Random) -> list[dict]:
    responses = []

    def add_responses(payload: object, **request: object) -> None:
        body = json.dumps(
            payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        failures = [
            (429, body),
            (503, None),
            (200, None),
            (200, body[:-1]),
            (200, body + body),
            (200, "<html>"),
        ]
        attempts = rng.choice(
            [[(200, body)]] * 9 + [[rng.choice(failures), (200, body)]] * 2
        )
        for status, text in attempts + rng.choice([[]] * 12 + [[rng.choice(failures)]]):
            fetched_at = utc(
                f"2025-06-30 23:{rng.randint(50, 59)}:{rng.choice(['00', '59.999999'])}"
            )
            defaults = {
                "response_id": len(responses),
                "shard": 0,
                "page_no": 0,
                "page_size": 4,
            }
            responses.append(
                {
                    **defaults,
                    "status": status,
                    "fetched_at": fetched_at,
                    "body": text,
                    **request,
                }
            )

    sizes = [4] * 9 + [5, 3, 0]
    for run in RUNS[-2:]:
        for shard, page_no in [
            (shard, page_no) for shard in range(6) for page_no in (0, 1, 3, 4)
        ]:
            paging = rng.choice(
                [*({"next": {"after": cursor}} for cursor in ["x"] * 9 + [0, ""]), {}]
            )
            results = [_generate_deal_item(rng) for _ in range(rng.choice(sizes))]
            add_responses(
                {"results": results, "paging": paging},
                resource="deals",
                run=run,
                shard=shard,
                page_no=page_no,
            )
            for entity in PM_ENDPOINTS:
                if shard < 1 or entity.name in ("pm_tasks", "pm_companies", "pm_lists"):
                    items = [
                        _generate_pm_item(rng, entity.name, entity.fields)
                        for _ in range(rng.choice(sizes))
                    ]
                    page = rng.choice(
                        [
                            items,
                            {"data": items, "items": [{}]},
                            {"data": [], "items": items},
                        ]
                        * 4
                    )
                    page = rng.choice(
                        [page] * 12
                        + [{"data": "[1]", "items": items}, {"data": {"id": 1}}, None]
                    )
                    add_responses(
                        page,
                        resource=entity.resource,
                        run=run,
                        shard=shard,
                        page_no=page_no,
                    )
        for deal_id in dict.fromkeys([*IDS["crm_deals"], str(2**53 + 1)]):
            companies = rng.choices(
                [40, 40, 41, 42, 43, 44, 2**63 + 1], k=rng.choice([0, 1, 1, 1, 2])
            )
            results = [{"toObjectId": company} for company in companies]
            add_responses(
                {"results": results},
                resource="associations",
                run=run,
                request_id=deal_id,
            )
        for company_id in dict.fromkeys([*IDS["crm_companies"], str(2**63 + 1)]):
            company = {
                "id": "other",
                "properties": {"name": rng.choice(COMPANY_NAMES), "domain": None},
            }
            add_responses(
                rng.choice([company] * 6 + [{}, []]),
                resource="companies",
                run=run,
                request_id=company_id,
            )
    rng.shuffle(responses)
    return responses


def _generate_landing_lines(rng: Random) -> list[dict]:
    bad_lines = [
        None,
        "",
        " \t\r",
        "null",
        "7",
        "[{}]",
        "{",
        "{}{}",
        '{"id": "1"} x',
        "{'id': 1}",
        '{"id": NaN}',
        "{}",
    ]
    edge_case_values = [
        1.5,
        2**63,
        "7",
        "true",
        True,
        [1, [2], {"a": 3}],
        {"a": {"b": [1]}},
        "yesterday",
        "",
    ]
    lines = []
    for entity in RAW_ENTITIES:
        folders = [
            f"dt=2025-06-30/hr={hour}/run={run}"
            for run in RUNS[-3:]
            for hour in ("02", "03")
        ]
        for folder in [*rng.sample(folders, 3), "by hand/50%+"]:
            names = [
                "part-00000.json.gz",
                *rng.sample(["part 1.json.gz", "part-00000.json.gz.tmp"], 1),
            ]
            files = {name: [] for name in names} | (
                {"_SUCCESS": [None]} if rng.random() < 0.7 else {}
            )
            for name in rng.choices(names, k=len(IDS[entity.name]) // 3 + 12):
                record = _generate_json_record(rng, entity.name, entity.fields)
                line = json.dumps(record, ensure_ascii=False)
                extra_json = json.dumps(
                    {
                        rng.choice([*entity.fields, "Id", "number"]): rng.choice(
                            edge_case_values
                        )
                    }
                )
                duplicate_key_line = f"{line[:-1]}, {extra_json[1:]}"
                files[name].append(
                    rng.choice(
                        [line] * 8
                        + [f" {line}\r", duplicate_key_line, rng.choice(bad_lines)]
                    )
                )
            lines += [
                (f"{entity.folder}/{folder}/{name}", line_no, TIMES[1], text)
                for name, texts in files.items()
                for line_no, text in enumerate(texts)
            ]
    rng.shuffle(lines)
    return lines


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    tables = {"pm_lookups": []}
    for entity in dict.fromkeys(RAW_ENTITIES + PM_ENDPOINTS):
        if entity in LOOKUP_ENTITIES:
            rows = _generate_raw_rows(
                rng, entity.name, {**entity.fields, "state": "string"}
            )
            tables["pm_lookups"] += [
                {**row, "entity": LOOKUP_ENTITIES[entity]} for row in rows
            ]
        else:
            tables[entity.name] = _generate_raw_rows(
                rng, entity.name, dict(entity.fields)
            )
    return {
        **tables,
        "api_responses": _generate_responses(rng),
        "landing_lines": _generate_landing_lines(rng),
        "sync_marks": [
            ("tasks_search", rng.choice(TIMES)),
            ("users_search", TIMES[-1]),
            ("retired", None),
        ],
        "milestone_rules": [
            (50, None, "k1", "By type"),
            (-5, "%100% \\ %", None, "Backslash"),
            (10, "welcome_email", None, "One character"),
            (20, "%go%live%", "k0", "By both"),
            (30, "%Kick%", None, "Never"),
            (40, "", None, "Untitled"),
            (2**40, "%a%", None, "It's an a"),
        ],
    }
