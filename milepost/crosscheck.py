"""Independent DuckDB reference queries for validating the Spark jobs that can be expressed in SQL.

Each NAME.sql file contains one SELECT and lives in the sql directory of the package it validates. It may
reference the input tables and, by name, the results of other SQL files.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement for a SQL file, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = sql_files()[query_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[query_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
