"""Path helpers for the landing zone's partition layout: raw/SOURCE/ENTITY/dt=yyyy-MM-dd/hr=HH/run=RUN/FILE."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark skips names starting with '_' or '.' and cannot list names containing ':', so the landing zone escapes them.
# Each rule is (regex, character, escape sequence). The first escapes the prefix itself to keep the rest unambiguous.
_ESCAPE = "~x"
_ESCAPES = (
    ("~(?=x)", "~", "~x7E"),
    (":", ":", "~x3A"),
    ("(?<=/)_(?!SUCCESS$)", "_", "~x5F"),
    (r"(?<=/)\.(?!\./)", ".", "~x2E"),
)


def escape_path(path: Column | str) -> Column | str:
    """Escape a path, given as a Column or a literal string, so that Spark can read the file."""
    replace = (
        F.regexp_replace
        if isinstance(path, Column)
        else lambda text, pattern, repl: re.sub(pattern, repl, text)
    )
    return reduce(lambda acc, rule: replace(acc, rule[0], rule[2]), _ESCAPES, path)


def original_path(path: Column | str) -> Column | str:
    """Unescape a path produced by `escape_path`."""
    if isinstance(path, str):
        return reduce(
            lambda acc, rule: acc.replace(rule[2], rule[1]), reversed(_ESCAPES), path
        )
    unescaped = reduce(
        lambda acc, rule: F.replace(acc, F.lit(rule[2]), F.lit(rule[1])),
        reversed(_ESCAPES),
        path,
    )
    return F.when(path.contains(_ESCAPE), unescaped).otherwise(path)


def run_day(run_id: Column | str) -> Column:
    """Return the `dt` partition value for a run id."""
    return F.concat_ws(
        "-",
        F.substring(run_id, 1, 4),
        F.substring(run_id, 5, 2),
        F.substring(run_id, 7, 2),
    )


def run_hour(run_id: Column | str) -> Column:
    """Return the two-digit `hr` partition value for a run id."""
    return F.substring(run_id, 10, 2)


def run_folder(source: str, entity: Column | str, run_id: Column | str) -> Column:
    """Build the landing zone partition path for an entity's run."""
    return F.concat(
        *(F.lit(f"raw/{source}/"), entity),
        *(F.lit("/dt="), run_day(run_id)),
        *(F.lit("/hr="), run_hour(run_id)),
        *(F.lit("/run="), run_id),
    )


def path_segment(path: Column | str, position: int) -> Column:
    """Return the path segment at a 1-based position."""
    return F.substring_index(F.substring_index(path, "/", position), "/", -1)


def path_value(path: Column | str, key: str) -> Column:
    """Extract the partition value for `key`, preserving leading zeros; return null if the key is missing."""
    return F.when(
        F.contains(path, F.lit(f"{key}=")), F.regexp_extract(path, f"{key}=([^/]*)", 1)
    )


def parent_folder(path: Column | str) -> Column:
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)
