"""String helpers for cleaning text and building names and URLs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace; Spark's built-in `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the string contains a non-whitespace character; return null for null input."""
    return F.rlike(text, F.lit(f"[^{WHITE_SPACE}]"))


def null_safe_isin(text: Column, values: Collection[str | None]) -> Column:
    """Test membership like `isin`, but treat null as a regular value and never return null."""
    is_member = text.isin([value for value in values if value is not None])
    return F.when(text.isNull(), None in values).otherwise(is_member)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the string and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join the first and last name with one space, without trimming; nulls are treated as empty strings."""
    return F.concat_ws("", first, F.lit(" "), last)


def record_url(base_url: str, object_type: str, record_id: Column | str) -> Column:
    """Build the URL of a CRM record; return null if the id is null."""
    return F.concat(F.lit(f"{base_url.rstrip('/')}/record/{object_type}/"), record_id)
