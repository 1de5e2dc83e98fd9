"""Safe casts for manually entered numbers. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import WHITE_SPACE

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed string if it fully matches, else ''. A plain cast would also accept 'NaN' and '12d'."""
    return F.regexp_extract(
        text, rf"\A[{WHITE_SPACE}]*+({pattern})[{WHITE_SPACE}]*+\z", 1
    )


def safe_double(text: Column | str) -> Column:
    """Parse a finite double with optional sign, fraction and exponent; return null if invalid."""
    number = _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def safe_long(text: Column | str) -> Column:
    """Parse a 64-bit integer with optional sign; return null if invalid or out of range."""
    return _extract_full_match(text, _INTEGER_PATTERN).try_cast("bigint")
