"""Parsers for the CRM and PM timestamp formats, and date arithmetic. All dates are in UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of timestamp, fixed so that reports are reproducible.
REPORT_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_WHOLE_SECONDS_PATTERN = rf"\A{_DATE_PATTERN}(?:T{_TIME_PATTERN}|\z)"
_ISO_LOCAL_DATETIME_PATTERN = rf"\A{_DATE_PATTERN}T\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?(?=(?:Z|[+-]\d\d(?::?\d\d)?)?\z)"
_LEADING_DATE_PATTERN = rf"\A{_DATE_PATTERN}(?=[^T]*+\z)"


def _cast_regex_match(text: Column | str, pattern: str) -> Column:
    """Cast only the regex match to a timestamp, because a plain cast also accepts strings like '2024'."""
    return F.regexp_extract(text, pattern, 0).try_cast("timestamp")


def parse_time(text: Column | str) -> Column:
    """Parse a date with optional time, fractional seconds and offset as a timestamp; return null if invalid."""
    return _cast_regex_match(text, _TIMESTAMP_PATTERN)


def parse_close_date(text: Column | str) -> Column:
    """Parse a manually entered close date as an ISO timestamp, ignoring its offset, or as a leading date."""
    return _cast_regex_match(
        text, f"{_ISO_LOCAL_DATETIME_PATTERN}|{_LEADING_DATE_PATTERN}"
    )


def parse_whole_seconds(text: Column | str) -> Column:
    """Parse a date or an ISO timestamp, ignoring fractional seconds and the offset."""
    return _cast_regex_match(text, _WHOLE_SECONDS_PATTERN)


def timeframe_start(timeframe: Column | str) -> Column:
    return parse_whole_seconds(F.get(timeframe, 0))


def timeframe_end(timeframe: Column | str) -> Column:
    return parse_whole_seconds(F.get(timeframe, 1))


def run_time(run_id: Column | str) -> Column:
    """The instant behind a run id such as 20250630T140003Z."""
    return F.try_to_timestamp(run_id, F.lit("yyyyMMdd'T'HHmmssX"))


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days; adding it to a timestamp preserves the time of day."""
    return F.expr(f"INTERVAL {count:d} DAYS")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`: negative if `end` is earlier, null if either is null."""
    return F.datediff(end, start).cast("bigint")


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its 'week' (Monday), 'month' or 'quarter'."""
    return F.trunc(F.to_date(timestamp), period)
