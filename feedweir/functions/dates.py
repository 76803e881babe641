"""Helpers for request dates and naive UTC timestamps, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, date_format, lit

from feedweir.functions.binding import complex_lit

# The source's date format, ddMMyyyy, in Spark and Python notation.
REQUEST_DATE_PATTERN = "ddMMyyyy"
REQUEST_DATE_FORMAT = "%d%m%Y"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def today_in(timezone: str) -> date:
    return datetime.now(ZoneInfo(timezone)).date()


def parse_request_date(text: str) -> date:
    return datetime.strptime(text.strip(), REQUEST_DATE_FORMAT).date()


def resolve_request_date(
    override: str | None, configured: str | None, today: date
) -> date:
    """Return the date to load: the override, else the configured date, else today. Blank values are ignored."""
    date_str = next(
        (text for text in (override, configured) if text and text.strip()), None
    )
    return parse_request_date(date_str) if date_str else today


def format_request_date(date_col: Column | str) -> Column:
    return date_format(date_col, REQUEST_DATE_PATTERN)


def trailing_dates(end_date: date, day_count: int) -> list[date]:
    """Return `day_count` consecutive dates ending on `end_date`, oldest first."""
    return [end_date - timedelta(days=offset) for offset in reversed(range(day_count))]


def collect_requested_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct `requested_date` values. The result is bounded by date range, not row count."""
    return sorted(df.agg(collect_set("requested_date")).first()[0])


def date_array(days: Iterable[date]) -> Column:
    return complex_lit([day.isoformat() for day in days], "array<date>")


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would interpret the value in the process's local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
