"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert naive timestamps through the session
time zone, which shifts values near DST transitions. These helpers avoid them, so results do not
depend on the session time zone.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from curblake.functions.columns import to_column

MINUTE = 60
HOUR = 3_600
HOURS_PER_WEEK = 168
MICROS_PER_SECOND = 1_000_000

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = rf"\A{ISO_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z"


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def calendar_day(day: date) -> Column:
    """Create a date literal. ``lit`` misreads or rejects the ancient dates from faulty clocks."""
    return F.lit(day.isoformat()).cast("date")


def is_in_dates(column_name: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column's value is in ``dates``, where ``None`` matches null."""
    matches_date = F.col(column_name).isin(*(calendar_day(day) for day in dates if day))
    return F.when(F.isnull(column_name), None in dates).otherwise(matches_date)


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with up to six fractional digits; null if invalid."""
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_calendar_date(ts: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_column(ts).cast("date")


def hour_of_week(ts: Column | str) -> Column:
    """Return the hour of the week, starting at 0 for Monday 00:00."""
    return F.weekday(to_calendar_date(ts)) * 24 + F.hour(ts)


def in_year(ts: Column | str, year: int) -> Column:
    """Check whether a timestamp is in ``year``, using a range predicate to allow data skipping."""
    ts = to_column(ts)
    return (ts >= timestamp_ntz_literal(f"{year}-01-01")) & (
        ts < timestamp_ntz_literal(f"{year + 1}-01-01")
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return to_column(ts) + F.expr("INTERVAL 1 SECOND") * seconds


def add_microseconds(ts: Column | str, microseconds: Column | int) -> Column:
    """Add an integer number of microseconds to a timestamp."""
    return to_column(ts) + F.expr("INTERVAL 1 MICROSECOND") * microseconds


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed elapsed seconds as a decimal with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed elapsed seconds as a double."""
    return exact_seconds_between(start, end).cast("double")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed elapsed seconds, truncated to an integer."""
    return (to_column(end) - to_column(start)).cast("long")


def rounded_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed elapsed seconds as an integer, rounding half to even."""
    return F.bround(exact_seconds_between(start, end)).cast("long")


def hour_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count hour boundaries crossed from ``start`` to ``end``: 10:59:50 to 11:00:10 gives 1."""
    days = F.datediff(to_calendar_date(end), to_calendar_date(start)).cast("long")
    return days * 24 + F.hour(end) - F.hour(start)


def floor_time(ts: Column | str, window_seconds: int) -> Column:
    """Floor a timestamp to the start of its tumbling window, with windows aligned to midnight."""
    midnight = to_calendar_date(ts).cast("timestamp_ntz")
    window_index = F.floor(whole_seconds_between(midnight, ts) / window_seconds)
    return add_seconds(midnight, window_index * window_seconds)


def to_watermark_timestamp(ts: Column | str) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks do not support ``timestamp_ntz``.

    Watermarks start at the Unix epoch and would drop older rows, so earlier timestamps are clamped
    to one second after the epoch.
    """
    epoch_seconds = exact_seconds_between(timestamp_ntz_literal("1970-01-01"), ts)
    return F.timestamp_seconds(F.when(epoch_seconds < 1, 1).otherwise(epoch_seconds))
