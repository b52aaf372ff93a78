"""Billing-calendar arithmetic and strict date parsing.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from bindledger.functions.text import as_column, match_or_null

MONTHS_TO_CLOSE = 2
MIN_DAYS_IN_MONTH = 28
AUDIT_TIME_ZONE = "America/New_York"

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def month_number(day: Column | str) -> Column:
    """Convert a date to a yyyymm integer."""
    return F.year(day) * 100 + F.month(day)


def day_number(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer."""
    return month_number(day) * 100 + F.dayofmonth(day)


def month_start(month: Column | str) -> Column:
    """Return the first day of a yyyymm month."""
    month = as_column(month)
    return F.make_date(F.floor(month / 100), month % 100, F.lit(1))


def month_index(month: Column | str) -> Column:
    """Convert a yyyymm month to a sequential index, so that December and January differ by one."""
    month = as_column(month)
    return F.floor(month / 100) * 12 + month % 100


def shift_month(month: int, offset: int) -> int:
    """Add ``offset`` months to a yyyymm month."""
    year, month_of_year = divmod(month // 100 * 12 + month % 100 - 1 + offset, 12)
    return year * 100 + month_of_year + 1


def cycle_close(day: Column | str) -> Column:
    """Return the billing cycle's close date: the last day of the second month after ``day``."""
    return F.last_day(F.add_months(day, MONTHS_TO_CLOSE))


def close_month_of(order_month: Column | str) -> Column:
    """Return the yyyymm month in which an order month's cycle closes; reports are stored under it."""
    return month_number(F.add_months(month_start(order_month), MONTHS_TO_CLOSE))


def order_month_of(close_month: Column | str) -> Column:
    """Return the order month for a close month; the inverse of :func:`close_month_of`."""
    return month_number(F.add_months(month_start(close_month), -MONTHS_TO_CLOSE))


def _parse_date(text: Column | str, pattern: str, iso_replacement: str) -> Column:
    return F.regexp_replace(
        match_or_null(text, pattern), pattern, iso_replacement
    ).try_cast("date")


def parse_us_date(text: Column | str) -> Column:
    """Parse an M/d/yyyy date with optional zero padding, returning null if invalid."""
    return _parse_date(text, rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$1-$2")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd date, returning null if invalid."""
    return _parse_date(text, rf"({_YEAR})(\d\d)(\d\d)", "$1-$2-$3")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return match_or_null(text, _ISO_DAY).try_cast("date")


def parse_iso_time(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' with optional fractional seconds, returning null if invalid."""
    return match_or_null(text, rf"{_ISO_DAY} {_TIME_OF_DAY}(?:\.\d+)?").try_cast(
        "timestamp_ntz"
    )


def combine_date_time(day: Column, time_of_day: Column) -> Column:
    """Combine a date and an HH:mm:ss string into a timestamp, returning null if either is invalid."""
    return F.concat(
        day.cast("string"), F.lit(" "), match_or_null(time_of_day, _TIME_OF_DAY)
    ).cast("timestamp_ntz")


def utc_time(iso_timestamp: str | None = None) -> Column:
    """Convert an ISO string to a UTC timestamp, defaulting to the current time.

    A string without an offset is treated as UTC. In a streaming query, the current time is the start
    of the micro-batch and stays the same when that batch is replayed.
    """
    if iso_timestamp is None:
        return F.expr(
            "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"
        )
    time = datetime.fromisoformat(iso_timestamp)
    time = time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
    return F.lit(str(time)).cast("timestamp_ntz")


def format_seconds(time: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def format_audit_time(time: Column | str) -> Column:
    """Format a UTC timestamp as an audit sort key: US Eastern local time with microseconds."""
    eastern = F.convert_timezone(F.lit("UTC"), F.lit(AUDIT_TIME_ZONE), time).cast(
        "string"
    )
    with_decimal_point = F.when(eastern.contains("."), eastern).otherwise(
        F.concat(eastern, F.lit("."))
    )
    return F.rpad(with_decimal_point, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")


def parse_audit_time(sort_key: Column | str) -> Column:
    """Parse an audit sort key into a UTC timestamp, returning null if malformed.

    At DST transitions, ambiguous times are treated as daylight time and nonexistent times as
    standard time.
    """
    eastern = match_or_null(sort_key, rf"{_ISO_DAY} {_TIME_OF_DAY}\.\d{{6}}").try_cast(
        "timestamp_ntz"
    )
    return F.convert_timezone(F.lit(AUDIT_TIME_ZONE), F.lit("UTC"), eastern)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def interval_since_origin(time: Column | str) -> Column:
    """Return the interval since 0001-01-01 00:00:00."""
    return as_column(time) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
