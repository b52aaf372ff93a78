"""Null-safe numeric helpers, the data type of stored charges, and the bind ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bindledger.functions.text import as_column

MONEY = "decimal(18,4)"


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(number))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def bind_ratio(binds: Column | str, quotes: Column | str) -> Column:
    """Return the integer percentage of bound quotes, or null if there are no quotes.

    The billing terms require dividing first, in double precision, then rounding half to even:
    1 of 8 is 12, 23 of 40 is 57 and 99 of 200 is 50.
    """
    quotes = as_column(quotes)
    return F.when(quotes > 0, F.rint(as_column(binds) / quotes * 100)).try_cast("int")


def format_percent(percent: Column | str) -> Column:
    """Format a percentage as a string, such as '33%' for 33."""
    return F.concat(as_column(percent).cast("string"), F.lit("%"))
