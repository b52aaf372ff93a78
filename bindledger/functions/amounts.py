"""Monetary amounts that can represent any finite price, beyond the range of a single decimal.

An amount is a struct of two fields that are summed separately. ``low`` is an exact decimal for prices
below 1e20, so a bill never depends on how the rows were partitioned. ``high`` is a double for larger
prices, which are integers with at most 17 significant digits. The fields are only combined in
:func:`to_double`, so a very large charge and its refund cause no precision loss in the other charges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from bindledger.functions.money import finite_or_null, or_zero
from bindledger.functions.text import as_column

_PARTS = ("high", "low")


def _combine_by_part(combine: Callable[..., Column], *amounts: Column | str) -> Column:
    columns = list(map(as_column, amounts))
    return F.struct(
        *(combine(*(amount[part] for amount in columns)).alias(part) for part in _PARTS)
    )


def to_amount(number: Column | str) -> Column:
    """Convert a number to an amount with four decimal places, or 0 if it is null or not finite.

    The precision leaves room to multiply by any count without overflow.
    """
    low = as_column(number).try_cast("decimal(24,4)")
    high = F.when(F.abs(number) >= 1e20, finite_or_null(number)).cast("double")
    return F.struct(or_zero(high).alias("high"), or_zero(low).alias("low"))


def multiply(count: Column, amount: Column | str) -> Column:
    """Multiply an amount by a count."""
    return _combine_by_part(lambda part: count * part, amount)


def amount_if(condition: Column, amount: Column | str) -> Column:
    """Return the amount if the condition is true, otherwise 0."""
    return _combine_by_part(lambda part: F.when(condition, part).otherwise(0), amount)


def subtract(amount: Column | str, other: Column | str) -> Column:
    """Subtract ``other`` from ``amount``, treating null as 0."""
    return _combine_by_part(
        lambda left, right: or_zero(left) - or_zero(right), amount, other
    )


def summed(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, returning 0 if there are none."""
    return _combine_by_part(
        lambda part: or_zero(F.sum(part).over(window) if window else F.sum(part)),
        amount,
    )


def cents(amount: Column | str) -> Column:
    """Round an amount to cents, half to even."""
    amount = as_column(amount)
    return F.struct(
        amount["high"].alias("high"),
        F.bround(amount["low"], 2).cast("decimal(34,2)").alias("low"),
    )


def from_billed_amount(bill: Column | str) -> Column:
    """Convert a stored bill to an amount rounded to cents.

    Unlike a price, a bill that has overflowed a double stays infinite.
    """
    return cents(to_amount(bill)).withField(
        "high", or_zero(F.when(F.abs(bill) >= 1e20, as_column(bill)))
    )


def to_double(amount: Column | str) -> Column:
    """Convert an amount to a double for reporting."""
    amount = as_column(amount)
    return amount["high"] + amount["low"].cast("double")


def as_double(name: str) -> Column:
    """Apply :func:`to_double` to an amount column, keeping its name."""
    return to_double(name).alias(name)
