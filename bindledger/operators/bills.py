"""Compute bills: an agency whose bind ratio is below the threshold is charged for its unbound quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.amounts import cents, amount_if, summed
from bindledger.functions.money import bind_ratio
from bindledger.operators.cycles import CYCLE_KEY
from bindledger.operators.quotes import cycle_quotes
from bindledger.operators.relational import join_lookup, shared

DEFAULT_THRESHOLD = 50
BILL_KEY = (*CYCLE_KEY, "producercode")


def bill_quotes(
    quotes: DataFrame,
    threshold: int,
    keys: Sequence[str] = CYCLE_KEY,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate quotes into one bill per ``keys`` and agency.

    ``exposure`` is the agency's potential charge, in exact cents. If its rounded ``ratio`` is strictly
    below the threshold, ``billed`` is true and the exposure is owed as ``totalamount``. Use
    :func:`bindledger.functions.amounts.to_double` to convert either amount column to a number.
    """
    aggregated_df = quotes.groupBy(*keys, "producercode").agg(
        F.count("*").alias("quotes"),
        F.count_if("bound").alias("binds"),
        cents(summed("chargeable")).alias("exposure"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    ratio = bind_ratio("binds", "quotes")
    is_billed = ratio < threshold
    amount_due = amount_if(is_billed, "exposure")
    return aggregated_df.withColumns(
        {"ratio": ratio, "billed": is_billed, "totalamount": amount_due}
    )


def compute_cycle_bills(log_df: DataFrame, threshold: int) -> DataFrame:
    """Compute the bills for every billing cycle in the log."""
    return bill_quotes(cycle_quotes(log_df), threshold)


def add_quote_charges(quotes: DataFrame, threshold: int) -> DataFrame:
    """Add the agency's ``ratio``, the exact ``amount`` charged and the ``reason`` to each quote."""
    quotes = shared(quotes)
    ratios = bill_quotes(quotes, threshold).select(*BILL_KEY, "ratio", "billed")
    is_billed = F.col("billed")
    reason = (
        F.when(F.col("bound"), "bound")
        .when(is_billed, "charged")
        .otherwise("ratio_met")
    )
    amount = amount_if(is_billed, "chargeable")
    return join_lookup(quotes, ratios, BILL_KEY).withColumns(
        {"reason": reason, "amount": amount}
    )
