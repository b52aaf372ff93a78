"""Aggregate log rows into quotes.

A quote's agency, policy and price come from its latest row. Its driver count is the maximum number
of ordered drivers across its rows. It is bound if the latest row has a policy number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.amounts import to_amount, amount_if, multiply
from bindledger.functions.money import finite_or_null, or_zero
from bindledger.functions.text import or_empty
from bindledger.operators.cycles import CYCLE_KEY, filter_cycle_rows
from bindledger.operators.relational import max_row_per_key

# Quote state columns, in tie-breaking order for rows with the same timestamp.
QUOTE_STATE_COLUMNS = ("policynumber", "producercode", "costperreport")


def save_time_ranking() -> list[Column | str]:
    """Return the sort keys that order log rows by save time. A null timestamp ranks as the latest."""
    return [F.isnull("currenttimestamp").alias("undated"), "currenttimestamp"]


def fill_billing_defaults(log_df: DataFrame) -> DataFrame:
    """Replace null billing strings with '' and null or non-finite prices with 0."""
    text_columns = (
        "quoteid",
        "producercode",
        "policynumber",
        "basestate",
        "reporttype",
    )
    filled_columns = {name: or_empty(name) for name in text_columns}
    return log_df.withColumns(
        filled_columns | {"costperreport": or_zero(finite_or_null("costperreport"))}
    )


def billed_drivers(max_drivers: Column | str) -> Column:
    """Return the billable driver count. Rows without a quote ID cannot be attributed and count as 0."""
    return F.when(F.col("quoteid") != "", or_zero(max_drivers)).otherwise(0)


def _with_spend(quotes_df: DataFrame) -> DataFrame:
    drivers = billed_drivers("totalordereddrivers")
    is_bound = F.col("policynumber") != ""
    spend = multiply(drivers, to_amount("costperreport"))
    return quotes_df.withColumns(
        {
            "drivers": drivers,
            "bound": is_bound,
            "spend": spend,
            "chargeable": amount_if(~is_bound, spend),
        }
    ).drop("undated")


def aggregate_quotes(
    rows: DataFrame,
    keys: Sequence[str] = CYCLE_KEY,
    extra_columns: Sequence[Column | str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate log rows, with billing defaults already filled, to one row per ``keys`` and quote ID.

    Each quote has its latest state and ``extra_columns``, which act as additional tiebreakers. It also
    has ``drivers``, ``bound``, the exact ``spend`` on its reports, and ``chargeable``, which equals
    that spend if it is unbound. The output is valid input, so stored quotes can be merged with newer rows.
    """
    quotes_df = max_row_per_key(
        rows,
        [*keys, "quoteid"],
        [*save_time_ranking(), *QUOTE_STATE_COLUMNS, *extra_columns],
        totalordereddrivers=F.max("totalordereddrivers"),
        **aggregates,
    )
    return _with_spend(quotes_df)


def cycle_quotes(
    log_df: DataFrame, extra_columns: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the quotes of every cycle in the log as of the cycle close."""
    return aggregate_quotes(
        fill_billing_defaults(filter_cycle_rows(log_df)),
        CYCLE_KEY,
        extra_columns,
        **aggregates,
    )


def get_view_value(view: str | int, column_name: str) -> Column:
    """Return an aggregate that selects a column from the group's single row for ``view``."""
    return F.max(F.when(F.col("view") == view, F.col(column_name)))


def aggregate_quote_views(
    rows: DataFrame, view_filters: Mapping[str | int, Column]
) -> DataFrame:
    """Aggregate quotes for several filtered views at once, identified by the ``view`` column.

    ``view_filters`` maps each view to its filter condition. All views are aggregated in a single
    shuffle, and a quote is omitted from any view in which it has no matching rows.
    """
    ranked_state = F.struct(*save_time_ranking(), *QUOTE_STATE_COLUMNS)
    view_aggregates = [
        F.struct(
            F.lit(view).alias("view"),
            F.max(F.when(condition, ranked_state)).alias("latest"),
            F.max(F.when(condition, F.col("totalordereddrivers"))).alias(
                "totalordereddrivers"
            ),
        )
        for view, condition in view_filters.items()
    ]
    quotes_df = (
        fill_billing_defaults(rows)
        .groupBy(*CYCLE_KEY, "quoteid")
        .agg(F.array(*view_aggregates).alias("versions"))
        .selectExpr(*CYCLE_KEY, "quoteid", "inline(versions)")
        .where("latest IS NOT NULL")
        .selectExpr(*CYCLE_KEY, "quoteid", "view", "latest.*", "totalordereddrivers")
    )
    return _with_spend(quotes_df)
