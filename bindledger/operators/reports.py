"""The transaction, producer and expense reports of a billing run. Every row includes its cycle partition keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.amounts import (
    as_double,
    from_billed_amount,
    cents,
    to_amount,
    subtract,
    amount_if,
    summed,
    multiply,
)
from bindledger.functions.dates import interval_since_origin, format_seconds
from bindledger.functions.money import bind_ratio, or_zero, format_percent, total
from bindledger.functions.text import or_empty, parse_decimal, parse_number, parse_whole
from bindledger.operators.bills import bill_quotes
from bindledger.operators.quotes import (
    QUOTE_STATE_COLUMNS,
    billed_drivers,
    fill_billing_defaults,
    aggregate_quotes,
)
from bindledger.operators.relational import join_lookup, max_row_per_key
from bindledger.sources.reports import CYCLE_PARTITION_KEYS, TRANSACTION_COLUMNS

_DATE_COLUMNS = ("quotedate", "policyissuedate")
_DETAIL_COLUMNS = ("basestate", "reporttype", *_DATE_COLUMNS)
# The fields that a transaction report needs from a CSV extract.
REPORTED_FIELDS = (
    "quoteid",
    "currenttimestamp",
    "totalordereddrivers",
    *QUOTE_STATE_COLUMNS,
    "waived",
    *_DETAIL_COLUMNS,
)


def quotes_from_log(
    extract: DataFrame, detail_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate log rows, which must include the cycle partition keys, to one row per cycle and quote."""
    return aggregate_quotes(
        fill_billing_defaults(extract), CYCLE_PARTITION_KEYS, detail_columns
    )


def transactions_from_log(extract: DataFrame) -> DataFrame:
    """Build the transaction report from log rows: one row per cycle and quote, with bound quotes waived."""
    # Dates use second precision for output and tie-breaking. Formatting is deferred until after aggregation.
    quote_date_seconds = interval_since_origin("quotedate").cast("bigint")
    quotes = quotes_from_log(
        extract,
        ["basestate", "reporttype", quote_date_seconds, "policyissuedate", "quotedate"],
    )
    report_columns = {
        **{name: or_empty(format_seconds(name)) for name in _DATE_COLUMNS},
        "waived": F.when(F.col("bound"), "Y").otherwise("N"),
        "ordereddriversforcurrreq": F.col("drivers"),
    }
    return quotes.withColumns(report_columns).select(
        *CYCLE_PARTITION_KEYS, *TRANSACTION_COLUMNS
    )


def transactions_from_text(records: DataFrame, as_logged: bool = False) -> DataFrame:
    """Build the transaction report from CSV records whose ``REPORTED_FIELDS`` are non-null strings.

    Unlike the log, an extract may have been edited: a manually set ``waived`` value is honoured, and
    an unparseable price becomes null. Ties are broken by string comparison. With ``as_logged``, prices are
    treated as doubles, as in the log: they may use scientific notation and are compared numerically.
    """
    cost = F.col("costperreport")
    waived = F.col("waived")
    price = F.when(cost == "", 0.0).otherwise(
        (parse_number if as_logged else parse_decimal)(cost)
    )
    is_undated = (F.col("currenttimestamp") == "").alias("undated")
    price_tiebreaker = [or_zero(price).alias("price")] if as_logged else []
    quotes = max_row_per_key(
        records,
        [*CYCLE_PARTITION_KEYS, "quoteid"],
        [
            is_undated,
            "currenttimestamp",
            "policynumber",
            "producercode",
            *price_tiebreaker,
            cost,
            waived,
            *_DETAIL_COLUMNS,
        ],
        peak_drivers=F.max(parse_whole("totalordereddrivers")),
    )
    is_bound = F.col("policynumber") != ""
    return quotes.withColumns(
        {
            "costperreport": price,
            "waived": F.when(is_bound, "Y").when(waived == "", "N").otherwise(waived),
            "ordereddriversforcurrreq": billed_drivers("peak_drivers"),
        }
    ).select(*CYCLE_PARTITION_KEYS, *TRANSACTION_COLUMNS)


def quotes_from_transactions(transactions: DataFrame) -> DataFrame:
    """Convert transactions to quotes for billing.

    Only a ``waived`` of exactly 'N' is chargeable. A manually waived quote is free, but does not count as a bind.
    """
    drivers = F.col("ordereddriversforcurrreq")
    spend = multiply(drivers, to_amount("costperreport"))
    return transactions.withColumns(
        {
            "drivers": drivers,
            "bound": F.col("policynumber") != "",
            "spend": spend,
            "chargeable": amount_if(F.col("waived") == "N", spend),
        }
    )


def build_producer_report(quotes: DataFrame, threshold: int) -> DataFrame:
    """Build the producer report: each agency's bind ratio and billed amount per cycle."""
    return bill_quotes(quotes, threshold, CYCLE_PARTITION_KEYS).select(
        *CYCLE_PARTITION_KEYS,
        "producercode",
        "quotes",
        "binds",
        "ratio",
        format_percent("ratio").alias("bindratio"),
        as_double("totalamount"),
    )


def build_expense_report(
    quotes: DataFrame, threshold: int, issued_reports: DataFrame | None = None
) -> DataFrame:
    """Build the expense report: report costs, the amount billed back and the insurer's net expense.

    Each cycle has an 'agency' row per producer and a 'total' row that sums their amounts at cent precision.
    For cycles with a producer report in ``issued_reports``, the billed-back amounts come from that report.
    """
    agency_keys = [*CYCLE_PARTITION_KEYS, "producercode"]
    agency_bills = bill_quotes(
        quotes,
        threshold,
        CYCLE_PARTITION_KEYS,
        reports=F.sum("drivers"),
        expense=cents(summed("spend")),
    )
    if issued_reports is not None:
        issued_cycles = issued_reports.select(
            *CYCLE_PARTITION_KEYS, F.lit(True).alias("issued")
        ).distinct()
        agency_bills = (
            join_lookup(agency_bills, issued_cycles, CYCLE_PARTITION_KEYS)
            .withColumn("totalamount", F.when(F.isnull("issued"), F.col("totalamount")))
            .unionByName(
                issued_reports.select(
                    *agency_keys, from_billed_amount("totalamount").alias("totalamount")
                ),
                True,
            )
        )
    report_rows = agency_bills.groupingSets(
        [agency_keys, list(CYCLE_PARTITION_KEYS)], *agency_keys
    ).agg(
        F.when(F.grouping("producercode") == 1, "total")
        .otherwise("agency")
        .alias("line"),
        *(total(name).alias(name) for name in ("quotes", "binds", "reports")),
        summed("expense").alias("expense"),
        summed("totalamount").alias("billed_back"),
        summed(subtract("expense", "totalamount")).alias("net_expense"),
    )
    return report_rows.select(
        *CYCLE_PARTITION_KEYS,
        "line",
        F.coalesce("producercode", F.lit("*")).alias("producercode"),
        "quotes",
        "binds",
        format_percent(bind_ratio("binds", "quotes")).alias("bindratio"),
        "reports",
        *map(as_double, ("expense", "billed_back", "net_expense")),
    )
