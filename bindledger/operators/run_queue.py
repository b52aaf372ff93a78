"""Process the queue of requested billing runs as one batch rather than sequentially.

A run overwrites its cycle's entire report, so only the latest run with data determines each report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.amounts import to_double, summed
from bindledger.functions.dates import month_number
from bindledger.functions.money import or_zero
from bindledger.operators.bills import bill_quotes
from bindledger.operators.cycles import CYCLE_KEY, with_order_month
from bindledger.operators.quotes import fill_billing_defaults, aggregate_quotes
from bindledger.operators.relational import join_lookup, max_row_per_key
from bindledger.sources.reports import CYCLE_PARTITION_KEYS


def _within_range() -> Column:
    return F.expr(
        "ingestion_yyyymmdd BETWEEN try_cast(start_date AS int) AND try_cast(end_date AS int)"
    )


def prune_log_to_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Prune the log to the overall ingestion date range of the runs with status 'ok'."""
    date_range = runs.where("status = 'ok'").selectExpr(
        "int(min(start_date))", "int(max(end_date))"
    )
    return log.where(F.col("ingestion_yyyymmdd").between(*date_range.first()))


def with_outcome(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``extract_rows`` and ``outcome`` to runs that already have their status and cycle columns.

    The outcome is 'billed', 'no_data' or the rejection reason. Runs are joined to pre-aggregated
    row counts, which limits that side of the join to one row per cycle and day.
    """
    runs = runs.withColumn("order_month", month_number("month_first"))
    daily_counts = (
        with_order_month(log).groupBy(*CYCLE_KEY, "ingestion_yyyymmdd").count()
    )
    extract_counts = (
        runs.join(daily_counts, list(CYCLE_KEY))
        .where(_within_range())
        .groupBy("run_id")
        .agg(F.sum("count").alias("extract_rows"))
    )
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.isnull("extract_rows"), "no_data")
        .otherwise("billed")
    )
    runs_with_counts = join_lookup(runs, extract_counts, ["run_id"])
    return runs_with_counts.withColumns(
        {"outcome": outcome, "extract_rows": or_zero("extract_rows")}
    )


def compute_run_totals(runs: DataFrame, log: DataFrame, threshold: int) -> DataFrame:
    """Compute the quote count, producer count and billed amount of each run with data in one log scan.

    Totals are computed once for runs with identical parameters.
    """
    param_columns = [*CYCLE_KEY, "start_date", "end_date"]
    billed_runs = runs.where("outcome = 'billed'").select("run_id", *param_columns)
    rows = (
        with_order_month(log)
        .join(billed_runs.select(param_columns).distinct(), list(CYCLE_KEY))
        .where(_within_range())
    )
    bills = bill_quotes(
        aggregate_quotes(fill_billing_defaults(rows), param_columns),
        threshold,
        param_columns,
    )
    totals = bills.groupBy(param_columns).agg(
        F.sum("quotes").alias("quotes"),
        F.count("*").alias("producers"),
        to_double(summed("totalamount")).alias("billed_amount"),
    )
    return billed_runs.join(totals, param_columns).drop(*param_columns)


def get_latest_billed_runs(runs: DataFrame) -> DataFrame:
    """Return the latest billed run for each cycle."""
    billed_runs = runs.where("outcome = 'billed'")
    order_columns = ["received_at", "run_id", "order_month", "start_date", "end_date"]
    return max_row_per_key(billed_runs, CYCLE_PARTITION_KEYS, order_columns)


def build_run_extracts(latest_runs: DataFrame, log: DataFrame) -> DataFrame:
    """Select the log rows for ``latest_runs`` in one scan and attach their cycle partition keys."""
    # Safe to broadcast: there is at most one latest run per report type and calendar month.
    return (
        with_order_month(log)
        .join(F.broadcast(latest_runs), list(CYCLE_KEY))
        .where(_within_range())
    )
