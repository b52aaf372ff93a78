"""Reports for accounting and billing policy decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindledger.analytics import finance, prices
from bindledger.operators.archives import parse_text_records
from bindledger.operators.bills import DEFAULT_THRESHOLD
from bindledger.operators.reports import REPORTED_FIELDS, transactions_from_text
from bindledger.plans.inputs import read_bills, read_charges
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table
from bindledger.sources.workspace import stage


def late_row_adjustments(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the credits and extra charges that rows arriving after cycle close would cause."""
    return finance.compute_restatements(
        read_table(spark, data_dir, "order_log"), threshold
    )


def month_end_accruals(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each cycle's accrued billable total at each of its three month ends."""
    return finance.compute_accruals(read_table(spark, data_dir, "order_log"), threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of agencies billed and the total amount at each possible threshold."""
    return finance.sweep_thresholds(read_bills(spark, data_dir, DEFAULT_THRESHOLD))


def expense_rollup(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Roll up bound, recovered and absorbed spend by report type, month and state, with subtotals."""
    return finance.roll_up_expenses(read_table(spark, data_dir, "order_log"), threshold)


def reprice_bills(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recompute bills at current list prices to reveal price changes and mispriced rows."""
    order_log = read_table(spark, data_dir, "order_log")
    return finance.reprice(
        order_log, read_table(spark, data_dir, "report_costs"), threshold
    )


def price_history(
    spark: SparkSession, data_dir: str, min_run: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Infer each price's validity period by state and report type, separating price changes from errors.

    A price needs ``min_run`` consecutive observations to take effect. The periods are written to
    ``price_periods``, and log rows whose price differs from their period's to ``mispriced_rows``.
    """
    store = TableStore(spark, output_dir)
    priced_rows = prices.get_priced_rows(read_table(spark, data_dir, "order_log"))
    observations = stage(prices.assign_price_periods(priced_rows, min_run), "sightings")
    store.replace("mispriced_rows", prices.mispriced_rows(priced_rows, observations))
    return store.replace(
        "price_periods",
        prices.price_periods(observations, read_table(spark, data_dir, "report_costs")),
    )


def waiver_impact(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the cost of manual waivers in the archived extracts, and count flags other than Y or N."""
    records = parse_text_records(
        read_table(spark, data_dir, "extract_lines"), REPORTED_FIELDS
    )
    return finance.compute_waived_amounts(transactions_from_text(records), threshold)


def bill_review_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 3,
    seed: int = 0,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Draw a reproducible random sample of charged quotes from every bill for manual review."""
    return finance.sample_charges(read_charges(spark, data_dir, threshold), size, seed)
