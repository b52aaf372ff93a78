"""Agency statements and analytics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindledger.analytics import agencies
from bindledger.operators.bills import DEFAULT_THRESHOLD, compute_cycle_bills
from bindledger.plans.inputs import read_bills
from bindledger.sources.tables import read_table


def producer_statements(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Build each agency's monthly statement across both report types, with a year-to-date total."""
    return agencies.build_agency_statements(read_bills(spark, data_dir, threshold))


def bind_shortfall(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute how many more binds each billed agency needs to owe nothing, and whether the cycle is still open."""
    log = read_table(spark, data_dir, "order_log")
    return agencies.compute_bind_shortfalls(
        compute_cycle_bills(log, threshold), log, threshold
    )


def top_billed_producers(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rank the agencies with the largest bills in every cycle."""
    return agencies.get_largest_bills(read_bills(spark, data_dir, threshold), places)


def billed_streaks(
    spark: SparkSession,
    data_dir: str,
    min_months: int = 3,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Find agencies below the bind ratio threshold for at least ``min_months`` consecutive months."""
    return agencies.find_billing_streaks(
        read_bills(spark, data_dir, threshold), min_months
    )


def trailing_bind_ratio(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Compute each agency's trailing bind ratio and the month-over-month change in its monthly ratio."""
    return agencies.compute_trailing_ratios(
        read_bills(spark, data_dir, DEFAULT_THRESHOLD), months
    )


def order_volume_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    factor: int = 5,
    min_quotes: int = 5,
) -> DataFrame:
    """Flag the days on which an agency orders reports for far more quotes than usual."""
    log = read_table(spark, data_dir, "order_log")
    return agencies.detect_volume_spikes(log, baseline_days, factor, min_quotes)


def bind_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to bind for each monthly quote cohort, and how many quotes bind after their cycle closes."""
    return agencies.build_bind_cohorts(read_table(spark, data_dir, "order_log"))
