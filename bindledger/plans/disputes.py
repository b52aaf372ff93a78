"""Checks for incorrect or unfair bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindledger.analytics import disputes
from bindledger.operators.bills import DEFAULT_THRESHOLD
from bindledger.plans.inputs import read_bills, read_charges
from bindledger.sources.tables import read_table


def counter_drift(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Reconcile the bind ratios shown to agencies with those used for billing."""
    bills = read_bills(spark, data_dir, threshold)
    counters = read_table(spark, data_dir, "producer_counters")
    return disputes.reconcile_counters(counters, bills, threshold)


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose logged charges do not sum to their running total, a sign of missing rows."""
    return disputes.find_charge_mismatches(read_table(spark, data_dir, "order_log"))


def double_billed_quotes(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find quotes charged in more than one cycle because their first order date changed."""
    return disputes.find_duplicate_charges(read_charges(spark, data_dir, threshold))


def cross_type_bind_gaps(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find quotes charged as unbound for one report type while the other type has a policy number."""
    order_log = read_table(spark, data_dir, "order_log")
    return disputes.find_cross_type_policies(
        read_charges(spark, data_dir, threshold), order_log
    )


def quote_transfers(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find agencies billed for reports that another agency first ordered."""
    return disputes.find_agency_transfers(
        read_table(spark, data_dir, "order_log"), threshold
    )


def split_producer_codes(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find agencies with split bills because their code was sent without leading zeros or with spaces."""
    return disputes.find_split_agencies(
        read_table(spark, data_dir, "order_log"), threshold
    )
