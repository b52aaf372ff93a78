"""Derived inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindledger.operators.bills import add_quote_charges, compute_cycle_bills
from bindledger.operators.intake import get_accepted_saves
from bindledger.operators.ledger import price
from bindledger.operators.quotes import cycle_quotes
from bindledger.sources.tables import read_table


def read_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted save requests."""
    return get_accepted_saves(read_table(spark, data_dir, "api_requests"))


def read_priced_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted saves with their list price and charge."""
    return price(
        read_saves(spark, data_dir), read_table(spark, data_dir, "report_costs")
    )


def read_bills(spark: SparkSession, data_dir: str, threshold: int) -> DataFrame:
    """Return the bills for every cycle in the order log."""
    return compute_cycle_bills(read_table(spark, data_dir, "order_log"), threshold)


def read_charges(spark: SparkSession, data_dir: str, threshold: int) -> DataFrame:
    """Return the quotes for every cycle in the order log, with their charges."""
    return add_quote_charges(
        cycle_quotes(read_table(spark, data_dir, "order_log")), threshold
    )
