"""Analytics on the drivers and households for whom reports are ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindledger.analytics import households
from bindledger.plans.inputs import read_priced_saves, read_saves


def driver_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the drivers and violations on each quote's latest save."""
    return households.extract_violations(read_saves(spark, data_dir))


def repeat_driver_orders(
    spark: SparkSession, data_dir: str, within_hours: int = 720
) -> DataFrame:
    """Find repeat report orders for the same driver on a different quote, with their cost."""
    return households.find_repeat_orders(
        read_priced_saves(spark, data_dir), within_hours
    )


def quote_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quotes into households: the connected components of quotes that share a licence."""
    return households.households(read_saves(spark, data_dir))


def household_bind_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how requoting the same household lowers an agency's bind ratio."""
    return households.compute_household_ratios(read_saves(spark, data_dir))
