"""Sketch-based and model-based jobs. Results are approximate and are tested against error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindledger.analytics import forecasts, sketches
from bindledger.analytics.segments import build_agency_features, segment_agencies
from bindledger.analytics.smoothing import smooth_rates
from bindledger.operators.bills import DEFAULT_THRESHOLD
from bindledger.plans.inputs import read_bills
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table


def approx_active_quotes(
    spark: SparkSession, data_dir: str, days: int = 30, output_dir: str | None = None
) -> DataFrame:
    """Estimate each day's distinct active quotes and agencies over a trailing window.

    The sketches stored in ``daily_activity`` can be merged for any other window without rescanning the log.
    """
    daily_sketches = sketches.daily_activity(read_table(spark, data_dir, "order_log"))
    stored_sketches = TableStore(spark, output_dir).replace(
        "daily_activity", daily_sketches
    )
    return sketches.estimate_trailing_activity(stored_sketches, days)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct drivers with ordered reports, by report type and state."""
    return sketches.distinct_drivers(read_table(spark, data_dir, "producer_events"))


def approx_time_to_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from quote to policy, to evaluate the billing cycle length."""
    return sketches.estimate_time_to_bind(read_table(spark, data_dir, "order_log"))


def approx_hot_producers(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Find hot producer keys that dominate a month's events and would overload a shard."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "producer_events"), min_share
    )


def bind_propensity(
    spark: SparkSession, data_dir: str, train_through: int = 202309
) -> DataFrame:
    """Train on closed cycles and predict the probability that a new quote is bound by cycle close."""
    return forecasts.predict_bind_probabilities(
        read_table(spark, data_dir, "order_log"), train_through
    )


def open_cycle_forecast(
    spark: SparkSession,
    data_dir: str,
    train_through: int = 202309,
    forecast_from: int = 202311,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Forecast, at the end of an order month, each agency's final bill two months later."""
    order_log = read_table(spark, data_dir, "order_log")
    return forecasts.forecast_bills(order_log, threshold, train_through, forecast_from)


def producer_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 4,
    min_quotes: int = 10,
    threshold: int = DEFAULT_THRESHOLD,
    starts: int = 6,
) -> DataFrame:
    """Cluster agencies by bind rate, number of reports ordered and billing frequency."""
    features = build_agency_features(
        read_table(spark, data_dir, "order_log"), threshold, min_quotes
    )
    return segment_agencies(features, segments, starts)


def smoothed_bind_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's underlying bind rate, smoothed to reduce small-sample noise."""
    return smooth_rates(read_bills(spark, data_dir, DEFAULT_THRESHOLD))
