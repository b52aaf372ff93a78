"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling all values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import month_number, seconds_between
from bindledger.functions.money import total
from bindledger.functions.text import is_filled, or_empty
from bindledger.operators import payloads
from bindledger.operators.intake import BILLING
from bindledger.operators.relational import with_parsed_json, with_subtotals

# 2^14 registers give a standard error of 0.8% with an 8 KB sketch.
HLL_LOG_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1/2,000.
QUANTILE_ACCURACY = 2_000
# Keeps the frequency estimation error below 0.1% of the total item count.
TRACKED_KEYS = 3_000

_ACTIVITY_COLUMNS = {"quotes": "quoteid", "producers": "producercode"}
_WAIT_PERCENTILES = (50, 90, 99)


def _estimate_distinct(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def _activity_estimates() -> list[Column]:
    return [
        _estimate_distinct(name).alias(f"active_{name}") for name in _ACTIVITY_COLUMNS
    ]


def daily_activity(log: DataFrame) -> DataFrame:
    """Build HLL sketches of the saved ``quotes`` and ``producers`` per report type and day."""
    day = F.col("currenttimestamp").cast("date").alias("activity_day")
    sketches = [
        F.hll_sketch_agg(F.nullif(column, F.lit("")), HLL_LOG_REGISTERS).alias(name)
        for name, column in _ACTIVITY_COLUMNS.items()
    ]
    return (
        log.where("currenttimestamp IS NOT NULL")
        .groupBy("log_type", day)
        .agg(*sketches)
    )


def estimate_activity_between(
    daily_sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct quotes and agencies per report type over an inclusive date range."""
    in_range = daily_sketches.where(F.col("activity_day").between(first_day, last_day))
    return in_range.groupBy("log_type").agg(*_activity_estimates())


def estimate_trailing_activity(
    daily_sketches: DataFrame, window_days: int
) -> DataFrame:
    """Estimate distinct quotes and agencies over a trailing window for each day with activity."""
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("log_type", F.date_add("activity_day", "age").alias("activity_day"))
        .agg(*_activity_estimates(), F.min("age").alias("age"))
        .where("age = 0")
        .drop("age")
    )


def distinct_drivers(events: DataFrame) -> DataFrame:
    """Count total and approximate distinct licences by report type and state, with rollup totals."""
    dimensions = {"reporttype": "*", "basestate": "*"}
    detail = (
        with_parsed_json(events, "event_json")
        .select(
            or_empty(BILLING.text("reportType")).alias("reporttype"),
            or_empty(BILLING.text("baseState")).alias("basestate"),
            F.explode(payloads.licences(BILLING)).alias("licence"),
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("listings"),
            F.hll_sketch_agg("licence", HLL_LOG_REGISTERS).alias("licences"),
        )
    )
    metrics = [
        total("listings").alias("listings"),
        _estimate_distinct("licences").alias("distinct_drivers"),
    ]
    rollup = with_subtotals(detail, dimensions, metrics)
    return rollup.select("depth", *dimensions, "listings", "distinct_drivers")


def estimate_time_to_bind(log: DataFrame) -> DataFrame:
    """Estimate percentiles of the hours from quote to policy issue, by report type and state."""
    is_bound = (
        is_filled("quoteid")
        & is_filled("policynumber")
        & F.expr("policyissuedate >= quotedate")
    )
    hours = seconds_between("quotedate", "policyissuedate").cast("double") / 3600
    quantiles = [percentile / 100 for percentile in _WAIT_PERCENTILES]
    return (
        log.where(is_bound)
        .groupBy("log_type", or_empty("basestate").alias("basestate"), "quoteid")
        .agg(F.min(hours).alias("hours"))
        .groupBy("log_type", "basestate")
        .agg(
            F.count("*").alias("quotes"),
            F.percentile_approx("hours", quantiles, QUANTILE_ACCURACY).alias("hours"),
        )
        .selectExpr(
            "log_type",
            "basestate",
            "quotes",
            *(
                f"hours[{i}] AS p{percentile}_hours"
                for i, percentile in enumerate(_WAIT_PERCENTILES)
            ),
        )
    )


def find_hot_keys(events: DataFrame, min_share: float) -> DataFrame:
    """Return the partition keys estimated to account for at least ``min_share`` of a month's events."""
    max_hot_keys = int(1 / min_share) + 1
    top_keys = F.call_function(
        "approx_top_k", F.col("partition_key"), F.lit(max_hot_keys), F.lit(TRACKED_KEYS)
    )
    return (
        events.groupBy(month_number("arrived_at").alias("arrival_month"))
        .agg(top_keys.alias("frequent"), F.count("*").alias("month_events"))
        .selectExpr(
            "arrival_month",
            "inline(frequent) AS (partition_key, estimated_events)",
            "month_events",
        )
        .where(F.col("estimated_events") >= F.col("month_events") * min_share)
    )
