"""Reconstruct the validity period of each report price from the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bindledger.functions.amounts import to_amount, to_double
from bindledger.functions.money import finite_or_null
from bindledger.functions.text import is_filled
from bindledger.operators.timeline import (
    Timeline,
    next_row,
    total_aggregate,
    previous_row,
    running_aggregate,
)
from bindledger.sources.workspace import stage

MARKET_KEY = ["log_type", "basestate"]
OBSERVATION_COLUMNS = [*MARKET_KEY, "currenttimestamp", "seen_price"]

_ORDER_COLUMNS = OBSERVATION_COLUMNS[len(MARKET_KEY) :]


def get_priced_rows(log: DataFrame) -> DataFrame:
    """Return log rows with a state, timestamp and finite price, adding ``seen_price`` at four decimals."""
    price = F.when(
        finite_or_null("costperreport").isNotNull(),
        to_double(to_amount("costperreport")),
    )
    return (
        log.withColumn("seen_price", price)
        .where(is_filled("basestate"))
        .dropna(subset=_ORDER_COLUMNS)
    )


def assign_price_periods(priced_rows: DataFrame, min_run_length: int) -> DataFrame:
    """Return the distinct price observations, each with its period's ``price`` and ``valid_from``.

    A price is confirmed by ``min_run_length`` consecutive observations and starts a new period if it
    differs from the last confirmed price. Observations before the first period are dropped.
    """
    observations = stage(
        priced_rows.select(OBSERVATION_COLUMNS).distinct(), "sightings"
    )
    one = F.lit(1)
    is_price_change = F.expr("NOT seen_price <=> before.seen_price")
    period_starts = (
        Timeline.of(observations, MARKET_KEY, _ORDER_COLUMNS)
        .measure(
            before=previous_row("seen_price"),
            place=running_aggregate(F.sum, one),
            places=total_aggregate(F.sum, one),
        )
        .where(is_price_change)
        .measure(next_run=next_row("place"))
        .where(F.expr("nvl(next_run.place, places + 1) - place") >= min_run_length)
        .measure(confirmed=previous_row("seen_price"))
        .where(F.expr("NOT seen_price <=> confirmed.seen_price"))
    )
    period_starts = period_starts.rows.selectExpr(
        *OBSERVATION_COLUMNS,
        "struct(currenttimestamp AS valid_from, seen_price AS price) AS start",
    )
    with_starts = stage(
        observations.join(period_starts, OBSERVATION_COLUMNS, "left"), "sightings"
    )
    forward_filled = Timeline.of(with_starts, MARKET_KEY, _ORDER_COLUMNS).measure(
        period=running_aggregate(F.max, "start")
    )
    return forward_filled.rows.where("period IS NOT NULL").select(
        *OBSERVATION_COLUMNS, "period.*"
    )


def price_periods(observations: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row per price period, with ``valid_to``, observation counts and the current list price."""
    periods = observations.groupBy(*MARKET_KEY, "valid_from", "price").agg(
        F.count("*").alias("sightings"),
        F.expr("count_if(seen_price != price) AS mispriced"),
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(MARKET_KEY).orderBy("valid_from", "price")
    )
    return (
        periods.withColumns({"valid_to": valid_to, "reporttype": F.upper("log_type")})
        .join(costs, ["basestate", "reporttype"], "left")
        .selectExpr(
            *MARKET_KEY,
            "valid_from",
            "valid_to",
            "price",
            "sightings",
            "mispriced",
            "double(costperreport) AS list_price",
        )
    )


def mispriced_rows(priced_rows: DataFrame, observations: DataFrame) -> DataFrame:
    """Return log rows whose price differs from their period's price, adding the expected ``period_price``."""
    mismatches = observations.where("seen_price != price").selectExpr(
        *OBSERVATION_COLUMNS, "valid_from", "price AS period_price"
    )
    return priced_rows.join(mismatches, OBSERVATION_COLUMNS).drop("seen_price")
