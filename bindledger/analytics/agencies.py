"""Agency performance metrics over time.

Per-agency window functions run on monthly or daily aggregates, so partition size is bounded by
the date range rather than by the agency's order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bindledger.functions.amounts import as_double, amount_if, to_double, summed
from bindledger.functions.dates import (
    cycle_close,
    day_number,
    month_index,
    month_number,
    month_start,
)
from bindledger.functions.money import bind_ratio, or_zero
from bindledger.functions.text import is_filled
from bindledger.operators.bills import BILL_KEY
from bindledger.operators.cycles import CYCLE_KEY, LOG_TYPES
from bindledger.operators.relational import shared

COHORT_DAYS = (0, 7, 30, 60)
_AGENCY_KEY = ("log_type", "producercode")


def _close_date() -> Column:
    return cycle_close(month_start("order_month"))


def build_agency_statements(bills: DataFrame) -> DataFrame:
    """Return one row per agency and month, covering both report types, which are billed independently."""
    type_filters = {log_type: F.col("log_type") == log_type for log_type in LOG_TYPES}
    monthly_totals = (
        bills.where(F.col("log_type").isin(*LOG_TYPES))
        .groupBy("producercode", "order_month")
        .agg(
            _close_date().alias("close_date"),
            *(
                F.max(F.when(type_filters[log_type], F.col("ratio"))).alias(
                    f"{log_type}_ratio"
                )
                for log_type in LOG_TYPES
            ),
            *(
                to_double(
                    summed(amount_if(type_filters[log_type], "totalamount"))
                ).alias(f"{log_type}_amount")
                for log_type in LOG_TYPES
            ),
            summed("totalamount").alias("total_due"),
        )
    )
    ytd_window = Window.partitionBy(
        "producercode", F.expr("order_month div 100")
    ).orderBy("order_month")
    amount_cols = {
        "total_due": to_double("total_due"),
        "year_to_date": to_double(summed("total_due", ytd_window)),
    }
    return monthly_totals.withColumns(amount_cols)


def compute_bind_shortfalls(
    bills: DataFrame, log: DataFrame, threshold: int
) -> DataFrame:
    """Compute how many more binds each billed agency needs to reach the threshold."""
    quotes = F.col("quotes")
    # Rounding puts the cutoff near threshold - 0.5; check nearby bind counts with the billing formula.
    lower_bound = F.floor(quotes * (threshold - 0.5) / 100)
    candidates = [lower_bound + offset for offset in range(3)]
    required_binds = F.coalesce(
        *(F.when(bind_ratio(n, quotes) >= threshold, n) for n in candidates)
    )
    latest_ingestion_day = log.select(F.max("ingestion_yyyymmdd")).scalar()
    return bills.where("billed").select(
        *BILL_KEY,
        "quotes",
        "binds",
        "ratio",
        as_double("totalamount"),
        (required_binds - F.col("binds")).alias("binds_needed"),
        _close_date().alias("close_date"),
        (day_number(_close_date()) > latest_ingestion_day).alias("still_open"),
    )


def get_largest_bills(bills: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest bills per cycle, with each bill's share of the cycle total."""
    positive_bills = shared(
        bills.where(to_double("totalamount") > 0).select(
            *BILL_KEY, "ratio", "totalamount"
        )
    )
    rank_window = Window.partitionBy(*CYCLE_KEY).orderBy(
        to_double("totalamount").desc(), F.desc("totalamount"), "producercode"
    )
    ranked = positive_bills.withColumn("place", F.row_number().over(rank_window))
    cycle_totals = positive_bills.groupBy(*CYCLE_KEY).agg(
        summed("totalamount").alias("cycle_total")
    )
    return (
        ranked.where(F.col("place") <= top_n)
        .join(cycle_totals, list(CYCLE_KEY))
        .select(
            *CYCLE_KEY,
            "place",
            "producercode",
            "ratio",
            as_double("totalamount"),
            (to_double("totalamount") / to_double("cycle_total")).alias("cycle_share"),
        )
    )


def find_billing_streaks(bills: DataFrame, min_months: int) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in which an agency was billed."""
    agency_window = Window.partitionBy(*_AGENCY_KEY).orderBy("order_month")
    streak_id = month_index("order_month") - F.row_number().over(agency_window)
    return (
        bills.where("billed")
        .withColumn("streak", streak_id)
        .groupBy(*_AGENCY_KEY, "streak")
        .agg(
            F.min("order_month").alias("first_month"),
            F.max("order_month").alias("last_month"),
            F.count("*").cast("int").alias("streak_months"),
            F.sum("quotes").alias("quotes"),
            F.sum("binds").alias("binds"),
            to_double(summed("totalamount")).alias("totalamount"),
            F.min("ratio").alias("lowest_ratio"),
        )
        .where(F.col("streak_months") >= min_months)
        .drop("streak")
    )


def compute_trailing_ratios(bills: DataFrame, months: int) -> DataFrame:
    """Compute each bill's trailing ratio over ``months`` calendar months and its month-over-month ratio change."""
    agency_window = Window.partitionBy(*_AGENCY_KEY).orderBy("month_no")
    trailing_window = agency_window.rangeBetween(1 - months, 0)
    trailing_totals = bills.withColumn(
        "month_no", month_index("order_month")
    ).withColumns(
        {
            "trailing_quotes": F.sum("quotes").over(trailing_window),
            "trailing_binds": F.sum("binds").over(trailing_window),
            "ratio_change": F.col("ratio")
            - F.max("ratio").over(agency_window.rangeBetween(-1, -1)),
        }
    )
    trailing_ratio = bind_ratio("trailing_binds", "trailing_quotes").alias(
        "trailing_ratio"
    )
    return trailing_totals.select(
        *BILL_KEY,
        "ratio",
        "trailing_quotes",
        "trailing_binds",
        trailing_ratio,
        "ratio_change",
    )


def detect_volume_spikes(
    log: DataFrame, baseline_days: int, factor: int, min_quotes: int
) -> DataFrame:
    """Find days on which an agency's quote count exceeds ``factor`` times its trailing daily average."""
    daily_counts = (
        log.where(
            is_filled("producercode")
            & is_filled("quoteid")
            & F.isnotnull("firstorderdate")
        )
        .groupBy("producercode", F.col("firstorderdate").alias("order_day"))
        .agg(F.count_distinct("quoteid").alias("quotes"))
        .withColumn("day_no", F.unix_date("order_day"))
    )
    agency_window = Window.partitionBy("producercode").orderBy("day_no")
    history_cols = {
        "recent": or_zero(
            F.sum("quotes").over(agency_window.rangeBetween(-baseline_days, -1))
        ),
        "days_known": F.col("day_no") - F.min("day_no").over(agency_window),
    }
    quotes = F.col("quotes")
    is_spike = (quotes >= min_quotes) & (
        quotes * baseline_days > F.col("recent") * factor
    )
    baseline = (F.col("recent") / baseline_days).alias("baseline")
    return (
        daily_counts.withColumns(history_cols)
        .where(is_spike & (F.col("days_known") >= baseline_days))
        .select("producercode", "order_day", "quotes", baseline)
    )


def build_bind_cohorts(log: DataFrame) -> DataFrame:
    """Count binds per monthly quote cohort, within each of ``COHORT_DAYS`` and by or after cycle close."""
    bound_at = F.when(is_filled("policynumber"), F.col("currenttimestamp"))
    quotes = (
        log.where(is_filled("quoteid"))
        .groupBy("log_type", "quoteid")
        .agg(
            F.min("firstorderdate").alias("start"),
            F.min(bound_at).cast("date").alias("bind_day"),
        )
        .where("start IS NOT NULL")
    )
    days_to_bind = F.datediff("bind_day", "start")
    is_bound_by_close = F.col("bind_day") <= cycle_close("start")
    return quotes.groupBy("log_type", month_number("start").alias("order_month")).agg(
        F.count("*").alias("quotes"),
        *(
            F.count_if(days_to_bind <= days).alias(f"bound_{days}")
            for days in COHORT_DAYS
        ),
        F.count_if(is_bound_by_close).alias("bound_by_close"),
        F.count_if(~is_bound_by_close).alias("bound_after_close"),
    )
