"""Reconciliation checks for charges an agency could reasonably dispute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.functions.amounts import (
    as_double,
    cents,
    to_amount,
    subtract,
    amount_if,
    to_double,
    summed,
)
from bindledger.functions.dates import (
    MIN_DAYS_IN_MONTH,
    cycle_close,
    day_number,
    month_start,
)
from bindledger.functions.keys import normalize_producer_code
from bindledger.functions.money import bind_ratio, finite_or_null
from bindledger.functions.text import is_filled
from bindledger.operators.bills import BILL_KEY, bill_quotes, add_quote_charges
from bindledger.operators.counters import counter_key
from bindledger.operators.cycles import CYCLE_KEY
from bindledger.operators.order_log import QUOTE_KEY
from bindledger.operators.quotes import cycle_quotes, save_time_ranking
from bindledger.operators.relational import max_row_per_key


def reconcile_counters(
    counters: DataFrame, bills: DataFrame, threshold: int
) -> DataFrame:
    """Reconcile agency-facing counters against bills, recording each pair's status in ``verdict``."""
    stored_counts = counters.selectExpr(
        "pk",
        "sk",
        "ordercounter AS stored_orders",
        "bindcounter AS stored_binds",
        "bindratio AS stored_ratio",
        "true AS is_stored",
    )
    billed_counts = bills.select(
        *counter_key(F.upper("log_type")),
        *(F.col(name).alias(f"billed_{name}") for name in ("quotes", "binds", "ratio")),
    )
    is_misleading = (F.col("stored_ratio") < threshold) != (
        F.col("billed_ratio") < threshold
    )
    is_match = F.expr(
        "stored_orders = billed_quotes AND stored_binds = billed_binds AND stored_ratio = billed_ratio"
    )
    status = (
        F.when(F.isnull("is_stored"), "no_counter")
        .when(F.isnull("billed_quotes"), "no_bill")
        .when(is_misleading, "misleading")
        .when(is_match, "equal")
        .otherwise("drifted")
    )
    return (
        stored_counts.join(billed_counts, ["pk", "sk"], "full")
        .withColumn("verdict", status)
        .drop("is_stored")
    )


def find_charge_mismatches(log: DataFrame) -> DataFrame:
    """Find quotes whose per-save charges do not sum to the logged running total."""
    saves = (
        log.where(is_filled("quoteid"))
        .groupBy(*QUOTE_KEY, "correlationid", "currenttimestamp", "billingamount")
        .agg(F.max(finite_or_null("totalcharge")).alias("totalcharge"))
    )
    quote_totals = saves.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("saves"),
        summed(to_amount("billingamount")).alias("summed"),
        to_amount(F.max("totalcharge")).alias("logged"),
    )
    return quote_totals.select(
        *QUOTE_KEY,
        "saves",
        to_double("summed").alias("summed_charges"),
        to_double("logged").alias("logged_total"),
        to_double(subtract("logged", "summed")).alias("gap"),
    ).where("gap != 0")


def find_duplicate_charges(charges: DataFrame) -> DataFrame:
    """Find quotes that were charged in more than one order month."""
    return (
        charges.where(to_double("amount") > 0)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.count("*").alias("times_billed"),
            F.min("order_month").alias("first_month"),
            F.max("order_month").alias("last_month"),
            F.count_distinct("producercode").alias("producers"),
            to_double(summed("amount")).alias("billed_amount"),
            to_double(
                subtract(summed("amount"), F.min_by("amount", "order_month"))
            ).alias("repeat_amount"),
        )
        .where("times_billed > 1")
    )


def find_cross_type_policies(charges: DataFrame, log: DataFrame) -> DataFrame:
    """Find charged quotes that had a policy in another report type's log as of cycle close.

    Cycles always close at month end, so the log is first deduplicated to the latest row per quote,
    report type and ingestion month. Only days that can be a month end keep daily granularity.
    """
    ingestion_day = F.col("ingestion_yyyymmdd")
    ingestion_bucket = F.greatest(
        ingestion_day, F.floor(ingestion_day / 100) * 100 + MIN_DAYS_IN_MONTH
    )
    bucketed_log = log.where(is_filled("quoteid")).withColumns(
        {"other_type": F.col("log_type"), "landed": ingestion_bucket}
    )
    order_cols = [*save_time_ranking(), "policynumber"]
    latest_per_bucket = max_row_per_key(
        bucketed_log, ["quoteid", "other_type", "landed"], order_cols
    )

    charge_cols = [*CYCLE_KEY, "quoteid", "producercode", "amount"]
    close_day = day_number(cycle_close(month_start("order_month")))
    candidates = (
        charges.select(*charge_cols[:-1], as_double("amount"))
        .where("amount > 0")
        .join(latest_per_bucket, "quoteid")
        .where(
            (F.col("other_type") != F.col("log_type")) & (F.col("landed") <= close_day)
        )
    )
    return (
        max_row_per_key(candidates, charge_cols, order_cols)
        .where(is_filled("policynumber"))
        .selectExpr(*charge_cols[:-1], "policynumber AS other_policynumber", "amount")
    )


def find_agency_transfers(log: DataFrame, threshold: int) -> DataFrame:
    """Summarize quotes started by one agency but billed under another, grouped by agency pair."""
    first_save = F.min(F.struct(*save_time_ranking(), "producercode"))
    charges = add_quote_charges(
        cycle_quotes(log, from_producer=first_save["producercode"]), threshold
    )
    return (
        charges.withColumnRenamed("producercode", "to_producer")
        .where(
            "from_producer != to_producer AND '' NOT IN (quoteid, from_producer, to_producer)"
        )
        .groupBy("log_type", "from_producer", "to_producer")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if("bound").alias("binds"),
            to_double(summed("amount")).alias("charged_amount"),
        )
    )


def find_split_agencies(log: DataFrame, threshold: int) -> DataFrame:
    """Find agencies billed under multiple producer code variants and compute their merged bill."""
    bills = bill_quotes(cycle_quotes(log), threshold, chargeable=summed("chargeable"))
    merged_bills = bills.groupBy(
        *CYCLE_KEY, normalize_producer_code("producercode").alias("producercode")
    ).agg(
        F.count("*").alias("spellings"),
        bind_ratio(F.sum("binds"), F.sum("quotes")).alias("joint_ratio"),
        summed("totalamount").alias("billed"),
        cents(summed("chargeable")).alias("exposure"),
    )
    amount_due = amount_if(F.col("joint_ratio") < threshold, "exposure")
    return merged_bills.where("spellings > 1").select(
        *BILL_KEY,
        "spellings",
        "joint_ratio",
        to_double("billed").alias("billed_amount"),
        to_double(amount_due).alias("joint_amount"),
        to_double(subtract(amount_due, "billed")).alias("adjustment"),
    )
