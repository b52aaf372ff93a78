"""Maintain the order log and the history tables derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import cycle_close, seconds_between
from bindledger.functions.money import finite_or_null
from bindledger.functions.text import is_filled, or_empty
from bindledger.operators.cycles import (
    CYCLE_KEY,
    is_ingested_by,
    is_ingested_early,
    with_order_month,
)
from bindledger.operators.quotes import (
    QUOTE_STATE_COLUMNS,
    fill_billing_defaults,
    aggregate_quotes,
    save_time_ranking,
)
from bindledger.operators.relational import max_row_per_key
from bindledger.operators.timeline import (
    Timeline,
    next_row,
    total_aggregate,
    previous_row,
    running_aggregate,
)
from bindledger.sources.schemas import LOG_COLUMNS, TABLES

QUOTE_KEY = ("log_type", "quoteid")
# Value columns of the per-quote billing table. Merging also requires the raw maximum driver count.
QUOTE_VALUE_COLUMNS = (
    "currenttimestamp",
    "producercode",
    "policynumber",
    "costperreport",
    "drivers",
)


def get_latest_rows(log_df: DataFrame) -> DataFrame:
    """Return the latest row for each quote and report type. All values come from the same source row."""
    used_columns = {*QUOTE_KEY, "currenttimestamp", *QUOTE_STATE_COLUMNS}
    remaining_columns = [
        name for name in TABLES["order_log"] if name not in used_columns
    ]
    filled_df = log_df.withColumn("quoteid", or_empty("quoteid"))
    latest_df = max_row_per_key(
        filled_df,
        QUOTE_KEY,
        [*save_time_ranking(), *QUOTE_STATE_COLUMNS, *remaining_columns],
    )
    return latest_df.select(*TABLES["order_log"])


def deduplicate_log(log_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows, keeping the earliest ingestion date and the row count as ``copies``."""
    return log_df.groupBy(*LOG_COLUMNS, "log_type").agg(
        F.min("ingestion_yyyymmdd").alias("ingestion_yyyymmdd"),
        F.count("*").alias("copies"),
    )


def _add_sort_tiebreaker(scan_df: DataFrame) -> DataFrame:
    """Add a unique ID to scanned rows so that a sort can distribute duplicates across tasks."""
    return scan_df.withColumn("row_no", F.monotonically_increasing_id())


def build_quote_history(log_df: DataFrame) -> DataFrame:
    """Return each quote's saves, numbered and sorted by ``step``. Equal timestamps share a step."""
    save_columns = (
        "currenttimestamp",
        "correlationid",
        "producercode",
        "policynumber",
        "totalordereddrivers",
    )
    saves_df = _add_sort_tiebreaker(
        log_df.where(is_filled("quoteid")).select(*QUOTE_KEY, *save_columns)
    )
    saves_df = saves_df.withColumn("moment", F.struct(*save_time_ranking()))
    # Sort by driver count descending within a step so that all its rows get the same running maximum.
    drivers_desc = [
        F.isnull("totalordereddrivers"),
        F.bitwise_not("totalordereddrivers"),
    ]
    is_step_start = ~F.col("moment").eqNullSafe(F.col("before.moment"))
    timeline = (
        Timeline.of(saves_df, QUOTE_KEY, ["moment", *drivers_desc, "row_no"])
        .in_key_order()
        .measure(
            before=previous_row("moment"),
            peak_drivers=running_aggregate(F.max, "totalordereddrivers"),
            last_moment=total_aggregate(F.max, "moment"),
        )
        .measure(
            step=running_aggregate(F.sum, is_step_start.cast("int")),
            step_before=running_aggregate(
                F.max, F.when(is_step_start, F.col("before.moment.currenttimestamp"))
            ),
        )
    )
    return timeline.rows.sortWithinPartitions(*QUOTE_KEY, "step").select(
        *QUOTE_KEY,
        F.col("step").cast("int"),
        *save_columns,
        seconds_between("step_before", "currenttimestamp")
        .cast("double")
        .alias("gap_seconds"),
        "peak_drivers",
        (F.col("moment") == F.col("last_moment")).alias("is_last"),
    )


def build_state_periods(log_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each quote's agency and policy, with no gaps or overlaps."""
    state = F.struct(
        *(or_empty(name).alias(name) for name in ("policynumber", "producercode"))
    )
    saves_df = log_df.where(
        is_filled("quoteid") & F.isnotnull("currenttimestamp")
    ).select(
        *QUOTE_KEY, F.col("currenttimestamp").alias("saved_at"), state.alias("state")
    )
    one = F.lit(1)
    period_starts = (
        Timeline.of(
            _add_sort_tiebreaker(saves_df), QUOTE_KEY, ["saved_at", "state", "row_no"]
        )
        .measure(after=next_row("saved_at"))
        .where(~F.col("saved_at").eqNullSafe(F.col("after.saved_at")))
        .measure(
            before=previous_row("state"),
            save_no=running_aggregate(F.sum, one),
            saves=total_aggregate(F.sum, one),
        )
        .where(~F.col("state").eqNullSafe(F.col("before.state")))
        .measure(
            period_no=running_aggregate(F.sum, one),
            successor=next_row("saved_at", "save_no"),
        )
    )
    return period_starts.rows.selectExpr(
        *QUOTE_KEY,
        "int(period_no) AS period_no",
        "state.producercode",
        "state.policynumber",
        "saved_at AS valid_from",
        "successor.saved_at AS valid_to",
        "coalesce(successor.save_no, saves + 1) - save_no AS saves",
    )


def quality_rules() -> dict[str, Column]:
    """Map the name of each billing data quality rule to its violation condition."""
    ordered_drivers = F.col("totalordereddrivers")
    cost = finite_or_null("costperreport")
    return {
        "no_quote": ~is_filled("quoteid"),
        "no_producer": ~is_filled("producercode"),
        "no_time": F.isnull("currenttimestamp"),
        "no_first_order": F.isnull("firstorderdate"),
        "bad_cost": cost.isNull() | (cost <= 0),
        "bad_drivers": ordered_drivers.isNull()
        | (ordered_drivers < 0)
        | (ordered_drivers > F.col("totaldrivers")),
        "flag_mismatch": F.col("policyissued") != is_filled("policynumber"),
        "wrong_close": F.col("closedate") != cycle_close("firstorderdate"),
        "wrong_type": ~F.lower("reporttype").eqNullSafe(F.col("log_type")),
    }


def _violates_any_rule(rules: dict[str, Column]) -> Column:
    return F.greatest(*rules.values())


def find_rule_violations(log_df: DataFrame) -> DataFrame:
    """Return rows that violate any data quality rule, with the rule names in ``broken_rules``."""
    rules = quality_rules()
    violated_rules = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return log_df.where(_violates_any_rule(rules)).withColumn(
        "broken_rules", F.split(violated_rules, ",")
    )


def count_rule_violations(log_df: DataFrame) -> DataFrame:
    """Count violations of each rule by report type and ingestion month."""
    rules = quality_rules()
    month = F.floor(F.col("ingestion_yyyymmdd") / 100).cast("int")
    return log_df.groupBy("log_type", month.alias("ingestion_month")).agg(
        F.count("*").alias("log_rows"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        F.count_if(_violates_any_rule(rules)).alias("bad_rows"),
    )


def compute_control_totals(log_df: DataFrame) -> DataFrame:
    """Count each cycle's extracted and excluded rows, quotes and producers in a single scan.

    Rows with no first order date are counted under order month 0.
    """
    is_in_cycle = ~is_ingested_early() & is_ingested_by()
    counts = {
        "log_rows": F.count("*"),
        "early_rows": F.count_if(is_ingested_early()),
        "late_rows": F.count_if(~is_ingested_by()),
        "extract_rows": F.count_if(is_in_cycle),
    }
    filled_df = fill_billing_defaults(with_order_month(log_df)).fillna(
        {"order_month": 0}
    )
    order_by = [
        is_in_cycle.alias("taken"),
        *save_time_ranking(),
        "policynumber",
        "producercode",
    ]
    quotes_df = max_row_per_key(filled_df, [*CYCLE_KEY, "quoteid"], order_by, **counts)
    cycles_df = quotes_df.groupBy(*CYCLE_KEY).agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count_if("taken").alias("quotes"),
        F.count_distinct(F.when(F.col("taken"), F.col("producercode"))).alias(
            "producers"
        ),
    )
    return cycles_df.withColumn(
        "status", F.expr("if(extract_rows > 0, 'ok', 'no_data')")
    )


def merge_quotes(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Incrementally merge new cycle rows into stored quotes, matching the result of a full recompute.

    A stored quote is the aggregate of all its earlier rows. A late-arriving row can therefore increase
    the driver count but never overwrites newer state, and merging the same row again is idempotent.
    ``first_load`` is preserved, and ``changed`` flags the quotes that were inserted or updated.
    """
    state = F.struct(*QUOTE_VALUE_COLUMNS, "totalordereddrivers")
    combined_df = fill_billing_defaults(updates_df).unionByName(
        stored_df.withColumn("before", state), allowMissingColumns=True
    )
    merged_df = aggregate_quotes(
        combined_df, before=F.max("before"), first_load=F.max("first_load")
    )
    changed = (~F.col("before").eqNullSafe(state)).alias("changed")
    return merged_df.select(
        *CYCLE_KEY,
        "quoteid",
        *QUOTE_VALUE_COLUMNS,
        "totalordereddrivers",
        "first_load",
        changed,
    )
