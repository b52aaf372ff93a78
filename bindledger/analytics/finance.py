"""Financial reporting on bills: accruals, restatements, repricing and cost breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bindledger.functions.amounts import (
    as_double,
    cents,
    to_amount,
    subtract,
    amount_if,
    to_double,
    summed,
    multiply,
)
from bindledger.functions.dates import MONTHS_TO_CLOSE, month_start
from bindledger.functions.money import bind_ratio, total
from bindledger.operators.bills import BILL_KEY, bill_quotes
from bindledger.operators.cycles import (
    CYCLE_KEY,
    filter_cycle_rows,
    is_ingested_by,
    is_ingested_early,
    with_order_month,
)
from bindledger.operators.quotes import (
    cycle_quotes,
    get_view_value,
    aggregate_quote_views,
)
from bindledger.operators.relational import join_lookup, shared, with_subtotals
from bindledger.operators.reports import quotes_from_transactions
from bindledger.sources.reports import CYCLE_PARTITION_KEYS


def compute_restatements(log: DataFrame, threshold: int) -> DataFrame:
    """Return the bills that would change if late-arriving rows (ingested after close) were included."""
    log_rows = with_order_month(log.where(~is_ingested_early()))
    views = {"closed": is_ingested_by(), "restated": F.lit(True)}
    bills = bill_quotes(
        aggregate_quote_views(log_rows, views), threshold, [*CYCLE_KEY, "view"]
    )
    comparison = bills.groupBy(*BILL_KEY).agg(
        *(get_view_value(view, "ratio").alias(f"{view}_ratio") for view in views),
        *(
            summed(amount_if(F.col("view") == view, "totalamount")).alias(
                f"{view}_amount"
            )
            for view in views
        ),
    )
    return comparison.select(
        *BILL_KEY,
        "closed_ratio",
        "restated_ratio",
        as_double("closed_amount"),
        as_double("restated_amount"),
        to_double(subtract("restated_amount", "closed_amount")).alias("adjustment"),
    ).where("NOT closed_ratio <=> restated_ratio OR adjustment != 0")


def compute_accruals(log: DataFrame, threshold: int) -> DataFrame:
    """Compute each cycle's totals as of every month end through its close."""
    views = {
        month_offset: is_ingested_by(month_offset)
        for month_offset in range(MONTHS_TO_CLOSE + 1)
    }
    bills = bill_quotes(
        aggregate_quote_views(filter_cycle_rows(log), views),
        threshold,
        [*CYCLE_KEY, "view"],
    )

    def build_snapshot(month_offset: int) -> Column:
        in_snapshot = F.col("view") == month_offset
        return F.struct(
            F.lit(month_offset).alias("months_after"),
            F.last_day(F.add_months(month_start("order_month"), month_offset)).alias(
                "as_of"
            ),
            *(
                total(F.when(in_snapshot, F.col(name))).alias(name)
                for name in ("quotes", "binds")
            ),
            F.count_if(in_snapshot & F.col("billed")).alias("billed_producers"),
            to_double(summed(amount_if(in_snapshot, "totalamount"))).alias(
                "accrued_amount"
            ),
        )

    snapshots = bills.groupBy(*CYCLE_KEY).agg(
        F.array(*map(build_snapshot, views)).alias("month_ends")
    )
    return snapshots.select(*CYCLE_KEY, F.inline("month_ends"))


def sweep_thresholds(bills: DataFrame) -> DataFrame:
    """Compute each cycle's billing totals for every integer threshold from 0 to 100."""
    totals_by_ratio = bills.groupBy(*CYCLE_KEY, "ratio").agg(
        F.count("*").alias("producers"),
        F.sum(F.col("quotes") - F.col("binds")).alias("unbound"),
        summed("exposure").alias("exposure"),
    )
    is_below_threshold = F.col("ratio") < F.col("threshold")
    return (
        totals_by_ratio.withColumn("threshold", F.expr("explode(sequence(0, 100))"))
        .groupBy(*CYCLE_KEY, "threshold")
        .agg(
            total(F.when(is_below_threshold, F.col("producers"))).alias(
                "billed_producers"
            ),
            total(F.when(is_below_threshold, F.col("unbound"))).alias("charged_quotes"),
            to_double(summed(amount_if(is_below_threshold, "exposure"))).alias(
                "totalamount"
            ),
        )
    )


def roll_up_expenses(log: DataFrame, threshold: int) -> DataFrame:
    """Roll up spend by report type, month and state, split into bound, recovered and absorbed spend."""
    state_totals = shared(
        cycle_quotes(log, ["basestate"])
        .groupBy(*BILL_KEY, "basestate")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if("bound").alias("binds"),
            F.sum("drivers").alias("drivers"),
            summed("spend").alias("spend"),
            summed(amount_if(F.col("bound"), "spend")).alias("bound_spend"),
            summed("chargeable").alias("chargeable"),
        )
    )
    is_billed = bind_ratio(F.sum("binds"), F.sum("quotes")) < threshold
    billed_flags = state_totals.groupBy(*BILL_KEY).agg(is_billed.alias("billed"))
    spend_breakdown = join_lookup(state_totals, billed_flags, BILL_KEY).select(
        "*",
        amount_if(F.col("billed"), "chargeable").alias("recovered_spend"),
        amount_if(~F.col("billed"), "chargeable").alias("absorbed_spend"),
    )
    spend_cols = ("spend", "bound_spend", "recovered_spend", "absorbed_spend")
    agg_exprs = [total(name).alias(name) for name in ("quotes", "drivers")]
    agg_exprs += [summed(name).alias(name) for name in spend_cols]
    levels = {"log_type": "*", "order_month": 0, "basestate": "*"}
    rollup = with_subtotals(
        spend_breakdown.groupBy(*levels).agg(*agg_exprs), levels, agg_exprs
    )
    return rollup.select(
        "depth", *levels, "quotes", "drivers", *map(as_double, spend_cols)
    )


def reprice(log: DataFrame, costs: DataFrame, threshold: int) -> DataFrame:
    """Compare each charged bill with its amount at list prices, using the logged cost if none is listed."""
    list_prices = costs.withColumnRenamed("costperreport", "list_price")
    quotes = cycle_quotes(log, ["basestate"]).withColumn(
        "reporttype", F.upper("log_type")
    )
    is_unbound = ~F.col("bound")
    list_price = F.col("list_price")
    logged_cost = to_amount("costperreport")
    list_cost = F.when(list_price.isNotNull(), to_amount(list_price))
    repriced_charge = amount_if(
        is_unbound, multiply(F.col("drivers"), F.coalesce(list_cost, logged_cost))
    )
    bills = bill_quotes(
        quotes.join(list_prices, ["basestate", "reporttype"], "left"),
        threshold,
        unlisted_quotes=F.count_if(is_unbound & list_price.isNull()),
        repriced_quotes=F.count_if(is_unbound & (list_cost != logged_cost)),
        repriced_amount=cents(summed(repriced_charge)),
    )
    return bills.where("billed").select(
        *BILL_KEY,
        "unlisted_quotes",
        "repriced_quotes",
        as_double("totalamount"),
        as_double("repriced_amount"),
        to_double(subtract("repriced_amount", "totalamount")).alias("difference"),
    )


def sample_charges(charges: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``sample_size`` charged quotes from each bill.

    Quotes are ranked by a seeded hash of their key, so the sample is independent of row order. Spark
    keeps only the top ``sample_size`` rows per bill in each task before the shuffle.
    """
    charged_quotes = shared(
        charges.select(*BILL_KEY, "quoteid", as_double("amount")).where("amount > 0")
    )
    sample_window = Window.partitionBy(*BILL_KEY).orderBy(
        F.xxhash64(F.lit(seed), *CYCLE_KEY, "quoteid"), "quoteid"
    )
    sampled = charged_quotes.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).where(F.col("draw_no") <= sample_size)
    population_sizes = charged_quotes.groupBy(*BILL_KEY).agg(
        F.count("*").alias("population")
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sampled.join(population_sizes, list(BILL_KEY)).select(
        *BILL_KEY, "draw_no", "quoteid", "amount", "population", weight.alias("weight")
    )


def compute_waived_amounts(transactions: DataFrame, threshold: int) -> DataFrame:
    """Return the bills with manually waived unbound quotes and the revenue forgone on each."""
    quotes = quotes_from_transactions(transactions)
    is_waived = ~F.col("bound") & (F.col("waived") != "N")
    bills = bill_quotes(
        quotes,
        threshold,
        CYCLE_PARTITION_KEYS,
        hand_waived=F.count_if(is_waived),
        unclear_waivers=F.count_if(is_waived & (F.col("waived") != "Y")),
        in_full=cents(summed(amount_if(~F.col("bound"), "spend"))),
    )
    return bills.where("hand_waived > 0").select(
        *CYCLE_PARTITION_KEYS,
        "producercode",
        "ratio",
        "hand_waived",
        "unclear_waivers",
        as_double("totalamount"),
        to_double(amount_if(F.col("billed"), subtract("in_full", "totalamount"))).alias(
            "forgone_amount"
        ),
    )
