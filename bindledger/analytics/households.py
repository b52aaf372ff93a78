"""Analytics on the drivers listed on quotes: violations, repeat orders and household grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import parse_us_date, seconds_between
from bindledger.functions.money import bind_ratio
from bindledger.functions.text import is_filled, or_empty
from bindledger.operators import payloads
from bindledger.operators.components import connected_components
from bindledger.operators.intake import BILLING, REQUEST_ORDER, ITEM_KEY, has_item_key
from bindledger.operators.relational import (
    join_lookup,
    max_row_per_key,
    min_row_per_key,
    shared,
)
from bindledger.operators.timeline import Timeline, previous_row
from bindledger.sources.workspace import stage


def extract_violations(saves: DataFrame) -> DataFrame:
    """Explode each item's latest save into one row per violation; drivers with none get ``violation_no`` 0."""
    saves_with_drivers = saves.where(has_item_key()).withColumn(
        "drivers", payloads.drivers(BILLING)
    )
    return (
        max_row_per_key(saves_with_drivers, ITEM_KEY, [*REQUEST_ORDER, "drivers"])
        .selectExpr(*ITEM_KEY, "posexplode(drivers) AS (driver_place, driver)")
        .selectExpr(
            "*", "posexplode_outer(driver.violation) AS (violation_place, violation)"
        )
        .select(
            *ITEM_KEY,
            F.expr("driver_place + 1 AS driver_no"),
            F.expr("coalesce(violation_place + 1, 0) AS violation_no"),
            "driver.licensenumber",
            "driver.licensetype",
            parse_us_date("driver.dob").alias("dob"),
            parse_us_date("violation.occurrencedate").alias("occurrencedate"),
            parse_us_date("violation.convictiondate").alias("convictiondate"),
            "violation.incidentcategory",
        )
    )


def find_repeat_orders(priced_saves: DataFrame, within_hours: int) -> DataFrame:
    """Find reports reordered for the same licence on a different quote within ``within_hours`` hours."""
    licence_saves = priced_saves.where(has_item_key()).select(
        *ITEM_KEY,
        *REQUEST_ORDER,
        "costperreport",
        F.explode(payloads.licences(BILLING)).alias("licence"),
    )
    orders = min_row_per_key(
        licence_saves, ["licence", *ITEM_KEY], [*REQUEST_ORDER, "costperreport"]
    )
    timeline = Timeline.of(
        stage(orders.drop("request_id"), "orders"),
        ["licence", "reporttype"],
        ["received_at", "quoteid"],
    ).measure(before=previous_row("quoteid", "received_at"))
    is_repeat = (
        seconds_between("before.received_at", "received_at") <= within_hours * 3600
    )
    return timeline.rows.where(is_repeat).selectExpr(
        "licence",
        "reporttype",
        "quoteid",
        "received_at AS ordered_at",
        "before.quoteid AS previous_quoteid",
        "before.received_at AS previous_ordered_at",
        "costperreport AS avoidable_cost",
    )


def _stage_saves(saves: DataFrame) -> DataFrame:
    parsed = saves.where(is_filled("quoteid")).select(
        "quoteid",
        *REQUEST_ORDER,
        or_empty(BILLING.text("producerCode")).alias("producercode"),
        payloads.is_bound(BILLING).alias("bound"),
        payloads.licences(BILLING).alias("licences"),
    )
    return stage(parsed, "saves")


def _explode_licences(saves: DataFrame) -> DataFrame:
    return saves.select("quoteid", F.explode("licences").alias("licence"))


def _min_quote_per_licence(saves: DataFrame) -> DataFrame:
    """Return the minimum quote ID for each licence as ``hub``."""
    return (
        _explode_licences(saves).groupBy("licence").agg(F.min("quoteid").alias("hub"))
    )


def _with_component(quotes: DataFrame, saves: DataFrame) -> DataFrame:
    """Label quotes by connected component (household). Linking to licence hubs avoids all-pairs edges."""
    edges = join_lookup(
        _explode_licences(saves).distinct(), _min_quote_per_licence(saves), ["licence"]
    ).where("quoteid != hub")
    components = connected_components(
        edges.selectExpr("hub AS a", "quoteid AS b").distinct()
    )
    labelled_quotes = join_lookup(
        quotes, components.withColumnRenamed("node", "quoteid"), ["quoteid"]
    )
    return labelled_quotes.withColumn("component", F.coalesce("component", "quoteid"))


def households(saves: DataFrame) -> DataFrame:
    """Return each quote with its household's ID (the minimum quote ID), quote count and licence count."""
    saves = _stage_saves(saves)
    # Count each licence only on its hub quote to avoid double counting within a household.
    quotes = (
        saves.selectExpr("quoteid", "0 AS licences")
        .union(_min_quote_per_licence(saves).selectExpr("hub", "1"))
        .groupBy("quoteid")
        .agg(F.sum("licences").alias("licences"))
    )
    members = shared(_with_component(quotes, saves))
    household_stats = members.groupBy("component").agg(
        F.min("quoteid").alias("household"),
        F.count("*").alias("household_quotes"),
        F.sum("licences").alias("household_licences"),
    )
    return join_lookup(members, household_stats, ["component"]).drop(
        "component", "licences"
    )


def compute_household_ratios(saves: DataFrame) -> DataFrame:
    """Compute each agency's bind ratio at both the quote level and the household level."""
    saves = _stage_saves(saves)
    quotes = max_row_per_key(
        saves, ["quoteid"], [*REQUEST_ORDER, "producercode", "bound"]
    )
    agency_totals = (
        _with_component(quotes, saves)
        .groupBy("producercode", "component")
        .agg(F.count("*").alias("quotes"), F.count_if("bound").alias("binds"))
        .groupBy("producercode")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.sum("binds").alias("binds"),
            F.count("*").alias("households"),
            F.count_if(F.col("binds") > 0).alias("bound_households"),
        )
    )
    return agency_totals.withColumns(
        {
            "quote_ratio": bind_ratio("binds", "quotes"),
            "household_ratio": bind_ratio("bound_households", "households"),
        }
    )
