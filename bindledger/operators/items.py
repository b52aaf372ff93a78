"""Define the value columns of stored quote items and resolve get requests against the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.operators.intake import BILLING, REQUEST_ORDER, ITEM_KEY, has_item_key
from bindledger.operators.relational import (
    join_lookup,
    max_row_per_key,
    with_parsed_json,
)
from bindledger.operators.timeline import Timeline, total_aggregate, running_aggregate
from bindledger.sources.schemas import TABLES

ITEM_VALUE_COLUMNS = tuple(
    name for name in TABLES["quote_store"] if name not in ("pk", "sk")
)


def merge_action(was_stored: Column, is_changed: Column) -> Column:
    """Classify a row's merge result as 'inserted', 'updated' or 'kept'."""
    return F.when(~was_stored, "inserted").when(is_changed, "updated").otherwise("kept")


def resolve_get_requests(
    gets_df: DataFrame, saves_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Resolve each get request to its item's latest save, falling back to the stored item."""
    saved_df = saves_df.where(has_item_key()).selectExpr(
        *ITEM_KEY,
        *REQUEST_ORDER,
        "'save' AS found_in",
        "body AS payload",
        "correlation_id AS item_correlationid",
    )
    stored_df = items_df.selectExpr(
        "pk AS quoteid",
        "sk AS reporttype",
        "'store' AS found_in",
        "payload",
        "correlationid AS item_correlationid",
    )
    # Stored items have a null timestamp, so any save takes precedence.
    latest_df = max_row_per_key(
        saved_df.unionByName(stored_df, allowMissingColumns=True),
        ITEM_KEY,
        [*REQUEST_ORDER, "found_in", "payload", "item_correlationid"],
    ).drop(*REQUEST_ORDER)
    requests_df = gets_df.select("request_id", *ITEM_KEY, "correlation_id")
    return join_lookup(requests_df, latest_df, ITEM_KEY).fillna({"found_in": "none"})


def resolve_get_requests_as_of(
    requests_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Resolve each get request to the item's state as of the request time.

    ``requests_df`` is a materialized table of accepted requests with their ``policynumber``. Gets and
    saves share one timeline per item, which avoids joining each get to every save of its item.
    """
    is_save = F.col("route") == "save"
    save_struct = F.when(is_save, F.struct(*REQUEST_ORDER, "policynumber"))
    timeline = Timeline.of(
        requests_df.where(~is_save | has_item_key()),
        ITEM_KEY,
        ["received_at", ~is_save, "request_id"],
    ).measure(
        save=running_aggregate(F.max, save_struct),
        saves_seen=running_aggregate(F.sum, is_save.cast("int")),
        saves=total_aggregate(F.sum, is_save.cast("int")),
    )
    stored_df = with_parsed_json(items_df, "payload").select(
        F.col("pk").alias("quoteid"),
        F.col("sk").alias("reporttype"),
        F.struct(BILLING.text("policyNumber").alias("policynumber")).alias("item"),
    )
    return join_lookup(timeline.rows.where(~is_save), stored_df, ITEM_KEY).selectExpr(
        "request_id",
        "CASE WHEN save IS NOT NULL THEN 'save' WHEN item IS NOT NULL THEN 'store' ELSE 'none' END"
        " AS found_in",
        "save.request_id AS save_request_id",
        "save.received_at AS saved_at",
        "nvl2(save, save.policynumber, item.policynumber) AS policynumber",
        "saves - saves_seen AS later_saves",
    )
