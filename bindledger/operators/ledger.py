"""Price save requests and compute running charges per quote and agency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.functions.money import MONEY, or_zero
from bindledger.functions.text import or_empty
from bindledger.operators import payloads
from bindledger.operators.intake import BILLING, REQUEST_ORDER, ITEM_KEY
from bindledger.operators.relational import join_lookup
from bindledger.operators.timeline import Timeline, find_hot_keys, running_aggregate
from bindledger.session import run_concurrently

AGENCY_MONTH_KEY = ("reporttype", "order_month", "producercode")
# Columns of a priced save that are required to compute the ledger.
LEDGER_INPUT_COLUMNS = (
    *REQUEST_ORDER,
    "quoteid",
    *AGENCY_MONTH_KEY,
    "currentrequestcharge",
)
# Additional columns that a save writes to its item.
SAVE_VALUE_COLUMNS = ("correlation_id", "body", "costperreport", "chargeupdatedflag")


def price(saves_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Add the list price, charge, billed agency and order month to validated saves.

    Saves with no matching price are kept with a zero charge. The join needs no broadcast hint:
    Spark broadcasts the price list automatically based on its file size.
    """
    enriched_df = saves_df.withColumns(
        {
            "basestate": BILLING.text("baseState"),
            "ordered_drivers": or_zero(BILLING.integer("orderedDriversForCurrReq")),
            "producercode": or_empty(BILLING.text("producerCode")),
            "order_month": payloads.order_month(BILLING),
        }
    )
    cost = or_zero("costperreport")
    charge = (F.col("ordered_drivers") * cost).cast(MONEY)
    return enriched_df.join(costs_df, ["basestate", "reporttype"], "left").withColumns(
        {
            "priced": F.isnotnull("costperreport"),
            "costperreport": cost,
            "currentrequestcharge": charge,
            "chargeupdatedflag": charge != 0,
        }
    )


def get_opening_totals(items_df: DataFrame) -> DataFrame:
    """Return each stored item's total charge to date, keyed by ``ITEM_KEY`` for joining to saves."""
    return items_df.selectExpr(
        "pk AS quoteid", "sk AS reporttype", "coalesce(totalcharge, 0) AS opening_total"
    )


def add_running_charges(
    saves_df: DataFrame, opening_totals_df: DataFrame, save_count: int | None = None
) -> DataFrame:
    """Add running charges to materialized, priced saves that have an item key.

    ``totalcharge`` accumulates per item from its ``opening_total``, and ``charge`` accumulates per
    ``AGENCY_MONTH_KEY``. ``event_name`` is INSERT for the first save of an item with no opening total,
    and MODIFY otherwise. Pass ``save_count``, if known, to avoid an extra scan of the saves.
    """
    running_charge = running_aggregate(F.sum, "currentrequestcharge")
    save_count = saves_df.count() if save_count is None else save_count
    hot_agencies, hot_items = run_concurrently(
        saves_df.sparkSession,
        lambda: find_hot_keys(saves_df, AGENCY_MONTH_KEY, save_count),
        lambda: find_hot_keys(saves_df, ITEM_KEY, save_count),
    )
    by_agency = Timeline.of(
        saves_df, AGENCY_MONTH_KEY, REQUEST_ORDER, hot_agencies
    ).measure(charge=running_charge)
    by_item = Timeline.of(by_agency.rows, ITEM_KEY, REQUEST_ORDER, hot_items).measure(
        totalcharge=running_charge, save_no=running_aggregate(F.sum, F.lit(1))
    )
    is_new = (F.col("save_no") == 1) & F.isnull("opening_total")
    columns = {
        "event_name": F.when(is_new, "INSERT").otherwise("MODIFY"),
        "totalcharge": (or_zero("opening_total") + F.col("totalcharge")).cast(MONEY),
        "charge": F.when(F.isnotnull("order_month"), F.col("charge")).cast(MONEY),
    }
    return (
        join_lookup(by_item.rows, opening_totals_df, ITEM_KEY)
        .withColumns(columns)
        .drop("opening_total", "save_no")
    )


def changes_from_saves(
    saves_df: DataFrame, opening_totals_df: DataFrame, save_count: int | None = None
) -> DataFrame:
    """Build a change record (ledger entry and new item values) for each materialized, priced save.

    Request bodies are excluded from the ledger's sorts and joined back afterwards.
    """
    ledger_df = add_running_charges(
        saves_df.select(*LEDGER_INPUT_COLUMNS), opening_totals_df, save_count
    )
    details_df = saves_df.drop(
        *(name for name in LEDGER_INPUT_COLUMNS if name != "request_id")
    )
    return (
        ledger_df.join(details_df, "request_id")
        .withColumns({"pk": F.col("quoteid"), "sk": F.col("reporttype")})
        .withColumnsRenamed({"correlation_id": "correlationid", "body": "payload"})
    )
