"""Build save events, format them as messages for consumers, and parse consumed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import cycle_close, day_number
from bindledger.functions.documents import VARIANT_MAP, Fields
from bindledger.functions.text import is_filled
from bindledger.operators import payloads
from bindledger.operators.intake import BILLING
from bindledger.operators.relational import with_parsed_json
from bindledger.sources.schemas import EVENT_OFFSET, TABLES

EVENT_ORDER = ("arrived_at", *EVENT_OFFSET)

# Keys added to the payload and to its billing object on publish. Each value comes from the item
# column with the same name in lowercase.
ENVELOPE_KEYS = ("PK", "SK", "chargeUpdatedFlag")
ENRICHED_KEYS = (
    "reportType",
    "correlationID",
    "charge",
    "currentRequestCharge",
    "totalCharge",
    "costPerReport",
)


def _merge_members(members: Column, overrides: dict[str, Column]) -> Column:
    retained_map = F.map_filter(members, lambda key, _: ~key.isin(*overrides))
    override_map = F.map_from_arrays(
        F.lit(list(overrides)), F.array(*overrides.values())
    )
    return F.map_concat(retained_map, override_map)


def event_json(payload: Fields) -> Column:
    """Serialize an item's full payload, including unknown fields, with its keys and charges as event JSON."""

    def get_item_fields(keys: Sequence[str]) -> dict[str, Column]:
        return {key: F.col(key.lower()).cast("variant") for key in keys}

    billing = _merge_members(
        payload.get("billing", VARIANT_MAP), get_item_fields(ENRICHED_KEYS)
    )
    envelope = {
        "billing": F.to_variant_object(billing),
        **get_item_fields(ENVELOPE_KEYS),
    }
    return F.to_json(_merge_members(payload.whole(VARIANT_MAP), envelope))


def log_row(billing: Fields, saved_at_column: str) -> list[Column]:
    """Map an item to the order log schema, deriving the ingestion date from ``saved_at_column``."""
    columns = payloads.typed_columns(billing)
    columns |= {
        "reporttype": F.col("reporttype"),
        "correlationid": F.col("correlationid"),
        "billingamount": F.col("currentrequestcharge").cast("double"),
        "costperreport": F.col("costperreport").cast("double"),
        "totalcharge": F.col("totalcharge").cast("double"),
        "closedate": cycle_close(columns["firstorderdate"]),
        "currenttimestamp": F.col(saved_at_column),
        "log_type": F.lower("reporttype"),
        "ingestion_yyyymmdd": day_number(saved_at_column),
    }
    return [columns[name].alias(name) for name in TABLES["order_log"]]


def _to_messages(events: DataFrame, **offset_columns: Column) -> DataFrame:
    return events.withColumnsRenamed(
        {"partition_key": "key", "event_json": "value"}
    ).withColumns(offset_columns)


def changes_to_messages(events: DataFrame) -> DataFrame:
    """Format change events as ``key``/``value`` messages, using the change feed position as the offset."""
    return _to_messages(events, sequence_number=F.col("batch_id"), request_id=F.lit(""))


def requests_to_messages(events: DataFrame) -> DataFrame:
    """Format request events as ``key``/``value`` messages, using the request ID as the offset."""
    return _to_messages(
        events, sequence_number=F.lit(0).cast("long"), record_index=F.lit(-1)
    )


def read_events(events: DataFrame) -> DataFrame:
    """Parse consumed events and add the quote state columns. Malformed events get null IDs."""
    return with_parsed_json(events, "event_json").withColumns(
        {
            "quoteid": BILLING.text("quoteID"),
            "reporttype": BILLING.text("reportType"),
            "correlationid": BILLING.text("correlationID"),
            "producercode": F.col("partition_key"),
            "order_month": payloads.order_month(BILLING),
            "bound": payloads.is_bound(BILLING),
        }
    )


def has_quote_key() -> Column:
    """Return whether an event or save has a non-empty quote ID and report type."""
    return is_filled("quoteid") & is_filled("reporttype")
