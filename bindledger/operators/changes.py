"""Process the change feed: explode batches, validate records, and derive items, events and audits.

A batch may be delivered twice. Callers deduplicate after projection, when the rows are a
fraction of the size of the raw batch.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.documents import Fields
from bindledger.functions.keys import COUNTER_PREFIX, counter_pk
from bindledger.functions.money import or_zero
from bindledger.functions.tagged import TaggedFields, untag
from bindledger.operators.audit import AuditEntryBuilder
from bindledger.operators.events import event_json, log_row
from bindledger.operators.intake import BILLING, BODY
from bindledger.operators.items import ITEM_VALUE_COLUMNS
from bindledger.operators.payloads import has_bad_order_date
from bindledger.operators.relational import (
    max_row_per_key,
    with_parsed_json,
    with_columns_evaluated_once,
)

RECORD_ID = ("batch_id", "record_index")
REJECTED_OUTCOMES = ("bad_batch", "bad_payload", "missing_attribute", "bad_date")

RECORD = Fields("record")
KEYS = TaggedFields("record", "$.dynamodb.Keys")
IMAGE = TaggedFields("record", "$.dynamodb.NewImage")
OLD_IMAGE = TaggedFields("record", "$.dynamodb.OldImage")
IMAGE_BILLING = TaggedFields("record", f"{IMAGE.path}.payload.M.billing.M")

# Attributes of a quote image. Column names are the lowercased attribute names.
TEXT_ATTRIBUTES = ("PK", "SK", "ReportType", "CorrelationID")
FLAG_ATTRIBUTE = "chargeUpdatedFlag"
MONEY_ATTRIBUTES = ("Charge", "currentRequestCharge", "totalCharge", "costPerReport")
REQUIRED_BILLING_KEYS = ("quoteID", "producerCode", "reportType")

EVENT_COLUMNS = (
    *RECORD_ID,
    "partition_key",
    "quoteid",
    "pk",
    "sk",
    "chargeupdatedflag",
    "reporttype",
    "correlationid",
    *(name.lower() for name in MONEY_ATTRIBUTES),
    "event_json",
)


def explode_batches(feed: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with the parsed ``record`` and compact ``record_text``.

    A malformed batch yields one row with ``record_index`` -1 and its raw text in ``bad_batch``.
    """
    parsed_df = with_parsed_json(feed, "batch_json", verbatim_numbers=False)
    batches = with_columns_evaluated_once(
        parsed_df, records=BODY.get("Records", "array<variant>")
    )
    # Extracting the JSON text from the batch is several times faster than serializing a variant.
    texts = F.when(
        F.isnotnull("records"),
        F.from_json("batch_json", "Records array<string>")["Records"],
    )
    return (
        batches.withColumns(
            {"texts": texts, "bad_batch": F.expr("nvl2(records, NULL, batch_json)")}
        )
        .selectExpr(
            "*", "posexplode(coalesce(records, array(NULL))) AS (place, record)"
        )
        .selectExpr(
            "batch_id",
            "nvl2(bad_batch, -1, place) AS record_index",
            "arrived_at",
            "bad_batch",
            "record",
            "get(texts, place) AS record_text",
        )
    )


def triage(feed: DataFrame) -> DataFrame:
    """Explode the feed and add ``outcome``: a skip reason, one of ``REJECTED_OUTCOMES`` or 'publish'."""
    is_counter = IMAGE.string("PK") == counter_pk(IMAGE_BILLING.text("reportType"))
    has_billing_keys = reduce(and_, map(IMAGE_BILLING.has, REQUIRED_BILLING_KEYS))
    required_attributes = [
        *map(IMAGE.string, TEXT_ATTRIBUTES),
        IMAGE.flag(FLAG_ATTRIBUTE),
    ]
    outcome = (
        F.when(F.isnotnull("bad_batch"), "bad_batch")
        .when(F.col("event_name") == "REMOVE", "remove")
        .when(~IMAGE.has("payload"), "no_payload")
        .when(is_counter, "counter")
        .when(~has_billing_keys, "bad_payload")
        .when(~reduce(and_, map(F.isnotnull, required_attributes)), "missing_attribute")
        .when(has_bad_order_date(IMAGE_BILLING), "bad_date")
        .otherwise("publish")
    )
    records = explode_batches(feed).withColumn("event_name", RECORD.text("eventName"))
    return with_columns_evaluated_once(records, outcome=outcome)


def format_record_id() -> Column:
    """Format the id that links log rows and audit entries to their source record."""
    return F.concat_ws("/", *RECORD_ID)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records from redelivered batches."""
    return records.dropDuplicates(list(RECORD_ID))


def is_rejected() -> Column:
    """Return whether a triaged record failed validation, as opposed to being skipped or published."""
    return F.col("outcome").isin(*REJECTED_OUTCOMES)


def rejected_text() -> Column:
    """Return a rejected record's JSON or a malformed batch's raw text; null for other records."""
    return F.when(is_rejected(), F.coalesce("bad_batch", F.to_json("record")))


def _unwrap_payload() -> Column:
    payload_map = Fields("record", f"{IMAGE.path}.payload.M")
    tagged_json = F.get_json_object("record_text", f"{IMAGE.path}.payload")
    return F.when(payload_map.exists(), untag(tagged_json))


def build_audit_entry(payload_col: str | None = None) -> Column:
    """Build a triaged record's audit entry: success for new quotes, failure for rejects, otherwise null.

    ``payload_col`` names the column holding the unwrapped payload, if it has already been computed.
    """
    builder = AuditEntryBuilder(
        "publish", format_record_id(), "arrived_at", IMAGE.text("CorrelationID")
    )
    quote_id = IMAGE_BILLING.string("quoteID")
    is_new_quote = (
        (F.col("outcome") == "publish")
        & (F.col("event_name") == "INSERT")
        & (IMAGE.string("PK") == quote_id)
    )
    payload = F.coalesce(payload_col or _unwrap_payload(), IMAGE.text("payload"))
    failure = builder.failure(IMAGE_BILLING, F.col("outcome"), payload, rejected_text())
    return F.when(is_new_quote, builder.success(quote_id)).when(is_rejected(), failure)


def _with_item_attributes(records: DataFrame) -> DataFrame:
    """Filter to published and rejected records and add their attributes. Missing charges default to 0."""
    attributes = {
        **{name.lower(): IMAGE.string(name) for name in TEXT_ATTRIBUTES},
        **{name.lower(): or_zero(IMAGE.money(name)) for name in MONEY_ATTRIBUTES},
        FLAG_ATTRIBUTE.lower(): IMAGE.flag(FLAG_ATTRIBUTE),
    }
    return records.where(
        F.col("outcome").isin("publish", *REJECTED_OUTCOMES)
    ).withColumns(attributes)


def build_publish_records(records: DataFrame) -> DataFrame:
    """Return ``EVENT_COLUMNS``, arrival time, outcome and audit entry for published and rejected records."""
    derived_columns = {
        "partition_key": IMAGE_BILLING.text("producerCode"),
        "quoteid": IMAGE_BILLING.text("quoteID"),
        "event_json": event_json(Fields("plain")),
        "audit": build_audit_entry("payload"),
    }
    items = with_columns_evaluated_once(
        with_columns_evaluated_once(
            _with_item_attributes(records), payload=_unwrap_payload()
        ),
        plain=F.try_parse_json("payload"),
    )
    return items.withColumns(derived_columns).select(
        *EVENT_COLUMNS, "arrived_at", "outcome", "audit"
    )


def build_landing_records(records: DataFrame) -> DataFrame:
    """Return the log columns, ``outcome`` and ``raw_input`` for published and rejected records."""
    return _with_item_attributes(records).select(
        *log_row(IMAGE_BILLING, "arrived_at"),
        *RECORD_ID,
        "arrived_at",
        "outcome",
        rejected_text().alias("raw_input"),
    )


def item_changes(feed: DataFrame) -> DataFrame:
    """Convert each record to an item upsert or delete (flagged by ``removes``), without validation."""
    return explode_batches(feed).select(
        *RECORD_ID,
        "arrived_at",
        "bad_batch",
        KEYS.text("PK").alias("pk"),
        KEYS.text("SK").alias("sk"),
        RECORD.text("eventName").eqNullSafe("REMOVE").alias("removes"),
        IMAGE.string("CorrelationID").alias("correlationid"),
        _unwrap_payload().alias("payload"),
        IMAGE_BILLING.text("policyNumber").alias("policynumber"),
        IMAGE.flag(FLAG_ATTRIBUTE).alias(FLAG_ATTRIBUTE.lower()),
        *(IMAGE.money(name).alias(name.lower()) for name in MONEY_ATTRIBUTES),
    )


def apply_changes(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the quote items. The latest record per key upserts or deletes the item."""
    is_quote_item = F.isnotnull("sk") & ~F.col("pk").startswith(COUNTER_PREFIX)
    quote_changes = changes.where(is_quote_item).withColumn("origin", F.lit("feed"))
    stored_items = with_parsed_json(items, "payload").withColumns(
        {
            "origin": F.lit("store"),
            "removes": F.lit(False),
            "policynumber": BILLING.text("policyNumber"),
        }
    )
    # Stored items have a null batch id, so any change takes precedence over them.
    latest_df = max_row_per_key(
        quote_changes.unionByName(
            stored_items.drop("document"), allowMissingColumns=True
        ),
        ["pk", "sk"],
        [*RECORD_ID, "removes", "origin", "policynumber", *ITEM_VALUE_COLUMNS],
    )
    return latest_df.where("NOT removes").select(
        "pk",
        "sk",
        "origin",
        "correlationid",
        "payload",
        "policynumber",
        "costperreport",
        "currentrequestcharge",
        "totalcharge",
        "charge",
        "chargeupdatedflag",
    )
