"""Build audit trail entries.

The partition key is the quote id for successes and the report type for failures. The sort key is a
wall-clock time and is not unique, so rows are identified by ``origin`` and ``entry_id`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import format_audit_time
from bindledger.functions.documents import Fields
from bindledger.functions.keys import failure_pk
from bindledger.operators.intake import BILLING, SAVE_RESOURCE
from bindledger.sources.trail import AUDIT_TABLE

# Event names recorded in the audit trail for each audited step.
STORE_EVENT = "SaveBilling/DynamoDB"
PUBLISH_EVENT = "SaveBilling/Kinesis"

AUDIT_SUMMARY = ("pk", "sk", "status", "event", "correlationid", "quoteid", "reason")
AUDIT_COLUMNS = (*AUDIT_TABLE.identity, *AUDIT_SUMMARY, "payload", "raw_input")


def _build_entry(**values: Column) -> Column:
    null_string = F.lit(None).cast("string")
    return F.struct(
        *(values.get(name, null_string).alias(name) for name in AUDIT_COLUMNS)
    )


class AuditEntryBuilder:
    """Builds per-row audit entry structs for the 'intake' or 'publish' step."""

    def __init__(
        self, origin: str, entry_id: Column, time: str, correlation_id: Column
    ) -> None:
        self._common = {
            "origin": F.lit(origin),
            "entry_id": entry_id,
            "sk": format_audit_time(time),
            "event": F.lit({"intake": STORE_EVENT, "publish": PUBLISH_EVENT}[origin]),
            "correlationid": correlation_id,
        }

    def success(self, quote_id: Column) -> Column:
        """Build the entry for a successfully processed new quote."""
        return _build_entry(pk=quote_id, status=F.lit("Success"), **self._common)

    def failure(
        self, billing: Fields, reason: Column, payload: Column, raw_input: Column
    ) -> Column:
        """Build the entry for a rejected input, including everything needed to replay it."""
        return _build_entry(
            pk=failure_pk(billing.text("reportType")),
            status=F.lit("Failure"),
            quoteid=billing.text("quoteID"),
            reason=reason,
            payload=payload,
            raw_input=raw_input,
            **self._common,
        )


def create_request_audit_builder(origin: str) -> AuditEntryBuilder:
    """Create the audit entry builder for a step that processes requests after validation."""
    return AuditEntryBuilder(
        origin, F.col("request_id"), "received_at", F.col("correlation_id")
    )


def raw_request_json() -> Column:
    """Serialize a request's resource, headers and body as one JSON object."""
    return F.to_json(
        F.struct("resource", "headers", "body"), {"ignoreNullFields": "false"}
    )


def build_rejected_save_entry() -> Column:
    """Build the audit entry for a rejected save request, or null for any other request."""
    is_rejected = (F.col("resource") == SAVE_RESOURCE) & (
        F.col("outcome") != "accepted"
    )
    failure = create_request_audit_builder("intake").failure(
        BILLING, F.col("outcome"), F.col("body"), raw_request_json()
    )
    return F.when(is_rejected, failure)


def unpack_audit_entries(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the non-null ``audit`` structs into columns, alongside ``extra_columns``."""
    return df.where("audit IS NOT NULL").select(*extra_columns, "audit.*")


def normalize_audit_log(audit_log: DataFrame) -> DataFrame:
    """Convert the live service's audit table to the schema used for new entries."""
    return audit_log.withColumns(
        {
            "origin": F.lit("stored"),
            "entry_id": F.to_json(F.array("pk", "sk")),
            "reason": F.lit(None).cast("string"),
        }
    ).select(*AUDIT_COLUMNS)
