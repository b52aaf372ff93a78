"""Explicit schemas for the input tables. Types are never inferred, so IDs keep their leading zeros."""

from __future__ import annotations

from collections.abc import Mapping

from bindledger.functions.money import MONEY

# The columns logged for each save, in table order.
LOG_COLUMNS = {
    "producercode": "string",
    "lob": "string",
    "basestate": "string",
    "quoteid": "string",
    "billingamount": "double",
    "totaldrivers": "int",
    "totalordereddrivers": "int",
    "ordereddriversforcurrreq": "int",
    "costperreport": "double",
    "firstorderdate": "date",
    "closedate": "date",
    "currenttimestamp": "timestamp_ntz",
    "startdate": "date",
    "reporttype": "string",
    "orderdate": "timestamp_ntz",
    "quotedate": "timestamp_ntz",
    "policyissued": "boolean",
    "policyissuedate": "timestamp_ntz",
    "policynumber": "string",
    "correlationid": "string",
    "shallorderflag": "boolean",
    "totalcharge": "double",
}
LOG_PARTITIONS = ("log_type", "ingestion_yyyymmdd")
EXTRACT_COLUMNS = {**LOG_COLUMNS, "ingestion_yyyymmdd": "int"}

TABLES = {
    "order_log": {**LOG_COLUMNS, "log_type": "string", "ingestion_yyyymmdd": "int"},
    "extract_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "log_type": "string",
        "ingestion_yyyymm": "int",
        "line_text": "string",
    },
    "api_requests": {
        "request_id": "string",
        "resource": "string",
        "headers": "map<string,string>",
        "body": "string",
        "received_at": "timestamp_ntz",
    },
    "quote_store": {
        "pk": "string",
        "sk": "string",
        "correlationid": "string",
        "payload": "string",
        "costperreport": MONEY,
        "currentrequestcharge": MONEY,
        "totalcharge": MONEY,
        "charge": MONEY,
        "chargeupdatedflag": "boolean",
    },
    "change_feed": {
        "batch_id": "bigint",
        "batch_json": "string",
        "arrived_at": "timestamp_ntz",
    },
    "producer_events": {
        "sequence_number": "bigint",
        "partition_key": "string",
        "event_json": "string",
        "arrived_at": "timestamp_ntz",
        "read_at": "timestamp_ntz",
    },
    "producer_counters": {
        "pk": "string",
        "sk": "string",
        "ordercounter": "bigint",
        "bindcounter": "bigint",
        "bindratio": "int",
    },
    "ratio_lookups": {
        "lookup_id": "bigint",
        "params": "map<string,string>",
        "received_at": "timestamp_ntz",
    },
    "audit_log": dict.fromkeys(
        (
            "pk",
            "sk",
            "status",
            "event",
            "correlationid",
            "quoteid",
            "payload",
            "raw_input",
        ),
        "string",
    ),
    "report_costs": {
        "basestate": "string",
        "reporttype": "string",
        "costperreport": MONEY,
    },
    "report_runs": {
        "run_id": "bigint",
        "params": "map<string,string>",
        "received_at": "timestamp_ntz",
    },
}

# Identifies an event and breaks timestamp ties. Change records use their batch ID and index in the batch,
# API requests use their request ID and index -1, and broker events use only their sequence number.
EVENT_OFFSET = {
    "sequence_number": "bigint",
    "record_index": "int",
    "request_id": "string",
}
# The table that jobs publish events to, and the columns common to all messages. Partitioned by month.
EVENT_TABLE = "events"
MESSAGE_COLUMNS = {
    "key": "string",
    "value": "string",
    **EVENT_OFFSET,
    "arrived_at": "timestamp_ntz",
    "month": "int",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
