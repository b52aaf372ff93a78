"""Route each request to one destination and add the columns that destination stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.operators.audit import build_rejected_save_entry
from bindledger.operators.intake import (
    BILLING,
    ITEM_KEY,
    is_accepted,
    validate_requests,
)
from bindledger.operators.payloads import stored_columns


def route_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request, ready for a single write partitioned by ``destination``.

    'saves' holds accepted saves, flattened; 'gets' accepted lookup keys; 'audit' rejected saves
    with their audit entry; and 'rejects' all other requests. All except 'gets' retain the full body.
    """
    destination = (
        F.when(is_accepted("save"), "saves")
        .when(is_accepted("get"), "gets")
        .when(F.col("route") == "save", "audit")
        .otherwise("rejects")
    )
    is_save = F.col("destination") == "saves"
    flattened_columns = {
        name: F.when(is_save, value)
        for name, value in stored_columns(BILLING).items()
        if name not in ITEM_KEY
    }
    payload_and_audit_columns = {
        "payload": F.when(F.col("destination") != "gets", F.col("body")),
        "audit": build_rejected_save_entry(),
    }
    return (
        validate_requests(requests)
        .withColumn("destination", destination)
        .withColumns(flattened_columns | payload_and_audit_columns)
        .drop("body", "document", "headers")
    )
