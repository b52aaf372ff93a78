"""Detect schema drift by comparing client payloads with the known fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.functions.documents import VARIANT_MAP, json_type
from bindledger.operators.intake import BILLING, get_accepted_saves
from bindledger.operators.payloads import KNOWN_KEYS
from bindledger.operators.relational import shared


def profile_field_usage(requests: DataFrame) -> DataFrame:
    """Count saves per billing object key and JSON type, with first-seen and last-seen timestamps."""
    usage = shared(
        get_accepted_saves(requests, verbatim_numbers=False)
        .select(
            "received_at",
            F.explode(BILLING.whole(VARIANT_MAP)).alias("field_name", "value"),
        )
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("saves"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    # Every accepted save has the key quoteID exactly once, so its count is the total number of saves.
    total_saves = usage.where("field_name = 'quoteID'").select(F.sum("saves")).scalar()
    return usage.select(
        "field_name",
        "json_type",
        F.col("field_name").isin(*KNOWN_KEYS).alias("is_known"),
        "saves",
        (F.col("saves") / total_saves).alias("save_share"),
        "first_seen",
        "last_seen",
    )
