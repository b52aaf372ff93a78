"""Purge drivers' personal data from the payloads of old orders. These operators require no shuffle."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.documents import VARIANT_MAP, Fields
from bindledger.functions.money import or_zero
from bindledger.operators.intake import BILLING
from bindledger.operators.relational import (
    with_parsed_json,
    with_columns_evaluated_once,
)

# In valid JSON, group 1 captures everything up to the next number outside a string, and group 2 that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'


def _remove_driver_details(payload: Fields) -> Column:
    def drop_key(key: str, map_column: Column) -> Column:
        return F.map_filter(map_column, lambda name, _: name != key)

    billing = F.to_variant_object(
        drop_key("driver", payload.get("billing", VARIANT_MAP))
    )
    other_fields = drop_key("billing", payload.whole(VARIANT_MAP))
    return F.to_json(
        F.map_concat(F.create_map(F.lit("billing"), billing), other_fields)
    )


def purge_payloads(rows: DataFrame, cutoff: date) -> DataFrame:
    """Remove the ``driver`` field from each ``payload`` whose first order date is before the cutoff.

    ``action`` is 'no_payload', 'undated' (unparseable, or without a valid first order date), 'kept' or
    'purged'. Only purged rows change: ``drivers_removed`` is the length of the removed list, and
    ``raw_input``, which holds a copy of it, becomes null. Numbers of any length are preserved verbatim.
    """
    first_order_date = BILLING.date("firstOrderDate")
    action = (
        F.when(F.isnull("payload"), "no_payload")
        .when(first_order_date >= F.lit(cutoff.isoformat()).cast("date"), "kept")
        .when(first_order_date.isNotNull(), "purged")
        .otherwise("undated")
    )
    classified = with_columns_evaluated_once(
        with_parsed_json(rows, "payload", verbatim_numbers=False), action=action
    )
    # Parsing would round long numbers, so encode them as strings with a random marker that won't occur in a payload.
    is_purged = F.col("action") == "purged"
    marker = secrets.token_hex(16)
    marked_payload = F.when(
        is_purged,
        F.try_parse_json(
            F.regexp_replace("payload", _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
        ),
    )
    redacted_payload = F.regexp_replace(
        _remove_driver_details(Fields("marked")), f'"{marker}([^"]*)"', "$1"
    )
    updates = {
        "payload": F.when(is_purged, redacted_payload).otherwise(F.col("payload")),
        "drivers_removed": or_zero(
            F.when(is_purged, F.array_size(BILLING.get("driver", "array<variant>")))
        ),
    }
    if "raw_input" in rows.columns:
        updates["raw_input"] = F.when(~is_purged, F.col("raw_input"))
    return (
        with_columns_evaluated_once(classified, marked=marked_payload)
        .withColumns(updates)
        .drop("document", "marked")
    )


def get_keys_for_review(purge_results: DataFrame) -> DataFrame:
    """Return the keys of rows that may still hold expired personal data because their order date is unknown."""
    undated_rows = purge_results.where(
        "action = 'undated' OR action = 'no_payload' AND raw_input IS NOT NULL"
    )
    return undated_rows.selectExpr("source", "pk", "sk", "action AS reason")
