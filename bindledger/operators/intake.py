"""Assign correlation IDs to, route and validate quote save and get requests. No shuffle is required."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.documents import ENVELOPE_ROOT, Fields
from bindledger.operators.relational import (
    with_parsed_json,
    with_columns_evaluated_once,
)

# These values are part of the service's API contract.
SAVE_RESOURCE = "/saveBilling"
GET_RESOURCE = "/getBilling"
CORRELATION_HEADER = "x-correlation-id"
REQUEST_SOURCE = "APIGateway"

# Field accessors for the parsed body or event in the column added by ``with_parsed_json``.
BODY = Fields("document", ENVELOPE_ROOT)
BILLING = Fields("document", f"{ENVELOPE_ROOT}.billing")

ITEM_KEY = ("quoteid", "reporttype")
REQUEST_ORDER = ("received_at", "request_id")


def validate_requests(
    requests_df: DataFrame, verbatim_numbers: bool = True
) -> DataFrame:
    """Add each request's ``route``, ``outcome``, ``correlation_id``, ``source`` and item key.

    Only the presence of the two key fields is checked, so null and empty values are accepted. The
    parsed body remains accessible through ``BODY`` and ``BILLING``.
    """
    resource = F.col("resource")
    headers = F.col("headers")
    is_save = resource == SAVE_RESOURCE
    is_get = resource == GET_RESOURCE

    def has_key_fields(fields: Fields) -> Column:
        return fields.has("quoteID") & fields.has("reportType")

    def get_key_field(key: str) -> Column:
        value = F.when(is_save, BILLING.text(key)).otherwise(BODY.text(key))
        return F.when(F.col("outcome") == "accepted", value)

    outcome = (
        F.when(headers.isNull(), "no_headers")
        .when(~(is_save | is_get), "unknown_route")
        .when(F.isnull("document"), "bad_json")
        .when(
            F.when(is_save, has_key_fields(BILLING)).otherwise(has_key_fields(BODY)),
            "accepted",
        )
        .otherwise("missing_key")
    )
    has_correlation_header = F.map_contains_key(headers, CORRELATION_HEADER)
    correlation_id = F.when(
        has_correlation_header, headers[CORRELATION_HEADER]
    ).otherwise(F.col("request_id"))
    routing_columns = {
        "route": F.when(is_save, "save").when(is_get, "get"),
        "correlation_id": correlation_id,
        "source": F.lit(REQUEST_SOURCE),
    }
    return (
        with_columns_evaluated_once(
            with_parsed_json(requests_df, "body", verbatim_numbers), outcome=outcome
        )
        .withColumns(routing_columns)
        .withColumns(
            {
                "quoteid": get_key_field("quoteID"),
                "reporttype": get_key_field("reportType"),
            }
        )
    )


def is_accepted(route: str) -> Column:
    """Return whether a validated request was accepted on the given route ('save' or 'get')."""
    return (F.col("outcome") == "accepted") & (F.col("route") == route)


def has_item_key() -> Column:
    """Return whether both item key columns are non-null. A partial key never matches and cannot be stored."""
    return F.isnotnull("quoteid") & F.isnotnull("reporttype")


def validate_saves(requests_df: DataFrame, verbatim_numbers: bool = True) -> DataFrame:
    """Validate all save requests. Other requests are filtered out before parsing."""
    return validate_requests(
        requests_df.where(F.col("resource") == SAVE_RESOURCE), verbatim_numbers
    )


def get_accepted_saves(
    requests_df: DataFrame, verbatim_numbers: bool = True
) -> DataFrame:
    """Return the save requests that pass validation."""
    return validate_saves(requests_df, verbatim_numbers).where("outcome = 'accepted'")
