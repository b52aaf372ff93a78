"""Extract raw and typed fields from the billing object in a save payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bindledger.functions.dates import month_number
from bindledger.functions.documents import Fields
from bindledger.functions.text import is_filled

# Known keys of the billing object, grouped by type. Column names are the lowercased keys.
TEXT_KEYS = (
    "producerCode",
    "lob",
    "baseState",
    "quoteID",
    "reportType",
    "policyNumber",
)
COUNT_KEYS = (
    "totalDrivers",
    "totalOrderedDrivers",
    "orderedDriversForCurrReq",
    "tracker",
)
FLAG_KEYS = ("policyIssued", "shallOrderFlag")
DATE_KEYS = ("firstOrderDate", "startDate")
DATE_TO_TIME_KEYS = {
    "orderDate": "orderTime",
    "quoteDate": "quoteTime",
    "policyIssueDate": "policyIssueTime",
}
KNOWN_KEYS = (
    *TEXT_KEYS,
    *COUNT_KEYS,
    *FLAG_KEYS,
    *DATE_KEYS,
    *DATE_TO_TIME_KEYS,
    *DATE_TO_TIME_KEYS.values(),
    "driver",
)
DRIVER_LIST_DDL = (
    "array<struct<firstName:string,DOB:string,lastName:string,licenseNumber:string,"
    "licenseType:string,violation:array<struct<occurrenceDate:string,convictionDate:string,"
    "incidentCategory:string>>>>"
)

# Keys stored alongside the body of a save, and the misspellings that some clients send for them.
STORED_KEYS = (
    "quoteID",
    "producerCode",
    "lob",
    "baseState",
    "startDate",
    "reportType",
    "orderDate",
    "orderTime",
    "quoteDate",
    "quoteTime",
    "policyIssued",
    "policyIssueDate",
    "policyIssueTime",
    "policyNumber",
    "shallOrderFlag",
    "tracker",
    "totalDrivers",
)
MISSPELLINGS = {"shallOrderFlag": "shallOrderflag", "totalDrivers": "totalDriver"}


def stored_columns(billing: Fields) -> dict[str, Column]:
    """Extract the stored fields as sent, falling back to a known misspelling when a key is absent."""
    columns = {}
    for key in STORED_KEYS:
        read_field = billing.integer if key in COUNT_KEYS else billing.text
        value = read_field(key)
        if key in MISSPELLINGS:
            value = F.when(billing.has(key), value).otherwise(
                read_field(MISSPELLINGS[key])
            )
        columns[key.lower()] = value
    return columns


def typed_columns(billing: Fields) -> dict[str, Column]:
    """Parse each scalar field to its type. Invalid values become null without affecting other fields."""
    return {
        **{key.lower(): billing.text(key) for key in TEXT_KEYS},
        **{key.lower(): billing.integer(key) for key in COUNT_KEYS},
        **{key.lower(): billing.boolean(key) for key in FLAG_KEYS},
        **{key.lower(): billing.date(key) for key in DATE_KEYS},
        **{
            key.lower(): billing.time(key, time_key)
            for key, time_key in DATE_TO_TIME_KEYS.items()
        },
    }


def drivers(billing: Fields) -> Column:
    """Extract drivers and their violations in payload order, with string values and lowercase field names."""
    return billing.get("driver", DRIVER_LIST_DDL).cast(DRIVER_LIST_DDL.lower())


def licences(billing: Fields) -> Column:
    """Extract trimmed, uppercase licence numbers, dropping blanks and keeping duplicates."""
    raw_numbers = billing.get("driver", "array<struct<licenseNumber:string>>")[
        "licenseNumber"
    ]
    normalized_numbers = F.transform(
        raw_numbers, lambda number: F.upper(F.trim(number))
    )
    return F.filter(normalized_numbers, lambda number: number != "")


def order_month(billing: Fields) -> Column:
    """Return the yyyymm of the first order date, or null if the date is missing or invalid."""
    return month_number(billing.date("firstOrderDate"))


def is_bound(billing: Fields) -> Column:
    """Return whether the quote has a policy number. The ``policyIssued`` flag is ignored."""
    return is_filled(billing.text("policyNumber"))


def has_bad_order_date(billing: Fields) -> Column:
    """Return whether the first order date is present but is neither an empty string nor a valid date."""
    key = "firstOrderDate"
    return (
        billing.has(key)
        & ~billing.text(key).eqNullSafe("")
        & billing.date(key).isNull()
    )
