"""Partition and sort keys for the counter table and the audit trail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key formats shared with the live service.
COUNTER_PREFIX = "v0ProducerCode#"
COUNTER_SORT_KEY = "OrderMonth#%s#OrderYear#%s#ProducerCode#%s"
FAILURE_SUFFIX = "#Failure"
UNKNOWN_REPORT_TYPE = "UNKNOWN"
PRODUCER_CODE_DIGITS = 8


def normalize_producer_code(code: Column | str) -> Column:
    """Trim a producer code and, if it is numeric, restore the leading zeros that clients drop."""
    code = F.trim(code)
    is_short_number = code.rlike(rf"\A\d{{1,{PRODUCER_CODE_DIGITS}}}\z")
    return F.when(is_short_number, F.lpad(code, PRODUCER_CODE_DIGITS, "0")).otherwise(
        code
    )


def counter_pk(report_type: Column | str) -> Column:
    """Build the partition key for a report type's counters."""
    return F.concat(F.lit(COUNTER_PREFIX), report_type)


def counter_sk(month: Column, year: Column, producer_code: Column | str) -> Column:
    """Build the sort key for an agency's monthly counter, without padding any component."""
    return F.format_string(COUNTER_SORT_KEY, month, year, producer_code)


def failure_pk(report_type: Column) -> Column:
    """Build the audit partition key for a report type's failures."""
    return F.concat(
        F.coalesce(report_type, F.lit(UNKNOWN_REPORT_TYPE)), F.lit(FAILURE_SUFFIX)
    )


def failed_report_type(pk: Column | str) -> Column:
    """Extract the report type from a failure's partition key."""
    return F.regexp_replace(pk, rf"{FAILURE_SUFFIX}\z", "")
