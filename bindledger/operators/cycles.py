"""Billing cycles: select a run's log rows and determine the output partition for its reports.

A cycle is identified by a report type and an order month. It closes at the end of the second month
after the order month, and its reports are partitioned by that close month.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import (
    MONTHS_TO_CLOSE,
    MIN_DAYS_IN_MONTH,
    close_month_of,
    cycle_close,
    day_number,
    month_number,
    parse_compact_date,
    shift_month,
)
from bindledger.functions.text import get_parameter
from bindledger.sources.folders import LOG_TYPES
from bindledger.sources.reports import CyclePartition

CYCLE_KEY = ("log_type", "order_month")


class InvalidRunError(ValueError):
    """Raised when a billing run has invalid parameters. ``status`` holds the error code."""

    def __init__(self, status: str, detail: str) -> None:
        super().__init__(f"{status}: {detail}")
        self.status = status


def _parse_date(text: str) -> date:
    try:
        if re.fullmatch("[0-9]{8}", text):
            return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidRunError("bad_date", f"{text!r} is not a real day") from error
    raise InvalidRunError("bad_date", f"{text!r} is not written as yyyyMMdd")


def resolve_log_type(report_type: str) -> str:
    """Return the log type for a case-insensitive report type, or raise :class:`InvalidRunError`."""
    if report_type.lower() not in LOG_TYPES:
        raise InvalidRunError("bad_type", f"{report_type!r} is not one of {LOG_TYPES}")
    return report_type.lower()


@dataclass(frozen=True)
class BillingRun:
    """A billing run for the order month of ``start``, over rows ingested from ``start`` through ``end``."""

    log_type: str
    start: date
    end: date

    @classmethod
    def parse(cls, report_type: str, start_date: str, end_date: str) -> BillingRun:
        """Parse the run parameters, raising :class:`InvalidRunError` if they are invalid."""
        start = _parse_date(start_date)
        end = _parse_date(end_date)
        if end < start:
            raise InvalidRunError("bad_range", f"{end_date} is before {start_date}")
        return cls(resolve_log_type(report_type), start, end)

    @property
    def label(self) -> CyclePartition:
        """The output partition for the run's reports. It does not depend on the end date."""
        return CyclePartition(
            self.log_type,
            shift_month(self.start.year * 100 + self.start.month, MONTHS_TO_CLOSE),
        )

    def extract(self, log_df: DataFrame) -> DataFrame:
        """Return the run's log rows with their output partition. All predicates are pushed down to the scan."""
        days_in_month = calendar.monthrange(self.start.year, self.start.month)[1]
        order_month_bounds = (
            self.start.replace(day=1),
            self.start.replace(day=days_in_month),
        )
        ingestion_bounds = (int(f"{day:%Y%m%d}") for day in (self.start, self.end))
        return log_df.where(
            (F.col("log_type") == self.log_type)
            & F.col("ingestion_yyyymmdd").between(*ingestion_bounds)
            & F.col("firstorderdate").between(*order_month_bounds)
        ).withColumn("ingestion_yyyymm", F.lit(self.label.ingestion_yyyymm))


def validate_runs(runs_df: DataFrame) -> DataFrame:
    """Validate requested runs with the same rules as :meth:`BillingRun.parse` and derive their cycles."""
    params_df = runs_df.withColumns(
        {
            name: get_parameter("params", name)
            for name in ("report_type", "start_date", "end_date")
        }
    )
    start = parse_compact_date("start_date")
    end = parse_compact_date("end_date")
    log_type = F.lower("report_type")
    status = (
        F.when(start.isNull() | end.isNull(), "bad_date")
        .when(end < start, "bad_range")
        .when(~log_type.isin(*LOG_TYPES), "bad_type")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    month_start = F.when(is_valid, F.trunc(start, "month"))
    cycle_columns = {
        "log_type": F.when(is_valid, log_type),
        "month_first": month_start,
        "month_last": F.last_day(month_start),
        "close_date": cycle_close(month_start),
        "ingestion_yyyymm": month_number(cycle_close(month_start)),
    }
    return (
        params_df.withColumn("status", status).withColumns(cycle_columns).drop("params")
    )


def is_ingested_early() -> Column:
    """Return whether a log row was ingested before its order month began."""
    return F.col("ingestion_yyyymmdd") <= month_number("firstorderdate") * 100


def is_ingested_by(months_after: int = MONTHS_TO_CLOSE) -> Column:
    """Return whether a log row was ingested by the given month end of its cycle (default: cycle close)."""
    ingestion_day = F.col("ingestion_yyyymmdd")
    month_end = F.last_day(F.add_months("firstorderdate", months_after))
    # Short-circuit on this cheaper check so that most rows skip the date arithmetic.
    within_order_month = (
        ingestion_day <= month_number("firstorderdate") * 100 + MIN_DAYS_IN_MONTH
    )
    return within_order_month | (ingestion_day <= day_number(month_end))


def with_order_month(log_df: DataFrame) -> DataFrame:
    """Add ``order_month``, the yyyymm of the first order date."""
    return log_df.withColumn("order_month", month_number("firstorderdate"))


def with_close_month(df: DataFrame) -> DataFrame:
    """Add ``ingestion_yyyymm``, the month under which an ``order_month`` is reported."""
    return df.withColumn("ingestion_yyyymm", close_month_of("order_month"))


def filter_cycle_rows(log_df: DataFrame) -> DataFrame:
    """Filter to log rows ingested within their cycle and add ``order_month``."""
    return with_order_month(log_df.where(~is_ingested_early() & is_ingested_by()))
