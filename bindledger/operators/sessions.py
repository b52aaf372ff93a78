"""Group timestamped rows into sessions separated by inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bindledger.functions.dates import interval_since_origin, seconds_between


def time_bucket(timestamp: Column | str, gap_seconds: int) -> Column:
    """Return the index of the ``gap_seconds``-wide time bucket. Rows in one bucket always share a session."""
    return F.floor(interval_since_origin(timestamp).cast("bigint") / gap_seconds)


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    gap_seconds: int,
) -> DataFrame:
    """Add a session index, ``run``, incremented when an interval starts over ``gap_seconds`` after all earlier ones end.

    Pre-aggregate rows to one interval per :func:`time_bucket` first. This bounds each window partition
    by the number of time buckets, even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(start_column, end_column)
    max_previous_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens_run", seconds_between(max_previous_end, start_column) > gap_seconds
    )
    return flagged.withColumn("run", F.count_if("opens_run").over(window)).drop(
        "opens_run"
    )
