"""Partitioning by report type, which can be any client-supplied string.

Each known type has its own ``log_type`` partition. Unknown types share the ``other`` partition and keep
their original value in ``other_type``, which prevents invalid paths and an unbounded partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_TYPES = ("mvr", "clue")
OTHER_FOLDER = "other"
OTHER_TYPE = {"other_type": "string"}


def log_type_partition() -> Column:
    """Return the partition value for a row's ``log_type``."""
    log_type = F.col("log_type")
    return F.when(log_type.isin(*LOG_TYPES), log_type).otherwise(OTHER_FOLDER)


def encode_log_type(df: DataFrame) -> DataFrame:
    """Replace ``log_type`` with its partition value, moving unknown types to ``other_type``."""
    other_type = F.when(log_type_partition() == OTHER_FOLDER, F.col("log_type"))
    return df.withColumns({"log_type": log_type_partition(), "other_type": other_type})


def decode_log_type(df: DataFrame) -> DataFrame:
    """Reverse :func:`encode_log_type`. Filters on ``log_type`` prune partitions only if applied first."""
    return df.withColumn("log_type", F.coalesce("other_type", "log_type")).drop(
        "other_type"
    )
