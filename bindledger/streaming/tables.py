"""Micro-batch history tables for streams whose per-key state can be too large for the state store."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.sources.store import TableStore, repartition_for_write

# Maximum number of key hashes to broadcast.
MAX_BROADCAST_ROWS = 1 << 22


def prefilter_by_batch_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``batch`` by key hash. Rare collisions keep all rows of extra keys."""
    key_hash = F.xxhash64(*keys)
    batch_hashes = batch.select(key_hash.alias("key_hash")).distinct()
    if batch.count() <= MAX_BROADCAST_ROWS:
        batch_hashes = F.broadcast(batch_hashes)
    return rows.join(batch_hashes, key_hash == F.col("key_hash"), "semi")


def _with_batch_id(batch_id: int, rows: DataFrame) -> DataFrame:
    return rows.withColumn("batch", F.lit(batch_id).cast("long"))


@dataclass(frozen=True)
class HistoryTable:
    """A Parquet table partitioned by the integer column ``period`` (e.g. a day), then by micro-batch ID."""

    store: TableStore
    name: str
    period: str

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch's rows, overwriting any earlier attempt and leaving other batches' files untouched."""
        batch_df = _with_batch_id(batch_id, repartition_for_write(rows, [self.period]))
        self.store.replace_partitions(self.name, batch_df, [self.period, "batch"])

    def before(
        self, batch_id: int, rows: DataFrame, periods: Collection[int]
    ) -> DataFrame:
        """Read earlier batches with the schema of ``rows``, listing only the partitions in ``periods``."""
        schema = _with_batch_id(batch_id, rows).schema
        history_df = self.store.read_folders(self.name, schema, self.period, periods)
        return history_df.where(F.col("batch") < batch_id).drop("batch")
