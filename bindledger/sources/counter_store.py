"""Storage for producer counters that supports point lookups without a full table scan."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.keys import COUNTER_PREFIX, COUNTER_SORT_KEY
from bindledger.operators.counters import COUNT_COLUMNS, LOOKUP_PARAMETERS
from bindledger.sources.schemas import TABLES, to_ddl
from bindledger.sources.store import TableStore, repartition_for_write
from bindledger.sources.workspace import read_first_line, write_file

COUNTERS_PER_SHARD = 1_000_000
COUNTERS_PER_ROW_GROUP = 10_000
# Maximum number of keys for predicate pushdown. Larger lookups rely on the join alone.
MAX_PUSHED_KEYS = 64

_CURRENT_PATH = "counter_store/_current"


def point_lookup_options() -> dict[str, object]:
    """Return Parquet write options for counters: small row groups with Bloom filters on the key columns.

    Parquet omits the Bloom filter for fully dictionary-encoded columns such as ``pk``.
    """
    options = {
        "parquet.block.row.count.limit": COUNTERS_PER_ROW_GROUP,
        "parquet.enable.dictionary#sk": False,
    }
    for key_column in ("pk", "sk"):
        options[f"parquet.bloom.filter.enabled#{key_column}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{key_column}"] = (
            COUNTERS_PER_ROW_GROUP
        )
        # Dozens of keys may probe each filter, so the false positive rate must be far below the default.
        options[f"parquet.bloom.filter.fpp#{key_column}"] = 0.0001
    return options


def build_key_prefilter(keys: Collection[Sequence[str]]) -> Column:
    """Build a (pk, sk) predicate for row group pruning; above ``MAX_PUSHED_KEYS`` it matches all rows."""
    if len(keys) > MAX_PUSHED_KEYS:
        return F.lit(True)
    return reduce(
        or_,
        ((F.col("pk") == pk) & (F.col("sk") == sk) for pk, sk in keys),
        F.lit(False),
    )


class CounterStore(TableStore):
    """A counter table, hash-partitioned by key into shards of bounded size and sorted within each shard.

    A lookup lists and opens one shard. Statistics and Bloom filters then prune the scan to one row group
    if the counter exists, and usually to none if it does not.
    """

    def _current(self) -> list[str]:
        """Return the active snapshot and its shard count, or an empty list before the first refresh."""
        return (
            read_first_line(self.spark, self.path(_CURRENT_PATH)).split()
            if self.has(_CURRENT_PATH)
            else []
        )

    def is_filled(self) -> bool:
        """Return whether at least one refresh has completed."""
        return bool(self._current())

    def refresh(self, counters_df: DataFrame) -> None:
        """Replace all stored counters. Lookups read the previous snapshot until the write completes."""
        snapshot = "b" if "a" in self._current() else "a"
        num_shards = 1 + counters_df.count() // COUNTERS_PER_SHARD
        shard_id = F.crc32(F.concat("pk", "sk").cast("binary")) % num_shards
        sharded_df = repartition_for_write(
            counters_df.select(*TABLES["producer_counters"], shard_id.alias("shard")),
            ["shard"],
        )
        sorted_df = sharded_df.sortWithinPartitions("shard", "pk", "sk")
        self.replace(
            f"counter_store/{snapshot}", sorted_df, ["shard"], **point_lookup_options()
        )
        write_file(
            self.spark, self.path(_CURRENT_PATH), f"{snapshot} {num_shards}".encode()
        )

    def answer(self, calls: Iterable[Sequence[str | None]]) -> DataFrame:
        """Return one row per (reporttype, ordermonth, orderyear, producercode) lookup, including misses.

        Missing parameters default to '', with no padding or trimming. Stored values are never recomputed.
        """
        if not self.is_filled():
            raise FileNotFoundError(f"{self.root} has no stored counters")
        snapshot, num_shards = self._current()
        lookups = [[value or "" for value in call] for call in calls]
        keys = [
            (COUNTER_PREFIX + lookup[0], COUNTER_SORT_KEY % tuple(lookup[1:]))
            for lookup in lookups
        ]
        shard_ids = {
            zlib.crc32("".join(key).encode()) % int(num_shards) for key in keys
        }
        counters_df = self.read_folders(
            f"counter_store/{snapshot}",
            to_ddl(TABLES["producer_counters"]),
            "shard",
            shard_ids,
        )
        candidates_df = counters_df.where(build_key_prefilter(set(keys))).withColumn(
            "found", F.lit(True)
        )

        lookup_array = F.lit(
            [[*lookup, *key] for lookup, key in zip(lookups, keys)]
        ).cast("array<array<string>>")
        lookups_df = self.spark.range(0, 1, 1, 1).select(
            F.explode(lookup_array).alias("call")
        )
        select_exprs = (
            f"call[{index}] AS {name}"
            for index, name in enumerate([*LOOKUP_PARAMETERS, "pk", "sk"])
        )
        joined_df = lookups_df.selectExpr(*select_exprs).join(
            candidates_df, ["pk", "sk"], "left"
        )
        return joined_df.selectExpr(
            *LOOKUP_PARAMETERS,
            "found IS NOT NULL AS found",
            *COUNT_COLUMNS,
            "bindratio",
        )
