"""Keyed state that persists between steps, with a bucketed Parquet implementation for batch jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.operators.relational import max_row_per_key
from bindledger.session import get_shuffle_partitions
from bindledger.sources.store import TableStore, isin_numbers
from bindledger.sources.workspace import stage

# Maximum number of keys to push down as a scan filter. Larger sets use a semi join.
MAX_PUSHED_KEYS = 1_000
# Number of steps appended to each state table. With daily runs, the state is copied about once a month.
STEPS_PER_SNAPSHOT = 32

Transform = Callable[[DataFrame], DataFrame]


class StateUpdate(NamedTuple):
    """State for a step's keys ``before`` and ``after`` the update. Call ``save`` before the step ends."""

    before: DataFrame
    after: DataFrame
    save: Callable[[], None]


@dataclass
class KeyedState(ABC):
    """Per-key state, computed by applying ``merge`` to the rows added by all steps so far.

    ``merge`` must accept its own output, as sum and latest-row aggregations do. Steps start at 0. The latest
    step is safe to retry after an interruption: it reads the same prior state regardless of what was saved.
    """

    store: TableStore
    name: str
    keys: Sequence[str]
    merge: Transform

    @abstractmethod
    def _recall(self, step: int, rows: DataFrame) -> DataFrame:
        """Return the materialized state before ``step`` for the keys in ``rows``."""

    @abstractmethod
    def _save(self, step: int, before: DataFrame, after: DataFrame) -> None:
        """Save ``after`` as the new state for its keys."""

    def revise(self, step: int, rows: DataFrame) -> StateUpdate:
        """Merge ``rows`` with their keys' prior state. They are read more than once, so materialize them first."""
        if step:
            before = self._recall(step, rows)
            after = self.merge(before.unionByName(rows, allowMissingColumns=True))
        else:
            after = self.merge(rows)
            before = after.limit(0)
        return StateUpdate(before, after, lambda: self._save(step, before, after))

    def revise_staged(self, step: int, rows: DataFrame) -> StateUpdate:
        """Like :meth:`revise`, but materialize ``after`` so that reading it does not recompute the merge."""
        before, merged_df, _ = self.revise(step, rows)
        after = stage(merged_df, self.name)
        return StateUpdate(before, after, lambda: self._save(step, before, after))


class BucketedState(KeyedState):
    """State with one row per key, stored in a Parquet table bucketed by key hash.

    Each step appends new versions of its keys without rewriting existing data. Stored state is never
    shuffled: small key sets use bucket pruning and Bloom filters, and large ones are repartitioned to match
    the buckets. The first step fixes the bucket count at the number of shuffle partitions.

    Every ``STEPS_PER_SNAPSHOT`` steps, the latest versions are compacted into a new table, which bounds
    the number of files and versions a step reads. Older tables are left in place.
    """

    def _versions(self, step: int, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"key_hash": F.xxhash64(*self.keys), "step": F.lit(step)}
        )

    def _buckets(self) -> int:
        return int(
            self.store.settle(
                f"state/{self.name}/_buckets", get_shuffle_partitions(self.store.spark)
            )
        )

    @contextmanager
    def _registered(self, step: int, versions_df: DataFrame) -> Iterator[str]:
        """Temporarily register the step's state table, since Spark supports bucketing only for catalog tables."""
        spark = self.store.spark
        table = f"bindledger_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table} ({versions_df.schema.toNullable().toDDL()}) USING parquet"
            " OPTIONS ('parquet.bloom.filter.enabled#key_hash' = true,"
            " 'parquet.bloom.filter.adaptive.enabled' = true, 'parquet.block.size' = 8388608)"
            f" CLUSTERED BY (key_hash) SORTED BY (key_hash) INTO {self._buckets()} BUCKETS LOCATION :path",
            {
                "path": self.store.qualified_path(
                    f"state/{self.name}/snapshot_{step // STEPS_PER_SNAPSHOT}"
                )
            },
        )
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")

    def _stored_before(self, step: int, versions_df: DataFrame) -> DataFrame:
        with self._registered(max(step - 1, 0), versions_df) as table:
            return self.store.spark.table(table).where(F.col("step") < step)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        keys = ["key_hash", *self.keys]
        value_columns = [
            name for name in versions_df.columns if name not in (*keys, "step")
        ]
        return max_row_per_key(versions_df, keys, ["step", *value_columns])

    def latest(self, step: int, rows: DataFrame) -> DataFrame:
        """Return the state before ``step`` for the keys in ``rows``. Rare hash collisions may add extra keys."""
        merged_df = self.merge(rows)
        stored_df = self._stored_before(step, self._versions(step, merged_df))
        hashes_df = self._versions(step, rows).select("key_hash")
        pushdown_hashes = [row.key_hash for row in hashes_df.take(MAX_PUSHED_KEYS + 1)]
        if len(pushdown_hashes) <= MAX_PUSHED_KEYS:
            stored_df = stored_df.where(isin_numbers("key_hash", pushdown_hashes))
        else:
            bucketed_hashes_df = hashes_df.distinct().repartition(
                self._buckets(), "key_hash"
            )
            stored_df = stored_df.join(bucketed_hashes_df, "key_hash", "left_semi")
        return self._newest(stored_df).select(merged_df.columns)

    def _recall(self, step: int, rows: DataFrame) -> DataFrame:
        return stage(self.latest(step, rows), self.name)

    def _save(self, step: int, before: DataFrame, after: DataFrame) -> None:
        versions_df = self._versions(step, after).repartition(
            self._buckets(), "key_hash"
        )
        if step and step % STEPS_PER_SNAPSHOT == 0:
            versions_df = versions_df.unionByName(
                self._newest(self._stored_before(step, versions_df))
            )
        with self._registered(step, versions_df) as table:
            versions_df.write.insertInto(table)
