"""Parquet tables with one row per key, updated incrementally by a streaming or batch job."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bindledger.operators.relational import join_lookup
from bindledger.session import run_concurrently
from bindledger.sources.state import Transform
from bindledger.sources.store import TableStore, folder_name, repartition_for_write
from bindledger.sources.workspace import read_first_line, write_file


def make_sum_merge(keys: Sequence[str], measures: Sequence[str]) -> Transform:
    """Return a merge function that sums ``measures`` by key, preserving types and dropping all-zero rows."""

    def merge(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        sums = (F.sum(name).cast(dtypes[name]).alias(name) for name in measures)
        return (
            df.groupBy(*keys)
            .agg(*sums)
            .where(" OR ".join(f"{name} != 0" for name in measures))
        )

    return merge


def build_signed_deltas(
    retracted_df: DataFrame,
    added_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Union ``added_df`` with ``retracted_df``, negating the measures of the retracted rows."""
    negated_df = retracted_df.selectExpr(*keys, *(f"-{name}" for name in measures))
    return added_df.select(*keys, *measures).union(negated_df)


@dataclass
class IncrementalTable:
    """A Parquet table maintained by merging in each step's rows. ``merge`` must accept its own output.

    A step reads and rewrites only the affected partitions. ``folder`` names a nullable integer partition
    column, such as a calendar month, whose value never changes for a key. If ``keys`` is set, rows with
    unaffected keys are copied without a shuffle. Each entry in ``views`` is a table derived per partition.

    New partitions are fully staged before any is overwritten. A retried step reuses the staged copy, so
    it neither adds its rows twice nor loses a partition that an interrupted overwrite left missing.
    """

    store: TableStore
    name: str
    merge: Transform
    folder: str
    keys: Sequence[str] = ()
    views: Mapping[str, Transform] = field(default_factory=dict)

    def _state(self, subpath: str) -> str:
        return f"state/{self.name.removesuffix('.parquet')}/{subpath}"

    def _schema(self) -> StructType:
        schema_json = read_first_line(
            self.store.spark, self.store.path(self._state("schema"))
        )
        return StructType.fromJson(json.loads(schema_json))

    def _folders_in(self, df: DataFrame) -> set[int | None]:
        return {row[0] for row in df.select(self.folder).distinct().collect()}

    def _merged_with_stored(
        self, df: DataFrame, affected_partitions: set[int | None]
    ) -> DataFrame:
        stored_df = self.store.read_folders(
            self.name, self._schema(), self.folder, affected_partitions
        )
        if not self.keys:
            return repartition_for_write(
                self.merge(stored_df.unionByName(df, True)), [self.folder]
            )
        matched_df, unmatched_df = (
            join_lookup(stored_df, df.select(*self.keys), self.keys, how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            repartition_for_write(
                self.merge(matched_df.unionByName(df, True)), [self.folder]
            )
        )

    def _swap_in(
        self, table: str, df: DataFrame, affected_partitions: set[int | None]
    ) -> None:
        self.store.replace_partitions(table, df, [self.folder])
        if table == self.name:
            staging_prefix = self._state(f"next/{self.folder}")
            non_empty_partitions = {
                value
                for value in affected_partitions
                if self.store.has(f"{staging_prefix}={folder_name(value)}")
            }
        else:
            non_empty_partitions = (
                self._folders_in(df) if affected_partitions else set()
            )
        for empty_partition in affected_partitions - non_empty_partitions:
            partition_path = f"{table}/{self.folder}={folder_name(empty_partition)}"
            self.store.replace(partition_path, df.drop(self.folder).limit(0))

    def add(self, step: int, df: DataFrame) -> None:
        """Merge a step's rows into the table. Steps start at 0, and the latest step is safe to retry."""
        store, spark = self.store, self.store.spark
        if step == 0:
            merged_df, affected_partitions = (
                repartition_for_write(self.merge(df), [self.folder]),
                set(),
            )
            write_file(
                spark,
                store.path(self._state("schema")),
                merged_df.schema.json().encode(),
            )
        elif affected_partitions := self._folders_in(df):
            staging_table = self._state("next")
            marker = self._state(f"next/_step_{step}")
            if not store.has(marker):
                store.replace(
                    staging_table,
                    self._merged_with_stored(df, affected_partitions),
                    [self.folder],
                )
                write_file(spark, store.path(marker), b"")
            merged_df = store.read(staging_table, self._schema())
        else:
            return
        tables = {self.name: merged_df}
        tables |= {
            name: repartition_for_write(view(merged_df), [self.folder])
            for name, view in self.views.items()
        }
        run_concurrently(
            spark,
            *(
                partial(self._swap_in, name, table_df, affected_partitions)
                for name, table_df in tables.items()
            ),
        )

    def read(self, view: str | None = None) -> DataFrame:
        """Read the table, or the named view."""
        df = self.store.read(self.name, self._schema())
        return self.store.read(view, self.views[view](df).schema) if view else df
