"""Append-only, time-partitioned tables. Batch and streaming jobs write them the same way and can share them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.money import or_zero
from bindledger.operators.relational import join_lookup
from bindledger.sources.folders import OTHER_TYPE, encode_log_type, decode_log_type
from bindledger.sources.schemas import EVENT_OFFSET, EVENT_TABLE, TABLES, to_ddl
from bindledger.sources.store import TableStore, isin_numbers, repartition_for_write


@dataclass(frozen=True)
class DailyTable:
    """An append-only table deduplicated on the ``identity`` key, at a cost independent of its history.

    A redelivered row has the same ``time``, so the duplicate check reads only the days and time range of
    the incoming rows. Rows are partitioned by the ``folders`` columns and then by ``day``.

    With ``sort_by``, which must include the key, each appended batch is deduplicated and sorted within a
    day. With ``in_place``, rows are written without a shuffle, which suits time-ordered input.
    """

    name: str
    identity: Sequence[str]
    time: str
    folders: Sequence[str] = ()
    day: str = "day"
    sort_by: Sequence[str] = ()
    in_place: bool = False

    def _calendar(self) -> dict[str, Column]:
        """Return the derived date columns, partition column first. They are 0 for a null timestamp."""
        return {
            self.day: or_zero(
                F.expr(f"try_cast(replace(left(string({self.time}), 10), '-') AS int)")
            )
        }

    def stored_around(
        self, store: TableStore, df: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        """Read the stored rows within the days and time range of ``df``, with the schema of ``template_df``."""
        date_cols = self._calendar()
        agg_funcs = (F.min, F.max)
        *date_values, min_time, max_time = df.agg(
            *map(F.collect_set, date_cols.values()),
            *(func(self.time).cast("string") for func in agg_funcs),
        ).first()
        min_time, max_time = (
            F.lit(bound).cast(df.schema[self.time].dataType)
            for bound in (min_time, max_time)
        )
        schema = template_df.withColumns(
            {self.time: min_time} | dict.fromkeys(date_cols, F.lit(0))
        ).schema
        existing_df = store.read_folders(
            self.name, schema, next(iter(date_cols)), date_values[0], self.folders
        )
        for name, values in zip(date_cols, date_values):
            existing_df = existing_df.where(isin_numbers(name, values))
        in_time_range = F.col(self.time).between(min_time, max_time) | F.isnull(
            self.time
        )
        return existing_df.where(in_time_range).select(template_df.columns)

    def lacking(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not stored yet, using a null-safe anti join."""
        if not store.has(self.name):
            return df
        existing_keys = self.stored_around(store, df, df.select(*self.identity))
        return join_lookup(df, existing_keys, self.identity, "left_anti")

    def append(self, store: TableStore, df: DataFrame) -> None:
        """Append rows that are known to be new."""
        date_cols = self._calendar()
        df = df.withColumns(date_cols)
        partition_cols = [*self.folders, next(iter(date_cols))]
        sort_cols = [*self.folders, *date_cols, *self.sort_by]
        if self.sort_by:
            # Range partitioning spreads a skewed key across tasks while keeping duplicates in one partition.
            df = df.repartitionByRange(*sort_cols).dropDuplicates(sort_cols)
        elif not self.in_place:
            df = repartition_for_write(df, partition_cols)
        store.append(self.name, df.sortWithinPartitions(*sort_cols), partition_cols)

    def append_new(self, store: TableStore, df: DataFrame) -> None:
        """Append rows idempotently: a rerun adds nothing, and a resumed run adds only the missing rows."""
        self.append(store, self.lacking(store, df))


class MonthlyTable(DailyTable):
    """A :class:`DailyTable` partitioned by ``month``, so that a long time range produces few files.

    Files are sorted by the ``day`` column, whose statistics let readers skip the other days.
    """

    def _calendar(self) -> dict[str, Column]:
        day = super()._calendar()[self.day]
        return {"month": (day / 100).cast("int"), self.day: day}


AUDIT_TABLE = MonthlyTable("audit", ("origin", "entry_id"), "sk")
EVENTS = MonthlyTable(
    EVENT_TABLE, tuple(EVENT_OFFSET), "arrived_at", sort_by=("key", *EVENT_OFFSET)
)
# Named after the input table, so that an output directory can be the data directory of a billing job.
ORDER_LOG_TABLE = DailyTable(
    "order_log.parquet",
    ("origin", "source_id"),
    "currenttimestamp",
    ("log_type",),
    "ingestion_yyyymmdd",
)


def append_log(store: TableStore, df: DataFrame, origin: str) -> None:
    """Append the log rows whose ``source_id`` is not stored yet for ``origin`` ('call' or 'feed')."""
    ORDER_LOG_TABLE.append_new(
        store,
        encode_log_type(
            df.select(*TABLES["order_log"], F.lit(origin).alias("origin"), "source_id")
        ),
    )


def read_log(store: TableStore, origin: str) -> DataFrame:
    """Read the stored log rows for one origin, including their ``source_id``."""
    df = store.read(
        ORDER_LOG_TABLE.name,
        to_ddl(
            TABLES["order_log"]
            | OTHER_TYPE
            | dict.fromkeys(ORDER_LOG_TABLE.identity, "string")
        ),
    )
    return decode_log_type(df.where(F.col("origin") == origin)).drop("origin")
