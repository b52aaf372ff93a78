"""Skew-tolerant window functions: exact running totals and lag/lead, even for keys too large for one task.

A window puts all rows of a key into one task. A :class:`Timeline` first detects hot keys, which have
more rows than an average partition, and range-partitions them into consecutive slices. Windows then
run per slice, and the results are combined with a one-row summary of the key's other slices. Without
hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bindledger.functions.text import as_column
from bindledger.operators.relational import join_lookup
from bindledger.session import get_shuffle_partitions
from bindledger.sources.workspace import stage

MIN_HOT_KEY_ROWS = 2_000
SAMPLED_ROWS_PER_PARTITION = 200

_SLICE_COLUMN = "timeline_slice"
_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps so that it can be evaluated across slices."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """Build a cumulative ``F.sum``, ``F.max`` or ``F.min`` of ``value``, including the current row."""
    start = Window.unboundedPreceding
    return WindowMeasure(
        lambda rows: agg_func(value).over(rows.rowsBetween(start, 0)),
        lambda sort_key: agg_func(value),
        lambda summary, summary_window: agg_func(summary).over(
            summary_window.rowsBetween(start, -1)
        ),
        _COMBINERS[agg_func],
    )


def total_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """Build an ``F.sum``, ``F.max`` or ``F.min`` of ``value`` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        lambda rows: agg_func(value).over(rows.rowsBetween(*unbounded_frame)),
        lambda sort_key: agg_func(value),
        lambda summary, summary_window: agg_func(summary).over(
            summary_window.rowsBetween(*unbounded_frame)
        ),
        lambda slice_total, key_total: F.coalesce(key_total, slice_total),
    )


def _adjacent_row(
    offset_func: Callable, boundary_func: Callable, columns: Sequence[Column | str]
) -> WindowMeasure:
    row = F.struct(*columns)
    return WindowMeasure(
        lambda rows: offset_func(row).over(rows),
        lambda sort_key: boundary_func(row, sort_key),
        lambda summary, summary_window: offset_func(summary).over(summary_window),
        F.coalesce,
    )


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Build a measure that returns the previous row's ``columns`` as a struct; null on a key's first row."""
    return _adjacent_row(F.lag, F.max_by, columns)


def next_row(*columns: Column | str) -> WindowMeasure:
    """Build a measure that returns the next row's ``columns`` as a struct; null on a key's last row."""
    return _adjacent_row(F.lead, F.min_by, columns)


def _estimate_hot_key_hashes(
    rows: DataFrame, key_hash: Column, row_count: int
) -> list[int]:
    """Estimate which keys exceed the average partition size; about one per partition at most.

    Sampling only affects partitioning, never the results.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if row_count <= MIN_HOT_KEY_ROWS:
        return []
    fraction = min(1.0, SAMPLED_ROWS_PER_PARTITION * num_partitions / row_count)
    hot_key_threshold = max(MIN_HOT_KEY_ROWS, row_count / num_partitions)
    sampled = rows.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    hot_keys = (
        sampled.groupBy("key_hash")
        .count()
        .where(F.col("count") > hot_key_threshold * fraction)
    )
    return [row.key_hash for row in hot_keys.collect()]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> list[int]:
    """Return the hashes of the hot keys that a :class:`Timeline` would split into slices.

    Pass ``row_count``, if known, to avoid an extra scan.
    """
    return _estimate_hot_key_hashes(
        rows, F.xxhash64(*keys), rows.count() if row_count is None else row_count
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``, which must be unique within a key."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    sliced: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        hot: list[int] | None = None,
    ) -> Timeline:
        """Create a timeline from ``rows``. They are read more than once, so pass a scan or a staged table.

        ``hot`` is an optional precomputed result of :func:`find_hot_keys`.
        """
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        key_hash = F.xxhash64(*keys)
        hot_hashes = find_hot_keys(rows, keys) if hot is None else hot
        if not hot_hashes:
            return cls(rows, keys, order, sliced=False)
        is_hot = key_hash.isin(hot_hashes)
        range_partitioned = rows.where(is_hot).repartitionByRange(
            num_partitions, *keys, *order
        )
        # Range bounds come from a sample, so materialise the slices to keep them stable across reads.
        hot = stage(
            range_partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()),
            "slices",
        )
        frame = rows.where(~is_hot).unionByName(hot, allowMissingColumns=True)
        return cls(frame, keys, order, sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The rows with all measures added so far."""
        return self.frame.drop(_SLICE_COLUMN)

    @property
    def _groups(self) -> Sequence[str]:
        return [*self.keys, _SLICE_COLUMN] if self.sliced else self.keys

    def in_key_order(self) -> Timeline:
        """Partition by range instead of by hash, so that the output of :meth:`measure` is globally sorted."""
        num_partitions = get_shuffle_partitions(self.frame.sparkSession)
        return replace(
            self, frame=self.frame.repartitionByRange(num_partitions, *self._groups)
        )

    def where(self, condition: Column | str) -> Timeline:
        """Filter the rows; subsequent measures use only those that match."""
        return replace(self, frame=self.frame.where(as_column(condition)))

    def measure(self, **measures: WindowMeasure) -> Timeline:
        """Add a column for each measure."""
        window = Window.partitionBy(*self._groups).orderBy(*self.order)
        frame = self.frame.withColumns(
            {name: measure.within_slice(window) for name, measure in measures.items()}
        )
        return replace(
            self, frame=self._carry(frame, measures) if self.sliced else frame
        )

    def _carry(self, frame: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        carry_measures = {
            f"carried_{name}": measure for name, measure in measures.items()
        }
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        cross_slice_values = (
            self.frame.where(F.col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(
                    m.summarise_slice(sort_key).alias(name)
                    for name, m in carry_measures.items()
                )
            )
            .withColumns(
                {
                    name: m.across_slices(F.col(name), summary_window)
                    for name, m in carry_measures.items()
                }
            )
        )
        # Safe to broadcast: one row per slice boundary or hot key, at most about twice the shuffle partition count.
        joined = join_lookup(
            frame, F.broadcast(cross_slice_values), [*self.keys, _SLICE_COLUMN]
        )
        combined = {
            name: measure.combine(F.col(name), F.col(f"carried_{name}"))
            for name, measure in measures.items()
        }
        return joined.withColumns(combined).drop(*carry_measures)
