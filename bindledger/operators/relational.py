"""Relational helpers that preserve parallelism under data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.documents import (
    is_single_json_object,
    parse_in_envelope,
    quote_fractions,
)


def _select_extreme_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_columns = [column.alias(name) for name, column in aggregates.items()]
    grouped_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order_by)).alias("kept"), *agg_columns
    )
    return grouped_df.selectExpr(*keys, "kept.*", *aggregates)


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-ranked row per key. Nulls rank lowest.

    Uses an aggregate rather than a window, so each task partially aggregates before the shuffle.
    Additional ``aggregates`` are computed over all of the key's rows in the same pass.
    """
    return _select_extreme_per_key(F.max, rows, keys, order_by, aggregates)


def min_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the ``order_by`` columns of the lowest-ranked row per key. See :func:`max_row_per_key`."""
    return _select_extreme_per_key(F.min, rows, keys, order_by, aggregates)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which must have one row per join key, using null-safe equality.

    Adaptive query execution broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits
    the skewed partitions of ``rows``. Skew handling only applies to a join of two plain shuffles, not
    one that reuses an aggregate's partitioning; the null-safe condition forces both sides to reshuffle.
    """
    key_aliases = {key: f"attached_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    With an ordinary column, predicate pushdown would duplicate the expression in downstream filters.
    The output of a generator is never inlined.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(columns_struct)))


def shared(rows: DataFrame) -> DataFrame:
    """Enable exchange reuse for an aggregate used twice in a query, so its input is scanned and shuffled once.

    Spark reuses a shuffle only for identical subplans. The generator acts as an optimization barrier
    that stops each consumer's filters and column pruning from making the subplans differ.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def with_parsed_json(
    rows: DataFrame, json_column: str, verbatim_numbers: bool = True
) -> DataFrame:
    """Parse ``json_column`` into ``document``, which is null unless the text is a single strict JSON object.

    The object is nested under ``ENVELOPE_ROOT``. With ``verbatim_numbers``, fractional numbers are
    preserved as their original text.
    """
    text = F.col(json_column)
    checksum = F.xxhash64(text)
    parsed_df = rows.withColumn(
        "envelope",
        parse_in_envelope(
            quote_fractions(text) if verbatim_numbers else text, checksum
        ),
    )
    envelope = F.col("envelope")
    document = F.when(is_single_json_object(envelope, text, checksum), envelope)
    return with_columns_evaluated_once(parsed_df, document=document).drop("envelope")


def with_subtotals(
    detail_df: DataFrame, levels: Mapping[str, object], aggregates: Sequence[Column]
) -> DataFrame:
    """Roll up the aggregated rows of ``detail_df`` by ``levels``, listed outermost first.

    ``depth`` is the number of levels a row is grouped by; rolled-up levels hold their placeholder
    from ``levels``. The grand total row is returned even when the input is empty.
    """
    detail_df = shared(detail_df)
    level_names = list(levels)
    rollup_dfs = []
    for depth in range(len(level_names) + 1):
        placeholders = {name: F.lit(levels[name]) for name in level_names[depth:]}
        totals_df = detail_df.groupBy(*level_names[:depth]).agg(*aggregates)
        rollup_dfs.append(
            totals_df.withColumns({"depth": F.lit(depth), **placeholders})
        )
    return reduce(lambda left_df, right_df: left_df.unionByName(right_df), rollup_dfs)
