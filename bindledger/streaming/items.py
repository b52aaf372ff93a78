"""Incremental updates to quote items and agency charges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import day_number, month_number, parse_us_date
from bindledger.functions.money import MONEY, or_zero
from bindledger.operators.intake import ITEM_KEY
from bindledger.operators.items import ITEM_VALUE_COLUMNS, merge_action
from bindledger.operators.ledger import (
    AGENCY_MONTH_KEY,
    changes_from_saves,
    get_opening_totals,
)
from bindledger.operators.relational import join_lookup, max_row_per_key
from bindledger.session import run_concurrently
from bindledger.sources.current import IncrementalTable
from bindledger.sources.state import KeyedState, StateUpdate, Transform
from bindledger.sources.store import TableStore
from bindledger.sources.trail import MonthlyTable
from bindledger.sources.workspace import stage

QUOTE_ITEMS = "quote_items"
ITEM_CHANGES = MonthlyTable("item_changes", ("request_id",), "received_at")
ITEMS_PER_PARTITION = 250_000

_KEY = ["pk", "sk"]
_PARTITIONS_PER_DAY = 10**7


def _item_partition(day: Column, item_count: int) -> Column:
    """Build a partition ID from a yyyymmdd ``day`` and a hash bucket, with ``item_count`` setting the bucket count."""
    bucket = F.pmod(F.xxhash64(*_KEY), F.lit(1 + item_count // ITEMS_PER_PARTITION))
    return or_zero(day).cast("long") * _PARTITIONS_PER_DAY + bucket


def _prepare_initial_items(items: DataFrame) -> DataFrame:
    """Assign the initial items to partitions by first order month and add their merge metadata."""
    first_order_date = parse_us_date(
        F.get_json_object("payload", "$.billing.firstOrderDate")
    )
    partition_id = _item_partition(month_number(first_order_date) * 100, items.count())
    return items.withColumn("shelf", partition_id).selectExpr(
        "*", "-1 AS batch", "0L AS saves", "true AS was_stored"
    )


def _new_item_partition(last_day: int, save_count: int) -> Column:
    """Partition new items by the batch's last day, or by month if they were received in an earlier month."""
    return _item_partition(
        F.least(F.lit(last_day), month_number("received_at") * 100 + 31), save_count
    )


def _first_partition_agg() -> Column:
    """Return an aggregate of an item's first ``batch`` and the partition (``shelf``) assigned in that batch."""
    return F.min(F.struct(F.col("batch").cast("long").alias("batch"), "shelf"))


def _merge_items(parts: DataFrame) -> DataFrame:
    """Merge rows by item key, keeping the latest values and summing saves and charges.

    Initial items have no timestamp, so any save takes precedence over them.
    """
    merged = max_row_per_key(
        parts,
        _KEY,
        [
            "last_saved_at",
            "request_id",
            *(name for name in ITEM_VALUE_COLUMNS if name != "totalcharge"),
        ],
        saves=F.sum("saves"),
        totalcharge=F.sum("totalcharge").cast(MONEY),
        was_stored=F.max("was_stored"),
        first=_first_partition_agg(),
    )
    action = merge_action(F.col("was_stored"), F.col("saves") > 0).alias("merge_action")
    metadata_columns = ("last_saved_at", "request_id", "was_stored")
    return merged.select(
        *_KEY, action, "saves", *ITEM_VALUE_COLUMNS, *metadata_columns, "first.shelf"
    )


def _sum_charges(charges: DataFrame) -> DataFrame:
    return charges.groupBy(*AGENCY_MONTH_KEY).agg(
        F.sum("charged").cast(MONEY).alias("charged")
    )


def _to_item_deltas(saves: DataFrame) -> DataFrame:
    """Convert each save to a delta row for its item."""
    delta_columns = {
        "totalcharge": F.col("currentrequestcharge"),
        "last_saved_at": F.col("received_at"),
    }
    return saves.withColumns(
        delta_columns | {"saves": F.lit(1), "was_stored": F.lit(False)}
    )


def _compute_incremental_changes(
    saves: DataFrame, save_count: int, item_totals: DataFrame, agency_charges: DataFrame
) -> DataFrame:
    """Build change records for ``saves``, continuing from the previous item totals and agency charges."""
    changes = join_lookup(
        changes_from_saves(saves, get_opening_totals(item_totals), save_count),
        agency_charges,
        AGENCY_MONTH_KEY,
    )
    running_charge = (F.col("charge") + or_zero("charged")).cast(MONEY)
    return (
        join_lookup(changes, item_totals.selectExpr(*_KEY, "shelf AS shelved"), _KEY)
        .withColumns(
            {"charge": running_charge, "shelf": F.coalesce("shelved", "shelf")}
        )
        .drop("charged", "shelved")
    )


class ItemTable:
    """Maintain the ``quote_items`` table, with one row per key, and emit a change record for each save.

    Running totals are stored separately from the payloads, in state created by ``state_factory``. That state
    also holds each item's maximum for each of ``tracked_columns``. A late-arriving save adds to
    ``totalcharge`` but never overwrites newer state. Running charges are as of the time a save is processed.

    Items are partitioned by age (``shelf``) and never change partition. A batch rewrites only the
    partitions that contain its items, which are usually the most recent ones.
    """

    def __init__(
        self,
        store: TableStore,
        state_factory: Callable[[str, Sequence[str], Transform], KeyedState],
        tracked_columns: Sequence[str] = (),
    ) -> None:
        self._tracked = tracked_columns
        self._items = IncrementalTable(store, QUOTE_ITEMS, _merge_items, "shelf", _KEY)
        self._totals = state_factory("item_totals", _KEY, self._merge_totals)
        self._agencies = state_factory("agency_charges", AGENCY_MONTH_KEY, _sum_charges)

    def _merge_totals(self, parts: DataFrame) -> DataFrame:
        totals = parts.groupBy(_KEY).agg(
            _first_partition_agg().alias("first"),
            F.sum("totalcharge").cast(MONEY).alias("totalcharge"),
            *(F.max(name).alias(name) for name in self._tracked),
        )
        return totals.select(*_KEY, "first.*", "totalcharge", *self._tracked)

    def apply(
        self,
        batch_id: int,
        saves: DataFrame,
        initial_items: DataFrame,
        on_changes: Callable[[DataFrame], None] = lambda changes: None,
        on_totals: Callable[[StateUpdate], None] | None = None,
    ) -> None:
        """Upsert a staged batch of priced saves and pass their INSERT or MODIFY records to ``on_changes``.

        ``on_totals`` receives the state update for the totals of the batch's items. ``initial_items`` is
        loaded with the first batch and is not read again.
        """
        spark = saves.sparkSession
        prepared_items, (last_day, save_count) = run_concurrently(
            spark,
            lambda: None if batch_id else _prepare_initial_items(initial_items),
            saves.agg(or_zero(day_number(F.max("received_at"))), F.count("*")).first,
        )

        def with_initial_items(df: DataFrame) -> DataFrame:
            return (
                df
                if batch_id
                else df.unionByName(prepared_items, allowMissingColumns=True)
            )

        saves = saves.withColumns(dict(zip(_KEY, map(F.col, ITEM_KEY)))).withColumns(
            {
                "shelf": _new_item_partition(last_day, save_count),
                "batch": F.lit(batch_id).cast("long"),
            }
        )
        update_totals = self._totals.revise_staged if on_totals else self._totals.revise
        item_totals, agency_charges = run_concurrently(
            spark,
            lambda: update_totals(batch_id, with_initial_items(_to_item_deltas(saves))),
            lambda: self._agencies.revise(
                batch_id, saves.withColumnRenamed("currentrequestcharge", "charged")
            ),
        )

        def write_changes() -> None:
            if batch_id:
                changes = _compute_incremental_changes(
                    saves, save_count, item_totals.before, agency_charges.before
                )
            else:
                changes = changes_from_saves(
                    saves, get_opening_totals(prepared_items), save_count
                )
            changes = stage(changes.drop(*self._tracked), "changes")
            deltas = with_initial_items(_to_item_deltas(changes))
            run_concurrently(
                spark,
                lambda: self._items.add(batch_id, deltas),
                lambda: on_changes(changes),
            )

        run_concurrently(
            spark,
            write_changes,
            item_totals.save,
            agency_charges.save,
            lambda: on_totals(item_totals) if on_totals else None,
        )

    def read(self) -> DataFrame:
        """Return the current items. ``merge_action`` and ``saves`` describe changes since the initial load."""
        return self._items.read().drop("request_id", "was_stored", "shelf")
