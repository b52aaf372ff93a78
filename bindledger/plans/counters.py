"""Jobs for the order and bind counters shown to agencies during a month."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.operators import counters
from bindledger.operators.counters import COUNT_COLUMNS
from bindledger.operators.events import has_quote_key, read_events
from bindledger.operators.intake import ITEM_KEY
from bindledger.session import run_concurrently
from bindledger.sources.counter_store import (
    MAX_PUSHED_KEYS,
    CounterStore,
    point_lookup_options,
    build_key_prefilter,
)
from bindledger.sources.current import IncrementalTable, build_signed_deltas
from bindledger.sources.schemas import EVENT_OFFSET
from bindledger.sources.state import BucketedState
from bindledger.sources.store import StepLog, TableStore
from bindledger.sources.tables import read_table, ingest_table
from bindledger.sources.trail import MonthlyTable

COUNTED_EVENTS = MonthlyTable(
    "counted_events", tuple(EVENT_OFFSET), "arrived_at", ("usable",)
)
# Lookups for one agency's counters, with both well-formed and malformed keys.
DEFAULT_LOOKUPS = tuple(
    product(("MVR", "CLUE"), ("9", "09", "11"), ("2023",), ("00000417", "417"))
)


def counter_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stored counters with each quote's latest published event.

    The first run seeds ``merged_counters`` from the stored counters; later runs are incremental.
    ``counted_events`` records every ingested event, so none is counted twice. Events without a
    quote key are quarantined, with their raw JSON, in the ``usable=false`` partition.
    """
    store = TableStore(spark, output_dir)
    merged = IncrementalTable(
        store, "merged_counters", counters.add_to_counters, "order_month"
    )
    store.claim("counter_upsert", merged.name)
    quote_state = BucketedState(store, "counted_quotes", ITEM_KEY, counters.last_states)

    def update_counters(events: DataFrame, step: int) -> None:
        *states, save_state = quote_state.revise(step, events.where("usable"))
        deltas = build_signed_deltas(
            *map(counters.as_keyed_counts, states),
            ["order_month", "pk", "sk"],
            COUNT_COLUMNS,
        )
        updates = deltas.withColumnsRenamed(counters.INCREMENT_COLUMNS)
        if step == 0:
            initial_counters = counters.prepare_initial_counters(
                ingest_table(store, data_dir, "producer_counters")
            )
            updates = updates.unionByName(initial_counters, allowMissingColumns=True)
        run_concurrently(spark, save_state, lambda: merged.add(step, updates))

    def process_batch(events: DataFrame, step: int) -> None:
        run_concurrently(
            spark,
            lambda: update_counters(events, step),
            lambda: COUNTED_EVENTS.append_new(store, events),
        )

    step_log = StepLog(store, "counter_upsert", process_batch)
    step_log.resume()
    new_events = read_events(
        COUNTED_EVENTS.lacking(store, ingest_table(store, data_dir, "producer_events"))
    )
    unkeyed_json = F.when(~has_quote_key(), F.col("event_json")).alias("event_json")
    step_log.take(
        new_events.select(
            *ITEM_KEY,
            *counters.COUNTED_STATE_COLUMNS,
            unkeyed_json,
            has_quote_key().alias("usable"),
        )
    )
    return merged.read().select("pk", "sk", "merge_action", *COUNT_COLUMNS, "bindratio")


def rebuild_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all counters from the full order log.

    The table is written to the ``rebuilt`` directory, which lookups can use as ``counters_dir``.
    """
    rebuilt = counters.counters_from_log(read_table(spark, data_dir, "order_log"))
    return TableStore(spark, output_dir).replace(
        "rebuilt/producer_counters.parquet", rebuilt, **point_lookup_options()
    )


def bind_ratio_lookup(
    spark: SparkSession, data_dir: str, counters_dir: str | None = None
) -> DataFrame:
    """Resolve all bind-ratio lookups in bulk from the stored values, without recomputing them.

    If there are only a few lookups, their keys are pushed down to the counter table scan.
    """
    lookups = read_table(spark, data_dir, "ratio_lookups")
    keys = (
        counters.extract_lookup_keys(lookups)
        .select("pk", "sk")
        .take(MAX_PUSHED_KEYS + 1)
    )
    stored_counters = read_table(spark, counters_dir or data_dir, "producer_counters")
    return counters.look_up_counters(
        lookups, stored_counters.where(build_key_prefilter(keys))
    )


def counter_point_read(
    spark: SparkSession,
    data_dir: str,
    calls: Sequence[Sequence[str | None]] = DEFAULT_LOOKUPS,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Resolve a few bind-ratio lookups with one point read per key.

    Each entry in ``calls`` is four strings: report type, order month, order year and producer code.
    Results come only from ``counter_store``, which is loaded from the counters only if it is missing
    or ``refresh`` is set.
    """
    store = CounterStore(spark, output_dir)
    if refresh or not store.is_filled():
        store.refresh(ingest_table(store, data_dir, "producer_counters"))
    return store.answer(calls)


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause of each bind-ratio lookup miss and the counter key that was likely intended."""
    stored_counters = read_table(spark, data_dir, "producer_counters")
    return counters.diagnose_lookup_misses(
        read_table(spark, data_dir, "ratio_lookups"), stored_counters
    )
