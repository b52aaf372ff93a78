"""Consumers of the published events."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bindledger.functions.dates import month_number, seconds_between, utc_time
from bindledger.functions.money import MONEY, or_zero
from bindledger.functions.text import is_filled, or_empty, parse_number
from bindledger.operators.bills import DEFAULT_THRESHOLD
from bindledger.operators.counters import (
    COUNTED_STATE_COLUMNS,
    COUNT_COLUMNS,
    as_counts,
    as_keyed_counts,
    last_states,
    with_bind_ratio,
)
from bindledger.operators.events import EVENT_ORDER, has_quote_key, read_events
from bindledger.operators.intake import BILLING, ITEM_KEY
from bindledger.operators.ledger import AGENCY_MONTH_KEY
from bindledger.operators.relational import min_row_per_key
from bindledger.sources.schemas import EVENT_OFFSET, to_ddl
from bindledger.sources.store import TableStore
from bindledger.streaming.runner import (
    FIRST,
    Consumer,
    TriggerConfig,
    StreamJob,
    await_consumers,
)
from bindledger.streaming.totals import TotalsTable

MAX_AGE_SECONDS = 86_400
# Named after the input table, so that lookups can read their counters from an output directory.
LOOKUP_COUNTERS = "producer_counters.parquet"

_CONSUMED_TABLE = "consumed_events"
_CONSUMED_COLUMNS = {
    **EVENT_OFFSET,
    "partition_key": "string",
    "age_seconds": "double",
    "quoteid": "string",
    "reporttype": "string",
    "correlationid": "string",
    "arrived_at": "timestamp_ntz",
    "event_json": "string",
    "fresh": "boolean",
}

logger = logging.getLogger(__name__)


def start_fresh_consumer(
    job: StreamJob, start: str, max_age_seconds: int, clock: str | None = None
) -> Consumer:
    """Start a consumer that stores events with a ``fresh`` flag. Events stale at read time get a null payload."""
    age = seconds_between("arrived_at", F.coalesce("read_at", utc_time(clock)))
    is_fresh = age <= max_age_seconds
    consumed_events = read_events(
        job.subscribe(_CONSUMED_TABLE, "producer_events", start)
    ).withColumns(
        {
            "age_seconds": age.cast("double"),
            "event_json": F.when(is_fresh, F.col("event_json")),
            "fresh": is_fresh,
        }
    )
    observed_events = consumed_events.select(*_CONSUMED_COLUMNS).observe(
        "freshness", F.expr("count_if(NOT fresh) AS too_old")
    )
    return job.to_table(_CONSUMED_TABLE, observed_events, ["fresh"])


def read_consumed(store: TableStore) -> DataFrame:
    """Read the events written by :func:`start_fresh_consumer`."""
    return store.read(_CONSUMED_TABLE, to_ddl(_CONSUMED_COLUMNS))


def stream_fresh_events(
    spark: SparkSession,
    data_dir: str,
    max_age_seconds: int = MAX_AGE_SECONDS,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    start: str = FIRST,
    clock: str | None = None,
) -> DataFrame:
    """Consume the events, and return those within the maximum age at read time.

    Stale events are counted as ``too_old`` in each batch's progress report, and stored without their
    payload under ``consumed_events/fresh=false``. ``start`` is 'first', 'latest' or a UTC timestamp.
    Events published by a job have no ``read_at``. Their read time is the UTC timestamp ``clock`` or, by
    default, their micro-batch's processing time. Their ``sequence_number`` is only the first part of their
    offset; the stored table has the full offset.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    await_consumers(start_fresh_consumer(job, start, max_age_seconds, clock))
    consumed_events = read_consumed(job.store)
    logger.info(
        "%d events were too old when read.", consumed_events.where("NOT fresh").count()
    )
    return consumed_events.where("fresh").drop(
        "record_index", "request_id", "arrived_at", "event_json", "fresh"
    )


def _extract_quote_states(events: DataFrame) -> DataFrame:
    return (
        read_events(events)
        .where(has_quote_key())
        .select(*ITEM_KEY, *COUNTED_STATE_COLUMNS)
    )


def lookup_counters(store: TableStore) -> TotalsTable:
    """Return the counters table with the schema that lookups expect."""
    keys = ["pk", "sk", "order_month"]
    return TotalsTable(
        store,
        LOOKUP_COUNTERS,
        keys,
        COUNT_COLUMNS,
        "order_month",
        as_keyed_counts,
        with_bind_ratio,
    )


def start_counting(
    job: StreamJob, counters: TotalsTable, events: DataFrame
) -> Consumer:
    """Start a consumer that counts each quote by its latest event, from a stream of raw or parsed events.

    An event can unbind a quote or move it to another agency or month, so the quote's previous state
    is retracted from its counter before the new state is added.
    """
    consumer_name = counters.table.name.removesuffix(".parquet")
    quote_state = job.keep_state(f"{consumer_name}_quotes", ITEM_KEY, last_states)
    parse = _extract_quote_states if "event_json" in events.columns else None
    return job.for_each_batch(
        consumer_name, events, partial(counters.follow, quote_state), parse
    )


def stream_producer_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    start: str = FIRST,
) -> DataFrame:
    """Maintain each agency's order count, bind count and bind ratio in the ``counters`` table.

    ``start`` is 'first', 'latest' or a UTC timestamp.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_producer_counters", "counters")
    counters = TotalsTable(
        job.store,
        "counters",
        AGENCY_MONTH_KEY,
        COUNT_COLUMNS,
        "order_month",
        as_counts,
        with_bind_ratio,
    )
    await_consumers(
        start_counting(
            job, counters, job.subscribe("counters", "producer_events", start)
        )
    )
    return counters.table.read()


_SAVE_DEDUP_KEY = ("correlationid", "uncorrelated_event")


def _extract_charges(events: DataFrame) -> DataFrame:
    billing_events = read_events(events).where(BILLING.exists())
    return billing_events.select(
        "correlationid",
        F.when(~is_filled("correlationid"), F.struct(*EVENT_OFFSET)).alias(
            "uncorrelated_event"
        ),
        *EVENT_ORDER,
        "producercode",
        or_empty("reporttype").alias("reporttype"),
        or_zero(parse_number(BILLING.text("currentRequestCharge"), MONEY)).alias(
            "spend"
        ),
    )


def _deduplicate_saves(events: DataFrame) -> DataFrame:
    return min_row_per_key(
        events, _SAVE_DEDUP_KEY, [*EVENT_ORDER, "producercode", "reporttype", "spend"]
    )


def _to_spend_rows(saves: DataFrame) -> DataFrame:
    return saves.selectExpr(
        "*", "date(arrived_at) AS spend_day", "1L AS saves"
    ).withColumn("spend_month", month_number("spend_day"))


def stream_daily_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each agency's spend per day in the ``daily_spend`` table.

    Events that share a correlation ID are deduplicated into one save, counted on the earliest event's day.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_daily_spend", "daily_spend")
    group_keys = ["spend_month", "spend_day", "producercode", "reporttype"]
    totals = TotalsTable(
        job.store,
        "daily_spend",
        group_keys,
        ["saves", "spend"],
        "spend_month",
        _to_spend_rows,
    )
    update_totals = partial(
        totals.follow, job.keep_state("saves", _SAVE_DEDUP_KEY, _deduplicate_saves)
    )
    await_consumers(
        job.for_each_batch(
            "daily_spend",
            job.follow("producer_events"),
            update_totals,
            _extract_charges,
        )
    )
    return totals.table.read().drop("spend_month")


def _get_end_of_day_states(events: DataFrame) -> DataFrame:
    return last_states(events, [*ITEM_KEY, "alert_day"])


def _compute_daily_count_deltas(states: DataFrame) -> DataFrame:
    """Emit deltas that add each state to its counter on its own day and retract it on the next state's day."""
    next_day = F.lead("alert_day").over(
        Window.partitionBy(*ITEM_KEY).orderBy("alert_day")
    )
    return (
        as_counts(states.withColumn("next_day", next_day))
        .selectExpr(
            *AGENCY_MONTH_KEY,
            *COUNT_COLUMNS,
            "stack(2, alert_day, 1, next_day, -1) AS (day, sign)",
        )
        .where("day IS NOT NULL")
        .selectExpr(
            *AGENCY_MONTH_KEY,
            "day AS alert_day",
            *(f"{name} * sign AS {name}" for name in COUNT_COLUMNS),
        )
    )


def _find_threshold_crossings(daily_changes: DataFrame, threshold: int) -> DataFrame:
    day_window = Window.partitionBy(*AGENCY_MONTH_KEY).orderBy("alert_day")
    running_totals = daily_changes.withColumns(
        {name: F.sum(name).over(day_window) for name in COUNT_COLUMNS}
    )
    at_risk = F.coalesce(F.col("bindratio") < threshold, F.lit(False))
    return (
        with_bind_ratio(running_totals)
        .withColumns(
            {
                "at_risk": at_risk,
                "was_at_risk": F.lag(at_risk, 1, False).over(day_window),
            }
        )
        .where("at_risk != was_at_risk")
        .selectExpr(
            *AGENCY_MONTH_KEY,
            "alert_day",
            "if(at_risk, 'at_risk', 'cleared') AS alert",
            *COUNT_COLUMNS,
            "bindratio",
        )
    )


def stream_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the ``alerts`` table of days on which a counter's bind ratio crossed the billing threshold.

    A late event corrects the alerts from its own day onward. Alerts are derived from the
    ``counter_changes`` table, which holds each counter's daily deltas.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_threshold_alerts", "counter_changes", "alerts")
    daily_deltas = TotalsTable(
        job.store,
        "counter_changes",
        [*AGENCY_MONTH_KEY, "alert_day"],
        COUNT_COLUMNS,
        "order_month",
        _compute_daily_count_deltas,
        views={"alerts": partial(_find_threshold_crossings, threshold=threshold)},
    )

    def parse_events(events: DataFrame) -> DataFrame:
        return _extract_quote_states(events).withColumn(
            "alert_day", F.col("arrived_at").cast("date")
        )

    # The state holds at most one row per quote per calendar day.
    update_alerts = partial(
        daily_deltas.follow,
        job.keep_state("quote_days", ITEM_KEY, _get_end_of_day_states),
    )
    await_consumers(
        job.for_each_batch(
            "alerts", job.follow("producer_events"), update_alerts, parse_events
        )
    )
    return daily_deltas.table.read("alerts")
