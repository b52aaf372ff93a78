"""Live order and bind counters per report type, order month and agency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.keys import counter_pk, counter_sk, normalize_producer_code
from bindledger.functions.money import bind_ratio, or_zero, total
from bindledger.functions.text import is_filled, get_parameter
from bindledger.operators.cycles import with_order_month
from bindledger.operators.events import EVENT_ORDER
from bindledger.operators.intake import ITEM_KEY
from bindledger.operators.items import merge_action
from bindledger.operators.ledger import AGENCY_MONTH_KEY
from bindledger.operators.quotes import fill_billing_defaults, save_time_ranking
from bindledger.operators.relational import max_row_per_key

LOOKUP_PARAMETERS = ("reporttype", "ordermonth", "orderyear", "producercode")
COUNT_COLUMNS = ("ordercounter", "bindcounter")
# Columns holding the increments that events apply to a stored counter.
INCREMENT_COLUMNS = {name: f"added_{name}" for name in COUNT_COLUMNS}
# Event columns needed to compute the counters, in addition to the item key.
COUNTED_STATE_COLUMNS = (*EVENT_ORDER, "producercode", "order_month", "bound")


def last_states(events: DataFrame, keys: Sequence[str] = ITEM_KEY) -> DataFrame:
    """Return the latest event per quote and report type. Earlier events are not counted."""
    return max_row_per_key(events, keys, COUNTED_STATE_COLUMNS)


def as_counts(states: DataFrame) -> DataFrame:
    """Add each quote's order and bind counts, dropping quotes without an order month."""
    counts = {
        "ordercounter": F.expr("1L"),
        "bindcounter": F.col("bound").cast("bigint"),
    }
    return states.where("order_month IS NOT NULL").withColumns(counts)


def with_bind_ratio(counters: DataFrame) -> DataFrame:
    """Add ``bindratio``, which is null for an empty counter."""
    return counters.withColumn("bindratio", bind_ratio("bindcounter", "ordercounter"))


def counter_key(report_type: Column | str) -> list[Column]:
    """Build the counter's ``pk`` and ``sk`` for a row's ``order_month`` and ``producercode``."""
    order_month = F.col("order_month")
    sort_key = counter_sk(order_month % 100, F.floor(order_month / 100), "producercode")
    return [counter_pk(report_type).alias("pk"), sort_key.alias("sk")]


def counters_from_states(states: DataFrame) -> DataFrame:
    """Aggregate quote states into a counter table with the same keys as the stored counters."""
    counts_df = (
        as_counts(states)
        .groupBy(*AGENCY_MONTH_KEY)
        .agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))
    )
    return with_bind_ratio(counts_df.select(*counter_key("reporttype"), *COUNT_COLUMNS))


def counters_from_log(log_df: DataFrame) -> DataFrame:
    """Compute counters from the full log, using each quote's latest row that has an order date."""
    valid_df = fill_billing_defaults(
        log_df.where(is_filled("quoteid") & F.isnotnull("firstorderdate"))
    )
    ranking = [*save_time_ranking(), "policynumber", "producercode", "firstorderdate"]
    latest_df = with_order_month(
        max_row_per_key(valid_df, ["log_type", "quoteid"], ranking)
    )
    return counters_from_states(
        latest_df.withColumns(
            {"reporttype": F.upper("log_type"), "bound": is_filled("policynumber")}
        )
    )


def as_keyed_counts(states: DataFrame) -> DataFrame:
    """Return each quote's order and bind counts with the counter key used by lookups."""
    return as_counts(states).select(
        *counter_key("reporttype"), "order_month", *COUNT_COLUMNS
    )


def prepare_initial_counters(stored_counters: DataFrame) -> DataFrame:
    """Prepare stored counters for :func:`add_to_counters`. Keys without a month get ``order_month`` 0."""
    month, year = (
        F.regexp_extract(
            "sk", r"\AOrderMonth#(\d\d?)#OrderYear#(\d{1,4})#", group_index
        ).try_cast("int")
        for group_index in (1, 2)
    )
    opening = F.struct(*COUNT_COLUMNS, "bindratio").alias("opening")
    return stored_counters.select(
        "pk", "sk", or_zero(year * 100 + month).alias("order_month"), opening
    )


def add_to_counters(rows: DataFrame) -> DataFrame:
    """Add each counter's summed ``INCREMENT_COLUMNS`` to its ``opening`` counts.

    Counters with no added orders keep their stored values.
    """
    sums = (total(name).alias(name) for name in INCREMENT_COLUMNS.values())
    aggregated_df = rows.groupBy("order_month", "pk", "sk").agg(
        F.max("opening").alias("opening"), *sums
    )
    is_changed = F.col(INCREMENT_COLUMNS["ordercounter"]) != 0
    opening = F.col("opening")
    updates = {
        name: or_zero(opening[name]) + F.col(increment)
        for name, increment in INCREMENT_COLUMNS.items()
    }
    updates["bindratio"] = bind_ratio(updates["bindcounter"], updates["ordercounter"])
    return aggregated_df.where(opening.isNotNull() | is_changed).select(
        "pk",
        "sk",
        merge_action(opening.isNotNull(), is_changed).alias("merge_action"),
        *(
            F.when(is_changed, value).otherwise(opening[name]).alias(name)
            for name, value in updates.items()
        ),
        "opening",
        *INCREMENT_COLUMNS.values(),
        "order_month",
    )


def _build_lookup_key(
    report_type: Column, month: Column, year: Column, producer: Column
) -> list[Column]:
    return [
        counter_pk(report_type).alias("pk"),
        counter_sk(month, year, producer).alias("sk"),
    ]


def _lookup_parameters() -> list[Column]:
    return [get_parameter("params", name) for name in LOOKUP_PARAMETERS]


def get_counter(
    counters: DataFrame, report_type: str, month: int, year: int, producer: str
) -> DataFrame:
    """Return the stored counter for an agency and month, if any. The key filter is pushed down to the scan."""
    pk, sk = _build_lookup_key(*map(F.lit, (report_type, month, year, producer)))
    return counters.where((F.col("pk") == pk) & (F.col("sk") == sk))


def extract_lookup_keys(lookups: DataFrame) -> DataFrame:
    """Return (lookup_id, pk, sk) for each lookup request."""
    return lookups.select("lookup_id", *_build_lookup_key(*_lookup_parameters()))


def look_up_counters(lookups: DataFrame, counters: DataFrame) -> DataFrame:
    """Build each lookup's response from the stored counter that exactly matches its key."""
    joined_df = extract_lookup_keys(lookups).join(
        counters.withColumn("found", F.lit(True)), ["pk", "sk"], "left"
    )
    response = F.struct(
        F.col("ordercounter").alias("orderCounter"),
        F.col("bindcounter").alias("bindCounter"),
        F.col("bindratio").cast("string").alias("bindRatio"),
    )
    response_json = F.when(
        F.col("found"), F.to_json(response, {"ignoreNullFields": "false"})
    )
    return joined_df.select(
        "lookup_id",
        "pk",
        "sk",
        F.isnotnull("found").alias("found"),
        *COUNT_COLUMNS,
        "bindratio",
        response_json.alias("response_json"),
    )


def diagnose_lookup_misses(lookups: DataFrame, counters: DataFrame) -> DataFrame:
    """Return the lookups that match no counter, each with its ``cause``.

    The cause is 'misspelt' if the lookup would match the counter ``meant_pk``, ``meant_sk`` with an
    uppercase report type, an unpadded month and a normalized producer code. Otherwise it is
    'incomplete' if a parameter is missing, and 'no_counter' if not.
    """
    raw_params = report_type, month, year, producer = _lookup_parameters()
    unpadded_month = F.regexp_replace(month, r"\A0+", "")
    normalized_key = _build_lookup_key(
        F.upper(report_type), unpadded_month, year, normalize_producer_code(producer)
    )
    unmatched_df = lookups.select(
        "lookup_id",
        *_build_lookup_key(*raw_params),
        F.struct(*normalized_key).alias("meant"),
        F.array_contains(F.array(*raw_params), "").alias("incomplete"),
    ).join(counters, ["pk", "sk"], "anti")
    existing_keys = counters.selectExpr("pk AS meant_pk", "sk AS meant_sk")
    cause = (
        F.when(F.isnotnull("meant_pk"), "misspelt")
        .when(F.col("incomplete"), "incomplete")
        .otherwise("no_counter")
    )
    return unmatched_df.join(
        existing_keys, F.expr("meant.pk = meant_pk AND meant.sk = meant_sk"), "left"
    ).select("lookup_id", "pk", "sk", cause.alias("cause"), "meant_pk", "meant_sk")
