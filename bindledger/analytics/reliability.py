"""Detect lost, retried and failed saves from the API calls and the audit trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.dates import (
    interval_since_origin,
    parse_audit_time,
    seconds_between,
)
from bindledger.functions.keys import COUNTER_PREFIX, failed_report_type
from bindledger.functions.money import or_zero
from bindledger.functions.tagged import TaggedFields
from bindledger.functions.text import is_filled, or_empty
from bindledger.operators.changes import IMAGE, KEYS, OLD_IMAGE, RECORD, RECORD_ID
from bindledger.operators.intake import REQUEST_ORDER, CORRELATION_HEADER, SAVE_RESOURCE
from bindledger.operators.relational import join_lookup, max_row_per_key, shared
from bindledger.operators.sessions import sessionize, time_bucket
from bindledger.operators.timeline import Timeline, previous_row, running_aggregate
from bindledger.sources.workspace import stage


def find_retries(priced_saves: DataFrame, within_seconds: int) -> DataFrame:
    """Return saves whose body was last sent within ``within_seconds``, with the original request ID."""
    saves = priced_saves.select(
        F.unhex(F.sha2("body", 256)).alias("body_digest"),
        *REQUEST_ORDER,
        "currentrequestcharge",
    )
    seconds_since_previous = seconds_between("before.received_at", "received_at")
    is_retry = F.coalesce(seconds_since_previous <= within_seconds, F.lit(False))
    retry_chains = (
        Timeline.of(stage(saves, "saves"), ["body_digest"], REQUEST_ORDER)
        .measure(
            before=previous_row("received_at"), sent=running_aggregate(F.sum, F.lit(1))
        )
        .measure(
            original=running_aggregate(
                F.max, F.when(~is_retry, F.struct("sent", *REQUEST_ORDER))
            )
        )
    )
    return retry_chains.rows.where(is_retry).select(
        "request_id",
        F.col("original.request_id").alias("original_request_id"),
        F.expr("int(sent - original.sent + 1) AS attempt"),
        seconds_between("original.received_at", "received_at")
        .cast("double")
        .alias("delay_seconds"),
        F.col("currentrequestcharge").alias("extra_charge"),
    )


def is_replayable() -> Column:
    """Check that an audited failure has a payload to resend and a correlation ID to match in the log."""
    return F.isnotnull("payload") & is_filled("correlationid")


def lost_saves(failures: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest attempt of each replayable failure whose correlation ID is not in the log."""
    latest_attempts = max_row_per_key(
        failures.where(is_replayable()),
        ["correlationid"],
        ["sk", "pk", "event", "quoteid", "payload"],
        attempts=F.count("*"),
        first_sk=F.min("sk"),
    )
    return latest_attempts.join(
        log.select("correlationid").distinct(), "correlationid", "anti"
    ).select(
        "correlationid",
        "attempts",
        "first_sk",
        F.col("sk").alias("last_sk"),
        "event",
        failed_report_type("pk").alias("reporttype"),
        "quoteid",
        "payload",
    )


def as_save_calls(lost: DataFrame) -> DataFrame:
    """Convert lost saves to API calls, keeping their timestamps so no replay overwrites a newer save."""
    sent_at = F.coalesce(
        parse_audit_time("last_sk"), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return lost.select(
        F.concat(F.lit("replay-"), "correlationid").alias("request_id"),
        F.lit(SAVE_RESOURCE).alias("resource"),
        F.create_map(F.lit(CORRELATION_HEADER), "correlationid").alias("headers"),
        F.col("payload").alias("body"),
        sent_at.alias("received_at"),
    )


def count_deliveries(audit_log: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile published saves against the log and count the delivery outcomes per audit day."""
    published = shared(
        audit_log.where((F.col("status") == "Success") & is_filled("correlationid"))
        .groupBy("correlationid", F.col("pk").alias("quoteid"))
        .agg(F.substring(F.min("sk"), 1, len("yyyy-MM-dd")).alias("audit_day"))
    )
    log_counts = log.groupBy("correlationid", "quoteid").agg(
        F.count("*").alias("own_rows")
    )
    published_ids = published.select("correlationid").distinct()
    by_quote = shared(join_lookup(log_counts, published_ids, ["correlationid"], "semi"))
    by_save = by_quote.groupBy("correlationid").agg(F.sum("own_rows").alias("log_rows"))
    reconciled = join_lookup(
        join_lookup(published, by_quote, ["correlationid", "quoteid"]),
        by_save,
        ["correlationid"],
    )
    log_rows = or_zero("log_rows")
    return reconciled.groupBy("audit_day").agg(
        F.count("*").alias("published"),
        F.count_if(log_rows == 0).alias("missing"),
        F.count_if(log_rows == 1).alias("landed_once"),
        F.count_if(log_rows > 1).alias("landed_repeatedly"),
        F.count_if((log_rows > 0) & F.isnull("own_rows")).alias("wrong_quote"),
    )


def group_failure_incidents(
    audit_log: DataFrame, gap_seconds: int, min_failures: int
) -> DataFrame:
    """Sessionize the failures of each audit event type into incidents, with timestamps in UTC."""
    failures = audit_log.where("status = 'Failure'").select(
        or_empty("event").alias("event"),
        parse_audit_time("sk").alias("failed_at"),
        F.nullif("quoteid", F.lit("")).alias("quoteid"),
    )
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    by_quote = shared(
        failures.where("failed_at IS NOT NULL")
        .withColumns({"started_at": F.col("failed_at"), "ended_at": F.col("failed_at")})
        .groupBy(
            "event", time_bucket("failed_at", gap_seconds).alias("slot"), "quoteid"
        )
        .agg(*time_bounds, F.count("*").alias("failures"))
    )
    buckets = by_quote.groupBy("event", "slot").agg(*time_bounds)
    sessions = sessionize(buckets, ["event"], "started_at", "ended_at", gap_seconds)
    return (
        join_lookup(
            by_quote, sessions.select("event", "slot", "run"), ["event", "slot"]
        )
        .groupBy("event", "run")
        .agg(
            *time_bounds,
            F.sum("failures").alias("failures"),
            F.count_distinct("quoteid").alias("quotes"),
        )
        .where(F.col("failures") >= min_failures)
        .drop("run")
    )


def match_within_tolerance(
    publishes: DataFrame, log_rows: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Match each publish (pk, sk, correlationid, at) to log rows by correlation ID and time tolerance.

    Time buckets are as wide as the search range, so a range always covers the end of one bucket and
    the start of the next. Forward and backward running aggregates over each bucket then give the
    exact ``log_rows`` and ``first_ingestion`` without a range join.
    """
    at = F.col("at")
    tolerance = F.make_dt_interval(secs=F.lit(tolerance_seconds))

    def build_scan_key(time: Column, backward: bool) -> Column:
        return F.struct(
            time_bucket(time, 2 * tolerance_seconds).alias("slot"),
            F.lit(backward).alias("backward"),
            (
                -interval_since_origin(time)
                if backward
                else interval_since_origin(time)
            ).alias("position"),
        )

    def explode_scan_keys(upper_bound: Column, lower_bound: Column) -> Column:
        return F.inline(
            F.array(
                build_scan_key(upper_bound, False), build_scan_key(lower_bound, True)
            )
        )

    bounds = publishes.select(
        "pk",
        "sk",
        "correlationid",
        "at",
        explode_scan_keys(at + tolerance, at - tolerance),
    )
    log_counts = (
        log_rows.groupBy("correlationid", "at")
        .agg(
            F.count("*").alias("log_rows"),
            F.min("ingestion_yyyymmdd").alias("first_ingestion"),
        )
        .withColumn("slot", time_bucket("at", 2 * tolerance_seconds))
    )
    join_keys = ["correlationid", "slot"]
    candidates = join_lookup(
        log_counts, bounds.select(*join_keys).distinct(), join_keys, "semi"
    ).drop("slot")
    scan_rows = candidates.select("*", explode_scan_keys(at, at)).unionByName(
        bounds, allowMissingColumns=True
    )
    # Log rows have a null pk and sort first at equal positions, which makes both bounds inclusive.
    running_totals = Timeline.of(
        stage(scan_rows, "marks"),
        ["correlationid", "slot", "backward"],
        ["position", "pk", "sk"],
    ).measure(
        seen=running_aggregate(F.sum, "log_rows"),
        earliest=running_aggregate(F.min, "first_ingestion"),
    )
    return (
        running_totals.rows.where("pk IS NOT NULL")
        .groupBy("pk", "sk", "correlationid", F.col("at").alias("audited_at"))
        .agg(
            or_zero(F.sum("seen")).alias("log_rows"),
            F.min("earliest").alias("first_ingestion"),
        )
    )


def check_continuity(records: DataFrame, items: DataFrame) -> DataFrame:
    """Detect CDC gaps by comparing each change record with its predecessor, or else the stored item.

    ``gap`` is 'lost_remove' if an existing item is inserted, 'lost_insert' if a missing item is
    changed, 'lost_update' if the old image differs from the last known state, and null otherwise.
    Images are compared in full, ignoring attribute order. Stored items are compared by correlation
    ID and total charge. ``items`` excludes counters, so a counter's first record is not validated.
    """

    def hash_image(image: TaggedFields) -> Column:
        return F.when(image.exists(), F.xxhash64(F.to_json(image.whole())))

    changes = records.select(
        KEYS.text("PK").alias("pk"),
        KEYS.text("SK").alias("sk"),
        *RECORD_ID,
        F.col("arrived_at").cast("date").alias("arrival_day"),
        RECORD.text("eventName").alias("event_name"),
        OLD_IMAGE.string("CorrelationID").alias("old_save"),
        OLD_IMAGE.money("totalCharge").alias("old_total"),
        hash_image(OLD_IMAGE).alias("old_digest"),
        hash_image(IMAGE).alias("new_digest"),
    ).dropna(subset=["pk", "sk", "event_name"])
    with_previous = Timeline.of(
        stage(changes.distinct(), "links"), ["pk", "sk"], RECORD_ID
    ).measure(before=previous_row(*RECORD_ID, "event_name", "new_digest"))
    stored_items = items.select(
        "pk", "sk", F.struct("correlationid", "totalcharge").alias("stored")
    )
    is_first = F.isnull("before")
    is_insert = F.expr("event_name = 'INSERT'")
    item_existed = F.when(~is_first, F.expr("before.event_name != 'REMOVE'")).when(
        ~F.col("pk").startswith(COUNTER_PREFIX), F.isnotnull("stored")
    )
    old_image_differs = F.when(
        ~is_first, F.expr("old_digest != before.new_digest")
    ).otherwise(
        F.expr("old_save != stored.correlationid OR old_total != stored.totalcharge")
    )
    gap = (
        F.when(item_existed & is_insert, "lost_remove")
        .when(~item_existed & ~is_insert, "lost_insert")
        .when(old_image_differs, "lost_update")
    )
    return join_lookup(with_previous.rows, stored_items, ["pk", "sk"]).withColumn(
        "gap", gap
    )


def count_gaps(checked_records: DataFrame) -> DataFrame:
    """Count records, records with a predecessor, and gaps of each type per arrival day."""
    gap_types = ("lost_insert", "lost_update", "lost_remove")
    return checked_records.groupBy("arrival_day").agg(
        F.count("*").alias("records"),
        F.count("before").alias("compared"),
        *(
            F.count_if(F.col("gap") == gap_type).alias(gap_type)
            for gap_type in gap_types
        ),
    )
