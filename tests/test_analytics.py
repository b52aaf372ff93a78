"""Test reports against hand-computed results and check invariants across jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bindledger.analytics.agencies import compute_bind_shortfalls
from bindledger.catalog import JOBS
from bindledger.functions.amounts import to_amount
from bindledger.functions.money import bind_ratio
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    NOON,
    to_multiset,
    batch,
    event,
    image,
    log_row,
    record,
    save,
    write_tables,
)

CYCLE_COLUMNS = ("log_type", "order_month")
TICK = timedelta(microseconds=1)


def seconds(count):
    return timedelta(seconds=count)


def test_billing_is_unaffected_by_duplicate_and_reordered_log_rows(
    spark, odd_dir, tmp_path
):
    rows = generate_edge_case_tables()["order_log"]
    reordered_dir = write_tables(tmp_path, order_log=rows[::-1] + rows[::2])
    for name in ("transaction_report", "billing_backfill"):
        assert to_multiset(JOBS[name](spark, reordered_dir)) == to_multiset(
            JOBS[name](spark, odd_dir)
        )


@pytest.mark.parametrize("threshold", [20, 75])
def test_threshold_sweep_and_quote_charges_reconcile_with_billing(
    spark, odd_dir, threshold
):
    def rounded_sum(column):
        return F.bround(F.sum(F.col(column).cast("decimal(18,4)")), 2)

    bills_df = JOBS["billing_backfill"](spark, odd_dir, threshold)
    sweep_df = JOBS["threshold_sweep"](spark, odd_dir).where(
        F.col("threshold") == threshold
    )
    assert to_multiset(
        sweep_df.groupBy(*CYCLE_COLUMNS).agg(rounded_sum("totalamount"))
    ) == to_multiset(bills_df.groupBy(*CYCLE_COLUMNS).agg(rounded_sum("totalamount")))
    charges_df = JOBS["quote_charges"](spark, odd_dir, threshold)
    assert to_multiset(
        charges_df.groupBy(*CYCLE_COLUMNS, "producercode").agg(rounded_sum("amount"))
    ) == to_multiset(
        bills_df.groupBy(*CYCLE_COLUMNS, "producercode").agg(rounded_sum("totalamount"))
    )


@pytest.mark.parametrize("threshold", [1, 13, 50, 58, 100])
def test_shortfall_is_minimum_binds_to_reach_threshold(spark, threshold):
    bills_df = spark.range(1, 601).selectExpr(
        "'mvr' AS log_type",
        "202301 AS order_month",
        "'A' AS producercode",
        "id AS quotes",
        "0 AS binds",
    )
    bills_df = bills_df.withColumns(
        {
            "ratio": bind_ratio("binds", "quotes"),
            "billed": F.lit(True),
            "totalamount": to_amount(F.lit(0)),
        }
    )
    for bill in compute_bind_shortfalls(
        bills_df, spark.range(1).toDF("ingestion_yyyymmdd"), threshold
    ).collect():
        qualifying_counts = (
            n
            for n in range(bill.quotes + 1)
            if round(n / bill.quotes * 100) >= threshold
        )
        assert bill.binds_needed == next(qualifying_counts)


def test_billed_streak_spans_year_boundary_and_breaks_at_gap(spark, tmp_path):
    order_dates = [
        date(2023, 9, 1),
        date(2023, 11, 1),
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    rows = [
        log_row("001", firstorderdate=day, ingestion_yyyymmdd=int(f"{day:%Y%m%d}"))
        for day in order_dates
    ]
    streaks_df = JOBS["billed_streaks"](spark, write_tables(tmp_path, order_log=rows))
    assert to_multiset(streaks_df) == to_multiset(
        [("mvr", "A", 202311, 202401, 3, 3, 0, 15.0, 0)]
    )


def test_agency_with_inconsistent_producer_codes_is_owed_credit(spark, tmp_path):
    rows = [
        log_row("001", producercode="00000417", policynumber="P"),
        log_row("002", producercode="417 "),
    ]
    split_codes_df = JOBS["split_producer_codes"](
        spark, write_tables(tmp_path, order_log=rows)
    )
    assert to_multiset(split_codes_df) == to_multiset(
        [("mvr", 202301, "00000417", 2, 50, 5.0, 0.0, -5.0)]
    )


def test_retry_window_is_measured_from_previous_attempt(spark, tmp_path):
    times = [
        NOON,
        NOON + seconds(900),
        NOON + seconds(1_800),
        NOON + seconds(2_700) + TICK,
    ]
    requests = [save(f"r{n}", time) for n, time in enumerate(times)]
    retries_df = JOBS["retried_saves"](
        spark, write_tables(tmp_path, api_requests=requests)
    )
    assert to_multiset(retries_df) == to_multiset(
        [("r1", "r0", 2, 900.0, 0), ("r2", "r0", 3, 1_800.0, 0)]
    )


def test_failure_burst_spans_dst_start(spark, tmp_path):
    sort_keys = [
        f"2024-03-10 {time}.000000"
        for time in ("01:50:00", "01:58:00", "03:05:00", "03:15:01")
    ]
    failures = [
        {"pk": "MVR#Failure", "sk": sk, "status": "Failure", "quoteid": "001"}
        for sk in sort_keys
    ]
    bursts_df = JOBS["failure_bursts"](
        spark, write_tables(tmp_path, audit_log=failures)
    )
    assert to_multiset(bursts_df) == to_multiset(
        [("", datetime(2024, 3, 10, 6, 50), datetime(2024, 3, 10, 7, 5), 3, 1)]
    )


def test_session_gap_and_match_tolerance_are_inclusive(spark, tmp_path):
    times = [
        NOON - seconds(45) - TICK,
        NOON - seconds(45),
        NOON + seconds(45),
        NOON + seconds(135) + TICK,
    ]
    success_row = {
        "pk": "001",
        "sk": "2023-01-10 07:00:00.000000",
        "status": "Success",
        "correlationid": "c",
    }
    data_dir = write_tables(
        tmp_path,
        producer_events=[event(n, time) for n, time in enumerate(times)],
        order_log=[
            log_row("001", correlationid="c", currenttimestamp=time) for time in times
        ],
        audit_log=[success_row],
    )
    sessions_df = JOBS["stream_quote_sessions"](spark, data_dir, gap_seconds=90)
    assert to_multiset(sessions_df.select("event_count")) == to_multiset([(3,), (1,)])
    assert (
        JOBS["stream_audit_match"](spark, data_dir, tolerance_seconds=45)
        .first()
        .log_rows
        == 2
    )


def test_change_feed_gap_is_detected_and_written(spark, tmp_path, out):
    image_a, image_b, image_c = (
        image(CorrelationID=correlation_id) for correlation_id in "abc"
    )
    batches = [
        batch(1, record("INSERT", image_a)),
        batch(3, record("MODIFY", image_c, old=image_b)),
    ]
    daily_summary_df = JOBS["change_feed_gaps"](
        spark, write_tables(tmp_path / "in", change_feed=batches), out
    )
    assert to_multiset(daily_summary_df) == to_multiset([(NOON.date(), 2, 1, 0, 1, 0)])
    (gap,) = spark.read.parquet(f"{out}/feed_gaps").collect()
    assert (gap.before.batch_id, gap.batch_id, gap.old_save) == (1, 3, "b")
