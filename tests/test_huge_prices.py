"""Test that every report bills prices that overflow the decimal type instead of treating them as 0."""

from __future__ import annotations

from datetime import date

import pytest

from bindledger.catalog import JOBS
from tests.support import NOON, log_row, run_concurrently, write_tables

HUGE_PRICE = 2.0**70
# Report name -> (column, expected maximum as a multiple of HUGE_PRICE).
EXPECTED_MAXIMUMS = {
    "bill_review_sample": ("amount", 1),
    "billed_streaks": ("totalamount", 3),
    "billing_backfill": ("totalamount", 1),
    "billing_run_status": ("billed_amount", 2),
    "bind_shortfall": ("totalamount", 1),
    "charge_reconciliation": ("logged_total", 1),
    "cross_type_bind_gaps": ("amount", 1),
    "double_billed_quotes": ("repeat_amount", 2),
    "expense_report": ("billed_back", 2),
    "expense_rollup": ("recovered_spend", 4),
    "late_row_adjustments": ("adjustment", 1),
    "month_end_accruals": ("accrued_amount", 2),
    "monthly_billing": ("totalamount", 1),
    "producer_statements": ("year_to_date", 3),
    "quote_charges": ("amount", 1),
    "quote_transfers": ("charged_amount", 1),
    "rebill_from_extract": ("totalamount", 1),
    "reprice_bills": ("repriced_amount", 1),
    "split_producer_codes": ("joint_amount", 2),
    "stream_cycle_close": ("totalamount", 1),
    "threshold_sweep": ("totalamount", 2),
    "top_billed_producers": ("totalamount", 1),
}


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    def make_row(quote_id, month=1, **overrides):
        defaults = {
            "firstorderdate": date(2023, month, 10),
            "ingestion_yyyymmdd": 20230010 + 100 * month,
        }
        return log_row(
            quote_id,
            costperreport=HUGE_PRICE,
            totalcharge=HUGE_PRICE,
            **defaults | overrides,
        )

    rows = [make_row("monthly", month) for month in (1, 2, 3)]
    rows += [
        make_row("moved", producercode="B"),
        make_row("moved", producercode=" A", currenttimestamp=None),
    ]
    rows += [
        make_row("late", ingestion_yyyymmdd=20230901),
        make_row("moved", log_type="clue", policynumber="P"),
    ]
    params = {"report_type": "MVR", "start_date": "20230101", "end_date": "20230331"}
    runs = [{"run_id": 1, "params": params, "received_at": NOON}]
    data_dir = write_tables(
        tmp_path_factory.mktemp("huge"), order_log=rows, report_runs=runs
    )

    def check_report(name):
        column, multiplier = EXPECTED_MAXIMUMS[name]
        assert (
            max(row[column] for row in JOBS[name](spark, data_dir).collect())
            == multiplier * HUGE_PRICE
        )

    yield from run_concurrently(request, check_report)


@pytest.mark.parametrize("name", EXPECTED_MAXIMUMS)
def test_report_bills_huge_price(request, reports, name):
    reports[request.node.name].result()


def test_totals_preserve_cents_and_handle_overflow_boundary(spark, tmp_path):
    prices = {
        "cents": [1e20, 0.125, -1e20],
        "below": [9.999999999999998e19],
        "at": [1e20],
        "far": [1e300],
    }
    rows = [
        log_row(f"{agency}{n}", producercode=agency, costperreport=price)
        for agency, agency_prices in prices.items()
        for n, price in enumerate(agency_prices)
    ]
    bills_df = JOBS["billing_backfill"](spark, write_tables(tmp_path, order_log=rows))
    expected = {
        agency: agency_prices[0] for agency, agency_prices in prices.items()
    } | {"cents": 0.12}
    assert dict(bills_df.select("producercode", "totalamount").collect()) == expected


def test_double_overflow_propagates_infinity_to_totals(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, order_log=[log_row("001", costperreport=1e308, totalordereddrivers=2)]
    )
    bill = JOBS["monthly_billing"](spark, data_dir, output_dir=out).first()
    status = spark.read.parquet(f"{out}/run_status").first()
    expenses = JOBS["expense_report"](spark, data_dir, output_dir=out).first()
    assert (
        bill.totalamount == status.billed_amount == expenses.billed_back == float("inf")
    )
