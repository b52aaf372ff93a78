"""Tests for the billing rules against hand-calculated results, and for how runs manage stored outputs."""

from __future__ import annotations

import csv
import gzip
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bindledger.functions.money import bind_ratio
from bindledger.operators.cycles import BillingRun, InvalidRunError
from bindledger.plans import billing
from bindledger.plans.changes import land_order_log
from bindledger.session import run_concurrently
from bindledger.sources.reports import CyclePartition, ReportStore
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table
from tests.support import (
    NOON,
    SQL,
    add_file,
    assert_matches_sql,
    to_multiset,
    batch,
    call,
    list_data_files,
    get_executed_plan,
    image,
    log_row,
    record,
    save,
    write_tables,
)

LATER = NOON + timedelta(hours=1)
MARCH = CyclePartition("mvr", 202303)

WORKED_EXAMPLE = [
    # Billed for the maximum driver count (3) at the latest price (6).
    log_row("001", totalordereddrivers=3),
    log_row("001", totalordereddrivers=2, costperreport=6.0, currenttimestamp=LATER),
    log_row("002"),
    log_row("002", policynumber="P2", currenttimestamp=LATER),
    log_row("003", totalordereddrivers=None),
    # The bind ratio is exactly at the threshold.
    log_row("004", producercode="B", policynumber="P4"),
    log_row("005", producercode="B", totalordereddrivers=4),
    # The row with a null timestamp counts as the latest, so the quote is unbound.
    log_row("006", producercode="C", totalordereddrivers=2, policynumber="P6"),
    log_row("006", producercode="C", costperreport=7.0, currenttimestamp=None),
    log_row("007", producercode="C", totalordereddrivers=2, costperreport=None),
    log_row("008", producercode=None, costperreport=2.5),
    # Rows with a null quote ID are grouped into one quote with no drivers.
    log_row(None, producercode="D", totalordereddrivers=9),
    log_row(None, producercode="E", totalordereddrivers=9, currenttimestamp=LATER),
]
FEBRUARY_ROW = log_row(
    "009", firstorderdate=date(2023, 2, 1), ingestion_yyyymmdd=20230201
)


def test_worked_example(spark, tmp_path, out):
    order_log_df = read_table(
        spark, write_tables(tmp_path, order_log=WORKED_EXAMPLE), "order_log"
    )
    store = ReportStore(spark, out)
    summary = billing.run_billing(
        order_log_df, BillingRun.parse("Mvr", "20230101", "20230331"), store, 50
    )
    assert summary == billing.RunSummary(
        MARCH, rows=13, quotes=9, producers=5, billed_amount=34.5
    )

    def list_partition_files(table):
        return sorted(
            list_data_files(f"{out}/{table}/log_type=mvr/ingestion_yyyymm=202303")
        )

    bills = [
        row
        for file in list_partition_files("producer_reports")
        for row in pq.read_table(file).to_pylist()
    ]
    assert [
        (row["producercode"], row["bindratio"], row["totalamount"]) for row in bills
    ] == [
        ("", "0%", 2.5),
        ("A", "33%", 18.0),
        ("B", "50%", 0.0),
        ("C", "0%", 14.0),
        ("E", "0%", 0.0),
    ]
    *_, total_row = csv.reader(
        list_partition_files("expense_reports")[-1].read_text().splitlines()
    )
    assert total_row == ["total", "*", "9", "2", "22%", "14", "64.5", "34.5", "30.0"]
    assert list_partition_files("extracts") and list_partition_files(
        "transaction_reports"
    )


def test_bind_ratio_matches_python_rounding(spark):
    counts_df = spark.range(1, 401).selectExpr(
        "id AS quotes", "explode(sequence(0, id)) AS binds"
    )
    ratios = counts_df.withColumn("ratio", bind_ratio("binds", "quotes")).collect()
    assert all(row.ratio == round(row.binds / row.quotes * 100) for row in ratios)


def test_rounded_ratio_meets_threshold_and_cents_round_half_to_even(spark, tmp_path):
    rows = [log_row(f"q{n}", policynumber="P" if n < 99 else "") for n in range(200)]
    rows += [log_row("x", producercode="even", costperreport=0.565)]
    rows += [log_row("y", producercode="odd", costperreport=0.575)]
    data_dir = write_tables(tmp_path, order_log=rows)
    rounded_bills = [("even", "0%", 0.56), ("odd", "0%", 0.58)]
    assert to_multiset(billing.monthly_billing(spark, data_dir)) == to_multiset(
        [("A", "50%", 0.0), *rounded_bills]
    )
    higher_threshold_df = billing.monthly_billing(spark, data_dir, threshold=51)
    assert to_multiset(higher_threshold_df) == to_multiset(
        [("A", "50%", 505.0), *rounded_bills]
    )


@pytest.mark.parametrize(
    ("start", "end", "close_month"),
    [
        ("20230101", "20230131", 202303),
        ("20231001", "20250101", 202312),
        ("20231215", "20240229", 202402),
    ],
)
def test_close_month_depends_only_on_start_date(start, end, close_month):
    assert BillingRun.parse("CLUE", start, end).label == ("clue", close_month)


def test_single_and_queued_runs_validate_parameters_consistently(spark, odd_dir):
    runs = billing.billing_cycles(spark, odd_dir).collect()
    assert {run.status for run in runs} == {"ok", "bad_date", "bad_range", "bad_type"}
    for run in runs:
        parameters = (run.report_type, run.start_date, run.end_date)
        if run.status == "ok":
            assert BillingRun.parse(*parameters).label == (
                run.log_type,
                run.ingestion_yyyymm,
            )
        else:
            with pytest.raises(InvalidRunError, match=run.status):
                BillingRun.parse(*parameters)


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in", order_log=[log_row("001"), FEBRUARY_ROW])
    billing.monthly_billing(
        spark, data_dir, "MVR", "20230201", "20230430", output_dir=out
    )
    other_cycle_files = set(Path(out).rglob("ingestion_yyyymm=202304/part-*"))
    billing.monthly_billing(spark, data_dir, output_dir=out)
    first_run_files = set(Path(out).rglob("ingestion_yyyymm=202303/part-*"))
    assert len(other_cycle_files) == len(first_run_files) == 4

    add_file(
        data_dir,
        "order_log",
        [log_row("001", producercode="B", currenttimestamp=LATER)],
    )
    assert to_multiset(
        billing.monthly_billing(spark, data_dir, output_dir=out)
    ) == to_multiset([("B", "0%", 5.0)])
    assert other_cycle_files <= list_data_files(
        out
    ) and not first_run_files & list_data_files(out)


@pytest.mark.parametrize(
    "job",
    [billing.monthly_billing, billing.monthly_extract, billing.transaction_report],
)
def test_empty_extract_writes_no_report_and_logs_no_data(
    spark, tmp_path, out, caplog, job
):
    data_dir = write_tables(tmp_path / "in", order_log=[FEBRUARY_ROW])
    assert job(spark, data_dir, output_dir=out).collect() == []
    status_tables = {"run_status", "state"} if job is billing.monthly_billing else set()
    assert {
        table.name for table in Path(out).glob("*")
    } == status_tables and "No data" in caplog.text


def test_extract_round_trip_preserves_all_values(spark, tmp_path):
    # Synthetic strings covering the values that CSV tools are known to alter.
    texts = [
        "007",
        " a ",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        ",",
        "\n",
        "\r",
        "a\r\nb",
        "#x",
        "NA",
        "null",
    ]
    texts += ["\0", "a\0b", "\t", "﻿a", " ", "自家用車😀", "x" * 100_000]
    amounts = [0.1 + 0.2, -0.0, 1e300, 5e-324, float("inf"), float("-inf"), None]
    timestamp = datetime(2023, 3, 26, 2, 30, 0, 1)
    rows = [
        log_row(
            text,
            lob=text,
            billingamount=amounts[n % len(amounts)],
            currenttimestamp=timestamp,
        )
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, order_log=rows * 2)
    extract_df = billing.monthly_extract(spark, data_dir, "MVR", "20230101", "20230331")
    assert to_multiset(extract_df) == to_multiset(
        read_table(spark, data_dir, "order_log").drop("log_type")
    )


def test_unmodified_extract_produces_same_bills(spark, tmp_path):
    high_cost_row = log_row("010", producercode="F", costperreport=1e7, lob='a,\n"b"')
    tied_rows = [
        log_row("011", producercode="G", costperreport=price) for price in (9.5, 14.0)
    ]
    data_dir = write_tables(
        tmp_path, order_log=[*WORKED_EXAMPLE, high_cost_row, *tied_rows]
    )
    assert_matches_sql(
        billing.rebill_from_extract(spark, data_dir), data_dir, SQL["monthly_billing"]
    )


def test_waiver_in_one_extract_file_reduces_bill_and_updates_expense_report(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path / "in", order_log=[log_row("001"), log_row("002")])
    add_file(data_dir, "order_log", [log_row("003"), log_row("004"), FEBRUARY_ROW])
    billing.monthly_extract(spark, data_dir, "MVR", "20230101", "20230331", out)
    extract_path, _ = list_data_files(out)
    records = list(csv.reader(extract_path.read_text().splitlines()))
    with extract_path.open("w", newline="") as extract_file:
        csv.writer(extract_file).writerows(
            [waiver, *row] for row, waiver in zip(records, ["waived", "Y", ""])
        )
    bills_df = billing.rebill_from_extract(spark, data_dir, output_dir=out)
    assert to_multiset(bills_df) == to_multiset([("A", "0%", 15.0)])

    totals_df = billing.expense_report(spark, data_dir, output_dir=out).where(
        "line = 'total'"
    )
    assert to_multiset(
        totals_df.select("ingestion_yyyymm", "expense", "billed_back")
    ) == to_multiset([(202303, 20.0, 15.0), (202304, 5.0, 5.0)])


def test_single_run_expense_report_uses_issued_bills_and_preserves_other_cycles(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "in",
        order_log=[log_row("001"), log_row("002", policynumber="P"), FEBRUARY_ROW],
    )
    billing.expense_report(spark, data_dir, output_dir=out)
    other_cycle_files = list_data_files(
        f"{out}/expense_reports/log_type=mvr/ingestion_yyyymm=202304"
    )
    billing.monthly_billing(spark, data_dir, threshold=60, output_dir=out)
    report_df = billing.expense_report(
        spark, data_dir, 50, out, "MVR", "20230101", "20230331"
    )
    assert to_multiset(
        report_df.select("producercode", "billed_back", "net_expense")
    ) == to_multiset([("A", 5.0, 5.0), ("*", 5.0, 5.0)])
    assert other_cycle_files and other_cycle_files <= list_data_files(out)


def test_corrected_transaction_report_is_billed_as_is(spark, tmp_path, out, caplog):
    billing.transaction_report(
        spark, write_tables(tmp_path / "in", order_log=[log_row("001")]), output_dir=out
    )
    (report_path,) = list_data_files(out)
    (row,) = (report_table := pq.ParquetFile(report_path).read()).to_pylist()
    added_rows = [
        row,
        row | {"waived": "Y"},
        row | {"policynumber": " ", "costperreport": None},
    ]
    pq.write_table(
        pa.Table.from_pylist(added_rows, report_table.schema),
        report_path.with_name("part-by-hand.parquet"),
    )
    transaction_files = list_data_files(out)

    assert billing.bill_stored_report(spark, out, "MVR", 202304).collect() == []
    assert (
        list_data_files(out) == transaction_files
        and "No data for mvr 202304" in caplog.text
    )
    assert to_multiset(
        billing.bill_stored_report(spark, out, "Mvr", 202303)
    ) == to_multiset([("A", 4, 1, "25%", 10.0)])
    assert transaction_files < list_data_files(out)


@pytest.mark.parametrize("note", ["note", '"two\nlines"'])
def test_extract_headers_are_resolved_per_file_on_executors(spark, tmp_path, note):
    files = {
        "a 100%.csv": f"\ufeffQuoteID,{note},waived\r\n1,x,Y\r\n2\r\n",
        "b.csv": '\n"waived","quoteid"\n"N","3\nquoteid"\n"","4","surplus"\n',
        "c.csv": "quoteid\n",
        "d.csv": "",
    }
    partition_dir = tmp_path / "extracts" / MARCH.folder
    partition_dir.mkdir(parents=True)
    for name, text in files.items():
        (partition_dir / name).write_text(text, newline="")
    # This file is only decompressed by a Spark scan, which runs on the executors.
    (partition_dir / "e.csv.gz").write_bytes(gzip.compress(b"lob,quoteid\nauto,5\n"))
    extract_df = ReportStore(spark, str(tmp_path)).read_extract_text(
        MARCH, ["quoteid", "waived"]
    )
    assert to_multiset(extract_df.select("quoteid", "waived")) == to_multiset(
        [("1", "Y"), ("2", ""), ("3\nquoteid", "N"), ("4", ""), ("5", "")]
    )
    assert get_executed_plan(extract_df).count("FileScan csv") == 1


def test_outage_fails_all_runs_without_individual_retries(
    spark, tmp_path, out, monkeypatch
):
    batch_sizes = []

    def simulate_outage(runs_df, *_):
        batch_sizes.append(runs_df.count())
        raise OSError("an outage, made up for the test")

    monkeypatch.setattr(billing, "_carry_out", simulate_outage)
    data_dir = write_tables(
        tmp_path, report_runs=[_make_run(n, "20230101", "20230331") for n in range(8)]
    )
    status_df = billing.billing_run_status(spark, data_dir, output_dir=out)
    assert to_multiset(status_df.select("status")) == to_multiset(
        [("failed",)] * 8
    ) and batch_sizes == [8, 0]


def test_cycle_without_transactions_is_logged_and_skipped(spark, odd_dir, out, caplog):
    billing.transaction_report(spark, odd_dir, output_dir=out)
    billed_cycles = billing.bill_stored_cycles(
        ReportStore(spark, out), [MARCH, CyclePartition("mvr", 202304)], 50
    )
    assert billed_cycles == [MARCH] and "No data for mvr 202304" in caplog.text
    assert {file.parent.name for file in list_data_files(out)} == {
        "ingestion_yyyymm=202303"
    }


def _make_run(run_id, start, end):
    params = {"report_type": "MVR", "start_date": start, "end_date": end}
    return {"run_id": run_id, "params": params, "received_at": NOON}


def test_run_queue_resumes_after_failure(spark, tmp_path, out, monkeypatch):
    reassigned_row = log_row(
        "001", producercode="B", currenttimestamp=LATER, ingestion_yyyymmdd=20230601
    )
    data_dir = write_tables(
        tmp_path / "in",
        order_log=[log_row("001"), reassigned_row, FEBRUARY_ROW],
        report_runs=[
            _make_run(1, "20230101", "20230331"),
            _make_run(2, "20230201", "20230430"),
        ],
    )
    billing.billing_reruns(spark, data_dir, output_dir=out)
    other_cycle_files = list_data_files(
        f"{out}/producer_reports/log_type=mvr/ingestion_yyyymm=202304"
    )

    new_runs = [
        _make_run(3, "20230101", "20230601"),
        _make_run(4, "20230120", "20230131"),
        _make_run(5, "x", "y"),
    ]
    add_file(data_dir, "report_runs", new_runs)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(TableStore, "append")
        billing.billing_reruns(spark, data_dir, output_dir=out)

    assert to_multiset(
        billing.billing_reruns(spark, data_dir, output_dir=out)
    ) == to_multiset(
        [("mvr", 202303, "B", 3, "0%", 5.0), ("mvr", 202304, "A", 2, "0%", 5.0)]
    )
    assert other_cycle_files <= list_data_files(out)
    journal = spark.read.parquet(f"{out}/run_journal").orderBy("run_id").collect()
    assert [run.outcome for run in journal] == [
        "billed",
        "billed",
        "billed",
        "no_data",
        "bad_date",
    ]


def test_failed_run_is_isolated_recorded_and_retried(spark, tmp_path, out, monkeypatch):
    runs = [
        _make_run(1, "20230101", "20230331"),
        _make_run(2, "20230201", "20230430"),
        _make_run(3, "20230501", "20230601"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        order_log=[log_row("001"), FEBRUARY_ROW],
        report_runs=[*runs, _make_run(4, "x", "y")],
    )
    write_producers = ReportStore.write_producers

    def fail_march_write(store, bills_df):
        if not bills_df.where("ingestion_yyyymm = 202303").isEmpty():
            raise OSError("a full disk, made up for the test")
        write_producers(store, bills_df)

    other_statuses = [
        (2, "done", 200, "mvr", 202304, 1, 1, 1, 5.0, True),
        (3, "no_data", 404, "mvr", 202307, 0, 0, 0, 0.0, False),
        (4, "bad_date", 500, *[None] * 7),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(ReportStore, "write_producers", fail_march_write)
        status_df = billing.billing_run_status(spark, data_dir, output_dir=out)
    assert to_multiset(status_df) == to_multiset(
        [(1, "failed", 500, *MARCH, *[None] * 4, False), *other_statuses]
    )
    status_df = billing.billing_run_status(spark, data_dir, output_dir=out)
    assert to_multiset(status_df) == to_multiset(
        [(1, "done", 200, *MARCH, 1, 1, 1, 5.0, True), *other_statuses]
    )

    billing.monthly_billing(spark, data_dir, threshold=0, output_dir=out, run_id=5)
    with pytest.raises(InvalidRunError):
        billing.monthly_billing(spark, data_dir, "other", output_dir=out, run_id=6)
    single_run_statuses = [
        (5, "done", 200, *MARCH, 1, 1, 1, 0.0, True),
        (6, "bad_type", 500, *[None] * 7),
    ]
    superseded_status = (1, "done", 200, *MARCH, 1, 1, 1, 5.0, False)
    assert to_multiset(
        spark.read.parquet(f"{out}/run_status").drop("cycle")
    ) == to_multiset([superseded_status, *other_statuses, *single_run_statuses])


def test_concurrent_runs_of_different_cycles_preserve_all_statuses(
    spark, tmp_path, out
):
    def read_statuses():
        return to_multiset(
            spark.read.parquet(f"{out}/run_status").select(
                "run_id", "cycle", "is_current"
            )
        )

    data_dir = write_tables(
        tmp_path / "in", order_log=[log_row("001"), log_row("001", log_type="clue")]
    )
    bill = partial(billing.monthly_billing, spark, data_dir, output_dir=out)
    run_concurrently(
        spark, lambda: bill("MVR", run_id=1), lambda: bill("CLUE", run_id=2)
    )
    status_files = list_data_files(f"{out}/run_status")
    with pytest.raises(InvalidRunError):
        bill("other", run_id=3)
    assert read_statuses() == to_multiset(
        [(1, "mvr-202303", True), (2, "clue-202303", True), (3, "refused", None)]
    )
    assert status_files < list_data_files(f"{out}/run_status")
    bill("MVR", run_id=3)
    assert read_statuses() == to_multiset(
        [(1, "mvr-202303", False), (2, "clue-202303", True), (3, "mvr-202303", True)]
    )


def test_bills_from_api_requests_exclude_change_feed_rows_and_unaffected_cycles(
    spark, tmp_path, out
):
    feed = [
        batch(
            1,
            record(
                "INSERT",
                image({"quoteID": "009", "producerCode": "fed"}, costPerReport=7),
            ),
        )
    ]
    data_dir = write_tables(
        tmp_path / "in", change_feed=feed, api_requests=[save("r1")]
    )
    land_order_log(spark, data_dir, out)
    assert to_multiset(
        billing.requests_to_bills(spark, data_dir, output_dir=out)
    ) == to_multiset([("mvr", 202301, "A", 1, 0, 0, 0.0)])
    january_files = list_data_files(out)
    february_dir = write_tables(
        tmp_path / "later",
        api_requests=[save("r2", datetime(2023, 2, 1), firstOrderDate="2/1/2023")],
    )
    assert to_multiset(
        billing.requests_to_bills(spark, february_dir, output_dir=out).select(
            "order_month"
        )
    ) == to_multiset([(202302,)])
    assert january_files < list_data_files(out)


def test_order_log_built_from_api_requests_can_be_rebilled(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in",
        api_requests=[save("r1", totalOrderedDrivers=2), call("r2", "{")],
        report_costs=[{"basestate": "OH", "reporttype": "MVR", "costperreport": 5}],
    )
    for _ in range(2):
        bills_df = billing.requests_to_bills(spark, data_dir, output_dir=out)
        assert to_multiset(bills_df) == to_multiset(
            [("mvr", 202301, "A", 1, 0, 0, 10.0)]
        )
    assert read_table(spark, out, "order_log").count() == 1
    assert to_multiset(
        spark.read.parquet(f"{out}/audit").select("reason")
    ) == to_multiset([("bad_json",)])
    assert to_multiset(billing.monthly_billing(spark, out)) == to_multiset(
        [("A", "0%", 10.0)]
    )
