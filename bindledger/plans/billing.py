"""Monthly billing jobs that build extracts, reports and bills from the order log."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.functions.amounts import (
    as_double,
    from_billed_amount,
    to_double,
    summed,
)
from bindledger.functions.dates import MONTHS_TO_CLOSE, order_month_of, shift_month
from bindledger.operators import reports
from bindledger.operators.archives import parse_text_records
from bindledger.operators.audit import unpack_audit_entries, build_rejected_save_entry
from bindledger.operators.bills import BILL_KEY, DEFAULT_THRESHOLD, add_quote_charges
from bindledger.operators.cycles import (
    CYCLE_KEY,
    BillingRun,
    InvalidRunError,
    filter_cycle_rows,
    validate_runs,
    resolve_log_type,
    with_close_month,
)
from bindledger.operators.events import log_row
from bindledger.operators.intake import BILLING, has_item_key, validate_saves
from bindledger.operators.ledger import price
from bindledger.operators.quotes import cycle_quotes
from bindledger.operators.run_queue import (
    prune_log_to_runs,
    get_latest_billed_runs,
    build_run_extracts,
    compute_run_totals,
    with_outcome,
)
from bindledger.session import run_concurrently
from bindledger.sources.reports import (
    EXTRACTS,
    CYCLE_PARTITION_KEYS,
    TRANSACTION_REPORTS,
    CyclePartition,
    ReportStore,
    in_cycle_partitions,
    collect_cycle_partitions,
)
from bindledger.sources.status import TOTAL_COLUMNS, RunStatus
from bindledger.sources.tables import read_table, ingest_table
from bindledger.sources.trail import AUDIT_TABLE, append_log, read_log
from bindledger.sources.workspace import stage

RUN_JOURNAL = "run_journal"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    """Control totals for one billing run."""

    label: CyclePartition
    rows: int = 0
    quotes: int = 0
    producers: int = 0
    billed_amount: float = 0.0

    @property
    def status(self) -> str:
        """Return 'done', or 'no_data' if the run found no rows and wrote no report."""
        return "done" if self.rows else "no_data"


def _warn_no_data(partition: CyclePartition) -> None:
    logger.warning("No data for %s %d; no report was written.", *partition)


def _write_producer_report(
    store: ReportStore, transactions: DataFrame, threshold: int
) -> None:
    store.write_producers(
        reports.build_producer_report(
            reports.quotes_from_transactions(transactions), threshold
        )
    )


def _write_bills(store: ReportStore, partition: CyclePartition, threshold: int) -> None:
    transactions = store.read_transactions([partition])
    expenses = reports.build_expense_report(
        reports.quotes_from_transactions(transactions), threshold
    )
    run_concurrently(
        store.spark,
        lambda: _write_producer_report(store, transactions, threshold),
        lambda: store.write_expenses(expenses, [partition]),
    )


def run_billing(
    log: DataFrame, run: BillingRun, store: ReportStore, threshold: int
) -> RunSummary:
    """Write one run's extract and its transaction, producer and expense reports."""
    extract = run.extract(log)
    # Count instead of using an Observation, after which Spark 4.1 cannot serialise the session's fitted models.
    row_count = extract.count()
    if not row_count:
        _warn_no_data(run.label)
        return RunSummary(run.label)
    run_concurrently(
        store.spark,
        lambda: store.write_extract(extract),
        lambda: store.write_transactions(reports.transactions_from_log(extract)),
    )
    _write_bills(store, run.label, threshold)

    agg_exprs = (
        F.sum("quotes"),
        F.count("*"),
        to_double(summed(from_billed_amount("totalamount"))),
    )
    totals = row_count, *store.read_producers([run.label]).agg(*agg_exprs).first()
    logger.info(
        "Billed %s %d: %d rows, %d quotes, %d producers, %.2f in all.",
        *run.label,
        *totals,
    )
    return RunSummary(run.label, *totals)


def bill_stored_cycles(
    store: ReportStore, partitions: Collection[CyclePartition], threshold: int
) -> list[CyclePartition]:
    """Write producer reports from stored transactions and return the cycle partitions that were billed."""
    transactions = store.read_transactions(partitions)
    billed_partitions = collect_cycle_partitions(transactions)
    for partition in sorted(set(partitions) - set(billed_partitions)):
        _warn_no_data(partition)
    if billed_partitions:
        _write_producer_report(store, transactions, threshold)
    return billed_partitions


def _write_transaction_report(
    store: ReportStore, report: DataFrame, source: DataFrame
) -> list[CyclePartition]:
    """Write a multi-cycle transaction report and return the cycle partitions found in ``source``."""
    partitions, _ = run_concurrently(
        store.spark,
        lambda: collect_cycle_partitions(source),
        lambda: store.write_transactions(report, many_cycles=True),
    )
    return partitions


def _label_cycle_rows(log: DataFrame) -> DataFrame:
    return with_close_month(filter_cycle_rows(log))


def _filter_to_cycles(
    log: DataFrame, partitions: Collection[CyclePartition]
) -> DataFrame:
    """Return these cycles' rows with partition columns, scanning only their possible ingestion dates."""
    close_months = [partition.ingestion_yyyymm for partition in partitions] or [0]
    date_range = (
        shift_month(min(close_months), -MONTHS_TO_CLOSE) * 100,
        max(close_months) * 100 + 31,
    )
    return _label_cycle_rows(
        log.where(F.col("ingestion_yyyymmdd").between(*date_range))
    ).where(in_cycle_partitions(partitions))


def _bill_cycles(rows: DataFrame, store: ReportStore, threshold: int) -> DataFrame:
    """Write transaction and producer reports for each cycle partition in ``rows`` and return the bills."""
    partitions = _write_transaction_report(
        store, reports.transactions_from_log(rows), rows
    )
    _write_producer_report(store, store.read_transactions(partitions), threshold)
    bills = store.read_producers(partitions).withColumn(
        "order_month", order_month_of("ingestion_yyyymm")
    )
    return bills.select(*BILL_KEY, "quotes", "binds", "ratio", "totalamount")


def monthly_billing(
    spark: SparkSession,
    data_dir: str,
    report_type: str = "MVR",
    start_date: str = "20230101",
    end_date: str = "20230331",
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Run one month's billing and return each agency's bind ratio and bill.

    Bills the month of ``start_date`` using log rows ingested from ``start_date`` through
    ``end_date`` (both yyyyMMdd). A rerun overwrites only this cycle's outputs. An unknown report type
    or unparseable or reversed dates raise ``InvalidRunError``. The outcome is always recorded in
    ``run_status`` under ``run_id``, which defaults to the current time in microseconds. Runs for
    different cycles can write to the same output directory concurrently if they use new run IDs.
    """
    store = ReportStore(spark, output_dir)
    run_status, partition = RunStatus(store), None
    is_reused_id = run_id is not None and run_status.knows(run_id)
    outcome = {
        "run_id": time.time_ns() // 1000 if run_id is None else run_id,
        "received_at": f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}",
        "status": "failed",
    }
    try:
        run = BillingRun.parse(report_type, start_date, end_date)
        partition = run.label
        outcome |= partition._asdict()
        summary = run_billing(
            read_table(spark, data_dir, "order_log"), run, store, threshold
        )
        outcome |= dict(zip(TOTAL_COLUMNS, astuple(summary)[1:]), status=summary.status)
    except InvalidRunError as exc:
        outcome["status"] = exc.status
        raise
    finally:
        run_status.record(
            spark.range(0, 1, 1, 1).withColumns(
                {name: F.lit(value) for name, value in outcome.items()}
            )
        )
        # Publish all cycles, since a reused run ID may move its row out of another cycle.
        if is_reused_id:
            run_status.publish()
        else:
            run_status.publish_cycle(partition)
    billed_partitions = [run.label] if summary.rows else []
    return store.read_producers(billed_partitions).select(
        "producercode", "bindratio", "totalamount"
    )


def billing_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested billing run and derive its order month, close date and cycle partition."""
    return validate_runs(read_table(spark, data_dir, "report_runs")).drop("received_at")


def monthly_extract(
    spark: SparkSession,
    data_dir: str,
    report_type: str = "CLUE",
    start_date: str = "20231215",
    end_date: str = "20240229",
    output_dir: str | None = None,
) -> DataFrame:
    """Export one run's log rows to CSV and return the rows read back from the export.

    All values round-trip, except that empty strings and NaN are read back as null.
    """
    run = BillingRun.parse(report_type, start_date, end_date)
    store = ReportStore(spark, output_dir)
    extract = run.extract(read_table(spark, data_dir, "order_log"))
    if extract.isEmpty():
        _warn_no_data(run.label)
        return extract.drop(*CYCLE_PARTITION_KEYS)
    store.write_extract(extract)
    return store.read_extract(run.label)


def transaction_report(
    spark: SparkSession,
    data_dir: str,
    report_type: str = "MVR",
    start_date: str = "20230101",
    end_date: str = "20230331",
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return one run's quotes, each with its latest state, driver count and waiver flag."""
    run = BillingRun.parse(report_type, start_date, end_date)
    store = ReportStore(spark, output_dir)
    extract = run.extract(read_table(spark, data_dir, "order_log"))
    if extract.isEmpty():
        _warn_no_data(run.label)
        return store.read_transactions([]).drop(*CYCLE_PARTITION_KEYS)
    store.write_transactions(reports.transactions_from_log(extract))
    return store.read_transactions([run.label]).drop(*CYCLE_PARTITION_KEYS)


def rebill_from_extract(
    spark: SparkSession,
    data_dir: str,
    report_type: str = "MVR",
    start_date: str = "20230101",
    end_date: str = "20230331",
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Bill one cycle from its stored CSV extract so that manual corrections to it are applied.

    A ``waived`` column may be added to the extract. If the extract does not exist, it is exported first.
    """
    run = BillingRun.parse(report_type, start_date, end_date)
    store = ReportStore(spark, output_dir)
    if not store.has_cycle(EXTRACTS, run.label):
        monthly_extract(spark, data_dir, report_type, start_date, end_date, store.root)
    partitions = [run.label] if store.has_cycle(EXTRACTS, run.label) else []
    if partitions:
        records = store.read_extract_text(run.label, reports.REPORTED_FIELDS)
        store.write_transactions(
            reports.transactions_from_text(records, as_logged=True)
        )
        _write_bills(store, run.label, threshold)
    return store.read_producers(partitions).select(
        "producercode", "bindratio", "totalamount"
    )


def _write_archive_transactions(
    lines: DataFrame, store: ReportStore
) -> list[CyclePartition]:
    records = parse_text_records(lines, reports.REPORTED_FIELDS)
    return _write_transaction_report(
        store, reports.transactions_from_text(records), lines
    )


def transaction_report_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return transaction reports for all archived CSV extracts, regardless of column layout."""
    store = ReportStore(spark, output_dir)
    partitions = _write_archive_transactions(
        read_table(spark, data_dir, "extract_lines"), store
    )
    return store.read_transactions(partitions)


def producer_report(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Bill the archived cycles from their stored transaction reports, applying manual waivers."""
    store = ReportStore(spark, output_dir)
    partitions = _write_archive_transactions(
        read_table(spark, data_dir, "extract_lines"), store
    )
    billed_partitions = bill_stored_cycles(store, partitions, threshold)
    return store.read_producers(billed_partitions).select(
        *CYCLE_PARTITION_KEYS, "producercode", "bindratio", "totalamount"
    )


def bill_stored_report(
    spark: SparkSession,
    data_dir: str,
    report_type: str = "MVR",
    close_month: int = 202211,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Bill one cycle using only its stored transaction report, including any corrections.

    ``data_dir`` is the output directory of an earlier job. Only this cycle's producer report is
    overwritten there. If the cycle has no stored rows, a warning is logged and nothing is written.
    """
    store = ReportStore(spark, data_dir)
    billed_partitions = bill_stored_cycles(
        store, [CyclePartition(resolve_log_type(report_type), close_month)], threshold
    )
    return store.read_producers(billed_partitions).select(
        "producercode", "quotes", "binds", "bindratio", "totalamount"
    )


def billing_backfill(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill bills for every report type and order month in the log, each as of its close date."""
    log = read_table(spark, data_dir, "order_log")
    return _bill_cycles(
        _label_cycle_rows(log), ReportStore(spark, output_dir), threshold
    )


def billing_reruns(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Process pending billing runs and return the stored bills with their run IDs.

    A later run overwrites its cycle's entire report; invalid and empty runs leave reports unchanged.
    A run and its outcome are recorded in ``run_journal`` only after the reports are written, so runs
    with no journal entry are reprocessed after an interruption.
    """
    store = ReportStore(spark, output_dir)
    processed_ids = store.read(RUN_JOURNAL, "run_id bigint")
    pending_runs = validate_runs(read_table(spark, data_dir, "report_runs")).join(
        processed_ids, "run_id", "anti"
    )
    log = prune_log_to_runs(pending_runs, read_table(spark, data_dir, "order_log"))
    staged_runs = stage(with_outcome(pending_runs, log), "runs")
    journal = store.read(RUN_JOURNAL, staged_runs.schema)

    latest_runs = get_latest_billed_runs(journal.unionByName(staged_runs)).join(
        staged_runs, "run_id", "semi"
    )
    bills = reports.build_producer_report(
        reports.quotes_from_log(build_run_extracts(latest_runs, log)), threshold
    )
    # Small enough to broadcast: at most one run per report type and calendar month.
    store.write_producers(
        bills.join(
            F.broadcast(latest_runs.select(*CYCLE_PARTITION_KEYS, "run_id")),
            list(CYCLE_PARTITION_KEYS),
        )
    )
    store.append(RUN_JOURNAL, staged_runs)
    return store.read_producers().select(
        *CYCLE_PARTITION_KEYS, "producercode", "run_id", "bindratio", "totalamount"
    )


def _carry_out(
    runs: DataFrame, log: DataFrame, store: ReportStore, threshold: int
) -> DataFrame:
    """Write reports for the runs that become current for their cycle, and return every run's outcome."""
    log = prune_log_to_runs(runs, log)
    runs = stage(with_outcome(runs, log), "runs")
    previous_runs = (
        RunStatus(store)
        .settled()
        .where("status = 'done'")
        .withColumn("outcome", F.lit("billed"))
    )
    latest_runs = stage(
        get_latest_billed_runs(runs.unionByName(previous_runs, True)).join(
            runs, "run_id", "semi"
        ),
        "runs",
    )

    def write_reports() -> None:
        partitions = _write_transaction_report(
            store,
            reports.transactions_from_log(build_run_extracts(latest_runs, log)),
            latest_runs,
        )
        transactions = store.read_transactions(partitions)
        quotes = reports.quotes_from_transactions(transactions)
        bills = reports.build_producer_report(quotes, threshold).join(
            latest_runs, list(CYCLE_PARTITION_KEYS)
        )
        run_concurrently(
            store.spark,
            lambda: store.write_producers(bills),
            lambda: store.write_expenses(
                reports.build_expense_report(quotes, threshold), partitions
            ),
        )

    totals, _ = run_concurrently(
        store.spark,
        lambda: stage(compute_run_totals(runs, log, threshold), "totals"),
        write_reports,
    )
    total_exprs = {
        name: F.expr(f"if(status = 'ok', nvl({name}, 0), NULL)")
        for name in TOTAL_COLUMNS
    }
    status_expr = F.expr("if(outcome = 'billed', 'done', outcome)")
    return runs.join(totals, "run_id", "left").withColumns(
        total_exprs | {"status": status_expr}
    )


def _is_systemic_failure(
    runs: DataFrame, log: DataFrame, store: ReportStore, threshold: int
) -> bool:
    """Return whether billing fails even on an empty batch, meaning no individual run is the cause."""
    try:
        _carry_out(runs.limit(0), log, store, threshold)
    except Exception:
        logger.exception(
            "Billing breaks without any run; all are left for the next time."
        )
        return True
    return False


def _execute_with_bisection(
    runs: DataFrame, log: DataFrame, store: ReportStore, threshold: int
) -> None:
    """Execute runs as one batch, bisecting recursively on failure to isolate the failing runs."""
    if not (run_count := runs.count()):
        return
    try:
        outcomes = _carry_out(runs, log, store, threshold)
    except Exception:
        logger.exception("%d billing runs broke.", run_count)
        if run_count > 1 and not _is_systemic_failure(runs, log, store, threshold):
            median_id = runs.orderBy("run_id").offset(run_count // 2 - 1).first().run_id
            for predicate in (
                F.col("run_id") <= median_id,
                F.col("run_id") > median_id,
            ):
                _execute_with_bisection(runs.where(predicate), log, store, threshold)
            return
        outcomes = runs.replace("ok", "failed", "status")
    RunStatus(store).record(outcomes)


def billing_run_status(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Execute the requested billing runs and record each run's outcome and totals in ``run_status``.

    A run is marked 'done' only after its cycle's reports are written. A run that raises is marked
    'failed' and does not block the others. Only failed runs are retried on the next invocation.
    """
    store = ReportStore(spark, output_dir)
    run_status = RunStatus(store)
    pending_runs = validate_runs(read_table(spark, data_dir, "report_runs")).join(
        run_status.settled(), "run_id", "anti"
    )
    _execute_with_bisection(
        stage(pending_runs, "runs"),
        read_table(spark, data_dir, "order_log"),
        store,
        threshold,
    )
    return run_status.publish()


def requests_to_bills(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Build bills from raw API requests: audit rejected saves, then price, log and bill the rest.

    Only cycles affected by these requests are billed, using only log rows that came from API requests.
    Stored items are not read, so the logged ``totalcharge``, which no bill uses, is left null.
    """
    store = ReportStore(spark, output_dir)
    priced_saves = price(
        validate_saves(ingest_table(store, data_dir, "api_requests")),
        read_table(spark, data_dir, "report_costs"),
    ).withColumns(
        {"correlationid": F.col("correlation_id"), "totalcharge": F.lit(None)}
    )
    parsed_saves = priced_saves.select(
        *log_row(BILLING, "received_at"),
        F.col("request_id").alias("source_id"),
        has_item_key().alias("loggable"),
        build_rejected_save_entry().alias("audit"),
    )
    parsed_saves = stage(parsed_saves, "saves")
    log_rows = parsed_saves.where("loggable")
    affected_partitions, *_ = run_concurrently(
        spark,
        lambda: collect_cycle_partitions(_label_cycle_rows(log_rows)),
        lambda: append_log(store, log_rows, "call"),
        lambda: AUDIT_TABLE.append_new(store, unpack_audit_entries(parsed_saves)),
    )
    return _bill_cycles(
        _filter_to_cycles(read_log(store, "call"), affected_partitions),
        store,
        threshold,
    )


def expense_report(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
    report_type: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Write the report of gross, billed-back and net expenses to CSV and return it.

    Overwrites one cycle's report if a report type and dates are given, and every cycle's otherwise.
    Stored transactions and bills are used where available, so waivers are applied and the report
    reconciles with the issued bills. Other cycles fall back to the order log.
    """
    store = ReportStore(spark, output_dir)
    log = read_table(spark, data_dir, "order_log")
    if report_type or start_date or end_date:
        run = BillingRun.parse(report_type or "", start_date or "", end_date or "")
        rows, partitions = run.extract(log), [run.label]
    else:
        rows = _label_cycle_rows(log)
        partitions = collect_cycle_partitions(rows)
    stored_partitions = [
        partition
        for partition in partitions
        if store.has_cycle(TRANSACTION_REPORTS, partition)
    ]
    quotes = reports.quotes_from_transactions(
        store.read_transactions(stored_partitions)
    )
    if stored_partitions != partitions:
        quotes = quotes.unionByName(
            reports.quotes_from_log(
                rows.where(~in_cycle_partitions(stored_partitions))
            ),
            True,
        )
    expenses = stage(
        reports.build_expense_report(
            quotes, threshold, store.read_producers(partitions)
        ),
        "expenses",
    )
    store.write_expenses(expenses, partitions)
    return expenses


def quote_charges(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Itemise every bill, returning each quote's charge and the reason for it."""
    charges = add_quote_charges(
        cycle_quotes(read_table(spark, data_dir, "order_log")), threshold
    )
    return charges.select(
        *CYCLE_KEY,
        "quoteid",
        "producercode",
        "drivers",
        "costperreport",
        F.expr("if(bound, 'Y', 'N') AS waived"),
        "ratio",
        "reason",
        as_double("amount"),
    )
