"""Tests for the tables written by the order log maintenance jobs."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from bindledger.plans import order_log
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table
from tests.support import (
    NOON,
    add_file,
    to_multiset,
    list_data_files,
    log_row,
    write_tables,
)

DAILY_LOG_ROWS = [
    log_row("001", policynumber="P1"),
    log_row("002"),
    log_row("003", log_type="clue"),
    # A late-arriving save with an earlier event time.
    log_row(
        "001",
        totalordereddrivers=4,
        currenttimestamp=NOON - timedelta(1),
        ingestion_yyyymmdd=20230112,
    ),
    log_row("004", ingestion_yyyymmdd=20230113),
]
EXPECTED_MERGED = [("001", "P1", 4), ("002", "", 1), ("003", "", 1), ("004", "", 1)]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, out
):
    log_df = read_table(
        spark, write_tables(tmp_path / "in", order_log=DAILY_LOG_ROWS), "order_log"
    )
    table = order_log.QuoteTable(TableStore(spark, out))
    table.merge(log_df, through=20230110)
    unaffected_files = list_data_files(f"{out}/quotes/log_type=clue")

    table.merge(log_df.where("ingestion_yyyymmdd > 20230110"))
    assert to_multiset(
        table.read().select("quoteid", "policynumber", "drivers")
    ) == to_multiset(EXPECTED_MERGED)
    assert table.last_merged_day() == 20230113
    merged_files = list_data_files(out)
    table.merge(log_df)
    assert unaffected_files < merged_files == list_data_files(out)


def test_merge_recovers_from_interrupted_partition_swap(
    spark, tmp_path, out, monkeypatch
):
    log_df = read_table(
        spark, write_tables(tmp_path / "in", order_log=DAILY_LOG_ROWS), "order_log"
    )
    table = order_log.QuoteTable(TableStore(spark, out))
    table.merge(log_df, through=20230110)

    def delete_partition_and_fail(*args):
        for file in list_data_files(f"{out}/quotes/log_type=mvr"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "replace_partitions", delete_partition_and_fail)
        table.merge(log_df, through=20230112)
    table.merge(log_df)
    assert to_multiset(
        table.read().select("quoteid", "policynumber", "drivers")
    ) == to_multiset(EXPECTED_MERGED)


def test_merge_includes_late_rows_for_already_merged_day(spark, tmp_path, out):
    def append_and_merge(*rows):
        add_file(tmp_path, "order_log", rows)
        merged_df = order_log.incremental_quote_merge(
            spark, str(tmp_path), 20230131, out
        )
        return dict(merged_df.select("quoteid", "merge_action").collect())

    assert append_and_merge(log_row("1")) == {"1": "kept"}
    assert append_and_merge(
        log_row("2"), log_row("3", ingestion_yyyymmdd=20230205)
    ) == {"1": "kept", "2": "kept", "3": "inserted"}
    new_rows = log_row("4", ingestion_yyyymmdd=20230205), log_row(
        "1", policynumber="P", ingestion_yyyymmdd=20230206
    )
    assert append_and_merge(*new_rows) == {
        "1": "updated",
        "2": "kept",
        "3": "inserted",
        "4": "inserted",
    }


def test_compaction_writes_one_file_per_day_and_overwrites_output(spark, tmp_path, out):
    order_log.compact_order_log(
        spark, write_tables(tmp_path / "old", order_log=DAILY_LOG_ROWS), out
    )
    rows = [
        log_row(str(n % 200), ingestion_yyyymmdd=20230110 + n // 200)
        for n in range(400)
    ]
    data_dir = write_tables(tmp_path / "in", order_log=rows)
    source_files = list_data_files(data_dir)
    compacted_df = order_log.compact_order_log(spark, data_dir, out)
    assert to_multiset(compacted_df.select("ingestion_yyyymmdd", "copies")) == {
        (20230110, 2): 200
    }
    assert len(list_data_files(out)) == 1 and list_data_files(data_dir) == source_files


def test_invalid_rows_are_quarantined_with_failed_rules(spark, tmp_path, out):
    rows = [log_row("001"), log_row("", costperreport=0.0, closedate=date(2023, 3, 30))]
    order_log.log_quality_profile(
        spark, write_tables(tmp_path / "in", order_log=rows), out
    )
    (invalid_row,) = spark.read.parquet(f"{out}/quarantined_rows").collect()
    assert invalid_row.broken_rules == ["no_quote", "bad_cost", "wrong_close"]


def test_malformed_lines_are_quarantined(spark, tmp_path, out):
    # The malformed CSV lines are intentional.
    csv_lines = [
        "quoteid,lob,totaldrivers",
        '007,"a,""b""",2.0',
        "008,x,two",
        '009,"cut, off',
        "",
    ]
    file_metadata = {"file_id": 1, "log_type": "mvr", "ingestion_yyyymm": 202303}
    rows = [
        file_metadata | {"line_no": n, "line_text": text}
        for n, text in enumerate(csv_lines)
    ]
    parsed_df = order_log.read_extracts_typed(
        spark, write_tables(tmp_path / "in", extract_lines=rows), out
    )
    assert to_multiset(
        parsed_df.select("quoteid", "lob", "totaldrivers", "bad_fields", "short_line")
    ) == to_multiset(
        [
            ("007", 'a,"b"', 2, 0, False),
            ("008", "x", None, 1, False),
            ("009", "cut, off", None, 0, True),
        ]
    )
    quarantined = spark.read.parquet(f"{out}/quarantined_lines").collect()
    assert sorted(line.line_text for line in quarantined) == csv_lines[2:4]
