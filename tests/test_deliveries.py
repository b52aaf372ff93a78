"""Test ingestion of tables delivered as JSON Lines. The corrupt lines are synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bindledger.catalog import JOBS
from bindledger.sources import json_lines
from bindledger.sources.tables import read_table
from bindledger.streaming.runner import TriggerConfig, StreamJob, await_consumers
from tests.support import (
    NOON,
    add_file,
    to_multiset,
    batch,
    call,
    list_data_files,
    image,
    log_row,
    record,
    save,
)


def line(row):
    return json.dumps(row, default=lambda value: value.isoformat())


def append_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a") as file:
        file.writelines(f"{text}\n" for text in lines)


def test_valid_lines_load_unchanged_and_corrupt_lines_preserve_raw_text(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox 202201"
    timestamp = NOON + timedelta(microseconds=7)
    bodies = [None, "", "  ", "a\nb\r\n ", '{"billing": {"cut', "é🙂\\\0"]
    requests = [
        call(f"r{n}", body, received_at=timestamp) for n, body in enumerate(bodies)
    ]
    valid_line = line(requests[1])
    corrupt_lines = [
        valid_line[:-1],
        valid_line[:-1],
        valid_line + valid_line,
        f"[{valid_line}]",
        valid_line.replace('"', "'"),
        "null",
        "",
        "}",
    ]
    append_lines(
        input_dir / "api_requests.json/file_month=202301/a.jsonl",
        corrupt_lines[0],
        *map(line, requests),
        *corrupt_lines[1:],
    )
    append_lines(input_dir / "change_feed-202302.jsonl", line(batch(-(2**63))), "{}")

    expected = [
        ("api_requests", 202301, "corrupt", *[None] * 4, text) for text in corrupt_lines
    ]
    expected += [
        (
            "api_requests",
            202301,
            "loaded",
            row["request_id"],
            timestamp,
            "/saveBilling",
            row["body"],
            None,
        )
        for row in requests
    ]
    expected += [
        (
            "change_feed",
            202302,
            "loaded",
            str(-(2**63)),
            NOON,
            None,
            '{"Records": []}',
            None,
        )
    ]
    expected += [("change_feed", 202302, "loaded", *[None] * 5)]
    for _ in range(2):
        assert to_multiset(
            JOBS["load_json_lines"](spark, str(input_dir), out)
        ) == to_multiset(expected)
    file_names_df = (
        spark.read.parquet(f"{out}/corrupt_lines").select("file_name").distinct()
    )
    assert to_multiset(file_names_df) == to_multiset(
        [("api_requests.json/file_month=202301/a.jsonl",)]
    )


def test_load_resumes_ingests_new_lines_and_feeds_downstream_jobs(spark, tmp_path, out):
    first_request = save("r1") | {"headers": {"x-correlation-id": "c1", "other": None}}
    append_lines(
        tmp_path / "in/api_requests.json/a",
        line(first_request),
        line(save("r2", datetime(2023, 2, 1))),
    )
    JOBS["load_json_lines"](spark, str(tmp_path / "in"), out)
    # Simulate a partial commit in which only one of the two files was written.
    list_data_files(f"{out}/api_requests.parquet/month=202302").pop().unlink()
    append_lines(
        tmp_path / "in/api_requests.json/a", line(save("r3") | {"headers": None})
    )
    append_lines(
        tmp_path / "in/change_feed.json", line(batch(1, record("INSERT", image())))
    )
    assert JOBS["load_json_lines"](spark, str(tmp_path / "in"), out).count() == 4
    outcomes_df = JOBS["request_intake"](spark, out).select("correlation_id", "outcome")
    assert to_multiset(outcomes_df) == to_multiset(
        [("c1", "accepted"), ("r2", "accepted"), ("r3", "no_headers")]
    )
    assert to_multiset(
        JOBS["change_publish"](spark, out).select("batch_id", "quoteid")
    ) == to_multiset([(1, "001")])


def test_load_parses_each_line_once_per_run(spark, tmp_path, out, monkeypatch):
    original_parse_lines = json_lines.parse_lines
    parse_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_line(text):
        parse_count.add(1)
        return text

    def instrumented_parse_lines(*args):
        return original_parse_lines(*args).withColumn(
            "raw_line", count_line("raw_line")
        )

    monkeypatch.setattr(json_lines, "parse_lines", instrumented_parse_lines)
    append_lines(
        tmp_path / "in/api_requests.json", line(save("r1")), line(save("r2"))[:-1]
    )
    append_lines(tmp_path / "in/change_feed.json", line(batch(1)), line(batch(2))[:-1])
    for run in (1, 2):
        assert JOBS["load_json_lines"](spark, str(tmp_path / "in"), out).count() == 4
        assert parse_count.value == 4 * run
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_load_handles_duplicate_lines_duplicate_keys_null_ids_and_empty_files(
    spark, tmp_path, out
):
    null_id_line = line(call(None, None))
    truncated_line = line(batch(1))[:-1]
    append_lines(
        tmp_path / "in/api_requests.json/a",
        null_id_line,
        null_id_line,
        '{"request_id": "a", "request_id": "b"}',
    )
    append_lines(tmp_path / "in/api_requests.json/empty")
    append_lines(
        tmp_path / "in/change_feed.json",
        truncated_line,
        truncated_line,
        '{"batch_id": 1, "batch_id": 2}',
    )
    expected = [("loaded", None, None), ("corrupt", None, truncated_line)] * 2
    expected += [("loaded", "b", None), ("loaded", "2", None)]
    for _ in range(2):
        lines_df = JOBS["load_json_lines"](spark, str(tmp_path / "in"), out)
        assert to_multiset(
            lines_df.select("status", "record_id", "raw_line")
        ) == to_multiset(expected)


@pytest.mark.parametrize(
    "name",
    ["request_intake", "stream_request_intake", "change_publish", "stream_fan_out"],
)
def test_job_quarantines_truncated_json_line_once(spark, tmp_path, out, name):
    source, row = (
        ("api_requests", save("r1"))
        if "intake" in name
        else ("change_feed", batch(1, record("INSERT", image())))
    )
    append_lines(tmp_path / f"{source}.json", line(row)[:-9], line(row))
    for _ in range(2):
        assert JOBS[name](spark, str(tmp_path), output_dir=out).count() == 1 + (
            name == "stream_fan_out"
        )
    quarantined_df = spark.read.parquet(f"{out}/corrupt_lines").select(
        "source", "file_name", "raw_line"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(source, f"{source}.json", line(row)[:-9])]
    )


def test_json_lines_reader_discovers_partition_columns(spark, tmp_path):
    row = {name: value for name, value in log_row("007").items() if name != "log_type"}
    append_lines(tmp_path / "order_log.json/log_type=clue/a", line(row), line(row)[1:])
    (loaded_row,) = read_table(spark, str(tmp_path), "order_log").collect()
    non_null_fields = {
        name: value for name, value in loaded_row.asDict().items() if value is not None
    }
    assert non_null_fields == row | {"log_type": "clue"}


def test_read_only_report_warns_about_skipped_corrupt_lines(spark, tmp_path, caplog):
    valid_line = line(save("r1"))
    append_lines(tmp_path / "api_requests.json/a", valid_line)
    assert (
        JOBS["flatten_saves"](spark, str(tmp_path)).count() == 1
        and "corrupt" not in caplog.text
    )
    append_lines(tmp_path / "api_requests.json/b", valid_line[:-1], valid_line[:-1])
    append_lines(tmp_path / "api_requests.json/c", valid_line[1:])
    assert JOBS["flatten_saves"](spark, str(tmp_path)).count() == 1
    assert (
        "3 corrupt lines in 2 files" in caplog.text
        and "api_requests.json/b" in caplog.text
    )


@pytest.mark.parametrize(
    ("max_file_age", "taken"), [(None, [900, 890, 100]), ("30d", [900, 890])]
)
def test_stream_skips_old_files_only_when_max_file_age_is_set(
    spark, tmp_path, out, max_file_age, taken
):
    for file_index, day in enumerate([900, 890, 100]):
        add_file(tmp_path, "change_feed", [batch(day)])
        os.utime(
            tmp_path / f"change_feed.parquet/part-{file_index}.parquet",
            (day * 86_400,) * 2,
        )
        job = StreamJob(
            spark, str(tmp_path), out, TriggerConfig(max_file_age=max_file_age)
        )
        await_consumers(job.to_table("copy", job.follow("change_feed"), []))
    assert to_multiset(
        spark.read.parquet(f"{out}/copy").select("batch_id")
    ) == to_multiset((day,) for day in taken)
