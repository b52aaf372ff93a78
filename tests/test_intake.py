"""Tests for validating API requests and persisting their payloads."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from bindledger.plans import counters, intake, reliability
from tests.support import (
    ABSENT,
    NOON,
    add_file,
    to_multiset,
    call,
    event,
    log_row,
    save,
    write_tables,
)

PRICES = [{"basestate": "OH", "reporttype": "MVR", "costperreport": Decimal("2.505")}]
KEY_FIELDS_JSON = '"quoteID": "1", "reportType": "MVR"'


def test_body_must_be_single_strict_json_object(spark, tmp_path):
    valid_body = f'{{"billing": {{{KEY_FIELDS_JSON}}}}}'
    # The malformed request bodies are intentional.
    expected_outcomes = {
        valid_body: "accepted",
        f"\n {valid_body}\r\n": "accepted",
        f'{{"billing": {{{KEY_FIELDS_JSON}, "quoteID": null}}}}': "accepted",
        f"{{{KEY_FIELDS_JSON}}}": "missing_key",
        valid_body.replace("quoteID", "quoteId"): "missing_key",
        json.dumps({"billing": f"{{{KEY_FIELDS_JSON}}}"}): "missing_key",
        **dict.fromkeys(
            (
                valid_body + suffix
                for suffix in ("}", "]", ",1", ",1]", valid_body, "//")
            ),
            "bad_json",
        ),
        **dict.fromkeys(
            (valid_body.replace('"1"', token) for token in ("01", "01.5", "NaN", "1.")),
            "bad_json",
        ),
        valid_body.replace("}}", ",}}"): "bad_json",
        valid_body.replace("MVR", "M\nVR"): "bad_json",
    }
    data_dir = write_tables(
        tmp_path, api_requests=[call(body, body) for body in expected_outcomes]
    )
    outcomes_df = intake.request_intake(spark, data_dir).select("request_id", "outcome")
    assert dict(outcomes_df.collect()) == expected_outcomes


def test_flatten_preserves_number_formatting(spark, tmp_path):
    numbers = ["1.50", "2.0", "1e3", "-1.0E-2", "417", "1" * 45]
    requests = [
        call(n, f'{{"billing": {{{KEY_FIELDS_JSON}, "lob": {n}, "tracker": {n}}}}}')
        for n in numbers
    ]
    requests.append(save("text", lob='{"a": 1.50}'))
    flattened_df = intake.flatten_saves(
        spark, write_tables(tmp_path, api_requests=requests)
    )
    expected = [(n, n, 417 if n == "417" else None) for n in numbers]
    assert to_multiset(
        flattened_df.select("request_id", "lob", "tracker")
    ) == to_multiset([*expected, ("text", '{"a": 1.50}', None)])


def test_audit_keys_follow_eastern_daylight_saving(spark, tmp_path):
    sort_keys = {
        datetime(2023, 11, 5, 5, 30): "2023-11-05 01:30:00.000000",
        datetime(2023, 11, 5, 6, 30): "2023-11-05 01:30:00.000000",
        datetime(2024, 3, 10, 7, 0, 0, 120_000): "2024-03-10 03:00:00.120000",
    }
    requests = [
        call(str(timestamp), None, received_at=timestamp) for timestamp in sort_keys
    ]
    audit_df = intake.request_failure_audit(
        spark, write_tables(tmp_path, api_requests=requests)
    )
    assert to_multiset(audit_df.select("pk", "sk")) == to_multiset(
        ("UNKNOWN#Failure", sk) for sk in sort_keys.values()
    )


def test_each_request_is_written_once_to_one_destination(spark, tmp_path, out):
    requests = [
        save("save"),
        call("get", f"{{{KEY_FIELDS_JSON}}}", resource="/getBilling"),
        save("bad save", quoteID=ABSENT),
        call("lost", "ping", resource="/health"),
    ]
    data_dir = write_tables(tmp_path / "in", api_requests=requests)
    for _ in range(2):
        intake.request_intake(spark, data_dir, out)
    stored_df = spark.read.parquet(f"{out}/calls")
    assert to_multiset(
        stored_df.select("destination", "outcome", "producercode", "payload")
    ) == to_multiset(
        [
            ("saves", "accepted", "A", requests[0]["body"]),
            ("gets", "accepted", None, None),
            ("audit", "missing_key", None, requests[2]["body"]),
            ("rejects", "unknown_route", None, "ping"),
        ]
    )
    (entry,) = spark.read.parquet(f"{out}/audit").collect()
    assert (
        entry.pk == "MVR#Failure"
        and json.loads(entry.raw_input)["body"] == entry.payload
    )


def test_reads_requests_from_json_lines(spark, tmp_path):
    (tmp_path / "api_requests.json").write_text(
        json.dumps(save("r1"), default=datetime.isoformat)
    )
    assert to_multiset(
        intake.parse_payloads(spark, str(tmp_path)).select("quoteid")
    ) == to_multiset([("001",)])


def test_save_quotes_accumulates_charges_idempotently(spark, tmp_path, out):
    existing_items = [{"pk": "002", "sk": "MVR", "totalcharge": Decimal(10)}]
    first_batch = [save("r1"), save("r2", quoteID="002"), save("r3", quoteID=None)]
    data_dir = write_tables(
        tmp_path / "in",
        api_requests=first_batch,
        quote_store=existing_items,
        report_costs=PRICES,
    )
    intake.save_quotes(spark, data_dir, out)
    add_file(data_dir, "api_requests", [save("r4", NOON + timedelta(days=1))])

    items_df = intake.save_quotes(spark, data_dir, out)
    assert to_multiset(
        items_df.select("pk", "merge_action", "saves", "totalcharge", "charge")
    ) == to_multiset(
        [
            ("001", "inserted", 2, Decimal("5.01"), Decimal("7.515")),
            ("002", "updated", 1, Decimal("12.505"), Decimal("5.01")),
        ]
    )
    changes_df = spark.read.parquet(f"{out}/item_changes").select(
        "request_id", "event_name"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("r1", "INSERT"), ("r2", "MODIFY"), ("r4", "MODIFY")]
    )
    assert spark.read.parquet(f"{out}/unkeyed_saves").first().request_id == "r3"

    merged_items = items_df.collect()
    replay_dir = write_tables(
        tmp_path / "again",
        api_requests=first_batch,
        quote_store=[item.asDict() for item in merged_items],
        report_costs=PRICES,
    )
    assert to_multiset(intake.save_quotes(spark, replay_dir, out)) == to_multiset(
        merged_items
    )


def test_events_are_counted_once(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in", producer_events=[event(1), event(2, quoteID="")]
    )
    counters.counter_upsert(spark, data_dir, out)
    add_file(data_dir, "producer_events", [event(3, policyNumber="P1")])
    key = ("v0ProducerCode#MVR", "OrderMonth#1#OrderYear#2023#ProducerCode#A")
    assert to_multiset(counters.counter_upsert(spark, data_dir, out)) == to_multiset(
        [(*key, "inserted", 1, 1, 100)]
    )
    (invalid_event,) = spark.read.parquet(
        f"{out}/counted_events/usable=false"
    ).collect()
    assert invalid_event.event_json == event(2, quoteID="")["event_json"]

    merged_counters = [
        counter.asDict()
        for counter in spark.read.parquet(f"{out}/merged_counters").collect()
    ]
    replay_dir = write_tables(
        tmp_path / "again",
        producer_events=[event(1)],
        producer_counters=merged_counters,
    )
    assert to_multiset(counters.counter_upsert(spark, replay_dir, out)) == to_multiset(
        [(*key, "inserted", 1, 1, 100)]
    )


def test_lookups_can_use_rebuilt_counters(spark, tmp_path, out):
    params = {
        "reporttype": "MVR",
        "ordermonth": "1",
        "orderyear": "2023",
        "producercode": "A",
    }
    lookups = [{"lookup_id": 1, "params": params}]
    data_dir = write_tables(
        tmp_path / "in", order_log=[log_row("001")], ratio_lookups=lookups
    )
    counters.rebuild_counters(spark, data_dir, out)
    (result,) = counters.bind_ratio_lookup(spark, data_dir, f"{out}/rebuilt").collect()
    assert json.loads(result.response_json) == {
        "orderCounter": 1,
        "bindCounter": 0,
        "bindRatio": "0",
    }


def test_failed_saves_are_replayed_through_intake(spark, tmp_path, out):
    failure = {"pk": "MVR#Failure", "status": "Failure", "payload": save("r1")["body"]}
    audit_rows = [
        failure | {"sk": "2023-01-10 07:00:00.000000", "correlationid": "c1"},
        failure | {"sk": "2023-01-10 08:00:00.000000", "correlationid": ""},
    ]
    reliability.failed_save_replay(
        spark, write_tables(tmp_path / "in", audit_log=audit_rows), out
    )
    (replayed,) = intake.request_intake(spark, f"{out}/replay").collect()
    assert (replayed.outcome, replayed.correlation_id, replayed.quoteid) == (
        "accepted",
        "c1",
        "001",
    )
    assert spark.read.parquet(f"{out}/unreplayable_failures").count() == 1


def test_jobs_share_audit_table_without_duplicates(spark, odd_dir, out):
    intake.request_intake(spark, odd_dir, out)
    expected = to_multiset(reliability.audit_append(spark, odd_dir))
    for _ in range(2):
        assert to_multiset(reliability.audit_append(spark, odd_dir, out)) == expected
    new_failures_df = spark.read.parquet(f"{out}/audit").where(
        "origin != 'stored' AND status = 'Failure'"
    )
    assert all(entry.raw_input is not None for entry in new_failures_df.collect())
