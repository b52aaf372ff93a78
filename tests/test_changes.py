"""Test change feed consumers against a Python reference that recursively decodes type tags."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bindledger.functions.tagged import untag
from bindledger.operators import images
from bindledger.plans import changes
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SQL,
    add_file,
    to_multiset,
    batch,
    list_data_files,
    image,
    record,
    run_sql,
    to_tagged_value,
    untagged,
    write_tables,
)

CHARGE_FIELDS = ("Charge", "currentRequestCharge", "totalCharge", "costPerReport")

_TRICKY_TEXT = (
    st.sampled_from(["S", "N", "M", "L", "NULL", '{"N":"1"}', '"}', "\\", "]}"])
    | st.text()
)
_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.decimals(-999, 999, places=3)
    | _TRICKY_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TRICKY_TEXT, children, max_size=3),
)
# (encoded, expected decoded) pairs with deliberately malformed type tags.
_MALFORMED_VALUES = st.recursive(
    _VALUES.map(lambda value: (to_tagged_value(value), value))
    | st.sampled_from(
        [1, "x", None, [], {}, [[1], {}], {"plain": [1]}, {"a": {"b": "}"}}]
    ).map(lambda raw_value: (raw_value, raw_value)),
    lambda children: (
        st.lists(children, max_size=3).map(
            lambda pairs: (
                {"L": [a for a, _ in pairs], "surplus": [{}]},
                [b for _, b in pairs],
            )
        )
        | st.dictionaries(_TRICKY_TEXT, children, max_size=3).map(
            lambda pairs: (
                {"M": {key: a for key, (a, _) in pairs.items()}},
                {key: b for key, (_, b) in pairs.items()},
            )
        )
    ),
)


def loads(text):
    return text and json.loads(text, parse_float=Decimal)


def compact_json_literal(value):
    return F.lit(json.dumps(value, separators=(",", ":")))


def read_feed_records(data_dir):
    records = {}
    for row in pq.read_table(f"{data_dir}/change_feed.parquet").to_pylist():
        try:
            batch_records = json.loads(row["batch_json"])["Records"]
        except (ValueError, TypeError):
            continue
        records |= {
            (row["batch_id"], index): change
            for index, change in enumerate(batch_records)
        }
    return records


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, sample_data):
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.01")


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(_VALUES, min_size=8, max_size=12))
def test_tag_untag_round_trip(spark, value):
    decoded_col = untag(compact_json_literal(to_tagged_value(value)))
    assert (
        loads(spark.range(1, numPartitions=1).select(decoded_col).first()[0]) == value
    )


def test_untagged_numbers_are_valid_json(spark):
    inputs = ["5.0", "5.50", "100", "0", "007", "+2", "-0.5", ".5", "abc", ""]
    inputs += ["1E3", "1E+2", "-1.5e1", "1200E-2", "0.012E3", "1.25E1", "0E5", "1E9999"]
    numbers_df = spark.range(1).select(
        F.explode(F.array(*(compact_json_literal({"N": text}) for text in inputs)))
    )
    decoded = ",".join(
        row[0] for row in numbers_df.select(untag(F.col("col"))).collect()
    )
    assert (
        decoded
        == "5,5.50,100,0,7,2,-0.5,0.5,null,null,1000,100,-15,12,12,1.25E1,0,null"
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(_MALFORMED_VALUES, min_size=8, max_size=12))
def test_malformed_tag_does_not_affect_other_values(spark, pairs):
    input_df = spark.range(1, numPartitions=1).select(
        F.explode(F.array(*(compact_json_literal(value) for value, _ in pairs)))
    )
    assert [
        loads(row[0]) for row in input_df.select(untag(F.col("col"))).collect()
    ] == [expected for _, expected in pairs]


def test_published_events_match_enriched_payloads(spark, data_dir, out):
    records = read_feed_records(data_dir)
    valid_rows = (
        run_sql(data_dir, SQL["change_triage"]).filter("outcome = 'publish'").fetchall()
    )
    events = changes.change_publish(spark, data_dir, out).collect()
    assert sorted(row[:2] for row in events) == sorted(row[:2] for row in valid_rows)

    for row in events:
        item = untagged({"M": records[row[:2]]["dynamodb"]["NewImage"]})
        charges = [
            item[key] if isinstance(item.get(key), Decimal) else 0
            for key in CHARGE_FIELDS
        ]
        expected = item["payload"] | {
            key: item[key] for key in ("PK", "SK", "chargeUpdatedFlag")
        }
        fields = expected["billing"]
        fields |= {
            "reportType": item["ReportType"],
            "correlationID": item["CorrelationID"],
        }
        fields |= dict(zip(("charge", *CHARGE_FIELDS[1:]), charges))
        assert loads(row.event_json) == expected
        ids = [
            None if fields[key] is None else str(fields[key])
            for key in ("producerCode", "quoteID")
        ]
        attributes = [
            item[key]
            for key in ("PK", "SK", "chargeUpdatedFlag", "ReportType", "CorrelationID")
        ]
        assert list(row[2:-1]) == [*ids, *attributes, *charges]
        assert all(
            isinstance(loads(row.event_json)["billing"][key], int)
            == (fields[key] % 1 == 0)
            for key in CHARGE_FIELDS[1:]
        )

    files = sorted(list_data_files(f"{out}/events"))
    messages = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (row["arrived_at"].date(), row["key"], row["batch_id"], row["record_index"])
        for row in messages
        if row["key"]
    ]
    assert sort_keys == sorted(sort_keys)
    sequence_entries = sorted(
        (row["sequence_number"], row["batch_id"], row["record_index"])
        for row in messages
    )
    assert [entry[1:] for entry in sequence_entries] == sorted(
        row[:2] for row in events
    )
    assert sorted(row["value"] for row in messages) == sorted(
        row.event_json for row in events
    )


def test_apply_change_feed_matches_sequential_replay(spark, data_dir):
    stored_items = pq.read_table(f"{data_dir}/quote_store.parquet").to_pylist()
    expected_items = {
        (item["pk"], item["sk"]): item | {"origin": "store"} for item in stored_items
    }
    for _, change in sorted(read_feed_records(data_dir).items()):
        key = tuple(
            change["dynamodb"]["Keys"][key_name]["S"] for key_name in ("PK", "SK")
        )
        if change["eventName"] == "REMOVE":
            expected_items.pop(key, None)
        elif not key[0].startswith("v0ProducerCode#"):
            new_image = change["dynamodb"]["NewImage"]
            tags = {"CorrelationID": "S", "chargeUpdatedFlag": "BOOL", "payload": "M"}
            expected_items[key] = {"pk": key[0], "sk": key[1], "origin": "feed"} | {
                name.lower(): (
                    untagged(new_image[name])
                    if tag in new_image.get(name, ())
                    else None
                )
                for name, tag in (tags | dict.fromkeys(CHARGE_FIELDS, "N")).items()
            }

    actual_items = [
        row.asDict() for row in changes.apply_change_feed(spark, data_dir).collect()
    ]
    assert len(actual_items) == len(expected_items)
    for item in actual_items:
        try:
            policy_number = loads(item["payload"])["billing"]["policyNumber"]
        except (ValueError, TypeError, KeyError):
            policy_number = None
        assert item.pop("policynumber") == (
            None if policy_number is None else str(policy_number)
        )
        if item["origin"] == "feed":
            item["payload"] = loads(item["payload"])
        assert item == expected_items[item["pk"], item["sk"]]


def test_apply_change_feed_is_idempotent(spark, odd_dir, tmp_path):
    first_result = changes.apply_change_feed(spark, odd_dir).collect()
    replay_dir = write_tables(
        tmp_path,
        quote_store=[row.asDict() for row in first_result],
        change_feed=generate_edge_case_tables()["change_feed"],
    )
    assert to_multiset(changes.apply_change_feed(spark, replay_dir)) == to_multiset(
        first_result
    )


def test_decodes_deeply_nested_leaves(spark, tmp_path):
    def make_nested_image(value):
        for _ in range(100):
            value = {"M": [value]}
        return {"deep": to_tagged_value(value), "same": to_tagged_value({"a": 1})}

    data_dir = write_tables(
        tmp_path,
        change_feed=[
            batch(1, record("MODIFY", make_nested_image([]), make_nested_image(5)))
        ],
    )
    path = "deep" + ".M.0" * 100
    leaves_df = changes.decode_change_images(spark, data_dir).select("leaf_path", "tag")
    assert to_multiset(leaves_df) == to_multiset([(path, "L"), ("same.a", "N")])
    assert to_multiset(changes.change_field_diffs(spark, data_dir)) == to_multiset(
        [(1, 0, path, "N", "5", "L", None)]
    )


def test_shallow_image_is_decoded_within_one_aggregate_loop(
    spark, tmp_path, monkeypatch
):
    original_aggregate = F.aggregate
    step_marker = F.array(F.struct(*[F.lit("step")] * 5))

    def append_marker(state):
        return state.withField(
            "leaves", F.concat(state["leaves"], step_marker.cast(images._LEAVES_DDL))
        )

    def instrumented_aggregate(steps, initial_value, merge):
        return original_aggregate(
            steps,
            initial_value,
            lambda acc, step: F.transform(F.array(merge(acc, step)), append_marker)[0],
        )

    monkeypatch.setattr(F, "aggregate", instrumented_aggregate)
    data_dir = write_tables(tmp_path, change_feed=[batch(1, record("INSERT", image()))])
    steps_df = changes.decode_change_images(spark, data_dir).where("leaf_path = 'step'")
    assert 0 < steps_df.count() <= images._STEPS_PER_LOOP


def test_emits_each_leaf_once_across_loop_boundaries_and_malformed_batches(
    spark, tmp_path
):
    def make_nested_item(depth):
        return {"n": depth} | ({"in": make_nested_item(depth - 1)} if depth > 1 else {})

    depths = [1, 7, 8, 9, 16, 17, 72, 73]
    nested_batch = batch(
        1,
        *(
            record("INSERT", to_tagged_value(make_nested_item(depth))["M"])
            for depth in depths
        ),
    )
    # Deliberately malformed batches and records.
    corrupt_batches = [
        batch(2) | {"batch_json": text}
        for text in (None, "", nested_batch["batch_json"][:-1])
    ]
    no_image_batch = batch(
        3, record("REMOVE"), record("INSERT", None), record("INSERT", {}), "text"
    )
    null_id_batch = batch(None, record("INSERT", {"a": {"N": "1"}, "untagged": 2}))
    data_dir = write_tables(
        tmp_path,
        change_feed=[
            nested_batch,
            nested_batch,
            *corrupt_batches,
            no_image_batch,
            batch(4),
            null_id_batch,
        ],
    )
    expected = [
        (1, index, "in." * level + "n", "N", None, float(depth - level), None)
        for index, depth in enumerate(depths)
        for level in range(depth)
    ]
    expected += [(None, 0, "a", "N", None, 1.0, None)]
    assert to_multiset(changes.decode_change_images(spark, data_dir)) == to_multiset(
        expected
    )


def test_large_batches_arrays_and_strings_are_not_truncated(spark, tmp_path):
    fields = {
        "driver": [{"licenseNumber": str(n)} for n in range(10_000)],
        "note": 'a"\\\n' * 250_000,
    }
    records = [record("INSERT", image(fields)), *[record("MODIFY", image())] * 3_000]
    data_dir = write_tables(tmp_path, change_feed=[batch(1, *records)])
    events_df = changes.change_publish(spark, data_dir)
    assert events_df.count() == 3_001
    published = loads(events_df.where("record_index = 0").first().event_json)["billing"]
    assert {key: published[key] for key in fields} == fields
    leaves_per_image = 12
    assert (
        changes.decode_change_images(spark, data_dir).count()
        == 3_001 * leaves_per_image + 10_001
    )


def test_invalid_record_does_not_fail_its_batch(spark, tmp_path, out):
    # Deliberately malformed records.
    malformed_image = image()
    malformed_image["payload"]["M"]["extra"] = {"plain": [1]}
    records = [
        record("REMOVE"),
        "text",
        record("INSERT", image({"firstOrderDate": "02/30/2023"})),
        record("INSERT", malformed_image),
        record("INSERT", image()),
    ]
    data_dir = write_tables(tmp_path / "in", change_feed=[batch(1, *records)] * 2)
    events = changes.change_publish(spark, data_dir, out).collect()
    published = {row.record_index: loads(row.event_json) for row in events}
    assert published == {3: published[4] | {"extra": {"plain": [1]}}, 4: published[4]}
    assert published[4]["PK"] == published[4]["billing"]["quoteID"] == "001"
    (failure,) = (
        spark.read.parquet(f"{out}/audit").where("status = 'Failure'").collect()
    )
    assert loads(failure.raw_input) == records[2]
    assert loads(failure.payload) == untagged(
        records[2]["dynamodb"]["NewImage"]["payload"]
    )


def test_incremental_publish_appends_events(spark, tmp_path, out):
    for batch_id, tracker in enumerate(["1E3", "1E+2"]):
        feed = [batch(batch_id, record("INSERT", image({"tracker": Decimal(tracker)})))]
        changes.change_publish(
            spark, write_tables(tmp_path / tracker, change_feed=feed), out
        )
    events = spark.read.parquet(f"{out}/events").orderBy("sequence_number").collect()
    assert [
        repr(json.loads(event.value)["billing"]["tracker"]) for event in events
    ] == ["1000", "100"]
    assert spark.read.parquet(f"{out}/audit").count() == 2


def test_feed_gaps_include_missing_retry_and_missing_initial_insert(
    spark, tmp_path, out
):
    initial_image = image(totalCharge=5)
    updated_image = image(totalCharge=10)
    records = [
        *(
            record("INSERT", initial_image, pk=pk)
            for pk in ("sound", "retried", "stored twice")
        ),
        record(
            "MODIFY", updated_image, dict(reversed(initial_image.items())), pk="sound"
        ),
        *(
            record("MODIFY", updated_image, updated_image, pk=pk)
            for pk in ("retried", "never stored", "stale")
        ),
        record("REMOVE", old=initial_image, pk="stored"),
    ]
    stored_items = [
        {"pk": pk, "sk": "MVR", "correlationid": "c1", "totalcharge": 5}
        for pk in ("stored", "stale", "stored twice")
    ]
    changes.change_feed_gaps(
        spark,
        write_tables(
            tmp_path / "in", change_feed=[batch(1, *records)], quote_store=stored_items
        ),
        out,
    )
    assert dict(
        spark.read.parquet(f"{out}/feed_gaps").select("pk", "gap").collect()
    ) == {
        "retried": "lost_update",
        "stale": "lost_update",
        "never stored": "lost_insert",
        "stored twice": "lost_remove",
    }


def test_land_order_log_filters_by_arrival_range(spark, tmp_path):
    feed = [
        batch(day, record("INSERT", image()), at=datetime(2023, 1, day))
        for day in (9, 10, 11)
    ]
    order_log_df = changes.land_order_log(
        spark,
        write_tables(tmp_path, change_feed=feed),
        None,
        "2023-01-10",
        "2023-01-11",
    )
    assert to_multiset(order_log_df.select("ingestion_yyyymmdd")) == to_multiset(
        [(20230110,)]
    )


def test_land_order_log_resumes_without_data_loss_or_duplicates(spark, tmp_path, out):
    first_batch = batch(
        1, record("INSERT", image()), record("MODIFY", image(ReportType="CLUE"))
    )
    data_dir = write_tables(tmp_path / "in", change_feed=[first_batch])
    changes.land_order_log(spark, data_dir, out)
    # Simulate a partial commit in which only one of the two files was written.
    list_data_files(
        f"{out}/order_log.parquet/log_type=clue/ingestion_yyyymmdd=20230110"
    ).pop().unlink()

    second_batch = batch(
        2, record("MODIFY", image()), record("MODIFY", image(chargeUpdatedFlag="yes"))
    )
    add_file(data_dir, "change_feed", [first_batch, second_batch])
    order_log_df = changes.land_order_log(spark, data_dir, out)
    assert to_multiset(order_log_df.select("log_type")) == to_multiset(
        [("mvr",), ("mvr",), ("clue",)]
    )
    (rejected,) = spark.read.parquet(f"{out}/rejected_changes").collect()
    assert rejected[:3] == (2, 1, "missing_attribute")
