"""Test that bind-ratio point lookups scan only the data needed for the requested keys."""

from __future__ import annotations

import pyarrow.parquet as pq

from bindledger.cli import main
from bindledger.operators.counters import LOOKUP_PARAMETERS
from bindledger.plans.counters import bind_ratio_lookup, counter_point_read
from bindledger.sources import counter_store
from bindledger.sources.counter_store import CounterStore
from tests.support import (
    to_multiset,
    list_data_files,
    get_executed_plan,
    settings,
    write_tables,
)

LOOKUP_RESULT_COLUMNS = ("found", "ordercounter", "bindcounter", "bindratio")


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for n in range(leaves.size())
        if "parquet" in (leaf := leaves.apply(n)).nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def counter(producer_code, order_count):
    key = {
        "pk": "v0ProducerCode#MVR",
        "sk": f"OrderMonth#1#OrderYear#2023#ProducerCode#{producer_code}",
    }
    return key | {"ordercounter": order_count}


def test_hit_scans_one_row_group_and_misses_skip_most_row_groups(
    spark, out, monkeypatch
):
    monkeypatch.setattr(counter_store, "COUNTERS_PER_SHARD", 50_000)
    monkeypatch.setattr(counter_store, "COUNTERS_PER_ROW_GROUP", 1_000)
    store = CounterStore(spark, out)
    store.refresh(
        spark.range(0, 400_000, 2).selectExpr(
            "'v0ProducerCode#MVR' AS pk",
            "'OrderMonth#1#OrderYear#2023#ProducerCode#é' || id AS sk",
            *(f"id AS {name}" for name in LOOKUP_RESULT_COLUMNS[1:3]),
            "7 AS bindratio",
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hit_df = store.answer([("MVR", "1", "2023", "é123456")])
        assert to_multiset(hit_df.select(*LOOKUP_RESULT_COLUMNS)) == to_multiset(
            [(True, 123456, 123456, 7)]
        )
        assert len(hit_df.inputFiles()) == 1 and 0 < count_scanned_rows(hit_df) <= 1_000
        # Each key is within some row group's key range, so min/max statistics cannot rule it out.
        misses_df = store.answer(
            [("MVR", "1", "2023", f"é{n}") for n in range(100_001, 400_000, 15_000)]
        )
        assert (
            to_multiset(misses_df.select("found")) == to_multiset([(False,)] * 20)
            and count_scanned_rows(misses_df) <= 2_000
        )


def test_point_reads_match_bulk_lookup(spark, sample_data, out, monkeypatch):
    monkeypatch.setattr(counter_store, "COUNTERS_PER_SHARD", 100)
    data_dir = str(sample_data / "sf0.01")
    lookups = pq.read_table(f"{data_dir}/ratio_lookups.parquet").to_pylist()[:150]
    requests = [
        [dict(row["params"] or ()).get(name) for name in LOOKUP_PARAMETERS]
        for row in lookups
    ]
    bulk_results = {
        row[0]: row[1:]
        for row in bind_ratio_lookup(spark, data_dir)
        .select("lookup_id", *LOOKUP_RESULT_COLUMNS)
        .collect()
    }
    expected = [
        (*(param or "" for param in request), *bulk_results[row["lookup_id"]])
        for request, row in zip(requests, lookups)
    ]
    for count in (150, 20, 1, 0):
        assert to_multiset(
            counter_point_read(spark, data_dir, requests[:count], out)
        ) == to_multiset(expected[:count])


def test_point_reads_use_last_refreshed_snapshot_without_modifying_store(
    spark, tmp_path, out
):
    requests = [("MVR", "1", "2023", code) for code in "AB"]

    def read_order_counts(data_dir, **options):
        results_df = counter_point_read(spark, data_dir, requests, out, **options)
        return dict(results_df.select("producercode", "ordercounter").collect())

    assert read_order_counts(
        write_tables(tmp_path / "old", producer_counters=[counter("A", 1)])
    ) == {"A": 1, "B": None}
    store_files = list_data_files(out)
    new_data_dir = write_tables(tmp_path / "new", producer_counters=[counter("B", 2)])
    assert (
        read_order_counts(new_data_dir) == {"A": 1, "B": None}
        and list_data_files(out) == store_files
    )
    for _ in range(2):
        assert read_order_counts(new_data_dir, refresh=True) == {"A": None, "B": 2}
    options = [
        "--output-dir",
        out,
        "--calls",
        *requests[1],
        "--result",
        f"{out}/answer",
    ]
    main(["counter_point_read", "nowhere", *options])
    assert to_multiset(spark.read.parquet(f"{out}/answer")) == to_multiset(
        [(*requests[1], True, 2, None, None)]
    )


def test_small_bulk_lookup_pushes_down_key_filters(spark, tmp_path):
    lookups = [
        {
            "lookup_id": 1,
            "params": dict(zip(LOOKUP_PARAMETERS, ("MVR", "1", "2023", "A"))),
        }
    ]
    data_dir = write_tables(
        tmp_path,
        producer_counters=[counter("A", 3), counter("B", 4)],
        ratio_lookups=lookups,
    )
    results_df = bind_ratio_lookup(spark, data_dir)
    assert (
        f"EqualTo(sk,{counter('A', 3)['sk']})" in get_executed_plan(results_df)
        and results_df.first().ordercounter == 3
    )
