"""Tests for query plan properties that matter on large or skewed data."""

from __future__ import annotations

import random
import re
from itertools import accumulate, groupby
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bindledger.catalog import JOBS
from bindledger.operators import reports, timeline
from bindledger.operators.components import connected_components
from bindledger.operators.counters import get_counter
from bindledger.operators.cycles import BillingRun
from bindledger.operators.timeline import (
    Timeline,
    next_row,
    total_aggregate,
    previous_row,
    running_aggregate,
)
from bindledger.sources.schemas import LOG_PARTITIONS
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table
from bindledger.sources.workspace import (
    new_temp_path,
    path_exists,
    stage,
    staging_scope,
)
from bindledger.streaming import tables
from tests.support import (
    add_file,
    to_multiset,
    list_data_files,
    get_executed_plan,
    log_row,
    settings,
    write_tables,
)


def test_billing_one_cycle_uses_pruned_scan_and_two_shuffles(spark, tmp_path):
    log_df = read_table(
        spark, write_tables(tmp_path / "in", order_log=[log_row("1")]), "order_log"
    )
    log_df.write.partitionBy(*LOG_PARTITIONS).parquet(
        str(tmp_path / "order_log.parquet")
    )
    run = BillingRun.parse("MVR", "20230101", "20230331")
    transactions_df = reports.transactions_from_log(
        run.extract(read_table(spark, str(tmp_path), "order_log"))
    )
    plan = get_executed_plan(
        reports.build_producer_report(
            reports.quotes_from_transactions(transactions_df), 50
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*log_type#\d+ = mvr[^]]*<= 20230331", plan
    )
    assert "LessThanOrEqual(firstorderdate,2023-01-31)" in plan
    assert "correlationid" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "name",
    [
        "bill_review_sample",
        "cycle_counts",
        "double_billed_quotes",
        "expense_rollup",
        "failure_bursts",
        "late_row_adjustments",
        "month_end_accruals",
        "quote_charges",
        "quote_transfers",
        "top_billed_producers",
    ],
)
def test_table_is_scanned_once(spark, odd_dir, name):
    assert get_executed_plan(JOBS[name](spark, odd_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["change_field_diffs", "driver_violations", "parse_payloads", "price_saves"]
)
def test_json_is_parsed_once_in_the_jvm(spark, odd_dir, name):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    assert plan.count("parseJson") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["bill_review_sample", "top_billed_producers"])
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(JOBS[name](spark, odd_dir))
    )


def test_counter_lookup_pushes_down_key_filter(spark, odd_dir):
    counter_df = get_counter(
        read_table(spark, odd_dir, "producer_counters"), "MVR", 1, 2023, "007"
    )
    assert (
        "EqualTo(sk,OrderMonth#1#OrderYear#2023#ProducerCode#007)"
        in get_executed_plan(counter_df)
    )
    assert counter_df.count() == 1


@pytest.mark.parametrize("broadcast_limit", [16, 1_000])
def test_history_is_filtered_by_batch_keys_above_and_below_broadcast_limit(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_limit)
    history_df = spark.range(20_000).selectExpr("id", "nullif(id % 10000, 0) AS key")
    filtered_df = tables.prefilter_by_batch_keys(
        history_df, history_df.where("id < 100"), ["key"]
    )
    assert to_multiset(filtered_df) == to_multiset(history_df.where("id % 10000 < 100"))


def test_history_replays_are_idempotent_and_reads_list_only_requested_partitions(
    spark, tmp_path
):
    history = tables.HistoryTable(TableStore(spark, str(tmp_path)), "values", "day")
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        batch_df = spark.sql(
            f"SELECT explode(array(-1, 1, 10)) AS day, {2**batch_id} AS value"
        )
        other_batch_files = {
            file
            for file in list_data_files(tmp_path)
            if file.parent.name != f"batch={batch_id}"
        }
        history.add(batch_id, batch_df)
        prior_df = history.before(batch_id, batch_df, [1, 2])
        assert sum(row.value for row in prior_df.collect()) == 2**batch_id - 1
        assert other_batch_files <= list_data_files(tmp_path) and all(
            "/day=1/" in file for file in prior_df.inputFiles()
        )
    assert to_multiset(
        history.before(9, batch_df, [-1, 10]).groupBy("day").sum("value")
    ) == to_multiset([(-1, 511), (10, 511)])


def test_skewed_producer_key_triggers_adaptive_skew_join(spark, tmp_path):
    rows = [
        log_row(str(n), producercode="big" if n % 3 else str(n % 300))
        for n in range(9_000)
    ]
    add_file(tmp_path, "order_log", rows)
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, low_threshold_conf):
        assert "skew=true" in get_executed_plan(
            JOBS["quote_charges"](spark, str(tmp_path))
        )


def test_hot_key_is_split_without_changing_window_results(spark):
    df = spark.range(12_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 100) AS key",
        "id AS position",
        "id * 7919 % 1000 - 500 AS value",
    )
    windowed = Timeline.of(df, ["key"], ["position"]).measure(
        running=running_aggregate(F.sum, "value"),
        lowest=running_aggregate(F.min, "value"),
        highest=total_aggregate(F.max, "value"),
        before=previous_row("value"),
        after=next_row("value"),
    )
    window_sizes_df = windowed.frame.groupBy("key", "timeline_slice").count()
    assert window_sizes_df.agg(F.max("count")).first()[0] < 1_000

    expected = []
    for _, group in groupby(
        sorted(df.collect(), key=lambda r: str(r.key)), lambda r: r.key
    ):
        _, positions, values = zip(*group)
        aggregates = (
            accumulate(values),
            accumulate(values, min),
            [max(values)] * len(values),
        )
        expected += zip(positions, *aggregates, (None, *values), (*values[1:], None))
    columns = (
        "position",
        "running",
        "lowest",
        "highest",
        "before.value",
        "after.value",
    )
    assert to_multiset(windowed.rows.select(*columns)) == to_multiset(expected)


def test_quote_history_is_written_sorted_when_hot_key_is_split(
    spark, odd_dir, out, monkeypatch
):
    monkeypatch.setattr(timeline, "MIN_HOT_KEY_ROWS", 10)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        JOBS["quote_history"](spark, odd_dir, out)
    rows = [
        row
        for file in sorted(list_data_files(out))
        for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [(row["log_type"], row["quoteid"], row["step"]) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(2_000, n) for n in range(1_000, 1_500)]
    edges += [tuple(rng.sample(range(3_000, 3_400), 2)) for _ in range(200)]
    expected = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        expected |= dict.fromkeys(merged := expected[src] | expected[dst], merged)

    labels_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    actual = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sum(len(nodes) for _, nodes in actual) == len(expected)
    assert all(set(nodes) == expected[component] for component, nodes in actual)


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(3), "kept")
    with staging_scope(spark):
        scoped_file = stage(spark.range(3), "passing").inputFiles()[0]
        assert path_exists(spark, scoped_file)
    assert not path_exists(spark, scoped_file) and outer_df.count() == 3


def _make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_temp_path_on_cluster_requires_shared_checkpoint_dir():
    assert new_temp_path(_make_fake_session("yarn", "hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/bindledger/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(_make_fake_session("yarn", None), "x")
