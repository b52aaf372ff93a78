import re
from collections import Counter
from itertools import accumulate, cycle

import pytest

from bindledger.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    round_robin_schedule,
    training_order,
)
from bindledger.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(source_sizes):
    """Allocate the budget by weight, capping each source at two epochs and redistributing the excess."""
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([3, 1, 2]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if allocations[name] > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def assert_mixing_invariants(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    doc_sizes = {
        doc.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
        for doc in docs
    }
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc.source] += doc_sizes[doc.doc_id]
    rows = source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc_sizes)
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row["size"] == doc_sizes[row.doc_id]
            and row.source_size == source_sizes[source]
            for row in source_rows
        )
        assert all(
            row.target == pytest.approx(target)
            and row.taken in (0, row["size"], 2 * row["size"])
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
    return rows


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample_data):
    baseline = assert_mixing_invariants(spark, f"{sample_data}/sf0.01")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_multiset(source_mix(spark, f"{sample_data}/sf0.01")) == to_multiset(
            baseline
        )


def test_handles_edge_case_texts_and_sources(spark, tmp_path):
    rows = list(
        zip(
            range(99),
            [*EDGE_CASE_TEXTS * 3, "w " * 200_000],
            cycle([None, "", "Z", "a", "\uffff", "🙂", "é"]),
        )
    )
    with_conflicting_columns(
        frame(spark, [*rows, (99, None, "wordless")])
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_mixing_invariants(spark, str(tmp_path))


def test_positions_follow_the_integral_of_the_schedule(spark):
    docs = frame(
        spark,
        zip(
            range(1200), cycle(["one word each"]), cycle(["rising", "falling", "late"])
        ),
    )
    schedule = frame(
        spark,
        [("rising", [0, 2]), ("falling", [2, 0]), ("late", [0, 0, 4])],
        SCHEDULE_SCHEMA,
    )
    ordered_rows = (
        training_order(plan_mix(docs, schedule, MixConfig(budget=1)))
        .orderBy("start")
        .collect()
    )
    assert [row.start for row in ordered_rows] == [
        0,
        *accumulate(row["size"] for row in ordered_rows[:-1]),
    ]
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for progress in (0.25, 0.5, 0.75):
        source_counts = Counter(
            row.source for row in ordered_rows if row.position <= progress
        )
        expected_fractions = {
            "rising": progress**2,
            "falling": 1 - (1 - progress) ** 2,
            "late": max(0, 2 * progress - 1) ** 2,
        }
        assert all(
            abs(source_counts[source] - 400 * fraction) <= 1
            for source, fraction in expected_fractions.items()
        )


def test_skips_sources_without_valid_weights_and_enforces_max_epochs(spark):
    sources = ["flat", "absent", "null", "empty", "bad", "twice"]
    schedule_rows = [
        ("flat", [1]),
        ("null", None),
        ("empty", []),
        ("bad", [-1, None, float("nan")]),
        ("twice", [0]),
        ("twice", [5]),
    ]
    docs = frame(spark, zip(range(6), cycle(["a b"]), sources))
    plan = plan_mix(
        docs,
        frame(spark, schedule_rows, SCHEDULE_SCHEMA),
        MixConfig(budget=50, max_epochs=3),
    ).collect()
    assert {row.source: len(row.positions) for row in plan} == dict.fromkeys(
        sources, 0
    ) | {"flat": 3, "twice": 3}


def test_mix_preserves_columns_and_sorts_by_position(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (None, "d", None),
        (4, None, "x"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    mixed = mix_sources(docs, round_robin_schedule(docs), MixConfig(budget=2))
    positions = [row.position for row in mixed.collect()]
    assert (
        mixed.columns == docs.columns
        and positions == sorted(positions)
        and not uses_python_worker(mixed)
    )
    assert to_multiset(mixed.drop("position")) == to_multiset(
        with_conflicting_columns(frame(spark, rows[:4] * 2)).drop("position")
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs = frame(spark, [])
    assert mix_sources(docs, round_robin_schedule(docs)).collect() == []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert source_mix(spark, str(tmp_path)).collect() == []
