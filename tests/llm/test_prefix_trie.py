"""Compare the rollup-based trie with a reference built prefix by prefix. All turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from bindledger.llm import prefix_trie
from bindledger.llm.prefix_trie import build_prefix_trie, with_last_turns
from bindledger.llm.queries import trie_digests
from bindledger.operators import timeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TURNS_SCHEMA,
    frame,
    build_reference_trie,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import to_multiset

NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def make_branching_conversations(rng, count):
    """Generate conversations that each extend a random prefix of an earlier conversation."""
    paths = [[]]
    for _ in range(count):
        base_path = rng.choice(paths)
        new_turns = [
            (rng.choice("ua"), "é" * rng.randint(0, 3))
            for _ in range(rng.choice([0, 1, 2, 9]))
        ]
        paths.append(
            base_path[: rng.choice([len(base_path), rng.randint(0, len(base_path))])]
            + new_turns
        )
    return dict(zip(rng.sample(range(-20_000, 20_000), len(paths)), paths))


def to_dataframes(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, path in conversations.items()
        for n, turn in enumerate(path)
    ]
    Random(0).shuffle(rows)
    return frame(spark, rows, TURNS_SCHEMA), frame(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )


@pytest.mark.parametrize(
    ("block_turns", "max_crowded_nodes"), [(1, 1), (3, 150), (8, 10_000)]
)
def test_nodes_match_brute_force_across_block_sizes_and_node_limits(
    spark, block_turns, max_crowded_nodes
):
    conversations = make_branching_conversations(Random(block_turns), 120)
    trie = build_prefix_trie(
        *to_dataframes(spark, conversations), None, block_turns, max_crowded_nodes
    )
    assert to_multiset(trie.nodes.select(*NODE_STAT_COLUMNS)) == to_multiset(
        row[:-1] for row in build_reference_trie(conversations)
    )
    depths = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert to_multiset(depths) == to_multiset(
        (conv_id, len(path)) for conv_id, path in conversations.items()
    )


def test_handles_very_long_conversation_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MIN_HOT_KEY_ROWS", 10)
    long_conversation = [("user", str(n % 5)) for n in range(1_500)]
    conversations = {7 * n * n - 9_000: [("user", "hello")] for n in range(150)}
    conversations |= {
        2**63 - 1: long_conversation,
        -(2**63): long_conversation[:1_001],
        5: long_conversation[8:16] + long_conversation[:8] + long_conversation[16:30],
    }
    assert to_multiset(
        trie_digests(*to_dataframes(spark, conversations))
    ) == to_multiset(build_reference_trie(conversations))


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [(n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    conversations = {
        n: [("user", text or "")] for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    rows += [
        (20, 5, None, "x"),
        (20, None, "user", "one"),
        (21, 0, "a", "b"),
        (21, 0, "a", "b"),
    ]
    rows += [
        (22, 0, "ab", ""),
        (23, 0, "a:", "b"),
        (24, 0, "a", ":b"),
        (None, 1, "user", "one"),
    ]
    conversations |= {
        20: [("user", "one"), ("", "x")],
        21: [("a", "b")] * 2,
        22: [("ab", "")],
    }
    conversations |= {23: [("a:", "b")], 24: [("a", ":b")], None: [("user", "one")]}
    conflicting_columns = dict.fromkeys(
        ["depth", "tokens", "turn_id", "turn_1", "entry"], F.lit("mine")
    )
    turns = with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA)).withColumns(
        conflicting_columns
    )
    assert to_multiset(trie_digests(turns, turns)) == to_multiset(
        build_reference_trie(conversations)
    )

    tied_turns = frame(
        spark,
        [(1, 0, "u", "p"), (1, 0, "u", "qq"), (2, 4, "u", "qq"), (2, 4, "u", "p")],
        TURNS_SCHEMA,
    )
    nodes = build_prefix_trie(tied_turns, tokens=F.length("text") + 10).nodes
    assert to_multiset(nodes.select("depth", "n_convs")) == to_multiset(
        [(0, 2), (1, 2), (2, 2)]
    )
    assert nodes.where("depth = 0").first().saved_tokens == 23


def test_conversations_can_be_reconstructed_from_nodes_and_last_turns(spark):
    conversations = make_branching_conversations(Random(5), 40)
    turns, conv_ids = to_dataframes(spark, conversations)
    edge_case_rows = [
        (None, None, None, None),
        (None, 1, "u", "long " * 100_000),
        *[(None, 2, "a", "again")] * 2,
    ]
    conversations[None] = [
        (role or "", text or "") for *_, role, text in edge_case_rows
    ]
    turns = with_conflicting_columns(
        turns.union(frame(spark, edge_case_rows, TURNS_SCHEMA))
    )
    trie = build_prefix_trie(turns, conv_ids)
    nodes = {row.node: row for row in with_last_turns(trie.nodes, turns).collect()}

    def reconstruct_path(node):
        return (
            [*reconstruct_path(nodes[node.parent]), (node.role, node.text)]
            if node.depth
            else []
        )

    assert {
        end.conv_id: reconstruct_path(nodes[end.node]) for end in trie.ends.collect()
    } == conversations
    assert with_last_turns(trie.nodes, turns).count() == trie.nodes.count()
    assert [node.depth for node in nodes.values() if node.text is None] == [0]
    assert with_last_turns(trie.nodes.limit(0), turns.limit(0)).collect() == []


def test_trie_without_turns_has_at_most_a_root_node(spark):
    assert trie_digests(frame(spark, [], TURNS_SCHEMA)).collect() == []
    assert to_multiset(
        trie_digests(*to_dataframes(spark, {4: [], 2: []}))
    ) == to_multiset(build_reference_trie({4: [], 2: []}))


def test_prefixes_use_rollup_without_reading_text(spark, monkeypatch):
    plans, original_stage = {}, prefix_trie.stage

    def capture_plan_and_stage(df, label):
        plans[label] = get_physical_plan(df)
        return original_stage(df, label)

    monkeypatch.setattr(prefix_trie, "stage", capture_plan_and_stage)
    build_prefix_trie(frame(spark, [(1, 0, "user", "hello")], TURNS_SCHEMA))
    assert "Expand" in plans["nodes"] and "spark_grouping_id" in plans["nodes"]
    assert "Exchange" not in plans.pop("turn-ids") and not any(
        "text#" in plan for plan in plans.values()
    )
