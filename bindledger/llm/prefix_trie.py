"""Build a trie of conversation prefixes to measure the training tokens saved by computing shared turns once.

Each conversation is split into blocks of turns, with one row per block and one turn-id column per
position. A ROLLUP over those columns aggregates all prefixes at once, and ``grouping_id`` gives their
depths. Each subsequent block is keyed by the last node of the previous block. That node's id is the sum
of the block digests along its path, so a single ROLLUP handles any number of blocks.

Subtree statistics need no traversal. Each node is *owned* by its conversation with the minimum id, so
the nodes a conversation owns form a suffix of its path. The first ROLLUP finds where each suffix starts
and whether it ends in a leaf, and the second aggregates those results over each node's conversations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.llm.frames import text_or_empty
from bindledger.operators.relational import join_lookup
from bindledger.operators.timeline import Timeline, total_aggregate, running_aggregate
from bindledger.sources.workspace import stage

BLOCK_TURNS = 8
# Maximum number of skewed parent nodes to broadcast. A node is skewed if its child count exceeds the
# total node count divided by this value.
MAX_SKEWED_NODES = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, with each conversation's terminal node in ``ends`` as (node, conv_id).

    Each node row has the ids ``node`` and ``parent``, its ``depth`` and the ``tokens`` in its last turn.
    ``n_convs`` counts the conversations with that prefix, ``conv_id`` is their minimum id, and
    ``parent_conv_id`` is the parent's. ``n_children`` counts direct children. Over the subtree, including
    the node itself, ``n_leaves`` counts the leaves and ``saved_tokens`` sums ``(n_convs - 1) * tokens``.
    """

    nodes: DataFrame
    ends: DataFrame


def _turn_columns(block_turns: int) -> list[str]:
    return [f"turn_{position}" for position in range(1, block_turns + 1)]


def _node_id_offset(prefix_length: Column) -> Column:
    """Return the node id offset of a prefix of a block's ``turn_ids``: a 96-bit hash, or 0 if it is empty."""
    digest = F.sha2(
        F.concat_ws(",", "block", F.slice("turn_ids", 1, prefix_length)), 256
    )
    high, low = (
        F.conv(F.substring(digest, start, 12), 16, 10).cast("decimal(15,0)")
        for start in (1, 13)
    )
    return (
        F.when(prefix_length > 0, high * (1 << 48) + low)
        .otherwise(0)
        .cast("decimal(29,0)")
    )


def _turn_id() -> Column:
    role = text_or_empty("role")
    text = text_or_empty("text")
    return F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32)


def _number_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    hashed = turns.select(
        "conv_id", "turn", _turn_id(), F.coalesce(tokens.cast("long"), F.lit(0))
    )
    hashed = stage(hashed.toDF("conv_id", "turn", "turn_id", "tokens"), "turn-ids")
    return (
        Timeline.of(hashed, ["conv_id"], ["turn", "turn_id"])
        .measure(depth=running_aggregate(F.sum, F.lit(1)))
        .rows
    )


def _build_blocks(numbered_turns: DataFrame, block_turns: int) -> DataFrame:
    """Return one row per conversation and ``block``, with the id of its starting node in ``entry``."""
    turn = F.when(F.isnotnull("turn_id"), F.struct("depth", "turn_id", "tokens"))
    blocks = (
        numbered_turns.groupBy(
            "conv_id", F.expr(f"(depth - 1) div {block_turns} AS block")
        )
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .selectExpr(
            "conv_id", "block", "turns.turn_id AS turn_ids", "turns.tokens AS tokens"
        )
        .withColumn("stride", _node_id_offset(F.size("turn_ids")))
    )
    block_tokens = F.expr("aggregate(tokens, 0L, (total, one) -> total + one)")
    timeline = Timeline.of(stage(blocks, "blocks"), ["conv_id"], ["block"]).measure(
        exit=running_aggregate(F.sum, "stride"),
        tokens_through=running_aggregate(F.sum, block_tokens),
        all_tokens=total_aggregate(F.sum, block_tokens),
        n_turns=total_aggregate(F.sum, F.size("turn_ids")),
    )
    entry_cols = {
        "entry": F.col("exit") - F.col("stride"),
        "entry_tokens": F.col("tokens_through") - block_tokens,
    }
    return stage(
        timeline.rows.withColumns(entry_cols).drop("stride", "tokens_through"),
        "keyed-blocks",
    )


def _roll_up(blocks: DataFrame, block_turns: int, *aggregates: str) -> DataFrame:
    """Compute ``aggregates`` over each node's conversations, plus the token count ``before`` its last turn."""
    columns = _turn_columns(block_turns)
    wide_blocks = blocks.withColumns(
        {name: F.get("turn_ids", n) for n, name in enumerate(columns)}
    )
    token_counts_sql = ", ".join(f"min(get(tokens, {n}))" for n in range(block_turns))
    prefixes = blocks.sparkSession.sql(
        f"""
        SELECT block, entry, array({", ".join(columns)}) AS turn_ids,
               {block_turns} - bit_count(grouping_id()) AS filled,
               array(min(entry_tokens), {token_counts_sql}) AS sizes,
               if(count(conv_id) = count(*), min(conv_id), NULL) AS conv_id,
               {", ".join(aggregates)}
        FROM {{blocks}}
        GROUP BY block, entry, ROLLUP({", ".join(columns)})
        """,
        blocks=wide_blocks,
    )
    # Drop null padding and the empty prefixes of later blocks, which duplicate the previous block's last node.
    is_node = "if(filled = 0, block = 0, get(turn_ids, filled - 1) IS NOT NULL)"
    return prefixes.where(is_node).selectExpr(
        "*",
        f"block * {block_turns} + filled AS depth",
        "sizes[filled] AS tokens",
        "aggregate(slice(sizes, 1, filled), 0L, (total, one) -> total + one) AS before",
    )


def _build_nodes(blocks: DataFrame, block_turns: int) -> DataFrame:
    suffix_stats = (
        _roll_up(blocks, block_turns, "max(n_turns) AS deepest")
        .groupBy("conv_id")
        .agg(
            F.min("before").alias("shared"),
            F.expr("bool_or(deepest = depth) AS owns_leaf"),
        )
    )
    enriched = join_lookup(blocks, suffix_stats, ["conv_id"]).withColumn(
        "shared", F.coalesce("shared", "all_tokens")
    )
    # Each conversation saves its shared tokens from this node onward, except the owner, which shares the fewest.
    nodes = _roll_up(
        enriched,
        block_turns,
        "count(*) AS n_convs",
        "count_if(owns_leaf) AS n_leaves",
        "sum(shared) - min(shared) AS shared_by_others",
    )
    prefix_length = F.col("filled")
    return nodes.select(
        (F.col("entry") + _node_id_offset(prefix_length)).alias("node"),
        F.when(
            prefix_length > 0,
            F.col("entry") + _node_id_offset(F.greatest(prefix_length - 1, F.lit(0))),
        ).alias("parent"),
        "conv_id",
        "depth",
        "tokens",
        "n_convs",
        "n_leaves",
        F.expr("shared_by_others - (n_convs - 1) * before AS saved_tokens"),
    )


def _with_parent_child_stats(nodes: DataFrame, max_skewed_nodes: int) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``, broadcasting parents with many children to avoid join skew."""
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stage(
        nodes.join(child_counts, "node", "left").fillna({"n_children": 0}), "trie"
    )
    is_skewed = F.col("n_children") > nodes.count() / max_skewed_nodes
    skewed_parents = nodes.where(is_skewed).selectExpr(
        "node AS parent", "struct(conv_id) AS of_crowded"
    )
    # A parent with a single conversation has the same conv_id as its child, so it needs no lookup.
    regular_parents = nodes.where("n_convs > 1 AND n_children > 0").where(~is_skewed)
    return (
        nodes.join(F.broadcast(skewed_parents), "parent", "left")
        .withColumn("asked", F.expr("nvl2(of_crowded, node, parent)"))
        .join(
            regular_parents.selectExpr(
                "node AS asked", "struct(conv_id) AS of_ordinary"
            ),
            "asked",
            "left",
        )
        .selectExpr(
            *nodes.columns,
            "if(depth > 0, coalesce(of_crowded, of_ordinary, struct(conv_id)).conv_id, NULL)"
            " AS parent_conv_id",
        )
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_turns: int = BLOCK_TURNS,
    max_skewed_nodes: int = MAX_SKEWED_NODES,
) -> PrefixTrie:
    """Build a trie from (conv_id, turn, role, text) rows, with one node per distinct prefix of turns.

    Turns are compared by role and full text, treating null as empty. No text is shuffled. Turns are
    ordered by ``turn``, nulls first, with ties broken by a digest of role and text; duplicate rows count as
    separate turns. A null ``conv_id`` is a valid conversation and sorts first. ``tokens`` computes a turn's
    size from its role and text, and defaults to the text length in code points. A ``conv_id`` in
    ``conversations`` with no turns belongs only to the root. Other columns are ignored, and empty input
    produces no root. ``block_turns`` and ``max_skewed_nodes`` only affect how the work is distributed.
    """
    numbered_turns = _number_turns(
        turns, F.length("text") if tokens is None else tokens
    )
    if conversations is not None:
        numbered_turns = numbered_turns.unionByName(
            conversations.selectExpr("conv_id", "1L AS depth"), True
        )
    blocks = _build_blocks(numbered_turns, block_turns)
    ends = blocks.where(f"(block + 1) * {block_turns} >= n_turns").selectExpr(
        "exit AS node", "conv_id"
    )
    return PrefixTrie(
        _with_parent_child_stats(
            stage(_build_nodes(blocks, block_turns), "nodes"), max_skewed_nodes
        ),
        ends,
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, given the ``turns`` the trie was built from.

    Together with the trie's ``ends``, the result represents every conversation and stores each shared
    prefix once. Nulls and duplicates are handled as in :func:`build_prefix_trie`, so only the root has a
    null role and text. Text is joined on the node's own ``conv_id``, so common texts are not hot keys.
    """
    content_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    texts = turns.select(
        "conv_id", "turn", _turn_id().alias("turn_id"), *content_cols
    ).distinct()
    keyed_nodes = join_lookup(
        nodes, _number_turns(turns, F.lit(0)).drop("tokens"), ["conv_id", "depth"]
    )
    return join_lookup(keyed_nodes, texts, ["conv_id", "turn", "turn_id"]).drop(
        "turn", "turn_id"
    )
