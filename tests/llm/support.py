"""Helpers for building small test corpora. All texts, turns and vectors in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from hashlib import sha256
from random import Random

from pyarrow import Table
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "École ÉCOLE İstanbul ΟΔΟΣ straße",
    "no\u00a0break\u2003em\x1cfile\x85next\x00nul",
    "e\u0301 \u0301 漢字 🙂👩\u200d👧 \ufffd",
    "it's  they'RE 'll 1234 ... <|endoftext|>\n\n  end  ",
    "x" * 30_000,
]
# Column names that the operators use internally or that need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "a b block bucket carried component component_id digest dropped_id epoch fingerprint id ids kept label"
    " n_tokens node position positions probe rank repeated row score size slice start state statistics"
    " target text_hash vector weight word dotted.name"
).split()


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal 'mine' for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = "an ber co del en fi gor ha in lu ment or pa ré sto the ü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
        ).strip(". \n")
        + "."
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def build_reference_trie(
    conversations: Mapping[int | None, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Build a trie by inserting (role, text) paths one at a time, and return each node's statistics and digest."""
    node_ids = {(None, ("", "")): 0}
    conv_ids_by_node = {}
    terminal_conv_ids = {}
    for conv_id in sorted(conversations, key=lambda x: (x is not None, x)):
        path = [0]
        for turn in conversations[conv_id]:
            path.append(node_ids.setdefault((path[-1], turn), len(node_ids)))
        for node in path:
            conv_ids_by_node.setdefault(node, []).append(conv_id)
        terminal_conv_ids.setdefault(path[-1], []).append(
            "" if conv_id is None else str(conv_id)
        )
    depths, child_stats, rows = {None: -1}, {}, []
    for (parent, _), node in node_ids.items():
        depths[node] = depths[parent] + 1
    for (parent, (_, text)), node in reversed(node_ids.items()):
        children, conv_ids = child_stats.get(node, []), conv_ids_by_node[node]
        num_leaves = sum(num_leaves for num_leaves, _ in children) or 1
        saved_chars = (len(conv_ids) - 1) * len(text) + sum(
            saved_chars for _, saved_chars in children
        )
        child_stats.setdefault(parent, []).append((num_leaves, saved_chars))
        digest = sha256(",".join(terminal_conv_ids.get(node, [])).encode()).hexdigest()
        parent_conv_id = conv_ids_by_node[parent][0] if node else None
        rows.append(
            (
                conv_ids[0],
                depths[node],
                parent_conv_id,
                len(conv_ids),
                len(children),
                num_leaves,
                saved_chars,
                digest,
            )
        )
    return rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
