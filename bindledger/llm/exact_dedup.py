"""Exact copies, found by two passes with a Bloom filter. Only built-in functions are used.

The first pass counts every text's digest into a blocked counting Bloom filter, and keeps one bit
for each counter that reached two. The second pass probes those bits where the rows lie. A row that
misses is certainly unique and passes straight through. Only the others are shuffled and compared by
their full digest, so a false positive costs time and never changes the result.

A block is four longs of fifteen 4-bit counters, and a digest counts once in each long. Blocks are
plain sums, so each task adds up its own rows first, however often a text repeats.
"""

from __future__ import annotations

import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.llm.frames import text_or_empty
from bindledger.operators.relational import join_lookup, with_columns_evaluated_once
from bindledger.sources.workspace import stage

# The filter that is broadcast never has more 64-bit words than this. Beyond about five repeated
# texts per word, more and more unique rows take the path of the repeated ones.
MAX_FILTER_WORDS = 1 << 23

_PROBES = 4
_COUNTERS = 15
_COUNTER_MAX = 15
_LOW_BITS = int("1" * _COUNTERS, 16)
_ROWS_PER_BLOCK = 2


def text_digest(column: str) -> Column:
    """The SHA-256, as bytes, of a text with A-Z in lower case. Null is the empty text."""
    text = text_or_empty(column)
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.unhex(F.sha2(folded, 256))


def _bitwise_or_all(values: list[Column]) -> Column:
    return reduce(lambda one, other: one.bitwiseOR(other), values)


def _block_index(blocks: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(blocks))


def _probe_mask() -> Column:
    """A digest's counters as one word, in which counter c of long p is bit 4c + p."""
    places = (
        f"4 * pmod(xxhash64(digest, {p}), {_COUNTERS}) + {p}" for p in range(_PROBES)
    )
    return _bitwise_or_all([F.expr(f"shiftleft(1L, int({place}))") for place in places])


def _build_counting_filter(rows: DataFrame, blocks: int, max_words: int) -> DataFrame:
    """The words (word, repeated) that have a counter of two or more; all others are zero."""
    twice = []
    for p in range(_PROBES):
        counters = F.try_sum(F.shiftright("probe", p).bitwiseAND(_LOW_BITS))
        above_one = _bitwise_or_all([F.shiftright(counters, bit) for bit in (1, 2, 3)])
        twice.append(F.shiftleft(above_one.bitwiseAND(_LOW_BITS), p))
    # In a block so full that a counter may have overflowed, every counter in use is suspect.
    repeated = F.when(F.count("*") > _COUNTER_MAX, F.bit_or("probe")).when(
        reduce(operator.and_, [bits != 0 for bits in twice]), _bitwise_or_all(twice)
    )
    return (
        rows.select(_block_index(blocks).alias("block"), _probe_mask().alias("probe"))
        .groupBy("block")
        .agg(repeated.alias("repeated"))
        .where("repeated IS NOT NULL")
        .groupBy((F.col("block") % max_words).alias("word"))
        .agg(F.bit_or("repeated").alias("repeated"))
    )


def split_duplicate_candidates(
    rows: DataFrame, row_count: int, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, unshuffled, into those whose ``digest`` is unique and those where it may not be."""
    blocks = max(1, row_count // _ROWS_PER_BLOCK)
    words = stage(
        _build_counting_filter(rows, blocks, max_filter_words), "repeat-filter"
    )
    probed = rows.join(
        F.broadcast(words),
        _block_index(blocks) % max_filter_words == words["word"],
        "left",
    )
    suspect = F.col("repeated").bitwiseAND(_probe_mask()).eqNullSafe(_probe_mask())
    return probed.where(~suspect).select(rows.columns), probed.where(suspect).select(
        rows.columns
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Whole texts of any length are equal if they are identical with A-Z in lower case, and null equals
    the empty text. ``keep_id`` is the largest id among equal texts; a null id is the smallest.
    Repeated rows each count towards ``group_size`` and get the same verdict. Other columns are
    ignored, and no rows give no rows.
    """
    digests = docs.select(
        F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest")
    )
    digests = stage(digests, "digests")
    unique, suspects = split_duplicate_candidates(
        digests, digests.count(), max_filter_words
    )
    groups = suspects.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    alone = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return alone.unionByName(join_lookup(suspects, groups, ["digest"])).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Keep exactly one row of each text, with all its columns: the one with the largest id.

    Texts compare as in :func:`find_exact_copies`. Of rows that tie in text and id, null included, the
    same one stays on every run. Columns may have any names, and no rows give no rows.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )
    rows = with_columns_evaluated_once(packed, digest=text_digest("text")).drop("text")
    unique, suspects = split_duplicate_candidates(rows, docs.count(), max_filter_words)
    ranked = suspects.withColumn(
        "rank", F.struct("id", F.xxhash64(F.col("row").cast("string")))
    )
    winners = ranked.groupBy("digest").agg(F.max_by("row", "rank").alias("row"))
    return unique.select("row").union(winners.select("row")).select("row.*")
