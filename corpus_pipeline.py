"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the
last preserve the columns of ``docs``, regardless of their names. Null text is treated as an empty
string, and nulls in other columns are treated as ordinary values. Texts are never truncated, and empty
input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bindledger.llm.bpe import encode_and_decode, read_ranks
from bindledger.llm.exact_dedup import drop_exact_duplicates
from bindledger.llm.frames import read_corpus_table, with_stored_order
from bindledger.llm.mixing import mix_sources, round_robin_schedule
from bindledger.llm.quality import drop_low_quality
from bindledger.llm.queries import BYTE_BPE_RANKS, training_labels
from bindledger.llm.simhash import SimHashConfig, drop_near_duplicates
from bindledger.llm.workers import get_tokenizer_path
from bindledger.sources.workspace import run_staged_transforms


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Identical texts get the same prediction. If there are no labels, all documents are kept.
    """
    return drop_low_quality(
        docs, training_labels(read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the highest ID, even if that row is duplicated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster, including all rows with that ID."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, radius=3))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times and return the mix in training order, breaking ties by ID.

    Documents with no words are never sampled, and duplicate rows are sampled together.
    """
    return mix_sources(docs, round_robin_schedule(docs), position_col=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (step, doc_id, source, ids, n_tokens, round_trip) for every row, including duplicates.

    ``step`` is the row's position in the stored mix, i.e. the training order. ``round_trip`` indicates
    whether the token IDs decode to the original text. Empty text produces no tokens.
    """
    ordered_df = with_stored_order(docs, "step").select(
        "step", "doc_id", "source", "text"
    )
    return encode_and_decode(
        ordered_df, read_ranks(get_tokenizer_path(BYTE_BPE_RANKS))
    ).selectExpr(
        "step",
        "doc_id",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = nvl(text, '') AS round_trip",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_by_source),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written to Parquet and read back, then deleted once the next output is written.
    """
    transforms = (
        (name, partial(stage_fn, spark, sf_dir=sf_dir)) for name, stage_fn in STAGES
    )
    return run_staged_transforms(
        read_corpus_table(spark, sf_dir, "documents"), transforms
    )
