"""Jobs that run each operator over the full tables in a data directory and return compact per-row results."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.llm import bpe, mixing, quality, token_files
from bindledger.llm.chat import ChatTemplate, format_conversations
from bindledger.llm.decontamination import Benchmark, find_contamination
from bindledger.llm.embedding_dedup import find_embedding_duplicates
from bindledger.llm.exact_dedup import find_exact_duplicates
from bindledger.llm.filter_audit import DuplicateFilter, audit_orders, store_failing_ids
from bindledger.llm.frames import read_corpus_table, text_or_empty
from bindledger.llm.html_extraction import extract_main_text, train_labeller
from bindledger.llm.prefix_trie import build_prefix_trie
from bindledger.llm.simhash import find_near_duplicates
from bindledger.llm.token_counts import count_tokens, read_piece_scores
from bindledger.llm.workers import to_numpy_arrays, prepare_workers, get_tokenizer_path
from bindledger.operators.relational import join_lookup
from bindledger.sources.workspace import new_temp_path, stage

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

EXACT_COPIES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
               AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           list_filter([
               if(len(words) < 200, 'A', NULL),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', NULL),
               if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
           ], lambda letter: letter IS NOT NULL) AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM worded
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS places(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, list_contains(fails, filter_order[step]) AS here,
           list_has_any(fails, string_split(left(filter_order, step - 1), '')) AS earlier
    FROM judged, steps
), counts AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT here AND NOT earlier) AS kept,
           count(*) FILTER (here AND NOT earlier) AS removed,
           count(*) FILTER (here AND earlier) AS redundant,
           count(*) FILTER (here AND len(fails) = 1) AS unique_fails,
           count(*) FILTER (here AND NOT earlier AND good) AS good_lost,
           count(*) FILTER (here AND NOT earlier AND toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT coalesce(item_id::VARCHAR, '') AS item, text FROM benchmark)
), item_windows AS (
    SELECT DISTINCT item, width, array_to_string(words[start:start + width - 1], ' ') AS gram
    FROM (SELECT item, words, least(len(words), 10) AS width,
                 unnest(range(1, len(words) - width + 2)) AS start
          FROM worded WHERE item IS NOT NULL AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + width - 1], ' ') AS gram
    FROM (SELECT doc_id, words, width, unnest(range(1, len(words) - width + 2)) AS start
          FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE item IS NULL)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS place
          FROM document_windows JOIN item_windows USING (gram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item IS NULL
"""


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the quality labels outside the holdout set as (doc_id, label)."""
    return labels.where(~is_held_out()).selectExpr("doc_id", "quality AS label")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training curriculum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = stage(mixing.plan_mix(docs, mixing.round_robin_schedule(docs)), "mix")
    doc_usage = (
        mixing.training_order(plan)
        .groupBy(mixing.DOCUMENT_KEY)
        .agg(
            F.sum("size").alias("taken"),
            F.min("position").alias("position"),
            F.min("start").alias("start"),
        )
    )
    return join_lookup(plan, doc_usage, mixing.DOCUMENT_KEY).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "source",
        "position",
        "start",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, and read back each document's offset, length and checksum."""
    path = output_dir or new_temp_path(spark, "tokens")
    encoder = token_files.WordEncoder(
        get_tokenizer_path(WORD_BPE_TOKENIZER, tokenizer_dir)
    )
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, encoder, END_ID
    )

    @F.arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.astype("<u4")) for ids in to_numpy_arrays(token_ids)],
            pa.int64(),
        )

    stored = token_files.read_token_files(spark, path).withColumn(
        "ids_crc32", checksum("ids")
    )
    return token_files.token_index(stored).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    scores = quality.score_quality(
        docs, training_labels(read_corpus_table(spark, data_dir, "labels"))
    )
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count, with its source and language as grouping keys."""
    scores = read_piece_scores(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    token_counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), scores)
    return token_counts.select("doc_id", "source", "lang", "n_tokens")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, the minimum id in its group, and whether it is kept."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and the training target text parsed from the output."""
    parsed = format_conversations(turns, template).withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "trained": template.trained_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count kept, removed, redundantly flagged and lost labelled documents per source and filter order.

    Covers every ordering of five filters: A rejects short texts, B repetitive texts, C texts with too many
    uppercase letters, D texts with certain symbols, and E duplicates after the first.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", text_or_empty("text").alias("text")
    )
    tokenized = docs.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    n_words = F.size("words").cast("long")
    filters = {
        "A": n_words < 200,
        "B": 2 * F.size(F.array_distinct("words")).cast("long") < n_words,
        "C": 50 * F.regexp_count("text", F.lit("[A-Z]")).cast("long")
        > F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
        "E": DuplicateFilter("text"),
    }
    labels = read_corpus_table(spark, data_dir, "labels")
    label_subsets = {
        "good_lost": labels.where("quality = 1"),
        "toxic_lost": labels.where("toxic = 1"),
    }
    return audit_orders(
        store_failing_ids(tokenized, filters, output_dir), label_subsets
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark n-grams, and hash the matching item ids."""
    benchmark = Benchmark.of(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's consecutive id chunks as one comma-separated string, streaming one batch at a time."""

    def iter_digests() -> Iterator[tuple[str, str]]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ids) in enumerate(node_chunks):
                digest.update(b"," * bool(index) + ids.encode())
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), 10_000):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], ["node", "ends_sha256"]
        )


def _end_digests(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the sorted conversation ids ending at each node, treating null ids as empty.

    Hashing is sequential, but its input can be built in parallel. Tasks serialize chunks of at most 4,096
    ids, which are streamed through the hash, so no row or task has to hold a node's full id list.
    """
    sorted_ids_sql = "sort_array(collect_list(struct(conv_id)))"
    ids_csv_sql = (
        f"array_join(transform({sorted_ids_sql}, one -> string(one.conv_id)), ',')"
    )
    chunks = ends.groupBy("node", F.shiftright("conv_id", 12).alias("run")).agg(
        F.expr(ids_csv_sql).alias("ids")
    )
    sorted_chunks = (
        chunks.repartition("node")
        .sortWithinPartitions("node", "run")
        .selectExpr("string(node)", "ids")
    )
    prepare_workers(ends.sparkSession)
    digests = sorted_chunks.mapInArrow(_digest_runs, "node string, ends_sha256 string")
    return digests.withColumn("node", F.col("node").cast(ends.schema["node"].dataType))


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node's statistics and a digest of the conversation ids ending at it."""
    trie = build_prefix_trie(turns, conversations)
    return trie.nodes.join(_end_digests(trie.ends), "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "nvl(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
