"""Finding and removing benchmark passages in training texts. Only built-in functions are used.

The hashes of the benchmark's word n-grams, its *windows*, are broadcast as a set. Every window of every
document probes that set where the document lies, so no text is shuffled. The few windows that pass are
verified against the benchmark's own words, and a hash collision therefore never changes the result.

Items shorter than a window have widths of their own. Such a width is tried only at the places where
the first words of one of these items stand, so a benchmark of many widths costs little more than one.

Texts are normalised by lower-casing A-Z. A word is a run of ASCII letters, digits and any characters
beyond ASCII.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.llm.frames import broadcast_if_small, text_or_empty
from bindledger.operators.relational import join_lookup, with_columns_evaluated_once
from bindledger.sources.workspace import stage

WINDOW_WORDS = 10
# The broadcast set never has more entries than this. Further hashes share entries, as in a Bloom filter,
# so that more windows pass and are turned down when they are verified.
MAX_SET_ENTRIES = 1 << 22
# The most keys of contaminated documents that are broadcast to remove them.
MAX_BROADCAST_DOCUMENTS = 1 << 22

# All of ASCII except letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Tells apart rows that share an id. Repeated rows share the key, and so their result.
_DOCUMENT_KEY = ("doc_id", "text_hash")


def _words(text: Column) -> Column:
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(folded, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _window() -> Column:
    """The ``width`` of a row's ``words`` from ``start``, which counts from 0."""
    return F.slice("words", F.col("start") + 1, "width")


def _entry_bits() -> Column:
    """The two bits that a ``hash`` sets within its entry."""
    return F.expr(
        "shiftleft(1L, int(shiftright(hash, 58))) | shiftleft(1L, int(shiftright(hash, 52)))"
    )


@dataclass(frozen=True)
class Benchmark:
    """The stored (gram, hash, width, item_id) ``windows`` of test items, and the set of their hashes."""

    windows: DataFrame
    widths: list[int]
    hash_set: DataFrame
    entry: Column

    @classmethod
    def of(
        cls,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        id_col: str = "item_id",
        text_col: str = "text",
        max_set_entries: int = MAX_SET_ENTRIES,
    ) -> Benchmark:
        """Index every run of ``window_words`` words. A shorter item is one window, unless it has no words.

        Ids are taken as text, null being ''. Rows that share an id are one item, and a null text has no
        words. Other columns are ignored, and a benchmark without rows contaminates nothing.
        """
        worded = items.select(
            text_or_empty(id_col).alias("item_id"),
            text_or_empty(text_col).alias("text"),
        )
        windows = (
            with_columns_evaluated_once(worded, words=_words(F.col("text")))
            .where("size(words) > 0")
            .withColumn("width", F.least(F.size("words"), F.lit(window_words)))
            .withColumn("start", F.expr("explode(sequence(0, size(words) - width))"))
            .select(
                F.array_join(_window(), " "), F.xxhash64(_window()), "width", "item_id"
            )
            .toDF("gram", "hash", "width", "item_id")
        )
        windows = stage(windows.distinct(), "benchmark-windows")
        count, widths = windows.agg(F.count("*"), F.collect_set("width")).first()
        entry = (
            F.col("hash")
            if count <= max_set_entries
            else F.pmod("hash", F.lit(max_set_entries))
        )
        hash_set = windows.groupBy(entry.alias("entry")).agg(
            F.bit_or(_entry_bits()).alias("bits")
        )
        return cls(windows, sorted(widths) or [window_words], hash_set, entry)

    def openings(self) -> DataFrame:
        """The ``widths`` to try for each ``opening``: the entry of a short window's first words.

        It has no more rows than the hash set may have.
        """
        shortest = self.widths[0]
        longest = self.widths[-1]
        return (
            self.windows.where(F.col("width") < longest)
            .withColumn("hash", F.xxhash64(F.slice(F.split("gram", " "), 1, shortest)))
            .groupBy(self.entry.alias("opening"))
            .agg(F.array_append(F.collect_set("width"), longest).alias("widths"))
        )


def _with_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_or_empty(text_col)
    return docs.select(F.struct("*"), F.col(id_col), F.xxhash64(text), text).toDF(
        "row", *_DOCUMENT_KEY, "text"
    )


def _explode_window_starts(keyed: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Each ``start`` in a document's ``words``, with the greatest ``width`` and all others worth trying."""
    shortest = benchmark.widths[0]
    longest = benchmark.widths[-1]
    starts = keyed.select(
        *_DOCUMENT_KEY, _words(F.col("text")).alias("words")
    ).withColumn(
        "start", F.expr(f"explode(sequence(0, greatest(size(words) - {shortest}, 0)))")
    )
    if shortest == longest:
        return starts.withColumn("width", F.lit(longest))
    return (
        starts.withColumn(
            "hash", F.xxhash64(F.slice("words", F.col("start") + 1, shortest))
        )
        .join(
            F.broadcast(benchmark.openings()),
            benchmark.entry == F.col("opening"),
            "left",
        )
        .withColumn("width", F.explode(F.coalesce("widths", F.lit([longest]))))
    )


def _scan_candidates(keyed: DataFrame, benchmark: Benchmark) -> DataFrame:
    """The ``gram`` of each window that passes the hash set, and one row that ``opens`` each document."""
    windows = (
        _explode_window_starts(keyed, benchmark)
        .withColumn("hash", F.xxhash64(_window()))
        .join(
            F.broadcast(benchmark.hash_set), benchmark.entry == F.col("entry"), "left"
        )
    )
    fits = F.col("start") + F.col("width") <= F.size("words")
    passes = (F.col("bits").bitwiseAND(_entry_bits()) == _entry_bits()) & fits
    opens = (F.col("start") == 0) & (F.col("width") == benchmark.widths[-1])
    return windows.where(passes | opens).select(
        *_DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        opens.alias("opens"),
        "start",
        "width",
        F.when(passes, F.array_join(_window(), " ")).alias("gram"),
    )


def _verify_candidates(scanned: DataFrame, benchmark: Benchmark) -> DataFrame:
    """One row for each contaminated document, whose size the document and the list of items bound."""
    candidates = scanned.where("gram IS NOT NULL")
    hits = candidates.join(benchmark.windows, "gram", "left_semi")
    places = hits.selectExpr(
        *_DOCUMENT_KEY, "explode(sequence(start, start + width - 1)) AS place"
    )
    # A window that a document repeats meets the items that share it only once.
    items = (
        candidates.select(*_DOCUMENT_KEY, "gram")
        .distinct()
        .join(benchmark.windows, "gram")
    )
    gathered = (
        places.unionByName(
            items.select(*_DOCUMENT_KEY, "item_id"), allowMissingColumns=True
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(f"{name}s")
                for name in ("place", "item_id")
            )
        )
    )
    firsts = "filter(places, (place, n) -> NOT get(places, n - 1) <=> place - 1)"
    lasts = "filter(places, (place, n) -> NOT get(places, n + 1) <=> place + 1)"
    return gathered.selectExpr(
        *_DOCUMENT_KEY,
        "bigint(size(places)) AS n_hit",
        f"zip_with({firsts}, {lasts}, (first, last) -> struct(first AS start, last + 1 AS stop)) AS spans",
        "item_ids",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, spans, item_ids) for every row of ``docs``.

    A word is hit if it lies inside any occurrence of a window. ``spans`` lists the runs of hit words as
    (start, stop), counted from 0 and without the stop. ``item_ids`` are the items whose windows occur,
    sorted as text. Whole texts of any length are scanned, and null has no words. Rows whose id is null or
    repeated are each judged by their own text. Other columns are ignored, and no rows give no rows.
    """
    scanned = stage(
        _scan_candidates(_with_document_key(docs, id_col, text_col), benchmark),
        "candidates",
    )
    return join_lookup(
        scanned.where("opens"), _verify_candidates(scanned, benchmark), _DOCUMENT_KEY
    ).selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(spans, array()) AS spans",
        "nvl(item_ids, array()) AS item_ids",
    )


def _split_by_contamination(
    keyed: DataFrame, benchmark: Benchmark, max_broadcast: int
) -> tuple[DataFrame, DataFrame]:
    """The clean rows, and the others with their ``spans``. If these are few, the clean stay in place."""
    found = stage(
        _verify_candidates(
            stage(_scan_candidates(keyed, benchmark), "candidates"), benchmark
        ),
        "contaminated",
    )
    keys = broadcast_if_small(
        found.select(*_DOCUMENT_KEY), max_broadcast, "contaminated-keys"
    )
    contaminated = join_lookup(
        join_lookup(keyed, keys, _DOCUMENT_KEY, "left_semi"), found, _DOCUMENT_KEY
    )
    return join_lookup(keyed, keys, _DOCUMENT_KEY, "left_anti"), contaminated


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_documents: int = MAX_BROADCAST_DOCUMENTS,
) -> DataFrame:
    """Keep, with all their columns, the rows in which :func:`find_contamination` hits no word."""
    clean, _ = _split_by_contamination(
        _with_document_key(docs, id_col, text_col), benchmark, max_broadcast_documents
    )
    return clean.select("row.*")


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: Benchmark,
    marker: str = "",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_documents: int = MAX_BROADCAST_DOCUMENTS,
) -> DataFrame:
    """Return all rows and columns, with each span of :func:`find_contamination` replaced by ``marker``.

    A span goes from its first word up to the next word that stays. All other text is kept as it is, null
    included. The words on either side become neighbours, unless the marker holds a word of its own.
    """
    clean, contaminated = _split_by_contamination(
        _with_document_key(docs, id_col, text_col), benchmark, max_broadcast_documents
    )
    # Piece 0 is what precedes the first word, and piece n + 1 is word n with the separators after it.
    lead = F.regexp_extract("text", rf"\A[{_SEPARATORS}]*", 0)
    worded = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    between_spans = F.expr(
        "zip_with(array_prepend(spans.stop, -1), array_append(spans.start, size(pieces)),"
        " (after, before) -> array_join(slice(pieces, after + 2, before - after), ''))"
    )
    rewritten = (
        F.col("row")
        .withField(text_col, F.array_join(between_spans, marker))
        .alias("row")
    )
    cut = with_columns_evaluated_once(
        contaminated, pieces=F.array_prepend(worded, lead)
    ).select(rewritten)
    return clean.select("row").union(cut).select("row.*")
