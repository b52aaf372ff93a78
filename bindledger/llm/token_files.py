"""Store token ids in Parquet files that support predicate pushdown and column pruning.

Each document is one (doc_id, n_tokens, ids) row, and the files are sorted by ascending id. Row group
statistics and page indexes therefore let a filter on ``doc_id`` read only the few matching pages,
and queries that need only counts or offsets never read the ids.
"""

from __future__ import annotations

import json
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Token, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bindledger.llm.frames import with_prefix_sums
from bindledger.llm.patterns import for_basic_plane
from bindledger.llm.workers import (
    BoundedCache,
    unpack_token_ids,
    prepare_workers,
    to_utf8_bytes,
)
from bindledger.sources.workspace import stage

# The normalizer and pre-tokenizer steps of a word-end BPE tokenizer, as listed in its definition file.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin-1 characters, which are unchanged by NFC and stable across Unicode versions.
_LATIN = frozenset(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x100)]))
# Character classes by byte. A pre-token always ends where ASCII punctuation follows a letter or digit.
_PUNCTUATION, _SMALL_OR_DIGIT, _CAPITAL = 1, 2, 3
_CHAR_CLASSES = bytes(
    _PUNCTUATION * (char in string.punctuation)
    + _SMALL_OR_DIGIT * (char in string.ascii_lowercase + string.digits)
    + _CAPITAL * (char in string.ascii_uppercase)
    for char in map(chr, range(256))
)
# The lowest UTF-8 lead byte of any combining mark.
_FIRST_MARK_BYTE = 0xCC


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding and size settings for token files.

    ``dictionary`` encoding bit-packs each id to the width needed for the distinct ids in use. ``delta``
    packs the differences between consecutive ids, and needs no dictionary to read a page. A row group
    is the unit of read parallelism, and a page is the smallest unit that a filtered read decodes.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")

    def writer_options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer, which always writes page indexes."""
        return {
            # Version 2 pages delta-encode integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


class TextEncoder:
    """Encodes full texts with any ``tokenizers`` definition file, without adding special tokens."""

    def __init__(self, tokenizer_path: str | Path) -> None:
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, text: bytes) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each text."""
        return unpack_token_ids(list(map(self._encode_whole, texts.to_pylist())))


class WordEncoder(TextEncoder):
    """A much faster ``TextEncoder`` for word-end BPE tokenizers, which encode each word independently.

    It produces identical ids and caches them for up to ``cache_words`` words. The library spends more
    time preprocessing than encoding, so the pre-tokens of Latin-1 words are passed directly to the model.
    """

    def __init__(
        self, tokenizer_path: str | Path, cache_words: int = 1_390_000
    ) -> None:
        super().__init__(tokenizer_path)
        config = json.loads(self.definition)
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            normalizer.get("normalizers", []) + pre_tokenizer.get("pretokenizers", [])
            != _WORD_STEPS
        ):
            raise ValueError(
                f"{tokenizer_path} does not part words at white space; use a TextEncoder"
            )
        # Words that may contain an added token, such as an end marker, fall back to the full tokenizer.
        self._plain = _LATIN - {token["content"][0] for token in config["added_tokens"]}
        self._added_tokens = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._words = BoundedCache(self._encode_word, cache_words)

    @cached_property
    def _tokenize(self) -> Callable[[str], list[Token]]:
        return self._tokenizer.model.tokenize

    @cached_property
    def _byte_symbols(self) -> dict[int, str]:
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        return {ord(char): pre_tokenize(char)[0][0] for char in _LATIN}

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not self._plain.issuperset(text):
            return self._encode_whole(word)
        if not (text.isalpha() and text.islower()):
            pre_tokens = for_basic_plane(_PRE_TOKEN).findall(text.lower())
            if pre_tokens != [text]:
                return b"".join(
                    [self._words[pre_token.encode()] for pre_token in pre_tokens]
                )
        symbols = text if text.isascii() else text.translate(self._byte_symbols)
        return _pack_ids([token.id for token in self._tokenize(symbols)])

    def _parts(
        self, content: bytes, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized bytes of concatenated words and the offsets that split them into segments.

        To reduce the number of distinct segments, letters are lowercased and punctuation is split off
        where the tokenizer would do the same.
        """
        data = np.frombuffer(content, np.uint8).copy()
        is_boundary = np.zeros(len(data) + 1, bool)
        lowercased = content.lower()
        if not any(token in lowercased for token in self._added_tokens):
            classes = np.frombuffer(content.translate(_CHAR_CLASSES), np.uint8)
            is_boundary[1:-1] = (classes[:-1] >= _SMALL_OR_DIGIT) & (
                classes[1:] == _PUNCTUATION
            )
            data[:-1][
                (classes[:-1] == _CAPITAL) & (data[1:] < _FIRST_MARK_BYTE)
            ] += ord("a") - ord("A")
        is_boundary[word_starts] = True
        return data, np.flatnonzero(is_boundary).astype(np.int32)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return each text's token ids, converting only the batch's distinct segments to Python objects."""
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        _, offsets, content = words.values.buffers()
        word_starts = np.frombuffer(offsets, np.int32, len(words.values) + 1)
        data, boundaries = self._parts(
            content[: word_starts[-1]].to_pybytes(), word_starts
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        ids = unpack_token_ids(
            list(map(self._words.__getitem__, unique_segments))
        ).take(segments.indices)
        segment_offsets = np.searchsorted(
            boundaries, word_starts[words.offsets.to_numpy()]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(segment_offsets), ids.values)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    layout: FileLayout = FileLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each text, append ``end_id``, and write to the new directory ``path`` in ascending id order.

    Rows are sorted before encoding because texts are smaller than their token ids. Texts are not
    truncated, and a null or empty text yields only ``end_id``. Null document ids sort first. Rows with
    duplicate ids are all written, ordered by text. Other columns are ignored, and empty input
    produces a directory that reads back as an empty DataFrame.
    """
    prepare_workers(docs.sparkSession)
    # Broadcast size is bounded by the vocabulary.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        id_lists = broadcast_encoder.value.encode(texts)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=offsets.dtype), ids
        )

    texts = docs.select(
        F.col(id_col).alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoded_df = sorted_df.select("doc_id", encode("text").alias("ids"))
    output_df = encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )
    output_df.write.options(**layout.writer_options()).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, n_tokens, ids) along with each document's ``file`` name and ``row`` index.

    Projections and filters on the result are pushed down to the Parquet reader.
    """
    df = spark.read.parquet(path)
    return df.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row"
    )


def token_index(df: DataFrame) -> DataFrame:
    """Replace ``ids`` with the global token offset ``start``, given all rows of :func:`read_token_files`."""
    # Stage the input: range partitioning reads it twice, and it may be expensive to derive from the ids.
    metadata_df = stage(df.drop("ids"), "token-index")
    return with_prefix_sums(
        metadata_df, ["doc_id", "file", "row"], start=F.col("n_tokens")
    )
