"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

At any BPE token boundary, encoding the two sides separately produces the same tokens. A transducer can
therefore guess where the current token starts and derive the preceding tokens from the merges.
Determinising it means tracking all candidate tokenizations at once and emitting their common prefix.
The pending (not yet emitted) bytes determine the set of candidates, so they identify the state.
Merges affect only a limited number of preceding bytes, which bounds this lookahead for any vocabulary
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Transitions are compiled lazily.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.llm.patterns import in_basic_plane, with_classes_of_tiktoken
from bindledger.llm.workers import (
    BoundedCache,
    unpack_token_ids,
    to_numpy_arrays,
    prepare_workers,
    to_utf8_bytes,
)

# The pre-tokenization pattern used with the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_ENTRIES = 340_000

_BYTES = [bytes([value]) for value in range(256)]
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_ID_BATCH_SIZE = 4096


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line contains a base64-encoded token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Transducer:
    """Encodes bytes to packed token ids in a single left-to-right pass.

    Each cache holds at most ``cache_entries`` entries and is rebuilt when it overflows.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        cache_entries: int = CACHE_ENTRIES,
    ) -> None:
        if not all(byte in ranks for byte in _BYTES):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self._for_any_text, self._for_basic_plane = (
            with_classes_of_tiktoken(pattern)
            if pattern == SPLIT_PATTERN
            else [regex.compile(pattern)] * 2
        )
        self.transitions = BoundedCache(self._compile_transition, cache_entries)
        self.final_outputs = BoundedCache(self._apply_merges, cache_entries)
        self._pieces = BoundedCache(self._encode_piece, cache_entries)

    @cached_property
    def _token_prefixes(self) -> set[bytes]:
        return {token[:end] for token in self.ranks for end in range(1, len(token) + 1)}

    @cached_property
    def _token_lengths(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self.ranks.items()}

    def _apply_merges(self, pending: bytes) -> tuple[int, ...]:
        """Merge a state's few pending bytes into token ids, assuming no more input follows."""
        get_rank = self.ranks.get
        parts = [_BYTES[byte] for byte in pending]
        pair_ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while (min_rank := min(pair_ranks, default=inf)) < inf:
            index = pair_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del pair_ranks[index]
            if index:
                pair_ranks[index - 1] = get_rank(parts[index - 1] + parts[index], inf)
            if index < len(pair_ranks):
                pair_ranks[index] = get_rank(parts[index] + parts[index + 1], inf)
        return tuple(map(get_rank, parts))

    def _compile_transition(self, pending: bytes) -> tuple[bytes, tuple[int, ...]]:
        """Return the next state and the token ids to emit, given a state's bytes plus the next byte."""
        starts = [
            start
            for start in range(len(pending))
            if pending[start:] in self._token_prefixes
        ]
        if starts[0] == 0:
            return pending, ()
        candidates = [self.final_outputs[pending[:start]] for start in starts]
        common_prefix, consumed = [], 0
        for token_id, other_id in zip(min(candidates), max(candidates)):
            if token_id != other_id:
                break
            common_prefix.append(token_id)
            consumed += self._token_lengths[token_id]
        return pending[consumed:], tuple(common_prefix)

    def run(self, data: bytes) -> list[int]:
        """Return the token ids of ``data``, without pre-tokenization."""
        ids: list[int] = []
        state, transitions = b"", self.transitions
        for byte in data:
            state, emitted = transitions[state + _BYTES[byte]]
            ids += emitted
        ids += self.final_outputs[state]
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece in the vocabulary is encoded as one token, even if no sequence of merges produces it.
        ids = [self.ranks[data]] if data in self.ranks else self.run(data)
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of a text, encoding each match of the split pattern separately."""
        pieces = (
            self._for_basic_plane if in_basic_plane(text) else self._for_any_text
        ).findall(text)
        return b"".join(map(self._pieces.__getitem__, pieces))

    def encode_batch(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode each text to a list of token ids."""
        return unpack_token_ids(
            [self.encode(text.decode(errors="replace")) for text in texts.to_pylist()]
        )


class StreamDecoder(dict):
    """Maps token ids to bytes and decodes them incrementally."""

    def __missing__(self, token_id: object) -> bytes:
        return _REPLACEMENT

    def decode(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of token ids, then flush any remaining bytes.

        A token may end mid-character. The incremental UTF-8 decoder buffers those bytes until the
        character is complete. Invalid bytes and unknown ids become U+FFFD.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            yield utf8_decoder.decode(b"".join(map(self.__getitem__, ids)))
        yield utf8_decoder.decode(b"", final=True)

    def decode_batch(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        texts = []
        for ids in to_numpy_arrays(id_lists):
            chunks = (
                ids[i : i + _ID_BATCH_SIZE].tolist()
                for i in range(0, len(ids), _ID_BATCH_SIZE)
            )
            texts.append("".join(self.decode(chunks)))
        return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add or replace ``ids_col`` with the token ids of each text, without a shuffle.

    Texts are never truncated, and special tokens are treated as ordinary text. A null or empty text
    produces no ids, and invalid UTF-8 is read as U+FFFD. ``pattern`` must have no capturing groups.
    Each input row, including duplicates, produces one output row with its other columns unchanged.
    Empty input returns an empty DataFrame.
    """
    prepare_workers(docs.sparkSession)
    # The broadcast size is bounded by the vocabulary. Each worker reuses its copy and compiled caches.
    transducer = docs.sparkSession.sparkContext.broadcast(Transducer(ranks, pattern))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return transducer.value.encode_batch(texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream use of the ids.
    return docs.withColumn(
        ids_col, encode.asNondeterministic()(to_utf8_bytes(text_col))
    )


def decode_ids(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with the decoded text of each list of token ids.

    A null or empty list decodes to an empty string. Null ids, unknown ids and ids that form invalid
    UTF-8 decode to U+FFFD. Rows and other columns pass through as in :func:`encode_texts`.
    """
    prepare_workers(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(
        StreamDecoder(zip(ranks.values(), ranks))
    )

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.value.decode_batch(id_lists)

    return df.withColumn(text_col, decode(ids_col))


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one pass, using one Python worker per task."""
    prepare_workers(docs.sparkSession)
    codec = Transducer(ranks, pattern), StreamDecoder(zip(ranks.values(), ranks))
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        transducer, decoder = broadcast_codec.value
        ids = transducer.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode_batch(ids)], ["ids", "decoded"]
        )

    result = F.col(ids_col)
    round_trip_df = docs.withColumn(
        ids_col, round_trip.asNondeterministic()(to_utf8_bytes(text_col))
    )
    return round_trip_df.withColumns(
        {ids_col: result["ids"], decoded_col: result["decoded"]}
    )
