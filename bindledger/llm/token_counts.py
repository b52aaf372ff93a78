"""Token counts under a unigram model, by dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on the text after it. Each worker therefore
inserts its distinct pre-tokens into a trie, computes each node's forward score once for all
pre-tokens sharing that prefix, and caches the token count of each pre-token. Tokens are never
materialized, and no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bindledger.llm.workers import prepare_workers, to_utf8_bytes

# The symbol that represents a space in SentencePiece vocabularies.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Matches a word with its leading spaces, a run of spaces, or a newline.
PRE_TOKEN = re.compile(r" +[^ \n]*|[^ \n]+|\n")
MAX_TRIE_NODES = 1_300_000

# A cost packs the negative log probability (in millionths) into the high bits and the token count into
# the low bits. Sums are exact, and the minimum is the most likely segmentation, fewest tokens on ties.
_COUNT_BITS = 32
_FALLBACK_PENALTY = 10.0


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model.

    Unigram models store log probabilities directly. BPE models store only integer ranks, so their
    pieces are assigned Zipf probabilities in id order.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    scores = {
        model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
        for i in regular_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def _cost(log_probability: float) -> int:
    return (round(-log_probability * 1e6) << _COUNT_BITS) + 1


class CountingTrie(dict):
    """Maps pre-tokens to token counts, computing and caching each count on first lookup.

    An out-of-vocabulary character falls back to one low-probability token per UTF-8 byte. The trie
    is cleared once it exceeds ``max_nodes``, which does not affect the counts.
    """

    def __init__(
        self, scores: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
    ) -> None:
        self.scores, self.max_nodes = scores, max_nodes
        self.byte_cost = _cost(min(scores.values(), default=0.0) - _FALLBACK_PENALTY)
        # Node ids start at 0 (the root). Each edge key packs the parent id and the code point.
        self.children: dict[int, int] = {}
        self.forward = [0]

    @cached_property
    def _endings(self) -> dict[str, int]:
        """Map each piece to its cost, and every other suffix of a piece to 0."""
        suffixes = {
            piece[start:]: 0 for piece in self.scores for start in range(1, len(piece))
        }
        return suffixes | {piece: _cost(score) for piece, score in self.scores.items()}

    def __missing__(self, pre_token: str) -> int:
        children = self.children
        forward = self.forward
        suffixes = self._endings
        if len(forward) > self.max_nodes:
            self.clear()
            children.clear()
            del forward[1:]

        node, path_costs = 0, [0]
        for end, char in enumerate(pre_token, 1):
            node = children.setdefault(node << 21 | ord(char), len(forward))
            if node == len(forward):
                best_cost = path_costs[-1] + (
                    suffixes.get(char) or self.byte_cost * len(char.encode())
                )
                start = end - 2
                while (
                    start >= 0
                    and (cost := suffixes.get(pre_token[start:end])) is not None
                ):
                    if cost and path_costs[start] + cost < best_cost:
                        best_cost = path_costs[start] + cost
                    start -= 1
                forward.append(best_cost)
            path_costs.append(forward[node])
        count = self[pre_token] = path_costs[-1] % 2**_COUNT_BITS
        return count

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text`` after prepending a space, or 0 if it is empty."""
        if not text:
            return 0
        return sum(
            map(
                self.__getitem__, PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " "))
            )
        )


def count_tokens(
    docs: DataFrame,
    scores: Mapping[str, float],
    text_col: str = "text",
    count_col: str = "n_tokens",
    max_trie_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Add ``count_col``, the token count of each text's most likely segmentation under ``scores``.

    Ties are broken by fewest tokens, and pieces never cross pre-token boundaries. Texts are not
    truncated, and a null or empty text has 0 tokens. Each input row, including duplicates, yields
    one output row, so empty input yields empty output. An existing ``count_col`` is overwritten and
    all other columns are preserved.
    """
    prepare_workers(docs.sparkSession)
    # Broadcast size is bounded by the vocabulary. Each worker reuses its copy and the trie built so far.
    broadcast_trie = docs.sparkSession.sparkContext.broadcast(
        CountingTrie(scores, max_trie_nodes)
    )

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_trie.value.count(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return docs.withColumn(count_col, count(to_utf8_bytes(text_col)))
