from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from bindledger.llm.queries import PIECE_MODEL, document_token_counts
from bindledger.llm.token_counts import CountingTrie, count_tokens, read_piece_scores
from bindledger.llm.workers import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library_count(scores):
    byte_fallback = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    model = Unigram(
        [("<unk>", min(scores.values())), *byte_fallback, *scores.items()], 0, True
    )
    return lambda text: len(model.tokenize(" " + text)) if text else 0


def test_sample_documents_match_a_library_unigram_model(
    spark, sample_data, library_count
):
    docs = spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet").collect()
    token_counts = document_token_counts(spark, f"{sample_data}/sf0.001").collect()
    assert to_multiset(token_counts) == to_multiset(
        (doc.doc_id, doc.source, doc.lang, library_count(doc.text)) for doc in docs
    )
    bpe_ids = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(PIECE_MODEL))
    ).encode([doc.text for doc in docs])
    assert sum(row.n_tokens for row in token_counts) == pytest.approx(
        sum(map(len, bpe_ids)), rel=0.05
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=3), st.integers(-4, -1)),
    st.lists(st.text("abé", max_size=9), max_size=6),
)
def test_counts_match_brute_force_optimal_segmentation(scores, words):
    @cache
    def score_segmentations(suffix):
        if not suffix:
            return {(0, 0)}
        num_bytes = len(suffix[0].encode())
        candidates = [
            (len(piece), -score, 1)
            for piece, score in scores.items()
            if suffix.startswith(piece)
        ]
        candidates += [
            (1, num_bytes * (10 - min(scores.values(), default=0)), num_bytes)
        ] * (suffix[0] not in scores)
        return {
            (cost + tail_cost, count + tail_count)
            for length, cost, count in candidates
            for tail_cost, tail_count in score_segmentations(suffix[length:])
        }

    trie = CountingTrie(scores, max_nodes=12)
    assert [trie[word] for word in words] == [
        min(score_segmentations(word))[1] for word in words
    ]


def test_shared_prefix_is_scored_once():
    trie = CountingTrie({"re": -1.0, "read": -1.0, "er": -1.0})
    assert [trie[word] for word in ("reader", "read", "ready", "reader")] == [
        2,
        1,
        2,
        2,
    ]
    assert len(trie.children) == len("reader") + len("y")


def test_handles_edge_case_duplicate_and_very_long_texts(spark, scores, library_count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(Random(1), 100_000)),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    token_counts = count_tokens(docs, scores, max_trie_nodes=1000)
    assert to_multiset(token_counts.select("doc_id", "n_tokens")) == to_multiset(
        (doc_id, library_count(text)) for doc_id, text in rows
    )
    assert token_counts.columns == docs.columns and "Exchange" not in get_physical_plan(
        token_counts
    )


def test_empty_input_returns_no_rows(spark, scores):
    assert count_tokens(frame(spark, []), scores).collect() == []
