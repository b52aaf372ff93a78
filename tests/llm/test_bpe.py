from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bindledger.llm.bpe import (
    SPLIT_PATTERN,
    StreamDecoder,
    Transducer,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from bindledger.llm.queries import BYTE_BPE_RANKS, bpe_round_trip
from bindledger.llm.workers import ID_TYPE, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_tokenizer_path(BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def transducer(ranks):
    return Transducer(ranks, cache_entries=500)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


def encode_to_ids(transducer, text):
    return np.frombuffer(transducer.encode(text), ID_TYPE).tolist()


def test_sample_documents_match_tiktoken(spark, sample_data, expected_ids):
    expected = []
    for doc in spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet").collect():
        ids = expected_ids(doc.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert to_multiset(bpe_round_trip(spark, f"{sample_data}/sf0.001")) == to_multiset(
        expected
    )


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text(" \n\t'sle0é.\x1c\x85\u00a0"))
def test_arbitrary_text_matches_tiktoken(transducer, expected_ids, text):
    assert encode_to_ids(transducer, text) == expected_ids(text)


def test_code_point_classification_matches_tiktoken():
    # These merges apply only when a character is in the same pre-token as the preceding letter, digit or symbol.
    pairs = (bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256))
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    transducer = Transducer(ranks)
    expected_ids = make_tiktoken_encoder(ranks)
    for plane in np.arange(0x110000, dtype="<u4").reshape(17, -1):
        text = "".join(
            f"a{char}1{char}!{char}"
            for char in plane.tobytes().decode("utf-32-le", "ignore")
        )
        assert np.array_equal(encode_to_ids(transducer, text), expected_ids(text))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=40),
)
def test_arbitrary_merge_order_matches_tiktoken(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert encode_to_ids(Transducer(ranks), text) == make_tiktoken_encoder(ranks)(text)


def test_lookahead_is_bounded_for_very_long_words(ranks):
    transducer = Transducer(ranks)
    for word in (
        "a" * 20_000,
        "-" * 20_000,
        "".join(filter(str.isalpha, prose(Random(1), 3000))),
    ):
        transducer.run(word.encode())
    assert max(map(len, transducer.transitions)) <= 3 * max(map(len, ranks))


def test_decoder_buffers_incomplete_utf8_sequences():
    decoder = StreamDecoder(zip(SINGLE_BYTE_RANKS.values(), SINGLE_BYTE_RANKS))
    assert list(decoder.decode([byte] for byte in "a€".encode())) == [
        "a",
        "",
        "",
        "€",
        "",
    ]
    assert list(decoder.decode([[0xE2, 0x82], [97, 999], [0xC3]])) == [
        "",
        "\ufffda\ufffd",
        "",
        "\ufffd",
    ]


def test_edge_case_duplicate_and_long_texts_round_trip(spark, ranks, expected_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(Random(2), 100_000)),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    decoded = decode_ids(encode_texts(docs, ranks), ranks)
    expected = [
        (doc_id, text or "", expected_ids(text or ""), "mine") for doc_id, text in rows
    ]
    assert to_multiset(
        decoded.select("doc_id", "text", "ids", "n_tokens")
    ) == to_multiset(expected)
    assert decoded.columns == docs.columns and "Exchange" not in get_physical_plan(
        decoded
    )
    assert to_multiset(
        encode_and_decode(docs, ranks, decoded_col="text")
    ) == to_multiset(decoded)


def test_decodes_null_and_unknown_ids(spark):
    ids_df = frame(spark, [(None,), ([],), ([97, None, -1, 98],)], "ids array<int>")
    assert [row.text for row in decode_ids(ids_df, SINGLE_BYTE_RANKS).collect()] == [
        "",
        "",
        "a\ufffd\ufffdb",
    ]


def test_empty_input(spark, ranks):
    assert decode_ids(encode_texts(frame(spark, []), ranks), ranks).collect() == []
    assert encode_and_decode(frame(spark, []), ranks).collect() == []
