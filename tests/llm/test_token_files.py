import struct
import zlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bindledger.llm.queries import WORD_BPE_TOKENIZER, token_file_index
from bindledger.llm.token_files import (
    FileLayout,
    TextEncoder,
    WordEncoder,
    read_token_files,
    token_index,
    write_token_files,
)
from bindledger.llm.workers import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_BPE_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordEncoder(get_tokenizer_path(WORD_BPE_TOKENIZER), cache_words=20)


@pytest.fixture
def encoder():
    return WordEncoder(get_tokenizer_path(WORD_BPE_TOKENIZER))


def encode_to_ids(encoder, text):
    return encoder.encode(pa.array([text.encode()]))[0].as_py()


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_sample_documents_round_trip_across_multiple_files(
    spark, sample_data, expected_ids, out
):
    expected, offset = [], 0
    for doc in (
        spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        ids = [*expected_ids(doc.text), 2]
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))))
        offset += len(ids)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_multiset(
            token_file_index(spark, f"{sample_data}/sf0.001", out)
        ) == to_multiset(expected)
    files = sorted(Path(out).glob("part-*"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [row[0] for row in expected]


@hypothesis_settings(deadline=None, max_examples=500)
@given(
    st.text()
    | st.lists(
        st.sampled_from(
            [
                *" \n\v'sStre09.,!<|Éß\u0301\u0338\u00a0\x1c",
                "<|endoftext|>",
                "<|ENDOFTEXT|>",
                "J\u030c",
            ]
        )
    ).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(
    forgetful_encoder, expected_ids, text
):
    assert encode_to_ids(forgetful_encoder, text) == expected_ids(text)


def test_all_latin1_character_pairs_match_library_encoding(encoder, expected_ids):
    text = " ".join(
        chr(first) + chr(second) for first in range(256) for second in range(256)
    )
    assert encode_to_ids(encoder, text) == expected_ids(text)


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    path = get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(path)
    assert (
        encode_to_ids(TextEncoder(path), "a  b\n")
        == Tokenizer.from_file(str(path)).encode("a  b\n").ids
    )


def test_handles_edge_case_duplicate_and_very_long_rows(
    spark, encoder, expected_ids, out
):
    rows = [
        (None, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a"),
        (20, "a"),
        (20, "b c"),
        (21, prose(Random(1), 100_000)),
    ]
    write_token_files(
        with_conflicting_columns(frame(spark, rows[::-1])), out, encoder, end_id=7
    )
    stored = read_token_files(spark, out)
    indexed_rows = (
        stored.join(token_index(stored).select("file", "row", "start"), ["file", "row"])
        .orderBy("start")
        .collect()
    )
    assert [(row.doc_id, row.ids) for row in indexed_rows] == [
        (doc_id, [*expected_ids(text), 7]) for doc_id, text in rows
    ]
    assert indexed_rows[-1].start == sum(row.n_tokens for row in indexed_rows[:-1])


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, encoder, expected_ids, out, encoding, stored_as
):
    texts = [prose(Random(seed), 300) for seed in range(200)]
    layout = FileLayout(encoding, row_group_bytes=30_000, page_bytes=8_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(frame(spark, enumerate(texts)), out, encoder, 2, layout)
    [footer] = [pq.read_metadata(file) for file in Path(out).glob("part-*")]
    doc_id_chunk, _, ids_chunk = map(footer.row_group(0).column, range(3))
    assert footer.num_row_groups > 2 and stored_as in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    filtered = read_token_files(spark, out).where("doc_id = 150")
    assert filtered.first().ids == [
        *expected_ids(texts[150]),
        2,
    ] and "EqualTo(doc_id,150)" in get_physical_plan(filtered)
    assert "ids:array" not in get_physical_plan(filtered.select("n_tokens"))


def test_empty_input_returns_no_rows(spark, encoder, out):
    write_token_files(frame(spark, []), out, encoder, 2)
    assert token_index(read_token_files(spark, out)).collect() == []
