from hashlib import sha256

import duckdb
import pytest

from bindledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
    text_digest,
)
from bindledger.llm.queries import EXACT_COPIES_SQL, exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_sample_documents_match_reference_sql(spark, sample_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data}/sf0.01/documents.parquet").create_view(
        "documents"
    )
    actual = exact_duplicates(spark, f"{sample_data}/sf0.01")
    expected = connection.sql(EXACT_COPIES_SQL)
    assert actual.columns == expected.columns and to_multiset(actual) == to_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize("max_filter_words", [1, 1000])
def test_handles_edge_case_texts_and_counter_overflow(spark, max_filter_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "école",
        "École",
        "éCOLE",
        "y" * 2_000_000,
        "y" * 2_000_000 + "!",
    ]
    texts += [
        f"group {size}" for size in (2, 15, 16, 17, 256, 4096) for _ in range(size)
    ]
    digests = [sha256((text or "").encode().lower()).hexdigest() for text in texts]
    max_id_by_digest = {digest: doc_id for doc_id, digest in enumerate(digests)}
    expected = [
        (i, max_id_by_digest[d], digests.count(d), i == max_id_by_digest[d], d)
        for i, d in enumerate(digests)
    ]
    docs = with_conflicting_columns(frame(spark, enumerate(texts)))
    assert to_multiset(
        find_exact_duplicates(docs, max_filter_words=max_filter_words)
    ) == to_multiset(expected)


def test_nearly_all_unique_rows_skip_shuffle(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id < 10000 THEN 0 WHEN id < 12000 THEN id DIV 2 ELSE id END AS text",
    )
    unique_df, candidates_df = split_duplicate_candidates(
        df.withColumn("digest", text_digest("text")), 30_000
    )
    assert unique_df.where("id < 12000").isEmpty()
    assert (
        unique_df.count() + candidates_df.count() == 30_000
        and candidates_df.count() < 12_200
    )
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_keeps_exactly_one_row_per_text(spark):
    rows = [
        (1, "a"),
        (4, "A"),
        (None, "a"),
        (None, "b"),
        (6, "c"),
        (6, "c"),
        (7, ""),
        (8, None),
    ]
    deduped_df = drop_exact_duplicates(with_conflicting_columns(frame(spark, rows)))
    assert to_multiset(deduped_df) == to_multiset(
        with_conflicting_columns(
            frame(spark, [(4, "A"), (None, "b"), (6, "c"), (8, None)])
        )
    )
    assert not uses_python_worker(deduped_df)


def test_classifies_duplicate_rows_and_null_ids(spark):
    actual = find_exact_duplicates(
        frame(spark, [(6, "c"), (6, "c"), (None, "c"), (None, "d")])
    ).drop("text_sha256")
    assert to_multiset(actual) == to_multiset(
        [(6, 6, 3, True), (6, 6, 3, True), (None, 6, 3, False), (None, None, 1, True)]
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "a", "web"), (1, "A", "books")]
    assert to_multiset(drop_exact_duplicates(frame(spark, rows))) == to_multiset(
        drop_exact_duplicates(frame(spark, rows[::-1]))
    )


def test_empty_input(spark):
    assert (
        find_exact_duplicates(frame(spark, [])).collect()
        == drop_exact_duplicates(frame(spark, [])).collect()
        == []
    )
