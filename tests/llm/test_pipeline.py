from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bindledger.llm.simhash import find_near_duplicates
from bindledger.sources import workspace
from bindledger.sources.workspace import stage
from corpus_pipeline import STAGES, run
from tests.llm.support import EDGE_CASE_TEXTS, frame, prose, with_conflicting_columns
from tests.support import to_multiset


def outputs(spark, docs, data_dir):
    """Run each stage on the previous stage's materialized output and return all outputs."""
    results = []
    for name, transform in STAGES:
        results.append(docs := stage(transform(spark, docs, data_dir), name))
    return results


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


@pytest.fixture
def unlabelled(spark, tmp_path):
    frame(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_every_stage_takes_effect_on_the_sample_documents(spark, sample_data):
    data_dir = f"{sample_data}/sf0.01"
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    near_duplicate_columns = {
        "doc_id": F.col("doc_id") + 10**6,
        "text": F.concat("text", F.lit(" The end.")),
    }
    docs = docs.union(docs.where("n_chars > 15000").withColumns(near_duplicate_columns))
    filtered, exact_deduped, near_deduped, mixed, encoded = outputs(
        spark, docs, data_dir
    )
    assert all(
        result.schema == docs.schema
        for result in (filtered, exact_deduped, near_deduped, mixed)
    )

    good_ids, bad_ids = (ids(labels.where(f"quality = {label}")) for label in (1, 0))
    assert len(ids(filtered) & good_ids) >= 0.99 * len(good_ids) and len(
        ids(filtered) & bad_ids
    ) <= 0.1 * len(bad_ids)
    max_id_by_text = {
        row.text.encode().lower(): row.doc_id
        for row in filtered.orderBy("doc_id").collect()
    }
    assert ids(exact_deduped) == Counter(max_id_by_text.values()) != ids(filtered)
    assert (
        ids(near_deduped)
        == ids(find_near_duplicates(exact_deduped).where("doc_id = component_id"))
        != ids(exact_deduped)
    )

    input_word_count, mixed_word_count = (
        sum(len(row.text.split()) for row in df.collect())
        for df in (near_deduped, mixed)
    )
    assert (
        mixed_word_count == pytest.approx(1.5 * input_word_count, rel=0.03)
        and max(ids(mixed).values()) == 2
    )
    assert set(to_multiset(mixed)) <= set(to_multiset(near_deduped))
    assert ids(encoded.where("round_trip AND n_tokens = size(ids)")) == ids(mixed)
    stored_ids = [
        doc_id
        for file in sorted(mixed.inputFiles())
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert encoded.orderBy("step").select("step", "doc_id").collect() == list(
        enumerate(stored_ids)
    )


def test_pipeline_handles_edge_case_rows_end_to_end(
    spark, unlabelled, tmp_path, monkeypatch
):
    long_text = prose(Random(1), 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id at all"),
        (20, "twice the same"),
        (20, "twice the same"),
    ]
    rows += [(21, long_text), (22, long_text + " and a little more"), (23, "ONE")]
    with_conflicting_columns(frame(spark, rows)).write.parquet(
        f"{unlabelled}/documents.parquet"
    )
    monkeypatch.setattr(workspace, "_shared_root", lambda _: str(tmp_path))
    encoded = run(spark, unlabelled)
    assert [
        stage_dir.name.split("-")[0] for stage_dir in tmp_path.glob("bindledger/*/")
    ] == [STAGES[-1][0]]
    assert set(ids(encoded)) == {None, *range(4, len(EDGE_CASE_TEXTS)), 20, 21, 23}
    assert max(ids(encoded).values()) <= 2 and encoded.where("NOT round_trip").isEmpty()


@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, unlabelled, name):
    docs = with_conflicting_columns(
        frame(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, "no id"),
                (20, "a b", "s"),
                (20, "a b", "s"),
            ],
        )
    )
    result = dict(STAGES)[name](spark, docs, unlabelled)
    assert {None, 5, 20} <= set(ids(result)) <= set(ids(docs))
    assert name == STAGES[-1][0] or set(to_multiset(result)) <= set(to_multiset(docs))


def test_empty_input_returns_no_rows(spark, unlabelled):
    assert all(
        result.isEmpty() for result in outputs(spark, frame(spark, []), unlabelled)
    )
