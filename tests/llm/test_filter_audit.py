"""Compare the filter audit with applying the filters sequentially in every order. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from bindledger.llm.filter_audit import (
    DuplicateFilter,
    audit_orders,
    audit_prefixes,
    store_failing_ids,
)
from bindledger.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def find_failed_filters(docs):
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same_text_ids = [
            other_id
            for other_id, other_text, _ in docs
            if (other_text or "") == text and None not in (other_id, doc_id)
        ]
        failure_flags = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search("[#$%&*|]", text),
            any(other_id < doc_id for other_id in same_text_ids),
        )
        yield {
            filter_name for filter_name, failed in zip("ABCDE", failure_flags) if failed
        }


def reference_filter_audit(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    doc_failures = [
        (doc[0], doc[2] or "", failures)
        for doc, failures in zip(docs, find_failed_filters(docs))
    ]
    rows, shapley = [], Counter()
    for source in {source for _, source, _ in doc_failures}:
        source_docs = [
            (doc_id, failures)
            for doc_id, doc_source, failures in doc_failures
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, filter_name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if filter_name in failures
                ]
                remaining = [doc for doc in remaining if filter_name not in doc[1]]
                redundant = sum(
                    filter_name in failures for _, failures in source_docs
                ) - len(removed_ids)
                unique = sum(failures == {filter_name} for _, failures in source_docs)
                removed_per_label = (
                    sum(doc_id in label_ids for doc_id in removed_ids)
                    for label_ids in (good_ids, toxic_ids)
                )
                rows.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique,
                        *removed_per_label,
                    )
                )
                shapley[source, filter_name] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


def audit(spark, data_dir, docs, labels):
    conflicting_columns = dict.fromkeys(
        ["part", "words", "prefix", "filter", "row_key", "test_0"], F.lit("mine")
    )
    with_conflicting_columns(frame(spark, docs)).withColumns(
        conflicting_columns
    ).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, LABELS_SCHEMA).withColumns(conflicting_columns).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return filter_interactions(spark, str(data_dir))


def test_audit_matches_sequential_filtering_including_edge_cases(spark, tmp_path):
    rng = Random(1)

    def make_text():
        words = [
            f"w{n % rng.choice([20, 5_000])}"
            for n in range(rng.choice([5, 199, 200, 300]))
        ]
        return " ".join(words) + rng.choice(
            ["", "|", "#" + "Q" * 60, "Q" * 60, "É" * 60]
        )

    boundary_texts = [
        "a a b b",
        "a a a b b",
        "A" + "x" * 49,
        "A" + "x" * 48,
        "A" + "🙂" * 48,
        "z " * 50_000,
    ]
    texts = [make_text() for _ in range(120)] + EDGE_CASE_TEXTS * 2 + boundary_texts
    docs = [
        (n - 9, text, rng.choice(["web", "web", "b", "", None]))
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[0],
        docs[50],
        (3, "same id, other text", "b"),
        (None, texts[0], "alone"),
        (None, None, "b"),
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1]))
        for n in [*range(0, 300, 2), 4, 4, None]
    ]
    assert to_multiset(audit(spark, tmp_path, docs, labels)) == to_multiset(
        reference_filter_audit(docs, labels)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert audit(spark, tmp_path, [], [(1, 1, 1)]).collect() == []


def test_audit_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    assert assert_matches_sql(
        filter_interactions(spark, str(data_dir)), data_dir, FILTER_INTERACTIONS_SQL
    )


def test_each_filter_has_an_id_table_and_joins_do_not_read_text(spark, out):
    docs = frame(
        spark, [(1, "a", "s"), (2, "a", "s"), (3, "long", "s"), (4, None, "s")]
    )
    failing_ids = store_failing_ids(
        docs, {"short": F.length("text") < 2, "copy": DuplicateFilter()}, out
    )
    for name, ids in {"short": [[1], [2]], "copy": [[2]]}.items():
        assert to_multiset(
            spark.read.parquet(f"{out}/failing_ids/{name}").select("doc_id")
        ) == to_multiset(ids)
    plan = get_physical_plan(audit_prefixes(failing_ids, {}))
    assert (
        "LeftAnti" in plan
        and "LeftSemi" in plan
        and not re.search("text#|Cartesian|NestedLoop", plan)
    )
    steps = audit_orders(failing_ids, {}, ">").select(
        "filter_order", "step", "removed", "shapley"
    )
    assert to_multiset(steps) == to_multiset(
        [
            ("short>copy", 1, 2, 3),
            ("short>copy", 2, 0, 1),
            ("copy>short", 1, 1, 1),
            ("copy>short", 2, 1, 3),
        ]
    )


@pytest.mark.parametrize("names", ["", "abcdefgh", ["../up"]])
def test_rejects_invalid_filters(spark, names):
    with pytest.raises(ValueError, match="filters"):
        store_failing_ids(frame(spark, []), dict.fromkeys(names, F.lit(True)))


def test_lists_retained_and_removed_documents(spark):
    rows = [
        (1, "good", "s"),
        (2, "good", None),
        (3, None, "s"),
        (4, "", "s"),
        *[(None, "good", "s")] * 2,
    ]
    filters = {
        "short": F.length(F.coalesce("text", F.lit(""))) < 2,
        "copy": DuplicateFilter(),
    }
    failing_ids = store_failing_ids(frame(spark, rows), filters)

    def collect_ids(df):
        return sorted(row.doc_id or 0 for row in df.collect())

    assert collect_ids(failing_ids.survivors([])) == [0, 0, 1, 2, 3, 4]
    assert collect_ids(failing_ids.survivors(["copy", "short"])) == [0, 0, 1]
    assert collect_ids(failing_ids.removals("copy")) == [2, 4] and collect_ids(
        failing_ids.removals("copy", ["short"])
    ) == [2]
    with pytest.raises(ValueError):
        failing_ids.survivors(["unknown"])
