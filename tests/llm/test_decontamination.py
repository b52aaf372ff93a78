"""Test benchmark decontamination against brute-force n-gram matching. All texts are synthetic."""

from __future__ import annotations

import re
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from bindledger.llm import decontamination
from bindledger.llm.decontamination import (
    Benchmark,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from bindledger.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    prose,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = "Which of the twelve old bridges over the river was built first?"


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_overlaps(docs, items):
    ngrams = {
        ("" if item_id is None else str(item_id), words[start : start + 10])
        for item_id, text in items
        if (words := split_words(text))
        for start in range(max(1, len(words) - 9))
    }
    for doc_id, text, _ in docs:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        spans = [
            list(span)
            for is_match, span in groupby(
                range(len(words)), matched_positions.__contains__
            )
            if is_match
        ]
        yield doc_id, len(words), len(matched_positions), [
            (span[0], span[-1] + 1) for span in spans
        ], sorted(matched_ids)


def collect_overlaps(docs, benchmark):
    rows = find_contamination(docs, benchmark).collect()
    return [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in rows]


@pytest.mark.parametrize("max_set_entries", [1 << 20, 2])
def test_overlaps_match_brute_force_despite_prefilter_false_positives(
    spark, max_set_entries
):
    rng = Random(3)
    items = [(n, prose(rng, rng.randint(9, 25))) for n in range(5, 13)]
    items += [
        (1, PASSAGE),
        (100, "so " + PASSAGE),
        (1, PASSAGE),
        (None, "two words"),
        (2, "École"),
        (3, None),
    ]
    items += [(4, "?!"), (1, "it's they")]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split(" ")
        return rng.choice([" ", "_\n"]).join(words[rng.randint(0, 2) :])

    texts = [
        f"{prose(rng, n % 7)} {sample_excerpt()} {prose(rng, n % 3)} {sample_excerpt()}"
        for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        PASSAGE.upper() * 3,
        " ".join(PASSAGE.split()[:9]),
        "école",
        "two",
    ]
    docs = [(n, text, "s") for n, text in enumerate(texts)]
    docs += [docs[0], (0, "clean", None), (None, PASSAGE, None), (None, "clean", None)]
    benchmark = Benchmark.of(
        with_conflicting_columns(frame(spark, items, BENCHMARK_SCHEMA)),
        max_set_entries=max_set_entries,
    )
    assert benchmark.hash_set.count() <= max_set_entries
    actual = collect_overlaps(with_conflicting_columns(frame(spark, docs)), benchmark)
    assert to_multiset(actual) == to_multiset(brute_force_overlaps(docs, items))


@pytest.mark.parametrize(
    ("shortest", "longest", "max_set_entries"), [(3, 12, 1 << 20), (2, 6, 3)]
)
def test_variable_length_items_with_shared_prefixes_and_suffixes(
    spark, shortest, longest, max_set_entries
):
    rng = Random(shortest)
    items = list(
        enumerate(
            " ".join(rng.choices("ab", k=n))
            for n in [*range(shortest, longest + 1)] * 2
        )
    )
    docs = [(n, " ".join(rng.choices("aaabbbc", k=n % 17)), "s") for n in range(170)]
    docs += [
        (-n, text[: len(text) - trim_chars], "s")
        for n, text in items
        for trim_chars in (0, 2)
    ]
    benchmark = Benchmark.of(
        frame(spark, items, BENCHMARK_SCHEMA), max_set_entries=max_set_entries
    )
    assert benchmark.openings().count() <= max_set_entries
    assert to_multiset(collect_overlaps(frame(spark, docs), benchmark)) == to_multiset(
        brute_force_overlaps(docs, items)
    )


def test_short_ngrams_are_checked_only_at_matching_prefixes(spark):
    benchmark = Benchmark.of(
        frame(spark, [(n, "go" + " on" * n) for n in range(10)], BENCHMARK_SCHEMA)
    )
    docs = decontamination._with_document_key(
        frame(spark, [(1, "pad " * 98 + "go on", "s")]), "doc_id", "text"
    )
    assert decontamination._explode_window_starts(docs, benchmark).count() == 100 + 9


@pytest.mark.parametrize("short_items", [[], [(3, "pad out")]])
def test_detects_trailing_and_full_contamination_in_long_texts(spark, short_items):
    benchmark = Benchmark.of(
        frame(spark, [(1, PASSAGE), (2, "la " * 10), *short_items], BENCHMARK_SCHEMA)
    )
    docs = frame(
        spark, [(1, "pad " * 300_000 + PASSAGE, "s"), (2, "la " * 50_000, "s")]
    )
    assert sorted(collect_overlaps(docs, benchmark)) == [
        (1, 300_012, 12, [(300_000, 300_012)], ["1"]),
        (2, 50_000, 50_000, [(0, 50_000)], ["2"]),
    ]


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_removes_only_contaminated_documents_or_spans(spark, max_broadcast):
    benchmark = Benchmark.of(frame(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA))
    texts = {
        f"  Été: {PASSAGE} Then\tmore. {PASSAGE.upper()}": "  Été: [cut] Then\tmore. [cut] ",
        f'"{PASSAGE} {PASSAGE}" End': '"[cut] End',
        PASSAGE: "[cut] ",
        "Clean, TEXT.": "Clean, TEXT.",
        "": "",
        None: None,
    }

    def make_docs(doc_texts):
        df = frame(
            spark, [(n // 2 or None, text, "s") for n, text in enumerate(doc_texts)] * 2
        )
        return with_conflicting_columns(df).withColumns(
            dict.fromkeys(["spans", "words", "pieces"], F.lit(1))
        )

    options = {"max_broadcast_documents": max_broadcast}
    redacted_df = cut_contaminated_spans(
        make_docs(texts), benchmark, "[cut] ", **options
    )
    assert redacted_df.columns == make_docs(texts).columns and to_multiset(
        redacted_df
    ) == to_multiset(make_docs(texts.values()))
    clean_df = drop_contaminated(make_docs(texts), benchmark, **options)
    assert to_multiset(clean_df) == to_multiset(
        make_docs(texts).where("text IS NULL OR length(text) < 20")
    )
    assert not uses_python_worker(redacted_df) and not uses_python_worker(clean_df)


def test_empty_tables(spark):
    docs = frame(spark, [(1, PASSAGE, "s")])
    items = frame(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA)
    assert collect_overlaps(docs, Benchmark.of(items.limit(0))) == [(1, 12, 0, [], [])]
    for operator in (find_contamination, drop_contaminated, cut_contaminated_spans):
        assert operator(docs.limit(0), Benchmark.of(items)).collect() == []


def test_prefilter_uses_broadcast_join_without_shuffle_or_python_worker(
    spark, sample_data, monkeypatch
):
    plans, original_stage = {}, decontamination.stage

    def record_plan_and_stage(df, label):
        assert not uses_python_worker(df)
        plans[label] = get_physical_plan(df)
        return original_stage(df, label)

    monkeypatch.setattr(decontamination, "stage", record_plan_and_stage)
    sf_dir = sample_data / "sf0.001"
    overlap_df = benchmark_overlap(spark, str(sf_dir))
    docs_plan = plans["candidates"].split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in docs_plan and "Exchange" not in docs_plan
    assert docs_plan.count("regexp_extract_all") == 1 and not uses_python_worker(
        overlap_df
    )
    num_docs = assert_matches_sql(overlap_df, sf_dir, BENCHMARK_OVERLAP_SQL)
    assert num_docs > overlap_df.where("contaminated").count() > 0
