from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bindledger.llm import quality
from bindledger.llm.quality import (
    FourierFeatures,
    KernelRidgeConfig,
    document_statistics,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_knots,
    score_quality,
)
from bindledger.llm.queries import is_held_out, quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_junk_text(seed):
    """Generate low-quality text by inserting symbols or repeating a single word."""
    words = prose(Random(seed), 40 + seed).split()
    return " ### ".join(words) if seed % 2 else " ".join(words[:1] * len(words))


GOOD_DOCS = [(n, prose(Random(n), 20 + 9 * n)) for n in range(60)]
BAD_DOCS = [(n, make_junk_text(n)) for n in range(60, 100)]
KNOWN_LABELS = [(n, int(n < 60)) for n in range(100) if n % 5]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    labels = spark.read.parquet(f"{sample_data}/sf0.01/labels.parquet")
    scores = quality_scores(spark, f"{sample_data}/sf0.01")
    held_out = scores.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.95
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) < 0.03

    docs = spark.read.parquet(f"{sample_data}/sf0.01/documents.parquet")
    docs.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rerun_scores = dict(
        quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(
        dict(scores.select("doc_id", "score").collect()), abs=1e-6
    )


def test_random_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 8000, 1)(points)
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_scores_match_brute_force_leave_one_out_calibration(spark):
    noisy_label = F.expr("int((doc_id < 60) != (doc_id % 7 = 0)) AS label")
    examples = frame(spark, GOOD_DOCS + BAD_DOCS).select(
        document_statistics("text").alias("statistics"), noisy_label
    )
    model = fit_quality_model(examples, KernelRidgeConfig(features=32, penalty=0.5))
    statistics, labels, scores = map(
        np.array, zip(*examples.select("*", model.score("statistics")).collect())
    )
    features = model.features(statistics)
    prior = labels.mean()
    count = len(labels)

    def fit_predict_ridge(train_rows):
        gram = features[train_rows].T @ features[train_rows] + 0.5 * np.eye(32)
        return prior + features @ np.linalg.solve(
            gram, features[train_rows].T @ (labels[train_rows] - prior)
        )

    loo_scores = np.array(
        [fit_predict_ridge(np.arange(count) != n)[n] for n in range(count)]
    ).clip(0, 1)
    loo_scores = (
        np.round(loo_scores * quality._CALIBRATION_STEPS) / quality._CALIBRATION_STEPS
    )
    # Max-min formula for isotonic regression: maximize over interval starts the minimum mean over interval ends.
    steps = np.unique(loo_scores)
    interval_means = {
        (a, b): labels[(a <= loo_scores) & (loo_scores <= b)].mean()
        for a in steps
        for b in steps[steps >= a]
    }
    fitted = np.array(
        [
            max(
                min(interval_means[a, b] for b in steps[steps >= x])
                for a in steps[steps <= x]
            )
            for x in loo_scores
        ]
    )
    levels = np.unique(fitted)
    knots = [loo_scores[fitted == level].mean() for level in levels]
    assert len(levels) > 2 and scores == pytest.approx(
        np.interp(fit_predict_ridge(slice(None)), knots, levels), abs=1e-6
    )


def test_distributed_fit_satisfies_ridge_normal_equations(spark):
    docs = frame(spark, GOOD_DOCS + BAD_DOCS).repartition(6)
    examples = docs.select(
        document_statistics("text").alias("statistics"),
        F.expr("int(doc_id < 60) AS label"),
    )
    model = fit_quality_model(examples, KernelRidgeConfig(features=32, penalty=0.5))
    statistics, labels = map(np.array, zip(*examples.collect()))
    features = model.features(statistics)
    assert (features.T @ features + 0.5 * np.eye(32)) @ model.weights == pytest.approx(
        features.T @ (labels - 0.6)
    )


def test_isotonic_fit_pools_by_weight():
    knots = fit_isotonic_knots(
        [(0.0, 0.2, 1), (1.0, 1.0, 1), (2.0, 0.2, 3), (3.0, 0.9, 2)]
    )
    assert knots == (pytest.approx([0.0, 1.75, 3.0]), pytest.approx([0.2, 0.4, 0.9]))


def test_handles_edge_case_texts_and_labels(spark):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, prose(Random(1), 100_000)),
        GOOD_DOCS[5],
    ]
    labels = frame(
        spark,
        [*KNOWN_LABELS, (1, 1), (0, None), (5, 9), (None, 0), (999, 0)],
        LABELS_SCHEMA,
    )
    scored = score_quality(
        with_conflicting_columns(frame(spark, GOOD_DOCS + BAD_DOCS + edge_case_rows)),
        labels,
    ).collect()
    scores = dict(scored)
    assert len(scored) == 100 + len(edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[100] == scores[101] == scores[102]
        and len({row.score for row in scored if row.doc_id == 5}) == 1
    )


def test_filter_keeps_high_quality_documents_and_preserves_columns(spark):
    docs = with_conflicting_columns(frame(spark, GOOD_DOCS + BAD_DOCS))
    filtered = drop_low_quality(docs, frame(spark, KNOWN_LABELS, LABELS_SCHEMA))
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(60))
    assert filtered.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_empty_or_single_class_labels_yield_a_constant_score(spark, labels, score):
    assert {
        row.score
        for row in score_quality(
            frame(spark, GOOD_DOCS[:4]), frame(spark, labels, LABELS_SCHEMA)
        ).collect()
    } == {score}


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            frame(spark, []), frame(spark, KNOWN_LABELS, LABELS_SCHEMA)
        ).collect()
        == []
    )
