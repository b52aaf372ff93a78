"""A quality classifier: kernel ridge regression on document statistics, then isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Each partition accumulates the normal equations for its labelled rows, so the fit is
exact over the full training set at any scale. Calibration uses leave-one-out scores, which ridge
regression gives in closed form, so it needs no holdout set.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.llm.workers import prepare_workers, to_utf8_bytes
from bindledger.sources.workspace import stage

# Minimum quality score required to keep a document.
THRESHOLD = 0.3

# Byte classes whose relative frequencies are used as features: uppercase letters, digits, whitespace,
# prose punctuation, exclamation and question marks, symbols, and non-ASCII bytes.
_BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_KIND_OF_BYTE = np.array(
    [[byte in byte_class for byte_class in _BYTE_KINDS] for byte in range(256)],
    np.float64,
)
_STATISTICS = len(_BYTE_KINDS) + 8
# Quantize leave-one-out scores in [0, 1] to this many steps to bound the rows collected to the driver.
_CALIBRATION_STEPS = 1000


def _compute_statistics(text: bytes) -> list[float]:
    """Return byte-class frequencies followed by length, lexical diversity and repetition features."""
    words = text.split()
    if not words:
        return [0.0] * _STATISTICS
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_counts = Counter(words)
    return [
        *(
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _KIND_OF_BYTE
            / len(text)
        ),
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
    ]


def document_statistics(text_col: str) -> Column:
    """Compute an array of statistics over the full text. All are 0 if the text is null or has no words."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_statistics, texts.to_pylist()), pa.list_(pa.float64())
        )

    return statistics(to_utf8_bytes(text_col))


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _STATISTICS)


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Hyperparameters: random feature count, kernel bandwidth in standard deviations, and L2 penalty."""

    features: int = 256
    bandwidth: float = 6.0
    penalty: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample a feature map for a kernel with the given bandwidth per input dimension."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(samples / bandwidths[:, None])

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge regression model with the mean label ``prior`` as its intercept, plus calibration knots."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    raw_knots: Sequence[float]
    score_knots: Sequence[float]

    def score(self, statistics: Column) -> Column:
        """Predict the probability that a document with these statistics is high quality."""

        @F.arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            raw_scores = self.prior + self.features(_to_matrix(rows)) @ self.weights
            return pa.array(np.interp(raw_scores, self.raw_knots, self.score_knots))

        return score(statistics)


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix [Z^T Z | Z^T (label - prior)], where Z holds the examples' features."""
    n_features = 2 * feature_map.frequencies.shape[1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            total += features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - prior]
            )
        indices = np.flatnonzero(np.triu(total))
        yield pa.record_batch(
            [indices, total.ravel()[indices]], names=["cell", "value"]
        )

    sums = (
        examples.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    equations = np.zeros((n_features, n_features + 1))
    equations.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    equations[:, :n_features] += np.triu(equations[:, :n_features], 1).T
    return equations


def fit_isotonic_knots(
    bins: Sequence[tuple[float, float, int]],
) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression to (x, mean y, count) bins, sorted by x, by pooling adjacent violators.

    Returns the mean x and the mean y of each pool.
    """
    pools: list[tuple[float, float, int]] = []
    for x, y, count in bins:
        while pools and pools[-1][1] >= y:
            prev_x, prev_y, prev_count = pools.pop()
            count += prev_count
            x, y = (
                x + (prev_x - x) * prev_count / count,
                y + (prev_y - y) * prev_count / count,
            )
        pools.append((x, y, count))
    return [x for x, _, _ in pools], [y for _, y, _ in pools]


def fit_quality_model(
    examples: DataFrame, config: KernelRidgeConfig = KernelRidgeConfig()
) -> QualityModel:
    """Fit a model to all (statistics, label) rows. With no examples, every document scores 0.5."""
    prepare_workers(examples.sparkSession)
    examples = stage(
        examples.select("statistics", F.col("label").cast("double")), "examples"
    )
    stddevs = (F.stddev_pop(F.col("statistics")[i]) for i in range(_STATISTICS))
    prior, *stddevs = examples.agg(F.avg("label"), *stddevs).first()
    # Floor the standard deviation so that a near-constant feature cannot dominate the kernel.
    bandwidths = config.bandwidth * np.array(
        [max(stddev or 0.0, 0.02) for stddev in stddevs]
    )
    feature_map = FourierFeatures.draw(bandwidths, config.features, config.seed)
    if prior is None:
        return QualityModel(
            feature_map, np.zeros(config.features // 2 * 2), 0.5, [0.5], [0.5]
        )

    equations = _normal_equations(examples, feature_map, prior)
    # Avoid LU decomposition: OpenBLAS's threaded version can deadlock after a fork, and PySpark forks.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + config.penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    @F.arrow_udf("double")
    def leave_one_out_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(_to_matrix(statistics))
        leverage = np.sum(features @ inverse * features, axis=1)
        raw_scores = prior + (
            features @ weights - leverage * (labels.to_numpy() - prior)
        ) / (1 - leverage)
        return pa.array(
            np.round(raw_scores.clip(0, 1) * _CALIBRATION_STEPS) / _CALIBRATION_STEPS
        )

    scored = examples.select(
        leave_one_out_score("statistics", "label").alias("raw"), "label"
    )
    bins = scored.groupBy("raw").agg(F.avg("label"), F.count("*")).collect()
    return QualityModel(feature_map, weights, prior, *fit_isotonic_knots(sorted(bins)))


def _featurize(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    prepare_workers(docs.sparkSession)
    return docs.select(
        F.col(id_col).alias("doc_id"), document_statistics(text_col).alias("statistics")
    )


def _join_labels(doc_stats: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).where(
        "label BETWEEN 0 AND 1"
    )
    return doc_stats.join(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label")), "doc_id"
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: KernelRidgeConfig = KernelRidgeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on ``labels`` (doc_id, label), where 1 is high quality, and return (doc_id, score) for every row.

    Scores are in [0, 1] and depend only on the full text, so identical texts and duplicate rows score the
    same. Null and blank texts all get the same score. Labels that are null, outside [0, 1] or unmatched
    are ignored, and multiple labels for a document are averaged. A null id matches no label. With no
    labels, every score is 0.5. Other columns are ignored, and empty input produces empty output.
    """
    doc_stats = stage(_featurize(docs, id_col, text_col), "statistics")
    model = fit_quality_model(_join_labels(doc_stats, labels), config)
    return doc_stats.select("doc_id", model.score(F.col("statistics")).alias("score"))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    config: KernelRidgeConfig = KernelRidgeConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, preserving all columns.

    The text is scanned twice, once for training and once for filtering, to avoid shuffling it.
    """
    model = fit_quality_model(
        _join_labels(_featurize(docs, id_col, text_col), labels), config
    )
    return docs.where(model.score(document_statistics(text_col)) >= threshold)
