"""Cluster agencies by how they order reports and bind quotes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindledger.operators.bills import bill_quotes
from bindledger.operators.quotes import cycle_quotes
from bindledger.session import run_concurrently
from bindledger.sources.workspace import stage

FEATURE_COLUMNS = ("bind_share", "drivers_per_quote", "billed_share")
# Each run iterates until its centroids converge. This is only a safety limit; reaching it is an error.
MAX_ITERATIONS = 10_000


def build_agency_features(log: DataFrame, threshold: int, min_quotes: int) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` per non-empty producer code with at least ``min_quotes`` over all cycles."""
    bills = bill_quotes(cycle_quotes(log), threshold, drivers=F.sum("drivers"))
    return (
        bills.where("producercode != ''")
        .groupBy("producercode")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.expr("sum(binds) / sum(quotes) AS bind_share"),
            F.expr("sum(drivers) / sum(quotes) AS drivers_per_quote"),
            F.expr("count_if(billed) / count(*) AS billed_share"),
        )
        .where(F.col("quotes") >= min_quotes)
    )


def _cluster(
    df: DataFrame, feature_cols: list[str], num_segments: int, num_runs: int
) -> DataFrame:
    """Assign segments with the best of ``num_runs`` k-means fits, as a fit can end in a local optimum."""
    if not feature_cols:
        return df.withColumn("segment", F.lit(0))
    df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed,
            tol=1e-9,
            maxIter=MAX_ITERATIONS,
            predictionCol="segment",
        )
        for seed in range(num_runs)
    )
    models = run_concurrently(
        df.sparkSession, *(partial(estimator.fit, df) for estimator in estimators)
    )
    if any(model.summary.numIter >= MAX_ITERATIONS for model in models):
        raise ArithmeticError(f"k-means has not settled in {MAX_ITERATIONS} iterations")
    return min(models, key=lambda model: model.summary.trainingCost).transform(df)


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Reassign one agency from the largest segment to each empty segment.

    k-means can leave segments empty when agencies have identical features.
    """
    sizes = dict(assignments.groupBy("segment").count().collect())
    empty_segments = [
        segment for segment in range(num_segments) if segment not in sizes
    ]
    if not sizes or not empty_segments:
        return assignments
    largest = max(sizes, key=sizes.get)
    members = assignments.where(F.col("segment") == largest).orderBy("producercode")
    segment = F.col("segment")
    for empty_segment, agency in zip(
        empty_segments, members.take(len(empty_segments) + 1)[1:]
    ):
        segment = F.when(
            F.col("producercode") == agency.producercode, empty_segment
        ).otherwise(segment)
    return assignments.withColumn("segment", segment)


def segment_agencies(
    features: DataFrame, num_segments: int, num_runs: int
) -> DataFrame:
    """Add each agency's k-means ``segment`` and its standardised ``distance`` to the centroid."""
    features = stage(features, "traits")
    # Detect constant features by min and max, since floating-point error can make their stddev nonzero.
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in FEATURE_COLUMNS
    )
    means, stddevs = features.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)), F.array(*stddev_exprs)
    ).first()
    z_scores = {
        f"z_{name}": (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
        if stddev
    }
    scaled = features.withColumns(z_scores)
    assignments = _fill_empty_segments(
        _cluster(scaled, list(z_scores), num_segments, num_runs), num_segments
    )
    if not z_scores:
        return assignments.withColumn("distance", F.lit(0.0))

    centroids = assignments.groupBy("segment").agg(
        *(F.avg(z).alias(f"mean_{z}") for z in z_scores)
    )
    distance = F.sqrt(sum((F.col(z) - F.col(f"mean_{z}")) ** 2 for z in z_scores))
    # Safe to broadcast: there is only one centroid per segment.
    return assignments.join(F.broadcast(centroids), "segment").select(
        *features.columns, "segment", distance.alias("distance")
    )
