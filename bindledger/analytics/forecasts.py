"""Forecast the outcome of open cycles with models trained on closed cycles."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.functions.amounts import to_double
from bindledger.functions.money import or_zero
from bindledger.operators.bills import BILL_KEY, bill_quotes
from bindledger.operators.cycles import CYCLE_KEY, filter_cycle_rows, is_ingested_by
from bindledger.operators.quotes import (
    cycle_quotes,
    get_view_value,
    aggregate_quote_views,
    save_time_ranking,
)
from bindledger.operators.timeline import Timeline, running_aggregate
from bindledger.sources.workspace import scoped_temp_path, stage

# Hash buckets per distinct feature value in the training data, sized to keep collisions rare.
BUCKETS_PER_VALUE = 32
# Training runs until convergence. This limit is only a safeguard, and reaching it raises an error.
MAX_ITERATIONS = 10_000
# L2 regularization, expressed as the precision of a normal prior on each coefficient. It shrinks
# agencies with few quotes toward the mean and has less effect as the training set grows.
QUOTE_PRIOR_PRECISION = 3.0
BILL_PRIOR_PRECISION = 0.3


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(or_zero(value), F.lit(low)), F.lit(high))


def _with_sparse_features(
    df: DataFrame,
    passthrough_cols: list[str],
    size: int,
    indices: Column,
    values: Column,
) -> DataFrame:
    """Stage ``passthrough_cols`` to Parquet together with a sparse ``features`` vector.

    Spark cannot cast a struct to a vector, but it can read a stored struct with these fields as one.
    """
    fields = {
        "type": F.lit(0).cast("byte"),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items()))
    path = scoped_temp_path(df.sparkSession, "features")
    df.select(*passthrough_cols, vector.alias("features")).write.parquet(path)
    schema = df.select(*passthrough_cols).schema.add("features", VectorUDT())
    return df.sparkSession.read.schema(schema).parquet(path)


class _CompactHasher(Transformer):
    """Hash ``columns`` into ``features``, keeping only the buckets present in the training data.

    Each training iteration collects a gradient the size of the feature vector. Unused buckets always
    get a zero coefficient, so dropping them does not affect predictions.
    """

    def __init__(
        self, train_df: DataFrame, columns: list[str], num_buckets: int
    ) -> None:
        super().__init__()
        self._hasher = FeatureHasher(
            inputCols=columns, outputCol="hashed", numFeatures=num_buckets
        )
        bucket = F.explode(F.unwrap_udt("hashed")["indices"]).alias("bucket")
        used_buckets = (
            self._hasher.transform(train_df)
            .select(bucket)
            .distinct()
            .withColumn("key", F.lit(0))
        )
        ordered_buckets = Timeline.of(
            stage(used_buckets, "buckets"), ["key"], ["bucket"]
        )
        ranked = ordered_buckets.measure(rank=running_aggregate(F.sum, F.lit(1))).rows
        self._slots = stage(
            ranked.selectExpr("bucket", "int(rank - 1) AS slot"), "slots"
        )
        self._width = self._slots.count()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self._hasher.transform(dataset)
        hashed = F.unwrap_udt("hashed")
        slot_cols = [f"slot_{i}" for i in range(len(self._hasher.getInputCols()))]
        # A row has at most one bucket per input column. VectorSlicer would scan every retained bucket per row.
        for i, slot_col in enumerate(slot_cols):
            lookup = F.broadcast(self._slots.withColumnRenamed("slot", slot_col))
            df = df.withColumn("bucket", F.get(hashed["indices"], i)).join(
                lookup, "bucket", "left"
            )
        entries = F.arrays_zip(
            F.array(*slot_cols).alias("slot"), hashed["values"].alias("value")
        )
        matched = F.filter(entries, lambda entry: entry["slot"].isNotNull())
        return _with_sparse_features(
            df, dataset.columns, self._width, matched["slot"], matched["value"]
        )


def _fit_predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    encoder: Transformer,
    prior_precision: float,
) -> DataFrame:
    """Fit a logistic regression on the boolean ``label_col`` and add ``probability`` to ``scoring_df``."""
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_rows + 2))
        )
    estimator = LogisticRegression(
        regParam=prior_precision / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-7,
    )
    model = estimator.fit(
        encoder.transform(train_df.withColumn("label", F.col(label_col).cast("int")))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The regression has not converged in {MAX_ITERATIONS} iterations"
        )
    predictions = model.transform(encoder.transform(scoring_df))
    return predictions.withColumn("probability", vector_to_array("probability")[1])


def predict_bind_probabilities(log: DataFrame, train_through: int) -> DataFrame:
    """Score quotes in order months after ``train_through``, using only each quote's earliest row."""
    input_cols = (
        "producercode",
        "basestate",
        "lob",
        "totaldrivers",
        "firstorderdate",
        "startdate",
    )
    first_save = F.min(F.struct(*save_time_ranking(), *input_cols))
    days_to_coverage = F.datediff("first.startdate", "first.firstorderdate")
    features = {
        "agency": F.col("first.producercode"),
        "state": F.upper("first.basestate"),
        "line": F.xxhash64("first.lob").cast("string"),
        "party_size": _clip(F.col("first.totaldrivers"), 0, 6).cast("string"),
        "months_to_cover": _clip(days_to_coverage / 30, 0, 3),
        "cover_unknown": F.coalesce(days_to_coverage < 0, F.lit(True)),
    }
    quotes = (
        cycle_quotes(log, first=first_save)
        .where("quoteid != ''")
        .withColumns({"is_bound": F.col("bound"), **features})
    )
    quotes = stage(
        quotes.select(*CYCLE_KEY, "quoteid", "is_bound", *features), "quotes"
    )
    is_train = F.col("order_month") <= train_through
    total_cardinality = sum(
        quotes.where(is_train).agg(*map(F.approx_count_distinct, features)).first()
    )
    num_buckets = 1 << (BUCKETS_PER_VALUE * total_cardinality).bit_length()
    encoder = _CompactHasher(quotes.where(is_train), list(features), num_buckets)
    predictions = _fit_predict_probability(
        quotes.where(is_train),
        quotes.where(~is_train),
        "is_bound",
        encoder,
        QUOTE_PRIOR_PRECISION,
    )
    return predictions.select(*CYCLE_KEY, "quoteid", "is_bound", "probability")


def _compute_provisional_bills(log: DataFrame, threshold: int) -> DataFrame:
    """Compute each bill as of the end of its order month, along with its ``final_amount``."""
    views = {"provisional": is_ingested_by(0), "final": F.lit(True)}
    bills = bill_quotes(
        aggregate_quote_views(filter_cycle_rows(log), views),
        threshold,
        [*CYCLE_KEY, "view"],
    )
    return (
        bills.withColumns(
            {name: to_double(name) for name in ("exposure", "totalamount")}
        )
        .groupBy(*BILL_KEY)
        .agg(
            get_view_value("provisional", "quotes").alias("quotes"),
            get_view_value("provisional", "binds").alias("binds"),
            (
                or_zero(get_view_value("final", "binds"))
                - get_view_value("provisional", "binds")
            ).alias("late_binds"),
            F.greatest(get_view_value("provisional", "exposure"), F.lit(0.0)).alias(
                "exposure"
            ),
            get_view_value("provisional", "totalamount").alias("provisional_amount"),
            or_zero(get_view_value("final", "totalamount")).alias("final_amount"),
        )
        .where("quotes IS NOT NULL")
    )


def _fit_correction_weight(
    train_df: DataFrame, correction: Column, baseline: Column
) -> float:
    """Estimate the shrinkage weight for the model's ``correction`` to the provisional amount.

    One large fleet can outweigh hundreds of bills, so the least-squares weight is unstable across
    months, and overcorrecting is worse than undercorrecting. The result is therefore the mean of the
    monthly training weights minus one standard deviation, clipped to [0, 1].
    """
    predicted = correction / F.col("quotes")
    residual = (F.col("final_amount") - baseline) / F.col("quotes")
    ols_weight = F.try_divide(F.sum(predicted * residual), F.sum(predicted * predicted))
    monthly_weights = train_df.groupBy("order_month").agg(
        F.when(ols_weight.isNotNull(), _clip(ols_weight, 0, 1)).alias("weight")
    )
    return monthly_weights.select(
        _clip(F.avg("weight") - F.stddev_pop("weight"), 0, 1)
    ).first()[0]


def forecast_bills(
    log: DataFrame, threshold: int, train_through: int, forecast_from: int
) -> DataFrame:
    """Forecast final bills from provisional ones.

    The billing probability depends on the shortfall between expected and required late binds, in
    standard deviations. The modelled amount is that probability times the exposure expected to
    remain at close. All parameters are fitted on order months through ``train_through``.
    """
    bills = stage(_compute_provisional_bills(log, threshold), "bills").withColumn(
        "owes", F.expr("final_amount > 0")
    )
    is_train = F.col("order_month") <= train_through
    late_bind_rate, retained_exposure_rate = (
        bills.where(is_train)
        .select(
            _clip(
                F.expr("try_divide(sum(late_binds), sum(quotes - binds))"), 0.01, 0.99
            ),
            F.expr(
                "coalesce(try_divide(sum(final_amount / quotes) FILTER (WHERE owes),"
                " sum(exposure / quotes) FILTER (WHERE owes)), 1)"
            ),
        )
        .first()
    )
    unbound_quotes = F.col("quotes") - F.col("binds")
    binds_needed = F.ceil(F.col("quotes") * (threshold - 0.5) / 100) - F.col("binds")
    stddev = F.sqrt(unbound_quotes * late_bind_rate * (1 - late_bind_rate) + 0.25)
    features = {
        "shortfall": _clip(
            (binds_needed - 0.5 - unbound_quotes * late_bind_rate) / stddev, -6, 6
        ),
        "owes_now": (F.col("provisional_amount") > 0).cast("double"),
        "exposed": (F.col("exposure") > 0).cast("double"),
    }
    bills = bills.withColumns(features)
    predictions = _fit_predict_probability(
        bills.where(is_train),
        bills,
        "owes",
        VectorAssembler(inputCols=list(features), outputCol="features"),
        BILL_PRIOR_PRECISION,
    )
    baseline = F.greatest("provisional_amount", F.lit(0.0))
    correction = (
        F.col("probability") * F.col("exposure") * retained_exposure_rate - baseline
    )
    forecast = baseline + correction * _fit_correction_weight(
        predictions.where(is_train), correction, baseline
    )
    return predictions.where(F.col("order_month") >= forecast_from).select(
        *BILL_KEY,
        "quotes",
        "provisional_amount",
        "final_amount",
        forecast.alias("forecast_amount"),
        F.col("probability").alias("bill_probability"),
    )
