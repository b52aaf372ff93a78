"""Compare sketch estimates with exact results and evaluate models on held-out months."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher

from bindledger.analytics.forecasts import _CompactHasher
from bindledger.analytics.sketches import estimate_activity_between
from bindledger.analytics.smoothing import fit_prior, log_likelihood
from bindledger.plans import estimates
from bindledger.plans.finance import bill_review_sample
from bindledger.plans.households_sql import LICENCE
from bindledger.plans.shared_sql import (
    BILLS,
    CHARGES,
    CYCLE_ROWS,
    EVENTS,
    QUOTES,
    build_bills_query,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import to_multiset, log_row, run_sql, write_tables

BILL_KEY = "log_type, order_month, producercode"


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, sample_data):
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.1")


def assert_counts_close(estimated, exact, key_size):
    exact = {row[:key_size]: row[key_size:] for row in exact}
    assert sorted(row[:key_size] for row in estimated) == sorted(exact)
    for row in estimated:
        assert row[key_size:] == pytest.approx(exact[row[:key_size]], rel=0.05, abs=2)


def test_active_quotes(spark, data_dir, out):
    count_exprs = (
        "count(DISTINCT nullif(quoteid, '')), count(DISTINCT nullif(producercode, ''))"
    )
    exact_sql = f"""
        SELECT log_type, currenttimestamp::DATE + age, {count_exprs}
        FROM (SELECT *, unnest(range(30))::INT AS age FROM order_log WHERE currenttimestamp NOT NULL)
        GROUP BY ALL HAVING min(age) = 0"""
    estimated = estimates.approx_active_quotes(
        spark, data_dir, output_dir=out
    ).collect()
    assert_counts_close(estimated, run_sql(data_dir, exact_sql).fetchall(), 2)

    daily_df = spark.read.parquet(f"{out}/daily_activity")
    yearly_sql = f"SELECT log_type, {count_exprs} FROM order_log WHERE year(currenttimestamp) = 2023 GROUP BY 1"
    estimated = estimate_activity_between(
        daily_df, date(2023, 1, 1), date(2023, 12, 31)
    ).collect()
    assert_counts_close(estimated, run_sql(data_dir, yearly_sql).fetchall(), 1)


def test_distinct_drivers(spark, data_dir):
    exact_sql = f"""
        SELECT 2 - bit_count(grouping(kind, state)), coalesce(kind, '*'), coalesce(state, '*'),
            count(*), count(DISTINCT licence)
        FROM (SELECT coalesce(reporttype, '') AS kind, coalesce(billing ->> 'baseState', '') AS state,
            {LICENCE} AS licence FROM ({EVENTS}))
        WHERE licence != '' GROUP BY ROLLUP (kind, state)"""
    estimated = estimates.approx_distinct_drivers(spark, data_dir).collect()
    assert_counts_close(estimated, run_sql(data_dir, exact_sql).fetchall(), 4)


def test_time_to_bind(spark, data_dir):
    exact_sql = """
        SELECT (log_type, state), list(hours ORDER BY hours) FROM (
            SELECT log_type, coalesce(basestate, '') AS state, quoteid,
                min(epoch_us(policyissuedate) - epoch_us(quotedate)) / 3.6e9 AS hours
            FROM order_log WHERE quoteid != '' AND policynumber != '' AND policyissuedate >= quotedate
            GROUP BY ALL)
        GROUP BY ALL"""
    durations_by_group = dict(run_sql(data_dir, exact_sql).fetchall())
    rows = estimates.approx_time_to_bind(spark, data_dir).collect()
    assert {row[:2]: row.quotes for row in rows} == {
        k: len(v) for k, v in durations_by_group.items()
    }
    for row in rows:
        durations = durations_by_group[row[:2]]
        n = row.quotes
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n + 1))
            assert (
                durations[min_rank - 1] - 1e-9
                <= estimate
                <= durations[max_rank - 1] + 1e-9
            )


def test_hot_producers(spark, data_dir):
    events_sql = (
        "SELECT strftime(arrived_at, '%Y%m')::INT, partition_key FROM producer_events"
    )
    key_counts = Counter(run_sql(data_dir, events_sql).fetchall())
    month_counts = Counter(month for month, _ in key_counts.elements())
    reported = {
        row[:2]: row
        for row in estimates.approx_hot_producers(spark, data_dir).collect()
    }
    assert {
        key for key, n in key_counts.items() if n >= 0.02 * month_counts[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row.month_events == month_counts[key[0]] <= 100 * key_counts[key]
        assert abs(row.estimated_events - key_counts[key]) <= 0.005 * row.month_events


def test_sample_is_uniform_and_covers_every_bill(spark, data_dir):
    charges_sql = f"""
        SELECT ({BILL_KEY}), list((quoteid, amount::DOUBLE) ORDER BY quoteid)
        FROM ({CHARGES}) WHERE amount > 0 GROUP BY ALL"""
    populations = dict(run_sql(data_dir, charges_sql).fetchall())
    draws, positions = defaultdict(dict), []
    for row in bill_review_sample(spark, data_dir).collect():
        members = populations[row[:3]]
        assert (row.population, row.weight) == (
            len(members),
            len(members) / min(3, len(members)),
        )
        draws[row[:3]][row.quoteid] = row.draw_no
        positions.append(
            (members.index((row.quoteid, row.amount)) + 0.5) / len(members)
        )
    for bill_key, members in populations.items():
        assert sorted(draws[bill_key].values()) == [1, 2, 3][: len(members)]
    assert abs(np.mean(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, order_log=generate_edge_case_tables()["order_log"][::-1]
    )
    sample = to_multiset(bill_review_sample(spark, odd_dir))
    assert to_multiset(bill_review_sample(spark, reversed_dir)) == sample
    assert to_multiset(bill_review_sample(spark, odd_dir, seed=1)) != sample


def test_bind_propensity_outperforms_base_rate(spark, data_dir):
    quotes = run_sql(
        data_dir, f"SELECT log_type, order_month, quoteid, bound FROM ({QUOTES})"
    )
    quotes = quotes.filter("quoteid != ''").fetchall()
    scores = estimates.bind_propensity(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in scores) == to_multiset(
        row for row in quotes if row[1] > 202309
    )
    outcome, probability = np.array([row[3:] for row in scores]).T
    assert ((0 <= probability) & (probability <= 1)).all()
    if len(scores) >= 1_000:
        base_rate = np.mean([row[3] for row in quotes if row[1] <= 202309])
        assert np.mean((probability - outcome) ** 2) < 0.92 * np.mean(
            (base_rate - outcome) ** 2
        )


def test_bind_propensity_fits_at_most_one_coefficient_per_value(
    spark, tmp_path, monkeypatch
):
    models, original_fit = [], LogisticRegression.fit

    def spy_fit(estimator, df):
        models.append(original_fit(estimator, df))
        return models[-1]

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    october_dates = {
        "firstorderdate": date(2023, 10, 10),
        "ingestion_yyyymmdd": 20231010,
    }
    rows = [
        log_row(str(n), producercode=f"p{n % 40}", policynumber="P" * (n % 2))
        for n in range(400)
    ]
    rows += [
        log_row(agency, producercode=agency, **october_dates)
        for agency in ("p0", "p1", "unseen")
    ]
    predictions = estimates.bind_propensity(
        spark, write_tables(tmp_path, order_log=rows)
    ).collect()
    scores = {row.quoteid: row.probability for row in predictions}
    assert scores["p0"] < scores["unseen"] < scores["p1"]
    # 40 agencies, plus a single value for each of the other five features.
    assert models[0].numFeatures <= 40 + 5


@pytest.mark.parametrize("buckets", [4, 1 << 17])
def test_compact_hasher_matches_feature_hasher_without_empty_buckets(spark, buckets):
    columns = ["agency", "state", "months"]
    df = spark.range(2_600).selectExpr(
        "id",
        "string(nullif(id, 0)) AS agency",
        "string(nullif(id % 3, 0)) AS state",
        "nullif(id, 0) % 9 / 7 AS months",
    )
    compact_hasher = _CompactHasher(df.where("id < 2500"), columns, buckets)
    feature_hasher = FeatureHasher(
        inputCols=columns, outputCol="wide", numFeatures=buckets
    )
    encoded = feature_hasher.transform(compact_hasher.transform(df)).collect()
    used_buckets = sorted(
        {bucket for row in encoded if row.id < 2_500 for bucket in row.wide.indices}
    )
    assert sorted(row.id for row in encoded) == list(range(2_600))
    for row in encoded:
        assert np.array_equal(row.features.toArray(), row.wide.toArray()[used_buckets])


def test_scores_and_forecasts_do_not_leak_future_data(spark, sample_data, tmp_path):
    baseline_dir = str(sample_data / "sf0.001")
    rows = pq.read_table(f"{baseline_dir}/order_log.parquet").to_pylist()
    future_binds = [
        row
        | {"policynumber": "P", "totaldrivers": 9, "ingestion_yyyymmdd": 20240130}
        | {"currenttimestamp": row["currenttimestamp"] + timedelta(days=400)}
        for row in rows
        if row["currenttimestamp"] and row["ingestion_yyyymmdd"] // 100 == 202311
    ]
    extended_dir = write_tables(tmp_path, order_log=rows + future_binds)
    for job in (estimates.bind_propensity, estimates.open_cycle_forecast):
        before, after = (
            job(spark, input_dir).collect()
            for input_dir in (baseline_dir, extended_dir)
        )
        assert to_multiset(before) != to_multiset(after)
        assert {r[:3]: r[-1] for r in after} == pytest.approx(
            {r[:3]: r[-1] for r in before}, abs=1e-4
        )
    forecasts = [
        {row[:3]: row.forecast_amount for row in rows} for rows in (before, after)
    ]
    assert forecasts[1] == pytest.approx(forecasts[0], abs=1e-3)


def test_forecast_outperforms_provisional_bill(spark, data_dir):
    provisional = build_bills_query(
        f"{CYCLE_ROWS} AND ingestion_yyyymmdd // 100 = order_month"
    )
    expected_sql = f"""
        SELECT {BILL_KEY}, p.quotes, p.totalamount, coalesce(f.totalamount, 0)
        FROM ({provisional}) p LEFT JOIN ({BILLS}) f USING ({BILL_KEY}) WHERE order_month >= 202311"""
    rows = estimates.open_cycle_forecast(spark, data_dir).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        run_sql(data_dir, expected_sql).fetchall()
    )
    assert all(
        0 <= r.forecast_amount < math.inf and 0 <= r.bill_probability <= 1 for r in rows
    )
    closed_bills = np.array([row[3:] for row in rows if row.order_month <= 202401])
    if len(closed_bills) >= 1_000:
        quotes, provisional, final, forecast, probability = closed_bills.T
        errors = [
            np.mean(((prediction - final) / quotes) ** 2)
            for prediction in (forecast, provisional)
        ]
        assert errors[0] < 0.9 * errors[1]
        assert np.mean((probability - (final > 0)) ** 2) < 0.9 * np.var(final > 0)


def test_segments_explain_at_least_half_of_variance(spark, data_dir):
    features_sql = f"""
        SELECT producercode, count(*), avg(bound::INT), avg(drivers), any_value(billed)
        FROM ({QUOTES})
        JOIN (SELECT producercode, avg((ratio < 50)::INT) AS billed FROM ({BILLS}) GROUP BY ALL)
            USING (producercode)
        WHERE producercode != '' GROUP BY ALL HAVING count(*) >= 10"""
    rows = estimates.producer_segments(spark, data_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        run_sql(data_dir, features_sql).fetchall()
    )
    points = np.array([row[2:5] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in segments]
    )
    distances = np.linalg.norm(points - centroids, axis=1)
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    assert (
        set(segments) == {0, 1, 2, 3} and (distances**2).sum() <= (points**2).sum() / 2
    )


def test_identical_agencies_produce_no_empty_segments(spark, tmp_path):
    rows = [log_row(str(n), producercode=f"p{n % 20}") for n in range(200)]
    assignments = estimates.producer_segments(
        spark, write_tables(tmp_path, order_log=rows)
    ).collect()
    assert {(row.segment, row.distance) for row in assignments} == {
        (n, 0) for n in range(4)
    }


def build_histograms(bills):
    counts = {"binds": [b for _, b in bills], "misses": [q - b for q, b in bills]}
    counts["quotes"] = [q for q, _ in bills]
    return {metric: list(Counter(values).items()) for metric, values in counts.items()}


def assert_maximizes_likelihood(bills, alpha, beta):
    histograms = build_histograms(bills)
    grid = np.geomspace(0.01, 10_000, 90)
    grid_max = max(log_likelihood(histograms, a, b) for a in grid for b in grid)
    assert 0.01 <= min(alpha, beta) <= max(alpha, beta) <= 10_000
    assert log_likelihood(histograms, alpha, beta) >= grid_max - 1e-4 * len(bills)


@pytest.mark.parametrize(
    "bills",
    [[(5, 0)], [(5, 5)], [(9, 0), (9, 9)], [(100, 30)] * 5, [(1, 0), (1, 1), (900, 1)]],
)
def test_fit_prior_finds_optimum_at_parameter_bounds(bills):
    assert_maximizes_likelihood(bills, *fit_prior(build_histograms(bills)))


def test_likelihood_of_single_sequence():
    expected = 2 / 5 * 3 / 6 * 3 / 7
    assert math.exp(log_likelihood(build_histograms([(3, 2)]), 2, 3)) == pytest.approx(
        expected
    )


def test_smoothed_rates_use_maximum_likelihood_prior(spark, data_dir):
    rows = estimates.smoothed_bind_ratio(spark, data_dir).collect()
    bills = run_sql(
        data_dir, f"SELECT {BILL_KEY}, quotes, binds FROM ({BILLS})"
    ).fetchall()
    assert to_multiset(row[:5] for row in rows) == to_multiset(bills)
    for log_type in ("mvr", "clue"):
        type_rows = [row for row in rows if row.log_type == log_type]
        ((alpha, beta),) = {row[5:7] for row in type_rows}
        assert_maximizes_likelihood([row[3:5] for row in type_rows], alpha, beta)
        for row in type_rows:
            assert row.smoothed_rate == pytest.approx(
                (row.binds + alpha) / (row.quotes + alpha + beta)
            )
