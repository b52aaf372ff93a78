"""Empirical Bayes smoothing of each bill's bind rate towards a beta prior fitted per report type.

The beta-binomial likelihood depends only on the histograms of binds, misses and quotes per bill,
which Spark computes. With N quotes in total, a histogram has fewer than sqrt(2N) + 1 distinct values,
so each type's fit, which runs in a single task, has a small input at any scale.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bindledger.operators.bills import BILL_KEY
from bindledger.operators.relational import join_lookup
from bindledger.sources.library import ship_library
from bindledger.sources.workspace import stage

MIN_PARAMETER = 0.01
MAX_PARAMETER = 10_000.0

# Maps 'binds', 'misses' and 'quotes' to (value, number of bills with that value) pairs.
Histograms = Mapping[str, Sequence[tuple[int, int]]]

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_SEARCH_STEPS = 30
_STRENGTH_GRID = 24


def log_likelihood(histograms: Histograms, alpha: float, beta: float) -> float:
    """Compute the beta-binomial log-likelihood, omitting constant terms."""

    def sum_log_rising(metric: str, start: float) -> float:
        """Sum the log rising factorials of ``start`` over a metric's histogram."""
        base = math.lgamma(start)
        return sum(
            num_bills * (math.lgamma(start + n) - base)
            for n, num_bills in histograms[metric]
        )

    return (
        sum_log_rising("binds", alpha)
        + sum_log_rising("misses", beta)
        - sum_log_rising("quotes", alpha + beta)
    )


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmax of a unimodal function between ``low`` and ``high``."""
    best_x = low + _GOLDEN_SECTION * (high - low)
    best_value = objective(best_x)
    for _ in range(_SEARCH_STEPS):
        probe = low + _GOLDEN_SECTION * (best_x - low)
        value = objective(probe)
        if value > best_value:
            high, best_x, best_value = best_x, probe, value
        else:
            low, high = high, probe
    return best_x


def fit_prior(histograms: Histograms) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta within the parameter bounds.

    For a fixed prior strength (alpha + beta), the log-likelihood is concave in alpha. It need not be
    concave in the strength, so a coarse grid search over the strength runs first.
    """

    def fit_at_strength(log_strength: float) -> tuple[float, float]:
        strength = math.exp(log_strength)
        min_alpha = max(MIN_PARAMETER, strength - MAX_PARAMETER)
        max_log_odds = abs(math.log((strength - min_alpha) / min_alpha))

        def to_params(log_odds: float) -> tuple[float, float]:
            return strength / (1 + math.exp(-log_odds)), strength / (
                1 + math.exp(log_odds)
            )

        return to_params(
            _golden_section_search(
                lambda x: log_likelihood(histograms, *to_params(x)),
                -max_log_odds,
                max_log_odds,
            )
        )

    def profile_log_likelihood(log_strength: float) -> float:
        return log_likelihood(histograms, *fit_at_strength(log_strength))

    low = math.log(2 * MIN_PARAMETER)
    high = math.log(2 * MAX_PARAMETER)
    step = (high - low) / _STRENGTH_GRID
    grid_best = max(
        (low + n * step for n in range(_STRENGTH_GRID + 1)), key=profile_log_likelihood
    )
    params = fit_at_strength(
        _golden_section_search(
            profile_log_likelihood,
            max(low, grid_best - step),
            min(high, grid_best + step),
        )
    )
    alpha, beta = (min(MAX_PARAMETER, max(MIN_PARAMETER, value)) for value in params)
    return alpha, beta


def smooth_rates(bills: DataFrame) -> DataFrame:
    """Return each bill with its report type's fitted prior and the posterior mean ``smoothed_rate``."""
    bills = stage(bills.select(*BILL_KEY, "quotes", "binds"), "bills")
    counts = bills.withColumn("misses", F.col("quotes") - F.col("binds")).unpivot(
        "log_type", ["binds", "misses", "quotes"], "kind", "n"
    )
    ship_library(bills.sparkSession)

    @F.udf("prior_alpha double, prior_beta double", useArrow=False)
    def fit_prior_udf(bins: list[Row]) -> tuple[float, float]:
        histograms = defaultdict(list)
        for metric, n, num_bills in sorted(bins):
            histograms[metric].append((n, num_bills))
        return fit_prior(histograms)

    bins = F.collect_list(F.struct("kind", "n", "count"))
    priors = (
        counts.groupBy("log_type", "kind", "n")
        .count()
        .groupBy("log_type")
        .agg(fit_prior_udf(bins).alias("prior"))
    )
    rate = F.expr("(binds + prior_alpha) / (quotes + prior_alpha + prior_beta)")
    return join_lookup(
        bills, priors.select("log_type", "prior.*"), ["log_type"]
    ).withColumn("smoothed_rate", rate)
