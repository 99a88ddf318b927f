"""Test beta quantiles against closed-form cases."""

from __future__ import annotations

import math
from itertools import product
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.beta import beta_quantile
from tests.support import make_df


def compute_quantiles(
    spark, parameters, probability: float
) -> list[tuple[float, float, float]]:
    params_df = make_df(
        spark,
        "alpha double, beta double",
        [(float(alpha), float(beta)) for alpha, beta in parameters],
    )
    return params_df.select(
        "*", beta_quantile(F.col("alpha"), F.col("beta"), probability)
    ).collect()


def reference_beta_cdf(alpha: int, beta: int, value: float) -> float:
    """Compute the CDF as a binomial tail: Beta(alpha, beta) is the alpha-th lowest of alpha + beta - 1 uniform draws."""
    draws = alpha + beta - 1
    return sum(
        math.comb(draws, n) * value**n * (1 - value) ** (draws - n)
        for n in range(alpha, draws + 1)
    )


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5, 0.95])
def test_integer_parameters_match_binomial_tail(spark, probability):
    for alpha, beta, quantile in compute_quantiles(
        spark, product([1, 2, 7, 40, 400], repeat=2), probability
    ):
        assert reference_beta_cdf(int(alpha), int(beta), quantile) == pytest.approx(
            probability, abs=5e-4
        )


def test_near_zero_parameters_match_power_law(spark):
    small_params = [1e-7, 1e-3, 0.02, 0.1, 0.5]
    for alpha, beta, quantile in compute_quantiles(
        spark, [*product(small_params, [1]), *product([1], small_params)], 0.05
    ):
        assert quantile == pytest.approx(
            0.05 ** (1 / alpha) if beta == 1 else 1 - 0.95 ** (1 / beta), abs=1e-3
        )


def test_large_parameters_match_normal_approximation(spark):
    [(_, _, quantile)] = compute_quantiles(spark, [(3e9, 7e9)], 0.05)
    assert NormalDist(0.3, math.sqrt(0.21 / 1e10)).cdf(quantile) == pytest.approx(
        0.05, abs=5e-4
    )


def test_zero_parameter_gives_point_mass_at_zero_or_one(spark):
    assert sorted(compute_quantiles(spark, [(0, 5), (5, 0)], 0.05)) == [
        (0, 5, 0),
        (5, 0, 1),
    ]


@pytest.mark.parametrize("probability", [0, 1])
def test_rejects_probability_of_zero_or_one(spark, probability):
    with pytest.raises(ValueError, match="between 0 and 1"):
        beta_quantile(F.lit(1.0), F.lit(1.0), probability)
