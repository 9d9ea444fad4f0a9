"""Test beta distribution quantiles against closed-form results."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from featurewatch.llm.beta import quantiles


@pytest.mark.parametrize("share", [0.001, 0.05, 0.5, 0.99])
def test_quantiles_match_closed_forms(share):
    shapes = np.array([1e-12, 0.01, 0.5, 1, 7.5, 1e6])
    ones = np.ones(6)
    np.testing.assert_allclose(
        quantiles(shapes, ones, share), share ** (1 / shapes), atol=1e-8
    )
    np.testing.assert_allclose(
        quantiles(ones, shapes, share), 1 - (1 - share) ** (1 / shapes), atol=1e-8
    )
    np.testing.assert_allclose(
        quantiles(ones / 2, ones / 2, share),
        math.sin(math.pi * share / 2) ** 2,
        atol=1e-8,
    )


def test_integer_shapes_match_binomial_tail():
    a, b = np.random.default_rng(1).integers(1, 200, (2, 100))
    for k_min, n, x in zip(
        a.tolist(),
        (a + b - 1).tolist(),
        quantiles(a.astype(float), b.astype(float), 0.05),
    ):
        tail = sum(
            math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(k_min, n + 1)
        )
        assert tail == pytest.approx(0.05, abs=1e-6)


def test_large_shapes_match_normal_approximation_and_empty_input_returns_empty():
    expected = NormalDist(0.3, math.sqrt(0.3 * 0.7 / 1e9)).inv_cdf(0.05)
    assert quantiles(np.array([3e8]), np.array([7e8]), 0.05)[0] == pytest.approx(
        expected, abs=1e-8
    )
    assert len(quantiles(np.empty(0), np.empty(0), 0.05)) == 0
