"""Quantiles of the beta distribution, for which Spark has no built-in function."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BISECTION_STEPS = 30
TOLERANCE = 1e-10


def beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Return the Beta(a, b) quantile at ``probability`` to nine decimals. Both shapes must be positive and non-null."""

    def process_batch(a_values, b_values):
        return pa.array(
            quantiles(a_values.to_numpy(), b_values.to_numpy(), probability)
        )

    return arrow_udf(process_batch, "double")(a.cast("double"), b.cast("double"))


def quantiles(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Compute :func:`beta_quantile` for NumPy arrays by bisection on the CDF."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    low = np.zeros(len(a))
    for step in range(1, BISECTION_STEPS + 1):
        x = low + 0.5**step
        # The continued fraction converges quickly only for the tail away from the mean.
        use_lower_tail = x < (a + 1) / (a + b + 2)
        tail_a, tail_b, tail_x = np.where(use_lower_tail, [a, b, x], [b, a, 1 - x])
        tail = (
            np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta)
            * _continued_fraction(tail_a, tail_b, tail_x)
            / tail_a
        )
        low = np.where(np.where(use_lower_tail, tail, 1 - tail) <= probability, x, low)
    return low


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22), iterating only on unconverged rows."""
    result, rows = np.empty(len(x)), np.arange(len(x))
    # The numerators and denominators of the last two convergents.
    prev, curr = np.stack([np.zeros(len(x)), np.ones(len(x))]), np.ones((2, len(x)))
    for m in itertools.count():
        prev_estimate = curr[0]
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        for term in (odd, even):
            prev, curr = curr, curr + term * prev
        prev, curr = prev / curr[1], curr / curr[1]
        result[rows] = curr[0]
        unconverged = np.abs(curr[0] - prev_estimate) > TOLERANCE * np.abs(curr[0])
        if not unconverged.any():
            return result
        rows, a, b, x, prev, curr = (
            values[..., unconverged] for values in (rows, a, b, x, prev, curr)
        )
