"""Cochran's sample size for estimating a proportion in a finite population."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, greatest, least, lit, try_divide, when

from featurewatch.functions.columns import is_finite, nan_to_null

# Standard two-sided z-scores, keyed by confidence level in percent.
Z_SCORES = {90: 1.645, 95: 1.96, 99: 2.576}
# p * (1 - p) at p = 0.5, the proportion that needs the largest sample.
WORST_CASE_VARIANCE = 0.25
DEFAULT_CONFIDENCE = 95
DEFAULT_MARGIN = 5


def validate_precision(confidence: int, margin: float) -> None:
    """Raise ``ValueError`` if the confidence level is unsupported or the margin is not finite and positive."""
    if confidence not in Z_SCORES:
        raise ValueError(
            f"confidence must be one of {', '.join(map(str, Z_SCORES))}, not {confidence}"
        )
    if not (math.isfinite(margin) and margin > 0):
        raise ValueError(f"margin must be a finite percentage above 0, not {margin}")


def precision_error_code(confidence: Column, margin: Column) -> Column:
    """Apply the :func:`validate_precision` checks to columns, returning ``bad_confidence``, ``bad_margin`` or null."""
    return when(_z_score(confidence).isNull(), "bad_confidence").when(
        ~(is_finite(margin) & (margin > 0)), "bad_margin"
    )


def max_sample_size(confidence: int, margin: float) -> int:
    """Return the sample size for an infinite population, an upper bound for any finite one."""
    validate_precision(confidence, margin)
    ratio = Fraction(Z_SCORES[confidence]) / Fraction(margin) * 100
    return math.floor(Fraction(WORST_CASE_VARIANCE) * ratio**2) + 1


def sample_size(
    population: Column, confidence: Column | int, margin: Column | float
) -> Column:
    """Compute the required sample size for a confidence level and margin of error, both in percent.

    The size is ``ceil(n0 / (1 + (n0 - 1) / population))``, where ``n0 = z^2 / (4 m^2)``. Extreme margins that
    overflow the formula fall back to its limits: the full population or 1.
    """
    z = _z_score(lit(confidence))
    margin_ratio = lit(margin) / 100
    n0 = try_divide(z * z * WORST_CASE_VARIANCE, margin_ratio * margin_ratio)
    corrected_size = nan_to_null(try_divide(n0, 1 + try_divide(n0 - 1, population)))
    size = least(
        greatest(coalesce(ceil(corrected_size), population), lit(1)), population
    )
    return when(
        (population >= 0) & z.isNotNull() & margin_ratio.isNotNull(),
        size.cast("bigint"),
    )


def _z_score(confidence: Column) -> Column:
    return coalesce(*[when(confidence == level, z) for level, z in Z_SCORES.items()])
