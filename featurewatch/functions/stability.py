"""Column expressions for the Population Stability Index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, ln, rint

# Added to both proportions inside the logarithm, so an empty class yields a large but finite term.
EPSILON = 1e-10
# Fixed-point scales: proportions are reported to 5 decimal places and PSI terms to 4.
SHARE_UNITS = 10**5
TERM_UNITS = 10**4


def share(count: Column, total: Column) -> Column:
    """Return ``count / total`` rounded half up to 5 decimal places, using integer arithmetic so ties are exact."""
    return call_function("div", count * (2 * SHARE_UNITS) + total, total * 2) / float(
        SHARE_UNITS
    )


def unrounded_term(
    actual: Column, expected: Column, epsilon: float = EPSILON
) -> Column:
    """Compute one class's contribution to the PSI: ``(a - e) * ln((a + epsilon) / (e + epsilon))``."""
    if not epsilon > 0:
        raise ValueError(f"epsilon must be above 0, not {epsilon}")
    return (actual - expected) * ln((actual + epsilon) / (expected + epsilon))


def term_units(actual: Column, expected: Column, epsilon: float = EPSILON) -> Column:
    """Return a PSI term as a fixed-point integer in units of 1e-4, so sums are order-independent."""
    return floor(unrounded_term(actual, expected, epsilon) * TERM_UNITS + 0.5)


def from_units(units: Column) -> Column:
    """Convert a fixed-point value in units of 1e-4 to a double."""
    return units / float(TERM_UNITS)


def term(actual: Column, expected: Column, epsilon: float = EPSILON) -> Column:
    """Return a PSI term rounded half up to 4 decimal places, or null if either proportion is null."""
    return from_units(term_units(actual, expected, epsilon))


def sum_of_terms(terms: Column) -> Column:
    """Sum rounded terms into a PSI without accumulating floating-point error."""
    return from_units(F.sum(rint(terms * TERM_UNITS).cast("bigint")))
