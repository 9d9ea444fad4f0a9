"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, exp, get, lit, transform, translate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark's subexpression elimination does not apply inside higher-order function lambdas, so a value used
    in one would otherwise be recomputed for every array element.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + exp(-value))
