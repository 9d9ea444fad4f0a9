"""String formatting for column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, printf, regexp_replace, transform, when

from featurewatch.functions.columns import constant

SCIENTIFIC_FORMATS = [f"%.{decimals}E" for decimals in range(1, 17)]


def format_float(value: Column, data_type: str = "double") -> Column:
    """Format a float or double as its shortest round-trip string: ``2.35``, ``70.0``, ``1.25E7``, ``1.0E-4``, ``NaN``.

    Before version 19, Java prints some very large and very small numbers with extra digits (2e23 as
    ``1.9999999999999998E23``). These are normalized so labels are consistent across clusters.
    """
    number = value.cast(data_type)
    text = number.cast("string")
    candidates = transform(
        constant(SCIENTIFIC_FORMATS, "array<string>"),
        lambda pattern: printf(pattern, number.cast("double")),
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast(data_type) == number), 0
    )
    return when(
        text.contains("E"), regexp_replace(shortest, r"E\+?(-?)0?", "E$1")
    ).otherwise(text)
