"""Cut points, bin indices and bin labels.

*Cuts* are distinct finite boundaries in ascending order. *Splits* are the cuts padded with -Infinity and
Infinity. Bin ``i`` covers ``splits[i] <= x < splits[i + 1]``, and the last bin also includes Infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    get,
    isnan,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from featurewatch.functions.columns import INFINITY, is_finite
from featurewatch.functions.text import format_float

# If all quantiles of a feature are equal, cut just above that value so larger values fall in a separate bin.
SINGLE_CUT_OFFSET = 0.001
LABEL_DECIMALS = 2
# Maximum number of cuts for which the binary search is unrolled into generated code.
MAX_UNROLLED_CUTS = 255


def cuts_from_boundaries(boundaries: Column) -> Column:
    """Return the distinct finite values of an array of doubles in ascending order."""
    zero_normalized = transform(F.filter(boundaries, is_finite), lambda cut: cut + 0.0)
    return sort_array(array_distinct(zero_normalized))


def splits_from_cuts(cuts: Column) -> Column:
    """Pad the cuts with -Infinity and Infinity."""
    return concat(array(lit(-INFINITY)), cuts, array(lit(INFINITY)))


def splits_from_quantiles(quantiles: Column) -> Column:
    """Build splits from a feature's quantiles. Null or empty quantiles produce a single bin."""
    cuts = cuts_from_boundaries(coalesce(quantiles, array().cast("array<double>")))
    return splits_from_cuts(
        when(size(cuts) == 1, array(get(cuts, 0) + SINGLE_CUT_OFFSET)).otherwise(cuts)
    )


def bin_index(value: Column, cuts: Column, max_cuts: int) -> Column:
    """Return the number of cuts at or below ``value``. NaN maps to the index after the last bin; null stays null.

    ``max_cuts`` is an upper bound on the length of ``cuts``. It allows an unrolled binary search, which
    supports whole-stage code generation, unlike a higher-order function over the array.
    """
    if max_cuts <= MAX_UNROLLED_CUTS:
        index = lit(0)
        for power in reversed(range(max_cuts.bit_length())):
            index += when(
                value >= get(cuts, index + (2**power - 1)), 2**power
            ).otherwise(0)
    else:
        index = size(F.filter(cuts, lambda cut: value >= cut))
    # Spark orders NaN above all numbers, so its index already points to the last bin.
    return index + when(value.isNotNull(), isnan(value).cast("int"))


def lower_cut(index: Column, cuts: Column) -> Column:
    """Return the lower bound of a bin."""
    return coalesce(get(cuts, index - 1), lit(-INFINITY))


def upper_cut(index: Column, cuts: Column) -> Column:
    """Return the upper bound of a bin."""
    return coalesce(get(cuts, index), lit(INFINITY))


def bin_label(index: Column, cuts: Column) -> Column:
    """A bin's name, such as ``c0:(-Infinity,10.0)`` or ``c1:[10.0,20.0)``.

    Bounds are rounded for display only; the index keeps bins apart whose bounds print alike.
    """
    return concat(
        lit("c"),
        index.cast("string"),
        when(index == 0, ":(").otherwise(":["),
        format_float(F.round(lower_cut(index, cuts), LABEL_DECIMALS)),
        lit(","),
        format_float(F.round(upper_cut(index, cuts), LABEL_DECIMALS)),
        lit(")"),
    )


def bin_labels(cuts: Column) -> Column:
    """Return all bin labels in index order."""
    return transform(sequence(lit(0), size(cuts)), lambda index: bin_label(index, cuts))
