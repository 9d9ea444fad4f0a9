"""Fit bin boundaries, describe bins, and assign values to them.

A *split table* has any grouping columns followed by ``feature`` and ``splits`` (an array of doubles).
When the same splits apply to all rows, a plain ``{feature: splits}`` dict is also accepted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    expr,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from featurewatch.functions import bins
from featurewatch.functions.columns import (
    array_of,
    as_double,
    column,
    columns,
    columns_except,
    constant,
    doubles,
    name_at,
    nan_to_null,
    numeric_columns,
    require_columns,
)
from featurewatch.operators.quantiles import exact_quantiles
from featurewatch.operators.reshape import unpivot

Splits = DataFrame | Mapping[str, Sequence[float]]

DECILES = 10
DEFAULT_RANK_ERROR = 0.01
EXACT = 0.0
MAX_SKETCH_SIZE = 65_535
# With this fan-in, a two-level merge handles sketches from a million tasks.
SKETCHES_PER_MERGE = 1_000


def quantile_splits(
    df: DataFrame,
    features: Sequence[str] | None = None,
    *,
    by: Sequence[str] = (),
    n_bins: int = DECILES,
    relative_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Fit equal-frequency bin boundaries for every numeric feature; other features are skipped.

    Null and NaN values are ignored. Duplicate quantiles are merged, so a feature may get fewer bins than
    requested. The number of passes over ``df`` does not depend on the number of features.

    Args:
        features: the columns to consider; defaults to all columns except ``by``.
        by: grouping columns; each group is fitted separately.
        relative_error: the allowed rank error as a fraction of the value count; 0 gives exact quantiles.

    Returns:
        A split table with an additional ``n_values`` column.
    """
    if n_bins < 2:
        raise ValueError(f"n_bins must be at least 2, not {n_bins}")
    if not 0 <= relative_error < 1:
        raise ValueError(
            f"relative_error must be at least 0 and below 1, not {relative_error}"
        )
    require_columns(df, by)
    numeric_features = numeric_columns(
        df, columns_except(df, by) if features is None else features
    )
    if relative_error == EXACT:
        quantiles = _exact_quantiles(df, numeric_features, by, n_bins)
    else:
        quantiles = _approximate_quantiles(
            df, numeric_features, by, n_bins, relative_error
        )
    return splits_from_quantiles(quantiles, numeric_features, by)


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], *keys: Column | str
) -> DataFrame:
    """Unpivot numeric features to the keys, ``_feature_no`` and ``_value``, replacing NaN with null."""
    return unpivot(df, doubles(features), *keys).withColumn(
        "_value", nan_to_null(col("_value"))
    )


def splits_from_quantiles(
    quantiles: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Convert quantiles of the :func:`unpivot_numeric_features` output to a split table."""
    return quantiles.select(
        *columns(by),
        name_at(features, "_feature_no").alias("feature"),
        bins.splits_from_quantiles(col("quantiles")).alias("splits"),
        "n_values",
    )


def split_points(splits: DataFrame) -> DataFrame:
    """Explode a split table to one row per boundary, with a 0-based ``split_no`` and its ``split_value``."""
    points = posexplode("splits").alias("split_no", "split_value")
    return splits.select(
        *[points if name == "splits" else column(name) for name in splits.columns]
    )


def bin_ranges(splits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per bin of a split table, with ``bin``, ``lower_cut``, ``upper_cut`` and ``class_label``.

    Manually specified splits may be unsorted, contain duplicates or omit the infinite bounds.
    """
    index, cuts = col("bin"), col("_cuts")
    return (
        splits.withColumn("_cuts", bins.cuts_from_boundaries(col("splits")))
        .withColumn("bin", explode(sequence(lit(0), size(cuts))))
        .select(
            *columns(by),
            "feature",
            "bin",
            bins.lower_cut(index, cuts).alias("lower_cut"),
            bins.upper_cut(index, cuts).alias("upper_cut"),
            bins.bin_label(index, cuts).alias("class_label"),
        )
    )


def splits_by_feature(
    splits: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Collect a dict of splits for the ``features`` present in a split table, fetching one row per feature."""
    is_requested = array_contains(
        constant(list(features), "array<string>"), col("feature")
    )
    rows = (
        splits.filter(is_requested).select("feature", "splits").take(len(features) + 1)
    )
    if len(dict(rows)) < len(rows):
        raise ValueError(
            "the split table has several rows for one feature; name its groups in `by`"
        )
    return dict(rows)


def cuts_by_feature(
    splits: Splits | None, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return each feature's sorted, distinct, finite cut points, or an empty list if it has no splits."""
    splits = (
        splits_by_feature(splits, features)
        if isinstance(splits, DataFrame)
        else splits or {}
    )
    return {
        name: sorted(
            {
                cut + 0.0
                for cut in splits.get(name) or ()
                if cut is not None and math.isfinite(cut)
            }
        )
        for name in features
    }


def assign_bins(
    df: DataFrame, features: Sequence[str], splits: Splits, suffix: str = "_bin"
) -> DataFrame:
    """Add each feature's bin index as ``<feature><suffix>``, without a shuffle.

    A value equal to a cut point falls in the upper bin. NaN gets the index after the last bin, and null stays null.
    """
    require_columns(df, features)
    return df.withColumns(
        {
            name
            + suffix: bins.bin_index(
                column(name).cast("double"), constant(cuts, "array<double>"), len(cuts)
            )
            for name, cuts in cuts_by_feature(splits, features).items()
        }
    )


def _exact_quantiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str], n_bins: int
) -> DataFrame:
    long_df = _pad_missing_features(
        unpivot_numeric_features(df, features, *columns(by)), features, by
    )
    max_group_size = (
        df.groupBy(*columns(by)).agg(count("*").alias("_n")).agg(F.max("_n")).first()[0]
    )
    return exact_quantiles(long_df, [*by, "_feature_no"], n_bins, max_group_size or 0)


def _approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    n_bins: int,
    relative_error: float,
) -> DataFrame:
    """Estimate quantiles in one pass using a KLL sketch per feature.

    Sketches are merged in two levels so that no single task has to merge all of them.
    """
    # The rank error is about 2 / sketch_size. Target a tenth of the allowed error so exceeding it is very unlikely.
    sketch_size = math.ceil(20 / relative_error)
    if sketch_size > MAX_SKETCH_SIZE:
        return _exact_quantiles(df, features, by, n_bins)
    sketch_exprs = [
        f"kll_sketch_agg_double(nanvl({as_double(name)}, NULL), {sketch_size})"
        for name in features
    ]
    shards = (
        df.withColumn("_shard", expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}"))
        .groupBy(*columns(by), "_shard")
        .agg(array_of(sketch_exprs, "binary").alias("_sketches"))
    )
    long_df = _pad_missing_features(
        unpivot(shards, col("_sketches"), *columns(by)), features, by
    )
    merged = long_df.groupBy(*columns(by), "_feature_no").agg(
        kll_merge_agg_double("_value", sketch_size).alias("_sketch")
    )
    n_values = kll_sketch_get_n_double("_sketch")
    ranks = lit([k / n_bins for k in range(1, n_bins)])
    quantiles = when(n_values > 0, kll_sketch_get_quantile_double("_sketch", ranks))
    return merged.withColumns({"n_values": n_values, "quantiles": quantiles})


def _pad_missing_features(
    long_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """If ``by`` is empty, append a null row per feature so every feature appears even when the input is empty."""
    feature_indices = long_df.sparkSession.range(
        len(features), numPartitions=1
    ).selectExpr("int(id) AS _feature_no")
    return (
        long_df
        if by
        else long_df.unionByName(feature_indices, allowMissingColumns=True)
    )
