"""Exact quantiles per group, without sorting any large group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    ln,
    rint,
    sequence,
    signum,
    sort_array,
    when,
)

from featurewatch.functions.columns import columns, columns_except
from featurewatch.operators.joins import hint_if_small, null_safe_join
from featurewatch.sources.scratch import pin

# Maximum number of values from one group to sort in a single task.
MAX_SORTED_VALUES = 500_000
# Buckets per unit of ln|x|: each is 0.4% wide, and fewer than 750,000 cover all doubles.
LOG_CELL_DENSITY = 256
# Exceeds |ln x| for every finite double, which makes shifted logarithms positive and gives Infinity its own bucket.
LOG_CELL_SHIFT = 750
# Number of equal-width sub-buckets used to refine a bucket that is still too large to sort.
SLICES = 65_536


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    n_bins: int,
    max_group_size: int,
    group_mapping: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quantiles by iterative histogram refinement.

    The first pass counts values in logarithmic buckets and finds the bucket containing each target rank.
    Later passes refine only those buckets. Tasks shuffle bucket counts instead of rows, and a bucket
    with a single distinct value resolves immediately, regardless of its row count. Most inputs converge
    in two passes, and none needs more than five.

    Args:
        values: key columns and a double ``_value``. Nulls are ignored, and NaN must not be present.
        max_group_size: an upper bound on the row count of any group. Small groups need only one pass.
        group_mapping: for overlapping groups, a table of (subgroup, group) pairs. ``values`` is then keyed
            by subgroup; each subgroup is counted once and rolled up into every group that includes it.

    Returns:
        The keys, ``n_values`` and ``quantiles``: for ``k`` from 1 to ``n_bins - 1``, the value at sorted
        position ``ceil(k * n_values / n_bins)``.
    """
    value = col("_value")
    input_keys = columns_except(values, ["_value"])
    single_pass = max_group_size <= MAX_SORTED_VALUES

    buckets = _histogram(values, input_keys, value if single_pass else _log_cell(value))
    if group_mapping is not None:
        buckets = (
            _join_on_shared_columns(buckets, group_mapping)
            .groupBy(*columns(keys), "_cell")
            .agg(
                F.sum("_n").alias("_n"),
                F.min("_low").alias("_low"),
                F.max("_high").alias("_high"),
            )
        )
    candidates = (
        buckets.withColumn(
            "n_values", F.sum("_n").over(Window.partitionBy(*columns(keys)))
        )
        .withColumn("_before", _count_before(keys))
        .withColumn("_k", explode(sequence(lit(1), lit(n_bins - 1))))
        .withColumn("_rank", expr(f"(_k * n_values + {n_bins - 1}) DIV {n_bins}"))
    )
    targets = _cells_holding_rank(candidates, keys)

    converged = single_pass
    while not converged:
        targets, converged = _refine_cells(
            values, input_keys, pin(targets), keys, group_mapping
        )

    return targets.groupBy(*columns(keys)).agg(
        F.max("n_values").alias("n_values"),
        sort_array(collect_list("_low")).alias("quantiles"),
    )


def _refine_cells(
    values: DataFrame,
    input_keys: list[str],
    targets: DataFrame,
    keys: Sequence[str],
    group_mapping: DataFrame | None,
) -> tuple[DataFrame, bool]:
    """Refine buckets with multiple distinct values, returning the new targets and whether they have converged."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    is_unresolved = coalesce(low < high, lit(False))
    max_bucket_size = targets.filter(is_unresolved).agg(F.max("_n")).first()[0]
    if max_bucket_size is None:
        return targets, True

    ranges = targets.filter(is_unresolved).withColumn("_cell", _log_cell(low))
    if group_mapping is not None:
        ranges = _join_on_shared_columns(ranges, group_mapping)
    values_in_range = null_safe_join(
        values.filter(value.isNotNull()).withColumn("_cell", _log_cell(value)),
        hint_if_small(ranges),
        [*input_keys, "_cell"],
    ).filter(value.between(low, high))

    target_keys = [*keys, "n_values", "_k", "_rank"]
    sub_bucket = when(col("_n") <= MAX_SORTED_VALUES, value).otherwise(
        rint((value - low) / (high - low) * SLICES)
    )
    buckets = _histogram(values_in_range, target_keys, sub_bucket).withColumn(
        "_before", _count_before(target_keys)
    )
    refined = targets.filter(~is_unresolved).unionByName(
        _cells_holding_rank(buckets, keys)
    )
    return refined, max_bucket_size <= MAX_SORTED_VALUES


def _log_cell(value: Column) -> Column:
    """Return a non-decreasing logarithmic bucket index. Nulls map to the zero bucket but aren't counted."""
    magnitude = least(ln(F.abs(value)), lit(LOG_CELL_SHIFT)) + LOG_CELL_SHIFT
    return coalesce((signum(value) * magnitude * LOG_CELL_DENSITY).cast("int"), lit(0))


def _histogram(values: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return values.groupBy(*columns(keys), bucket.alias("_cell")).agg(
        count("_value").alias("_n"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _count_before(keys: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*columns(keys))
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_n").over(cumulative_window) - col("_n")


def _cells_holding_rank(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each target rank's bucket and its rank within it. A group without values keeps its empty bucket."""
    return (
        buckets.withColumn("_rank", col("_rank") - col("_before"))
        .filter("_rank BETWEEN 1 AND _n OR n_values = 0")
        .select(*columns(keys), "n_values", "_k", "_rank", "_n", "_low", "_high")
    )


def _join_on_shared_columns(df: DataFrame, group_mapping: DataFrame) -> DataFrame:
    return null_safe_join(
        df,
        group_mapping,
        [name for name in group_mapping.columns if name in df.columns],
    )
