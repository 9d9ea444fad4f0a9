"""Sample size calculation and exact-size stratified sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log2,
    row_number,
)

from featurewatch.functions.columns import columns, constant, require_columns
from featurewatch.functions.periods import filter_valid_dates, period_column
from featurewatch.functions.randomness import DEFAULT_SEED, ticket
from featurewatch.functions.sample_size import (
    DEFAULT_CONFIDENCE,
    DEFAULT_MARGIN,
    validate_precision,
    max_sample_size,
    sample_size,
)
from featurewatch.operators.binning import Splits
from featurewatch.operators.classes import DEFAULT_RULES, ClassRules, ClassScheme
from featurewatch.operators.joins import fits_broadcast, null_safe_join
from featurewatch.sources.scratch import pin

# Approximate limit on the rows of one group that a single task has to rank.
MAX_RANKED_ROWS = 100_000
# Number of largest groups to try broadcasting when not all fit. Any other group has at most 0.002% of the rows.
LARGEST_GROUPS = 50_000


def sample_size_by_group(
    df: DataFrame,
    by: Sequence[str],
    precisions: Sequence[tuple[int, float]] = ((DEFAULT_CONFIDENCE, DEFAULT_MARGIN),),
) -> DataFrame:
    """Compute the required sample size per group for each (confidence, margin) pair, given in percent.

    Returns:
        The grouping columns, ``confidence``, ``margin``, ``population`` (the group's row count) and ``sample_size``.
    """
    require_columns(df, by)
    for confidence, margin in precisions:
        validate_precision(confidence, margin)
    precision_pairs = constant(
        [
            {"confidence": int(confidence), "margin": margin}
            for confidence, margin in precisions
        ],
        "array<struct<confidence: int, margin: double>>",
    )
    return (
        df.groupBy(*columns(by))
        .agg(count("*").alias("population"))
        .select(*columns(by), inline(precision_pairs), "population")
        .withColumn(
            "sample_size",
            sample_size(col("population"), col("confidence"), col("margin")),
        )
    )


def sized_sample(
    df: DataFrame,
    by: Sequence[str],
    id_cols: Sequence[str],
    *,
    confidence: int = DEFAULT_CONFIDENCE,
    margin: float = DEFAULT_MARGIN,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a simple random sample from each group, of exactly the size required for its population.

    The rows with the lowest seeded hashes are selected, so the sample is independent of row order and
    file layout. The first pass counts each group's rows in log-scale hash buckets, which gives the
    population and the cutoff bucket where the sample size is reached. The second pass keeps and ranks
    only the rows up to and including that bucket, at most about twice the sample size.

    Args:
        id_cols: columns that uniquely identify a row within its group.

    Returns:
        The sampled rows with ``population`` and ``sample_size``.
    """
    require_columns(df, [*by, *id_cols])
    if not by:
        single_group_df = df.withColumn("_everyone", lit(True))
        sample_df = sized_sample(
            single_group_df,
            ["_everyone"],
            id_cols,
            confidence=confidence,
            margin=margin,
            seed=seed,
        )
        return sample_df.drop("_everyone")

    keys = columns(by)
    buckets_per_doubling = min(
        math.ceil(max_sample_size(confidence, margin) / MAX_RANKED_ROWS), 2**16
    )
    # Coalesce to make this non-nullable, or the optimizer would rehash every row just for a null check.
    bucket = coalesce(floor(log2(col("_ticket") + 1.0) * buckets_per_doubling), lit(0))
    bucketed_df = df.withColumn(
        "_ticket", ticket(seed, *keys, *columns(id_cols))
    ).withColumn("_band", bucket)
    cutoffs_df = pin(
        _compute_cutoff_bands(
            bucketed_df, by, sample_size(col("population"), confidence, margin)
        )
    )

    rank_in_bucket = row_number().over(
        Window.partitionBy(*keys, "_band").orderBy("_ticket", *columns(id_cols))
    )
    return (
        _filter_to_cutoff_band(bucketed_df, cutoffs_df, by)
        .withColumn("_place", rank_in_bucket)
        .filter((col("_band") < col("_last_band")) | (col("_place") <= col("_needed")))
        .select(*columns(df.columns), "population", "sample_size")
    )


def sampled_distribution(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    id_cols: Sequence[str],
    splits: Splits | None = None,
    *,
    grain: str = "month",
    confidence: int = DEFAULT_CONFIDENCE,
    margin: float = DEFAULT_MARGIN,
    seed: int = DEFAULT_SEED,
    rules: ClassRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each period's class distribution from a sample sized for the given confidence and margin.

    Returns:
        ``period``, ``feature``, ``class_label``, ``population``, ``sample_size``, ``n_sampled`` and
        ``estimated_share``.
    """
    scheme = ClassScheme(df, features, splits, rules=rules)
    dated_df = filter_valid_dates(df, date_col).withColumn(
        "_period", period_column(df, date_col, grain)
    )
    sample_df = sized_sample(
        dated_df, ["_period"], id_cols, confidence=confidence, margin=margin, seed=seed
    )
    counts_df = scheme.count(
        sample_df, col("_period").alias("period"), col("population"), col("sample_size")
    )
    return counts_df.select(
        "period",
        "feature",
        "class_label",
        "population",
        "sample_size",
        col("n_rows").alias("n_sampled"),
        (col("n_rows") / col("sample_size")).alias("estimated_share"),
    )


def _compute_cutoff_bands(
    members: DataFrame, by: Sequence[str], size: Column
) -> DataFrame:
    """Compute each group's population, sample size, cutoff bucket and number of rows needed from that bucket."""
    group_window = Window.partitionBy(*columns(by))
    bucket_size = col("_n")
    n_preceding_rows = (
        F.sum(bucket_size).over(group_window.orderBy("_last_band")) - bucket_size
    )
    return (
        members.groupBy(*columns(by), col("_band").alias("_last_band"))
        .agg(count("*").alias("_n"))
        .withColumn("population", F.sum(bucket_size).over(group_window))
        .withColumn("sample_size", size)
        .withColumn("_needed", col("sample_size") - n_preceding_rows)
        .filter(col("_needed").between(1, bucket_size))
    )


def _filter_to_cutoff_band(
    members: DataFrame, cutoffs_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join ``members`` to ``cutoffs_df`` and keep the rows at or below their group's cutoff bucket.

    If there are too many groups to broadcast, the largest are pre-filtered to avoid a skewed shuffle.
    """
    within_cutoff = col("_band") <= col("_last_band")
    if fits_broadcast(cutoffs_df):
        return null_safe_join(members, broadcast(cutoffs_df), by).filter(within_cutoff)
    largest_df = pin(
        cutoffs_df.orderBy(desc("population"))
        .limit(LARGEST_GROUPS)
        .select(*columns(by), "_last_band")
    )
    if fits_broadcast(largest_df):
        joined_df = null_safe_join(members, broadcast(largest_df), by, "left")
        members = joined_df.filter(col("_last_band").isNull() | within_cutoff).drop(
            "_last_band"
        )
    return null_safe_join(members, cutoffs_df.hint("merge"), by).filter(within_cutoff)
