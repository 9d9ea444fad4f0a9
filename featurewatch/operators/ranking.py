"""Top-k lists and full rankings that never sort a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from featurewatch.functions.columns import column, columns
from featurewatch.operators.joins import broadcast_if_small, null_safe_join
from featurewatch.sources.scratch import pin

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def best_first(
    metrics: Sequence[str], tie_breakers: Sequence[str] = ()
) -> list[Column]:
    """Build a sort order: metrics descending (NaN first, nulls last), then the tie-breakers."""
    return [column(name).desc_nulls_last() for name in metrics] + columns(tie_breakers)


def top_k(
    df: DataFrame, order: Sequence[Column], k: int = 10, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with their 1-based rank in ``place``.

    Each task keeps only its local top ``k`` rows per group before the shuffle.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    # Spark applies the window group limit only up to this threshold. Fall back to a full ranking for larger k.
    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        ranked = rank_rows(df, order, by=by).filter(col("place") <= k)
        return ranked.withColumn("place", col("place").cast("int"))
    candidates = df if by else df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*columns(by)).orderBy(*order))
    return candidates.withColumn("place", rank).filter(col("place") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``, such as the latest version of each record."""
    row_number = F.row_number().over(Window.partitionBy(*columns(keys)).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def rank_rows(
    df: DataFrame, order: Sequence[Column], *, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, each row's 1-based rank overall or within its group. ``order`` must have no ties.

    Rows are range-partitioned, so a large group spans many tasks. A row's rank is its position among its
    group's rows in the same partition, plus the group's row count in all preceding partitions.
    """
    keys = columns(by)
    sorted_df = pin(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        sorted_df.groupBy(*keys, "_part")
        .agg(count("*").alias("_length"), F.max("_serial").alias("_last"))
        .select(
            *keys,
            "_part",
            (F.sum("_length").over(cumulative_window) - col("_last")).alias("_shift"),
        )
    )
    return (
        null_safe_join(sorted_df, broadcast_if_small(offsets), [*by, "_part"])
        .withColumn("place", col("_serial") + col("_shift"))
        .drop("_part", "_serial", "_shift")
    )


def rank_features(df: DataFrame, score: Column, by: Sequence[str] = ()) -> DataFrame:
    """Add ``place`` to a table with one row per group and feature, ranking by descending score, then by name."""
    window = Window.partitionBy(*columns(by)).orderBy(score.desc(), "feature")
    return df.withColumn("place", F.row_number().over(window))
