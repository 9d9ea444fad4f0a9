"""DataFrame helpers shared by the corpus operators: materialization, skew-aware joins and bounded sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from featurewatch.sources.scratch import scratch_folder

MAX_BROADCAST_BYTES = 8 * 2**20
# Keys with more rows than this are hot. They are detected from a sample with about 100 rows or more per hot key.
HOT_KEY_ROWS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# Once the most frequent keys are isolated, no remaining key can have more than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
MAX_SALTS = 20_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = scratch_folder(spark, "corpus")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether a materialized DataFrame with ``row_bytes`` bytes per row is small enough to broadcast."""
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def with_join_hint(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a join hint to a materialized DataFrame: broadcast if it is small, otherwise sort-merge."""
    return broadcast(df) if is_broadcastable(df, row_bytes) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    row_bytes: Column | int,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table, broadcasting it if small and otherwise using :func:`salted_join`."""
    if is_broadcastable(lookup, row_bytes):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, spread, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread: Column, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup`` table with few rows per key.

    Hot keys are salted by the hash of ``spread``, with the number of salts proportional to their row count.
    Their ``lookup`` rows are replicated once per salt.
    """
    salt_col = unique_column_name(df, "_salt")
    n_salts_col = unique_column_name(df, "_salts")
    hot_keys = _find_hot_keys(df, key, spread, n_salts_col)
    if hot_keys is None:
        return df.join(lookup.hint("merge"), key, how)
    n_salts = coalesce(n_salts_col, lit(1))
    salted = (
        df.join(hot_keys, key, "left")
        .withColumn(salt_col, pmod(xxhash64(spread), n_salts))
        .drop(n_salts_col)
    )
    replicated = (
        lookup.join(hot_keys, key, "left")
        .withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
        .drop(n_salts_col)
    )
    return salted.join(replicated.hint("merge"), [key, salt_col], how).drop(salt_col)


def with_group_aggregates(
    df: DataFrame, key: str, spread: Column, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` ``aggregates`` to every row in one shuffle. ``key`` must be non-null.

    Non-skewed keys use a window. Rows with hot keys are not shuffled; their aggregates are broadcast instead.
    """
    hot_keys = _find_hot_keys(df, key, spread, "_salts")
    non_skewed = df if hot_keys is None else df.join(hot_keys, key, "anti")
    non_skewed = non_skewed.withColumns(
        {name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()}
    )
    if hot_keys is None:
        return non_skewed
    hot_aggs = (
        df.join(hot_keys, key, "semi")
        .groupBy(key)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return non_skewed.unionByName(df.join(broadcast(hot_aggs), key))


def _find_hot_keys(
    df: DataFrame, key: str, spread: Column, n_salts_col: str
) -> DataFrame | None:
    """Return a bounded broadcast table of hot keys with salt counts in ``n_salts_col``, or None if no key is hot.

    Sampling only determines the execution strategy for each key and does not affect the output rows.
    """
    stride = max(HOT_KEY_ROWS // SAMPLED_ROWS_PER_HOT_KEY, 1)
    sampled = df.filter(F.hash(spread) % stride == 0).groupBy(key)
    salt_counts = sampled.agg(
        least(ceil(count("*") * stride / HOT_KEY_ROWS), lit(MAX_SALTS)).alias(
            n_salts_col
        )
    )
    hot_keys = (
        salt_counts.filter(col(n_salts_col) > 1)
        .orderBy(desc(n_salts_col), key)
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(df.sparkSession.createDataFrame(hot_keys, salt_counts.schema))
        if len(hot_keys)
        else None
    )


def bounded_sample(df: DataFrame, hash_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest values of ``hash_col``, a 64-bit hash. Scans ``df`` twice."""
    fraction = 2 * max_rows / max(df.count(), 1)
    # Prefiltering keeps the final merge small regardless of the number of partitions.
    candidates = df.filter(col(hash_col) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(hash_col).limit(max_rows)
