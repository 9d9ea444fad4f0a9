"""Joins on group keys: size-checked broadcast joins, with a salted join fallback for larger tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from featurewatch.functions.columns import columns, quoted
from featurewatch.sources.scratch import pin

# Measured as serialized JSON, which works for any schema and, unlike a row count, accounts for long keys and arrays.
MAX_BROADCAST_BYTES = 32 * 2**20
# Target number of rows per salt bucket within a group.
ROWS_PER_SALT = 1_000_000
# Once the largest groups are salted, no other group can hold more than 1 / MAX_SALTED_GROUPS of the rows.
MAX_SALTED_GROUPS = 20_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    if not keys:
        raise ValueError("a join needs at least one key")
    right_keys = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    # Null-safe equality doubles a join key's width, so use it only for nullable keys.
    nullable_cols = {
        field.name for df in (left, right) for field in df.schema if field.nullable
    }
    condition = " AND ".join(
        f"{quoted(key)} {'<=>' if key in nullable_cols else '='} {right_key}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def group_lookup(
    lookup_df: DataFrame, keys: Sequence[str], source_df: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins ``source_df``, or a DataFrame derived from it, with ``lookup_df``.

    ``lookup_df`` is a materialized table with one row per group, and is broadcast if small enough. Otherwise
    ``source_df`` is counted by key, and each large group is salted across as many tasks as it needs. Both
    strategies return the same rows.
    """
    if fits_broadcast(lookup_df):
        return lambda df: null_safe_join(df, broadcast(lookup_df), keys)
    salt_counts = source_df.groupBy(*columns(keys)).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    skewed_keys = broadcast_if_small(
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_GROUPS)
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, skewed_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1))).hint(
        "merge"
    )
    # Salt by partition ID: it is stable across task retries and, unlike a hash, also spreads duplicate rows.
    return lambda df: null_safe_join(
        add_salt(df, spark_partition_id() % n_salts), replicated_df, [*keys, "_salt"]
    ).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the limit.

    Adaptive query execution (AQE) alone would choose a broadcast only after shuffling the large side of
    the join. Above the limit, a sort-merge join is used regardless of Spark's estimates, and AQE splits
    its skewed partitions.
    """
    return hint_if_small(pin(df))


def hint_if_small(df: DataFrame) -> DataFrame:
    """Apply the same join hint as :func:`broadcast_if_small` to a DataFrame that is already cheap to reread."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES
