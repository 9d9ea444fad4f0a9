"""Repartition by group key so that per-group operations need no further shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

# Maximum rows per task, as a multiple of the target row count.
MAX_TASK_LOAD = 2


def make_group_partitioner(
    source_df: DataFrame, keys: Sequence[Column], rows_per_task: int
) -> Callable[[DataFrame], list[DataFrame]]:
    """Return a function that splits ``source_df``, or a subset of it, into one or two DataFrames with disjoint groups.

    The first is repartitioned by ``keys``, with one partition per ``rows_per_task`` rows. Rows that would land in a
    skewed partition go to the second DataFrame instead and keep their existing partitioning. Planning the split
    reads only the key columns.
    """
    n_partitions = max(1, math.ceil(source_df.count() / rows_per_task))
    # Matches the partition ID that repartition() assigns to each row.
    partition_id = pmod(F.hash(*keys), lit(n_partitions))
    partition_sizes = source_df.groupBy(partition_id.alias("task")).count()
    skewed_ids = [
        row.task
        for row in partition_sizes.filter(
            col("count") > MAX_TASK_LOAD * rows_per_task
        ).collect()
    ]
    if not skewed_ids:
        return lambda df: [df.repartition(n_partitions, *keys)]
    # Strings that are equal under a collation can hash differently, so filtering on the hash could split a group.
    is_collated = any(
        " collate " in data_type for _, data_type in source_df.select(*keys).dtypes
    )
    skip_repartition = lit(True) if is_collated else partition_id.isin(skewed_ids)
    return lambda df: [
        df.filter(~skip_repartition).repartition(n_partitions, *keys),
        df.filter(skip_repartition),
    ]
