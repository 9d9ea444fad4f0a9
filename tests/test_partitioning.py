"""Tests for partitioning rows by group key."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from featurewatch.operators.partitioning import MAX_TASK_LOAD, make_group_partitioner
from tests.support import rows


@pytest.mark.parametrize("n_rows", [2_000, 8_000])
@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_partition_size_is_bounded_regardless_of_table_size_or_skew(
    spark, n_rows, hot_key
):
    df = spark.range(n_rows).selectExpr(
        f"if(id % 5 = 0, {hot_key}, id DIV 4) AS g", "id"
    )
    partitioned_df, skewed_df = make_group_partitioner(df, [col("g")], 100)(df)
    assert rows(partitioned_df.union(skewed_df)) == rows(df)
    assert not set(rows(partitioned_df, "g")) & set(rows(skewed_df, "g"))
    assert (
        max(
            n for _, n in partitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        <= MAX_TASK_LOAD * 100
    )


@pytest.mark.parametrize(
    "key",
    [
        "collate(if(id = 0, 'A', 'a'), 'UTF8_LCASE')",
        "double(if(id = 0, '-0.0', '0.0'))",
    ],
)
def test_equal_keys_with_different_representations_form_one_group(spark, key):
    df = spark.range(100).selectExpr(f"{key} AS g")
    assert [
        subset.count() for subset in make_group_partitioner(df, [col("g")], 10)(df)
    ] == [0, 100]
