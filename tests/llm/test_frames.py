"""Test the shared join and sampling helpers."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from featurewatch.llm import frames
from tests.support import rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, many_tasks, monkeypatch, how
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 50)
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 500, 9)) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = frames.lookup_join(skewed_df, lookup_df, "key", 16, col("id"), how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_bounded_sample_selects_lowest_keys_regardless_of_partitioning(spark):
    df = spark.range(5000).withColumn("draw", xxhash64("id"))
    assert rows(frames.bounded_sample(df.repartition(7), "draw", 100)) == rows(
        df.orderBy("draw").limit(100)
    )
    assert frames.bounded_sample(df, "draw", 6000).count() == 5000
