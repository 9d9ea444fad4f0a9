"""Input tables and training labels for the corpus jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from featurewatch.llm.frames import bounded_sample, materialize
from featurewatch.sources.tables import read_table, spread

FOLDS = 5
MAX_LABELS_PER_CLASS = 30_000
# Spark's default batch sizes suit rows of a few hundred bytes; documents are tens to thousands of times larger.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply any ``BATCH_SETTINGS`` not already set on the session. They do not affect results."""
    for name, value in BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of large rows in small batches, partitioned across all cores."""
    use_small_batches(spark)
    return spread(read_table(spark, data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def training_texts(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    label_col: str,
    classes: Sequence[int],
    max_per_class: int = MAX_LABELS_PER_CLASS,
) -> DataFrame:
    """Return ``text`` and ``label_col`` for up to ``max_per_class`` documents per class, excluding the holdout fold.

    Labels are sampled before the join, which bounds the broadcast size and avoids shuffling the texts.
    """
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    labels = labels.select("doc_id", label_col, xxhash64("doc_id").alias("draw"))
    samples = [
        bounded_sample(labels.filter(col(label_col) == value), "draw", max_per_class)
        for value in classes
    ]
    sampled_labels = materialize(reduce(DataFrame.union, samples).drop("draw"))
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", label_col)
    )
