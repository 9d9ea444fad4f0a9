"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input schema.
Each stage's output is materialized as Parquet, so executor loss never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from featurewatch.llm import jobs
from featurewatch.llm.bpe import BytePairCodec
from featurewatch.llm.frames import materialize
from featurewatch.llm.inputs import read_corpus_table, use_small_batches
from featurewatch.llm.near_duplicates import drop_near_duplicates
from featurewatch.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from featurewatch.llm.quality_classifier import MIN_SCORE
from featurewatch.llm.quality_rules import evaluate_text
from featurewatch.llm.secret_scan import SecretScanner


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low quality classifier score.

    If no documents are labeled as good, all rows are kept. Null text is treated as empty.
    """
    use_small_batches(spark)
    return docs.filter(
        jobs.quality_model(spark, docs, sf_dir).score(col("text")) >= MIN_SCORE
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    use_small_batches(spark)
    return docs.filter(evaluate_text(col("text")).kept)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group (80% overlap of five-word shingles).

    Documents with no words or no id are never grouped and are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. All rows are kept and null text is unchanged."""
    use_small_batches(spark)
    redacted_df = docs.withColumn("text", SecretScanner().redact(col("text")))
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 1,024-token sequences. Null text yields only the end-of-document token."""
    use_small_batches(spark)
    return jobs.build_packed_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the layout of the packed sequences."""
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(
    spark: SparkSession, sf_dir: str, end_id: int = jobs.END_OF_DOCUMENT
) -> DataFrame:
    """Like :func:`run`, but return training-ready sequences: ``sequence_id``, token ``ids`` and ``pieces``."""
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    return assemble_sequences(
        pack_pieces(chunk_documents(docs, BytePairCodec(), end_id))
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
