"""Jobs that query the archive of parsed catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurewatch.operators import ranking, records
from featurewatch.operators.catalog_report import (
    UNLIMITED_MANA,
    GROWTH,
    LABEL_PARTS,
    MID_LEVEL,
    SUMMARY,
    TOP_LEVEL,
)
from featurewatch.sources.tables import read_table

LEVELS = (MID_LEVEL, TOP_LEVEL)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its display label and its nested fields flattened into columns."""
    return _read_archive(spark, data_dir).drop("catalog_id")


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each record's name and title into a display label; null if either is null."""
    return _read_archive(spark, data_dir).select("record_id", "full_name")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten records in the archive, ranked by base stats."""
    top_records = ranking.top_k(
        _read_archive(spark, data_dir), ranking.best_first(list(GROWTH), ["record_id"])
    )
    return top_records.select("place", "record_id", "full_name", *GROWTH)


def linear_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record's stats to levels 10 and 18."""
    return records.linear_projection(
        _read_archive(spark, data_dir), GROWTH, LEVELS
    ).select("record_id", "level", *GROWTH)


def projected_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten records per catalog, ranked by projected stats at levels 10 and 18."""
    top_records = records.projected_top_k(
        _read_archive(spark, data_dir), GROWTH, LEVELS, "record_id", by=["catalog_id"]
    )
    return top_records.select(
        "catalog_id", "level", "place", "record_id", "full_name", *GROWTH
    )


def summary_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate level 10 stats into one row: mean attack damage, max hp and mp, and min armor."""
    return records.summarise(
        records.linear_projection(_read_archive(spark, data_dir), GROWTH, [MID_LEVEL]),
        SUMMARY,
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose mana at level 10 equals the ``UNLIMITED_MANA`` sentinel."""
    projected = records.linear_projection(
        _read_archive(spark, data_dir), GROWTH, [MID_LEVEL]
    )
    return records.filter_equals(projected, "mp", UNLIMITED_MANA).select(
        "record_id", "full_name", *GROWTH
    )


def catalog_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's overall rank at the base level and levels 10 and 18, and its gain from base to 18."""
    ranks = records.ranks_by_level(
        _read_archive(spark, data_dir),
        GROWTH,
        [records.BASE_LEVEL, *LEVELS],
        "record_id",
    )
    ranks = ranks.withColumnRenamed(f"place_{records.BASE_LEVEL}", "place_base")
    return ranks.withColumn(
        "places_gained", col("place_base") - col(f"place_{TOP_LEVEL}")
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = read_table(spark, data_dir, "catalog_records")
    nested = archive.select("record_id", "catalog_id", *LABEL_PARTS, "info", "stats")
    return records.flatten_records(records.with_label(nested, LABEL_PARTS))
