"""Jobs that read fetched JSON catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from featurewatch.incremental.catalogs import CurrentEntries, StoredEntries
from featurewatch.operators.catalog_entries import (
    EntryLayout,
    entry_keys,
    field_inventory,
    look_up_entry,
)
from featurewatch.operators.catalog_fields import flatten_catalogs
from featurewatch.operators.catalog_report import (
    GROWTH,
    LABEL_PARTS,
    SECTIONS,
    SERIES,
    analyse_catalogs,
    stat_drift,
)
from featurewatch.sources.scratch import scratch_folder
from featurewatch.sources.tables import read_table, spread

RATINGS = ("attack", "defense", "magic", "difficulty")
STATS = (
    "hp",
    "hpperlevel",
    "mp",
    "mpperlevel",
    "armor",
    "armorperlevel",
    "attackdamage",
    "attackdamageperlevel",
    "movespeed",
    "attackrange",
)
FULL_ENTRY_LAYOUT = EntryLayout(LABEL_PARTS, SECTIONS, (*RATINGS, *STATS))
BASE_STATS_LAYOUT = EntryLayout(LABEL_PARTS, ("stats",), tuple(GROWTH))
LOOKUP_KEY = "Orvanel"


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top ten entries by stats at the base level and at levels 10 and 18."""
    return analyse_catalogs(spark, _read_documents(spark, data_dir)).rankings()


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate level-10 stats per document: mean attack damage, max hp and mp, and min armor."""
    return analyse_catalogs(spark, _read_documents(spark, data_dir)).summary()


def catalog_endless_mana(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entries whose level-10 mana equals the sentinel value for unlimited mana."""
    matching_df = analyse_catalogs(spark, _read_documents(spark, data_dir)).matching()
    return matching_df.select("document_id", "entry_key", "full_name", *GROWTH)


def json_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry keys of every catalog, in document order."""
    return entry_keys(_read_documents(spark, data_dir).select("document_id", "body"))


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``LOOKUP_KEY`` in each document, returning whether the entry was found and its base stats."""
    return look_up_entry(
        _read_documents(spark, data_dir).select("document_id", "body"),
        LOOKUP_KEY,
        BASE_STATS_LAYOUT,
    )


def catalog_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalog's entry fields, with occurrence counts and inferred types."""
    return field_inventory(_read_documents(spark, data_dir), SECTIONS, ["catalog_id"])


def catalog_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all catalogs into a table with one typed column per field, and return it in long format."""
    return flatten_catalogs(
        _read_documents(spark, data_dir).select("document_id", "body"),
        LABEL_PARTS,
        SECTIONS,
    ).cells()


def catalog_stat_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each document's level-18 stats against the catalog's first fetch."""
    return stat_drift(_read_documents(spark, data_dir))


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all documents into a flat, typed table, and report the status of those that yield no entries."""
    entry_store = StoredEntries(
        spark, scratch_folder(spark, "catalog-entries"), FULL_ENTRY_LAYOUT
    )
    entry_store.merge(_read_documents(spark, data_dir), "landed")
    return entry_store.statuses().select(
        "document_id",
        "entry_key",
        "status",
        *FULL_ENTRY_LAYOUT.texts,
        *FULL_ENTRY_LAYOUT.numbers,
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documents in two batches and return every catalog's current entries."""
    documents_df = _read_documents(spark, data_dir)
    median_id = documents_df.agg(percentile_approx("document_id", 0.5, 100)).first()[0]
    in_first_batch = col("document_id") <= lit(median_id)
    entry_store = CurrentEntries(
        spark, scratch_folder(spark, "current-entries"), BASE_STATS_LAYOUT
    )
    entry_store.merge(documents_df.filter(in_first_batch), "first-half")
    entry_store.merge(documents_df.filter(~in_first_batch), "second-half")
    return entry_store.read().select(
        *SERIES, "entry_key", "document_id", "active", *LABEL_PARTS, *GROWTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "catalog_documents"))
