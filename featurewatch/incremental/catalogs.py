"""Stored tables of catalog entries: the full ingestion history and each catalog's current state."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from featurewatch.incremental.base import StoredResult, not_in_history
from featurewatch.operators.catalog_entries import (
    EMPTY,
    OK,
    USABLE_STATUSES,
    EntryLayout,
    parse_catalogs,
)
from featurewatch.operators.catalog_report import SERIES, newest_first
from featurewatch.operators.joins import null_safe_join
from featurewatch.operators.ranking import first_per_key
from featurewatch.sources.scratch import pin
from featurewatch.sources.store import Load


class StoredEntries(StoredResult):
    """A flat, typed table of entries from all ingested documents. Each document is ingested only once."""

    def __init__(self, spark: SparkSession, path: str, layout: EntryLayout) -> None:
        super().__init__(spark, path, **asdict(layout))
        self._layout = layout

    def read(self) -> DataFrame:
        """Return ``document_id``, ``entry_key`` and the layout's fields for each entry."""
        return self.store.read("entries")

    def quarantine(self) -> DataFrame:
        """Return ``document_id``, ``body`` and ``reason`` for documents that are not valid catalogs."""
        return self.store.read("quarantine")

    def statuses(self) -> DataFrame:
        """Return all entries with ``status`` ok, plus one status row per empty or quarantined document."""
        no_entries = self.quarantine().select(
            "document_id", col("reason").alias("status")
        )
        no_entries = no_entries.unionByName(
            self.store.read("empty_documents").withColumn("status", lit(EMPTY))
        )
        return (
            self.read()
            .withColumn("status", lit(OK))
            .unionByName(no_entries, allowMissingColumns=True)
        )

    def _merge(self, load: Load, df: DataFrame) -> None:
        documents = df.select("document_id", "body")
        if self.store.has_table("entries"):
            documents = not_in_history(documents, self.statuses(), "document_id")
        parsed = pin(parse_catalogs(documents, self._layout))
        status = col("status")
        load.append(
            "entries", parsed.filter(status == OK).drop("status", "body"), "document_id"
        )
        load.append(
            "empty_documents",
            parsed.filter(status == EMPTY).select("document_id"),
            "document_id",
        )
        invalid = parsed.filter(~status.isin(*USABLE_STATUSES))
        load.append(
            "quarantine",
            invalid.select("document_id", "body", status.alias("reason")),
            "document_id",
        )


class CurrentEntries(StoredResult):
    """The latest version of every entry seen in each catalog and locale.

    ``active`` is true if the entry appears in the latest usable document, so entries removed by a patch
    are soft-deleted. Out-of-order and duplicate documents are supported. Loads are append-only; entries
    are deduplicated to their latest version on read or during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, layout: EntryLayout) -> None:
        super().__init__(spark, path, **asdict(layout))
        self._layout = layout

    def read(self) -> DataFrame:
        """Return the series keys, ``document_id``, ``fetched_at``, ``entry_key``, layout fields and ``active``."""
        versions = self.store.read("entries")
        latest_document_id = F.max(struct("fetched_at", "document_id"))[
            "document_id"
        ].alias("_newest")
        entries = _latest_versions(versions.filter(col("entry_key").isNotNull()))
        joined = null_safe_join(
            entries, versions.groupBy(*SERIES).agg(latest_document_id), SERIES
        )
        return joined.withColumn("active", col("document_id") == col("_newest")).drop(
            "_newest"
        )

    def _merge(self, load: Load, df: DataFrame) -> None:
        # Keep an empty document as a row with a null key so that it marks all older entries inactive.
        parsed = parse_catalogs(
            df.select(*SERIES, "document_id", "fetched_at", "body"), self._layout
        )
        valid = parsed.filter(col("status").isin(*USABLE_STATUSES)).drop(
            "status", "body"
        )
        load.append("entries", _latest_versions(valid), reduce=_latest_versions)


def _latest_versions(entries: DataFrame) -> DataFrame:
    return first_per_key(entries, [*SERIES, "entry_key"], newest_first())
