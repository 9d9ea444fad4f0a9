"""End-to-end analysis of JSON game character catalogs, including stat drift between fetches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from featurewatch.operators import records
from featurewatch.operators.catalog_entries import EntryLayout, catalog_entries
from featurewatch.operators.catalog_fields import flatten_catalogs
from featurewatch.operators.drift import fit_baseline
from featurewatch.operators.joins import broadcast_if_small, null_safe_join
from featurewatch.operators.ranking import first_per_key
from featurewatch.sources.json_documents import read_json_files
from featurewatch.sources.scratch import pin

# Stats used to rank characters, in priority order, mapped to their per-level growth fields.
GROWTH = {
    "attackdamage": "attackdamageperlevel",
    "armor": "armorperlevel",
    "hp": "hpperlevel",
    "mp": "mpperlevel",
}
# The aggregate function used to summarise each stat.
SUMMARY = {"attackdamage": "mean", "hp": "max", "mp": "max", "armor": "min"}
MID_LEVEL, TOP_LEVEL = 10, 18
# Sentinel value for unlimited mana.
UNLIMITED_MANA = 10_000

LABEL_PARTS = ("name", "title")
SECTIONS = ("info", "stats")
# Key columns that identify a series of fetches of the same catalog.
SERIES = ("catalog_id", "locale")


def growth_layout(growth: Mapping[str, str] = GROWTH) -> EntryLayout:
    """Return a layout with only the fields needed for labels and stat projections."""
    return EntryLayout(LABEL_PARTS, SECTIONS, (*growth, *growth.values()))


def newest_first() -> list[Column]:
    """Return sort expressions that order a series' documents from newest to oldest fetch."""
    return [desc("fetched_at"), desc("document_id")]


@dataclass(frozen=True)
class CatalogReport:
    """Report views over a set of catalogs.

    Attributes:
        ranked_fields: one row per document and entry, with ``full_name`` and only the fields needed for ranking.
            To avoid reparsing for each view, build the report from a persisted copy of this DataFrame.
    """

    documents: DataFrame
    ranked_fields: DataFrame
    growth: Mapping[str, str]

    @cached_property
    def entries(self) -> DataFrame:
        """The full flattened table, with every field found in any entry's sections and the ``full_name`` label."""
        placeholder_df = self.documents.withColumn("full_name", lit(""))
        return records.with_label(
            flatten_catalogs(placeholder_df, LABEL_PARTS, SECTIONS).table, LABEL_PARTS
        )

    def rankings(
        self,
        levels: Sequence[int] = (records.BASE_LEVEL, MID_LEVEL, TOP_LEVEL),
        k: int = 10,
    ) -> DataFrame:
        """Return the top ``k`` entries per document and level, ranked by projected stats."""
        ranked = records.projected_top_k(
            self.ranked_fields, self.growth, levels, "entry_key", k, by=["document_id"]
        )
        return ranked.select(
            "document_id", "level", "place", "entry_key", "full_name", *self.growth
        )

    def summary(
        self, level: int = MID_LEVEL, aggregates: Mapping[str, str] = SUMMARY
    ) -> DataFrame:
        """Aggregate projected stats per document; by default, mean attack damage, max hp and mp, and min armor."""
        return records.summarise(self._at(level), aggregates, by=["document_id"])

    def matching(
        self, stat: str = "mp", value: float = UNLIMITED_MANA, level: int = MID_LEVEL
    ) -> DataFrame:
        """Return entries whose projected ``stat`` equals ``value``; by default, those with unlimited mana."""
        return records.filter_equals(self._at(level), stat, value)

    def _at(self, level: int) -> DataFrame:
        return records.linear_projection(self.ranked_fields, self.growth, [level])


def analyse_catalogs(
    spark: SparkSession, source: DataFrame | str, growth: Mapping[str, str] = GROWTH
) -> CatalogReport:
    """Analyse landed JSON catalogs, skipping invalid documents.

    Args:
        source: a DataFrame with ``document_id`` and ``body``, or a directory with one document per file.
    """
    documents = read_json_files(spark, source) if isinstance(source, str) else source
    entries = catalog_entries(documents, growth_layout(growth))
    return CatalogReport(documents, records.with_label(entries, LABEL_PARTS), growth)


def stat_drift(
    documents: DataFrame, growth: Mapping[str, str] = GROWTH, level: int = TOP_LEVEL
) -> DataFrame:
    """Compute the population stability index (PSI) of each document's projected stats against its series' first fetch.

    Returns:
        ``document_id``, ``feature``, ``baseline_document_id`` and ``psi``, for documents with entries.
    """
    fetch_cols = [*SERIES, "fetched_at", "document_id"]
    projected = records.linear_projection(
        catalog_entries(documents, growth_layout(growth)), growth, [level]
    )
    entries = pin(projected.select(*fetch_cols, *growth))
    baseline_docs = first_per_key(
        entries.select(*fetch_cols), SERIES, [asc("fetched_at"), asc("document_id")]
    )
    baseline_docs = broadcast_if_small(
        baseline_docs.select(*SERIES, col("document_id").alias("baseline_document_id"))
    )

    entries = null_safe_join(entries, baseline_docs, SERIES)
    baseline_entries = entries.filter(col("document_id") == col("baseline_document_id"))
    baseline = fit_baseline(baseline_entries, list(growth), by=["baseline_document_id"])
    psi_df = baseline.compare_by(entries, col("document_id")).index()
    return psi_df.select("document_id", "feature", "baseline_document_id", "psi")
