"""Current top-k ranking per catalog, maintained from documents that may arrive out of order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, first

from featurewatch.incremental.base import StoredResult
from featurewatch.operators.catalog_entries import USABLE_STATUSES, parse_catalogs
from featurewatch.operators.catalog_report import (
    GROWTH,
    LABEL_PARTS,
    SERIES,
    TOP_LEVEL,
    growth_layout,
    newest_first,
)
from featurewatch.operators.ranking import best_first, top_k
from featurewatch.operators.records import linear_projection, with_label
from featurewatch.sources.store import Load


class Leaderboards(StoredResult):
    """The top ``k`` entries at a given level in the latest usable document for each catalog and locale.

    Each load only appends its own rankings; the latest per series is selected when they are read or merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        growth: Mapping[str, str] = GROWTH,
        level: int = TOP_LEVEL,
        k: int = 10,
    ) -> None:
        super().__init__(spark, path, growth=list(growth.items()), level=level, k=k)
        self._growth = growth
        self._level = level
        self._k = k

    def read(self) -> DataFrame:
        """Return the series keys, ``place``, ``document_id``, ``entry_key``, ``full_name`` and projected stats."""
        ranked_df = self._current(self.store.read("rankings")).filter(
            col("entry_key").isNotNull()
        )
        return ranked_df.select(
            *SERIES, "place", "document_id", "entry_key", "full_name", *self._growth
        )

    def _merge(self, load: Load, batch_df: DataFrame) -> None:
        # Keep an empty document as a null-key row so that it supersedes older documents and clears the ranking.
        usable_df = parse_catalogs(batch_df, growth_layout(self._growth)).filter(
            col("status").isin(*USABLE_STATUSES)
        )
        entries_df = linear_projection(
            with_label(usable_df, LABEL_PARTS), self._growth, [self._level]
        ).select(
            *SERIES,
            "fetched_at",
            "document_id",
            "entry_key",
            "full_name",
            *self._growth,
        )
        load.append("rankings", self._leaders(entries_df), reduce=self._current)

    def _current(self, rankings_df: DataFrame) -> DataFrame:
        return self._leaders(rankings_df.drop("place").distinct())

    def _leaders(self, entries_df: DataFrame) -> DataFrame:
        """Return the top entries of the latest document per series, sorting by document recency first."""
        sort_cols = [*newest_first(), *best_first(list(self._growth), ["entry_key"])]
        latest_document_id = first("document_id").over(
            Window.partitionBy(*SERIES).orderBy("place")
        )
        top_df = top_k(entries_df, sort_cols, self._k, by=SERIES).withColumn(
            "_newest", latest_document_id
        )
        return top_df.filter(col("document_id") == col("_newest")).drop("_newest")
