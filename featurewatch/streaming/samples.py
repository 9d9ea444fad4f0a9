"""Per-period reservoir sampling of a stream, sized for a target confidence level and margin of error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rand

from featurewatch.functions.columns import columns
from featurewatch.functions.periods import filter_valid_dates, period_column
from featurewatch.functions.randomness import DEFAULT_SEED, derived_seed
from featurewatch.functions.sample_size import (
    DEFAULT_CONFIDENCE,
    DEFAULT_MARGIN,
    max_sample_size,
    sample_size,
)
from featurewatch.incremental.base import StoredResult
from featurewatch.operators.ranking import top_k
from featurewatch.sources.scratch import pin
from featurewatch.sources.store import Load, list_partitions


class RunningSample(StoredResult):
    """A reservoir sample that assigns each row a random key and selects the lowest keys in each period.

    The required sample size grows with the population but is bounded by the infinite-population size (385 at
    95% confidence and a 5% margin). A reservoir of that size per period therefore covers any later sample.

    Args:
        keep: the columns to retain for each sampled row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_col: str,
        keep: Sequence[str],
        *,
        grain: str = "month",
        confidence: int = DEFAULT_CONFIDENCE,
        margin: float = DEFAULT_MARGIN,
        seed: int = DEFAULT_SEED,
    ) -> None:
        self._reserve_size = max_sample_size(confidence, margin)
        super().__init__(
            spark,
            path,
            date_col=date_col,
            keep=list(keep),
            grain=grain,
            precision=[confidence, margin],
        )
        self._date_col = date_col
        self._keep = keep
        self._grain = grain
        self._precision = (confidence, margin)
        self._seed = seed

    def read(self) -> DataFrame:
        """Return the sampled rows with ``period``, the retained columns, ``population`` and ``sample_size``."""
        sampled_df = self.store.read("reserve").filter("drawn")
        return sampled_df.select(
            "period", *columns(self._keep), "population", "sample_size"
        )

    def _merge(self, load: Load, batch_df: DataFrame) -> None:
        period = period_column(batch_df, self._date_col, self._grain)
        valid_df = filter_valid_dates(batch_df, self._date_col).select(
            period, *columns(self._keep)
        )
        counts_df = pin(valid_df.groupBy("period").agg(count("*").alias("population")))
        affected_partitions = list_partitions(counts_df, col("period"))
        if self.store.has_table("reserve"):
            stored_counts_df = (
                self.store.read("reserve", affected_partitions)
                .select("period", "population")
                .distinct()
            )
            counts_df = (
                counts_df.union(stored_counts_df)
                .groupBy("period")
                .agg(F.sum("population").alias("population"))
            )

        # Use random keys rather than hashes so that duplicate rows are sampled independently.
        keyed_df = valid_df.withColumn(
            "ticket", rand(derived_seed(self._seed, len(self.store.load_ids)))
        )
        candidates_df = self.store.with_stored(keyed_df, "reserve", affected_partitions)
        reservoir_df = (
            top_k(candidates_df, [col("ticket")], self._reserve_size, by=["period"])
            .join(counts_df, "period")
            .withColumn("sample_size", sample_size(col("population"), *self._precision))
            .withColumn("drawn", col("place") <= col("sample_size"))
        )
        load.replace("reserve", reservoir_df, col("period"))
