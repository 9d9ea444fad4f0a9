"""Monthly profiling of a stream, with a per-batch cost that does not grow as the month's data accumulates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from featurewatch.functions.periods import (
    filter_valid_dates,
    format_month,
    period_column,
)
from featurewatch.incremental.base import StoredResult
from featurewatch.operators.profile import Profiler, with_rates
from featurewatch.sources.scratch import pin
from featurewatch.sources.store import Load, list_partitions

# A constant column profiled alongside the features; its count gives the monthly row count.
ALL_ROWS = "_every_row"


class LiveProfile(StoredResult):
    """The monthly profile of a stream, without deduplication.

    A month may have too many distinct values to rewrite after each batch. Their running counts stay in
    Spark's state store, which emits those that a batch updated. Because counts only increase, the new mode
    is either the previous mode or an updated value, so only the mode and null counts are stored. Loads must
    be these running counts, so use ``start_stream``; to load raw rows, use ``StoredProfile``.

    Args:
        template_df: a DataFrame with the stream's schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        template_df: DataFrame,
        date_col: str,
        features: Sequence[str],
    ) -> None:
        self._profiler = Profiler(
            template_df.withColumn(ALL_ROWS, lit(0.0)), [*features, ALL_ROWS]
        )
        self._date_col = date_col
        super().__init__(spark, path, date_col=date_col, **self._profiler.describe())

    def loads_from(self, stream_df: DataFrame) -> DataFrame:
        """Return the running count of each value, by month and feature."""
        valid_df = filter_valid_dates(stream_df, self._date_col).withColumn(
            ALL_ROWS, lit(0.0)
        )
        return self._profiler.count(
            valid_df, period_column(valid_df, self._date_col, "month")
        )

    def read(self) -> DataFrame:
        """Return the profile, with the same columns as :func:`~featurewatch.operators.profile.monthly_profile`."""
        return self.store.read("profile").withColumn("period", format_month("period"))

    def _merge(self, load: Load, batch_df: DataFrame) -> None:
        period = col("period")
        batch_modes_df = pin(self._profiler.leaders(batch_df))
        candidates_df = self.store.with_stored(
            batch_modes_df, "leaders", list_partitions(batch_modes_df, period)
        )
        modes_df = load.replace(
            "leaders", self._profiler.leaders(candidates_df), period
        )
        monthly_row_count = F.max("n_rows").over(Window.partitionBy(period))
        profile_df = with_rates(
            self._profiler.summarise(modes_df).withColumn("n_rows", monthly_row_count)
        )
        load.replace("profile", profile_df.filter(col("feature") != ALL_ROWS), period)
