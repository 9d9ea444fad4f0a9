"""Cumulative quantiles, updated incrementally from stored KLL sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    when,
)

from featurewatch.functions.columns import name_at, require_columns
from featurewatch.functions.periods import filter_valid_dates, period_column
from featurewatch.incremental.base import StoredResult
from featurewatch.operators.binning import DECILES, unpivot_numeric_features
from featurewatch.sources.scratch import pin
from featurewatch.sources.store import Load, list_partitions

# A KLL sketch of this size has about 0.15% rank error, regardless of the number of merges, and is under 50 KB.
SKETCH_SIZE = 2_000


class CumulativeDeciles(StoredResult):
    """Each feature's cumulative deciles up to and including each month, with rank error within 1%.

    One sketch is stored per month and feature. Loading a new month scans only its own rows. Late-arriving
    rows are merged into their month's sketch, and deciles are recomputed from that month onward.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_col: str, features: Sequence[str]
    ) -> None:
        super().__init__(spark, path, date_col=date_col, features=list(features))
        self._date_col = date_col
        self._features = features

    def read(self) -> DataFrame:
        """Return ``period``, ``feature``, 1-based ``decile``, exact cumulative ``n_values`` and ``cut``."""
        return self.store.read("deciles")

    def _merge(self, load: Load, df: DataFrame) -> None:
        period = col("period")
        new_sketches = pin(self._sketch(df))
        affected_periods = list_partitions(new_sketches, period)
        unaffected_periods = set(self.store.partitions("sketches")) - set(
            affected_periods
        )
        grouped = self.store.with_stored(
            new_sketches, "sketches", affected_periods
        ).groupBy("period", "_feature_no")
        updated = load.replace(
            "sketches", grouped.agg(_merged_sketch().alias("sketch")), period
        )
        deciles = self._deciles_to_date(
            self.store.with_stored(updated, "sketches", unaffected_periods)
        )
        first_affected_period = lit(min(affected_periods, default=None)).cast("date")
        load.replace("deciles", deciles.filter(period >= first_affected_period), period)

    def _sketch(self, df: DataFrame) -> DataFrame:
        require_columns(df, self._features)
        month = period_column(df, self._date_col, "month")
        values = unpivot_numeric_features(
            filter_valid_dates(df, self._date_col), self._features, month
        )
        sketch = kll_sketch_agg_double("_value", SKETCH_SIZE)
        return values.groupBy("period", "_feature_no").agg(sketch.alias("sketch"))

    def _deciles_to_date(self, sketches: DataFrame) -> DataFrame:
        ranks = lit([decile / DECILES for decile in range(1, DECILES)])
        cuts = when(
            col("n_values") > 0, kll_sketch_get_quantile_double("sketch", ranks)
        )
        return (
            sketches.withColumn(
                "sketch",
                _merged_sketch().over(
                    Window.partitionBy("_feature_no").orderBy("period")
                ),
            )
            .withColumn("n_values", kll_sketch_get_n_double("sketch"))
            .select(
                "period",
                "_feature_no",
                "n_values",
                posexplode(cuts).alias("_position", "cut"),
            )
            .select(
                "period",
                name_at(self._features, "_feature_no").alias("feature"),
                (col("_position") + 1).alias("decile"),
                "n_values",
                "cut",
            )
        )


def _merged_sketch() -> Column:
    return kll_merge_agg_double("sketch", SKETCH_SIZE)
