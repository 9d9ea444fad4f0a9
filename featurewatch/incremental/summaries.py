"""Class distributions and column profiles, updated incrementally without rescanning earlier loads."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featurewatch.functions.columns import columns, columns_except
from featurewatch.functions.periods import (
    filter_valid_dates,
    format_month,
    period_column,
    period_starts,
)
from featurewatch.incremental.base import StoredResult
from featurewatch.incremental.versions import Versioning
from featurewatch.operators.classes import ClassScheme
from featurewatch.operators.profile import Profiler
from featurewatch.operators.psi import distribution
from featurewatch.sources.scratch import pin
from featurewatch.sources.store import Load, TableStore, list_partitions


def add_counts(
    store: TableStore, table: str, deltas: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add a load's ``n_rows`` deltas to the stored counts for the same keys.

    Returns:
        The updated nonzero counts for the affected periods, and the list of those periods.
        No other periods are read.
    """
    deltas = pin(deltas.filter(col("n_rows") != 0))
    affected_periods = list_partitions(deltas, col("period"))
    return (
        _sum_count_deltas(store.with_stored(deltas, table, affected_periods)),
        affected_periods,
    )


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    keys = columns(columns_except(changes, ["n_rows"]))
    return (
        changes.groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") != 0)
    )


class _StoredCounts(StoredResult):
    """Base class for results derived from per-period counts that accumulate across loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        counter: ClassScheme | Profiler,
        date_col: str,
        grain: str,
        versioning: Versioning | None,
    ) -> None:
        versioning_cols = asdict(versioning) if versioning else {}
        super().__init__(
            spark,
            path,
            date_col=date_col,
            grain=grain,
            **versioning_cols,
            **counter.describe(),
        )
        self._counter = counter
        self._date_col = date_col
        self._grain = grain
        self._versioning = versioning
        self._needed = list(
            dict.fromkeys([*versioning_cols.values(), date_col, *counter.features])
        )

    def _merge(self, load: Load, df: DataFrame) -> None:
        df = df.select(*columns(self._needed))
        weight = None
        if self._versioning:
            df = self._versioning.changes(load, df)
            weight = col("_weight")
        period = period_column(df, self._date_col, self._grain)
        self._add(
            load,
            self._counter.count(
                filter_valid_dates(df, self._date_col), period, weight=weight
            ),
        )

    @abstractmethod
    def _add(self, load: Load, deltas: DataFrame) -> None:
        """Apply the count deltas and overwrite the affected periods."""


class StoredDistribution(_StoredCounts):
    """The class distribution for each period.

    Args:
        versioning: if set, a corrected record is retracted from its previous period and classes.
            Otherwise, every row is counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scheme: ClassScheme,
        date_col: str,
        *,
        grain: str = "day",
        versioning: Versioning | None = None,
    ) -> None:
        super().__init__(spark, path, scheme, date_col, grain, versioning)

    def read(self) -> DataFrame:
        """Return ``period``, ``feature``, ``class_label``, ``actual_share`` and ``n_rows``."""
        return self.store.read("distribution")

    def _add(self, load: Load, deltas: DataFrame) -> None:
        counts, affected_periods = add_counts(
            self.store, "distribution", deltas.drop("bin")
        )
        load.replace(
            "distribution",
            distribution(counts, "actual_share"),
            col("period"),
            affected_periods,
        )


class StoredProfile(_StoredCounts):
    """The monthly profile of a set of columns. See :class:`StoredDistribution` for ``versioning``.

    Counts are also stored for every value, since any value may become the mode after the next load.
    Each load appends only its count deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        profiler: Profiler,
        date_col: str,
        *,
        versioning: Versioning | None = None,
    ) -> None:
        super().__init__(spark, path, profiler, date_col, "month", versioning)

    def read(self) -> DataFrame:
        """Return the profile with the same columns as :func:`~featurewatch.operators.profile.monthly_profile`."""
        return self.store.read("profile").withColumn("period", format_month("period"))

    def _add(self, load: Load, deltas: DataFrame) -> None:
        period = col("period")
        deltas = load.append(
            "count_changes",
            deltas.filter(col("n_rows") != 0),
            "period",
            _sum_count_deltas,
        )
        affected_periods = list_partitions(deltas, period)
        all_deltas = self.store.with_stored(deltas, "count_changes").filter(
            period.isin(period_starts(affected_periods))
        )
        load.replace(
            "profile",
            self._counter.summarise(_sum_count_deltas(all_deltas)),
            period,
            affected_periods,
        )
