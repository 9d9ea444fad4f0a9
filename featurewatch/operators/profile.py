"""Column profiles: the most common value, its concentration and the null rate, by month or any group."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, get, lit, struct, when
from pyspark.sql.types import DataType, FloatType, IntegralType

from featurewatch.functions.columns import (
    array_of,
    columns,
    columns_except,
    name_at,
    quoted,
    scalar_types,
)
from featurewatch.functions.periods import (
    filter_valid_dates,
    format_month,
    period_column,
)
from featurewatch.functions.text import format_float
from featurewatch.operators.joins import null_safe_join
from featurewatch.operators.partitioning import make_group_partitioner
from featurewatch.operators.reshape import unpivot

# A frequent-items sketch that tracks k values overcounts by at most this factor times rows / k.
SKETCH_ERROR_FACTOR = 3.5
MAX_TRACKED_VALUES = 1_000_000
# Target number of values per task when partitioning by group. Each task holds one count per distinct value.
VALUES_PER_TASK = 500_000


class Profiler:
    """Compute and summarise value counts for columns of mixed types in a single scan.

    Casting all values to strings would rank ``9`` above ``10`` in a tie. Instead, the unpivoted table has
    one value column (a *slot*) per type family, and each feature populates only the slot for its type.
    """

    def __init__(self, df: DataFrame, features: Sequence[str]) -> None:
        self._types = scalar_types(df, features)
        slot_types = dict.fromkeys(["double", *map(_slot_type, self._types.values())])
        self._slots = {dtype: f"slot_{i}" for i, dtype in enumerate(slot_types)}

    @property
    def features(self) -> list[str]:
        """The names of the profiled columns."""
        return list(self._types)

    def describe(self) -> dict:
        """Return serializable feature names and types, so that stores can detect schema changes."""
        return {
            "features": [
                [name, data_type.simpleString()]
                for name, data_type in self._types.items()
            ]
        }

    def count(
        self, df: DataFrame, *keys: Column, weight: Column | None = None
    ) -> DataFrame:
        """Return ``n_rows`` per key, feature and value, optionally weighting each row by ``weight``."""
        weight = (lit(1) if weight is None else weight).alias("_weight")
        values = unpivot(df, self._cells(), *keys, weight).select("*", "_value.*")
        group_cols = columns(columns_except(values, ["_weight", "_value"]))
        return values.groupBy(*group_cols).agg(F.sum("_weight").alias("n_rows"))

    def summarise(self, counts: DataFrame) -> DataFrame:
        """Aggregate the output of :meth:`count` to one row per key and feature.

        The mode is the most frequent non-null value, with ties broken by the largest value. NaN counts as non-null.

        Returns:
            The keys, ``feature``, ``n_rows``, ``n_nulls``, ``mode_value`` (as a string), ``mode_count``,
            ``mode_share`` (of all rows, 0 to 1) and ``null_pct`` (0 to 100).
        """
        is_null = self._is_null()
        totals = counts.groupBy(*self._keys(counts), "_feature_no").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(is_null, col("n_rows")).otherwise(0)).alias("n_nulls"),
            F.max(when(~is_null, self._standing())).alias("_mode"),
        )
        return with_rates(
            totals.select(
                *self._keys(counts),
                name_at(self.features, "_feature_no").alias("feature"),
                "n_rows",
                "n_nulls",
                self._mode_text().alias("mode_value"),
                coalesce("_mode.n_rows", lit(0)).alias("mode_count"),
            )
        )

    def leaders(self, counts: DataFrame) -> DataFrame:
        """Keep only the mode count and the null count for each key and feature."""
        groups = counts.groupBy(*self._keys(counts), "_feature_no", self._is_null())
        return groups.agg(F.max(self._standing()).alias("_best")).select(
            *self._keys(counts), "_feature_no", "_best.*"
        )

    def _keys(self, counts: DataFrame) -> list[Column]:
        return columns(
            columns_except(counts, ["_feature_no", *self._slots.values(), "n_rows"])
        )

    def _is_null(self) -> Column:
        return expr(" AND ".join(f"{slot} IS NULL" for slot in self._slots.values()))

    def _standing(self) -> Column:
        """Return the sort key for selecting the mode: count first, then value."""
        return struct("n_rows", *self._slots.values())

    def _cells(self) -> Column:
        def build_struct_sql(name: str) -> str:
            sources = dict.fromkeys(self._slots, "NULL") | {
                _slot_type(self._types[name]): quoted(name)
            }
            slots = [
                f"CAST({sources[dtype]} AS {dtype}) AS {slot}"
                for dtype, slot in self._slots.items()
            ]
            return f"struct({', '.join(slots)})"

        fields_ddl = ", ".join(
            f"{slot}: {dtype}" for dtype, slot in self._slots.items()
        )
        return array_of(map(build_struct_sql, self._types), f"struct<{fields_ddl}>")

    def _mode_text(self) -> Column:
        """Format the mode using its original type, since a float widened to double gains spurious digits."""
        value = col(f"_mode.{self._slots['double']}")
        float_ids = [
            i
            for i, dtype in enumerate(self._types.values())
            if isinstance(dtype, FloatType)
        ]
        text = when(
            col("_feature_no").isin(float_ids), format_float(value, "float")
        ).otherwise(format_float(value))
        others = [
            col(f"_mode.{slot}").cast("string")
            for dtype, slot in self._slots.items()
            if dtype != "double"
        ]
        return coalesce(text, *others)


def with_rates(profile: DataFrame) -> DataFrame:
    """Set ``mode_share`` and ``null_pct`` from ``mode_count``, ``n_nulls`` and ``n_rows``."""
    return profile.withColumns(
        {"mode_share": col("mode_count") / col("n_rows"), "null_pct": _null_pct()}
    )


def profile_columns(df: DataFrame, features: Sequence[str], *keys: Column) -> DataFrame:
    """Profile features by any keys, or over the whole table; see :meth:`Profiler.summarise`."""
    profiler = Profiler(df, features)
    return profiler.summarise(profiler.count(df, *keys))


def profile_by_month(
    df: DataFrame, date_col: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile features by group and ``period`` (the month as ``yyyyMM``), excluding rows without a valid date.

    Partial aggregation is ineffective with high-cardinality keys: a task would hold a count for a large share
    of its values. With ``by``, rows are therefore repartitioned by group and month first, except for large groups.
    """
    valid_df = filter_valid_dates(df, date_col)
    keys = [*columns(by), period_column(df, date_col, "month")]
    rows_per_task = math.ceil(VALUES_PER_TASK / max(len(features), 1))
    subsets = (
        make_group_partitioner(valid_df, keys, rows_per_task)(valid_df)
        if by
        else [valid_df]
    )
    profile = reduce(
        DataFrame.union,
        [profile_columns(subset, features, *keys) for subset in subsets],
    )
    return profile.withColumn("period", format_month("period"))


def monthly_profile(
    df: DataFrame, date_col: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Run :func:`profile_by_month` on all columns but ``date_col`` and ``exclude``, sorted by period and feature."""
    return profile_by_month(
        df, date_col, columns_except(df, [date_col, *exclude])
    ).orderBy("period", "feature")


def monthly_null_rate(
    df: DataFrame, date_col: str, exclude: Iterable[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls`` and ``null_pct`` per month and column.

    Much cheaper than a full profile: each task shuffles one row per month, and only the totals are unpivoted.
    """
    features = columns_except(df, [date_col, *exclude])
    non_null_counts = array_of(
        [f"count({quoted(name)})" for name in features], "bigint"
    )
    by_month = filter_valid_dates(df, date_col).groupBy(
        period_column(df, date_col, "month")
    )
    totals = by_month.agg(
        F.count("*").alias("n_rows"), non_null_counts.alias("_filled")
    )
    return (
        unpivot(
            totals, col("_filled"), format_month("period").alias("period"), "n_rows"
        )
        .withColumn("n_nulls", col("n_rows") - col("_value"))
        .select(
            "period",
            name_at(features, "_feature_no").alias("feature"),
            "n_rows",
            "n_nulls",
            _null_pct(),
        )
    )


def approximate_monthly_mode(
    df: DataFrame, date_col: str, features: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Estimate the monthly mode of high-cardinality columns, comparing values as strings.

    Tasks shuffle fixed-size frequent-items sketches instead of full counts. The reported value's true share is
    at most ``max_error`` below the true mode's, and ``mode_share`` is within ``max_error`` of that true share.

    Returns:
        ``period``, ``feature``, the exact ``n_rows`` and ``null_pct``, ``mode_value`` and ``mode_share``.
    """
    min_error = SKETCH_ERROR_FACTOR / MAX_TRACKED_VALUES
    if not min_error <= max_error < 1:
        raise ValueError(
            f"max_error must be at least {min_error} and below 1, not {max_error}"
        )
    scalar_types(df, features)
    sketch_size = math.ceil(SKETCH_ERROR_FACTOR / max_error)
    string_values = array_of([f"string({quoted(name)})" for name in features], "string")
    values = unpivot(
        filter_valid_dates(df, date_col),
        string_values,
        period_column(df, date_col, "month"),
    )
    # The sketch also ranks null, so request the top two items. If every value's share is below the error
    # bound, the sketch may retain none of them, and any value is a valid fallback.
    top_entry = get(F.filter("_top", lambda entry: entry["item"].isNotNull()), 0)
    mode_count = coalesce(top_entry["count"], col("_any").isNotNull().cast("bigint"))
    return (
        values.groupBy("period", "_feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(col("_value").isNull()).alias("n_nulls"),
            expr(f"approx_top_k(_value, 2, {sketch_size})").alias("_top"),
            F.max("_value").alias("_any"),
        )
        .select(
            format_month("period").alias("period"),
            name_at(features, "_feature_no").alias("feature"),
            "n_rows",
            _null_pct(),
            coalesce(top_entry["item"], "_any").alias("mode_value"),
            (mode_count / col("n_rows")).alias("mode_share"),
        )
    )


def feature_health(profile: DataFrame, psi_df: DataFrame) -> DataFrame:
    """Return each feature's maximum null rate, mode share and PSI, with the earliest month each occurred.

    Takes the result of :func:`monthly_profile` and a monthly :meth:`DriftReport.index`.
    """

    def build_max_aggs(metric: str, period_alias: str) -> list[Column]:
        earliest_period = F.min(struct((-col(metric)).alias("badness"), "period"))[
            "period"
        ]
        return [
            F.max(metric).alias(f"max_{metric}"),
            earliest_period.alias(period_alias),
        ]

    max_rates = profile.groupBy("feature").agg(
        *build_max_aggs("null_pct", "null_period"),
        *build_max_aggs("mode_share", "mode_period"),
    )
    max_psi = (
        psi_df.withColumn("period", format_month("period"))
        .groupBy("feature")
        .agg(*build_max_aggs("psi", "psi_period"))
    )
    return null_safe_join(max_rates, max_psi, ["feature"])


def _slot_type(data_type: DataType) -> str:
    """Return the slot type that stores ``data_type`` losslessly and preserves its sort order."""
    if isinstance(data_type, IntegralType):
        return "bigint"
    if isinstance(data_type, FloatType):
        return "double"
    return data_type.simpleString()


def _null_pct() -> Column:
    return (col("n_nulls") / col("n_rows") * 100).alias("null_pct")
