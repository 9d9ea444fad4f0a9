"""Drift against moving baselines: the previous period, or a rolling window of months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lag,
    size,
    when,
)

from featurewatch.functions import bins
from featurewatch.functions.periods import filter_valid_dates, period_column
from featurewatch.operators.binning import (
    DECILES,
    Splits,
    unpivot_numeric_features,
    splits_from_quantiles,
)
from featurewatch.operators.classes import (
    DEFAULT_RULES,
    ClassRules,
    ClassScheme,
    pool_counts,
)
from featurewatch.operators.joins import null_safe_join
from featurewatch.operators.psi import stability_index
from featurewatch.operators.quantiles import exact_quantiles
from featurewatch.sources.scratch import pin
from featurewatch.sources.tables import create_small_table


def period_over_period_drift(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    splits: Splits | None = None,
    *,
    grain: str = "month",
    rules: ClassRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare every period with the previous non-empty period to detect sudden shifts.

    Returns:
        ``period``, ``feature``, ``baseline_period`` and ``psi``; the last two are null in the first period.
    """
    scheme = ClassScheme(df, features, splits, rules=rules)
    counts = pin(
        scheme.count(
            filter_valid_dates(df, date_col), period_column(df, date_col, grain)
        )
    )
    previous_period = lag("period").over(
        Window.partitionBy("feature").orderBy("period")
    )
    period_pairs = (
        counts.select("period", "feature")
        .distinct()
        .withColumn("baseline_period", previous_period)
    )
    baselines = null_safe_join(
        counts.withColumnRenamed("period", "baseline_period"),
        period_pairs,
        ["baseline_period", "feature"],
    ).drop("baseline_period")
    return null_safe_join(
        stability_index(counts, baselines), period_pairs, ["period", "feature"]
    ).select(
        "period",
        "feature",
        "baseline_period",
        when(col("n_baseline") > 0, col("psi")).alias("psi"),
    )


def rolling_baseline_drift(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    *,
    months: int = 6,
    n_bins: int = DECILES,
    rules: ClassRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare every month with the preceding ``months`` calendar months, refitting the bins on each window.

    A row is used in up to ``months + 1`` comparisons, each with its own cuts, but is counted only once,
    in fine-grained bins defined by the union of those cuts. Each comparison then merges them into its own bins.

    Returns:
        ``period``, ``feature``, ``n_baseline``, ``n_cuts`` and ``psi``, for months with a baseline.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    numeric_features = rules.numeric_features(df, features)
    valid_df = filter_valid_dates(df, date_col).withColumn(
        "_month", period_column(df, date_col, "month")
    )
    windows, max_window_rows = _baseline_windows(valid_df, months)
    values = unpivot_numeric_features(valid_df, numeric_features, "_month")
    quantiles = exact_quantiles(
        values, ["period", "_feature_no"], n_bins, max_window_rows, windows
    )
    splits = pin(splits_from_quantiles(quantiles, numeric_features, ["period"]))
    cuts = splits.select(
        "period", "feature", bins.cuts_from_boundaries(col("splits")).alias("_cuts")
    )

    # Each comparison covers its baseline window plus the month being compared.
    comparisons = windows.union(
        windows.select(col("period").alias("_month"), "period").distinct()
    )
    fine_counts = _count_in_fine_bins(
        valid_df, features, null_safe_join(splits, comparisons, ["period"]), rules
    )
    per_comparison = null_safe_join(
        null_safe_join(fine_counts, comparisons, ["_month"]),
        cuts,
        ["period", "feature"],
        "left",
    )
    counts = pin(
        pool_counts(
            _merge_fine_bins(per_comparison, n_bins), ["period", "_is_baseline"]
        )
    )

    actual, baseline = (
        counts.filter(col("_is_baseline") == flag).drop("_is_baseline")
        for flag in (False, True)
    )
    return null_safe_join(
        stability_index(actual, baseline), cuts, ["period", "feature"], "left"
    ).select(
        "period", "feature", "n_baseline", array_size("_cuts").alias("n_cuts"), "psi"
    )


def _baseline_windows(df: DataFrame, months: int) -> tuple[DataFrame, int]:
    """Return a table pairing each ``period`` with each baseline ``_month``, and the largest baseline's row count.

    Only one count per calendar month is collected to the driver.
    """
    row_counts = dict(df.groupBy("_month").count().collect())
    month_by_index = {month.year * 12 + month.month: month for month in row_counts}
    windows = {
        period: [
            month_by_index[i]
            for i in range(period_index - months, period_index)
            if i in month_by_index
        ]
        for period_index, period in month_by_index.items()
    }
    pairs = [(month, period) for period, window in windows.items() for month in window]
    max_window_rows = max(
        (sum(row_counts[month] for month in window) for window in windows.values()),
        default=0,
    )
    return (
        create_small_table(
            df.sparkSession, pairs, "_month date NOT NULL, period date NOT NULL"
        ),
        max_window_rows,
    )


def _count_in_fine_bins(
    df: DataFrame, features: Sequence[str], splits: DataFrame, rules: ClassRules
) -> DataFrame:
    """Count each month's rows using the union of its comparisons' cuts, and attach the merged ``splits``."""
    merged_splits = splits.groupBy("_month", "feature").agg(
        flatten(collect_list("splits")).alias("splits")
    )
    scheme = ClassScheme(df, features, merged_splits, by=["_month"], rules=rules)
    return null_safe_join(
        scheme.count(df, col("_month")),
        scheme.splits(),
        [*scheme.split_keys, "feature"],
        "left",
    )


def _merge_fine_bins(fine_counts: DataFrame, n_bins: int) -> DataFrame:
    """Map each fine bin to the comparison bin containing its lower bound. Non-interval classes keep their labels."""
    is_interval = col("bin") < size("splits") - 1
    return (
        fine_counts.withColumn("_lower", when(is_interval, get("splits", "bin")))
        .withColumn("bin", bins.bin_index(col("_lower"), col("_cuts"), n_bins - 1))
        .withColumn("class_label", coalesce(col("bin").cast("string"), "class_label"))
        .withColumn("_is_baseline", col("_month") != col("period"))
    )
