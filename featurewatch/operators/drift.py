"""Drift monitoring: fit classes on a baseline, then compare each period's class counts with it.

:func:`monitor_drift` runs all steps on a single table. Use :func:`fit_baseline` when the baseline comes from
another table, such as a model's training data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from featurewatch.functions.columns import columns, constant, require_columns
from featurewatch.functions.periods import (
    filter_valid_dates,
    in_periods,
    period_column,
    period_starts,
)
from featurewatch.functions.stability import EPSILON
from featurewatch.operators import psi
from featurewatch.operators.binning import (
    DECILES,
    EXACT,
    Splits,
    bin_ranges,
    quantile_splits,
)
from featurewatch.operators.classes import (
    DEFAULT_RULES,
    NAN_LABEL,
    ClassRules,
    ClassScheme,
    count_keys,
    pool_counts,
)
from featurewatch.operators.joins import null_safe_join
from featurewatch.sources.scratch import pin

# Sentinel bin indices that DriftReport.terms_by_bin uses for the two non-interval classes.
NULL_BIN = -1
NAN_BIN = -2


@dataclass(frozen=True)
class Baseline:
    """The reference distribution of a set of features: a class scheme and its count table."""

    scheme: ClassScheme
    counts: DataFrame

    def compare(
        self, df: DataFrame, date_col: str, *, grain: str = "day"
    ) -> DriftReport:
        """Compare every period of ``df`` with this baseline."""
        return self.compare_by(
            filter_valid_dates(df, date_col), period_column(df, date_col, grain)
        )

    def compare_by(self, df: DataFrame, *keys: Column) -> DriftReport:
        """Group ``df`` by ``keys`` and compare each group with this baseline."""
        return DriftReport(
            self, pin(self.scheme.count(df, *columns(count_keys(self.counts)), *keys))
        )


@dataclass(frozen=True)
class DriftReport:
    """The results of one drift run. All views derive from class counts, so none rescans the raw rows."""

    baseline: Baseline
    counts: DataFrame

    def splits(self) -> DataFrame:
        """Return the split table used to bin the numeric features."""
        return self.baseline.scheme.splits()

    def baseline_distribution(self) -> DataFrame:
        """Return ``expected_share`` and ``n_rows`` for every baseline class."""
        return psi.distribution(self.baseline.counts, "expected_share")

    def period_distribution(self) -> DataFrame:
        """Return ``actual_share`` and ``n_rows`` for every class in every period."""
        return psi.distribution(self.counts, "actual_share")

    def index(self, epsilon: float = EPSILON) -> DataFrame:
        """Return the PSI per period and feature; see :func:`~featurewatch.operators.psi.stability_index`."""
        return psi.stability_index(self.counts, self.baseline.counts, epsilon)

    def terms(self, epsilon: float = EPSILON) -> DataFrame:
        """Return the row counts, shares and PSI term of every class present in a period or the baseline.

        The measures are ``actual_share``, ``n_rows``, ``expected_share``, ``n_baseline`` and ``psi``.
        """
        expected = self.baseline_distribution().withColumnRenamed(
            "n_rows", "n_baseline"
        )
        shares = psi.align_classes(
            self.period_distribution(), expected, count_keys(self.counts)
        )
        return psi.with_psi_terms(shares, epsilon)

    def terms_by_bin(self, epsilon: float = EPSILON) -> DataFrame:
        """Return :meth:`terms` with bin bounds for all classes of the numeric features, including empty ones.

        Every period has the same bins, as required for charting. Nulls are bin -1 and NaN is bin -2.
        """
        scheme = self.baseline.scheme
        keys = [*count_keys(self.counts), "feature"]
        split_keys = [*scheme.split_keys, "feature"]
        sentinel_bins = constant(
            [
                {"bin": NULL_BIN, "class_label": scheme.null_label},
                {"bin": NAN_BIN, "class_label": NAN_LABEL},
            ],
            "array<struct<bin: int, class_label: string>>",
        )
        splits = self.splits()
        classes = bin_ranges(splits, scheme.split_keys).unionByName(
            splits.select(*columns(split_keys), inline(sentinel_bins)),
            allowMissingColumns=True,
        )
        grid = null_safe_join(
            self.counts.select(*columns(keys)).distinct(), classes, split_keys
        )
        return null_safe_join(
            grid, self.terms(epsilon), [*keys, "class_label"], "left"
        ).fillna(0, ["actual_share", "n_rows", "expected_share", "n_baseline", "psi"])


def monitor_drift(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    baseline_dates: Iterable[date | str],
    splits: Splits | None = None,
    *,
    grain: str = "day",
    by: Sequence[str] = (),
    n_bins: int = DECILES,
    relative_error: float = EXACT,
    rules: ClassRules = DEFAULT_RULES,
) -> DriftReport:
    """Compare every period of a table with the periods containing ``baseline_dates``.

    Apart from fitting, which reads only the baseline, the table is scanned once: the baseline's counts
    are the sum of its periods' counts.

    Args:
        splits: bin boundaries to use. If omitted, ``n_bins`` quantiles are fitted on the baseline,
            with a rank error of at most ``relative_error``.
        grain: ``"day"``, ``"month"``, ``"quarter"`` or ``"year"``.
        by: grouping columns. Each group gets its own baseline and, if fitted, its own splits.
    """
    baseline_periods = period_starts(baseline_dates, grain)
    baseline_df = df.filter(in_periods(df, date_col, baseline_periods, grain))
    scheme = _fit_scheme(
        baseline_df, features, splits, by, n_bins, relative_error, rules
    )
    counts = pin(
        scheme.count(
            filter_valid_dates(df, date_col),
            *columns(by),
            period_column(df, date_col, grain),
        )
    )
    return DriftReport(
        Baseline(
            scheme, pool_counts(counts.filter(col("period").isin(baseline_periods)), by)
        ),
        counts,
    )


def fit_baseline(
    df: DataFrame,
    features: Sequence[str],
    splits: Splits | None = None,
    *,
    by: Sequence[str] = (),
    n_bins: int = DECILES,
    relative_error: float = EXACT,
    rules: ClassRules = DEFAULT_RULES,
) -> Baseline:
    """Fit a baseline on all rows of ``df``. See :func:`monitor_drift` for the options."""
    scheme = _fit_scheme(df, features, splits, by, n_bins, relative_error, rules)
    return Baseline(scheme, pin(scheme.count(df, *columns(by))))


def _fit_scheme(
    df: DataFrame,
    features: Sequence[str],
    splits: Splits | None,
    by: Sequence[str],
    n_bins: int,
    relative_error: float,
    rules: ClassRules,
) -> ClassScheme:
    require_columns(df, by)
    numeric_features = rules.numeric_features(df, features)
    if splits is None and numeric_features:
        splits = quantile_splits(
            df, numeric_features, by=by, n_bins=n_bins, relative_error=relative_error
        )
    return ClassScheme(df, features, splits, by=by, rules=rules)
