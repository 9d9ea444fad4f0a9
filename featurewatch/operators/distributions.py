"""Baseline and per-period class distributions of a feature table with a date column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from featurewatch.functions.columns import column
from featurewatch.functions.periods import filter_valid_dates, in_periods, period_column
from featurewatch.operators.binning import Splits
from featurewatch.operators.classes import DEFAULT_RULES, ClassRules, ClassScheme
from featurewatch.operators.psi import distribution
from featurewatch.sources.scratch import pin

DENOMINATORS = ("period", "global")


def baseline_distribution(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    baseline_dates: Iterable[date | str],
    splits: Splits | None = None,
    *,
    grain: str = "day",
    share_col: str = "expected_share",
    rules: ClassRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each observed class's share and count, pooled over the periods containing ``baseline_dates``.

    Returns:
        ``feature``, ``class_label``, the share rounded to 5 decimal places and ``n_rows``.
    """
    baseline_df = df.filter(in_periods(df, date_col, baseline_dates, grain))
    return distribution(
        ClassScheme(df, features, splits, rules=rules).count(baseline_df), share_col
    )


def period_distribution(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    splits: Splits | None = None,
    *,
    grain: str = "day",
    denominator: str = "period",
    share_col: str = "actual_share",
    period_col: str = "period",
    rules: ClassRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each observed class's share and count per period, sorted by period.

    Args:
        denominator: ``"period"`` divides by the period's row count, as PSI requires. ``"global"``
            divides by the total row count across all periods.

    Returns:
        ``period_col``, ``feature``, ``class_label``, the share rounded to 5 decimal places and ``n_rows``.
    """
    if denominator not in DENOMINATORS:
        raise ValueError(
            f"denominator must be one of {', '.join(DENOMINATORS)}, not {denominator!r}"
        )
    scheme = ClassScheme(df, features, splits, rules=rules)
    counts = pin(
        scheme.count(
            filter_valid_dates(df, date_col),
            period_column(df, date_col, grain).alias(period_col),
        )
    )
    group_keys = [period_col] if denominator == "period" else []
    return distribution(counts, share_col, group_keys).orderBy(
        column(period_col), "feature", "class_label"
    )
