"""Information value (IV): how well each feature's classes separate bad outcomes from good ones in each period.

IV is the PSI between the class distributions of a period's bad and good rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from featurewatch.functions import stability
from featurewatch.functions.columns import column
from featurewatch.functions.periods import filter_valid_dates, in_periods, period_column
from featurewatch.operators import psi
from featurewatch.operators.binning import DECILES, EXACT, quantile_splits
from featurewatch.operators.classes import DEFAULT_RULES, ClassRules, ClassScheme
from featurewatch.sources.scratch import pin


@dataclass(frozen=True)
class SeparationReport:
    """The results of :func:`measure_separation`. In every view, the period column is named after ``date_col``."""

    counts: DataFrame
    date_col: str

    def distributions(self) -> DataFrame:
        """Return the ``share`` and ``n_rows`` of every class, by period and ``is_bad``."""
        return psi.distribution(self.counts, "share")

    def terms(self) -> DataFrame:
        """Return ``n_good``, ``good_share``, ``n_bad``, ``bad_share`` and ``term`` per period, feature and class."""
        agg_exprs = [
            F.sum(when(condition, col(name)).otherwise(0)).alias(alias)
            for outcome, condition in (("good", ~col("is_bad")), ("bad", col("is_bad")))
            for name, alias in (
                ("n_rows", f"n_{outcome}"),
                ("share", f"{outcome}_share"),
            )
        ]
        class_stats = (
            self.distributions()
            .groupBy(column(self.date_col), "feature", "class_label")
            .agg(*agg_exprs)
        )
        return class_stats.withColumn(
            "term", stability.term(col("bad_share"), col("good_share"))
        )

    def totals(self) -> DataFrame:
        """Return ``n_good``, ``n_bad`` and ``information_value`` per period and feature.

        ``information_value`` is null unless both outcomes are present.
        """
        n_good, n_bad = F.sum("n_good"), F.sum("n_bad")
        iv = when((n_good > 0) & (n_bad > 0), stability.sum_of_terms(col("term")))
        by_feature = self.terms().groupBy(column(self.date_col), "feature")
        return by_feature.agg(
            n_good.alias("n_good"), n_bad.alias("n_bad"), iv.alias("information_value")
        )


def measure_separation(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    is_bad: Column,
    baseline_dates: Iterable[date | str],
    *,
    grain: str = "month",
    n_bins: int = DECILES,
    rules: ClassRules = DEFAULT_RULES,
) -> SeparationReport:
    """Count rows with a valid date and known outcome, in quantile bins fitted on the periods of ``baseline_dates``."""
    valid_df = filter_valid_dates(df, date_col).filter(is_bad.isNotNull())
    baseline_df = valid_df.filter(in_periods(df, date_col, baseline_dates, grain))
    splits = quantile_splits(
        baseline_df,
        rules.numeric_features(df, features),
        n_bins=n_bins,
        relative_error=EXACT,
    )
    keys = period_column(df, date_col, grain).alias(date_col), is_bad.alias("is_bad")
    return SeparationReport(
        pin(ClassScheme(df, features, splits, rules=rules).count(valid_df, *keys)),
        date_col,
    )
