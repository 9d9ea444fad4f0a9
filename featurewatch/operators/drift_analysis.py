"""Drift report analysis: top contributing classes, drift episodes and importance-weighted PSI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lead, when

from featurewatch.functions.columns import columns
from featurewatch.functions.importance import comparable
from featurewatch.operators.joins import null_safe_join
from featurewatch.operators.ranking import best_first, rank_features, top_k

# Conventional PSI thresholds: below 0.1 is stable, above 0.25 is a major shift.
ALERT_LEVEL = 0.1
UNSTABLE_LEVEL = 0.25


def top_classes(
    terms: DataFrame, k: int = 10, keys: Sequence[str] = ("period",)
) -> DataFrame:
    """Return the ``k`` classes that contribute most to each period's drift, across all features.

    Takes :meth:`DriftReport.terms` and adds ``place`` and ``movement``: new, vanished, grew or shrank.
    """
    movement = (
        when(col("n_baseline") == 0, "new")
        .when(col("n_rows") == 0, "vanished")
        .when(col("actual_share") > col("expected_share"), "grew")
        .otherwise("shrank")
    )
    sort_order = best_first(["psi"], ["feature", "class_label"])
    return top_k(terms.filter(col("psi") > 0), sort_order, k, by=keys).withColumn(
        "movement", movement
    )


def drift_episodes(
    psi_df: DataFrame, alert_level: float = ALERT_LEVEL, by: Sequence[str] = ()
) -> DataFrame:
    """Find runs of consecutive periods in which a feature's PSI stayed at or above ``alert_level``.

    Periods without rows neither end a run nor count towards it. Each window partition has one row per period.

    Returns:
        ``feature``, ``first_period``, ``last_period``, ``n_periods``, ``peak_psi`` and ``ongoing``.
    """
    keys = [*columns(by), "feature"]
    period_window = Window.partitionBy(*keys).orderBy("period")
    is_alert = col("psi") >= alert_level
    return (
        psi_df.withColumns(
            {
                "_calm_periods_before": count_if(~is_alert).over(period_window),
                "_is_last": lead("period").over(period_window).isNull(),
            }
        )
        .filter(is_alert)
        .groupBy(*keys, "_calm_periods_before")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("n_periods"),
            F.max("psi").alias("peak_psi"),
            bool_or("_is_last").alias("ongoing"),
        )
        .drop("_calm_periods_before")
    )


def weight_by_importance(psi_df: DataFrame, importance: DataFrame) -> DataFrame:
    """Rank each period's features by PSI multiplied by feature importance.

    ``importance`` has one row per ``feature`` with its ``importance_share``.
    """
    weighted_df = null_safe_join(
        psi_df.select("period", "feature", "psi"),
        importance.select("feature", "importance_share"),
        ["feature"],
        "left",
    ).fillna(0.0, ["importance_share"])
    weighted_df = weighted_df.withColumn(
        "weighted_psi", col("psi") * col("importance_share")
    )
    return rank_features(weighted_df, comparable(col("weighted_psi")), ["period"])
