"""Drift monitoring for model scores."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from featurewatch.functions.columns import name_at
from featurewatch.functions.importance import COMPARED_DECIMALS
from featurewatch.functions.periods import filter_valid_dates, period_column
from featurewatch.functions.tree_shap import Ensemble
from featurewatch.operators.attribution import score_column
from featurewatch.operators.binning import unpivot_numeric_features
from featurewatch.operators.drift import monitor_drift
from featurewatch.operators.joins import null_safe_join
from featurewatch.sources.scratch import pin


def score_drift(
    df: DataFrame,
    date_col: str,
    models: Mapping[str, Ensemble],
    baseline_dates: Iterable[date | str],
    *,
    grain: str = "month",
) -> DataFrame:
    """Compute each model's mean score and PSI per period, scoring every row with a valid date once.

    Scores are rounded to 9 decimal places so that tree summation order cannot move one across a bin boundary.

    Returns:
        ``model_name``, ``period``, ``n_rows``, ``mean_score`` and ``psi``.
    """
    model_names = {f"score_{i}": name for i, name in enumerate(models)}
    score_cols = [
        F.round(score_column(df, models[name]), COMPARED_DECIMALS).alias(alias)
        for alias, name in model_names.items()
    ]
    scores_df = pin(
        filter_valid_dates(df, date_col).select(
            period_column(df, date_col, grain), *score_cols
        )
    )
    psi_df = monitor_drift(
        scores_df, "period", list(model_names), baseline_dates, grain=grain
    ).index()
    means_df = (
        unpivot_numeric_features(scores_df, list(model_names), "period")
        .groupBy("period", "_feature_no")
        .agg(avg("_value").alias("mean_score"))
        .withColumn("feature", name_at(list(model_names), "_feature_no"))
    )
    return null_safe_join(psi_df, means_df, ["period", "feature"]).select(
        name_at(list(models), "_feature_no").alias("model_name"),
        "period",
        "n_rows",
        "mean_score",
        "psi",
    )
