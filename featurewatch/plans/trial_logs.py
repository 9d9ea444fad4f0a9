"""Jobs that analyze importance logs across feature selection runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurewatch.operators import trial_logs
from featurewatch.sources.tables import read_table


def boruta_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's status per run (confirmed, rejected or tentative) and the trial that decided it."""
    return trial_logs.boruta_decisions(read_table(spark, data_dir, "importance_trials"))


def boruta_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's features by status after every trial."""
    return trial_logs.boruta_progress(read_table(spark, data_dir, "importance_trials"))


def importance_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature z-score quartiles for each run's importance plot."""
    return trial_logs.importance_spread(
        read_table(spark, data_dir, "importance_trials")
    )


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently each feature is selected across the runs that evaluated it."""
    return trial_logs.selection_stability(boruta_decisions(spark, data_dir))
