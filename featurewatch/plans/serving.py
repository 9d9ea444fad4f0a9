"""Jobs that process the scoring requests sent to the live model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from featurewatch.incremental.requests import StoredRequests
from featurewatch.operators.attribution import shap_importance
from featurewatch.operators.drift import fit_baseline
from featurewatch.operators.drift_analysis import weight_by_importance
from featurewatch.operators.requests import parse_requests
from featurewatch.plans.inputs import LOAN_FEATURES, read_applications, load_live_model
from featurewatch.sources.scratch import scratch_folder
from featurewatch.sources.tables import read_table, spread

logger = logging.getLogger(__name__)


def serving_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scoring requests into a typed feature table and quarantine invalid records."""
    request_store = StoredRequests(
        spark, scratch_folder(spark, "requests"), LOAN_FEATURES
    )
    request_store.merge(read_table(spark, data_dir, "scoring_requests"), "received")
    return request_store.statuses()


def serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of scoring requests against the model's development data."""
    requests = parse_requests(
        read_table(spark, data_dir, "scoring_requests"), LOAN_FEATURES
    )
    baseline = fit_baseline(read_applications(spark, data_dir), LOAN_FEATURES)
    report, rejection_counts = requests.read_once(
        lambda accepted_df: baseline.compare(accepted_df, "applied_on")
    )
    logger.info("requests left out, by reason: %s", rejection_counts)
    return report.index().select("period", "feature", "n_rows", "psi")


def serving_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests excluded from the drift metrics, by rejection reason."""
    return parse_requests(
        read_table(spark, data_dir, "scoring_requests"), LOAN_FEATURES
    ).left_out()


def importance_weighted_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's features by drift, weighted by their SHAP importance in the live model."""
    importance_df = shap_importance(
        spread(read_applications(spark, data_dir)), load_live_model(spark, data_dir)
    )
    return weight_by_importance(serving_drift(spark, data_dir), importance_df)
