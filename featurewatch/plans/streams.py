"""Streaming jobs that replay a table's history in three batches, stopping and restarting between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from featurewatch.incremental.base import StoredResult
from featurewatch.incremental.summaries import StoredDistribution
from featurewatch.operators.classes import ClassScheme
from featurewatch.plans.inputs import (
    ACCOUNT_FEATURES,
    LOAN_FEATURES,
    read_applications,
    load_live_model,
    read_policy_splits,
    read_snapshots,
)
from featurewatch.sources.scratch import scratch_folder
from featurewatch.sources.tables import read_table
from featurewatch.streaming.leaderboards import Leaderboards
from featurewatch.streaming.profiles import LiveProfile
from featurewatch.streaming.runner import replay_into
from featurewatch.streaming.samples import RunningSample
from featurewatch.streaming.selection_runs import RunStatuses
from featurewatch.streaming.serving import ExplainedScores, ServingDrift


def stream_period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily class distributions from a stream of snapshots."""
    df = read_snapshots(spark, data_dir).select(
        "loaded_at", "ref_date", *ACCOUNT_FEATURES
    )
    scheme = ClassScheme(df, ACCOUNT_FEATURES, read_policy_splits(spark, data_dir))
    return _replay_as_stream(
        df,
        _to_epoch_seconds("loaded_at"),
        lambda path: StoredDistribution(spark, path, scheme, "ref_date"),
    )


def stream_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly profile of the account features from a stream of snapshots."""
    df = read_snapshots(spark, data_dir).select(
        "loaded_at", "ref_date", *ACCOUNT_FEATURES
    )
    arrival = _to_epoch_seconds("loaded_at")
    profile_df = _replay_as_stream(
        df,
        arrival,
        lambda path: LiveProfile(spark, path, df, "ref_date", ACCOUNT_FEATURES),
    )
    return profile_df.select(
        "period", "feature", "mode_value", "mode_share", "null_pct"
    )


def stream_sized_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a random sample of the required size for each month from a stream of snapshots."""
    df = read_snapshots(spark, data_dir).select("snapshot_id", "ref_date", "loaded_at")
    return _replay_as_stream(
        df,
        _to_epoch_seconds("loaded_at"),
        lambda path: RunningSample(spark, path, "ref_date", ["snapshot_id"]),
    )


def stream_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily PSI of streamed scoring requests, handling retries and malformed payloads."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    baseline_df = read_applications(spark, data_dir)
    arrival = _to_epoch_seconds("received_at")
    return _replay_as_stream(
        requests_df,
        arrival,
        lambda path: ServingDrift(spark, path, baseline_df, LOAN_FEATURES),
    )


def stream_explained_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request once and report the feature that increases its risk the most."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    model = load_live_model(spark, data_dir)
    return _replay_as_stream(
        requests_df,
        _to_epoch_seconds("received_at"),
        lambda path: ExplainedScores(spark, path, model),
    )


def stream_catalog_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each catalog's level-18 top ten from a stream of out-of-order documents."""
    documents_df = read_table(spark, data_dir, "catalog_documents")
    return _replay_as_stream(
        documents_df, col("document_id"), lambda path: Leaderboards(spark, path)
    )


def stream_boruta_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the status of each feature selection run from a stream of trial logs."""
    trials_df = read_table(spark, data_dir, "importance_trials")
    return _replay_as_stream(
        trials_df, _to_epoch_seconds("logged_at"), lambda path: RunStatuses(spark, path)
    )


def _replay_as_stream(
    df: DataFrame, arrival: Column, result_factory: Callable[[str], StoredResult]
) -> DataFrame:
    return replay_into(
        df, arrival, result_factory, scratch_folder(df.sparkSession, "stream")
    ).read()


def _to_epoch_seconds(timestamp_col: str) -> Column:
    return unix_seconds(col(timestamp_col).cast("timestamp"))
