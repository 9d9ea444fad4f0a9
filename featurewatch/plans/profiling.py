"""Jobs that compute monthly column profiles: mode, concentration and null rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurewatch.incremental.summaries import StoredProfile
from featurewatch.operators import profile
from featurewatch.operators.drift import monitor_drift
from featurewatch.plans.inputs import (
    ACCOUNT_DETAILS,
    ACCOUNT_FEATURES,
    ACCOUNT_IDENTIFIERS,
    BASELINE_DATES,
    BUREAU_IDENTIFIERS,
    SNAPSHOT_VERSIONS,
    read_policy_splits,
    split_snapshot_loads,
    read_snapshots,
)
from featurewatch.sources.scratch import scratch_folder
from featurewatch.sources.tables import read_table

PROFILE_COLUMNS = ("mode_value", "mode_share", "null_pct")


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mode, mode share and null rate of each account column."""
    profile_df = profile.monthly_profile(
        read_snapshots(spark, data_dir), "ref_date", ACCOUNT_IDENTIFIERS
    )
    return profile_df.select("period", "feature", *PROFILE_COLUMNS)


def monthly_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly null rate of each bureau report column."""
    return profile.monthly_null_rate(
        read_table(spark, data_dir, "bureau_reports"), "pulled_at", BUREAU_IDENTIFIERS
    )


def monthly_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mode of each bureau report column."""
    bureau_df = read_table(spark, data_dir, "bureau_reports")
    profile_df = profile.monthly_profile(bureau_df, "pulled_at", BUREAU_IDENTIFIERS)
    return profile_df.select(
        "period", "feature", "mode_value", "mode_count", "mode_share"
    )


def monthly_mode_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly mode of employer, postal code and remark, with error bounded by 0.1% of the rows."""
    features = ["employer", "postal_code", "remark"]
    return profile.approximate_monthly_mode(
        read_snapshots(spark, data_dir), "ref_date", features
    )


def branch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly profiles per branch to detect branches that send constant or missing values."""
    snapshots = read_snapshots(spark, data_dir)
    profile_df = profile.profile_by_month(
        snapshots, "ref_date", [*ACCOUNT_FEATURES, *ACCOUNT_DETAILS], by=["branch_id"]
    )
    return profile_df.select(
        "branch_id", "period", "feature", "n_rows", *PROFILE_COLUMNS
    )


def profile_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly profile after upserting a second load of new, corrected and re-dated snapshots."""
    snapshots = read_snapshots(spark, data_dir)
    profiler = profile.Profiler(snapshots, [*ACCOUNT_FEATURES, *ACCOUNT_DETAILS])
    store = StoredProfile(
        spark,
        scratch_folder(spark, "profile"),
        profiler,
        "ref_date",
        versioning=SNAPSHOT_VERSIONS,
    )
    for load_id, load_df in split_snapshot_loads(snapshots, ["2024-07-01"]).items():
        store.merge(load_df, load_id)
    return store.read().select("period", "feature", "n_rows", *PROFILE_COLUMNS)


def feature_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account feature's maximum null rate, mode share and PSI, and the month in which each occurred."""
    snapshots = read_snapshots(spark, data_dir)
    splits = read_policy_splits(spark, data_dir)
    report = monitor_drift(
        snapshots, "ref_date", ACCOUNT_FEATURES, BASELINE_DATES, splits, grain="month"
    )
    return profile.feature_health(
        profile.profile_by_month(snapshots, "ref_date", ACCOUNT_FEATURES),
        report.index(),
    )
