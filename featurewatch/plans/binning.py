"""Jobs that fit, describe and apply bin boundaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurewatch.incremental.quantiles import CumulativeDeciles
from featurewatch.operators import binning
from featurewatch.plans.inputs import (
    ACCOUNT_AMOUNTS,
    ACCOUNT_FEATURES,
    read_policy_splits,
    read_snapshots,
)
from featurewatch.sources.scratch import scratch_folder
from featurewatch.sources.tables import read_table


def quantile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile boundaries for every numeric account feature, within 1% rank error."""
    return binning.split_points(
        binning.quantile_splits(read_snapshots(spark, data_dir), ACCOUNT_FEATURES)
    )


def quantile_splits_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, reproducible decile boundaries for the bureau reports' numeric attributes."""
    reports_df = read_table(spark, data_dir, "bureau_reports")
    attribute_cols = [name for name in reports_df.columns if name.startswith("attr_")]
    return binning.split_points(
        binning.quantile_splits(
            reports_df, attribute_cols, relative_error=binning.EXACT
        )
    )


def bin_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, bounds and label of each bin defined by the policy splits."""
    return binning.bin_ranges(read_policy_splits(spark, data_dir))


def assign_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each snapshot's amounts with their bin indices under the policy splits."""
    binned_df = binning.assign_bins(
        read_snapshots(spark, data_dir),
        ACCOUNT_AMOUNTS,
        read_policy_splits(spark, data_dir),
    )
    return binned_df.select(
        "snapshot_id", "ref_date", *[f"{name}_bin" for name in ACCOUNT_AMOUNTS]
    )


def cumulative_splits_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate cumulative deciles by month, merging the 2024 snapshots into the stored 2023 sketches."""
    snapshots_df = read_snapshots(spark, data_dir)
    path = scratch_folder(spark, "cumulative-deciles")
    is_recent = col("ref_date") >= date(2024, 1, 1)
    for load_id, date_filter in {
        "before-2024": ~is_recent,
        "from-2024": is_recent,
    }.items():
        deciles = CumulativeDeciles(spark, path, "ref_date", ACCOUNT_AMOUNTS)
        deciles.merge(snapshots_df.filter(date_filter), load_id)
    return deciles.read()
