"""Jobs that compute sample sizes and draw samples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurewatch.operators import sampling, surveys
from featurewatch.plans.inputs import (
    ACCOUNT_FEATURES,
    read_policy_splits,
    read_snapshots,
)
from featurewatch.sources.scratch import pin
from featurewatch.sources.tables import read_table, row_location

logger = logging.getLogger(__name__)

# The (confidence level, margin of error) pairs available to planners, in percent.
PRECISIONS = ((90, 5), (95, 5), (99, 5), (95, 1))
SURVEY_COLUMNS = {
    "request_col": "survey_id",
    "by": ["branch_id"],
    "member_col": "holder_id",
}


def survey_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey request's sample size, or the reason it cannot be computed."""
    sizes = surveys.requested_sample_sizes(
        read_table(spark, data_dir, "survey_requests")
    )
    return sizes.select("survey_id", "status", "sample_size")


def sample_size_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of snapshots to audit per branch at each precision level."""
    sizes = sampling.sample_size_by_group(
        read_snapshots(spark, data_dir), ["branch_id"], PRECISIONS
    )
    return sizes.withColumn("margin", col("margin").cast("int"))


def sized_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a random sample of each branch's snapshots, sized for 95% confidence and a 5% margin of error."""
    population = pin(
        read_snapshots(spark, data_dir).select("branch_id", "snapshot_id").distinct()
    )
    return sampling.sized_sample(population, ["branch_id"], ["snapshot_id"])


def survey_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the account holders to contact for each survey, sizing the sample from the actual branch population."""
    result = surveys.draw_requested_samples(
        *_read_survey_tables(spark, data_dir), **SURVEY_COLUMNS
    )
    rejection_counts = dict(result.refused.groupBy("reason").count().collect())
    logger.info("surveys without a sample, by reason: %s", rejection_counts)
    return result.members


def surveys_without_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey requests that cannot be sampled, with the rejection reason."""
    return surveys.get_rejected_requests(
        *_read_survey_tables(spark, data_dir), **SURVEY_COLUMNS
    )


def sampled_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly class shares from a sample of the required size. Duplicate rows are sampled independently."""
    snapshots = read_snapshots(spark, data_dir).withColumn("address", row_location())
    splits = read_policy_splits(spark, data_dir)
    return sampling.sampled_distribution(
        snapshots, "ref_date", ACCOUNT_FEATURES, ["snapshot_id", "address"], splits
    )


def _read_survey_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "survey_requests"), read_snapshots(
        spark, data_dir
    )
