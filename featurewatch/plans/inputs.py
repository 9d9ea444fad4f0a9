"""Input table readers and feature column definitions shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurewatch.functions.tree_shap import Ensemble
from featurewatch.incremental.versions import Versioning
from featurewatch.sources.models import load_model
from featurewatch.sources.tables import read_table

# Baseline snapshot dates. At monthly or quarterly grain they cover January through March.
BASELINE_DATES = ("2023-01-01", "2023-02-01", "2023-03-01")

# account_snapshots: one row per ingested version of a credit account snapshot.
ACCOUNT_AMOUNTS = (
    "balance",
    "income",
    "utilization",
    "interest_rate",
    "bureau_score",
    "credit_limit",
    "tenure_months",
    "days_overdue",
    "instant_payments",
)
ACCOUNT_CATEGORIES = (
    "product",
    "channel",
    "zone_code",
    "cindcd_active",
    "cindcd_person_type",
    "autopay",
)
ACCOUNT_FEATURES = (*ACCOUNT_AMOUNTS, *ACCOUNT_CATEGORIES)
ACCOUNT_DETAILS = ("employer", "postal_code", "opened_on", "remark")
ACCOUNT_IDENTIFIERS = ("snapshot_id", "loaded_at", "holder_id", "branch_id")
SNAPSHOT_VERSIONS = Versioning(id_col="snapshot_id", version_col="loaded_at")

# bureau_reports: every column except these identifiers and the date is a feature.
BUREAU_IDENTIFIERS = ("report_id", "holder_id")

# Features in loan_applications and in the scoring_requests payloads.
LOAN_FEATURES = (
    "debt_ratio",
    "credit_score",
    "monthly_income",
    "amount",
    "term_months",
    "installment",
    "late_payments",
    "age_years",
    "form_seconds",
    "contact_hour",
    "postal_digit",
    "form_version",
)
# The model in model_trees that scores live requests.
LIVE_MODEL = "boosted"


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table of credit account snapshots."""
    return read_table(spark, data_dir, "account_snapshots")


def split_snapshot_loads(df: DataFrame, cutoffs: Sequence[str]) -> dict[str, DataFrame]:
    """Split snapshots by ``loaded_at`` into loads keyed by ID: one before each cutoff date, then the remainder."""
    loads = {}
    for cutoff in cutoffs:
        is_before_cutoff = col("loaded_at") < lit(cutoff).cast(
            df.schema["loaded_at"].dataType
        )
        loads[f"before-{cutoff}"], df = df.filter(is_before_cutoff), df.filter(
            ~is_before_cutoff
        )
    return loads | {"latest": df}


def read_policy_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually defined bin boundaries for the account features."""
    return read_table(spark, data_dir, "split_sets")


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled loan applications."""
    return read_table(spark, data_dir, "loan_applications")


def load_live_model(spark: SparkSession, data_dir: str) -> Ensemble:
    """Load the stored model that scores live requests."""
    return load_model(
        read_table(spark, data_dir, "model_trees"), LIVE_MODEL, LOAN_FEATURES
    )
