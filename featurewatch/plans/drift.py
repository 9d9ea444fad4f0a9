"""Jobs that compute feature distributions and measure drift with the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from featurewatch.functions.columns import columns_except
from featurewatch.functions.periods import in_periods
from featurewatch.incremental.backfill import DriftBackfill
from featurewatch.incremental.summaries import StoredDistribution
from featurewatch.operators import (
    distributions,
    drift_analysis,
    moving_baselines,
    psi,
    restatement,
)
from featurewatch.operators.binning import (
    DEFAULT_RANK_ERROR,
    EXACT,
    quantile_splits,
    split_points,
)
from featurewatch.operators.classes import ClassScheme
from featurewatch.operators.drift import DriftReport, monitor_drift
from featurewatch.operators.joins import null_safe_join
from featurewatch.operators.ranking import rank_features
from featurewatch.plans.inputs import (
    ACCOUNT_AMOUNTS,
    ACCOUNT_CATEGORIES,
    ACCOUNT_FEATURES,
    BASELINE_DATES,
    BUREAU_IDENTIFIERS,
    SNAPSHOT_VERSIONS,
    read_policy_splits,
    split_snapshot_loads,
    read_snapshots,
)
from featurewatch.sources.scratch import scratch_folder
from featurewatch.sources.tables import read_table

TERM_COLUMNS = ("expected_share", "actual_share", "psi")


def orders_yearly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly PSI of order attributes against a 1995 baseline."""
    orders = read_table(spark, data_dir, "orders")
    features = ["o_totalprice", "o_orderpriority", "o_orderstatus"]
    report = monitor_drift(
        orders, "o_orderdate", features, ["1995-01-01"], grain="year"
    )
    return report.index().select("period", "feature", "psi")


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end drift job: fit exact deciles on the baseline, then compute daily PSI terms per class."""
    report = monitor_drift(
        read_snapshots(spark, data_dir), "ref_date", ACCOUNT_FEATURES, BASELINE_DATES
    )
    return report.terms().select(
        "period", "feature", "class_label", "n_rows", *TERM_COLUMNS
    )


def drift_monitor_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift job with approximate deciles (1% rank error), returning every bin with its bounds."""
    report = monitor_drift(
        read_snapshots(spark, data_dir),
        "ref_date",
        ACCOUNT_AMOUNTS,
        BASELINE_DATES,
        relative_error=DEFAULT_RANK_ERROR,
    )
    return report.terms_by_bin().select(
        "period", "feature", "bin", "lower_cut", "upper_cut", "n_rows", *TERM_COLUMNS
    )


def baseline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline distribution of all account features using the policy bins."""
    return _compute_baseline_distribution(spark, data_dir, ACCOUNT_FEATURES)


def baseline_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline distribution of the numeric account features using the policy bins."""
    return _compute_baseline_distribution(spark, data_dir, ACCOUNT_AMOUNTS)


def baseline_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline distribution of the categorical account features."""
    return _compute_baseline_distribution(spark, data_dir, ACCOUNT_CATEGORIES)


def period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of all account features per snapshot date."""
    return _compute_period_distribution(spark, data_dir, ACCOUNT_FEATURES)


def period_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the numeric account features per snapshot date using the policy bins."""
    return _compute_period_distribution(spark, data_dir, ACCOUNT_AMOUNTS)


def period_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the categorical account features per snapshot date."""
    return _compute_period_distribution(spark, data_dir, ACCOUNT_CATEGORIES)


def period_distribution_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily class counts as shares of the total across all days."""
    return _compute_period_distribution(
        spark, data_dir, ACCOUNT_FEATURES, denominator="global"
    )


def psi_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI term of each class, including new and vanished classes."""
    report = _build_policy_drift_report(spark, data_dir)
    return psi.psi_by_class(
        report.baseline_distribution(), report.period_distribution()
    )


def psi_by_class_unsmoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI terms for the classes observed each day; the term is null for classes not in the baseline."""
    report = _build_policy_drift_report(spark, data_dir)
    return psi.psi_by_class(
        report.baseline_distribution(), report.period_distribution(), missing="null"
    )


def psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of each account feature."""
    return psi.psi_by_feature(psi_by_class(spark, data_dir))


def drift_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten classes by PSI contribution, with their direction of change."""
    top_classes = drift_analysis.top_classes(
        _build_policy_drift_report(spark, data_dir).terms()
    )
    return top_classes.select(
        "period", "place", "feature", "class_label", *TERM_COLUMNS, "movement"
    )


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which an account feature's PSI was at or above the alert threshold."""
    monthly_psi = _build_policy_drift_report(spark, data_dir, grain="month").index()
    return drift_analysis.drift_episodes(monthly_psi).withColumnRenamed(
        "n_periods", "n_months"
    )


def wide_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bureau report features within each month by PSI against a Q1 2024 baseline."""
    bureau_df = read_table(spark, data_dir, "bureau_reports")
    features = columns_except(bureau_df, ["pulled_at", *BUREAU_IDENTIFIERS])
    report = monitor_drift(
        bureau_df,
        "pulled_at",
        features,
        ["2024-01-01", "2024-02-01", "2024-03-01"],
        grain="month",
    )
    return rank_features(
        report.index().select("period", "feature", "psi"), col("psi"), ["period"]
    )


def branch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's quarterly PSI against its own Q1 2023 baseline; null for branches that opened later."""
    quarterly_psi = _build_policy_drift_report(
        spark, data_dir, grain="quarter", by=["branch_id"]
    ).index()
    psi_or_null = when(col("n_baseline") > 0, col("psi")).alias("psi")
    return quarterly_psi.select("branch_id", "period", "feature", "n_rows", psi_or_null)


def product_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit decile boundaries on each product's baseline."""
    snapshots = read_snapshots(spark, data_dir)
    baseline = snapshots.filter(
        in_periods(snapshots, "ref_date", BASELINE_DATES, "month")
    )
    return split_points(
        quantile_splits(baseline, ACCOUNT_AMOUNTS, by=["product"], relative_error=EXACT)
    )


def product_drift_own_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly PSI using deciles fitted on its own baseline."""
    report = monitor_drift(
        read_snapshots(spark, data_dir),
        "ref_date",
        ACCOUNT_AMOUNTS,
        BASELINE_DATES,
        grain="month",
        by=["product"],
    )
    return null_safe_join(
        report.index(), report.splits(), ["product", "feature"]
    ).select(
        "product", "period", "feature", (size("splits") - 2).alias("n_cuts"), "psi"
    )


def high_cardinality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly PSI of employer and postal code, with counts of new and vanished values."""
    features = ["employer", "postal_code"]
    report = monitor_drift(
        read_snapshots(spark, data_dir),
        "ref_date",
        features,
        BASELINE_DATES,
        grain="month",
    )
    return report.index().drop("n_rows", "n_baseline")


def month_over_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's PSI against the previous month to detect sudden distribution shifts."""
    return moving_baselines.period_over_period_drift(
        read_snapshots(spark, data_dir),
        "ref_date",
        ACCOUNT_FEATURES,
        read_policy_splits(spark, data_dir),
    )


def rolling_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's PSI against the previous six months, using deciles fitted on that window."""
    return moving_baselines.rolling_baseline_drift(
        read_snapshots(spark, data_dir), "ref_date", ACCOUNT_AMOUNTS
    )


def restated_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's PSI as first reported and after applying all late-arriving and corrected snapshots."""
    return restatement.restated_drift(
        read_snapshots(spark, data_dir),
        "ref_date",
        ACCOUNT_FEATURES,
        BASELINE_DATES,
        read_policy_splits(spark, data_dir),
        id_col="snapshot_id",
        loaded_col="loaded_at",
    )


def distribution_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly distribution after merging three loads of new, late and corrected snapshots."""
    snapshots = read_snapshots(spark, data_dir)
    scheme = ClassScheme(
        snapshots, ACCOUNT_FEATURES, read_policy_splits(spark, data_dir)
    )
    path = scratch_folder(spark, "distribution")
    store = StoredDistribution(
        spark, path, scheme, "ref_date", grain="month", versioning=SNAPSHOT_VERSIONS
    )
    for load_id, load_df in split_snapshot_loads(
        snapshots, ["2024-01-01", "2024-07-01"]
    ).items():
        store.merge(load_df, load_id)
    return store.read()


def drift_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a monthly drift table for periods before 2024, then resume and finish it in a second run."""
    snapshots = read_snapshots(spark, data_dir)
    path = scratch_folder(spark, "backfill")
    for stop_before in (date(2024, 1, 1), None):
        backfill = DriftBackfill(
            spark, path, "ref_date", ACCOUNT_AMOUNTS, BASELINE_DATES
        )
        backfill.run(snapshots, stop_before)
    return backfill.read()


def _compute_baseline_distribution(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    snapshots = read_snapshots(spark, data_dir)
    splits = read_policy_splits(spark, data_dir)
    return distributions.baseline_distribution(
        snapshots, "ref_date", features, BASELINE_DATES, splits
    )


def _compute_period_distribution(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    denominator: str = "period",
) -> DataFrame:
    snapshots = read_snapshots(spark, data_dir)
    splits = read_policy_splits(spark, data_dir)
    return distributions.period_distribution(
        snapshots, "ref_date", features, splits, denominator=denominator
    )


def _build_policy_drift_report(
    spark: SparkSession, data_dir: str, grain: str = "day", by: Sequence[str] = ()
) -> DriftReport:
    snapshots = read_snapshots(spark, data_dir)
    splits = read_policy_splits(spark, data_dir)
    return monitor_drift(
        snapshots,
        "ref_date",
        ACCOUNT_FEATURES,
        BASELINE_DATES,
        splits,
        grain=grain,
        by=by,
    )
