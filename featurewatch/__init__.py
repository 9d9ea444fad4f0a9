"""Feature profiling, drift monitoring, sampling and feature selection on Apache Spark."""

from featurewatch.functions.periods import date_coverage
from featurewatch.incremental.backfill import DriftBackfill
from featurewatch.incremental.catalogs import CurrentEntries, StoredEntries
from featurewatch.incremental.quantiles import CumulativeDeciles
from featurewatch.incremental.requests import StoredRequests
from featurewatch.incremental.selection import StoredSelection
from featurewatch.incremental.summaries import StoredDistribution, StoredProfile
from featurewatch.incremental.versions import Versioning
from featurewatch.operators.attribution import (
    class_shap_importance,
    class_shap_values,
    rank_by_shap,
    shap_importance,
    shap_values,
    top_reasons,
)
from featurewatch.operators.binning import (
    assign_bins,
    bin_ranges,
    quantile_splits,
    splits_by_feature,
)
from featurewatch.operators.catalog_entries import (
    EntryLayout,
    catalog_entries,
    entry_keys,
    look_up_entry,
)
from featurewatch.operators.catalog_fields import flatten_catalogs
from featurewatch.operators.catalog_report import analyse_catalogs
from featurewatch.operators.classes import ClassRules, ClassScheme
from featurewatch.operators.distributions import (
    baseline_distribution,
    period_distribution,
)
from featurewatch.operators.drift import fit_baseline, monitor_drift
from featurewatch.operators.drift_analysis import drift_episodes, top_classes
from featurewatch.operators.holdout import check_selection
from featurewatch.operators.information_value import measure_separation
from featurewatch.operators.moving_baselines import (
    period_over_period_drift,
    rolling_baseline_drift,
)
from featurewatch.operators.profile import (
    Profiler,
    monthly_null_rate,
    monthly_profile,
    profile_by_month,
)
from featurewatch.operators.psi import psi_by_class, psi_by_feature
from featurewatch.operators.ranking import best_first, rank_rows, top_k
from featurewatch.operators.records import (
    flatten_records,
    linear_projection,
    summarise,
    with_label,
)
from featurewatch.operators.requests import parse_requests
from featurewatch.operators.sampling import sample_size_by_group, sized_sample
from featurewatch.operators.surveys import (
    draw_requested_samples,
    requested_sample_sizes,
)
from featurewatch.session import build_session
from featurewatch.sources.models import from_mllib, load_model
from featurewatch.streaming.leaderboards import Leaderboards
from featurewatch.streaming.profiles import LiveProfile
from featurewatch.streaming.runner import start_stream
from featurewatch.streaming.samples import RunningSample
from featurewatch.streaming.selection_runs import RunStatuses
from featurewatch.streaming.serving import ExplainedScores, ServingDrift

__all__ = [
    "ClassRules",
    "ClassScheme",
    "CumulativeDeciles",
    "CurrentEntries",
    "DriftBackfill",
    "EntryLayout",
    "ExplainedScores",
    "Leaderboards",
    "LiveProfile",
    "Profiler",
    "RunStatuses",
    "RunningSample",
    "ServingDrift",
    "StoredDistribution",
    "StoredEntries",
    "StoredProfile",
    "StoredRequests",
    "StoredSelection",
    "Versioning",
    "analyse_catalogs",
    "assign_bins",
    "baseline_distribution",
    "best_first",
    "bin_ranges",
    "build_session",
    "catalog_entries",
    "check_selection",
    "class_shap_importance",
    "class_shap_values",
    "date_coverage",
    "draw_requested_samples",
    "drift_episodes",
    "entry_keys",
    "fit_baseline",
    "flatten_catalogs",
    "flatten_records",
    "from_mllib",
    "linear_projection",
    "load_model",
    "look_up_entry",
    "measure_separation",
    "monitor_drift",
    "monthly_null_rate",
    "monthly_profile",
    "parse_requests",
    "period_distribution",
    "period_over_period_drift",
    "profile_by_month",
    "psi_by_class",
    "psi_by_feature",
    "quantile_splits",
    "rank_by_shap",
    "rank_rows",
    "requested_sample_sizes",
    "rolling_baseline_drift",
    "sample_size_by_group",
    "shap_importance",
    "shap_values",
    "sized_sample",
    "splits_by_feature",
    "start_stream",
    "summarise",
    "top_classes",
    "top_k",
    "top_reasons",
    "with_label",
]
