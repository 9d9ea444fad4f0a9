"""Jobs that score the loan applications with tree models and explain the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurewatch.functions.periods import filter_valid_dates, period_column
from featurewatch.operators import attribution, score_monitoring
from featurewatch.operators.sampling import sized_sample
from featurewatch.operators.training import (
    TrainingSet,
    boosted_trees,
    train_ensemble,
    train_per_class,
)
from featurewatch.plans.inputs import (
    BASELINE_DATES,
    LOAN_FEATURES,
    read_applications,
    load_live_model,
)
from featurewatch.sources.models import load_models
from featurewatch.sources.tables import read_table, spread

ID_COL = "application_id"


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every application's score and exact SHAP values with the live model."""
    return attribution.shap_values(
        spread(read_applications(spark, data_dir)),
        load_live_model(spark, data_dir),
        [ID_COL],
    )


def shap_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each application's risk score the most."""
    return attribution.top_reasons(
        spread(read_applications(spark, data_dir)),
        load_live_model(spark, data_dir),
        [ID_COL],
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's features by mean absolute SHAP value over all applications."""
    models = load_models(read_table(spark, data_dir, "model_trees"), LOAN_FEATURES)
    return attribution.rank_by_shap(spread(read_applications(spark, data_dir)), models)


def monthly_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly mean and mean absolute SHAP value for the live model."""
    dated_df = filter_valid_dates(
        spread(read_applications(spark, data_dir)), "applied_on"
    )
    return attribution.shap_importance(
        dated_df,
        load_live_model(spark, data_dir),
        period_column(dated_df, "applied_on", "month"),
    )


def sampled_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SHAP feature importance per product from a stratified sample of applications."""
    sample_df = sized_sample(read_applications(spark, data_dir), ["product"], [ID_COL])
    size_cols = ["population", "sample_size"]
    importance_df = attribution.shap_importance(
        sample_df, load_live_model(spark, data_dir), "product", *size_cols
    )
    return importance_df.select("product", "feature", *size_cols, "mean_abs_shap")


def trained_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the labelled applications, then compute scores and SHAP values for all applications."""
    applications_df = read_applications(spark, data_dir)
    training_set = TrainingSet.prepare(
        applications_df, "defaulted", LOAN_FEATURES, id_col=ID_COL, allow_missing=True
    )
    model = train_ensemble(training_set, boosted_trees(num_trees=20))
    flagged_df = spread(applications_df).withColumn(
        "trained", col("defaulted").isNotNull()
    )
    shap_df = attribution.shap_values(flagged_df, model, [ID_COL, "trained"])
    return shap_df.select(ID_COL, "feature", "trained", "shap", "base_value", "score")


def class_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 boosted trees per risk grade, then compute scores and SHAP values per application and grade."""
    applications_df = read_applications(spark, data_dir)
    training_set = TrainingSet.prepare(
        applications_df, "risk_grade", LOAN_FEATURES, id_col=ID_COL, allow_missing=True
    )
    models = train_per_class(training_set, boosted_trees(num_trees=100))
    flagged_df = spread(applications_df).withColumn(
        "trained", col("risk_grade").isNotNull()
    )
    shap_df = attribution.class_shap_values(flagged_df, models, [ID_COL, "trained"])
    return shap_df.select(
        ID_COL, "class_label", "feature", "trained", "shap", "base_value", "score"
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean score and PSI for each stored model."""
    models = load_models(read_table(spark, data_dir, "model_trees"), LOAN_FEATURES)
    return score_monitoring.score_drift(
        read_applications(spark, data_dir), "applied_on", models, BASELINE_DATES
    )
