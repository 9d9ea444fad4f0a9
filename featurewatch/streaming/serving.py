"""Drift monitoring and score explanations for live scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from featurewatch.functions.periods import period_column
from featurewatch.functions.tree_shap import Ensemble
from featurewatch.incremental.baselines import load_or_fit_baseline
from featurewatch.incremental.requests import StoredRequests
from featurewatch.incremental.summaries import add_counts
from featurewatch.operators.attribution import with_reasons
from featurewatch.operators.classes import ClassRules
from featurewatch.operators.psi import stability_index
from featurewatch.sources.store import Load

# All payload features are numeric, regardless of their name prefix.
ALL_NUMERIC_RULES = ClassRules(categorical_prefixes=())


class ServingDrift(StoredRequests):
    """The daily population stability index (PSI) of scoring requests against the model's development data.

    The baseline is fitted and stored when ``path`` is first opened. A late-arriving request updates the
    day on which it was made.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        development_df: DataFrame,
        features: Sequence[str],
    ) -> None:
        super().__init__(spark, path, features)
        self._baseline = load_or_fit_baseline(
            self.store, development_df, features, rules=ALL_NUMERIC_RULES
        )

    def read(self) -> DataFrame:
        """Return the drift metrics: ``period``, ``feature``, ``n_rows`` and ``psi``."""
        return self.store.read("drift")

    def _merge(self, load: Load, batch_df: DataFrame) -> None:
        requests_df = self._admit(load, batch_df)
        period = col("period")
        batch_counts_df = self._baseline.scheme.count(
            requests_df, period_column(requests_df, "applied_on")
        )
        counts_df, _ = add_counts(self.store, "class_counts", batch_counts_df)
        psi_df = stability_index(
            load.replace("class_counts", counts_df, period), self._baseline.counts
        )
        load.replace(
            "drift", psi_df.select("period", "feature", "n_rows", "psi"), period
        )


class ExplainedScores(StoredRequests):
    """The score of each accepted request and the feature with the largest positive SHAP value."""

    def __init__(self, spark: SparkSession, path: str, model: Ensemble) -> None:
        super().__init__(spark, path, model.features)
        self._model = model

    def read(self) -> DataFrame:
        """Return ``request_id``, ``applied_on``, ``score``, ``top_feature`` and ``top_shap``.

        The last two are null if no feature increases the score.
        """
        return self.store.read("scores")

    def _merge(self, load: Load, batch_df: DataFrame) -> None:
        top_reason = get("reasons", 0)
        scores_df = with_reasons(self._admit(load, batch_df), self._model, 1).select(
            "request_id",
            "applied_on",
            "score",
            top_reason["feature"].alias("top_feature"),
            top_reason["shap"].alias("top_shap"),
        )
        load.append("scores", scores_df)
