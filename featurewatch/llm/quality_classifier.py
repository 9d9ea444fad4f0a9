"""Text quality classifier trained by positive-unlabelled (PU) learning, with no labelled negatives.

Trusted texts are the positives; unlabelled texts are a mixture of positives and negatives. Given the class prior
(the positive fraction), the negative risk is the risk on the mixture minus the prior times the risk on trusted
texts. A model can overfit by driving this difference below zero, so a non-negative correction is applied (Kiryo,
Niu, du Plessis and Sugiyama, 2017). The prior is estimated from the scores of all texts by best-bin estimation
(Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from featurewatch.functions.columns import column, constant
from featurewatch.llm.expressions import sigmoid
from featurewatch.llm.frames import bounded_sample, materialize
from featurewatch.llm.text_features import N_FEATURES, text_features

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.3
SCORE_BINS = 1000
# Z-score for a bound that holds across all bins simultaneously with about 95% confidence.
CONFIDENCE_Z = 4.0
PRIOR_ESTIMATES = 2
STEPS, LEARNING_RATE, PENALTY = 400, 0.1, 0.02


class QualityModel(NamedTuple):
    """A logistic regression model over :func:`text_features`, with the class prior used to train it."""

    weights: list[float]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that a full text belongs to the trusted class. Null is scored as empty text."""
        return _score(self, text_features(text))


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    text_col: str = "text",
    prior: float | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a PU classifier on ``trusted`` (positive) and ``unlabelled`` texts.

    Weights are fitted on at most ``max_rows`` texts from each input, sampled by text hash. If ``prior`` is not
    given, it is estimated from all texts. Texts are deduplicated so that a heavily repeated one is not learned
    as a class. If either input is empty, the returned model scores every text 0.5.
    """
    feature_dfs = [_distinct_features(df, text_col) for df in (trusted, unlabelled)]
    samples = [bounded_sample(df, "draw", max_rows).toArrow() for df in feature_dfs]
    if not all(map(len, samples)):
        return QualityModel([0.0] * N_FEATURES, 0.0, 0.5)
    if prior is None:
        prior = 0.5
        # Score each fold with a model trained on the other, so that overfitting cannot bias the prior downwards.
        folds = [
            [
                _collect_feature_matrix(sample.filter(pc.field("half") == fold))
                for sample in samples
            ]
            for fold in (0, 1)
        ]
        for _ in range(PRIOR_ESTIMATES if all(map(len, folds[0] + folds[1])) else 0):
            model0_score, model1_score = (
                _score(minimise_risk(*fold, prior), col("features")) for fold in folds
            )
            score = when(col("half") == 1, model0_score).otherwise(model1_score)
            prior = estimate_prior(*[_histogram(df, score) for df in feature_dfs])
    return minimise_risk(*map(_collect_feature_matrix, samples), prior)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= min_score``, else 0). No rows are dropped."""
    scored_df = docs.withColumn("score", model.score(column(text_col)))
    return scored_df.withColumn("predicted", (col("score") >= min_score).cast("int"))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior from the trusted and unlabelled score histograms.

    Above a threshold that only positives reach, the unlabelled tail fraction is the prior times the trusted tail
    fraction. The ratio is biased upwards at lower thresholds and noisy at higher ones, so the threshold with the
    lowest upper confidence bound is used.
    """
    trusted_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)
    )
    cutoffs = np.flatnonzero(trusted_tail)
    upper_bounds = _wilson_bound(
        unlabelled_tail[cutoffs], unlabelled.sum(), CONFIDENCE_Z
    )
    best_cutoff = cutoffs[
        np.argmin(
            upper_bounds
            / _wilson_bound(trusted_tail[cutoffs], trusted.sum(), -CONFIDENCE_Z)
        )
    ]
    return min(float(unlabelled_tail[best_cutoff] / trusted_tail[best_cutoff]), 1.0)


def _wilson_bound(proportion: np.ndarray, n: float, z: float) -> np.ndarray:
    return (
        proportion * n
        + z * z / 2
        + z * np.sqrt(proportion * (1 - proportion) * n + z * z / 4)
    ) / (n + z * z)


def minimise_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative PU risk with Adam, using logistic loss and a small L2 penalty."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.01
    x_trusted, x_unlabelled = (
        np.column_stack([(x - mean) / scale, np.ones(len(x))])
        for x in (trusted, unlabelled)
    )
    l2_penalty = np.append(np.full(N_FEATURES, PENALTY / len(x_trusted)), 0)
    weights, first_moment, second_moment = np.zeros((3, N_FEATURES + 1))
    for step in range(1, STEPS + 1):
        trusted_neg_loss = _logistic_loss(x_trusted, weights, -1)
        unlabelled_neg_loss = _logistic_loss(x_unlabelled, weights, -1)
        gradient = unlabelled_neg_loss.slope - prior * trusted_neg_loss.slope
        if unlabelled_neg_loss.value >= prior * trusted_neg_loss.value:
            gradient += (
                prior * _logistic_loss(x_trusted, weights, 1).slope
                + l2_penalty * weights
            )
        else:
            # A negative-class risk below zero indicates overfitting, so do gradient ascent on that term only.
            gradient = -gradient
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / STEPS) * direction
    unscaled_weights = weights[:-1] / scale
    return QualityModel(
        unscaled_weights.tolist(), float(weights[-1] - unscaled_weights @ mean), prior
    )


class _Loss(NamedTuple):
    value: float
    slope: np.ndarray


def _logistic_loss(features: np.ndarray, weights: np.ndarray, label: int) -> _Loss:
    """Return the mean logistic loss and its gradient when every row is assigned ``label`` (1 or -1)."""
    losses = np.logaddexp(0, -label * (features @ weights))
    return _Loss(losses.mean(), label * np.expm1(-losses) @ features / len(features))


def _distinct_features(df: DataFrame, text_col: str) -> DataFrame:
    features_df = df.select(
        xxhash64(column(text_col)).alias("draw"),
        text_features(column(text_col)).alias("features"),
    )
    return materialize(features_df.dropDuplicates(["draw"])).withColumn(
        "half", pmod("draw", 2)
    )


def _collect_feature_matrix(sample: pa.Table) -> np.ndarray:
    values = sample["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, N_FEATURES).astype(float)


def _score(model: QualityModel, features: Column) -> Column:
    terms = zip_with(
        features,
        constant(model.weights, "array<double>"),
        lambda value, weight: value * weight,
    )
    return sigmoid(aggregate(terms, lit(model.bias), lambda acc, x: acc + x))


def _histogram(df: DataFrame, score: Column) -> np.ndarray:
    bins, counts = zip(*df.groupBy(floor(score * SCORE_BINS)).count().collect())
    return np.bincount(bins, counts, SCORE_BINS + 1)
