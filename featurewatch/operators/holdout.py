"""Validate a feature selection on a holdout set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from featurewatch.functions.columns import column, columns
from featurewatch.functions.randomness import derived_seed, ticket
from featurewatch.operators.attribution import score_column
from featurewatch.operators.boruta import Boruta, Selection
from featurewatch.operators.ranking import rank_rows
from featurewatch.operators.training import TrainingSet, train_ensemble, training_label
from featurewatch.sources.scratch import pin


@dataclass(frozen=True)
class HoldoutCheck:
    """The result of :func:`check_selection`.

    Attributes:
        scores: each row's id, ``held_out`` flag, and scores from the all-feature and confirmed-feature models.
        auc_all, auc_confirmed: each model's ROC AUC on the holdout set; None where undefined.
    """

    selection: Selection
    scores: DataFrame
    auc_all: float | None
    auc_confirmed: float | None


def check_selection(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    id_col: str,
    *,
    held_out_share: float = 0.3,
    boruta: Boruta | None = None,
) -> HoldoutCheck:
    """Select features on a training split, then compare holdout AUC for the confirmed features and all features.

    The label must be 0/1 or boolean. Only rows with a label and finite features are used, and exactly
    ``held_out_share`` of them, rounded up, are held out. Both models use the same learner as the selection.
    """
    if not 0 < held_out_share < 1:
        raise ValueError(
            f"held_out_share must lie between 0 and 1, not {held_out_share}"
        )
    boruta, row_id, label = boruta or Boruta(), column(id_col), column(label_col)
    valid_df = df.filter(training_label(df, label_col, features).isNotNull())
    valid_df = valid_df.select(
        row_id, label.cast("boolean").alias(label_col), *columns(features)
    )
    ranked_df = rank_rows(
        valid_df, [ticket(derived_seed(boruta.seed, "holdout"), row_id), row_id]
    )
    split_df = ranked_df.withColumn(
        "held_out",
        col("place") <= math.ceil(ranked_df.count() * Fraction(str(held_out_share))),
    )

    training = TrainingSet.prepare(
        split_df.filter("NOT held_out"),
        label_col,
        features,
        id_col=id_col,
        seed=boruta.seed,
    )
    selection = boruta.select(training)

    def fit_and_score(feature_subset: Sequence[str]) -> Column:
        if not feature_subset:
            return lit(None).cast("double")
        if len(training.classes) < 2:
            return lit(float(training.classes == ("true",)))
        model = train_ensemble(training, boruta.learner, boruta.seed, feature_subset)
        return score_column(split_df, model.output(model.n_outputs - 1))

    scores = {
        "score_all": fit_and_score(features),
        "score_confirmed": fit_and_score(selection.confirmed),
    }
    scored_df = pin(
        split_df.withColumns(scores).select(row_id, label, "held_out", *scores)
    )
    aucs = [
        area_under_roc(scored_df.filter("held_out"), name, label, id_col)
        for name in scores
    ]
    return HoldoutCheck(selection, scored_df.drop(label), *aucs)


def area_under_roc(
    df: DataFrame, score_col: str, is_positive: Column, id_col: str
) -> float | None:
    """Compute exact ROC AUC from the positives' mean rank (ties count half); None unless both classes have scores."""
    scored_df = (
        df.select(column(id_col), column(score_col), is_positive)
        .toDF("id", "score", "positive")
        .dropna()
    )
    by_score = rank_rows(scored_df, [col("score"), col("id")]).groupBy("score")
    by_score = by_score.agg(
        count("*").alias("n"),
        count_if("positive").alias("hits"),
        avg("place").alias("rank"),
    )
    n, n_pos, rank_sum = by_score.agg(
        F.sum("n"), F.sum("hits"), F.sum(col("hits") * col("rank"))
    ).first()
    return (
        (rank_sum / n_pos - (n_pos + 1) / 2) / (n - n_pos)
        if n_pos and n_pos < n
        else None
    )
