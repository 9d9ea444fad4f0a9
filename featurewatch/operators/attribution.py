"""Tree ensemble scoring and SHAP feature attribution.

SHAP values are computed in batches within each partition. Only feature values are sent to Python workers,
and importances are partially aggregated within each task, which avoids shuffling the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    count,
    expr,
    get,
    lit,
    posexplode,
    struct,
    try_divide,
)

from featurewatch.functions import tree_shap
from featurewatch.functions.columns import (
    array_of,
    as_double,
    columns,
    constant,
    doubles,
    name_at,
    require_columns,
)
from featurewatch.functions.importance import COMPARED_DECIMALS, comparable, z_score
from featurewatch.functions.tree_shap import Ensemble, Explainer
from featurewatch.operators.ranking import rank_features

# Pickle the TreeSHAP module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_shap)


def score_column(df: DataFrame, model: Ensemble) -> Column:
    """Return a column with the model's score for each row of ``df``."""
    return get(_apply(df, _require_single_output(model), Explainer.scores), 0)


def explain_rows(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``shap`` (an array in the order of the model's features), ``base_value`` and ``score``."""
    explained = df.withColumn(
        "_explained", _apply(df, _require_single_output(model), Explainer.explain)
    )
    return explained.withColumns(
        {
            "shap": F.slice("_explained", 2, len(model.features)),
            "base_value": lit(float(model.base_values()[0])),
            "score": get("_explained", 0),
        }
    ).drop("_explained")


def shap_values(df: DataFrame, model: Ensemble, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per input row and feature: ``keep_cols``, ``feature``, ``shap``, ``base_value`` and ``score``.

    An input row's SHAP values sum to its score minus the base value.
    """
    return (
        explain_rows(df, model)
        .select(
            *columns(keep_cols),
            posexplode("shap").alias("_feature_no", "shap"),
            "base_value",
            "score",
        )
        .select(
            *columns(keep_cols),
            name_at(model.features, "_feature_no").alias("feature"),
            "shap",
            "base_value",
            "score",
        )
    )


def with_reasons(df: DataFrame, model: Ensemble, k: int) -> DataFrame:
    """Add ``score`` and ``reasons``, which lists up to ``k`` features with the largest positive SHAP values.

    Each reason is a struct of ``feature``, ``feature_value`` and ``shap``. Values are compared to 9 decimal places,
    with ties broken by feature name. Top-k selection runs inside the UDF, so it returns only ``k`` SHAP values per row.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    name_order, k = np.argsort(model.features), min(k, len(model.features))

    def score_with_top_k(explainer: Explainer, values: np.ndarray) -> np.ndarray:
        shap = explainer.shap_values(values)[0]
        top_indices = name_order[
            np.argsort(
                -shap[name_order].round(COMPARED_DECIMALS), axis=0, kind="stable"
            )[:k]
        ]
        return np.vstack(
            [
                explainer.scores(values),
                top_indices,
                np.take_along_axis(shap, top_indices, axis=0),
            ]
        )

    def build_reason(rank: int) -> Column:
        feature_index = get("_explained", rank).cast("int")
        return struct(
            name_at(model.features, feature_index).alias("feature"),
            get(doubles(model.features), feature_index).alias("feature_value"),
            get("_explained", k + rank).alias("shap"),
        )

    reasons = F.filter(
        array(*map(build_reason, range(1, k + 1))),
        lambda reason: comparable(reason["shap"]) > 0,
    )
    explained = df.withColumn(
        "_explained", _apply(df, _require_single_output(model), score_with_top_k)
    )
    return explained.withColumns(
        {"score": get("_explained", 0), "reasons": reasons}
    ).drop("_explained")


def top_reasons(
    df: DataFrame, model: Ensemble, keep_cols: Sequence[str], k: int = 3
) -> DataFrame:
    """Explode the output of :func:`with_reasons` to one row per reason, with its 1-based rank in ``place``."""
    return (
        with_reasons(df, model, k)
        .select(
            *columns(keep_cols), posexplode("reasons").alias("_position", "_reason")
        )
        .select(
            *columns(keep_cols), (F.col("_position") + 1).alias("place"), "_reason.*"
        )
    )


def shap_importance(df: DataFrame, model: Ensemble, *keys: Column | str) -> DataFrame:
    """Compute the mean signed and mean absolute SHAP value of each feature, grouped by ``keys``.

    Returns:
        The keys, ``feature``, ``n_rows``, ``mean_shap``, ``mean_abs_shap`` and ``importance_share``
        (the feature's fraction of the group's total ``mean_abs_shap``).
    """
    shap_array = _apply(
        df,
        _require_single_output(model),
        lambda explainer, values: explainer.shap_values(values)[0],
    )
    long_df = df.select(*keys, posexplode(shap_array).alias("_feature_no", "shap"))
    group_cols = columns(long_df.columns[:-2])
    total = F.sum("mean_abs_shap").over(Window.partitionBy(*group_cols))
    return (
        long_df.groupBy(*group_cols, "_feature_no")
        .agg(
            count("*").alias("n_rows"),
            avg("shap").alias("mean_shap"),
            avg(F.abs("shap")).alias("mean_abs_shap"),
        )
        .select(
            *group_cols,
            name_at(model.features, "_feature_no").alias("feature"),
            "n_rows",
            "mean_shap",
            "mean_abs_shap",
            coalesce(try_divide("mean_abs_shap", total), lit(0.0)).alias(
                "importance_share"
            ),
        )
    )


def mean_absolute_shap(df: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Compute ``mean_abs_shap`` per ``model_name`` and ``feature`` in one scan, averaging over rows and outputs."""
    input_cols = list(
        dict.fromkeys(
            feature for model in models.values() for feature in model.features
        )
    )
    require_columns(df, input_cols)
    explainers = {name: Explainer(model) for name, model in models.items()}

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, model in models.items():
                values = np.stack(
                    [
                        batch[input_cols.index(col)].to_numpy(zero_copy_only=False)
                        for col in model.features
                    ]
                )
                sums = (
                    np.abs(explainers[name].shap_values(values))
                    .mean(axis=0)
                    .sum(axis=1)
                )
                fields = [
                    [name] * len(sums),
                    list(model.features),
                    sums,
                    [len(batch)] * len(sums),
                ]
                yield pa.record_batch(
                    fields, names=["model_name", "feature", "total", "n_rows"]
                )

    return (
        df.selectExpr(
            *[f"{as_double(name)} AS input_{i}" for i, name in enumerate(input_cols)]
        )
        .mapInArrow(
            compute_partial_sums,
            "model_name string, feature string, total double, n_rows bigint",
        )
        .groupBy("model_name", "feature")
        .agg((F.sum("total") / F.sum("n_rows")).alias("mean_abs_shap"))
    )


def class_shap_values(
    df: DataFrame, models: Mapping[str, Ensemble], keep_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`shap_values` per ``class_label`` in one scan.

    Expects one model per class, all using the same features.
    """
    features = next((model.features for model in models.values()), ())
    explained = df.withColumns(
        {
            f"_class_{i}": _apply(df, model, Explainer.explain)
            for i, model in enumerate(models.values())
        }
    )
    by_class = array_of([f"_class_{i}" for i in range(len(models))], "array<double>")
    base_values = constant(
        [float(model.base_values()[0]) for model in models.values()], "array<double>"
    )
    return (
        explained.select(
            *columns(keep_cols), posexplode(by_class).alias("_class_no", "_explained")
        )
        .select(
            "*",
            posexplode(F.slice("_explained", 2, len(features))).alias(
                "_feature_no", "shap"
            ),
        )
        .select(
            *columns(keep_cols),
            name_at(list(models), "_class_no").alias("class_label"),
            name_at(features, "_feature_no").alias("feature"),
            "shap",
            get(base_values, "_class_no").alias("base_value"),
            get("_explained", 0).alias("score"),
        )
    )


def class_shap_importance(df: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Compute ``mean_abs_shap`` per ``class_label`` and ``feature``, with the cross-class mean in ``over_classes``."""
    by_class = mean_absolute_shap(df, models).withColumnRenamed(
        "model_name", "class_label"
    )
    return by_class.withColumn(
        "over_classes", avg("mean_abs_shap").over(Window.partitionBy("feature"))
    )


def rank_by_shap(df: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Rank each model's features by :func:`mean_absolute_shap`, adding ``z_score`` and the rank ``place``."""
    importance = F.col("mean_abs_shap")
    normalised = mean_absolute_shap(df, models).withColumn(
        "z_score", z_score(importance, Window.partitionBy("model_name"))
    )
    return rank_features(normalised, comparable(importance), ["model_name"])


def _apply(
    df: DataFrame,
    model: Ensemble,
    batch_fn: Callable[[Explainer, np.ndarray], np.ndarray],
) -> Column:
    """Run ``batch_fn`` as an Arrow UDF that returns one ``array<double>`` per row.

    ``batch_fn`` maps values of shape ``(n_features, n_rows)`` to results of shape ``(width, n_rows)``.
    """
    require_columns(df, model.features)
    explainer = Explainer(model)

    def process_batch(*features: pa.Array) -> pa.Array:
        results = batch_fn(
            explainer,
            np.stack([feature.to_numpy(zero_copy_only=False) for feature in features]),
        )
        width, n_rows = results.shape
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1, dtype=np.int32) * width, results.T.ravel()
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from duplicating it in filters.
    batch_udf = arrow_udf(process_batch, "array<double>").asNondeterministic()
    return batch_udf(*[expr(as_double(name)) for name in model.features])


def _require_single_output(model: Ensemble) -> Ensemble:
    if model.n_outputs != 1:
        raise ValueError(
            f"the model has {model.n_outputs} outputs; choose one with Ensemble.output"
        )
    return model
