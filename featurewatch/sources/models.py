"""Load tree ensembles from a table of stored trees or from a fitted MLlib model.

A *trees* table has one row per tree: ``tree_id``, ``model_name``, ``tree_weight`` and ``nodes``, an array
of (``feature``, ``threshold``, ``missing_left``, ``left_pos``, ``right_pos``, ``leaf_value``,
``n_train``) with the root first.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from types import SimpleNamespace

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from featurewatch.functions.tree_shap import MAX_PATH_FEATURES, Ensemble, Leaf, Split

# The model is sent to every task, where this many nodes take about 50 MB.
MAX_MODEL_NODES = 1_000_000
# MLlib only accepts finite numbers, so values are clipped to this magnitude. Missing values use a sentinel low
# enough that even a threshold halfway between it and the lowest value falls outside the clipped range.
LARGEST_VALUE = 1e300
MISSING_VALUE = -4 * LARGEST_VALUE


class ModelError(ValueError):
    """Raised when a model is missing, too large, malformed or incompatible with the given features."""


def load_model(
    trees_df: DataFrame,
    name: str,
    features: Sequence[str],
    max_nodes: int = MAX_MODEL_NODES,
) -> Ensemble:
    """Load a model by name from a trees table; see :func:`load_models`."""
    models = load_models(
        trees_df.filter(col("model_name") == name), features, max_nodes
    )
    if name not in models:
        raise ModelError(f"there is no model named {name!r}")
    return models[name]


def load_models(
    trees_df: DataFrame, features: Sequence[str], max_nodes: int = MAX_MODEL_NODES
) -> dict[str, Ensemble]:
    """Load all models in a trees table, keyed by name, validating their total size and every tree.

    Raises:
        ModelError: if a tree is not a valid full binary tree or splits on a column that is not in ``features``.
    """
    check_model_size(trees_df.agg(F.sum(size("nodes"))).first()[0] or 0, max_nodes)
    feature_index = {name: index for index, name in enumerate(features)}
    trees_by_model = defaultdict(list)
    for tree in sorted(
        trees_df.collect(), key=lambda tree: (tree.model_name, tree.tree_id)
    ):
        try:
            trees_by_model[tree.model_name].append(
                _parse_stored_tree(tree.nodes, tree.tree_weight, feature_index)
            )
        except ModelError as error:
            raise ModelError(
                f"tree {tree.tree_id} of model {tree.model_name!r}: {error}"
            ) from None
    return {
        name: Ensemble(tuple(features), tuple(trees))
        for name, trees in trees_by_model.items()
    }


def from_mllib(
    spark: SparkSession,
    model: Model,
    features: Sequence[str],
    max_nodes: int = MAX_MODEL_NODES,
) -> Ensemble:
    """Convert a fitted MLlib classifier to an ensemble over the features of its input vector.

    Boosted trees have a single output, the log odds. Random forests and single trees output one
    probability per class. Missing values go to the left child.
    """
    is_single_tree = isinstance(model, DecisionTreeClassificationModel)
    check_model_size(
        model.numNodes if is_single_tree else model.totalNumNodes, max_nodes
    )
    is_gbt = isinstance(model, GBTClassificationModel)
    if is_gbt:
        # MLlib's boosted trees sum to half the log odds.
        weights = [2 * weight for weight in model.treeWeights]
    elif isinstance(model, RandomForestClassificationModel):
        weights = [1 / model.getNumTrees] * model.getNumTrees
    else:
        weights = [1.0]

    java_trees = [model._java_obj] if is_single_tree else model._java_obj.trees()
    trees = tuple(
        _convert_fitted_tree(nodes, weight, is_gbt)
        for nodes, weight in zip(_fetch_tree_nodes(spark, java_trees), weights)
    )
    return Ensemble(tuple(features), trees, 1 if is_gbt else model.numClasses)


def _fetch_tree_nodes(
    spark: SparkSession, java_trees: Iterable
) -> Iterator[list[SimpleNamespace]]:
    """Fetch each tree's nodes as JSON in MLlib's persistence format, since PySpark does not expose them."""
    jackson = spark._jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper().registerModule(
        jackson.module.scala.DefaultScalaModule()
    )
    accessor = jackson.annotation.PropertyAccessor
    visibility = jackson.annotation.JsonAutoDetect.Visibility
    mapper.setVisibility(accessor.GETTER, visibility.NONE).setVisibility(
        accessor.FIELD, visibility.ANY
    )
    node_data = getattr(
        getattr(
            spark._jvm, "org.apache.spark.ml.tree.DecisionTreeModelReadWrite$NodeData$"
        ),
        "MODULE$",
    )
    for tree in java_trees:
        nodes_json = mapper.writeValueAsString(node_data.build(tree.rootNode(), 0)._1())
        yield sorted(
            json.loads(nodes_json, object_hook=lambda node: SimpleNamespace(**node)),
            key=lambda node: node.id,
        )


def check_model_size(n_nodes: int, max_nodes: int) -> None:
    if n_nodes > max_nodes:
        raise ModelError(
            f"{n_nodes} nodes are too many to send to every task; max_nodes is {max_nodes}"
        )


def _parse_stored_tree(
    nodes: Sequence[Row], weight: float, feature_index: dict[str, int]
) -> tuple[Split | Leaf, ...]:
    if not nodes or any(node is None for node in nodes):
        raise ModelError("nodes are missing")
    tree = tuple(
        _parse_stored_node(node, nodes, weight, feature_index) for node in nodes
    )
    visited, stack = set(), [(0, frozenset())]
    while stack:
        position, path_features = stack.pop()
        if position in visited:
            raise ModelError(f"node {position} is reached twice")
        if len(path_features) > MAX_PATH_FEATURES:
            raise ModelError(
                f"a path tests more than {MAX_PATH_FEATURES} different features"
            )
        visited.add(position)
        if isinstance(node := tree[position], Split):
            stack += [
                (child, path_features | {node.feature})
                for child in (node.left, node.right)
            ]
    if len(visited) < len(tree):
        raise ModelError("some nodes cannot be reached from the root")
    return tree


def _parse_stored_node(
    node: Row, nodes: Sequence[Row], weight: float, feature_index: dict[str, int]
) -> Split | Leaf:
    children = (node.left_pos, node.right_pos)
    if node.feature is None and children == (None, None):
        if node.leaf_value is None or not math.isfinite(weight * node.leaf_value):
            raise ModelError("a leaf has no finite value")
        return Leaf((weight * node.leaf_value,))
    if node.feature not in feature_index:
        raise ModelError(
            f"a split tests {node.feature!r}, which is not among the features"
        )
    if (
        node.threshold is None
        or math.isnan(node.threshold)
        or node.missing_left is None
    ):
        raise ModelError("a split lacks its threshold or its side for missing values")
    if not all(child is not None and 0 <= child < len(nodes) for child in children):
        raise ModelError("a split points outside the tree")
    counts = [nodes[child].n_train for child in children]
    if None in counts or min(counts) < 0 or sum(counts) == 0:
        raise ModelError("a split's children lack their counts of training rows")
    return Split(
        feature_index[node.feature],
        node.threshold,
        node.missing_left,
        *children,
        counts[0] / sum(counts),
    )


def _convert_fitted_tree(
    nodes: list[SimpleNamespace], weight: float, is_gbt: bool
) -> tuple[Split | Leaf, ...]:
    def convert_node(node: SimpleNamespace) -> Split | Leaf:
        if node.leftChild < 0 and is_gbt:
            return Leaf((weight * node.prediction,))
        if node.leftChild < 0:
            total = sum(node.impurityStats) or 1.0
            return Leaf(tuple(weight * count / total for count in node.impurityStats))
        if node.split.numCategories >= 0:
            raise ModelError("splits on categorical features are not supported")
        left = nodes[node.leftChild]
        right = nodes[node.rightChild]
        left_share = left.rawCount / (left.rawCount + right.rawCount)
        threshold = node.split.leftCategoriesOrThreshold[0]
        threshold = math.nan if threshold < -LARGEST_VALUE else threshold
        return Split(
            node.split.featureIndex, threshold, True, left.id, right.id, left_share
        )

    return tuple(map(convert_node, nodes))
