"""Tests for TreeSHAP against brute-force Shapley values, and for validation of stored and fitted models."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop

from featurewatch.functions import tree_shap
from featurewatch.functions.tree_shap import Ensemble, Explainer, Leaf, Split
from featurewatch.operators import attribution
from featurewatch.plans import attribution as jobs
from featurewatch.plans.inputs import LOAN_FEATURES, read_applications
from featurewatch.sources import models
from featurewatch.sources.models import ModelError, load_model
from tests.support import INF, NAN, assert_rows, rows

TREES_SCHEMA = (
    "tree_id bigint, model_name string, tree_weight double, nodes array<struct<feature: string, threshold: double, "
    "missing_left: boolean, left_pos: int, right_pos: int, leaf_value: double, n_train: bigint>>"
)


def leaf(value, n_train):
    return (None, None, None, None, None, value, n_train)


NODES = [
    ("x0", 0.5, True, 1, 2, None, 100),
    leaf(10.0, 60),
    ("x1", 0.5, False, 3, 4, None, 40),
    leaf(20.0, 30),
    leaf(60.0, 10),
]


def expected_tree_value(tree, row, coalition, position=0):
    node = tree[position]
    if isinstance(node, Leaf):
        return np.array(node.values)
    left, right = (
        expected_tree_value(tree, row, coalition, child)
        for child in (node.left, node.right)
    )
    if node.feature not in coalition:
        return node.left_share * left + (1 - node.left_share) * right
    x = row[node.feature]
    return (
        left if (node.missing_left if math.isnan(x) else x <= node.threshold) else right
    )


def shapley_by_enumeration(model, row):
    n = len(row)
    coalitions = [
        frozenset(members)
        for size in range(n + 1)
        for members in combinations(range(n), size)
    ]
    payoffs = {
        subset: sum(expected_tree_value(tree, row, subset) for tree in model.trees)
        for subset in coalitions
    }
    return [
        sum(
            (payoffs[subset | {j}] - payoffs[subset])
            / (n * math.comb(n - 1, len(subset)))
            for subset in coalitions
            if j not in subset
        )
        for j in range(n)
    ]


def random_tree(rng, n_features, max_depth):
    nodes = []

    def build_subtree(remaining_depth):
        position = len(nodes)
        nodes.append(Leaf((rng.uniform(-1, 1), rng.random())))
        if remaining_depth and rng.random() < 0.85:
            condition = (
                rng.randrange(n_features),
                rng.choice([0.0, 1.0, 2.0, INF]),
                rng.random() < 0.5,
            )
            nodes[position] = Split(
                *condition,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
                rng.choice([0.0, 0.1, 0.5, 0.7, 1.0]),
            )
        return position

    build_subtree(max_depth)
    return tuple(nodes)


def area_under_roc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (
        (ranks[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.mark.parametrize(("seed", "n_rows"), [(1, 1), (2, 5), (3, 40)])
def test_shap_values_match_brute_force_enumeration(seed, n_rows):
    rng = random.Random(seed)
    model = Ensemble(
        tuple("abcdef"),
        tuple(random_tree(rng, 6, depth) for depth in (0, 1, 3, 7)),
        n_outputs=2,
    )
    data = [
        [rng.choice([-INF, 0.0, 0.5, 1.0, 3.0, INF, NAN]) for _ in range(6)]
        for _ in range(n_rows)
    ]
    shap = model.shap_values(np.array(data).T)
    scores = model.scores(np.array(data).T)
    np.testing.assert_allclose(
        shap.T, [shapley_by_enumeration(model, row) for row in data], atol=1e-12
    )
    np.testing.assert_allclose(
        scores.T,
        [
            sum(expected_tree_value(tree, row, range(6)) for tree in model.trees)
            for row in data
        ],
    )
    np.testing.assert_allclose(
        model.base_values()[:, None] + shap.sum(axis=1), scores, atol=1e-12
    )
    np.testing.assert_array_equal(
        model.output(1).shap_values(np.array(data).T), shap[1:]
    )


@pytest.mark.parametrize("room", [0, 10_000, 2**25], ids=["no tables", "some", "all"])
def test_lookup_tables_match_per_leaf_computation(monkeypatch, room):
    monkeypatch.setattr(tree_shap, "MAX_TABLE_BYTES", room)
    rng = random.Random(4)
    model = Ensemble(
        tuple("abcdef"),
        tuple(random_tree(rng, 6, depth % 9) for depth in range(27)),
        n_outputs=2,
    )
    values = np.array(
        [rng.choices([-INF, 0.0, 0.5, 1.0, 3.0, INF, NAN], k=200) for _ in range(6)]
    )
    np.testing.assert_allclose(
        Explainer(model).shap_values(values), model.shap_values(values), atol=1e-12
    )
    np.testing.assert_allclose(
        Explainer(model.output(1)).explain(values),
        model.output(1).explain(values),
        atol=1e-12,
    )


def test_shallow_tree_contributions_are_cached_across_batches(small_model, monkeypatch):
    explainer = Explainer(small_model)
    values = np.eye(3)
    first_result = explainer.explain(values)
    monkeypatch.setattr(
        tree_shap, "_path_credit", lambda *_: pytest.fail("a leaf is worked out again")
    )
    np.testing.assert_array_equal(
        explainer.explain(values[:, ::-1]), first_result[:, ::-1]
    )


@pytest.fixture(scope="module")
def small_model(table):
    return load_model(
        table(TREES_SCHEMA, [(1, "m", 1.0, NODES)]), "m", ["x0", "x1", "unused"]
    )


@pytest.fixture(scope="module")
def corners(table):
    return table(
        "id int, x0 int, x1 double, unused double",
        [(1, 0, 0.0, 5.0), (2, None, 1.0, 5.0), (3, 1, 0.0, None), (4, 1, NAN, 5.0)],
    )


def test_shap_values_and_ranking_match_hand_computed_example(small_model, corners):
    expected_by_id = {
        1: (10.0, -6.0, -2.0),
        2: (10.0, -14.0, 6.0),
        3: (20.0, 9.0, -7.0),
        4: (60.0, 21.0, 21.0),
    }
    expected = [
        (id_, feature, shap, 18.0, score)
        for id_, (score, *values) in expected_by_id.items()
        for feature, shap in zip(small_model.features, [*values, 0.0])
    ]
    assert_rows(attribution.shap_values(corners, small_model, ["id"]), expected)
    ranked = attribution.rank_by_shap(corners, {"m": small_model}).select(
        "feature", "mean_abs_shap", "place"
    )
    assert_rows(ranked, [("x0", 12.5, 1), ("x1", 9.0, 2), ("unused", 0.0, 3)])


def test_shallow_tree_importances_use_lookup_tables(small_model, corners):
    class LookupOnlyEnsemble(Ensemble):
        def shap_values(self, values):
            if self.trees:
                raise RuntimeError("a batch is explained leaf by leaf")
            return np.zeros((1, *values.shape))

    importances = attribution.mean_absolute_shap(
        corners, {"m": LookupOnlyEnsemble(*small_model)}
    )
    assert_rows(
        importances, [("m", "x0", 12.5), ("m", "x1", 9.0), ("m", "unused", 0.0)]
    )


def test_top_reasons_are_positive_and_break_ties_by_feature_name(small_model, corners):
    expected = [
        (2, 1, "x1", 1.0, 6.0),
        (3, 1, "x0", 1.0, 9.0),
        (4, 1, "x0", 1.0, 21.0),
        (4, 2, "x1", NAN, 21.0),
    ]
    assert_rows(attribution.top_reasons(corners, small_model, ["id"]), expected)


@pytest.mark.parametrize(
    ("position", "node", "complaint"),
    [
        (0, ("other", 0.5, True, 1, 2, None, 100), "not among the features"),
        (0, ("x0", NAN, True, 1, 2, None, 100), "threshold"),
        (0, ("x0", 0.5, True, 1, 9, None, 100), "outside the tree"),
        (0, ("x0", 0.5, True, 1, None, None, 100), "outside the tree"),
        (2, ("x1", 0.5, True, 0, 4, None, 40), "reached twice"),
        (2, leaf(1.0, 40), "cannot be reached"),
        (1, leaf(None, 60), "no finite value"),
        (1, leaf(1.0, None), "counts of training rows"),
        (1, None, "missing"),
    ],
)
def test_rejects_malformed_trees(table, position, node, complaint):
    nodes = [*NODES[:position], node, *NODES[position + 1 :]]
    with pytest.raises(ModelError, match=f"tree 7 of model 'm'.*{complaint}"):
        load_model(table(TREES_SCHEMA, [(7, "m", 1.0, nodes)]), "m", ["x0", "x1"])


def test_rejects_missing_oversized_and_mismatched_models(table, small_model, corners):
    trees = table(TREES_SCHEMA, [(1, "m", 1.0, NODES)])
    with pytest.raises(ModelError, match="no model named"):
        load_model(trees, "other", ["x0", "x1"])
    with pytest.raises(ValueError, match="no column named x1"):
        attribution.explain_rows(corners.drop("x1"), small_model)
    with pytest.raises(ModelError, match="too many"):
        load_model(trees, "m", ["x0", "x1"], max_nodes=4)


def test_trained_model_shap_values_are_additive(spark, data_dir):
    shap_pdf = jobs.trained_shap_values(spark, data_dir).toPandas()
    assert not shap_pdf.isna().any().any() and shap_pdf.base_value.nunique() == 1
    assert (shap_pdf[shap_pdf.feature == "form_version"].shap == 0).all()
    per_row = shap_pdf.groupby(
        ["application_id", "trained", "base_value", "score"], as_index=False
    ).shap.sum()
    per_row = per_row.merge(
        read_applications(spark, data_dir).toPandas(), validate="1:1", how="outer"
    )
    np.testing.assert_allclose(
        per_row.base_value + per_row.shap, per_row.score, atol=1e-9
    )
    assert (per_row.trained == per_row.defaulted.notna()).all()
    train_pdf = per_row[per_row.trained]
    assert train_pdf.score.mean() == pytest.approx(
        train_pdf.base_value.iloc[0], abs=1e-9
    )
    feature_aucs = [
        area_under_roc(
            train_pdf[name].dropna(), train_pdf.defaulted[train_pdf[name].notna()]
        )
        for name in LOAN_FEATURES
    ]
    assert area_under_roc(train_pdf.score, train_pdf.defaulted) >= max(
        max(feature_aucs), 1 - min(feature_aucs)
    )


def test_sampled_importances_are_within_sampling_error(spark, data_dir):
    abs_shap = F.abs("shap")
    exact_stats = (
        jobs.shap_values(spark, data_dir)
        .join(read_applications(spark, data_dir), "application_id")
        .groupBy("product", "feature")
        .agg(
            F.count("*"),
            avg(abs_shap),
            stddev_pop(abs_shap),
            F.max(abs_shap) - F.min(abs_shap),
        )
    )
    estimates = rows(jobs.sampled_shap_importance(spark, data_dir))
    for estimated_row, exact_row in zip(estimates, rows(exact_stats), strict=True):
        *key, population, n, estimate = estimated_row
        *exact_key, count, mean, stddev, value_range = exact_row
        assert (key, population) == (exact_key, count)
        assert (
            abs(estimate - mean)
            <= (
                0
                if n == population
                else 5 * stddev / math.sqrt(n) + 5 * value_range / n
            )
            + 1e-9
        )
