"""DuckDB reference queries for the attribution jobs, with Shapley values summed over all coalitions."""

from __future__ import annotations

from featurewatch.plans import common_sql as sql
from featurewatch.plans.inputs import LIVE_MODEL, LOAN_FEATURES

LIVE_TREES = f"FROM model_trees WHERE model_name = '{LIVE_MODEL}'"


def build_shap_ctes(source_sql: str, id_col: str, trees_sql: str) -> str:
    """Build a WITH clause defining ``scores`` (per model and ``id``) and ``explained`` (also per feature)."""
    return f"""
    WITH RECURSIVE walk AS (
        SELECT model_name, tree_id, tree_weight, nodes, 0 AS leaf, []::STRUCT(parent INT, child INT)[] AS path
        FROM ({trees_sql})
        UNION ALL
        SELECT model_name, tree_id, tree_weight, nodes, child, list_append(path, {{parent: leaf, child: child}})
        FROM (SELECT *, unnest([nodes[leaf + 1].left_pos, nodes[leaf + 1].right_pos]) AS child FROM walk)
        WHERE child IS NOT NULL),
    leaves AS MATERIALIZED (
        SELECT *, tree_weight * nodes[leaf + 1].leaf_value AS worth FROM walk WHERE nodes[leaf + 1].feature IS NULL),
    -- The splits on the way to each leaf, with the part of the training rows that went that way.
    tests AS MATERIALIZED (
        SELECT tree_id, leaf, node, node.feature AS feature, step.child = node.left_pos AS went_left,
            nodes[step.child + 1].n_train
                / (nodes[node.left_pos + 1].n_train + nodes[node.right_pos + 1].n_train) AS part
        FROM (SELECT *, nodes[step.parent + 1] AS node FROM (SELECT *, unnest(path) AS step FROM leaves))),
    -- Each leaf is a game among the d features on its path. Sets of them are written as sums of flags.
    players AS MATERIALIZED (
        SELECT tree_id, leaf, feature, product(part) AS part, count(*) OVER (PARTITION BY tree_id, leaf) AS d,
            1 << (row_number() OVER (PARTITION BY tree_id, leaf ORDER BY feature) - 1) AS flag
        FROM tests GROUP BY tree_id, leaf, feature),
    inputs AS MATERIALIZED ({sql.unpivot_features(f"SELECT *, {id_col} AS id FROM ({source_sql})", ["id"], LOAN_FEATURES)}),
    failures AS MATERIALIZED (
        SELECT id, tree_id, leaf, bit_or(if(went_left = goes_left, 0, flag)) AS failed
        FROM (
            SELECT *, if(number IS NULL OR isnan(number), node.missing_left, number <= node.threshold) AS goes_left
            FROM inputs JOIN tests USING (feature) JOIN players USING (tree_id, leaf, feature))
        GROUP BY ALL),
    bases AS (
        SELECT model_name, sum(worth * coalesce(part, 1)) AS base_value,
            coalesce(sum(worth) FILTER (leaf = 0), 0) AS stumps
        FROM leaves
        LEFT JOIN (SELECT tree_id, leaf, product(part) AS part FROM players GROUP BY ALL) USING (tree_id, leaf)
        GROUP BY model_name),
    scores AS MATERIALIZED (
        SELECT model_name, id, base_value, stumps + sum(worth) AS score
        FROM failures JOIN leaves USING (tree_id, leaf) JOIN bases USING (model_name) WHERE failed = 0
        GROUP BY model_name, id, base_value, stumps),
    -- How much of a row reaches the leaf, for every set of known features.
    games AS (
        SELECT tree_id, leaf, failed, known,
            product(CASE WHEN known & flag = 0 THEN part WHEN failed & flag = 0 THEN 1 ELSE 0 END) AS reach
        FROM (SELECT DISTINCT tree_id, leaf, failed FROM failures)
        JOIN (SELECT *, unnest(range(1 << d)) AS known FROM players) USING (tree_id, leaf) GROUP BY ALL),
    -- Shapley's formula: a coalition of s others weighs s! (d - s - 1)! / d!.
    credits AS (
        SELECT tree_id, leaf, failed, feature,
            sum(if(known & flag = 0, -reach, reach) * gamma(bit_count(known & ~flag) + 1)
                * gamma(d - bit_count(known & ~flag)) / gamma(d + 1)) AS credit
        FROM games JOIN players USING (tree_id, leaf) GROUP BY ALL),
    summed AS (
        SELECT model_name, id, feature, sum(worth * credit) AS shap
        FROM failures JOIN credits USING (tree_id, leaf, failed) JOIN leaves USING (tree_id, leaf) GROUP BY ALL),
    explained AS (
        SELECT model_name, id, feature, number, coalesce(shap, 0) AS shap, base_value, score
        FROM scores JOIN inputs USING (id) LEFT JOIN summed USING (model_name, id, feature))"""


_LIVE_MODEL_CTES = build_shap_ctes(
    "FROM loan_applications", "application_id", LIVE_TREES
)
_ALL_MODELS_CTES = build_shap_ctes(
    "FROM loan_applications", "application_id", "FROM model_trees"
)
_APPLICATION_MONTHS = f"SELECT application_id AS id, period FROM ({sql.with_period('FROM loan_applications', 'applied_on')})"

SHAP_VALUES = f"{_LIVE_MODEL_CTES} SELECT id AS application_id, feature, shap, base_value, score FROM explained"

SHAP_TOP_REASONS = f"""{_LIVE_MODEL_CTES}
SELECT id AS application_id, row_number() OVER (PARTITION BY id ORDER BY round(shap, 9) DESC, feature)::INT AS place,
    feature, number AS feature_value, shap
FROM explained WHERE round(shap, 9) > 0 QUALIFY place <= 3"""

SHAP_IMPORTANCE = f"""{_ALL_MODELS_CTES}
SELECT *,
    coalesce((mean_abs_shap - avg(mean_abs_shap) OVER model)
        / nullif(stddev_pop(mean_abs_shap) OVER model, 0), 0) AS z_score,
    row_number() OVER (PARTITION BY model_name ORDER BY round(mean_abs_shap, 9) DESC, feature)::INT AS place
FROM (SELECT model_name, feature, avg(abs(shap)) AS mean_abs_shap FROM explained GROUP BY ALL)
WINDOW model AS (PARTITION BY model_name)"""

MONTHLY_SHAP_IMPORTANCE = f"""{_LIVE_MODEL_CTES}
SELECT period, feature, count(*) AS n_rows, avg(shap) AS mean_shap, avg(abs(shap)) AS mean_abs_shap,
    coalesce(mean_abs_shap / nullif(sum(mean_abs_shap) OVER (PARTITION BY period), 0), 0) AS importance_share
FROM explained JOIN ({_APPLICATION_MONTHS}) USING (id) GROUP BY period, feature"""

_SCORE_TERMS = sql.fitted_psi_terms(
    "FROM dated_scores", sql.BASELINE_MONTHS, ["model_name"]
)
SCORE_DRIFT = f"""{_ALL_MODELS_CTES},
dated_scores AS MATERIALIZED (
    SELECT model_name, period, 'score' AS feature, round(score, 9) AS number, NULL::VARCHAR AS category
    FROM scores JOIN ({_APPLICATION_MONTHS}) USING (id))
SELECT model_name, period, n_rows, mean_score, psi
FROM ({sql.index(_SCORE_TERMS, ["model_name", "period"])})
JOIN (SELECT model_name, period, avg(number) AS mean_score FROM dated_scores GROUP BY ALL) USING (model_name, period)"""
