"""DuckDB SQL equivalents of the importance-log jobs."""

_DISTINCT_LOG_ROWS = "SELECT DISTINCT run_id, trial, feature, is_shadow, importance FROM importance_trials"

BORUTA_DECISIONS = f"""
WITH lines AS (FROM ({_DISTINCT_LOG_ROWS}) WHERE NOT isnan(importance)),
features AS (
    SELECT run_id, feature, count(*) OVER (PARTITION BY run_id) AS m
    FROM importance_trials WHERE NOT is_shadow GROUP BY run_id, feature),
best AS (SELECT run_id, trial, max(importance) AS best_shadow FROM lines WHERE is_shadow GROUP BY ALL),
running AS (
    SELECT run_id, feature, trial, count(*) OVER so_far AS t,
        sum((importance > best_shadow)::INT) OVER so_far::BIGINT AS h
    FROM lines JOIN best USING (run_id, trial) WHERE NOT is_shadow
    WINDOW so_far AS (PARTITION BY run_id, feature ORDER BY trial)),
chances AS (
    SELECT *, [exp(lgamma(t + 1) - lgamma(k + 1) - lgamma(t - k + 1) - t * ln(2)) FOR k IN range(t + 1)] AS p
    FROM running),
tested AS (
    SELECT *, CASE WHEN list_sum(p[h + 1:]) < 0.05 / m THEN 'confirmed'
        WHEN list_sum(p[:h + 1]) < 0.05 / m THEN 'rejected'
        ELSE 'tentative' END AS status
    FROM features LEFT JOIN chances USING (run_id, feature))
SELECT run_id, feature, status, if(status = 'tentative', NULL, trial) AS decided_at,
    coalesce(t, 0)::INT AS trials, coalesce(h, 0)::INT AS hits
FROM tested QUALIFY row_number() OVER (PARTITION BY run_id, feature ORDER BY decided_at NULLS LAST, trial DESC) = 1"""

BORUTA_PROGRESS = f"""
SELECT run_id, trial, count(*) FILTER (status = 'confirmed' AND decided_at <= trial)::INT AS n_confirmed,
    count(feature) FILTER (decided_at IS NULL OR decided_at > trial)::INT AS n_tentative,
    count(*) FILTER (status = 'rejected' AND decided_at <= trial)::INT AS n_rejected
FROM (SELECT DISTINCT run_id, trial FROM importance_trials) LEFT JOIN ({BORUTA_DECISIONS}) USING (run_id)
GROUP BY run_id, trial"""

RUN_STATUS = f"""
SELECT run_id, trial AS last_trial, count(*) OVER run::INT AS n_trials, n_confirmed, n_tentative, n_rejected
FROM ({BORUTA_PROGRESS}) WINDOW run AS (PARTITION BY run_id) QUALIFY trial = max(trial) OVER run"""

SELECTION_STABILITY = f"""
SELECT feature, count(*) AS n_runs, count(*) FILTER (status = 'confirmed') AS n_confirmed,
    count(*) FILTER (status = 'tentative') AS n_tentative, count(*) FILTER (status = 'rejected') AS n_rejected,
    n_confirmed / n_runs AS confirmed_share, avg(trials) FILTER (status <> 'tentative') AS mean_trials
FROM ({BORUTA_DECISIONS}) GROUP BY feature"""

IMPORTANCE_SPREAD = f"""
WITH scores AS (
    SELECT *, if(min(importance) OVER peers = max(importance) OVER peers, 0,
        (importance - avg(importance) OVER peers) / stddev_pop(importance) OVER peers) AS z
    FROM ({_DISTINCT_LOG_ROWS}) WHERE isfinite(importance) WINDOW peers AS (PARTITION BY run_id, trial)),
best AS (
    SELECT run_id, quantile_cont(z, 0.5) AS best_shadow_z
    FROM (SELECT run_id, trial, max(z) AS z FROM scores WHERE is_shadow GROUP BY ALL) GROUP BY run_id)
SELECT run_id, feature, count(*)::INT AS n_trials, min(z) AS min_z, quantile_cont(z, 0.25) AS q1_z,
    quantile_cont(z, 0.5) AS median_z, quantile_cont(z, 0.75) AS q3_z, max(z) AS max_z, best_shadow_z
FROM scores LEFT JOIN best USING (run_id) WHERE NOT is_shadow GROUP BY run_id, feature, best_shadow_z"""
