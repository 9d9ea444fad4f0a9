"""DuckDB reference queries for the sample-size jobs."""

_INFINITE_POPULATION_TERMS = """
    CASE confidence WHEN 90 THEN 1.645 WHEN 95 THEN 1.96 WHEN 99 THEN 2.576 END::DOUBLE AS z,
    margin::DOUBLE / 100 AS m, z * z * 0.25 / (m * m) AS n0"""
_SAMPLE_SIZE = "ceil(n0 / (1 + (n0 - 1) / population))::BIGINT"
_REQUESTS = f"""
    SELECT *, {_INFINITE_POPULATION_TERMS},
        CASE WHEN z IS NULL THEN 'bad_confidence'
            WHEN NOT (isfinite(margin) AND margin > 0) THEN 'bad_margin' END AS problem
    FROM (
        SELECT * REPLACE (coalesce(confidence, 95) AS confidence, coalesce(margin, 5) AS margin)
        FROM survey_requests)"""

SURVEY_SAMPLE_SIZES = f"""
SELECT survey_id, coalesce(problem, if(population >= 0, 'ok', 'bad_population')) AS status,
    CASE WHEN status <> 'ok' THEN NULL WHEN population = 0 THEN 0 ELSE {_SAMPLE_SIZE} END AS sample_size
FROM ({_REQUESTS})"""

SAMPLE_SIZE_BY_GROUP = f"""
WITH asked AS (
    SELECT branch_id, unnest([90, 95, 99, 95]) AS confidence, unnest([5, 5, 5, 1]) AS margin, population
    FROM (SELECT branch_id, count(*) AS population FROM account_snapshots GROUP BY branch_id))
SELECT branch_id, confidence, margin, population, {_SAMPLE_SIZE} AS sample_size FROM (SELECT *, {_INFINITE_POPULATION_TERMS} FROM asked)"""

SURVEYS_WITHOUT_SAMPLE = f"""
SELECT survey_id, coalesce(problem, 'no_members') AS reason FROM ({_REQUESTS}) r
WHERE problem IS NOT NULL
    OR NOT EXISTS (FROM account_snapshots s WHERE s.branch_id = r.branch_id AND holder_id IS NOT NULL)"""
