"""DuckDB SQL equivalents of the scoring-request jobs."""

from featurewatch.plans import common_sql as sql
from featurewatch.plans.attribution_sql import LIVE_TREES, build_shap_ctes
from featurewatch.plans.inputs import LOAN_FEATURES

_FEATURES = ", ".join(
    f"{sql.json_value('accepted', f'features.{name}', 'DOUBLE')} AS {name}"
    for name in LOAN_FEATURES
)

SERVING_INGEST = f"""
WITH earliest AS (
    SELECT request_id, if(json_valid(payload), payload, NULL) AS message FROM scoring_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
classified AS (
    SELECT request_id, {sql.json_value("message", "applied_on", "VARCHAR")} AS day_text,
        if(regexp_full_match(day_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'),
            TRY_CAST(day_text AS DATE), NULL) AS real_day,
        CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN real_day IS NULL THEN 'bad_date'
            WHEN json_type(message, '$.features') IS DISTINCT FROM 'OBJECT' THEN 'no_features' ELSE 'ok' END AS status,
        if(status = 'ok', message, NULL) AS accepted
    FROM earliest)
SELECT request_id, status, if(status = 'ok', real_day, NULL) AS applied_on,
    {sql.json_value("accepted", "product", "VARCHAR")} AS product, {_FEATURES}
FROM classified"""

_ACCEPTED_REQUESTS = (
    f"SELECT *, applied_on AS period FROM ({SERVING_INGEST}) WHERE status = 'ok'"
)

SERVING_REJECTIONS = f"""
SELECT status AS reason, count(*) AS n_requests FROM ({SERVING_INGEST}) WHERE status <> 'ok' GROUP BY status"""

_DEVELOPMENT_VALUES = sql.unpivot_features("FROM loan_applications", [], LOAN_FEATURES)
_CUTS = sql.decile_cuts(_DEVELOPMENT_VALUES)
_REQUEST_COUNTS = sql.class_counts(
    sql.unpivot_features(_ACCEPTED_REQUESTS, ["period"], LOAN_FEATURES),
    _CUTS,
    ["period"],
)
SERVING_DRIFT = f"""
SELECT period, feature, n_rows, psi
FROM ({sql.index(sql.terms(_REQUEST_COUNTS, sql.class_counts(_DEVELOPMENT_VALUES, _CUTS, [])))})"""

IMPORTANCE_WEIGHTED_DRIFT = f"""
WITH reliance AS ({build_shap_ctes("FROM loan_applications", "application_id", LIVE_TREES)}
    SELECT feature, coalesce(avg(abs(shap)) / nullif(sum(avg(abs(shap))) OVER (), 0), 0) AS importance_share
    FROM explained GROUP BY feature)
SELECT period, feature, psi, importance_share, psi * importance_share AS weighted_psi,
    row_number() OVER (PARTITION BY period ORDER BY round(weighted_psi, 9) DESC, feature)::INT AS place
FROM ({SERVING_DRIFT}) JOIN reliance USING (feature)"""

EXPLAINED_SCORES = f"""{build_shap_ctes(_ACCEPTED_REQUESTS, "request_id", LIVE_TREES)}
SELECT request_id, applied_on, score, if(round(shap, 9) > 0, feature, NULL) AS top_feature,
    if(round(shap, 9) > 0, shap, NULL) AS top_shap
FROM explained JOIN ({_ACCEPTED_REQUESTS}) ON id = request_id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(shap, 9) DESC, feature) = 1"""
