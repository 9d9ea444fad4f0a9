"""DuckDB reference queries for feature screening."""

from featurewatch.plans import common_sql as sql
from featurewatch.plans.inputs import LOAN_FEATURES

_YEARLY_APPLICATIONS = sql.with_period("FROM loan_applications", "applied_on", "year")
_YEARLY_PSI = sql.index(
    sql.fitted_psi_terms(
        sql.unpivot_features(_YEARLY_APPLICATIONS, ["period"], LOAN_FEATURES),
        "year(period) = 2023",
    )
)

FEATURE_SCREENING = f"""
WITH tallies AS (
    SELECT feature, number, count(*) AS n
    FROM ({sql.unpivot_features("FROM loan_applications", [], LOAN_FEATURES)}) GROUP BY ALL),
profile AS (
    SELECT feature, coalesce(sum(n) FILTER (number IS NULL), 0) / sum(n) * 100 AS null_pct,
        coalesce(max(n) FILTER (number IS NOT NULL), 0) / sum(n) AS mode_share
    FROM tallies GROUP BY feature)
SELECT feature, null_pct, mode_share, coalesce(later.psi, 0) AS psi,
    CASE WHEN null_pct > 50 THEN 'missing' WHEN mode_share > 0.95 THEN 'concentrated'
        WHEN later.psi > 0.25 THEN 'unstable' ELSE 'passed' END AS screen
FROM profile LEFT JOIN (FROM ({_YEARLY_PSI}) WHERE year(period) = 2024) later USING (feature)"""

_LABELLED_APPLICATIONS = sql.with_period(
    "FROM loan_applications WHERE defaulted IN (0, 1)", "applied_on"
)
_OUTCOMES = sql.unpivot_features(
    _LABELLED_APPLICATIONS, ["period", "defaulted"], LOAN_FEATURES
)
_OUTCOME_CUTS = sql.decile_cuts(f"FROM ({_OUTCOMES}) WHERE {sql.BASELINE_MONTHS}")
_OUTCOME_COUNTS = sql.class_counts(_OUTCOMES, _OUTCOME_CUTS, ["period", "defaulted"])

INFORMATION_VALUE = f"""
WITH classes AS (
    SELECT period, feature, class_label, sum(n_rows * (1 - defaulted)) AS good, sum(n_rows * defaulted) AS bad,
        sum(share * (1 - defaulted)) AS e, sum(share * defaulted) AS a
    FROM ({sql.shares(_OUTCOME_COUNTS, ["period", "defaulted"])}) GROUP BY ALL)
SELECT period AS applied_on, feature, sum(good)::BIGINT AS n_good, sum(bad)::BIGINT AS n_bad,
    if(n_good > 0 AND n_bad > 0, sum(round((a - e) * ln((a + 1e-10) / (e + 1e-10)), 4)), NULL) AS information_value
FROM classes GROUP BY period, feature"""
