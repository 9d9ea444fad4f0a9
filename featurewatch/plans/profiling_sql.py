"""DuckDB reference queries for the profiling jobs."""

from __future__ import annotations

from collections.abc import Sequence

from featurewatch.plans import common_sql as sql
from featurewatch.plans.binning_sql import BUREAU_ATTRIBUTES, BUREAU_CODES
from featurewatch.plans.drift_sql import MONTHLY_PSI
from featurewatch.plans.inputs import ACCOUNT_DETAILS, ACCOUNT_FEATURES


def _build_profile_query(
    source: str, features: Sequence[str], by: Sequence[str] = ()
) -> str:
    """Build a query that profiles each column from its value counts, breaking mode ties by the largest value."""
    group_by = ", ".join([*by, "period"])
    feature_stats = " UNION ALL ".join(
        f"""SELECT {group_by}, '{name}' AS feature, sum(n)::BIGINT AS n_rows,
            coalesce(sum(n) FILTER (x IS NULL), 0)::BIGINT AS n_nulls,
            coalesce(max(n) FILTER (x IS NOT NULL), 0) AS mode_count,
            (first(x ORDER BY n DESC, x DESC) FILTER (x IS NOT NULL))::VARCHAR AS plain,
            typeof(first(x)) IN ('FLOAT', 'DOUBLE') AS is_float
        FROM (SELECT {group_by}, {name} AS x, count(*) AS n FROM dated GROUP BY ALL) GROUP BY {group_by}"""
        for name in features
    )
    return f"""
    WITH dated AS MATERIALIZED ({source})
    SELECT * REPLACE (strftime(period, '%Y%m') AS period),
        if(is_float, {sql.format_float("number")}, plain) AS mode_value,
        mode_count / n_rows AS mode_share, n_nulls / n_rows * 100 AS null_pct
    FROM (SELECT *, TRY_CAST(plain AS DOUBLE) AS number FROM ({feature_stats}))"""


_ALL_COLUMNS = [*ACCOUNT_FEATURES, *ACCOUNT_DETAILS]
_BUREAU_PROFILE = _build_profile_query(
    sql.with_period("FROM bureau_reports", "pulled_at"),
    [*BUREAU_ATTRIBUTES, *BUREAU_CODES],
)
_MEASURES = "mode_value, mode_share, null_pct"

MONTHLY_PROFILE = f"SELECT period, feature, {_MEASURES} FROM ({_build_profile_query(sql.MONTHLY_SNAPSHOTS, _ALL_COLUMNS)})"

FEATURE_PROFILE = f"SELECT period, feature, {_MEASURES} FROM ({_build_profile_query(sql.MONTHLY_SNAPSHOTS, ACCOUNT_FEATURES)})"

MONTHLY_NULL_RATE = """
WITH filled AS (
    SELECT strftime(pulled_at, '%Y%m') AS period, count(*) AS n_rows,
        count(COLUMNS(* EXCLUDE (report_id, pulled_at, holder_id)))
    FROM bureau_reports WHERE pulled_at IS NOT NULL GROUP BY 1)
SELECT period, feature, n_rows, n_rows - n_filled AS n_nulls, n_nulls / n_rows * 100 AS null_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (period, n_rows)) INTO NAME feature VALUE n_filled)"""

MONTHLY_MODE = f"SELECT period, feature, mode_value, mode_count, mode_share FROM ({_BUREAU_PROFILE})"

BRANCH_PROFILE = f"""
SELECT branch_id, period, feature, n_rows, {_MEASURES} FROM ({_build_profile_query(sql.MONTHLY_SNAPSHOTS, _ALL_COLUMNS, ["branch_id"])})"""

PROFILE_CORRECTIONS_UPSERT = f"""
SELECT period, feature, n_rows, {_MEASURES}
FROM ({_build_profile_query(sql.with_period(sql.LATEST_SNAPSHOTS, "ref_date"), _ALL_COLUMNS)})"""

FEATURE_HEALTH_REPORT = f"""
SELECT feature,
    max(null_pct) AS max_null_pct, first(period ORDER BY null_pct DESC, period) AS null_period,
    max(mode_share) AS max_mode_share, first(period ORDER BY mode_share DESC, period) AS mode_period,
    max(psi) AS max_psi, first(period ORDER BY psi DESC, period) AS psi_period
FROM ({FEATURE_PROFILE})
JOIN (SELECT strftime(period, '%Y%m') AS period, feature, psi FROM ({MONTHLY_PSI})) USING (period, feature)
GROUP BY feature"""
