"""DuckDB reference queries for the drift jobs."""

from featurewatch.plans import common_sql as sql
from featurewatch.plans.binning_sql import BUREAU_ATTRIBUTES, BUREAU_CODES
from featurewatch.plans.inputs import ACCOUNT_AMOUNTS, ACCOUNT_CATEGORIES

_DAILY_COUNTS = sql.policy_counts(sql.DAILY_SNAPSHOTS)
_DAILY_TERMS = sql.terms(_DAILY_COUNTS, f"FROM counts WHERE {sql.BASELINE_DAYS}")
_BASELINE_COUNTS = f"FROM counts WHERE {sql.BASELINE_MONTHS}"
_MONTHLY_AMOUNTS = sql.unpivot_features(
    sql.MONTHLY_SNAPSHOTS, ["period"], ACCOUNT_AMOUNTS
)
_DISTRIBUTION_SELECT = (
    "SELECT period, feature, class_label, share AS actual_share, n_rows"
)

MONTHLY_PSI = sql.index(
    sql.terms(sql.policy_counts(sql.MONTHLY_SNAPSHOTS), _BASELINE_COUNTS)
)

_ORDER_VALUES = sql.unpivot_features(
    sql.with_period("FROM orders", "o_orderdate", "year"),
    ["period"],
    ["o_totalprice"],
    ["o_orderpriority", "o_orderstatus"],
)
ORDERS_YEARLY_DRIFT = f"""
SELECT period, feature, psi FROM ({sql.index(sql.fitted_psi_terms(_ORDER_VALUES, "year(period) = 1995"))})"""

_DAILY_VALUES = sql.unpivot_features(
    sql.DAILY_SNAPSHOTS, ["period"], ACCOUNT_AMOUNTS, ACCOUNT_CATEGORIES
)
DRIFT_MONITOR = f"""
SELECT period, feature, class_label, n_rows, expected_share, actual_share, psi
FROM ({sql.fitted_psi_terms(_DAILY_VALUES, sql.BASELINE_DAYS)})"""

BASELINE_DISTRIBUTION = f"""
SELECT feature, class_label, share AS expected_share, n_rows
FROM ({sql.shares(f"FROM ({_DAILY_COUNTS}) WHERE {sql.BASELINE_DAYS}", [])})"""

PERIOD_DISTRIBUTION = (
    f"{_DISTRIBUTION_SELECT} FROM ({sql.shares(_DAILY_COUNTS, ['period'])})"
)

BASELINE_NUMERIC = f"{BASELINE_DISTRIBUTION} WHERE feature IN {ACCOUNT_AMOUNTS}"
BASELINE_CATEGORICAL = f"{BASELINE_DISTRIBUTION} WHERE feature IN {ACCOUNT_CATEGORIES}"
PERIOD_NUMERIC = f"{PERIOD_DISTRIBUTION} WHERE feature IN {ACCOUNT_AMOUNTS}"
PERIOD_CATEGORICAL = f"{PERIOD_DISTRIBUTION} WHERE feature IN {ACCOUNT_CATEGORIES}"

PERIOD_DISTRIBUTION_GLOBAL = (
    f"{_DISTRIBUTION_SELECT} FROM ({sql.shares(_DAILY_COUNTS, ['period'], within=[])})"
)

PSI_BY_CLASS = f"SELECT period, feature, class_label, expected_share, actual_share, psi FROM ({_DAILY_TERMS})"

PSI_BY_CLASS_UNSMOOTHED = f"""
SELECT period, feature, class_label, if(n_baseline > 0, expected_share, NULL) AS expected_share, actual_share,
    if(n_baseline > 0, psi, NULL) AS psi
FROM ({_DAILY_TERMS}) WHERE n_rows > 0"""

PSI_BY_FEATURE = (
    f"SELECT period, feature, n_classes, psi FROM ({sql.index(_DAILY_TERMS)})"
)

DRIFT_TOP_CLASSES = f"""
SELECT period, row_number() OVER (PARTITION BY period ORDER BY psi DESC, feature, class_label)::INT AS place,
    feature, class_label, expected_share, actual_share, psi,
    CASE WHEN n_baseline = 0 THEN 'new' WHEN n_rows = 0 THEN 'vanished'
        WHEN actual_share > expected_share THEN 'grew' ELSE 'shrank' END AS movement
FROM ({_DAILY_TERMS}) WHERE psi > 0 QUALIFY place <= 10"""

DRIFT_EPISODES = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY period) AS month_no, max(period) OVER () AS latest
    FROM ({MONTHLY_PSI})),
alerts AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY feature ORDER BY period) AS spell
    FROM numbered WHERE psi >= 0.1)
SELECT feature, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS n_months,
    max(psi) AS peak_psi, max(period) = max(latest) AS ongoing
FROM alerts GROUP BY feature, spell"""

_BUREAU_VALUES = sql.unpivot_features(
    sql.with_period("FROM bureau_reports", "pulled_at"),
    ["period"],
    BUREAU_ATTRIBUTES,
    BUREAU_CODES,
)
WIDE_DRIFT = f"""
SELECT period, feature, psi, row_number() OVER (PARTITION BY period ORDER BY psi DESC, feature)::INT AS place
FROM ({sql.index(sql.fitted_psi_terms(_BUREAU_VALUES, "year(period) = 2024 AND quarter(period) = 1"))})"""

_BRANCH_KEYS = ["branch_id", "period"]
_BRANCH_COUNTS = sql.policy_counts(
    sql.with_period("FROM account_snapshots", "ref_date", "quarter"), _BRANCH_KEYS
)
BRANCH_DRIFT = f"""
SELECT branch_id, period, feature, n_rows, if(n_baseline > 0, psi, NULL) AS psi
FROM ({sql.index(sql.terms(_BRANCH_COUNTS, _BASELINE_COUNTS, _BRANCH_KEYS, ["branch_id"]), _BRANCH_KEYS)})"""

_PRODUCT_VALUES = sql.unpivot_features(
    sql.MONTHLY_SNAPSHOTS, ["product", "period"], ACCOUNT_AMOUNTS
)
_PRODUCT_CUTS = sql.decile_cuts(
    f"FROM ({_PRODUCT_VALUES}) WHERE {sql.BASELINE_MONTHS}", ["product"]
)
_PRODUCT_TERMS = sql.fitted_psi_terms(_PRODUCT_VALUES, sql.BASELINE_MONTHS, ["product"])

PRODUCT_SPLITS = sql.split_points(_PRODUCT_CUTS)

PRODUCT_DRIFT_OWN_SPLITS = f"""
SELECT i.product, period, i.feature, len(cuts)::INT AS n_cuts, psi
FROM ({sql.index(_PRODUCT_TERMS, ["product", "period"])}) i
JOIN ({_PRODUCT_CUTS}) c ON {sql.same(["product", "feature"], "i", "c")}"""

_HIGH_CARDINALITY_VALUES = sql.unpivot_features(
    sql.MONTHLY_SNAPSHOTS, ["period"], [], ["employer", "postal_code"]
)
HIGH_CARDINALITY_DRIFT = f"""
SELECT period, feature, n_classes - n_vanished AS n_classes, n_new, n_vanished, psi, psi_unrounded
FROM ({sql.index(sql.fitted_psi_terms(_HIGH_CARDINALITY_VALUES, sql.BASELINE_MONTHS))})"""

_PREVIOUS_COUNTS = """
    SELECT m.period, feature, class_label, n_rows FROM months m JOIN counts c ON c.period = m.baseline_period"""
MONTH_OVER_MONTH_DRIFT = f"""
WITH months AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS baseline_period FROM ({sql.MONTHLY_SNAPSHOTS}) GROUP BY period)
SELECT period, feature, baseline_period, if(baseline_period IS NULL, NULL, psi) AS psi
FROM ({sql.index(sql.terms(sql.policy_counts(sql.MONTHLY_SNAPSHOTS), _PREVIOUS_COUNTS, ["period"], ["period"]))})
JOIN months USING (period)"""

_ROLLING_ACTUAL = sql.class_counts(
    "FROM amounts", "FROM window_cuts", ["period"], ["period"]
)
_ROLLING_EXPECTED = sql.class_counts(
    "FROM pooled_amounts", "FROM window_cuts", ["period"], ["period"]
)
ROLLING_BASELINE_DRIFT = f"""
WITH amounts AS MATERIALIZED ({_MONTHLY_AMOUNTS}),
pooled_amounts AS MATERIALIZED (
    SELECT m.period, feature, number, category FROM (SELECT DISTINCT period FROM amounts) m
    JOIN amounts a ON date_diff('month', a.period, m.period) BETWEEN 1 AND 6),
window_cuts AS MATERIALIZED ({sql.decile_cuts("FROM pooled_amounts", ["period"])})
SELECT period, feature, n_baseline, len(cuts)::INT AS n_cuts, psi
FROM ({sql.index(sql.terms(_ROLLING_ACTUAL, _ROLLING_EXPECTED, ["period"], ["period"]))})
JOIN window_cuts USING (period, feature)"""

_FINAL_VIEW = sql.with_period(sql.LATEST_SNAPSHOTS, "ref_date")
_FIRST_VIEW = f"""
    SELECT * FROM (
        SELECT s.*, m.period FROM (SELECT DISTINCT period FROM ({sql.MONTHLY_SNAPSHOTS})) m
        JOIN account_snapshots s ON s.loaded_at < m.period + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY m.period, snapshot_id ORDER BY loaded_at DESC) = 1)
    WHERE date_trunc('month', ref_date) = period"""
_FINAL_BASELINE = f"FROM final_counts WHERE {sql.BASELINE_MONTHS}"
RESTATED_DRIFT = f"""
WITH final_counts AS MATERIALIZED ({sql.policy_counts(_FINAL_VIEW)})
SELECT period, feature, coalesce(early.n_rows, 0) AS n_first, late.n_rows AS n_final,
    early.psi AS psi_first, late.psi AS psi_final
FROM ({sql.index(sql.terms("FROM final_counts", _FINAL_BASELINE))}) late
LEFT JOIN ({sql.index(sql.terms(sql.policy_counts(_FIRST_VIEW), _FINAL_BASELINE))}) early USING (period, feature)"""

DISTRIBUTION_HISTORY_MERGE = f"{_DISTRIBUTION_SELECT} FROM ({sql.shares(sql.policy_counts(_FINAL_VIEW), ['period'])})"

DRIFT_BACKFILL_RESUME = f"""
SELECT period, feature, psi, if(year(period) < 2024, 1, 2) AS run_no
FROM ({sql.index(sql.fitted_psi_terms(_MONTHLY_AMOUNTS, sql.BASELINE_MONTHS))})"""
