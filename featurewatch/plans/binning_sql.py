"""DuckDB reference queries for the binning jobs."""

from featurewatch.plans import common_sql as sql
from featurewatch.plans.inputs import ACCOUNT_AMOUNTS

BUREAU_ATTRIBUTES = [f"attr_{i:03d}" for i in range(1, 161)]
BUREAU_CODES = [
    f"{prefix}_{i:02d}" for prefix in ("code", "cindcd") for i in range(1, 21)
]

# Append an all-null row so that every feature appears even if the table is empty.
_REPORTS = "FROM bureau_reports UNION ALL BY NAME SELECT NULL AS report_id"
QUANTILE_SPLITS_EXACT = sql.split_points(
    sql.decile_cuts(sql.unpivot_features(_REPORTS, [], BUREAU_ATTRIBUTES))
)

BIN_RANGES = f"SELECT feature, bin, lower_cut, upper_cut, class_label FROM ({sql.bin_table(sql.POLICY_CUTS)})"

_CUT_COLUMNS = ", ".join(
    f"coalesce((SELECT cuts FROM cut_table WHERE feature = '{name}'), []) AS {name}_cuts"
    for name in ACCOUNT_AMOUNTS
)
_BIN_COLUMNS = ", ".join(f"""CASE WHEN isnan({name}::DOUBLE) THEN len({name}_cuts) + 1
        WHEN {name} IS NOT NULL THEN len([cut FOR cut IN {name}_cuts IF cut <= {name}::DOUBLE])
        END::INT AS {name}_bin""" for name in ACCOUNT_AMOUNTS)
ASSIGN_BINS = f"""
WITH cut_table AS ({sql.POLICY_CUTS})
SELECT snapshot_id, ref_date, {_BIN_COLUMNS} FROM (SELECT *, {_CUT_COLUMNS} FROM account_snapshots)"""
