"""Helpers for building the DuckDB reference queries. They take and return SQL strings.

The queries implement the definitions directly, using full sorts and full grids, and share no logic
with the Spark operators that they validate.
"""

from __future__ import annotations

from collections.abc import Sequence

from featurewatch.plans.inputs import ACCOUNT_AMOUNTS, ACCOUNT_CATEGORIES

DAILY_SNAPSHOTS = (
    "SELECT *, ref_date AS period FROM account_snapshots WHERE ref_date IS NOT NULL"
)
BASELINE_DAYS = "period IN (DATE '2023-01-01', DATE '2023-02-01', DATE '2023-03-01')"
BASELINE_MONTHS = "period BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"
LATEST_SNAPSHOTS = """
    SELECT * FROM account_snapshots
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY loaded_at DESC) = 1"""
POLICY_CUTS = """
    SELECT feature, list_sort(list_distinct([cut + 0 FOR cut IN splits IF isfinite(cut)])) AS cuts
    FROM split_sets"""


def with_period(source: str, date_col: str, grain: str = "month") -> str:
    """Add a ``period`` column by truncating ``date_col`` to ``grain``, dropping rows with a null date."""
    return f"""
    SELECT *, date_trunc('{grain}', {date_col})::DATE AS period FROM ({source}) WHERE {date_col} IS NOT NULL"""


MONTHLY_SNAPSHOTS = with_period("FROM account_snapshots", "ref_date")


def same(keys: Sequence[str], left: str, right: str) -> str:
    """Build a null-safe join condition on ``keys``."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


def format_float(value: str) -> str:
    """Format a float or double in its shortest form, using scientific notation for magnitudes >= 1e7 or < 1e-3."""
    text = f"abs({value})::VARCHAR"
    digits = f"trim(replace(split_part({text}, 'e', 1), '.', ''), '0')"
    exponent = f"""CASE WHEN contains({text}, 'e') THEN split_part({text}, 'e', 2)::INT
        WHEN abs({value}) >= 1 THEN strpos({text}, '.') - 2 ELSE len({digits}) - len({text}) + 1 END"""
    return f"""CASE WHEN isnan({value}) THEN 'NaN' WHEN {value} = 0 THEN '0.0'
        ELSE if({value} < 0, '-', '') || CASE WHEN isinf({value}) THEN 'Infinity'
            WHEN abs({value}) >= 1e-3 AND abs({value}) < 1e7 THEN {text}
            ELSE {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0') || 'E' || ({exponent}) END END"""


def share(count: str, total: str) -> str:
    """Build an expression for ``count / total``, rounded half up to 5 decimal places."""
    return f"((200000 * {count} + {total}) // (2 * {total}))::DOUBLE / 100000"


def unpivot_features(
    source: str,
    keys: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
) -> str:
    """Unpivot to one row per input row and feature, with the value in ``number`` or ``category``."""
    fields = [(name, f"{name}::DOUBLE", "NULL::VARCHAR") for name in numeric]
    fields += [
        (name, "NULL::DOUBLE", f"coalesce({name}::VARCHAR, 'Null')")
        for name in categorical
    ]
    structs = ", ".join(
        f"{{feature: '{name}', number: {number}, category: {text}}}"
        for name, number, text in fields
    )
    return f"SELECT {''.join(key + ', ' for key in keys)} unnest([{structs}], recursive := true) FROM ({source})"


def decile_cuts(values: str, keys: Sequence[str] = ()) -> str:
    """Compute the exact decile ``cuts`` and ``n_values`` per group and feature."""
    group_by = ", ".join([*keys, "feature"])
    return f"""
    WITH sorted AS (
        SELECT {group_by}, coalesce(list(number + 0 ORDER BY number) FILTER (NOT isnan(number)), []) AS xs
        FROM ({values}) WHERE category IS NULL GROUP BY ALL),
    picked AS (SELECT *, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS picks FROM sorted),
    tidied AS (SELECT *, list_sort(list_distinct([x FOR x IN picks IF isfinite(x)])) AS found FROM picked)
    SELECT {group_by}, len(xs) AS n_values, if(len(found) = 1, [found[1] + 1e-3], found) AS cuts FROM tidied"""


def split_points(cuts: str) -> str:
    """Explode the output of :func:`decile_cuts` to one row per boundary, including -inf and +inf."""
    return f"""
    SELECT * EXCLUDE (cuts, n_values), unnest(range(len(cuts) + 2))::INT AS split_no,
        unnest(['-inf'::DOUBLE] || cuts || ['inf'::DOUBLE]) AS split_value, n_values
    FROM ({cuts})"""


def bin_table(cuts: str) -> str:
    """Expand a table of cut points to one row per bin, with its bounds and label."""

    def round_bound(bound: str) -> str:
        return f"if(abs({bound}) < 1e15, round(TRY_CAST({bound}::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, {bound})"

    return f"""
    WITH numbered AS (SELECT *, unnest(range(len(cuts) + 1))::INT AS bin FROM ({cuts})),
    bounded AS (
        SELECT * EXCLUDE (cuts), if(bin = 0, '-inf'::DOUBLE, cuts[bin]) AS lower_cut,
            coalesce(cuts[bin + 1], 'inf'::DOUBLE) AS upper_cut
        FROM numbered),
    shown AS (SELECT *, {round_bound("lower_cut")} AS low, {round_bound("upper_cut")} AS high FROM bounded)
    SELECT * EXCLUDE (low, high),
        'c' || bin || if(bin = 0, ':(', ':[')
            || {format_float("low")} || ',' || {format_float("high")} || ')' AS class_label
    FROM shown"""


def class_counts(
    values: str, cuts: str, keys: Sequence[str], cut_keys: Sequence[str] = ()
) -> str:
    """Count rows per key, feature and ``class_label``. Cut points are joined on ``cut_keys`` and feature."""
    join_keys = [*cut_keys, "feature"]
    return f"""
    WITH cut_table AS MATERIALIZED ({cuts}),
    binned AS (
        SELECT v.*, len([cut FOR cut IN c.cuts IF cut <= v.number]) AS bin
        FROM ({values}) v LEFT JOIN cut_table c ON {same(join_keys, "v", "c")})
    SELECT {"".join(f"v.{key}, " for key in keys)} v.feature,
        CASE WHEN category IS NOT NULL THEN category WHEN number IS NULL THEN 'Null' WHEN isnan(number) THEN 'NaN'
            ELSE coalesce(b.class_label, 'c0:(-Infinity,Infinity)') END AS class_label,
        count(*) AS n_rows
    FROM binned v LEFT JOIN ({bin_table("FROM cut_table")}) b ON {same([*join_keys, "bin"], "v", "b")}
    GROUP BY ALL"""


def policy_counts(source: str, keys: Sequence[str] = ("period",)) -> str:
    """Compute :func:`class_counts` for the account features using the policy bins."""
    return class_counts(
        unpivot_features(source, keys, ACCOUNT_AMOUNTS, ACCOUNT_CATEGORIES),
        POLICY_CUTS,
        keys,
    )


def shares(
    counts: str, keys: Sequence[str], within: Sequence[str] | None = None
) -> str:
    """Aggregate class counts by ``keys`` and add the rounded ``share`` and unrounded ``exact_share``."""
    return f"""
    WITH pooled AS (
        SELECT {", ".join([*keys, "feature"])}, class_label, sum(n_rows)::BIGINT AS n_rows
        FROM ({counts}) GROUP BY ALL)
    SELECT *, {share("n_rows", "sum(n_rows) OVER whole")} AS share, n_rows / sum(n_rows) OVER whole AS exact_share
    FROM pooled WINDOW whole AS (PARTITION BY {", ".join([*(keys if within is None else within), "feature"])})"""


def terms(
    counts: str,
    baseline: str,
    keys: Sequence[str] = ("period",),
    baseline_keys: Sequence[str] = (),
) -> str:
    """Compute actual and baseline counts and shares, and the PSI term, for each class in a group or its baseline.

    The ``baseline`` query may reference ``counts`` as a CTE of the same name.
    """
    group_keys = [*keys, "feature"]
    join_keys = [*baseline_keys, "feature"]
    return f"""
    WITH counts AS MATERIALIZED ({counts}),
    actual AS ({shares("FROM counts", keys)}),
    expected AS ({shares(baseline, baseline_keys)}),
    grid AS (
        SELECT {", ".join(group_keys)}, class_label FROM actual
        UNION
        SELECT g.*, e.class_label
        FROM (SELECT DISTINCT {", ".join(group_keys)} FROM actual) g JOIN expected e ON {same(join_keys, "g", "e")})
    SELECT g.*, coalesce(a.n_rows, 0) AS n_rows, coalesce(e.n_rows, 0) AS n_baseline,
        coalesce(e.share, 0) AS expected_share, coalesce(a.share, 0) AS actual_share,
        round((actual_share - expected_share) * ln((actual_share + 1e-10) / (expected_share + 1e-10)), 4) + 0 AS psi,
        coalesce(e.exact_share, 0) AS exact_e, coalesce(a.exact_share, 0) AS exact_a,
        (exact_a - exact_e) * ln((exact_a + 1e-10) / (exact_e + 1e-10)) AS psi_unrounded
    FROM grid g
    LEFT JOIN actual a ON {same([*group_keys, "class_label"], "g", "a")}
    LEFT JOIN expected e ON {same([*join_keys, "class_label"], "g", "e")}"""


def index(class_terms: str, keys: Sequence[str] = ("period",)) -> str:
    """Compute the PSI per group and feature by summing the output of :func:`terms`."""
    return f"""
    SELECT {", ".join([*keys, "feature"])}, count(*) AS n_classes,
        count(*) FILTER (t.n_baseline = 0) AS n_new, count(*) FILTER (t.n_rows = 0) AS n_vanished,
        sum(t.n_rows)::BIGINT AS n_rows, sum(t.n_baseline)::BIGINT AS n_baseline,
        round(sum(t.psi), 4) AS psi, sum(t.psi_unrounded) AS psi_unrounded
    FROM ({class_terms}) t GROUP BY ALL"""


def fitted_psi_terms(values: str, baseline_filter: str, by: Sequence[str] = ()) -> str:
    """Compute :func:`terms` per period, using deciles fitted on the baseline periods of ``values``."""
    cuts = decile_cuts(f"FROM ({values}) WHERE {baseline_filter}", by)
    keys = [*by, "period"]
    return terms(
        class_counts(values, cuts, keys, by),
        f"FROM counts WHERE {baseline_filter}",
        keys,
        by,
    )


def json_value(parent: str, field: str, sql_type: str) -> str:
    """Extract a JSON field if its type matches ``sql_type`` (VARCHAR or DOUBLE), otherwise null."""
    json_types = (
        "'VARCHAR'" if sql_type == "VARCHAR" else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    return f"""if(json_type({parent}, '$.{field}') IN ({json_types}),
        TRY_CAST(json_extract_string({parent}, '$.{field}') AS {sql_type}), NULL)"""
