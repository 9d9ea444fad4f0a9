"""Generate corrupted copies of the test tables by injecting nulls, special floats, hot keys and duplicates."""

from tests.support import connect

# For each table: its key columns and its other non-nullable columns.
PROTECTED_COLUMNS = {
    "account_snapshots": ("snapshot_id, loaded_at", ()),
    "bureau_reports": ("report_id", ()),
    "survey_requests": ("survey_id", ("margin",)),
    "loan_applications": ("application_id", ()),
    "scoring_requests": ("request_id, received_at", ()),
    "importance_trials": ("run_id, trial, feature", ("is_shadow", "logged_at")),
    "catalog_documents": (
        "document_id",
        ("catalog_id", "fetched_at", "locale", "patch"),
    ),
    "catalog_records": ("record_id", ("catalog_id", "entry_key", "locale", "patch")),
    "orders": ("o_orderkey", ()),
}
TABLES_WITH_DUPLICATES = (
    "account_snapshots",
    "bureau_reports",
    "scoring_requests",
    "importance_trials",
)
SPECIAL_FLOATS = (
    "['NaN', 'Infinity', '-Infinity', '-0.0', '1e-5', '12500000', '2e23', '-1e30']"
)
EDGE_CASE_SPLITS = """
    SELECT feature, CASE feature
        WHEN 'balance' THEN splits || ['NaN'::DOUBLE, NULL, '-0.0'::DOUBLE, -1e-3, 1.005e0, 1.25e7, 2e23]
        WHEN 'income' THEN [] ELSE splits END AS splits
    FROM split_sets WHERE feature <> 'credit_limit'"""


def write_corrupted_tables(source_dir, output_dir):
    with connect(source_dir) as connection:
        queries = {
            name: _build_corruption_query(connection, name, *protected)
            for name, protected in PROTECTED_COLUMNS.items()
        }
        queries |= {"split_sets": EDGE_CASE_SPLITS, "model_trees": "FROM model_trees"}
        for name, query in queries.items():
            connection.sql(f"COPY ({query}) TO '{output_dir}/{name}.parquet'")


def _build_corruption_query(connection, table_name, key_cols, non_null_cols):
    def inject_special_floats(expr, data_type):
        hash_expr = f"hash(concat({key_cols}, '{expr}!'))"
        return f"if({hash_expr} % 5 = 0, {SPECIAL_FLOATS}[({hash_expr} // 5 % 8 + 1)::INT]::{data_type}, {expr})"

    select_exprs = []
    for column, data_type, *_ in connection.sql(f"DESCRIBE {table_name}").fetchall():
        expr = column
        if column not in (*key_cols.split(", "), *non_null_cols):
            if data_type in ("DOUBLE", "FLOAT"):
                expr = inject_special_floats(column, data_type)
            elif column == "stats":
                expr = f"struct_update(stats, armor := {inject_special_floats('stats.armor', 'DOUBLE')})"
            expr = f"if(hash(concat({key_cols}, '{column}')) % 12 = 0, NULL, {expr})"
        select_exprs.append(f"{expr} AS {column}")
    corrupted_cte = (
        f"WITH damaged AS (SELECT {', '.join(select_exprs)} FROM {table_name})"
    )
    if table_name not in TABLES_WITH_DUPLICATES:
        return f"{corrupted_cte} FROM damaged"
    first_row_query = f"FROM damaged ORDER BY {key_cols} LIMIT 1"
    duplicates_query = f"SELECT *, unnest(range((SELECT count(*) // 2 FROM damaged))) AS copy_no FROM ({first_row_query})"
    return f"{corrupted_cte} FROM damaged UNION ALL SELECT * EXCLUDE (copy_no) FROM ({duplicates_query})"
