"""DuckDB reference queries for the JSON catalog jobs."""

from featurewatch.operators.catalog_report import GROWTH
from featurewatch.plans import common_sql as sql
from featurewatch.plans.catalogs import FULL_ENTRY_LAYOUT, LOOKUP_KEY
from featurewatch.plans.records_sql import STATS, STATS_DESC_ORDER, project_to_levels

_DOCUMENTS = """
    SELECT * EXCLUDE (body, parsed),
        if(json_type(parsed, '$.data') = 'OBJECT', json_extract(parsed, '$.data'), NULL) AS data,
        CASE WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN data IS NULL THEN 'no_data'
            WHEN len(json_keys(data)) = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM (SELECT *, if(json_valid(body), body, NULL) AS parsed FROM catalog_documents)"""
_MEMBERS = f"""
    SELECT * EXCLUDE (data), unnest(json_keys(data)) AS entry_key, unnest(json_extract(data, '$.*')) AS entry,
        generate_subscripts(json_keys(data), 1) AS member_no
    FROM ({_DOCUMENTS})"""
_ENTRIES = f"""
    SELECT *, {sql.json_value("entry", "name", "VARCHAR")} AS name,
        {sql.json_value("entry", "title", "VARCHAR")} AS title
    FROM ({_MEMBERS}) QUALIFY member_no = max(member_no) OVER (PARTITION BY document_id, entry_key)"""
_NUMERIC_COLUMNS = ", ".join(
    f"""if(json_exists(entry, '$.stats.{name}'), {sql.json_value("entry", f"stats.{name}", "DOUBLE")},
        {sql.json_value("entry", f"info.{name}", "DOUBLE")}) AS {name}"""
    for name in FULL_ENTRY_LAYOUT.numbers
)
_BASE_STATS = ", ".join(
    f"{sql.json_value('entry', f'stats.{name}', 'DOUBLE')} AS {name}" for name in GROWTH
)
_FLAT_ENTRIES = f"SELECT * EXCLUDE (entry), name || ', ' || title AS full_name, {_NUMERIC_COLUMNS} FROM ({_ENTRIES})"
_LATEST_DOCUMENTS = f"""
    SELECT catalog_id, locale, document_id FROM ({_DOCUMENTS}) WHERE data IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY catalog_id, locale ORDER BY fetched_at DESC, document_id DESC) = 1"""

CATALOG_REPORT = f"""
SELECT document_id, level,
    row_number() OVER (PARTITION BY document_id, level ORDER BY {STATS_DESC_ORDER}, entry_key)::INT AS place,
    entry_key, full_name, {STATS}
FROM ({project_to_levels(_FLAT_ENTRIES, [0, 10, 18])}) QUALIFY place <= 10"""

CATALOG_SUMMARY = f"""
SELECT document_id, count(*) AS n_records, avg(attackdamage) AS mean_attackdamage, max(hp) AS max_hp,
    max(mp) AS max_mp, min(armor) AS min_armor
FROM ({project_to_levels(_FLAT_ENTRIES, [10])}) GROUP BY document_id"""

CATALOG_ENDLESS_MANA = f"""
SELECT document_id, entry_key, full_name, {STATS} FROM ({project_to_levels(_FLAT_ENTRIES, [10])}) WHERE mp = 10000"""

JSON_ENTRIES = f"""
SELECT document_id, entry_key,
    (row_number() OVER (PARTITION BY document_id ORDER BY min(member_no)) - 1)::INT AS entry_no
FROM ({_MEMBERS}) GROUP BY document_id, entry_key"""

CATALOG_LOOKUP = f"""
SELECT document_id, entry_key IS NOT NULL AS found, name, title, {_BASE_STATS}
FROM catalog_documents LEFT JOIN (FROM ({_ENTRIES}) WHERE entry_key = '{LOOKUP_KEY}') USING (document_id)"""

CATALOG_INGEST = f"""
SELECT document_id, entry_key, status, name, title, {", ".join(FULL_ENTRY_LAYOUT.numbers)}
FROM ({_DOCUMENTS}) LEFT JOIN ({_FLAT_ENTRIES}) USING (document_id, status)"""

_FIELDS = f"""
WITH entries AS MATERIALIZED ({_ENTRIES}),
sections AS (
    SELECT *, unnest(['info', 'stats']) AS section, unnest(json_extract(entry, ['$.info', '$.stats'])) AS members
    FROM entries),
members AS (SELECT *, unnest(json_keys(members)) AS field, unnest(json_extract(members, '$.*')) AS value FROM sections),
fields AS (
    SELECT catalog_id, document_id, entry_key, field, value, coalesce(json_type(value), 'NULL') AS kind,
        kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        if(is_number, TRY_CAST(value AS DOUBLE), NULL) AS number
    FROM members QUALIFY row_number() OVER (PARTITION BY document_id, entry_key, field ORDER BY section DESC) = 1)"""

CATALOG_FLAT_TABLE = f"""{_FIELDS},
types AS (
    SELECT field, CASE bool_and(number = floor(number) AND abs(number) < 2 ** 53)
        WHEN true THEN 'bigint' WHEN false THEN 'double' ELSE 'string' END AS column_type
    FROM fields WHERE field NOT IN ('name', 'title') GROUP BY field
    UNION ALL SELECT unnest(['name', 'title']), 'string')
SELECT document_id, entry_key, field, column_type, if(column_type <> 'string', number, NULL) AS number_value,
    CASE WHEN column_type <> 'string' OR kind <> 'VARCHAR' THEN NULL WHEN kind = 'VARCHAR' THEN value ->> '$'
        WHEN field = 'name' THEN name WHEN field = 'title' THEN title END AS text_value
FROM entries CROSS JOIN types LEFT JOIN fields USING (document_id, entry_key, field)"""

CATALOG_FIELD_INVENTORY = f"""{_FIELDS}
SELECT catalog_id, field, n_entries, count(*) FILTER (is_number) AS n_numbers,
    count(*) FILTER (kind = 'NULL') AS n_nulls,
    count(*) - n_numbers - n_nulls AS n_other,
    CASE WHEN n_other > 0 OR n_numbers = 0 THEN 'string' WHEN bool_and(number = floor(number)) THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM fields JOIN (SELECT catalog_id, count(*) AS n_entries FROM entries GROUP BY catalog_id) USING (catalog_id)
GROUP BY catalog_id, field, n_entries"""

CATALOG_UPSERT = f"""
SELECT catalog_id, locale, entry_key, document_id,
    document_id IN (SELECT document_id FROM ({_LATEST_DOCUMENTS})) AS active, name, title, {_BASE_STATS}
FROM ({_ENTRIES})
QUALIFY row_number() OVER (PARTITION BY catalog_id, locale, entry_key ORDER BY fetched_at DESC, document_id DESC) = 1"""

CURRENT_TOP_TEN = f"""
SELECT catalog_id, locale, place, document_id, entry_key, full_name, {STATS}
FROM ({_LATEST_DOCUMENTS}) JOIN ({CATALOG_REPORT}) USING (document_id) WHERE level = 18"""

_SERIES_KEYS = ["baseline_document_id"]
_FETCH_KEYS = ["baseline_document_id", "document_id"]
_IS_BASELINE = "document_id = baseline_document_id"
_BASELINE_CUTS = sql.decile_cuts(f"FROM stats WHERE {_IS_BASELINE}", _SERIES_KEYS)
_STAT_COUNTS = sql.class_counts("FROM stats", _BASELINE_CUTS, _FETCH_KEYS, _SERIES_KEYS)
CATALOG_STAT_DRIFT = f"""
WITH fetches AS (
    SELECT *, first(document_id) OVER (PARTITION BY catalog_id, locale ORDER BY fetched_at, document_id)
        AS baseline_document_id
    FROM ({project_to_levels(_FLAT_ENTRIES, [18])})),
stats AS MATERIALIZED ({sql.unpivot_features("FROM fetches", _FETCH_KEYS, list(GROWTH))})
SELECT document_id, feature, baseline_document_id, psi
FROM ({sql.index(sql.terms(_STAT_COUNTS, f"FROM counts WHERE {_IS_BASELINE}", _FETCH_KEYS, _SERIES_KEYS), _FETCH_KEYS)})"""
