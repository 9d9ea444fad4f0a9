"""DuckDB reference queries for the catalog archive jobs."""

from featurewatch.operators.catalog_report import GROWTH

STATS = ", ".join(GROWTH)
STATS_DESC_ORDER = ", ".join(f"{stat} DESC NULLS LAST" for stat in GROWTH)


def project_to_levels(source: str, levels: list[int]) -> str:
    """Build a query that linearly projects the stats of flattened records to each level."""
    stat_exprs = ", ".join(
        f"if(level = 0, {stat}, {stat} + {growth} * level) AS {stat}"
        for stat, growth in GROWTH.items()
    )
    return f"SELECT * REPLACE ({stat_exprs}) FROM (SELECT *, unnest({levels}) AS level FROM ({source}))"


_FLAT_RECORDS = """
    SELECT record_id, catalog_id, name, title, name || ', ' || title AS full_name,
        info.attack, info.defense, info.magic, info.difficulty, stats.*
    FROM catalog_records"""

FLATTEN_RECORDS = f"SELECT * EXCLUDE (catalog_id) FROM ({_FLAT_RECORDS})"

CONCAT_LABEL = f"SELECT record_id, full_name FROM ({_FLAT_RECORDS})"

TOP_K = f"""
SELECT row_number() OVER (ORDER BY {STATS_DESC_ORDER}, record_id)::INT AS place, record_id, full_name, {STATS}
FROM ({_FLAT_RECORDS}) QUALIFY place <= 10"""

LINEAR_PROJECTION = f"SELECT record_id, level, {STATS} FROM ({project_to_levels(_FLAT_RECORDS, [10, 18])})"

PROJECTED_TOP_K = f"""
SELECT catalog_id, level,
    row_number() OVER (PARTITION BY catalog_id, level ORDER BY {STATS_DESC_ORDER}, record_id)::INT AS place,
    record_id, full_name, {STATS}
FROM ({project_to_levels(_FLAT_RECORDS, [10, 18])}) QUALIFY place <= 10"""

SUMMARY_AGG = f"""
SELECT count(*) AS n_records, avg(attackdamage) AS mean_attackdamage, max(hp) AS max_hp, max(mp) AS max_mp,
    min(armor) AS min_armor
FROM ({project_to_levels(_FLAT_RECORDS, [10])})"""

FILTER_EQUALS = f"SELECT record_id, full_name, {STATS} FROM ({project_to_levels(_FLAT_RECORDS, [10])}) WHERE mp = 10000"

CATALOG_RANK_SHIFT = f"""
WITH ranked AS (
    SELECT record_id, level, row_number() OVER (PARTITION BY level ORDER BY {STATS_DESC_ORDER}, record_id) AS place
    FROM ({project_to_levels(_FLAT_RECORDS, [0, 10, 18])}))
SELECT record_id, max(place) FILTER (level = 0) AS place_base, max(place) FILTER (level = 10) AS place_10,
    max(place) FILTER (level = 18) AS place_18, place_base - place_18 AS places_gained
FROM ranked GROUP BY record_id"""
