"""Flatten, project, rank and summarise records with base metrics and per-level growth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, explode, lit, when
from pyspark.sql.types import StructType

from featurewatch.functions.columns import (
    column,
    columns,
    columns_except,
    constant,
    require_columns,
)
from featurewatch.operators.ranking import best_first, rank_rows, top_k

BASE_LEVEL = 0
AGGREGATES = {"mean": avg, "min": F.min, "max": F.max, "sum": F.sum, "count": count}


def flatten_records(
    df: DataFrame, struct_cols: Sequence[str] | None = None
) -> DataFrame:
    """Flatten struct columns (all by default) into their fields. On a name collision, keep the later field."""
    struct_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, StructType)
    }
    struct_cols = list(struct_types) if struct_cols is None else struct_cols
    if invalid_cols := [name for name in struct_cols if name not in struct_types]:
        raise ValueError(
            f"the table has no struct column named {', '.join(invalid_cols)}"
        )
    flat_cols = {name: column(name) for name in columns_except(df, struct_cols)}
    for struct_col in struct_cols:
        for name in struct_types[struct_col].names:
            flat_cols.pop(name, None)
            flat_cols[name] = column(struct_col)[name].alias(name)
    return df.select(*flat_cols.values())


def with_label(
    df: DataFrame,
    input_cols: Sequence[str],
    alias: str = "full_name",
    separator: str = ", ",
) -> DataFrame:
    """Add a display label by concatenating ``input_cols`` unchanged. The label is null if any input is null."""
    require_columns(df, input_cols)
    exprs = [
        expr
        for input_col in columns(input_cols)
        for expr in (lit(separator), input_col)
    ]
    return df.withColumn(alias, concat(*exprs[1:]))


def linear_projection(
    df: DataFrame, growth: Mapping[str, str], levels: Sequence[int]
) -> DataFrame:
    """Return one row per record and ``level``, with each metric replaced by ``base + growth * level``.

    ``growth`` maps each metric to its growth column. Level 0 returns the base value, even when
    the growth is null.
    """
    require_columns(df, list({*growth, *growth.values()}))
    level = col("level")

    def project_metric(metric: str) -> Column:
        base = column(metric).cast("double")
        return when(level == BASE_LEVEL, base).otherwise(
            base + column(growth[metric]).cast("double") * level
        )

    per_level = df.withColumn("level", explode(constant(list(levels), "array<int>")))
    return per_level.withColumns({metric: project_metric(metric) for metric in growth})


def projected_top_k(
    df: DataFrame,
    growth: Mapping[str, str],
    levels: Sequence[int],
    tie_breaker: str,
    k: int = 10,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` records per group and level, ranked by the projected metrics in ``growth`` order."""
    order = best_first(list(growth), [tie_breaker])
    return top_k(linear_projection(df, growth, levels), order, k, by=[*by, "level"])


def ranks_by_level(
    df: DataFrame, growth: Mapping[str, str], levels: Sequence[int], id_col: str
) -> DataFrame:
    """Return each record's global rank at each level, pivoted into ``place_<level>`` columns."""
    projected = linear_projection(df, growth, levels).select(
        *columns([id_col, "level", *growth])
    )
    rank_cols = [
        F.max(when(col("level") == level, col("place"))).alias(f"place_{level}")
        for level in levels
    ]
    ranked = rank_rows(projected, best_first(list(growth), [id_col]), by=["level"])
    return ranked.groupBy(column(id_col)).agg(*rank_cols)


def summarise(
    df: DataFrame, aggregates: Mapping[str, str], *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_records`` and the requested aggregate for each column, with names such as ``mean_hp``."""
    require_columns(df, list(aggregates))
    if unknown := sorted(set(aggregates.values()) - set(AGGREGATES)):
        raise ValueError(
            f"unknown aggregates {', '.join(unknown)}; choose from {', '.join(AGGREGATES)}"
        )
    agg_exprs = [
        AGGREGATES[agg_name](column(name)).alias(f"{agg_name}_{name}")
        for name, agg_name in aggregates.items()
    ]
    return df.groupBy(*columns(by)).agg(count("*").alias("n_records"), *agg_exprs)


def filter_equals(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Return the rows where ``col_name`` equals ``value``."""
    require_columns(df, [col_name])
    return df.filter(column(col_name) == lit(value))
