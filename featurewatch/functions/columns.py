"""Helpers to select, validate and reference columns when the schema is only known at runtime."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, from_json, get, isnan, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructType,
    UserDefinedType,
    VariantType,
)

INFINITY = float("inf")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with exactly these names."""
    return [column(name) for name in names]


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` if any name is missing from ``df`` or listed more than once."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in names if name not in existing_cols]:
        raise ValueError(f"the table has no column named {', '.join(missing_cols)}")
    if duplicate_cols := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"columns are named more than once: {', '.join(duplicate_cols)}"
        )


def scalar_types(df: DataFrame, names: Sequence[str]) -> dict[str, DataType]:
    """Return each named column's data type. Raise ``TypeError`` for nested columns, which cannot be features."""
    require_columns(df, names)
    column_types = {field.name: field.dataType for field in df.schema}
    nested_types = (ArrayType, MapType, StructType, VariantType, UserDefinedType)
    if nested_cols := [
        name for name in names if isinstance(column_types[name], nested_types)
    ]:
        raise TypeError(f"nested columns cannot be features: {', '.join(nested_cols)}")
    return {name: column_types[name] for name in names}


def numeric_columns(df: DataFrame, names: Sequence[str] | None = None) -> list[str]:
    """Return the numeric columns among ``names`` (all columns by default)."""
    names = df.columns if names is None else names
    require_columns(df, names)
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [name for name in names if name in numeric_cols]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, in schema order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def array_of(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array column from SQL expressions, typed even when empty.

    Per-feature expressions are passed as SQL strings because building them as Columns would take thousands of
    JVM calls on a wide table.
    """
    return expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")


def as_double(name: str) -> str:
    """Return a SQL expression that casts the column to double."""
    return f"CAST({quoted(name)} AS double)"


def doubles(names: Sequence[str]) -> Column:
    """Combine the named columns into one ``array<double>``."""
    return array_of(map(as_double, names), "double")


def constant(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def name_at(names: Sequence[str], position: Column | str) -> Column:
    """Look up a name by zero-based position. Long-format tables store positions, which hash faster than names."""
    return get(constant(list(names), "array<string>"), position)


def elements(array_col: str, names: Sequence[str]) -> list[Column]:
    """Unpack an array column into separate columns with the given names."""
    return [
        expr(f"{quoted(array_col)}[{position}] AS {quoted(name)}")
        for position, name in enumerate(names)
    ]


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return coalesce(F.abs(value) < INFINITY, lit(False))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null and normalize -0.0 to 0.0 in a double column."""
    return when(~isnan(value), value + 0.0)
