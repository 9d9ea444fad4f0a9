"""Strictly typed access to JSON variants: ``"7"`` is never coerced to a number, nor ``7`` to a string."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, schema_of_variant, transform, when

from featurewatch.functions.columns import quoted

ANY_VALUE = "variant"
ANY_OBJECT = "map<string, variant>"


def object_schema(
    variant_fields: Iterable[str] = (), nested: Mapping[str, str] | None = None
) -> str:
    """Build the DDL schema of a JSON object: ``variant_fields`` followed by the explicitly typed ``nested`` fields.

    A variant field is SQL null only when absent, which distinguishes a missing field from JSON null.
    """
    fields = dict.fromkeys(variant_fields, ANY_VALUE) | dict(nested or {})
    return (
        "struct<"
        + ", ".join(f"{quoted(name)}: {schema}" for name, schema in fields.items())
        + ">"
    )


def json_number(value: Column) -> Column:
    """Extract a JSON number as a double, or null for any other type."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_numbers(values: Sequence[Column]) -> Column:
    """Apply :func:`json_number` to each value and return an array.

    Uses a single ``transform`` because one expression per value would quickly generate a method too large for the JIT.
    """
    return transform(array(*values).cast("array<variant>"), json_number)


def json_text(value: Column) -> Column:
    """Extract a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))
