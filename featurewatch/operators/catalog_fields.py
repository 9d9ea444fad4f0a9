"""Flatten catalog entries into a table whose schema is inferred from the documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, transform, try_element_at, when

from featurewatch.functions.columns import (
    array_of,
    columns,
    columns_except,
    constant,
    name_at,
    quoted,
)
from featurewatch.functions.variants import json_number, json_text
from featurewatch.operators.catalog_entries import entry_fields
from featurewatch.operators.reshape import unpivot

# Exceeding this limit indicates that the JSON keys contain data, which is better stored as a map than as columns.
MAX_FIELDS = 10_000


class Field(NamedTuple):
    """A field's name, output column name and column type (string, bigint or double)."""

    name: str
    column: str
    type: str


@dataclass(frozen=True)
class FlatEntries:
    """The result of :func:`flatten_catalogs`. ``table`` has one row per entry and a column for each of ``fields``."""

    table: DataFrame
    fields: tuple[Field, ...]

    def cells(self) -> DataFrame:
        """Unpivot the table to a fixed schema: ``field``, ``column_type``, ``number_value`` and ``text_value``."""
        value_structs = [
            (
                f"struct(double(NULL) AS number, {quoted(field.column)} AS text)"
                if field.type == "string"
                else f"struct(double({quoted(field.column)}) AS number, string(NULL) AS text)"
            )
            for field in self.fields
        ]
        keys = columns(
            columns_except(self.table, [field.column for field in self.fields])
        )
        return unpivot(
            self.table,
            array_of(value_structs, "struct<number_value: double, text_value: string>"),
            *keys,
        ).select(
            *keys,
            name_at([field.name for field in self.fields], "_feature_no").alias(
                "field"
            ),
            name_at([field.type for field in self.fields], "_feature_no").alias(
                "column_type"
            ),
            "_value.*",
        )


def flatten_catalogs(
    documents: DataFrame,
    text_fields: Sequence[str],
    sections: Sequence[str],
    max_fields: int = MAX_FIELDS,
) -> FlatEntries:
    """Flatten entries into one typed column for each of ``text_fields`` and each field found in ``sections``.

    A field is bigint if all its numeric values are integers exactly representable as doubles, double if it has
    other numeric values, and string otherwise. Type mismatches become null. Columns are named after their fields,
    with underscores appended to resolve collisions, since Spark column names are case-insensitive. The documents
    are parsed twice: eagerly to infer the schema, and again to produce the rows.
    """
    entries = entry_fields(documents, text_fields, sections)
    passthrough_cols = columns_except(entries, ["_fields"])
    field_types = dict.fromkeys(text_fields, "string")
    field_types |= {
        name: data_type
        for name, data_type in _infer_types(entries, max_fields)
        if name not in text_fields
    }

    fields = []
    used_names = {"", *map(str.lower, passthrough_cols)}
    for name, data_type in field_types.items():
        col_name = name
        while col_name.lower() in used_names:
            col_name += "_"
        used_names.add(col_name.lower())
        fields.append(Field(name, col_name, data_type))

    values = transform(
        constant(list(field_types), "array<string>"),
        lambda name: try_element_at("_fields", name),
    )
    typed_df = entries.withColumn("_fields", values).withColumns(
        {
            "_numbers": transform("_fields", json_number),
            "_texts": transform("_fields", json_text),
        }
    )
    field_exprs = [
        f"{field.type}({'_texts' if field.type == 'string' else '_numbers'}[{i}]) AS {quoted(field.column)}"
        for i, field in enumerate(fields)
    ]
    return FlatEntries(
        typed_df.selectExpr(*map(quoted, passthrough_cols), *field_exprs), tuple(fields)
    )


def _infer_types(entries: DataFrame, max_fields: int) -> list[tuple[str, str]]:
    fields_df = entries.select(explode("_fields").alias("name", "value"))
    all_integers = expr(
        "bool_and(number = rint(number) AND abs(number) < power(2, 53))"
    )
    data_type = (
        when(all_integers, "bigint").when(~all_integers, "double").otherwise("string")
    )
    rows = (
        fields_df.withColumn("number", json_number(col("value")))
        .groupBy("name")
        .agg(data_type)
        .take(max_fields + 1)
    )
    if len(rows) > max_fields:
        raise ValueError(f"the entries have more than {max_fields} different fields")
    return sorted(rows)
