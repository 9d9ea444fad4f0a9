"""Parse JSON catalogs into tables of entries.

A catalog is a JSON object whose ``data`` field maps keys to entries. A *documents* table holds one
catalog per row in the ``body`` column; its other columns are passed through to the entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    is_variant_null,
    lit,
    map_zip_with,
    posexplode,
    posexplode_outer,
    rint,
    size,
    try_variant_get,
    when,
)

from featurewatch.functions.columns import INFINITY, columns, columns_except, elements
from featurewatch.functions.variants import (
    ANY_OBJECT,
    json_number,
    json_numbers,
    json_text,
    object_schema,
)
from featurewatch.operators.joins import null_safe_join
from featurewatch.sources.json_documents import with_json_object, with_member_names
from featurewatch.sources.scratch import pin

OK = "ok"
EMPTY = "empty"
NO_DATA = "no_data"
BAD_JSON = "bad_json"
USABLE_STATUSES = (OK, EMPTY)


@dataclass(frozen=True)
class EntryLayout:
    """The declared schema of an entry.

    Attributes:
        texts: top-level string fields of the entry.
        sections: nested objects. If several contain the same field name, the last section takes precedence.
        numbers: numeric fields within those sections.
    """

    texts: tuple[str, ...]
    sections: tuple[str, ...]
    numbers: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The Spark type string for an entry."""
        return object_schema(
            self.texts, dict.fromkeys(self.sections, object_schema(self.numbers))
        )

    def flatten(self, df: DataFrame, entry_col: str) -> DataFrame:
        """Replace an entry column with one typed column per field. Missing values and type mismatches become null."""
        entry = col(entry_col)
        sections = self.sections[::-1]
        numeric_cols = [
            coalesce(*[entry[section][name] for section in sections])
            for name in self.numbers
        ]
        return df.withColumn("_numbers", json_numbers(numeric_cols)).select(
            *columns(columns_except(df, [entry_col])),
            *[json_text(entry[name]).alias(name) for name in self.texts],
            *elements("_numbers", self.numbers),
        )


def parse_catalogs(documents: DataFrame, layout: EntryLayout) -> DataFrame:
    """Return one flattened row per entry, plus one row per document with no entries so no document is dropped.

    ``status`` is ok, empty, no_data or bad_json. ``body`` is kept only for the last two.
    """
    data = col("_document.data")
    status = (
        when(col("_document").isNull(), BAD_JSON)
        .when(data.isNull(), NO_DATA)
        .when(size(data) == 0, EMPTY)
        .otherwise(OK)
    )
    entries = (
        _with_parsed_body(documents, f"map<string, {layout.schema}>")
        .withColumns({"status": status, "body": when(data.isNull(), col("body"))})
        .select(
            *_passthrough_columns(documents),
            "status",
            "body",
            explode_outer(data).alias("entry_key", "_entry"),
        )
    )
    return layout.flatten(entries, "_entry")


def catalog_entries(documents: DataFrame, layout: EntryLayout) -> DataFrame:
    """Return one flattened row per entry, skipping invalid documents."""
    return (
        parse_catalogs(documents, layout)
        .filter(col("entry_key").isNotNull())
        .drop("status", "body")
    )


def entry_keys(documents: DataFrame) -> DataFrame:
    """Return each catalog's distinct keys, with a 0-based ``entry_no`` in order of first appearance."""
    # Parsing sorts object keys by name, so read the original order from the raw JSON.
    valid_df = _with_parsed_body(
        documents, object_schema(nested={"_any": ANY_OBJECT})
    ).filter("_document.data IS NOT NULL")
    return (
        with_member_names(valid_df, "body", "data", "_keys")
        .select("*", posexplode("_keys").alias("entry_no", "entry_key"))
        .select(*_passthrough_columns(documents), "entry_key", "entry_no")
    )


def entry_fields(
    documents: DataFrame, text_fields: Sequence[str], sections: Sequence[str]
) -> DataFrame:
    """Return one row per entry, merging ``text_fields`` and the fields of ``sections`` into a ``_fields`` map.

    For duplicate field names, the last value takes precedence.
    """
    entry = col("_entry")
    entry_schema = object_schema(text_fields, dict.fromkeys(sections, ANY_OBJECT))
    field_maps = [
        coalesce(entry[name], create_map().cast(ANY_OBJECT)) for name in sections
    ]
    if text_fields:
        field_maps.insert(
            0,
            create_map(
                *[part for name in text_fields for part in (lit(name), entry[name])]
            ),
        )
    merged = reduce(
        lambda acc, field_map: map_zip_with(
            acc, field_map, lambda _, a, b: coalesce(b, a)
        ),
        field_maps,
    )
    return (
        _with_parsed_body(documents, f"map<string, {entry_schema}>")
        .select(
            *_passthrough_columns(documents),
            explode("_document.data").alias("entry_key", "_entry"),
        )
        .select(*_passthrough_columns(documents), "entry_key", merged.alias("_fields"))
    )


def look_up_entry(documents: DataFrame, key: str, layout: EntryLayout) -> DataFrame:
    """Look up an entry by exact key, returning one row per document with a ``found`` flag and the entry's fields."""
    raw_entry = col("_document.data")[key]
    entries = _with_parsed_body(documents, object_schema([key])).select(
        *_passthrough_columns(documents),
        raw_entry.isNotNull().alias("found"),
        try_variant_get(raw_entry, "$", layout.schema).alias("_entry"),
    )
    return layout.flatten(entries, "_entry")


def field_inventory(
    documents: DataFrame, sections: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Infer the schema of the flattened entries for each group of documents.

    Returns:
        One row per group and ``field``, with the group's ``n_entries``, the field's counts of numeric,
        JSON null and other values (``n_numbers``, ``n_nulls``, ``n_other``), and its
        ``inferred_type`` (bigint, double or string).
    """
    value, number = col("_value"), col("_number")

    # The outer explode keeps a null-field row for entries with no fields, so entries can be counted in the same pass.
    field_counts = pin(
        entry_fields(documents, (), sections)
        .select(
            *columns(by),
            posexplode_outer("_fields").alias("_field_no", "field", "_value"),
        )
        .withColumn("_number", json_number(value))
        .groupBy(*columns(by), "field")
        .agg(
            count_if(coalesce("_field_no", lit(0)) == 0).alias("_entries_opened"),
            count(number).alias("n_numbers"),
            count_if(is_variant_null(value)).alias("n_nulls"),
            count_if(number.isNull() & ~is_variant_null(value)).alias("n_other"),
            bool_and((number == rint(number)) & (F.abs(number) < INFINITY)).alias(
                "_all_whole"
            ),
        )
    )
    entry_counts = field_counts.groupBy(*columns(by)).agg(
        F.sum("_entries_opened").alias("n_entries")
    )
    inferred_type = (
        when((col("n_other") > 0) | (col("n_numbers") == 0), "string")
        .when(col("_all_whole"), "bigint")
        .otherwise("double")
    )
    return null_safe_join(
        field_counts.filter(col("field").isNotNull()), entry_counts, by
    ).select(
        *columns(by),
        "field",
        "n_entries",
        "n_numbers",
        "n_nulls",
        "n_other",
        inferred_type.alias("inferred_type"),
    )


def _with_parsed_body(documents: DataFrame, data_schema: str) -> DataFrame:
    return with_json_object(
        documents, "body", object_schema(nested={"data": data_schema}), "_document"
    )


def _passthrough_columns(documents: DataFrame) -> list[Column]:
    return columns(columns_except(documents, ["body"]))
