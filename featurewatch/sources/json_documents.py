"""Read JSON documents and parse them strictly.

Parsing runs in the JVM. The JVM parser has size limits, so documents fall back to a Python parser, but only if
they were rejected and are long enough to have hit a limit.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType
from pyspark.sql.pandas.types import to_arrow_type

from featurewatch.functions import large_json
from featurewatch.functions.columns import column, quoted, require_columns
from featurewatch.session import temporary_setting

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The JVM parser's lowest limit is the digit count of a number. Shorter input cannot hit any of its limits.
MIN_PARSER_LIMIT = 1000

# Pickle the fallback parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(large_json)


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row, with its path as ``document_id`` and its contents as ``body``."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        col("_metadata.file_path").alias("document_id"), col("value").alias("body")
    )


def with_json_object(
    df: DataFrame, text_col: str, schema: str, alias: str
) -> DataFrame:
    """Parse ``text_col`` as a JSON object with the given ``schema`` and add it as column ``alias``.

    The result is null unless the text is exactly one complete JSON object. Keys are case-sensitive, duplicate
    keys resolve to the last value, and a field of the wrong type is null without affecting the others.
    """
    require_columns(df, [text_col])
    # Spark's parsers ignore anything after the first value. To detect trailing content, wrap the text in an
    # array with its hash as a sentinel: the text is a single value if the sentinel is the second element.
    sentinel = xxhash64(column(text_col))
    wrapped = concat(
        lit("["), column(text_col), lit(","), sentinel.cast("string"), lit("]")
    )
    # try_parse_json is fast but rejects duplicate keys. from_json accepts them but raises on malformed
    # input when parsing to a variant, so validate the syntax first.
    is_well_formed = from_json(
        wrapped, "array<string>", STRICT_JSON_OPTIONS
    ).isNotNull()
    parsed = coalesce(
        try_parse_json(wrapped), when(is_well_formed, from_json(wrapped, "variant"))
    )
    # from_json captures the setting when it is resolved, so the session's value can be restored afterwards.
    with temporary_setting(df.sparkSession, DUPLICATE_KEYS_SETTING, "true"):
        parsed_df = df.withColumn("_parsed", parsed)

    is_single_value = try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    document = when(is_single_value, try_variant_get("_parsed", "$[0]", schema))
    data_type = DataType.fromDDL(schema)
    unparsed_text = when(col("_parsed").isNull(), column(text_col))
    fallback = _fallback_parse(
        unparsed_text,
        lambda value: large_json.conform_to_schema(value, data_type),
        data_type,
    )
    # explode is an optimization barrier: without it, each downstream filter would be pushed down and parse again.
    result = explode(array(coalesce(document, "_rescued")))
    return (
        parsed_df.withColumn("_rescued", fallback)
        .withColumn(alias, result)
        .drop("_parsed", "_rescued")
    )


def with_member_names(
    df: DataFrame, text_col: str, member: str, alias: str
) -> DataFrame:
    """Add column ``alias`` with the distinct keys of the nested object ``member``, in order of first appearance.

    Every document must contain that object.
    """

    def extract_keys(document: dict) -> list[str]:
        return list(map(large_json.encodable, document[member]))

    member_json = from_json(column(text_col), f"{quoted(member)} string")[member]
    unparsed_text = when(column(alias).isNull(), column(text_col))
    keys = coalesce(
        column(alias),
        _fallback_parse(unparsed_text, extract_keys, ArrayType(StringType())),
    )
    return df.withColumn(alias, json_object_keys(member_json)).withColumn(
        alias, array_distinct(keys)
    )


def _fallback_parse(
    unparsed_text: Column, convert: Callable[[object], object], result_type: DataType
) -> Column:
    arrow_type = to_arrow_type(result_type)

    def parse(texts):
        return pa.array(
            [text and convert(large_json.parse(text)) for text in texts.to_pylist()],
            arrow_type,
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from copying it into filters.
    parse_udf = arrow_udf(parse, result_type).asNondeterministic()
    return parse_udf(
        when(octet_length(unparsed_text) >= MIN_PARSER_LIMIT, unparsed_text)
    )
