"""Near-duplicate detection using MinHash LSH with tensored banding. Matches are verified on full shingle sets.

Texts are scanned twice and sketched without a shuffle. Documents with identical shingle sets are deduplicated
before candidate search, so exact duplicates add no search cost. Full shingle sets are materialized only for
documents that share a bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    max_by,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from featurewatch.functions.columns import column, columns
from featurewatch.llm.frames import (
    lookup_join,
    with_join_hint,
    materialize,
    with_group_aggregates,
)
from featurewatch.llm.linking import Linker
from featurewatch.llm.minhash import SimilarityConfig, shingle_set, sketch


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id with ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is marked as kept. Null and
    empty texts have no shingles and never match. Rows with a null id are ignored, and for duplicate ids the row
    with the longest text is used.
    """
    return _build_duplicate_groups(
        _deduplicate_by_id(docs, id_col, text_col), similarity, id_col, text_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row per group from :func:`near_duplicate_groups`, plus all rows with a null id."""
    unique_docs = _deduplicate_by_id(docs, id_col, text_col)
    ids_to_drop = materialize(
        _build_duplicate_groups(unique_docs, similarity, id_col, text_col)
        .filter("NOT kept")
        .select(column(id_col))
    )
    return unique_docs.join(with_join_hint(ids_to_drop, 8), id_col, "anti").select(
        columns(docs.columns)
    )


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    ).filter("id IS NOT NULL")
    sketches = materialize(
        texts.select("id", sketch(col("text"), similarity).alias("made")).select(
            "id", "made.*"
        )
    )
    non_empty = sketches.filter("size > 0")
    digests = with_group_aggregates(
        non_empty.select("id", "digest"), "digest", col("id"), original=F.min("id")
    )
    exact_duplicates = with_join_hint(
        materialize(digests.filter("id > original").select("id", "original")), 16
    )

    entries = materialize(
        _bucket_entries(non_empty.join(exact_duplicates, "id", "anti"))
    )
    candidates = texts.join(
        with_join_hint(materialize(entries.select("id").distinct()), 8), "id", "semi"
    )
    sets = materialize(
        candidates.select(
            "id", shingle_set(col("text"), similarity).alias("made")
        ).select("id", "made.*")
    )
    groups = Linker(sets, similarity.min_percent).link(entries)

    joined = sketches.join(exact_duplicates, "id", "left").selectExpr(
        "id", "size", "coalesce(original, id) AS original"
    )
    joined = lookup_join(
        joined, groups.toDF("original", "component"), "original", 16, col("id"), "left"
    )
    component = coalesce("component", "original")
    return joined.select("id", "size", component, component == col("id")).toDF(
        id_col, "n_shingles", "component_id", "kept"
    )


def _bucket_entries(sketches: DataFrame) -> DataFrame:
    """Return LSH bucket memberships: ``bucket``, ``id``, ``pivot`` and the pivot's ``centrality``.

    A half key unique to one document cannot be part of a shared key, so most documents never generate a hash
    table key. A bucket's pivot is the member with the most frequent half keys, which makes it the most likely
    to be similar to the others. Buckets with identical members are deduplicated.
    """
    half_keys = sketches.select("id", explode("halves").alias("half"))
    shared_half_keys = (
        with_group_aggregates(half_keys, "half", col("id"), holders=count("*"))
        .filter("holders > 1")
        .groupBy("id")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("holders").alias("centrality"),
        )
    )
    keys = (
        materialize(shared_half_keys.filter("size(halves) > 1"))
        .selectExpr("*", "posexplode(halves) AS (place, first)")
        .selectExpr(
            "id",
            "centrality",
            "first",
            "explode(slice(halves, place + 2, size(halves))) AS second",
        )
        .selectExpr("xxhash64(first, second) AS key", "id", "centrality")
    )
    pivot = F.max(struct("centrality", col("id").alias("pivot")))
    membership_hash = bit_xor(xxhash64("id"))
    entries = with_group_aggregates(
        keys, "key", col("id"), bucket=membership_hash, members=count("*"), best=pivot
    )
    return entries.filter("members > 1").select("bucket", "id", "best.*").distinct()


def _deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep the row with the longest text for each non-null id. Only rows with duplicate ids are shuffled."""
    counts = docs.groupBy(column(id_col).alias("id")).count()
    duplicate_ids = materialize(
        counts.filter("count > 1 AND id IS NOT NULL").select("id")
    ).toDF(id_col)
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = with_join_hint(duplicate_ids, 8)
    row = struct(*columns(docs.columns))
    longest_row = max_by(row, struct(length(column(text_col)), to_json(row)))
    deduplicated = (
        docs.join(duplicate_ids, id_col, "semi")
        .groupBy(column(id_col).alias("id"))
        .agg(longest_row.alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        docs.join(duplicate_ids, id_col, "anti")
    )
