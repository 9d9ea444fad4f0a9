"""Exact top-k inner product search with term-at-a-time scoring.

Rows are hash-partitioned into shards and queries into blocks. Each task searches one (block, shard) tile, so
its memory use is bounded regardless of input size. The task builds an inverted index of the shard. For each
query, it scatter-adds the weighted postings of the query's terms into a dense score array and selects the
top k with a partial sort. Spark then merges the per-shard results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from featurewatch.functions.columns import column, is_finite
from featurewatch.llm.batches import offsets_from_lengths, segment_ids

TERMS_PER_SHARD = 2**20
TERMS_PER_BLOCK = 2**19
LONG = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors to sparse rows (``id_col``, ``terms``, ``weights``) with weights ``floor(scale * x)``.

    Terms are the indices of non-zero weights, so vectors may differ in length or be empty. Vectors that are
    null or contain a null, NaN or infinite component are dropped.
    """
    vector = column(vector_col).cast("array<double>")
    entries = transform(
        vector, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    sparse = F.filter(entries, lambda entry: entry.weight != 0)
    valid_df = vectors.filter(forall(vector, is_finite)).select(
        column(id_col).alias("id"), sparse.alias("entries")
    )
    return valid_df.select("id", "entries.term", "entries.weight").toDF(
        id_col, "terms", "weights"
    )


def top_k_search(
    queries: DataFrame, rows: DataFrame, k: int, id_col: str = "vec_id"
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank``, ``id_col`` and ``score``.

    Both inputs have an integer ``id_col`` and equal-length integer arrays ``terms`` and ``weights``. A row with
    the query's own id is excluded, rows with no shared terms score 0, and ties are broken by ascending id. Rows
    containing nulls are dropped, and rows are deduplicated by id deterministically. Scores are clamped to the
    int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_blocks = _hash_partition(queries, id_col, "block", TERMS_PER_BLOCK)
    rows, n_shards = _hash_partition(rows, id_col, "shard", TERMS_PER_SHARD)

    def replicate_to_tiles(df: DataFrame, name: str, n_partitions: int):
        return df.withColumn(
            name, explode(sequence(lit(0), lit(n_partitions - 1)))
        ).groupBy("block", "shard")

    def search(block, shard):
        return _search_tile(_SparseRows(block), _SparseRows(shard), k)

    cogrouped = replicate_to_tiles(queries, "shard", n_shards).cogroup(
        replicate_to_tiles(rows, "block", n_blocks)
    )
    candidates_df = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    top_k_df = candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k_df.select("query_id", "rank", col("id").alias(id_col), "score")


def _hash_partition(
    df: DataFrame, id_col: str, name: str, terms_per_partition: int
) -> tuple[DataFrame, int]:
    """Hash valid rows into partitions of about ``terms_per_partition`` terms; return the rows and partition count."""
    array_cols = [
        col(col_name).cast("array<long>") for col_name in ("terms", "weights")
    ]
    valid_df = df.select(column(id_col).cast("long").alias("id"), *array_cols).filter(
        "id IS NOT NULL AND forall(arrays_zip(terms, weights), e -> e.terms IS NOT NULL AND e.weights IS NOT NULL)"
    )
    n_partitions = math.ceil(
        (valid_df.agg(F.sum(size("terms") + 1)).first()[0] or 1) / terms_per_partition
    )
    partition_id = pmod(xxhash64("id"), lit(n_partitions)).cast("int")
    return (
        valid_df.withColumns(
            {name: partition_id, "version": xxhash64("terms", "weights")}
        ),
        n_partitions,
    )


class _SparseRows:
    """Sparse vectors in compressed sparse row (CSR) layout, deduplicated and sorted by id."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("id", "ascending"), ("version", "ascending")])
        self.ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
        terms, weights = (
            table[name].take(first_indices).combine_chunks()
            for name in ("terms", "weights")
        )
        self.terms = terms.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()
        self.offsets = offsets_from_lengths(terms.value_lengths().to_numpy())
        self.largest_norm = np.bincount(
            segment_ids(self.offsets), np.abs(self.weights.astype(float))
        ).max(initial=0)


def _search_tile(queries: _SparseRows, rows: _SparseRows, k: int) -> pa.Table:
    # Fall back to arbitrary-precision Python integers if a sum could overflow int64.
    dtype = (
        np.int64 if queries.largest_norm * rows.largest_norm < LONG.max / 2 else object
    )
    term_order = np.argsort(rows.terms, kind="stable")
    posting_rows = segment_ids(rows.offsets)[term_order]
    posting_weights = rows.weights[term_order].astype(dtype)
    starts, ends = (
        np.searchsorted(rows.terms[term_order], queries.terms, side)
        for side in ("left", "right")
    )

    results = [np.empty((3, 0), np.int64)]
    for query_id, lo, hi in zip(queries.ids, queries.offsets, queries.offsets[1:]):
        scores = np.zeros(len(rows.ids), dtype)
        for start, end, weight in zip(
            starts[lo:hi], ends[lo:hi], queries.weights[lo:hi].tolist()
        ):
            np.add.at(
                scores, posting_rows[start:end], weight * posting_weights[start:end]
            )
        scores = scores.clip(LONG.min, LONG.max).astype(np.int64)
        # Take k + 1 candidates in case one is the query's own row.
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[rows.ids[top_indices] != query_id]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    rows.ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
