"""Test top-k search against brute-force pairwise scoring."""

import random

import pytest
from pyspark.sql.functions import lit

from featurewatch.llm import jobs, search
from featurewatch.llm.jobs_sql import NEAREST_VECTORS
from tests.support import INF, NAN, assert_matches_sql, assert_rows, rows

SPARSE_SCHEMA = "vec_id long, terms array<int>, weights array<long>"
DENSE_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(query_ids, vectors, k):
    for query_id in query_ids:
        dot_products = {
            n: sum(w * vectors[query_id].get(t, 0) for t, w in v.items())
            for n, v in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda n: (-dot_products[n], n)
        )[:k]
        yield from [
            (query_id, rank, n, dot_products[n]) for rank, n in enumerate(top_ids, 1)
        ]


@pytest.mark.parametrize("k", [1, 7, 500])
def test_sparse_search_matches_brute_force_with_ties_across_blocks_and_shards(
    table, monkeypatch, k
):
    monkeypatch.setattr(search, "TERMS_PER_SHARD", 150)
    monkeypatch.setattr(search, "TERMS_PER_BLOCK", 30)
    rng = random.Random(k)
    vectors = {
        n: {t: rng.randint(-2, 2) for t in rng.sample(range(12), rng.randrange(6))}
        for n in range(-20, 130)
    }
    vectors |= dict.fromkeys(range(130, 200), {1: 2, 2: 2})
    df = table(
        SPARSE_SCHEMA, [(n, list(v), list(v.values())) for n, v in vectors.items()]
    ).withColumn("shard", lit("clash"))
    result_df = search.top_k_search(df.filter("vec_id % 10 = 0"), df.union(df), k)
    assert_rows(result_df, brute_force_top_k(range(-20, 200, 10), vectors, k))


def test_skips_invalid_vectors_and_handles_mixed_dimensions(table):
    invalid_rows = [(4, None), (5, [None]), (6, [NAN, 1.0]), (7, [INF]), (None, [1.0])]
    df = search.quantize(
        table(
            DENSE_SCHEMA,
            [
                (0, [1.0, -0.001]),
                (1, []),
                (2, [0.5]),
                (3, [0.0, 1.0, 1.0]),
                *invalid_rows,
            ],
        )
    )
    result_df = search.top_k_search(df.filter("vec_id IN (0, 4, 6)"), df, 5)
    assert rows(result_df) == [(0, 1, 2, 32768), (0, 2, 1, 0), (0, 3, 3, -256)]


def test_scores_are_clamped_to_int64_range(table):
    df = search.quantize(table(DENSE_SCHEMA, [(0, [1e30]), (1, [1e30]), (2, [-1e30])]))
    assert rows(search.top_k_search(df.filter("vec_id = 0"), df, 2)) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]


def test_returns_no_rows_for_empty_inputs_or_self_matches(table):
    single_row_df = table(SPARSE_SCHEMA, [(0, [1], [1])])
    empty_df = table(SPARSE_SCHEMA, [])
    for queries_df, candidates_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert rows(search.top_k_search(queries_df, candidates_df, 3)) == []


def test_nearest_vectors_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(jobs.nearest_vectors(spark, data_dir), NEAREST_VECTORS, data_dir)
