"""Tests that samples are correctly sized, unbiased and deterministic for a given seed."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, desc, when

from featurewatch.functions.randomness import ticket
from featurewatch.operators import joins, sampling, surveys
from featurewatch.operators.sampling import sample_size_by_group, sized_sample
from featurewatch.operators.surveys import (
    draw_requested_samples,
    requested_sample_sizes,
)
from featurewatch.plans import common_sql, streams
from featurewatch.plans import sampling as jobs
from tests.support import INF, NAN, query, rows

REQUESTS_SCHEMA = "id int, g int, confidence int, margin double"


def required_sample_size(population, confidence=95, margin=5):
    z_score = {90: 1.645, 95: 1.96, 99: 2.576}[confidence]
    margin_fraction = margin / 100
    uncorrected_size = z_score * z_score * 0.25 / (margin_fraction * margin_fraction)
    return math.ceil(uncorrected_size / (1 + (uncorrected_size - 1) / population))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def normalized_ranks(sample, population):
    """Return each sampled member's population rank, scaled to between 0 and 1. Duplicates get their mean rank."""
    ranks = group_by_key((member, index) for index, member in enumerate(population))
    mean_ranks = {member: mean(indices) for member, indices in ranks.items()}
    return [(mean_ranks[member] + 0.5) / len(population) for member in sample]


def is_centred(ranks):
    return abs(mean(ranks) - 0.5) <= 2 / math.sqrt(len(ranks))


@pytest.fixture(scope="module")
def people(spark):
    group = (
        when(col("id") < 20_000, 1)
        .when(col("id") < 21_000, None)
        .when(col("id") < 21_010, 2)
        .otherwise(3)
    )
    return spark.range(21_011).select(group.alias("g"), "id")


@pytest.mark.parametrize(
    "precision", [(80, 5), (95, 0), (95, -1), (95, NAN), (95, INF)]
)
def test_rejects_invalid_confidence_or_margin(people, precision):
    with pytest.raises(ValueError, match="confidence|margin"):
        sample_size_by_group(people, ["g"], [precision])


@pytest.mark.parametrize(
    ("max_ranked", "broadcast_limit"), [(100_000, 2**20), (100_000, 100), (10, 0)]
)
def test_sample_selects_lowest_random_keys_per_group(
    people, monkeypatch, max_ranked, broadcast_limit
):
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", max_ranked)
    monkeypatch.setattr(sampling, "LARGEST_GROUPS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    ranked_ids = group_by_key(people.orderBy(ticket(7, col("g"), col("id"))).collect())
    expected = {
        (g, id_, len(ids), required_sample_size(len(ids)))
        for g, ids in ranked_ids.items()
        for id_ in ids[: required_sample_size(len(ids))]
    }
    actual = rows(sized_sample(people, ["g"], ["id"], seed=7))
    assert set(actual) == expected and len(actual) == len(expected)


def test_sample_depends_on_seed_not_row_order_or_partitioning(people):
    baseline = rows(sized_sample(people, ["g"], ["id"]))
    assert (
        rows(sized_sample(people.orderBy(desc("id")).repartition(3), ["g"], ["id"]))
        == baseline
    )
    assert rows(sized_sample(people, ["g"], ["id"], seed=1)) != baseline


def test_no_grouping_keys_samples_table_as_one_group(people):
    assert Counter(
        rows(sized_sample(people, [], ["id"]), "population", "sample_size")
    ) == {(21_011, 378): 378}


def test_requests_get_first_matching_status(table):
    cases = [
        (1000, None, None, "ok", 278),
        (0, 99, 1.0, "ok", 0),
        (10**12, 95, 5.0, "ok", 385),
        (-1, 80, 0.0, "bad_confidence", None),
        (-1, 90, NAN, "bad_margin", None),
        (5, 90, INF, "bad_margin", None),
        (-1, 90, 5.0, "bad_population", None),
        (None, 90, 5.0, "bad_population", None),
    ]
    requests_df = table(
        "population bigint, confidence int, margin double", [case[:3] for case in cases]
    )
    assert requested_sample_sizes(requests_df).select(
        "status", "sample_size"
    ).collect() == [case[3:] for case in cases]


def test_requests_are_sampled_independently(table, people, monkeypatch):
    monkeypatch.setattr(surveys, "DRAWS_PER_PIECE", 100)
    valid = [
        (1, 1, None, None),
        (2, 1, None, None),
        (3, 1, 99, 1e-9),
        (4, 2, 90, 30.0),
        (5, 3, 95, 5.0),
    ]
    invalid = [(6, None, 95, 5.0), (7, 9, 95, 5.0), (8, 1, 98, 5.0), (9, 1, 95, 0.0)]
    requests_df = table(REQUESTS_SCHEMA, valid + invalid)
    column_args = {"request_col": "id", "by": ["g"], "member_col": "member"}
    population_df = (
        people.union(people.limit(50))
        .union(table("g int, id bigint", [(3, None)]))
        .toDF("g", "member")
    )
    result = draw_requested_samples(requests_df, population_df, **column_args)

    samples = group_by_key(rows(result.members, "id", "member"))
    expected_sizes = {
        1: required_sample_size(20_000),
        2: required_sample_size(20_000),
        3: 20_000,
        4: required_sample_size(10, 90, 30),
        5: 1,
    }
    assert {id_: len(members) for id_, members in samples.items()} == expected_sizes
    assert {
        id_: len(set(members)) for id_, members in samples.items()
    } == expected_sizes
    assert len(set(samples[1]) & set(samples[2])) < 30
    assert rows(result.refused) == [
        (6, "no_members"),
        (7, "no_members"),
        (8, "bad_confidence"),
        (9, "bad_margin"),
    ]
    assert rows(
        draw_requested_samples(
            requests_df, population_df.repartition(3), **column_args
        ).members
    ) == rows(result.members)


def test_members_are_sampled_uniformly_across_requests(table):
    requests_df = table(
        REQUESTS_SCHEMA, [(request_id, 1, 95, 30.0) for request_id in range(3000)]
    )
    population_df = table("g int, member int", [(1, member) for member in range(17)])
    sample_df = draw_requested_samples(
        requests_df, population_df, request_col="id", by=["g"], member_col="member"
    ).members
    inclusion_prob = required_sample_size(17, 95, 30) / 17
    counts = Counter(rows(sample_df, "member"))
    assert len(counts) == 17
    assert all(
        abs(n - 3000 * inclusion_prob)
        < 4 * math.sqrt(3000 * inclusion_prob * (1 - inclusion_prob))
        for n in counts.values()
    )


def test_branch_samples_are_correctly_sized_and_unbiased(spark, data_dir):
    populations = group_by_key(
        query(
            data_dir,
            "SELECT DISTINCT branch_id, snapshot_id FROM account_snapshots ORDER BY 2",
        )
    )
    samples = group_by_key(
        rows(jobs.sized_sample(spark, data_dir), "branch_id", "snapshot_id")
    )
    expected_sizes = {
        branch: required_sample_size(len(ids)) for branch, ids in populations.items()
    }
    assert {branch: len(set(ids)) for branch, ids in samples.items()} == expected_sizes
    ranks_by_branch = {
        branch: normalized_ranks(ids, populations[branch])
        for branch, ids in samples.items()
    }
    assert is_centred([rank for ranks in ranks_by_branch.values() for rank in ranks])
    assert is_centred(max(ranks_by_branch.values(), key=len))


def test_survey_samples_are_correctly_sized_and_unbiased(spark, data_dir):
    holders_sql = "SELECT DISTINCT branch_id, holder_id FROM account_snapshots WHERE branch_id + holder_id NOTNULL"
    populations = group_by_key(sorted(query(data_dir, holders_sql)))
    samples = group_by_key(
        rows(jobs.survey_samples(spark, data_dir), "survey_id", "holder_id")
    )
    requests_sql = "SELECT survey_id, branch_id, coalesce(confidence, 95), coalesce(margin, 5) FROM survey_requests"
    for survey_id, branch, confidence, margin in query(data_dir, requests_sql):
        if confidence in (90, 95, 99) and 0 < margin < INF and branch in populations:
            holders = samples.pop(survey_id)
            assert (
                len(holders)
                == len(set(holders))
                == required_sample_size(len(populations[branch]), confidence, margin)
            )
            assert is_centred(normalized_ranks(holders, populations[branch]))
    assert not samples


def test_estimated_shares_are_within_margin_of_error(spark, data_dir):
    exact_sql = common_sql.shares(
        common_sql.policy_counts(common_sql.MONTHLY_SNAPSHOTS), ["period"]
    )
    exact_shares = {
        tuple(key): share
        for *key, share in query(
            data_dir,
            f"SELECT period, feature, class_label, exact_share FROM ({exact_sql})",
        )
    }
    estimates = jobs.sampled_distribution(spark, data_dir).collect()
    estimated_shares = {row[:3]: row.estimated_share for row in estimates}
    errors = [
        abs(estimated_shares.pop(key, 0) - share) for key, share in exact_shares.items()
    ]
    assert (
        not estimated_shares
        and max(errors) <= 0.15
        and mean(error <= 0.05 for error in errors) >= 0.95
    )
    sample_counts = group_by_key(
        ((row.period, row.feature, row.population), row.n_sampled) for row in estimates
    )
    assert all(
        sum(counts) == required_sample_size(population)
        for (_, _, population), counts in sample_counts.items()
    )


def test_streaming_sample_has_no_arrival_order_bias(spark, data_dir):
    populations = group_by_key(
        query(
            data_dir,
            f"SELECT period, snapshot_id FROM ({common_sql.MONTHLY_SNAPSHOTS}) ORDER BY loaded_at, 2",
        )
    )
    sample_df = streams.stream_sized_sample(spark, data_dir)
    samples = group_by_key(rows(sample_df, "period", "snapshot_id"))
    expected_sizes = {
        (month, len(ids), required_sample_size(len(ids))): required_sample_size(
            len(ids)
        )
        for month, ids in populations.items()
    }
    assert (
        Counter(rows(sample_df, "period", "population", "sample_size"))
        == expected_sizes
    )
    assert all(
        Counter(ids) <= Counter(populations[month]) for month, ids in samples.items()
    )
    assert is_centred(
        [
            rank
            for month, ids in samples.items()
            for rank in normalized_ranks(ids, populations[month])
        ]
    )
