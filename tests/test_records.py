"""Tests for flattening, projecting, ranking and summarising records."""

import random

import pytest

from featurewatch.operators import records
from featurewatch.operators.ranking import best_first, rank_rows, top_k
from tests.support import INF, NAN, rows

GROWTH = {"damage": "damage_growth", "armor": "armor_growth"}


@pytest.fixture(scope="module")
def heroes(table):
    return table(
        "key string, name string, title string, damage double, damage_growth double, armor double, armor_growth double",
        [
            ("a", "Alder", "the Bold", 70.0, 1.0, 30.0, 4.0),
            ("b", "Birch", "", 60.0, 2.0, 35.0, 4.0),
            ("c", "Cedar", None, 47.0, 3.0, 20.0, None),
        ],
    )


def test_flatten_uses_last_struct_on_name_collision_even_if_null(table):
    df = table(
        "id int, info struct<speed: bigint, `a.b`: bigint>, stats struct<hp: double, speed: double>",
        [(1, (3, 4), (500.0, None)), (2, None, None)],
    )
    flat = records.flatten_records(df)
    assert flat.dtypes == [
        ("id", "int"),
        ("a.b", "bigint"),
        ("hp", "double"),
        ("speed", "double"),
    ]
    assert rows(flat) == [(1, 4, 500.0, None), (2, None, None, None)]
    with pytest.raises(ValueError, match="no struct column named id"):
        records.flatten_records(df, ["id"])


def test_label_is_null_if_any_part_is_null(heroes):
    labelled = records.with_label(heroes, ["name", "title"])
    assert rows(labelled, "full_name") == [("Alder, the Bold",), ("Birch, ",), (None,)]


def test_each_level_is_projected_from_base_value(heroes):
    projected = records.linear_projection(
        heroes.filter("key = 'c'"), GROWTH, [0, 10, 18]
    )
    assert rows(projected, "level", "damage", "armor") == [
        (0, 47, 20),
        (10, 77, None),
        (18, 101, None),
    ]


def test_rankings_vary_by_level(heroes):
    ranks = records.ranks_by_level(heroes, GROWTH, [0, 10, 18], "key")
    assert rows(ranks) == [("a", 1, 2, 3), ("b", 2, 1, 2), ("c", 3, 3, 1)]
    top_ranked = records.projected_top_k(heroes, GROWTH, [0, 10, 18], "key", k=1)
    assert rows(top_ranked, "level", "key") == [(0, "a"), (10, "b"), (18, "c")]


def test_summary_and_filter(heroes):
    projected = records.linear_projection(heroes, GROWTH, [10])
    assert rows(records.summarise(projected, {"damage": "mean", "armor": "min"})) == [
        (3, 79, 70)
    ]
    assert rows(records.summarise(projected.limit(0), {"damage": "max"})) == [(0, None)]
    assert rows(records.filter_equals(projected, "damage", 80), "key") == [
        ("a",),
        ("b",),
    ]
    with pytest.raises(ValueError, match="unknown aggregates best"):
        records.summarise(projected, {"damage": "best"})


def test_nan_ranks_first_and_null_last(table):
    df = table("id int, x double", enumerate([None, -INF, 0.0, -0.0, INF, NAN]))
    for ranked in (
        top_k(df, best_first(["x"], ["id"])),
        rank_rows(df, best_first(["x"], ["id"])),
    ):
        assert [id_ for _, id_ in rows(ranked, "place", "id")] == [5, 4, 2, 3, 1, 0]


@pytest.mark.parametrize("by", [[], ["g"]])
def test_ranks_are_consecutive_across_partitions(table, many_tasks, by):
    rng = random.Random(5)
    data = [
        (id_, rng.choice([None, 1, 1, 1, id_ % 7]), rng.randrange(20))
        for id_ in range(3000)
    ]
    df = table("id int, g int, x int", data)
    order = best_first(["x"], ["id"])
    expected, group_counts = {}, {}
    for id_, g, _ in sorted(data, key=lambda row: (-row[2], row[0])):
        group = g if by else "all"
        expected[id_] = group_counts[group] = group_counts.get(group, 0) + 1
    assert dict(rows(rank_rows(df, order, by=by), "id", "place")) == expected
    for k in (3, 1200):
        assert dict(rows(top_k(df, order, k, by=by), "id", "place")) == {
            i: n for i, n in expected.items() if n <= k
        }
