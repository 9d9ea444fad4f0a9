"""Tests for quantile splits, bin labels and bin assignment."""

import bisect
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Bucketizer

from featurewatch.operators import joins, quantiles
from featurewatch.operators.binning import (
    EXACT,
    assign_bins,
    bin_ranges,
    cuts_by_feature,
    quantile_splits,
)
from featurewatch.plans import binning as jobs
from featurewatch.plans.inputs import ACCOUNT_AMOUNTS
from tests.support import INF, NAN, query, rows


def reference_splits(values, n_bins=10):
    values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    quantile_values = (
        [values[-(-k * len(values) // n_bins) - 1] for k in range(1, n_bins)]
        if values
        else []
    )
    cuts = sorted({q for q in quantile_values if math.isfinite(q)})
    return [-INF, *([cuts[0] + 0.001] if len(cuts) == 1 else cuts), INF]


def is_near_decile(cut, sorted_values, decile):
    """Return whether `cut` occurs at a rank within 1% of the value count, plus one, of the decile's rank."""
    min_rank = bisect.bisect_left(sorted_values, cut) + 1
    max_rank = bisect.bisect_right(sorted_values, cut)
    target_rank = -(-decile * len(sorted_values) // 10)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


@pytest.mark.parametrize("relative_error", [EXACT, 0.01])
def test_splits_support_all_numeric_types(table, relative_error):
    df = table(
        "whole bigint, money decimal(10,2), `a.b` smallint, seven double, rare int, half int, void double, word string",
        [
            (
                n,
                Decimal(n),
                n,
                7.0,
                int(n == 20),
                int(n > 10),
                NAN if n % 2 else None,
                "x",
            )
            for n in range(1, 21)
        ],
    )
    fitted = {
        name: (splits, n)
        for name, splits, n in rows(quantile_splits(df, relative_error=relative_error))
    }
    expected_uniform = ([-INF, *range(2, 20, 2), INF], 20)
    assert fitted == {
        "whole": expected_uniform,
        "money": expected_uniform,
        "a.b": expected_uniform,
        "seven": ([-INF, 7.001, INF], 20),
        "rare": ([-INF, 0.001, INF], 20),
        "half": ([-INF, 0, 1, INF], 20),
        "void": ([-INF, INF], 0),
    }


@pytest.mark.parametrize("relative_error", [EXACT, 0.01])
def test_splits_are_empty_without_numeric_columns(table, relative_error):
    splits = quantile_splits(
        table("word string", [("x",)]), relative_error=relative_error
    )
    assert (splits.columns, rows(splits)) == (["feature", "splits", "n_values"], [])


@pytest.mark.parametrize("relative_error", [EXACT, 0.01])
def test_empty_input_returns_one_bin_per_feature(table, relative_error):
    assert rows(
        quantile_splits(table("x double", []), relative_error=relative_error)
    ) == [("x", [-INF, INF], 0)]


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_range_refinement_finds_exact_quantiles_of_edge_case_distributions(
    table, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 1e3) for _ in range(997)],
        "narrow": [5e9 + n for n in range(1000)],
        "neighbours": [1 + n * 2.0**-52 for n in range(600)] + [1.001],
        "hot value": [0.0] * 400 + [-0.0] * 50 + [rng.random() for _ in range(550)],
        "tiny": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-320, -300) for _ in range(500)
        ],
        "extreme": [INF] * 150 + [-INF] * 150 + [1.7e308, -1.7e308, NAN, None] * 100,
        "void": [None, NAN],
        None: [4.0],
    }
    df = table(
        "g string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    ).repartition(5)
    fitted = dict(
        rows(quantile_splits(df, by=["g"], relative_error=EXACT), "g", "splits")
    )
    assert fitted == {name: reference_splits(values) for name, values in groups.items()}


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.none() | st.floats()), min_size=1, max_size=60
    ),
    st.integers(2, 12),
)
def test_exact_splits_match_full_sort(table, pairs, n_bins):
    groups = defaultdict(list)
    for group, value in pairs:
        groups[group].append(value)
    splits = quantile_splits(
        table("g int, x double", pairs), by=["g"], n_bins=n_bins, relative_error=EXACT
    )
    assert dict(rows(splits, "g", "splits")) == {
        g: reference_splits(values, n_bins) for g, values in groups.items()
    }


def test_bin_labels(table):
    splits = table(
        "feature string, splits array<double>",
        [
            ("a", [20.0, 10.0, 10.0, NAN, None]),
            ("b", []),
            ("c", [-2.5, -0.001, 0.004, 0.125, 1.005, 1.25e7]),
        ],
    )
    assert [
        label
        for _, _, label in rows(bin_ranges(splits), "feature", "bin", "class_label")
    ] == [
        *["c0:(-Infinity,10.0)", "c1:[10.0,20.0)", "c2:[20.0,Infinity)"],
        "c0:(-Infinity,Infinity)",
        *[
            "c0:(-Infinity,-2.5)",
            "c1:[-2.5,0.0)",
            "c2:[0.0,0.0)",
            "c3:[0.0,0.13)",
            "c4:[0.13,1.01)",
        ],
        *["c5:[1.01,1.25E7)", "c6:[1.25E7,Infinity)"],
    ]


@pytest.mark.parametrize("n_cuts", [1, 2, 9, 64, 200, 255, 256])
def test_bins_match_mllib_bucketizer(table, n_cuts):
    splits = [-INF, *map(float, range(1, n_cuts + 1)), INF]
    df = table(
        "x double",
        zip([-INF, INF, NAN, None, *[n / 2 for n in range(-2, 2 * n_cuts + 4)]]),
    )
    bucketizer = Bucketizer(
        splits=splits, inputCol="x", outputCol="wanted", handleInvalid="keep"
    )
    binned = bucketizer.transform(assign_bins(df, ["x"], {"x": splits}))
    assert all(
        actual == expected for actual, expected in rows(binned, "x_bin", "wanted")
    )


def test_assign_bins_handles_negative_zero_and_features_without_splits(table):
    df = table("x double, y double", [(-0.0, 5.0), (-1.0, NAN)])
    assert rows(assign_bins(df, ["x", "y"], {"x": [0.0]}), "x_bin", "y_bin") == [
        (0, 1),
        (1, 0),
    ]


def test_cuts_by_feature_rejects_per_group_splits(table):
    splits = table(
        "g int, feature string, splits array<double>",
        [(1, "x", [1.0]), (2, "x", [2.0])],
    )
    with pytest.raises(ValueError, match="several rows"):
        cuts_by_feature(splits, ["x"])


def test_approximate_snapshot_splits_are_within_one_percent(spark, data_dir):
    fitted = defaultdict(list)
    for row in jobs.quantile_splits(spark, data_dir).orderBy("split_no").collect():
        fitted[row.feature, row.n_values].append(row.split_value)
    assert {feature for feature, _ in fitted} == {
        *ACCOUNT_AMOUNTS,
        "cindcd_active",
        "cindcd_person_type",
    }
    for (feature, n_values), (lower_bound, *cuts, upper_bound) in fitted.items():
        statement = f"SELECT {feature}::DOUBLE AS x FROM account_snapshots WHERE NOT isnan(x) ORDER BY x"
        values = [value for (value,) in query(data_dir, statement)]
        quantile_values = [round(cuts[0] - 0.001, 9)] if len(cuts) == 1 else cuts
        assert (lower_bound, upper_bound, n_values) == (-INF, INF, len(values))
        assert all(
            any(is_near_decile(q, values, k) for q in quantile_values)
            for k in range(1, 10)
        )
        assert all(
            any(is_near_decile(q, values, k) for k in range(1, 10))
            for q in quantile_values
        )


def test_cumulative_snapshot_deciles_are_within_one_percent(spark, data_dir):
    deciles = defaultdict(list)
    for row in (
        jobs.cumulative_splits_approx(spark, data_dir).orderBy("decile").collect()
    ):
        deciles[row.feature, row.period].append(row)
    for feature in ACCOUNT_AMOUNTS:
        statement = f"SELECT date_trunc('month', ref_date)::DATE, {feature}::DOUBLE FROM account_snapshots"
        dated_values = [
            (month, value) for month, value in query(data_dir, statement) if month
        ]
        for period in {month for month, _ in dated_values}:
            history = sorted(
                x
                for month, x in dated_values
                if month <= period and x is not None and not math.isnan(x)
            )
            actual = deciles.pop((feature, period), [])
            assert [row.decile for row in actual] == (
                list(range(1, 10)) if history else []
            )
            assert all(
                row.n_values == len(history)
                and is_near_decile(row.cut, history, row.decile)
                for row in actual
            )
            assert [row.cut for row in actual] == sorted(row.cut for row in actual)
    assert not deciles
