"""Tests for feature profiling: modes, mode shares and null rates."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from featurewatch.operators.profile import (
    approximate_monthly_mode,
    monthly_null_rate,
    monthly_profile,
    profile_by_month,
    profile_columns,
)
from featurewatch.plans import profiling as jobs
from tests.support import INF, NAN, assert_rows, count_nodes, final_plan, query, rows

JAN, FEB = date(2024, 1, 17), date(2024, 2, 29)


@pytest.fixture(scope="module")
def scores(table):
    january_rows = [
        (1, JAN, 9, "X"),
        (2, JAN, 10, "X"),
        (3, JAN, 9, "Y"),
        (4, JAN, 10, None),
    ]
    other_rows = [(5, FEB, None, "Y"), (6, FEB, None, "Z"), (7, None, 1, "undated")]
    return table(
        "id bigint, ref_date date, score int, city string", january_rows + other_rows
    )


def test_profile_is_sorted_and_keeps_all_null_features(scores):
    profile = monthly_profile(scores, "ref_date", ["id"])
    assert profile.select(
        "period", "feature", "mode_value", "mode_share", "null_pct"
    ).collect() == [
        ("202401", "city", "X", 0.5, 25),
        ("202401", "score", "10", 0.5, 0),
        ("202402", "city", "Z", 0.5, 0),
        ("202402", "score", None, 0, 100),
    ]


def test_null_rates_match_profile(scores):
    rates = monthly_null_rate(scores, "ref_date", ["id"])
    assert rows(rates) == rows(
        monthly_profile(scores, "ref_date", ["id"]), *rates.columns
    )


def test_mode_ties_resolve_to_largest_value_in_native_type_order(table):
    ties = {
        "count tinyint": (9, 10, "10"),
        "feature bigint": (2**62, 2**62 + 1, str(2**62 + 1)),
        "`a.b` float": (1.5, 2.35, "2.35"),
        "nan double": (INF, NAN, "NaN"),
        "zero double": (-1.0, -0.0, "0.0"),
        "money decimal(12,2)": (Decimal("9.5"), Decimal(10), "10.00"),
        "flag boolean": (False, True, "true"),
        "word string": ("￿", "\U0001f600", "\U0001f600"),
        "day date": (JAN, FEB, "2024-02-29"),
        "moment timestamp_ntz": (
            datetime(2024, 1, 1),
            datetime(2024, 1, 1, 8),
            "2024-01-01 08:00:00",
        ),
    }
    smaller, larger, expected = zip(*ties.values())
    df = table(", ".join(ties), [larger, smaller])
    assert dict(rows(profile_columns(df, df.columns), "feature", "mode_value")) == dict(
        zip(df.columns, expected)
    )


def test_signed_zeros_are_equal_and_nan_is_not_null(table):
    df = table("x double", zip([0.0, -0.0, NAN, None]))
    assert rows(profile_columns(df, ["x"]), "mode_value", "mode_count", "n_nulls") == [
        ("0.0", 2, 1)
    ]


@pytest.mark.parametrize("operator", [monthly_profile, monthly_null_rate])
def test_no_columns_or_no_rows_returns_empty_result_with_same_schema(scores, operator):
    schema = operator(scores, "ref_date").dtypes
    for empty_df in (
        operator(scores, "ref_date", scores.columns),
        operator(scores.limit(0), "ref_date"),
    ):
        assert (empty_df.dtypes, rows(empty_df)) == (schema, [])


def test_small_groups_are_shuffled_once_before_unpivot(spark, tiny_dir, many_tasks):
    plan = final_plan(jobs.branch_profile(spark, tiny_dir))
    assert count_nodes(plan, "Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


@pytest.mark.parametrize(("values_per_task", "n_shuffles"), [(8, 3), (40, 1)])
def test_grouped_profile_matches_profiling_each_group_separately(
    table, many_tasks, monkeypatch, values_per_task, n_shuffles
):
    monkeypatch.setattr(
        "featurewatch.operators.profile.VALUES_PER_TASK", values_per_task
    )
    large_group = [(1, JAN, float(n % 3), "ab"[n % 2]) for n in range(30)]
    null_group = [
        (None, JAN, NAN, ""),
        (None, JAN, NAN, ""),
        (None, JAN, INF, None),
        (None, FEB, None, None),
    ]
    small_groups = [
        (2, JAN, -0.0, "a"),
        (2, JAN, 0.0, "b"),
        (2, JAN, 1.0, None),
        (2, None, 5.0, "c"),
        (3, None, 1.0, "c"),
    ]
    df = table(
        "g int, d date, x double, period string",
        large_group + null_group + small_groups,
    )
    expected = [
        (group, *row)
        for group in (1, 2, 3, None)
        for row in rows(
            monthly_profile(df.filter(col("g").eqNullSafe(group)), "d", ["g"])
        )
    ]
    profile = profile_by_month(df, "d", ["x", "period"], by=["g"])
    assert_rows(profile, expected)
    assert count_nodes(final_plan(profile), "Exchange") == n_shuffles


def test_grouped_profile_is_empty_for_no_columns_or_no_rows(scores):
    assert rows(profile_by_month(scores, "ref_date", [], by=["city"])) == []
    assert (
        rows(profile_by_month(scores.limit(0), "ref_date", ["score"], by=["city"]))
        == []
    )


def test_sketch_stays_within_error_bound_at_high_cardinality(spark):
    df = spark.range(200_000, numPartitions=7).select(
        lit(JAN).alias("d"),
        when(col("id") % 100 == 0, -1).otherwise(col("id")).alias("one_percent"),
        col("id").alias("unique"),
        lit(None).cast("string").alias("void"),
    )
    modes = {
        row.feature: row
        for row in approximate_monthly_mode(df, "d", df.columns[1:]).collect()
    }
    assert (modes["one_percent"].mode_value, modes["one_percent"].mode_share) == (
        "-1",
        pytest.approx(0.01, abs=0.001),
    )
    assert (
        0 <= int(modes["unique"].mode_value) < 200_000
        and modes["unique"].mode_share <= 0.001
    )
    assert (
        modes["void"].mode_value,
        modes["void"].mode_share,
        modes["void"].null_pct,
    ) == (None, 0, 100)


def test_approximate_snapshot_modes_are_within_error_bound(spark, data_dir):
    counts = defaultdict(Counter)
    for feature in ("employer", "postal_code", "remark"):
        sql = f"SELECT strftime(ref_date, '%Y%m'), {feature} FROM account_snapshots WHERE ref_date NOTNULL"
        for month, value in query(data_dir, sql):
            counts[month, feature][value] += 1
    for row in jobs.monthly_mode_approx(spark, data_dir).collect():
        value_counts = counts.pop((row.period, row.feature))
        assert (row.n_rows, row.null_pct) == (
            value_counts.total(),
            value_counts.pop(None, 0) / row.n_rows * 100,
        )
        assert (
            (row.mode_value in value_counts)
            if value_counts
            else (row.mode_value is None)
        )
        assert (
            value_counts[row.mode_value]
            >= max(value_counts.values(), default=0) - 0.001 * row.n_rows
        )
        assert row.mode_share == pytest.approx(
            value_counts[row.mode_value] / row.n_rows, abs=0.001
        )
    assert not counts
