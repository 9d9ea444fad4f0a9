"""Tests for physical plans: scans, predicate pushdown, column pruning and shuffles."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from featurewatch.operators import joins
from featurewatch.operators.classes import ClassScheme
from featurewatch.operators.distributions import period_distribution
from featurewatch.operators.requests import parse_requests
from featurewatch.operators.sampling import sized_sample
from featurewatch.plans import (
    attribution,
    binning,
    catalogs,
    drift,
    profiling,
    records,
    sampling,
    serving,
)
from featurewatch.plans.inputs import ACCOUNT_FEATURES, LOAN_FEATURES, read_snapshots
from featurewatch.sources.scratch import pin
from featurewatch.sources.tables import read_table
from tests.support import count_nodes, with_read_counter, final_plan, rows


@pytest.mark.parametrize(
    "job",
    [
        binning.quantile_splits,
        drift.baseline_distribution,
        profiling.monthly_profile,
        profiling.monthly_mode,
        profiling.monthly_null_rate,
    ],
)
def test_multi_feature_jobs_use_one_scan_and_no_python_udfs(spark, tiny_dir, job):
    plan = final_plan(job(spark, tiny_dir))
    assert count_nodes(plan, "FileScan") == 1
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize("denominator", ["period", "global"])
def test_period_distributions_read_each_row_once(spark, tiny_dir, denominator):
    df, n_read = with_read_counter(read_snapshots(spark, tiny_dir))
    plan = final_plan(
        period_distribution(df, "ref_date", ACCOUNT_FEATURES, denominator=denominator)
    )
    assert n_read.value == read_snapshots(spark, tiny_dir).count()
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize("job", [catalogs.catalog_report, serving.serving_rejections])
def test_json_is_scanned_once_and_only_parse_failures_use_python_fallback(
    spark, tiny_dir, job
):
    plan = final_plan(job(spark, tiny_dir))
    assert count_nodes(plan, "FileScan") == 1
    assert (
        plan.count("Python")
        == count_nodes(plan, r"ArrowEvalPython.*isnull\(_parsed")
        == 1
    )


def test_sketches_are_merged_in_two_levels(spark, tiny_dir, many_tasks):
    plan = final_plan(binning.quantile_splits(spark, tiny_dir))
    assert (
        count_nodes(plan, "Exchange hashpartitioning") == 2
        and "SinglePartition" not in plan
    )


def test_distribution_totals_use_broadcast_join(spark, tiny_dir, many_tasks):
    plan = final_plan(
        period_distribution(read_snapshots(spark, tiny_dir), "ref_date", ["employer"])
    )
    assert count_nodes(plan, "BroadcastHashJoin") == 1 and "SortMergeJoin" not in plan


def test_surveys_without_sample_avoids_global_sort(spark, tiny_dir, many_tasks):
    plan = final_plan(sampling.surveys_without_sample(spark, tiny_dir))
    assert (
        count_nodes(plan, "FileScan") == 2
        and "rangepartitioning" not in plan
        and "ExistingRDD" not in plan
    )


def test_baseline_date_filter_is_pushed_down_to_parquet(spark, tiny_dir):
    plan = final_plan(drift.baseline_distribution(spark, tiny_dir))
    assert (
        "GreaterThanOrEqual(ref_date,2023-01-01), LessThan(ref_date,2023-03-02)" in plan
    )
    assert "remark" not in plan


def test_row_wise_jobs_do_not_shuffle(spark, tiny_dir):
    for job in (binning.assign_bins, records.linear_projection, records.filter_equals):
        assert count_nodes(final_plan(job(spark, tiny_dir)), "Exchange") == 0


def test_top_k_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in final_plan(records.top_k(spark, tiny_dir))
    assert (
        count_nodes(
            final_plan(records.projected_top_k(spark, tiny_dir)),
            "WindowGroupLimit.*Partial",
        )
        == 1
    )


def test_expensive_expressions_are_not_duplicated_in_filters(spark, tiny_dir):
    assert (
        final_plan(serving.serving_rejections(spark, tiny_dir)).count("parseJson") == 1
    )
    assert (
        count_nodes(
            final_plan(attribution.shap_top_reasons(spark, tiny_dir)), "ArrowEvalPython"
        )
        == 1
    )


def test_only_tables_within_size_limit_are_broadcast(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for n_rows, expected in [(10, 1), (1000, 0)]:
        joined = joins.null_safe_join(
            spark.range(5000), joins.broadcast_if_small(spark.range(n_rows)), ["id"]
        )
        assert count_nodes(final_plan(joined), "BroadcastHashJoin") == expected


def test_hot_key_uses_skew_join_above_broadcast_limit(spark, configure, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 100, NULL) AS g", "id"
    )
    assert "skew=true" in final_plan(sized_sample(skewed_df, ["g"], ["id"]))


def test_splits_above_broadcast_limit_use_salted_join(spark, configure, monkeypatch):
    skewed_df = spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id % 100, NULL) AS g", "id % 7 AS x"
    )
    groups = skewed_df.select("g").distinct()
    splits = groups.selectExpr(
        "g", "'x' AS feature", "array(double(coalesce(g, 3) % 7)) AS splits"
    )
    scheme = ClassScheme(skewed_df, ["x"], splits, by=["g"])
    broadcast_result = rows(scheme.count(skewed_df, col("g")))

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)
    configure("spark.sql.adaptive.enabled", "false")
    counts = scheme.count(skewed_df, col("g"))
    assert (
        rows(counts) == broadcast_result
        and count_nodes(final_plan(counts), "SortMergeJoin.*_salt") == 2
    )
    joined = joins.group_lookup(pin(groups), ["g"], skewed_df)(skewed_df)
    partition_sizes = [
        n for _, n in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 8_000


def test_rejected_requests_are_counted_without_extra_scan(spark, tiny_dir):
    deliveries = read_table(spark, tiny_dir, "scoring_requests")
    instrumented_df, n_read = with_read_counter(deliveries)
    accepted, rejected_counts = parse_requests(
        instrumented_df, LOAN_FEATURES
    ).read_once(pin)
    assert n_read.value == deliveries.count()
    parsed = parse_requests(deliveries, LOAN_FEATURES)
    assert (accepted.count(), rejected_counts) == (
        parsed.accepted().count(),
        dict(parsed.left_out().collect()),
    )


@pytest.mark.parametrize(("n_broken", "expected"), [(0, {}), (5, {"bad_json": 5})])
def test_rejected_requests_are_counted_when_none_are_accepted(
    spark, n_broken, expected
):
    # Synthetic payloads containing truncated JSON.
    deliveries = spark.range(n_broken).selectExpr(
        "id AS request_id", "id AS received_at", "'{' AS payload"
    )
    parsed = parse_requests(deliveries, LOAN_FEATURES)
    assert (
        parsed.read_once(lambda accepted: pin(accepted.groupBy("applied_on").count()))[
            1
        ]
        == expected
    )
