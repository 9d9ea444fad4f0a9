"""The Population Stability Index (PSI) between class distributions.

A categorical feature may have as many classes as rows, so window functions are used only for groups whose
cardinality has been measured and is low. Otherwise, totals are aggregated and joined back, and classes are equi-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from featurewatch.functions import stability
from featurewatch.functions.columns import column, columns, require_columns
from featurewatch.functions.periods import period_column
from featurewatch.functions.stability import EPSILON
from featurewatch.operators.classes import count_keys
from featurewatch.operators.joins import hint_if_small, null_safe_join
from featurewatch.operators.partitioning import make_group_partitioner
from featurewatch.operators.ranking import first_per_key
from featurewatch.sources.scratch import pin

MISSING_POLICIES = ("smooth", "null")
# Target number of class counts sorted per task when groups are co-located with their baselines.
COUNTS_PER_TASK = 100_000


def with_totals(
    counts: DataFrame, group_keys: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_total`` to a count table: the row count per feature and ``group_keys`` (all keys by default).

    The totals are broadcast to avoid shuffling the classes on low-cardinality keys. With grouping keys, the size
    of the totals is checked first, so ``counts`` should be cheap to recompute.
    """
    keys = [*(count_keys(counts) if group_keys is None else group_keys), "feature"]
    totals = counts.groupBy(*columns(keys)).agg(F.sum("n_rows").alias("n_total"))
    return null_safe_join(
        counts,
        broadcast(totals) if keys == ["feature"] else hint_if_small(totals),
        keys,
    )


def distribution(
    counts: DataFrame, share_col: str, group_keys: Sequence[str] | None = None
) -> DataFrame:
    """Convert a count table to a distribution: its keys, ``feature``, ``class_label``, the share and ``n_rows``."""
    share = _share().alias(share_col)
    return with_totals(counts, group_keys).select(
        *columns(count_keys(counts)), "feature", "class_label", share, "n_rows"
    )


def align_classes(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per group of ``actual`` and class in either input, filling missing measures with 0.

    ``keys`` are the grouping keys of ``actual``; those also in ``expected`` join each group to its baseline.
    All other columns except ``feature`` and ``class_label`` are measures.
    """
    groups = actual.select(*columns(keys), "feature").distinct()
    join_keys = [key for key in keys if key in expected.columns]
    return _combine_counts(
        actual, null_safe_join(expected, groups, [*join_keys, "feature"]), keys
    )


def _combine_counts(
    actual: DataFrame, expected: DataFrame, keys: Sequence[str]
) -> DataFrame:
    combined = actual.unionByName(expected, allowMissingColumns=True)
    class_keys = [*keys, "feature", "class_label"]
    measures = [name for name in combined.columns if name not in class_keys]
    return combined.groupBy(*columns(class_keys)).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    )


def with_psi_terms(shares: DataFrame, epsilon: float = EPSILON) -> DataFrame:
    """Add ``psi`` to rows that have ``actual_share`` and ``expected_share``."""
    return shares.withColumn(
        "psi", stability.term(col("actual_share"), col("expected_share"), epsilon)
    )


def psi_by_class(
    baseline: DataFrame,
    periods: DataFrame,
    *,
    period_col: str = "period",
    expected_col: str = "expected_share",
    actual_col: str = "actual_share",
    missing: str = "smooth",
    epsilon: float = EPSILON,
) -> DataFrame:
    """Compute the PSI term per period, feature and class from two pre-aggregated distributions.

    Args:
        baseline: ``feature``, ``class_label`` and the expected share.
        periods: the period (a date or ``yyyy-MM-dd`` string), ``feature``, ``class_label`` and its share.
        period_col: the name of the period column, in ``periods`` and in the result.
        missing: with ``"smooth"``, a class absent on one side has share 0 there, so new and missing
            classes produce large terms. With ``"null"``, a new class has a null term and a class
            missing from the period has no row.
    """
    if missing not in MISSING_POLICIES:
        raise ValueError(
            f"missing must be one of {', '.join(MISSING_POLICIES)}, not {missing!r}"
        )
    require_columns(baseline, ["feature", "class_label", expected_col])
    require_columns(periods, [period_col, "feature", "class_label", actual_col])
    key_cols = [col(name).cast("string") for name in ("feature", "class_label")]
    expected = baseline.select(
        *key_cols, column(expected_col).cast("double").alias("expected_share")
    )
    actual = periods.select(
        period_column(periods, period_col),
        *key_cols,
        column(actual_col).cast("double").alias("actual_share"),
    )
    if missing == "smooth":
        # Replicate the full baseline for every period, including features absent from that period.
        distinct_periods = (
            actual.agg(collect_set(struct("period"))).scalar().alias("_calendar")
        )
        expected_by_period = expected.select("*", distinct_periods).select(
            *expected.columns, inline("_calendar")
        )
        shares = _combine_counts(actual, expected_by_period, ["period"])
    else:
        shares = null_safe_join(actual, expected, ["feature", "class_label"], "left")
    ordered = shares.select(
        "period", "feature", "class_label", "expected_share", "actual_share"
    )
    return with_psi_terms(ordered, epsilon).withColumnRenamed("period", period_col)


def psi_by_feature(terms: DataFrame, keys: Sequence[str] = ("period",)) -> DataFrame:
    """Sum the terms of :func:`psi_by_class` into ``n_classes`` and ``psi`` per period and feature."""
    return terms.groupBy(*columns(keys), "feature").agg(
        count("*").alias("n_classes"), stability.sum_of_terms(col("psi")).alias("psi")
    )


def stability_index(
    counts: DataFrame, baseline_counts: DataFrame, epsilon: float = EPSILON
) -> DataFrame:
    """Compute the PSI per group and feature of a count table, against the baseline with matching keys.

    To avoid replicating the baseline per period, its terms are first summed as if every class were
    missing. Each class present in a period then replaces its missing-class term with its actual
    term. The cost scales with the sum of the input sizes rather than their product.

    Returns:
        The keys, ``feature``, ``n_rows``, ``n_baseline`` (0 without a baseline), ``n_classes``,
        ``n_new``, ``n_vanished``, ``psi`` and ``psi_unrounded``, to which very rare classes still contribute.
    """
    keys, baseline_keys = (
        set(table.select(*columns(count_keys(table))).dtypes)
        for table in (counts, baseline_counts)
    )
    compare = (
        _compare_by_group
        if baseline_keys and baseline_keys < keys
        else _compare_in_joins
    )
    return compare(counts, baseline_counts, epsilon).select(
        *columns(_group_keys(counts)),
        "n_rows",
        _null_to_zero("n_baseline").alias("n_baseline"),
        "n_classes",
        (col("n_classes") - col("_n_matched")).alias("n_new"),
        (_null_to_zero("_n_baseline_classes") - col("_n_matched")).alias("n_vanished"),
        stability.from_units(col("_swaps") + _null_to_zero("_all_vanished")).alias(
            "psi"
        ),
        (col("_exact_swaps") + _null_to_zero("_exact_all_vanished"))
        .cast("double")
        .alias("psi_unrounded"),
    )


def _compare_by_group(
    counts: DataFrame, baseline_counts: DataFrame, epsilon: float
) -> DataFrame:
    """Compare all periods of each group against that group's own baseline.

    There are nearly as many totals as classes, so every join would shuffle a table the size of ``counts``.
    Instead, a single shuffle co-locates each group's periods and baseline. Only oversized groups fall back to joins.
    """
    baseline_counts = pin(baseline_counts)
    keys = columns(_group_keys(baseline_counts))
    partition = make_group_partitioner(
        counts.select(*keys).union(baseline_counts.select(*keys)), keys, COUNTS_PER_TASK
    )
    colocated, *oversized = partition(
        counts.unionByName(
            _with_missing_class_terms(baseline_counts, epsilon),
            allowMissingColumns=True,
        )
    )
    compared = _compare_in_windows(
        colocated, _group_keys(counts), _group_keys(baseline_counts), epsilon
    )
    if not oversized:
        return compared
    (_, large_counts), (_, large_baseline) = partition(counts), partition(
        baseline_counts
    )
    return compared.unionByName(
        _compare_in_joins(large_counts, large_baseline, epsilon)
    )


def _compare_in_windows(
    combined: DataFrame, keys: list[str], baseline_keys: list[str], epsilon: float
) -> DataFrame:
    """Compute the same result as :func:`_compare_in_joins` using window functions.

    ``combined`` is the union of a count table and the output of :func:`_with_missing_class_terms`.
    """
    class_window = Window.partitionBy(*columns(baseline_keys), "class_label")
    baseline_window = _all_classes_window(baseline_keys)
    group_window = _all_classes_window(keys)
    measures = ["_n_expected", "_share", "_exact_share", "_vanished", "_exact_vanished"]
    expected = {name: F.max(name).over(class_window) for name in measures}
    baseline_totals = {
        name: total.over(baseline_window) for name, total in _baseline_sums().items()
    }
    group_totals = {
        name: total.over(group_window) for name, total in _group_sums(epsilon).items()
    }
    summed = (
        combined.withColumns(expected | baseline_totals)
        .filter(col("n_rows").isNotNull())
        .withColumn("n_total", F.sum("n_rows").over(group_window))
        .withColumns(group_totals)
    )
    return first_per_key(summed, keys, [col("class_label")]).select(
        *columns(keys), *group_totals, *baseline_totals
    )


def _compare_in_joins(
    counts: DataFrame, baseline_counts: DataFrame, epsilon: float
) -> DataFrame:
    """Return one row per group and feature, joining the sums over its classes to those of its baseline."""
    keys = _group_keys(counts)
    baseline_keys = _group_keys(baseline_counts)
    expected = _with_missing_class_terms(baseline_counts, epsilon)
    baseline_totals = _aggregate(expected, baseline_keys, _baseline_sums())
    joined = null_safe_join(
        with_totals(counts), expected, [*baseline_keys, "class_label"], "left"
    )
    group_totals = _aggregate(joined, keys, _group_sums(epsilon))
    return null_safe_join(group_totals, baseline_totals, baseline_keys, "left")


def _group_keys(counts: DataFrame) -> list[str]:
    return [*count_keys(counts), "feature"]


def _all_classes_window(keys: Sequence[str]) -> WindowSpec:
    """Build an unbounded window partitioned by ``keys``, ordered by class to share a sort with per-class steps."""
    by_class = Window.partitionBy(*columns(keys)).orderBy("class_label")
    return by_class.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    return df.groupBy(*columns(keys)).agg(
        *[total.alias(name) for name, total in aggregates.items()]
    )


def _baseline_sums() -> dict[str, Column]:
    """Return aggregate expressions over the classes of a baseline."""
    return {
        "n_baseline": F.sum("_n_expected"),
        "_n_baseline_classes": count("_n_expected"),
        "_all_vanished": F.sum("_vanished"),
        "_exact_all_vanished": F.sum("_exact_vanished"),
    }


def _group_sums(epsilon: float) -> dict[str, Column]:
    """Return aggregate expressions over a group's observed classes, each matched to its baseline class."""
    delta = stability.term_units(
        _share(), _null_to_zero("_share"), epsilon
    ) - _null_to_zero("_vanished")
    exact_delta = _exact_term(
        _exact_share(), _null_to_zero("_exact_share"), epsilon
    ) - _null_to_zero("_exact_vanished")
    return {
        "n_rows": F.sum("n_rows"),
        "n_classes": count("*"),
        "_n_matched": count("_n_expected"),
        "_swaps": F.sum(delta),
        "_exact_swaps": F.sum(exact_delta),
    }


def _with_missing_class_terms(baseline_counts: DataFrame, epsilon: float) -> DataFrame:
    """Return each baseline class with its shares and the PSI terms it contributes when missing from a period."""
    return with_totals(baseline_counts).select(
        *columns(count_keys(baseline_counts)),
        "feature",
        "class_label",
        col("n_rows").alias("_n_expected"),
        _share().alias("_share"),
        _exact_share().alias("_exact_share"),
        stability.term_units(lit(0.0), _share(), epsilon).alias("_vanished"),
        _exact_term(lit(0.0), _exact_share(), epsilon).alias("_exact_vanished"),
    )


def _share() -> Column:
    return stability.share(col("n_rows"), col("n_total"))


def _exact_share() -> Column:
    return col("n_rows") / col("n_total")


def _exact_term(actual: Column, expected: Column, epsilon: float) -> Column:
    """Return the unrounded PSI term as a decimal, so that adding and subtracting it cancels exactly."""
    return stability.unrounded_term(actual, expected, epsilon).cast("decimal(24,20)")


def _null_to_zero(name: str) -> Column:
    return coalesce(name, lit(0))
