"""Tests for distributions, PSI terms and the drift monitor, using small tables with hand-computed results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from featurewatch.functions.periods import date_coverage
from featurewatch.operators import joins, quantiles
from featurewatch.operators.classes import ClassRules
from featurewatch.operators.distributions import (
    baseline_distribution,
    period_distribution,
)
from featurewatch.operators.drift import fit_baseline, monitor_drift
from featurewatch.operators.drift_analysis import drift_episodes, top_classes
from featurewatch.operators.moving_baselines import (
    period_over_period_drift,
    rolling_baseline_drift,
)
from featurewatch.operators.psi import psi_by_class, psi_by_feature
from featurewatch.plans import drift_sql
from featurewatch.plans import drift as jobs
from featurewatch.plans.inputs import ACCOUNT_AMOUNTS, BASELINE_DATES
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    count_nodes,
    final_plan,
    query,
    rows,
)

JAN, FEB, MAR, APR, MAY, JUN = (date(2024, month, 1) for month in range(1, 7))
SCHEMA = "ref_date date, amount double, segment string, cindcd_flag int"
FEATURES = ["amount", "segment", "cindcd_flag"]
SPLITS = {"amount": [-INF, 10, 20, INF], "cindcd_flag": [-INF, 0.5, INF]}
FEBRUARY_TERMS = [
    ("amount", "c0:(-Infinity,10.0)", 0.25, 0.5, 0.1733),
    ("amount", "c1:[10.0,20.0)", 0.25, 0.25, 0.0),
    ("amount", "c2:[20.0,Infinity)", 0.25, 0.25, 0.0),
    ("amount", "Null", 0.25, 0.0, 5.4099),
    ("segment", "A", 0.5, 0.75, 0.1014),
    ("segment", "B", 0.25, 0.0, 5.4099),
    ("segment", "C", 0.0, 0.25, 5.4099),
    ("segment", "Null", 0.25, 0.0, 5.4099),
    ("cindcd_flag", "0", 0.5, 0.25, 0.1733),
    ("cindcd_flag", "1", 0.5, 0.75, 0.1014),
]


@pytest.fixture(scope="module")
def accounts(table):
    january = [
        (JAN, 5.0, "A", 0),
        (JAN, 10.0, "A", 0),
        (JAN, 20.0, "B", 1),
        (JAN, None, None, 1),
    ]
    february = [
        (FEB, 5.0, "A", 0),
        (FEB, 5.0, "A", 1),
        (FEB, 15.0, "A", 1),
        (FEB, 25.0, "C", 1),
    ]
    return table(SCHEMA, [*january, *february, (None, 1.0, "undated", 7)])


@pytest.fixture(scope="module")
def distributions(accounts):
    return (
        baseline_distribution(accounts, "ref_date", FEATURES, [JAN], SPLITS),
        period_distribution(accounts, "ref_date", FEATURES, SPLITS),
    )


def select_february_terms(terms):
    return terms.filter(col("period") == FEB).select(
        "feature", "class_label", "expected_share", "actual_share", "psi"
    )


def test_psi_terms_include_new_and_vanished_classes(distributions):
    terms = psi_by_class(*distributions)
    assert_rows(select_february_terms(terms), FEBRUARY_TERMS)
    assert set(rows(terms.filter(col("period") == JAN), "psi")) == {(0.0,)}


def test_unsmoothed_terms_include_only_classes_present_in_period(distributions):
    expected = [
        (f, c, e or None, a, psi if e else None)
        for f, c, e, a, psi in FEBRUARY_TERMS
        if a
    ]
    assert_rows(
        select_february_terms(psi_by_class(*distributions, missing="null")), expected
    )


def test_psi_supports_custom_column_names_and_string_periods(accounts):
    baseline = baseline_distribution(
        accounts, "ref_date", FEATURES, ["2024-01-01"], SPLITS, share_col="then"
    )
    periods = period_distribution(
        accounts, "ref_date", FEATURES, SPLITS, share_col="now", period_col="day"
    )
    periods = periods.withColumn("day", col("day").cast("string"))
    terms = psi_by_class(
        baseline, periods, period_col="day", expected_col="then", actual_col="now"
    )
    assert terms.columns[0] == "day"
    assert_rows(
        select_february_terms(terms.withColumnRenamed("day", "period")), FEBRUARY_TERMS
    )


def test_feature_missing_from_period_has_zero_actual_shares(distributions):
    baseline, periods = distributions
    terms = psi_by_class(baseline, periods.filter("feature <> 'amount'")).filter(
        "feature = 'amount'"
    )
    assert terms.filter("actual_share = 0 AND psi > 0").count() == terms.count()
    assert (
        terms.count()
        == baseline.filter("feature = 'amount'").count()
        * periods.select("period").distinct().count()
    )


def test_unparseable_date_strings_are_excluded_and_counted(table):
    days = [
        "2024-01-01",
        "2024-01-01 09:30",
        "",
        "2024-02-30",
        "2024-1-5",
        "soon",
        None,
    ]
    df = table("d string, x string", [(day, "a") for day in days])
    assert rows(period_distribution(df, "d", ["x"])) == [(JAN, "x", "a", 1.0, 2)]
    assert rows(date_coverage(df, "d")) == [(2, 1, 4)]


@pytest.mark.parametrize("relative_error", [0, 0.01])
def test_group_columns_do_not_collide_with_internal_columns(accounts, relative_error):
    def compute_psi(group_col):
        grouped = accounts.withColumn(group_col, lit("all"))
        report = monitor_drift(
            grouped,
            "ref_date",
            FEATURES,
            [JAN],
            by=[group_col],
            relative_error=relative_error,
        )
        return rows(report.index())

    assert compute_psi("value") == compute_psi("feature_no") == compute_psi("g")


def test_drift_report_exposes_intermediate_results(accounts, distributions):
    report = monitor_drift(accounts, "ref_date", FEATURES, [JAN], SPLITS)
    assert rows(report.splits()) == [("amount", [-INF, 10, 20, INF])]
    assert rows(report.baseline_distribution()) == rows(distributions[0])
    assert rows(report.period_distribution()) == rows(distributions[1])
    assert_rows(select_february_terms(report.terms()), FEBRUARY_TERMS)


def test_feature_psi_equals_sum_of_class_terms(accounts):
    report = monitor_drift(accounts, "ref_date", FEATURES, [JAN], SPLITS)
    psi_df = report.index()
    assert rows(psi_df, "period", "feature", "psi") == rows(
        psi_by_feature(report.terms()), "period", "feature", "psi"
    )
    segment_psi = psi_df.filter("feature = 'segment'").select(
        "period", "n_classes", "n_new", "n_vanished", "psi"
    )
    assert rows(segment_psi) == [(JAN, 3, 0, 0, 0), (FEB, 2, 1, 2, 16.3311)]
    assert set(rows(psi_df.filter(col("period") == JAN), "psi_unrounded")) == {(0.0,)}


def test_global_denominator_counts_all_rows_with_dates(accounts):
    shares = period_distribution(
        accounts, "ref_date", ["cindcd_flag"], denominator="global"
    )
    assert [row.actual_share for row in shares.collect()] == [0.25, 0.25, 0.125, 0.375]


def test_class_labels_for_special_values(table):
    df = table(
        "d date, x float, word string, flag boolean, code int",
        [
            (JAN, NAN, "Null", True, 1),
            (JAN, INF, None, False, 1),
            (JAN, -INF, "a ", None, 2),
            (JAN, None, "A", True, 2),
        ],
    )
    class_counts = period_distribution(
        df, "d", df.columns[1:], rules=ClassRules(categorical=("code",))
    )
    assert rows(class_counts, "feature", "class_label", "n_rows") == [
        *[
            ("code", "1", 2),
            ("code", "2", 2),
            ("flag", "Null", 1),
            ("flag", "false", 1),
            ("flag", "true", 2),
        ],
        *[("word", "A", 1), ("word", "Null", 2), ("word", "a ", 1)],
        *[("x", "NaN", 1), ("x", "Null", 1), ("x", "c0:(-Infinity,Infinity)", 2)],
    ]
    custom_null_df = period_distribution(
        df, "d", ["word"], rules=ClassRules(null_label="(none)")
    )
    assert rows(custom_null_df, "class_label") == [
        ("(none)",),
        ("A",),
        ("Null",),
        ("a ",),
    ]


def test_feature_names_do_not_collide_with_internal_columns(table):
    names = ["count", "feature", "a.b", "period", "value", "bin", "n_rows", "it`s"]
    schema = "d date, " + ", ".join(
        f"`{name.replace('`', '``')}` int" for name in names
    )
    df = table(
        schema, [(day, *[n] * len(names)) for day in (JAN, FEB) for n in range(4)]
    )
    psi_df = monitor_drift(df, "d", names, [JAN]).index()
    assert_rows(
        psi_df.select("period", "feature", "psi"),
        [(day, name, 0.0) for day in (JAN, FEB) for name in names],
    )


def test_empty_input_returns_empty_results_with_same_schema(table, accounts):
    def build_outputs(df, features):
        report = monitor_drift(df, "ref_date", features, [JAN])
        return [
            baseline_distribution(df, "ref_date", features, [JAN], SPLITS),
            period_distribution(df, "ref_date", features, SPLITS),
            report.terms(),
            report.index(),
        ]

    schemas = [output.dtypes for output in build_outputs(accounts, FEATURES)]
    for empty_outputs in (
        build_outputs(table(SCHEMA, []), FEATURES),
        build_outputs(accounts, []),
    ):
        assert [(output.dtypes, rows(output)) for output in empty_outputs] == [
            (schema, []) for schema in schemas
        ]
    assert (
        rows(baseline_distribution(accounts, "ref_date", FEATURES, [JUN], SPLITS)) == []
    )


def test_empty_baseline_marks_all_classes_as_new(accounts):
    psi_df = monitor_drift(accounts, "ref_date", FEATURES, [JUN]).index()
    assert all(
        row.n_baseline == 0 and row.n_new == row.n_classes and row.psi > 20
        for row in psi_df.collect()
    )


def test_rejects_unknown_columns_and_options(accounts, distributions):
    with pytest.raises(ValueError, match="no column named amuont"):
        monitor_drift(accounts, "ref_date", ["amuont"], [JAN])
    with pytest.raises(ValueError, match="denominator"):
        period_distribution(accounts, "ref_date", FEATURES, denominator="year")
    with pytest.raises(ValueError, match="missing"):
        psi_by_class(*distributions, missing="drop")


def test_splits_and_baselines_are_fitted_per_group(table):
    scales = {"small": 1.0, None: 1000.0}
    stable_rows = [
        (group, day, scale * n)
        for group, scale in scales.items()
        for day in (JAN, FEB)
        for n in (1, 2)
    ]
    df = table("g string, d date, x double", [*stable_rows, ("late", FEB, 1.0)])
    report = monitor_drift(df, "d", ["x"], [JAN], by=["g"])
    assert dict(rows(report.splits(), "g", "splits")) == {
        g: [-INF, s, 2 * s, INF] for g, s in scales.items()
    }
    assert_rows(
        report.index().select("g", "period", "psi"),
        [(g, day, 0.0) for g in scales for day in (JAN, FEB)],
    )


def test_per_group_baseline_comparison_uses_one_shuffle(spark, tiny_dir, many_tasks):
    plan = final_plan(jobs.branch_drift(spark, tiny_dir))
    # The second shuffle aggregates the baseline totals.
    assert (
        count_nodes(plan, "Exchange") == 2
        and count_nodes(plan, "Exchange.*period") == 0
    )
    assert count_nodes(plan, "Sort ") == 2 and "SortMergeJoin" not in plan


@pytest.mark.parametrize(("counts_per_task", "is_joined"), [(15, True), (1000, False)])
def test_grouped_psi_matches_separate_run_per_group(
    table, many_tasks, monkeypatch, counts_per_task, is_joined
):
    monkeypatch.setattr("featurewatch.operators.psi.COUNTS_PER_TASK", counts_per_task)
    large_group = [
        (1, day, float(n), str(n * day.month), n % 2)
        for day in (JAN, FEB)
        for n in range(20)
    ]
    null_key_group = [
        (None, JAN, NAN, "Null", 0),
        (None, JAN, None, None, None),
        *[(None, FEB, INF, "", 0)] * 2,
    ]
    no_baseline_group = [(2, MAR, 5.0, "A", 1), (2, None, 5.0, "A", 1)]
    df = table(f"g int, {SCHEMA}", large_group + null_key_group + no_baseline_group)
    expected = [
        (group, *row)
        for group in (1, 2, None)
        for row in rows(
            monitor_drift(
                df.filter(df.g.eqNullSafe(group)), "ref_date", FEATURES, [JAN], SPLITS
            ).index()
        )
    ]
    psi_df = monitor_drift(df, "ref_date", FEATURES, [JAN], SPLITS, by=["g"]).index()
    assert Counter(rows(psi_df)) == Counter(expected)
    assert ("SortMergeJoin" in final_plan(psi_df)) == is_joined


def test_psi_omits_groups_present_only_in_baseline(accounts):
    baseline = fit_baseline(accounts, ["amount"], SPLITS, by=["segment"])
    assert rows(
        baseline.compare(accounts.filter("segment = 'B'"), "ref_date").index(),
        "segment",
        "psi",
    ) == [("B", 0)]
    assert rows(baseline.compare(accounts.limit(0), "ref_date").index()) == []


def test_baseline_can_be_fitted_on_separate_table(accounts):
    baseline = fit_baseline(
        accounts.filter(col("ref_date") == JAN).drop("ref_date"), FEATURES, SPLITS
    )
    assert_rows(
        select_february_terms(baseline.compare(accounts, "ref_date").terms()),
        FEBRUARY_TERMS,
    )


def test_top_classes_label_direction_of_change(accounts):
    top_df = top_classes(
        monitor_drift(accounts, "ref_date", FEATURES, [JAN], SPLITS).terms(), k=6
    )
    movements = ["vanished", "vanished", "new", "vanished", "grew", "shrank"]
    assert rows(top_df, "period", "place", "movement") == [
        (FEB, n, label) for n, label in enumerate(movements, 1)
    ]


def test_drift_episodes_continue_across_missing_months(table):
    psi_by_month = {JAN: 0.1, MAR: 0.3, APR: 0.0999, MAY: 0.2, JUN: 0.15}
    psi_df = table(
        "period date, feature string, psi double",
        [(day, "x", psi) for day, psi in psi_by_month.items()],
    )
    assert rows(drift_episodes(psi_df)) == [
        ("x", JAN, MAR, 2, 0.3, False),
        ("x", MAY, JUN, 2, 0.2, True),
    ]


def test_period_over_period_drift_uses_previous_available_month(table):
    df = table("d date, word string", [(JAN, "a"), (FEB, "b"), (MAY, "b")])
    assert rows(
        period_over_period_drift(df, "d", ["word"]), "period", "baseline_period", "psi"
    ) == [
        (JAN, None, None),
        (FEB, JAN, 46.0518),
        (MAY, FEB, 0.0),
    ]


@pytest.mark.parametrize("features", [["x", "word"], ["word"]])
def test_rolling_baseline_matches_separate_run_per_month(table, features):
    records = [
        (day, [NAN, None, INF][n] if n < 3 else n * day.month / 3, "ab"[n < day.month])
        for day in (JAN, FEB, MAR, JUN)
        for n in range(25)
    ]
    df = table("d date, x double, word string", records)
    expected = []
    for month, baseline_months in {FEB: [JAN], MAR: [JAN, FEB]}.items():
        psi_df = (
            monitor_drift(df, "d", features, baseline_months)
            .index()
            .filter(col("period") == month)
        )
        expected += rows(psi_df, "period", "feature", "n_baseline", "psi")
    assert_rows(
        rolling_baseline_drift(df, "d", features, months=2).drop("n_cuts"), expected
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.rolling_baseline_drift, drift_sql.ROLLING_BASELINE_DRIFT),
        (jobs.product_drift_own_splits, drift_sql.PRODUCT_DRIFT_OWN_SPLITS),
    ],
    ids=["rolling", "per product"],
)
def test_large_table_code_paths_match_reference_sql(
    spark, data_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_approximate_monitor_is_exact_given_its_bin_edges(spark, data_dir):
    rows_by_feature = defaultdict(list)
    for row in jobs.drift_monitor_approx(spark, data_dir).collect():
        rows_by_feature[row.feature].append(row)
    assert set(rows_by_feature) == set(ACCOUNT_AMOUNTS)
    for name, feature_rows in rows_by_feature.items():
        cuts = sorted({row.lower_cut for row in feature_rows if row.bin > 0})
        counts, totals = Counter(), Counter()
        for day, x in query(
            data_dir,
            f"SELECT ref_date, {name}::DOUBLE FROM account_snapshots WHERE ref_date NOTNULL",
        ):
            bin_index = (
                -1
                if x is None
                else -2 if math.isnan(x) else sum(cut <= x for cut in cuts)
            )
            for period in [day, "baseline"] if str(day) in BASELINE_DATES else [day]:
                counts[period, bin_index] += 1
                totals[period] += 1
        assert len(feature_rows) == (len(totals) - 1) * (len(cuts) + 3)
        for row in feature_rows:
            a, e = (
                counts[period, row.bin] / totals[period]
                for period in (row.period, "baseline")
            )
            assert row.n_rows == counts[row.period, row.bin]
            assert (row.actual_share, row.expected_share) == pytest.approx(
                (a, e), abs=5.01e-6
            )
            a, e = row.actual_share, row.expected_share
            assert row.psi == round((a - e) * math.log((a + 1e-10) / (e + 1e-10)), 4)
            assert row.upper_cut == (None if row.bin < 0 else [*cuts, INF][row.bin])
