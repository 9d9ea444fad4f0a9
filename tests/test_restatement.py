"""Tests for drift as originally reported and as restated after late-arriving and corrected rows."""

from datetime import date

import pytest

from featurewatch.operators import restatement
from featurewatch.plans import drift as jobs
from featurewatch.sources.scratch import pin
from tests.support import assert_rows, count_nodes, final_plan, rows

JAN, FEB, MAR = (date(2024, month, 1) for month in range(1, 4))
SCHEMA = "id int, ref_date date, loaded_on date, word string"


@pytest.fixture
def pinned_plans(monkeypatch):
    """Capture the physical plan of each DataFrame that the operator checkpoints."""
    plans = []

    def capture_plan_and_pin(df):
        plans.append(final_plan(df))
        return pin(df)

    monkeypatch.setattr(restatement, "pin", capture_plan_and_pin)
    return plans


def run_restated_drift(df):
    return restatement.restated_drift(
        df, "ref_date", ["word"], [JAN], id_col="id", loaded_col="loaded_on"
    )


def test_versions_are_shuffled_and_sorted_once(spark, tiny_dir, pinned_plans):
    jobs.restated_drift(spark, tiny_dir)
    plan_before_unpivot = pinned_plans[0].rpartition("Generate")[2]
    assert (
        count_nodes(plan_before_unpivot, "Exchange")
        == count_nodes(plan_before_unpivot, "Sort ")
        == 1
    )
    assert "remark" not in plan_before_unpivot


@pytest.mark.parametrize(("values_per_task", "n_unions"), [(20, 1), (80, 0)])
def test_handles_duplicates_nulls_and_record_with_many_versions(
    table, pinned_plans, monkeypatch, values_per_task, n_unions
):
    monkeypatch.setattr(restatement, "VALUES_PER_TASK", values_per_task)
    duplicates = [(1, JAN, JAN, "a")] * 2
    corrected = [(2, JAN, JAN, "a"), (2, JAN, MAR, "b")]
    null_ids = [(None, FEB, FEB, "a"), (None, FEB, MAR, None)]
    null_dates = [(3, FEB, FEB, "b"), (3, None, MAR, "b"), (4, FEB, None, "a")]
    many_versions = [
        (5, MAR, date(2024, 4, day), "b" if day == 30 else "") for day in range(1, 31)
    ]
    result = run_restated_drift(
        table(SCHEMA, duplicates + corrected + null_ids + null_dates + many_versions)
    )
    expected = [
        (JAN, "word", 2, 2, 11.513, 0.0),
        (FEB, "word", 2, 2, 0.0, 22.3328),
        (MAR, "word", 0, 1, None, 11.513),
    ]
    assert_rows(result, expected)
    assert count_nodes(pinned_plans[0], "Union") == n_unions


def test_empty_input_returns_no_rows(table):
    assert rows(run_restated_drift(table(SCHEMA, []))) == []
