"""Tests that streams process rows exactly once across failures, with results independent of batch boundaries."""

from collections import Counter
from contextlib import suppress
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from featurewatch.incremental.summaries import StoredDistribution
from featurewatch.operators.classes import ClassScheme
from featurewatch.operators.distributions import period_distribution
from featurewatch.operators.profile import monthly_profile
from featurewatch.plans import streams
from featurewatch.sources.files import Folder
from featurewatch.sources.replay import Replay
from featurewatch.streaming.profiles import LiveProfile
from featurewatch.streaming.runner import replay_into, start_stream
from featurewatch.streaming.samples import RunningSample
from featurewatch.streaming.selection_runs import RunStatuses
from tests.support import NAN, assert_rows, rows

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


@pytest.fixture(scope="module")
def events(table):
    """Return events where the mode of `word` changes late and 0.0 outnumbers NaN only when counted with -0.0."""
    words = ["z"] * 33 + [None] * 12 + ["a"] * 45
    numbers = [0.0, -0.0, 0.0, -0.0, NAN, NAN, NAN]
    data = [
        (n, [JAN, FEB, None][n % 3], word, numbers[n % 7])
        for n, word in enumerate(words)
    ]
    return table("n int, d date, word string, x double", data)


@pytest.fixture(params=["distribution", "profile"])
def job(request, spark, events):
    """Return a factory for the stored result and the expected rows from the equivalent batch job."""
    if request.param == "profile":
        return SimpleNamespace(
            open=lambda path: LiveProfile(spark, path, events, "d", ["word", "x"]),
            expected=rows(monthly_profile(events, "d", exclude=["n"])),
        )
    return SimpleNamespace(
        open=lambda path: StoredDistribution(
            spark, path, ClassScheme(events, ["word", "x"]), "d"
        ),
        expected=rows(period_distribution(events, "d", ["word", "x"])),
    )


@pytest.mark.parametrize("n_deliveries", [2, 5])
def test_replay_matches_batch_job(events, job, tmp_path, n_deliveries):
    result = replay_into(events, col("n"), job.open, str(tmp_path), n_deliveries)
    assert len(result.store.load_ids) == n_deliveries
    assert rows(result.read()) == job.expected


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    events, job, tmp_path, monkeypatch, committed
):
    replay = Replay(events, col("n"), f"{tmp_path}/in")
    original_publish = Folder.publish_text

    def failing_publish(folder, name, text):
        if committed:
            original_publish(folder, name, text)
        raise ConnectionError("a failure made up for the test")

    query = start_stream(
        replay.stream(), job.open(f"{tmp_path}/out"), every="50 milliseconds"
    )
    replay.land_next()
    query.processAllAvailable()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_text", failing_publish)
        replay.land_next()
        query.awaitTermination(60)

    replay.land_next()
    restarted = job.open(f"{tmp_path}/out")
    start_stream(replay.stream(), restarted).awaitTermination()
    assert rows(restarted.read()) == job.expected


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, tiny_dir, monkeypatch, name
):
    expected = rows(getattr(streams, name)(spark, tiny_dir))
    original_publish = Folder.publish_text
    failures = []

    def failing_publish(folder, file_name, text):
        if '"batch-1"' not in text or failures:
            original_publish(folder, file_name, text)
        if '"batch-1"' in text:
            failures.append(file_name)
            raise ConnectionError("a failure made up for the test")

    def replay_with_retries(table, arrival, open_result, path):
        replay = Replay(table, arrival, f"{path}/in")
        while replay.land_next():
            for _ in range(3):
                with suppress(StreamingQueryException):
                    start_stream(
                        replay.stream(), open_result(f"{path}/out")
                    ).awaitTermination()
                    break
        return open_result(f"{path}/out")

    monkeypatch.setattr(Folder, "publish_text", failing_publish)
    monkeypatch.setattr(streams, "replay_into", replay_with_retries)
    assert_rows(getattr(streams, name)(spark, tiny_dir), expected)
    assert len(failures) == 2


def test_running_sample_is_correctly_sized_and_unbiased_across_batches(spark, tmp_path):
    sample = RunningSample(spark, str(tmp_path), "d", ["batch"])
    batches = [(10, 10, 10), (90, 100, 80), (900, 1000, 278), (9000, 10_000, 370)]
    for batch_id, (n_rows, population, sample_size) in enumerate(batches):
        batch_df = spark.range(n_rows).select(
            lit(JAN).alias("d"), lit(batch_id).alias("batch")
        )
        sample.merge(batch_df, str(batch_id))
        assert Counter(rows(sample.read(), "population", "sample_size")) == {
            (population, sample_size): sample_size
        }
    assert 15 < sample.read().filter("batch < 3").count() < 60


def test_late_record_updates_decision_without_affecting_other_runs(
    spark, table, tmp_path
):
    schema = (
        "run_id bigint, trial int, feature string, is_shadow boolean, importance double"
    )
    log_records = [
        (run, trial, feature, feature == "s", float(feature == "x"))
        for run in (1, 2)
        for trial in range(1, 6)
        for feature in "xs"
    ]
    statuses = RunStatuses(spark, str(tmp_path))
    statuses.merge(table(schema, log_records), "first")
    assert rows(statuses.read()) == [(1, 5, 5, 1, 0, 0), (2, 5, 5, 1, 0, 0)]
    statuses.merge(
        table(schema, [(1, 2, "late shadow", True, 2.0), log_records[0]]), "second"
    )
    assert rows(statuses.read()) == [(1, 5, 5, 0, 1, 0), (2, 5, 5, 1, 0, 0)]
