"""Tests for atomic table loads and shared scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from featurewatch.sources import store as store_module
from featurewatch.sources.load_ids import LoadIds
from featurewatch.sources.scratch import checkpoint_folder, scratch_folder
from featurewatch.sources.store import TableStore
from tests.support import rows

SCHEMA = "month int, x string"
MONTH_COL = "month"


def test_load_overwrites_and_clears_only_target_partitions(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.load("first") as load:
        load.replace(
            "t", table(SCHEMA, [(1, "kept"), (2, "old"), (3, "gone")]), col(MONTH_COL)
        )
    initial_partitions = store.partitions("t")
    with store.load("second") as load:
        load.replace(
            "t",
            table(SCHEMA, [(2, "new"), (4, "added")]),
            col(MONTH_COL),
            emptied=["2", "3"],
        )

    reopened = TableStore(spark, str(tmp_path))
    assert rows(reopened.read("t")) == [(1, "kept"), (2, "new"), (4, "added")]
    assert rows(reopened.read("t", ["2", "3"])) == [(2, "new")]
    assert reopened.partitions("t")["1"] == initial_partitions["1"]
    assert reopened.read("t", []).dtypes == reopened.read("t").dtypes


def test_failed_load_leaves_tables_unchanged(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.load("first") as load:
        load.append("a", table(SCHEMA, [(1, "x")]))
    with pytest.raises(ConnectionError), store.load("second") as load:
        load.append("a", table(SCHEMA, [(2, "y")]))
        load.append("b", table(SCHEMA, [(2, "y")]))
        raise ConnectionError("a failure made up for the test")
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (
            list(reader.load_ids),
            rows(reader.read("a")),
            reader.has_table("b"),
        ) == (["first"], [(1, "x")], False)


def test_rejects_duplicate_loads_concurrent_writers_and_mismatched_settings(
    spark, tmp_path
):
    store, concurrent_store = (
        TableStore(spark, str(tmp_path), {"grain": "day"}) for _ in range(2)
    )
    with store.load("first"):
        pass
    with pytest.raises(ValueError, match="already"), store.load("first"):
        pass
    with pytest.raises(FileExistsError), concurrent_store.load("other"):
        pass
    with pytest.raises(ValueError, match="other settings"):
        TableStore(spark, str(tmp_path), {"grain": "month"})
    with pytest.raises(LookupError):
        store.read("never written")


def test_store_reopens_from_latest_metadata_snapshot(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FULL_RECORD_EVERY", 3)
    for load_index in range(8):
        with TableStore(spark, str(tmp_path)).load(str(load_index)) as load:
            load.append("all", table(SCHEMA, [(load_index, "x")]))
            load.replace(
                "last",
                table(SCHEMA, [(load_index, "x")]),
                col(MONTH_COL),
                emptied=[str(load_index - 1)],
            )
    store = TableStore(spark, str(tmp_path))
    assert list(store.load_ids) == [*"01234567"]
    assert (store.read("all").count(), rows(store.read("last"))) == (8, [(7, "x")])


def test_metadata_snapshot_size_is_constant_across_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FULL_RECORD_EVERY", 20)
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(61):
        with store.load(f"batch-{batch_id}"):
            pass
    assert (
        len(
            {
                (tmp_path / f"loads/{version:09d}.json").stat().st_size
                for version in (20, 40, 60)
            }
        )
        == 1
    )
    load_ids = TableStore(spark, str(tmp_path)).load_ids
    assert (
        len(load_ids),
        "batch-7" in load_ids,
        "batch-07" in load_ids,
        "batch-61" in load_ids,
    ) == (61, True, False, False)


@given(
    st.lists(st.text("a012\n", max_size=3), unique=True), st.text("a012\n", max_size=3)
)
def test_load_ids_behave_like_list_after_json_round_trip(names, candidate):
    ids = LoadIds(json.loads(json.dumps(LoadIds(names).entries)))
    assert (list(ids), len(ids), candidate in ids) == (
        names,
        len(names),
        candidate in names,
    )
    assert all(name in ids for name in names)


def test_append_compaction_limits_folder_count_and_write_amplification(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    max_folders = 0
    for load_index in range(100):
        with store.load(str(load_index)) as load:
            load.append(
                "log", spark.range(load_index, load_index + 1, numPartitions=1), "id"
            )
        max_folders = max(max_folders, len(store.partitions("log")))
    assert max_folders <= 17 and rows(
        TableStore(spark, str(tmp_path)).read("log")
    ) == rows(spark.range(100))
    assert spark.read.parquet(f"{tmp_path}/log/*").count() < 300


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (scratch_folder(spark, "work") for _ in range(2))
    assert first != second
    assert Path(first.removeprefix("file:")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [
        (None, ["/shared/"]),
        ("hdfs://name/other/1", ["/shared/"]),
        ("hdfs://name/shared/1", []),
    ],
)
def test_session_config_determines_checkpoint_dir(in_use, changes):
    calls = []
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: in_use, setCheckpointDir=calls.append
    )
    checkpoint_folder(
        SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"})
    )
    assert calls == changes


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
