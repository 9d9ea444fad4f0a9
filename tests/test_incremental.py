"""Incremental results match batch results however the loads are split, replayed or ordered."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featurewatch.incremental import baselines
from featurewatch.incremental.backfill import DriftBackfill
from featurewatch.incremental.base import (
    filter_history_by_keys,
    key_ranges,
    not_in_history,
)
from featurewatch.incremental.catalogs import CurrentEntries, StoredEntries
from featurewatch.incremental.quantiles import CumulativeDeciles
from featurewatch.incremental.requests import StoredRequests
from featurewatch.incremental.summaries import StoredDistribution, StoredProfile
from featurewatch.incremental.versions import Versioning
from featurewatch.operators import joins
from featurewatch.operators.catalog_entries import EntryLayout
from featurewatch.operators.classes import ClassScheme
from featurewatch.operators.drift import monitor_drift
from featurewatch.operators.profile import Profiler
from featurewatch.sources import store
from featurewatch.sources.files import Folder
from featurewatch.streaming.leaderboards import Leaderboards
from tests.support import INF, NAN, final_plan, rows

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
VERSIONS_SCHEMA = "id int, version int, d date, word string"
VERSIONING = Versioning("id", "version")
FIRST_LOAD = [
    (1, 1, JAN, "a"),
    (2, 1, FEB, "a"),
    (3, 1, FEB, "a"),
    (4, 1, FEB, "b"),
    (5, 1, MAR, "a"),
    (6, 5, JAN, "b"),
]
# Record 2 changes value, 3 gets a null date, 5 moves to April, and 6 arrives again with an older version.
CORRECTIONS = [
    (2, 2, FEB, "b"),
    (2, 2, FEB, "b"),
    (3, 2, None, "a"),
    (5, 2, APR, None),
    (6, 4, APR, "z"),
]
DOCUMENTS_SCHEMA = "document_id bigint, catalog_id bigint, locale string, fetched_at timestamp_ntz, body string"
LAYOUT = EntryLayout(("name",), ("stats",), ("attackdamage",))


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    """Compact appends from the third load onward, so the tests also cover compaction."""
    monkeypatch.setattr(store, "MERGE_WIDTH", 2)


def make_document(document_id, day, damage_by_key, catalog_id=1):
    """Build a synthetic catalog document row. The body is truncated JSON if `damage_by_key` is None."""
    data = {
        key: {"stats": {"attackdamage": n, "attackdamageperlevel": 0}}
        for key, n in (damage_by_key or {}).items()
    }
    body = "{" if damage_by_key is None else json.dumps({"data": data})
    return document_id, catalog_id, "en", datetime(2024, 1, day), body


@pytest.mark.parametrize(
    "loads",
    [
        [FIRST_LOAD + CORRECTIONS],
        [CORRECTIONS, [], FIRST_LOAD],
        [FIRST_LOAD, CORRECTIONS, CORRECTIONS + FIRST_LOAD],
    ],
    ids=["at once", "reversed", "overlapping"],
)
def test_corrections_retract_counts_from_previous_month_and_class(
    spark, table, tmp_path, loads
):
    empty_df = table(VERSIONS_SCHEMA, [])
    distribution = StoredDistribution(
        spark,
        f"{tmp_path}/d",
        ClassScheme(empty_df, ["word"]),
        "d",
        versioning=VERSIONING,
    )
    profile = StoredProfile(
        spark, f"{tmp_path}/p", Profiler(empty_df, ["word"]), "d", versioning=VERSIONING
    )
    for load_id, load in enumerate(loads):
        for stored in (distribution, profile):
            stored.merge(table(VERSIONS_SCHEMA, load), str(load_id))
    assert rows(distribution.read().drop("feature")) == [
        (JAN, "a", 0.5, 1),
        (JAN, "b", 0.5, 1),
        (FEB, "b", 1, 2),
        (APR, "Null", 1, 1),
    ]
    assert rows(profile.read(), "period", "n_rows", "mode_value") == [
        ("202401", 2, "b"),
        ("202402", 2, "b"),
        ("202404", 1, None),
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [0, 100, 2**20], ids=["shuffled", "known keys", "all keys"]
)
def test_history_lookups_match_across_broadcast_limits(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    history = spark.range(100).union(spark.range(99, 100))
    load = spark.range(98, 200)
    assert rows(filter_history_by_keys(history, load, "id")) == [(98,), (99,), (99,)]
    assert rows(not_in_history(load, history, "id")) == rows(spark.range(100, 200))


def test_correction_to_old_key_adds_one_key_range(spark, tmp_path):
    spark.range(100_000).write.parquet(f"{tmp_path}/history")
    load = spark.range(7, 8).union(spark.range(99_999, 120_000))
    assert key_ranges(load) == [(7, 7), (99_999, 119_999)]
    assert "PushedFilters: [Or(And(" in final_plan(
        filter_history_by_keys(spark.read.parquet(f"{tmp_path}/history"), load, "id")
    )
    ranges = key_ranges(spark.range(-500, 500).selectExpr("id * id * id"))
    assert len(ranges) == 32 and all(
        any(low <= n**3 <= high for low, high in ranges) for n in range(-500, 500)
    )


@pytest.mark.parametrize(
    ("kind", "name"), [(CurrentEntries, "entries"), (Leaderboards, "rankings")]
)
def test_small_load_writes_only_affected_rows(spark, table, tmp_path, kind, name):
    stored = kind(spark, str(tmp_path), *[LAYOUT] * (kind is CurrentEntries))
    stored.merge(
        table(
            DOCUMENTS_SCHEMA,
            [make_document(n, 1, {"a": 1}, catalog_id=n) for n in range(400)],
        ),
        "all",
    )
    stored.merge(
        table(
            DOCUMENTS_SCHEMA,
            [make_document(400 + n, 2, {"a": 2}, catalog_id=n) for n in range(20)],
        ),
        "a twentieth",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/{name}/*").count(),
        stored.read().count(),
    ) == (420, 400)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    def open_store():
        return StoredDistribution(
            spark, str(tmp_path), ClassScheme(table(VERSIONS_SCHEMA, []), ["word"]), "d"
        )

    assert open_store().merge(table(VERSIONS_SCHEMA, FIRST_LOAD), "first")
    before = open_store().store.partitions("distribution")
    assert [
        open_store().merge(table(VERSIONS_SCHEMA, CORRECTIONS), "second")
        for _ in range(2)
    ] == [True, False]
    after = open_store().store.partitions("distribution")
    assert [month for month in sorted(after) if after[month] == before.get(month)] == [
        str(JAN),
        str(MAR),
    ]
    assert rows(open_store().read().agg(F.sum("n_rows"))) == [(10,)]


def test_reopening_store_with_different_bins_raises(spark, table, tmp_path):
    df = table(VERSIONS_SCHEMA, FIRST_LOAD)
    StoredDistribution(
        spark, str(tmp_path), ClassScheme(df, ["id"], {"id": [2.0]}), "d"
    ).merge(df, "first")
    with pytest.raises(ValueError, match="other settings"):
        StoredDistribution(
            spark, str(tmp_path), ClassScheme(df, ["id"], {"id": [3.0]}), "d"
        )


def test_cumulative_deciles_include_new_months_and_late_rows(spark, table, tmp_path):
    loads = [
        [(JAN, None), (JAN, NAN)],
        [(MAR, float(n)) for n in range(11, 20)] + [(MAR, INF)],
        [],
    ]
    loads += [
        [(FEB, float(n)) for n in range(1, 6)],
        [(FEB, float(n)) for n in range(6, 11)] + [(APR, None)],
    ]
    for load_id, load in enumerate(loads):
        deciles = CumulativeDeciles(spark, str(tmp_path), "d", ["x"])
        deciles.merge(table("d date, x double", load), str(load_id))
    splits_through_march = [*range(2, 20, 2)]
    expected = [
        (month, k, n, splits[k - 1])
        for month, n, splits in [
            (FEB, 10, range(1, 10)),
            (MAR, 20, splits_through_march),
            (APR, 20, splits_through_march),
        ]
        for k in range(1, 10)
    ]
    assert rows(deciles.read().drop("feature")) == expected


def test_backfill_resumes_after_failure_without_refitting(
    spark, table, tmp_path, monkeypatch
):
    df = table(
        "d date, x double",
        [
            (month, float(n * month.month))
            for month in (JAN, FEB, MAR, APR)
            for n in range(20)
        ],
    )

    def open_backfill():
        return DriftBackfill(spark, str(tmp_path), "d", ["x"], [JAN], months_per_step=1)

    def fail(*_, **__):
        raise ConnectionError("a failure made up for the test")

    assert open_backfill().run(df, before=MAR) == [JAN, FEB]
    monkeypatch.setattr(baselines, "fit_baseline", fail)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "publish_text", fail)
        open_backfill().run(df)
    assert list(tmp_path.glob(f"drift/*/*{MAR}")) and rows(
        open_backfill().read(), "period"
    ) == [(JAN,), (FEB,)]

    assert open_backfill().run(df.filter(col("d") > JAN)) == [MAR, APR]
    files = set(tmp_path.rglob("*"))
    assert open_backfill().run(df) == [] and set(tmp_path.rglob("*")) == files
    batch_rows = rows(
        monitor_drift(df, "d", ["x"], [JAN]).index(), "period", "feature", "psi"
    )
    assert rows(open_backfill().read()) == [
        (*row, 1 if row[0] < MAR else 2) for row in batch_rows
    ]


def test_requests_are_deduplicated_even_if_first_delivery_is_invalid(
    spark, table, tmp_path
):
    valid_payload = '{"applied_on": "2024-01-01", "features": {"x": 1}}'
    schema = "request_id int, received_at int, payload string"
    stored = StoredRequests(spark, str(tmp_path), ["x"])
    stored.merge(table(schema, [(1, 1, valid_payload), (2, 1, "{")]), "first")
    for load_id in ("second", "second again"):
        stored.merge(
            table(schema, [(1, 2, "{"), (2, 2, valid_payload), (3, 2, valid_payload)]),
            load_id,
        )
    assert rows(stored.read()) == [(1, JAN, None, 1), (3, JAN, None, 1)]
    assert rows(stored.quarantine()) == [(2, "{", "bad_json")]


def test_delivery_arriving_after_its_retry_is_reported(spark, table, tmp_path, caplog):
    schema = "request_id int, received_at int, payload string"
    stored = StoredRequests(spark, str(tmp_path), ["x"])
    stored.merge(table(schema, [(1, 5, "retry"), (2, 5, "first")]), "first")
    stored.merge(
        table(schema, [(1, 4, "first"), (2, 5, "first"), (2, 6, "retry")]), "second"
    )
    assert (
        rows(stored.store.read("overtaken")) == [(1, 4, "first", 5)]
        and "after their own retries" in caplog.text
    )


def test_document_ingestion_is_idempotent(spark, table, tmp_path):
    documents = table(
        DOCUMENTS_SCHEMA,
        [
            make_document(1, 1, {"a": 5}),
            make_document(2, 1, {}),
            make_document(3, 1, None),
        ],
    )
    stored = StoredEntries(spark, str(tmp_path), LAYOUT)
    for load_id in ("first", "again"):
        stored.merge(documents, load_id)
        assert rows(stored.read()) == [(1, "a", None, 5)]
        assert rows(stored.quarantine()) == [(3, "{", "bad_json")]
        assert rows(stored.statuses(), "document_id", "status") == [
            (1, "ok"),
            (2, "empty"),
            (3, "bad_json"),
        ]


@pytest.mark.parametrize("step", [1, -1], ids=["forwards", "backwards"])
def test_latest_valid_document_is_used_regardless_of_load_order(
    spark, table, tmp_path, step
):
    loads = [
        [make_document(2, 5, {"a": 2, "b": 2}), make_document(7, 2, {}, catalog_id=2)],
        [make_document(3, 5, {"a": 3, "d": 9, "e": 1}), make_document(4, 9, None)],
        [
            make_document(5, 1, {"a": 5, "c": 5}),
            make_document(8, 1, {"x": 8}, catalog_id=2),
            make_document(3, 5, {"a": 3, "d": 9, "e": 1}),
        ],
    ]
    entries = CurrentEntries(spark, f"{tmp_path}/e", LAYOUT)
    leaderboards = Leaderboards(spark, f"{tmp_path}/l", k=2)
    for load_id, load in enumerate(loads[::step]):
        for stored in (entries, leaderboards):
            stored.merge(table(DOCUMENTS_SCHEMA, load), str(load_id))
    assert rows(entries.read(), "entry_key", "document_id", "active") == [
        *[("a", 3, True), ("b", 2, False), ("c", 5, False)],
        *[("d", 3, True), ("e", 3, True), ("x", 8, False)],
    ]
    assert rows(
        leaderboards.read(), "catalog_id", "place", "document_id", "entry_key"
    ) == [(1, 1, 3, "d"), (1, 2, 3, "a")]
