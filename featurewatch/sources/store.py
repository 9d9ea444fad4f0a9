"""Parquet tables that a job updates atomically, one load at a time.

Overwriting partitions in place can fail midway and is not atomic across tables. Instead, a load writes
only to new directories and commits by publishing a small record that maps each changed partition to
its new directory::

    <path>/loads/000000007.json
    <path>/<table>/<write id>/part=2024-03-01/*.parquet
    <path>/<appended table>/<tier>-<write id>/*.parquet

Orphaned files from failed loads are never read, and nothing is ever deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurewatch.functions.columns import column, columns
from featurewatch.sources.files import Folder
from featurewatch.sources.load_ids import LoadIds

PARTITION_COLUMN = "part"
# Number of loads between full metadata snapshots, which limits the commit records read when opening a store.
FULL_RECORD_EVERY = 50
# Compaction fan-in: this many directories in one tier are merged into a single directory in the next.
MERGE_WIDTH = 8


class TableStore:
    """The tables under ``path`` as of the last committed load.

    Args:
        settings: serializable settings that the stored data depends on. Opening the store with different
            settings raises an error, since existing and new data could not be merged.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: dict | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.load_ids = LoadIds()
        self._settings = json.loads(json.dumps(settings, default=str))
        self._schemas: dict[str, dict] = {}
        self._folders: dict[str, dict[str, str]] = {}
        commit_files = self.folder.names("loads")
        for name in commit_files[
            (len(commit_files) - 1) // FULL_RECORD_EVERY * FULL_RECORD_EVERY :
        ]:
            commit = json.loads(self.folder.read_text(f"loads/{name}"))
            if settings is not None and commit["settings"] != self._settings:
                raise ValueError(
                    f"{path} was written with other settings: {commit['settings']}"
                )
            self._apply(commit)

    def has_table(self, table: str) -> bool:
        """Return whether any committed load wrote this table, even with zero rows."""
        return table in self._schemas

    def partitions(self, table: str) -> dict[str, str]:
        """Return the directory of each partition in a table, keyed by the partition value as a string."""
        return {
            key: f"{self.folder.path}/{name}"
            for key, name in self._folders.get(table, {}).items()
        }

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if not self.has_table(table):
            raise LookupError(f"no load has written {table} in {self.folder.path}")
        folders = self.partitions(table)
        selected_keys = (
            folders
            if partitions is None
            else [key for key in partitions if key in folders]
        )
        schema = StructType.fromJson(self._schemas[table])
        return _read_folders(
            self.spark, schema, [folders[key] for key in selected_keys]
        )

    def with_stored(
        self, df: DataFrame, table: str, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Union ``df`` with the matching columns of the stored table, if it exists."""
        if not self.has_table(table):
            return df
        return df.union(self.read(table, partitions).select(*columns(df.columns)))

    @contextmanager
    def load(self, load_id: str) -> Iterator[Load]:
        """Stage the writes of one load and commit them atomically if the block exits without an error."""
        if load_id in self.load_ids:
            raise ValueError(f"load {load_id!r} is already in {self.folder.path}")
        load = Load(self)
        yield load
        commit = {
            "loads": [load_id],
            "schemas": load.schemas,
            "folders": load.folders,
            "settings": self._settings,
        }
        version = len(self.load_ids)
        log_entry = (
            self._restated(commit) if version % FULL_RECORD_EVERY == 0 else commit
        )
        self.folder.publish_text(f"loads/{version:09d}.json", json.dumps(log_entry))
        self._apply(commit)

    def _restated(self, commit: dict) -> dict:
        schemas = self._schemas | commit["schemas"]
        folders = {
            table: self._folders.get(table, {}) | commit["folders"].get(table, {})
            for table in schemas
        }
        return commit | {
            "loads": self.load_ids.entries + commit["loads"],
            "schemas": schemas,
            "folders": folders,
        }

    def _apply(self, commit: dict) -> None:
        self.load_ids = LoadIds(self.load_ids.entries + commit["loads"])
        self._settings = commit["settings"]
        self._schemas |= commit["schemas"]
        for table, updates in commit["folders"].items():
            merged = self._folders.get(table, {}) | updates
            self._folders[table] = {
                key: name for key, name in merged.items() if name is not None
            }


class Load:
    """The staged writes of an uncommitted load. Each write returns its rows from storage to avoid recomputation."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.schemas: dict[str, dict] = {}
        self.folders: dict[str, dict[str, str | None]] = {}

    def append(
        self,
        table: str,
        df: DataFrame,
        key: str | None = None,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append rows to a table, compacting earlier appends to limit the number of directories.

        After n appends, each row has been rewritten O(log n) times and the table has O(log n) directories.

        Args:
            key: the column to sort the files by, so that lookups can skip most of them.
            reduce: applied during compaction to drop rows superseded by later ones.
        """
        tiers = defaultdict(list)
        for name in self.store.partitions(table):
            tiers[int(name.rpartition("-")[0] or 0)].append(name)
        for tier, names in tiers.items():
            if len(names) >= MERGE_WIDTH and names[0] not in self.folders.get(
                table, {}
            ):
                merged_df = reduce(self.store.read(table, names))
                repartitioned_df = (
                    merged_df.repartitionByRange(column(key))
                    if key
                    else merged_df.hint("rebalance")
                )
                self._write(table, repartitioned_df, key, tier + 1, names)
        return self._write(table, df, key, 0, [])

    def replace(
        self, table: str, df: DataFrame, partition: Column, emptied: Iterable[str] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and clear any other partitions listed in ``emptied``.

        ``partition`` must be a non-null date or integer.
        """
        write_dir = f"{table}/{uuid.uuid4().hex}"
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        partitioned_df = df.withColumn(PARTITION_COLUMN, partition.cast("string")).hint(
            "rebalance", PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.store.folder.path}/{write_dir}"
        )
        new_dirs = {
            child.partition("=")[2]: f"{write_dir}/{child}"
            for child in self.store.folder.names(write_dir)
        }
        return self._note(table, df, dict.fromkeys(emptied) | new_dirs)

    def _write(
        self, table: str, df: DataFrame, key: str | None, tier: int, emptied: list[str]
    ) -> DataFrame:
        name = f"{tier}-{uuid.uuid4().hex}"
        output_df = df.sortWithinPartitions(column(key)) if key else df
        output_df.write.parquet(f"{self.store.folder.path}/{table}/{name}")
        return self._note(table, df, dict.fromkeys(emptied) | {name: f"{table}/{name}"})

    def _note(
        self, table: str, df: DataFrame, folders: dict[str, str | None]
    ) -> DataFrame:
        self.schemas[table] = df.schema.jsonValue()
        self.folders.setdefault(table, {}).update(folders)
        paths = [
            f"{self.store.folder.path}/{name}" for name in folders.values() if name
        ]
        return _read_folders(self.store.spark, df.schema, paths)


def list_partitions(df: DataFrame, partition: Column) -> list[str]:
    """Return the distinct partition values in ``df``. Safe to collect, as there is only one per period."""
    return sorted(
        row[0] for row in df.select(partition.cast("string")).distinct().collect()
    )


def _read_folders(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)
