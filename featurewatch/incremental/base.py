"""Base class for incrementally maintained results, with idempotent loads and history lookups."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, floor, lit
from pyspark.sql.types import IntegralType

from featurewatch.functions.columns import column
from featurewatch.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    null_safe_join,
)
from featurewatch.sources.scratch import pin
from featurewatch.sources.store import Load, TableStore

MAX_KEY_RANGES = 32
KEY_CELLS = 4_096


class StoredResult(ABC):
    """An incrementally updated result stored at ``path``. Reopening the path resumes from the saved state."""

    def __init__(self, spark: SparkSession, path: str, **settings: object) -> None:
        self.store = TableStore(spark, path, {"kind": type(self).__name__, **settings})

    def merge(self, df: DataFrame, load_id: str) -> bool:
        """Apply a load atomically. Return False and make no changes if ``load_id`` was already applied."""
        if load_id in self.store.load_ids:
            return False
        with self.store.load(load_id) as load:
            self._merge(load, df)
        return True

    def loads_from(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are merged as loads. Defaults to the input stream."""
        return stream

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed load."""

    @abstractmethod
    def _merge(self, load: Load, df: DataFrame) -> None:
        """Write the changes resulting from ``df``."""


def filter_history_by_keys(
    history: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Filter a large ``history`` table to rows matching the non-null keys in ``incoming``.

    Key range predicates enable Parquet data skipping, and broadcasting the keys avoids shuffling the
    history. If there are too many keys to broadcast, a join on the key columns alone first reduces them
    to those present in the history, which are usually few.
    """
    keys = pin(incoming.select(column(key)).distinct())
    predicates = [
        column(key).between(lit(low), lit(high)) for low, high in key_ranges(keys)
    ]
    in_range = history.filter(reduce(or_, predicates))
    if fits_broadcast(keys):
        return null_safe_join(in_range, broadcast(keys), [key], "semi")
    existing_keys = null_safe_join(
        keys, in_range.select(column(key)).hint("merge"), [key], "semi"
    )
    return null_safe_join(in_range, broadcast_if_small(existing_keys), [key], "semi")


def key_ranges(keys: DataFrame) -> list[tuple]:
    """Return a few ranges covering a single-column table of keys. Integer keys are split at the largest gaps."""
    key = column(keys.columns[0])
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key == max_key or not isinstance(keys.schema[0].dataType, IntegralType):
        return [(min_key, max_key)]
    bin_id = floor(key / ((max_key - min_key) / KEY_CELLS))
    bins = sorted(
        row[1:]
        for row in keys.filter(key.isNotNull())
        .groupBy(bin_id)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = sorted((bins[i][0] - bins[i - 1][1], i) for i in range(1, len(bins)))
    splits = [
        0,
        *sorted(i for gap, i in gaps[1 - MAX_KEY_RANGES :] if gap > 1),
        len(bins),
    ]
    return [
        (bins[start][0], bins[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]


def not_in_history(incoming: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``history``."""
    return null_safe_join(
        incoming,
        filter_history_by_keys(history.select(column(key)), incoming, key),
        [key],
        "anti",
    )
