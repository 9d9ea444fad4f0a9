"""Convert loads of versioned records into insertions and retractions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from featurewatch.functions.columns import column
from featurewatch.incremental.base import filter_history_by_keys
from featurewatch.operators.joins import broadcast_if_small, null_safe_join
from featurewatch.operators.ranking import first_per_key
from featurewatch.sources.store import Load

VERSIONS_TABLE = "versions"


@dataclass(frozen=True)
class Versioning:
    """The id and version columns of versioned records. Only the latest version of each record is counted.

    Neither column may be null.
    """

    id_col: str
    version_col: str

    def changes(self, load: Load, df: DataFrame) -> DataFrame:
        """Return the new latest versions with ``_weight`` 1 and the stored versions they supersede with -1.

        New versions are appended to the store for later loads to compare against. A version no newer than
        the stored one is ignored, so loads may overlap and arrive out of order.
        """
        key_cols = [self.id_col]
        version = column(self.version_col)
        incoming = first_per_key(df, key_cols, [version.desc()])
        if not load.store.has_table(VERSIONS_TABLE):
            return load.append(VERSIONS_TABLE, incoming, self.id_col).withColumn(
                "_weight", lit(1)
            )

        history = filter_history_by_keys(
            load.store.read(VERSIONS_TABLE), df, self.id_col
        )
        current = broadcast_if_small(first_per_key(history, key_cols, [version.desc()]))
        stored_versions = current.select(column(self.id_col), version.alias("_to_beat"))
        is_newer = col("_to_beat").isNull() | (version > col("_to_beat"))
        newer = (
            null_safe_join(incoming, stored_versions, key_cols, "left")
            .filter(is_newer)
            .drop("_to_beat")
        )
        upserts = load.append(VERSIONS_TABLE, newer, self.id_col)
        retractions = null_safe_join(
            upserts.select(column(self.id_col)), current, key_cols
        )
        return upserts.withColumn("_weight", lit(1)).unionByName(
            retractions.withColumn("_weight", lit(-1))
        )
