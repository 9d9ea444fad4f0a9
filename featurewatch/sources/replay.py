"""Replay a stored table as a file stream, to backfill or test a streaming job on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lpad, percentile_approx

from featurewatch.functions.bins import bin_index
from featurewatch.functions.columns import constant
from featurewatch.sources.files import Folder


class Replay:
    """Replays a table's rows, unmodified, as batches of roughly equal size in arrival order.

    Args:
        arrival: a numeric column that increases with arrival order.
        path: a new shared directory for staging the batches.
    """

    def __init__(
        self, df: DataFrame, arrival: Column, path: str, n_deliveries: int = 3
    ) -> None:
        if n_deliveries < 2:
            raise ValueError(f"n_deliveries must be at least 2, not {n_deliveries}")
        self._folder = Folder(df.sparkSession, path)
        self._schema = df.schema
        arrival = coalesce(arrival.cast("double"), lit(0.0))
        quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
        boundaries = sorted(
            set(df.agg(percentile_approx(arrival, quantiles, 100)).first()[0] or ())
        )
        batch_index = bin_index(
            arrival, constant(boundaries, "array<double>"), len(boundaries)
        )
        staged_df = df.withColumn("delivery", lpad(batch_index.cast("string"), 9, "0"))
        staged_df.write.partitionBy("delivery").parquet(f"{self._folder.path}/waiting")
        self._folder.make("landed")

    def stream(self) -> DataFrame:
        """Read the landing directory as a stream, using the source table's schema."""
        reader = self._folder.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self._folder.path}/landed")

    def land_next(self) -> bool:
        """Atomically move the next batch to the landing directory. Return False if no batches remain."""
        pending = self._folder.names("waiting")
        if pending:
            self._folder.move(
                f"waiting/{pending[0]}", f"landed/{pending[0].partition('=')[2]}"
            )
        return bool(pending)
