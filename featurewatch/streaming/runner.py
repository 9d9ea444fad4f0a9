"""Merge a stream into a stored result with exactly-once semantics.

Spark's checkpoint records the input of each micro-batch before it runs, and merges into a stored result
are idempotent by load ID. A batch retried after a failure therefore neither loses nor duplicates
rows. There is no watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from featurewatch.incremental.base import StoredResult
from featurewatch.session import temporary_setting
from featurewatch.sources.replay import Replay

# State can outgrow the heap, so default to RocksDB unless the session configures another provider.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
OFF_HEAP_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame, result: StoredResult, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of ``stream_df`` into ``result``, resuming from the checkpoint if one exists.

    Args:
        every: a trigger interval such as ``"1 minute"``. If omitted, the query processes all available
            data and stops, which suits a scheduled job.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not result.merge(batch_df, f"batch-{batch_id}"):
            # This batch was already merged, but Spark's state store only advances if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    # Batch IDs are only meaningful within their checkpoint, so store the checkpoint alongside the tables.
    writer = (
        result.loads_from(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", f"{result.store.folder.path}/stream")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    spark = stream_df.sparkSession
    with temporary_setting(
        spark,
        STATE_STORE_SETTING,
        spark.conf.get(STATE_STORE_SETTING, OFF_HEAP_STATE_STORE),
    ):
        return writer.start()


def replay_into(
    source_df: DataFrame,
    arrival_col: Column,
    open_result: Callable[[str], StoredResult],
    path: str,
    n_deliveries: int = 3,
) -> StoredResult:
    """Replay a table's history into a stored result, simulating successive runs of a scheduled job.

    After each delivery, the result is reopened with ``open_result(folder)``, and its query resumes from
    the checkpoint, processes the delivery and stops. A query never sees a partial delivery.
    """
    replay = Replay(source_df, arrival_col, f"{path}/deliveries", n_deliveries)
    result = None
    while replay.land_next():
        result = open_result(f"{path}/result")
        start_stream(replay.stream(), result).awaitTermination()
    if result is None:
        result = open_result(f"{path}/result")
        result.merge(result.loads_from(source_df), "no-deliveries")
    return result
