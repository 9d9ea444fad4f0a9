"""Track the status of concurrent feature selection runs from their streamed importance logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from featurewatch.functions.binomial import DEFAULT_ALPHA
from featurewatch.incremental.base import StoredResult, filter_history_by_keys
from featurewatch.operators.ranking import first_per_key
from featurewatch.operators.trial_logs import LOG_COLUMNS, run_status
from featurewatch.sources.scratch import pin
from featurewatch.sources.store import Load


class RunStatuses(StoredResult):
    """Incrementally maintain the latest status of each run.

    A single late-arriving log record can invalidate a hit or change the threshold for all of a run's
    features. The log history is therefore stored, and each batch recomputes and appends the statuses
    of the affected runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, alpha: float = DEFAULT_ALPHA
    ) -> None:
        super().__init__(spark, path, alpha=alpha)
        self._alpha = alpha

    def read(self) -> DataFrame:
        """Return each run's latest status, with the schema of :func:`~featurewatch.operators.trial_logs.run_status`."""
        return _get_latest_runs(self.store.read("runs")).drop("load_no")

    def _merge(self, load: Load, batch_df: DataFrame) -> None:
        logs = load.append("lines", batch_df.select(*LOG_COLUMNS), "run_id")
        if self.store.has_table("lines"):
            logs = logs.unionByName(
                pin(filter_history_by_keys(self.store.read("lines"), logs, "run_id"))
            )
        runs = run_status(logs, self._alpha).withColumn(
            "load_no", lit(len(self.store.load_ids))
        )
        load.append("runs", runs, reduce=_get_latest_runs)


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    return first_per_key(runs, ["run_id"], [desc("load_no")])
