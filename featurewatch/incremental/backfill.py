"""Resumable backfill of a monthly drift table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featurewatch.functions.periods import (
    filter_valid_dates,
    in_periods,
    period_column,
    period_starts,
)
from featurewatch.incremental.baselines import load_or_fit_baseline
from featurewatch.operators.classes import DEFAULT_RULES, ClassRules
from featurewatch.sources.store import TableStore, list_partitions
from featurewatch.sources.tables import create_small_table


class DriftBackfill:
    """Backfill a month-partitioned table of per-feature PSI against a stored baseline.

    Args:
        months_per_step: Number of months computed in one scan and committed in one load. An interruption
            loses at most one step's work.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_col: str,
        features: Sequence[str],
        baseline_dates: Iterable[date | str],
        *,
        months_per_step: int = 12,
        rules: ClassRules = DEFAULT_RULES,
    ) -> None:
        self._date_col = date_col
        self._features = list(features)
        self._rules = rules
        self._baseline_months = period_starts(baseline_dates, "month")
        self._step = months_per_step
        settings = {
            "date_col": date_col,
            "features": self._features,
            "baseline": self._baseline_months,
        }
        self.store = TableStore(spark, path, settings | asdict(rules))

    def run(self, df: DataFrame, before: date | None = None) -> list[date]:
        """Backfill the unprocessed months in ``df``, optionally only those starting earlier than ``before``.

        The baseline is fitted only on the first run. Returns the months written by this run.
        """
        # Load ids have the form "<run>/<step>", so distinct prefixes count the runs that committed data.
        run_no = 1 + len({load_id.partition("/")[0] for load_id in self.store.load_ids})
        baseline_df = df.filter(
            in_periods(df, self._date_col, self._baseline_months, "month")
        )
        baseline = load_or_fit_baseline(
            self.store,
            baseline_df,
            self._features,
            rules=self._rules,
            load_id=f"run-{run_no}/baseline",
        )

        months = list_partitions(
            filter_valid_dates(df, self._date_col),
            period_column(df, self._date_col, "month"),
        )
        pending_months = period_starts(
            set(months) - set(self.store.partitions("drift")), "month"
        )
        pending_months = [
            month for month in pending_months if before is None or month < before
        ]
        for start in range(0, len(pending_months), self._step):
            batch_months = pending_months[start : start + self._step]
            batch_df = df.filter(in_periods(df, self._date_col, batch_months, "month"))
            psi_df = baseline.compare(batch_df, self._date_col, grain="month").index()
            drift_df = psi_df.select(
                "period", "feature", "psi", lit(run_no).alias("run_no")
            )
            with self.store.load(f"run-{run_no}/{batch_months[0]}") as load:
                load.replace("drift", drift_df, col("period"))
        return pending_months

    def read(self) -> DataFrame:
        """Return ``period``, ``feature``, ``psi`` and the ``run_no`` that wrote each row, for completed months."""
        if not self.store.has_table("drift"):
            return create_small_table(
                self.store.spark,
                [],
                "period date, feature string, psi double, run_no int",
            )
        return self.store.read("drift")
