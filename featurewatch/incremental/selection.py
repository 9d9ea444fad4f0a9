"""Resumable Boruta feature selection with checkpointed trials."""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import DataFrame

from featurewatch.operators.boruta import Boruta, Selection, Trial
from featurewatch.operators.training import TrainingSet
from featurewatch.sources.store import TableStore
from featurewatch.sources.tables import create_small_table

_TRIALS_SCHEMA = "trial int, features array<string>, importances array<double>, shadows array<double>, run_no int"
_HISTORY_SCHEMA = "trial int, feature string, importance double, best_shadow double, hits int, status string, run_no int"


class StoredSelection:
    """A selection checkpointed at ``path``. Seeds derive from trial numbers, so restarts do not affect results.

    Each trial is saved as soon as it completes, even if earlier trials are still running or have failed.
    """

    def __init__(self, training: TrainingSet, boruta: Boruta, path: str) -> None:
        self._training, self._boruta = training, boruta
        settings = {
            "features": training.features,
            "classes": training.classes,
            "n_rows": training.n_rows,
            "parameters": {
                p.name: v
                for p, v in boruta.learner.extractParamMap().items()
                if p.name != "seed"
            },
            "measure": boruta.measure.__name__,
            "alpha": boruta.alpha,
            "seed": boruta.seed,
        }
        self.store = TableStore(training.blocks.sparkSession, path, settings)

    def run(self, stop_after: int | None = None) -> Selection:
        """Resume from the stored trials and run to completion, or through trial ``stop_after``."""
        finished, run_by_trial = self._stored()
        run_no = 1 + max(run_by_trial.values(), default=0)
        write_lock = threading.Lock()

        def save(trial: Trial) -> None:
            row = (
                trial.number,
                [*trial.importances],
                [*trial.importances.values()],
                trial.shadow_importances,
                run_no,
            )
            with write_lock, self.store.load(f"trial-{trial.number}") as load:
                load.append(
                    "trials",
                    create_small_table(self.store.spark, [row], _TRIALS_SCHEMA),
                )

        last_trial = (
            self._boruta.max_trials
            if stop_after is None
            else min(stop_after, self._boruta.max_trials)
        )
        return replace(self._boruta, max_trials=last_trial).select(
            self._training, finished=finished, on_fit=save
        )

    def history(self) -> DataFrame:
        """Return each active feature's ``hits`` and ``status`` after every trial, up to the first missing trial."""
        finished, run_by_trial = self._stored()
        selection = Selection(self._training, self._boruta.alpha)
        rows = []
        for trial_no, trial in enumerate(finished, start=1):
            if trial.number != trial_no:
                break
            selection.record(trial)
            for name, importance in trial.importances.items():
                state = selection.hits[name], selection.standings[name].status
                rows.append(
                    (
                        trial_no,
                        name,
                        importance,
                        max(trial.shadow_importances),
                        *state,
                        run_by_trial[trial_no],
                    )
                )
        return create_small_table(self.store.spark, rows, _HISTORY_SCHEMA)

    def _stored(self) -> tuple[list[Trial], dict[int, int]]:
        """Return the stored trials in order and a mapping from trial number to run number."""
        rows = (
            sorted(self.store.read("trials").collect())
            if self.store.has_table("trials")
            else []
        )
        trials = [
            Trial(row.trial, dict(zip(row.features, row.importances)), row.shadows)
            for row in rows
        ]
        return trials, {row.trial: row.run_no for row in rows}
