"""Persist a fitted baseline so that later runs compare against identical bins and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from featurewatch.operators.classes import DEFAULT_RULES, ClassRules, ClassScheme
from featurewatch.operators.drift import Baseline, fit_baseline
from featurewatch.operators.psi import distribution
from featurewatch.sources.store import TableStore


def load_or_fit_baseline(
    store: TableStore,
    df: DataFrame,
    features: Sequence[str],
    *,
    rules: ClassRules = DEFAULT_RULES,
    load_id: str = "baseline",
) -> Baseline:
    """Load the baseline from the store's ``splits`` and ``baseline`` tables.

    If no baseline exists, one is first fitted on ``df`` and saved. Otherwise ``df`` is not scanned.
    """
    if not store.has_table("baseline"):
        fitted = fit_baseline(df, features, rules=rules)
        with store.load(load_id) as load:
            load.append("splits", fitted.scheme.splits().hint("rebalance"))
            load.append("baseline", distribution(fitted.counts, "expected_share"))
    scheme = ClassScheme(df, features, store.read("splits"), rules=rules)
    return Baseline(scheme, store.read("baseline").drop("expected_share"))
