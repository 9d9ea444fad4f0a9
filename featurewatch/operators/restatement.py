"""Measure how late-arriving and corrected rows change a month's drift after it was first reported."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lead,
    lit,
    when,
)

from featurewatch.functions.columns import column, require_columns
from featurewatch.functions.periods import (
    filter_valid_dates,
    period_column,
    period_starts,
)
from featurewatch.operators.binning import Splits
from featurewatch.operators.classes import (
    DEFAULT_RULES,
    ClassRules,
    ClassScheme,
    pool_counts,
)
from featurewatch.operators.partitioning import make_group_partitioner
from featurewatch.operators.psi import stability_index
from featurewatch.operators.ranking import first_per_key
from featurewatch.sources.scratch import pin

# Target number of values sorted per task when ordering each record's versions.
VALUES_PER_TASK = 2_000_000


def restated_drift(
    df: DataFrame,
    date_col: str,
    features: Sequence[str],
    baseline_dates: Iterable[date | str],
    splits: Splits | None = None,
    *,
    id_col: str,
    loaded_col: str,
    rules: ClassRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each month's PSI as of month end and as of the latest load.

    ``df`` has one row per record version. A month's first snapshot contains each record's latest version
    loaded before the next month began; the final snapshot contains its latest version overall. Both are
    counted in a single pass and compared with the final snapshot of the baseline months.

    Returns:
        ``period``, ``feature``, ``n_first``, ``n_final``, ``psi_first`` and ``psi_final``.
    """
    require_columns(df, [id_col, loaded_col])
    scheme = ClassScheme(df, features, splits, rules=rules)
    period = period_column(df, date_col, "month")

    # Partitioning by record ID lets both windows share one shuffle. Skewed IDs with very many versions are
    # co-located only after being deduplicated to one version per month.
    rows_per_task = math.ceil(
        VALUES_PER_TASK / len({id_col, loaded_col, date_col, *features})
    )
    subsets = make_group_partitioner(df, [column(id_col)], rows_per_task)(df)
    month_end_df = reduce(
        DataFrame.union,
        [_get_month_end_versions(subset, id_col, loaded_col) for subset in subsets],
    )
    versions = filter_valid_dates(month_end_df, date_col)
    is_final = col("_replaced_in").isNull()
    is_first = (col("_loaded_in") <= period) & (
        is_final | (col("_replaced_in") > period)
    )

    snapshots = array_compact(
        array(when(col("_first"), "first"), when(col("_final"), "final"))
    )
    flagged_counts = scheme.count(
        versions, period, is_first.alias("_first"), is_final.alias("_final")
    )
    counts = pin(
        pool_counts(
            flagged_counts.withColumn("view", explode(snapshots)), ["view", "period"]
        )
    )
    in_baseline = (col("view") == "final") & col("period").isin(
        period_starts(baseline_dates, "month")
    )

    return (
        stability_index(counts, pool_counts(counts.filter(in_baseline)))
        .groupBy("period", "feature")
        .pivot("view", ["first", "final"])
        .agg(F.max("n_rows").alias("n"), F.max("psi").alias("psi"))
        .filter(col("final_n").isNotNull())
        .select(
            "period",
            "feature",
            coalesce("first_n", lit(0)).alias("n_first"),
            col("final_n").alias("n_final"),
            col("first_psi").alias("psi_first"),
            col("final_psi").alias("psi_final"),
        )
    )


def _get_month_end_versions(df: DataFrame, id_col: str, loaded_col: str) -> DataFrame:
    """Return each record's latest version per load month, with the months it was loaded and superseded.

    Deduplicating first bounds the window size, regardless of how many versions or duplicates a record has.
    """
    by_month = df.withColumn("_loaded_in", period_column(df, loaded_col, "month"))
    latest_per_month = first_per_key(
        by_month, [id_col, "_loaded_in"], [column(loaded_col).desc()]
    )
    history_window = Window.partitionBy(column(id_col)).orderBy("_loaded_in")
    return latest_per_month.withColumn(
        "_replaced_in", lead("_loaded_in").over(history_window)
    )
