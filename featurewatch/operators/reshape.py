"""Unpivot a wide table to long format, with one row per feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode_outer


def unpivot(df: DataFrame, values: Column, *keys: Column | str) -> DataFrame:
    """Explode the ``values`` array into one row per element, with the keys, ``_feature_no`` and ``_value``.

    The array is built in a separate projection, so the generator has a narrow input and stays in whole-stage
    codegen regardless of table width. An outer explode is used because, for an inner one, the optimizer would
    build the array again just to check that it isn't empty. ``_feature_no`` is then made non-nullable again,
    which makes it a faster key.
    """
    return (
        df.select(*keys, values.alias("_cells"))
        .select("*", posexplode_outer("_cells").alias("_feature_no", "_value"))
        .filter("_feature_no IS NOT NULL")
        .withColumn("_feature_no", coalesce("_feature_no", lit(0)))
        .drop("_cells")
    )
