"""Assign feature values to classes and count them. This is the only pass drift jobs make over the raw rows.

A *count table* has key columns followed by ``feature``, ``bin``, ``class_label`` and ``n_rows``.
``bin`` is null for categories and for null values. Counts are additive, so count tables from separate loads or
periods can be merged without rescanning the source data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    nullif,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

from featurewatch.functions import bins
from featurewatch.functions.columns import (
    array_of,
    columns,
    columns_except,
    constant,
    name_at,
    quoted,
    scalar_types,
)
from featurewatch.operators.binning import Splits, cuts_by_feature
from featurewatch.operators.joins import group_lookup
from featurewatch.operators.reshape import unpivot
from featurewatch.sources.scratch import pin
from featurewatch.sources.tables import create_small_table

CLASS_COLUMNS = ("feature", "bin", "class_label")
NAN_LABEL = "NaN"


@dataclass(frozen=True)
class ClassRules:
    """Rules for identifying categorical features and labelling null values.

    Attributes:
        categorical: numeric columns that hold codes instead of quantities.
        categorical_prefixes: name prefixes that mark such columns.
        null_label: the class label for nulls. A category with the same name is counted in the same class.
    """

    categorical: tuple[str, ...] = ()
    categorical_prefixes: tuple[str, ...] = ("cindcd_",)
    null_label: str = "Null"

    def numeric_features(self, df: DataFrame, features: Sequence[str]) -> list[str]:
        """Return the numeric features to bin. All others are grouped by their string value."""
        return [
            name
            for name, data_type in scalar_types(df, features).items()
            if isinstance(data_type, NumericType)
            and name not in self.categorical
            and not name.startswith(tuple(self.categorical_prefixes))
        ]


DEFAULT_RULES = ClassRules()


class ClassScheme:
    """Class definitions for a set of features: bins for numeric features and string values for the rest.

    Args:
        df: a DataFrame containing the features; only its schema is read.
        splits: bin boundaries for the numeric features. A feature without any has a single bin.
        by: grouping columns. If the split table has them, each group is binned by its own splits and
            rows of groups without splits are not counted.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        splits: Splits | None = None,
        *,
        by: Sequence[str] = (),
        rules: ClassRules = DEFAULT_RULES,
    ) -> None:
        self.numeric = rules.numeric_features(df, features)
        self.categorical = [name for name in features if name not in self.numeric]
        self.null_label = rules.null_label
        split_columns = (
            splits.columns if isinstance(splits, DataFrame) and self.numeric else []
        )
        self.split_keys = [key for key in by if key in split_columns]
        if self.split_keys:
            self._bins = _GroupBins(splits, self.numeric, self.split_keys)
        else:
            self._bins = _SharedBins(df.sparkSession, splits, self.numeric)

    @property
    def features(self) -> list[str]:
        """All feature names, numeric first and then categorical."""
        return [*self.numeric, *self.categorical]

    def splits(self) -> DataFrame:
        """Return the normalized split table used for binning."""
        return self._bins.splits()

    def describe(self) -> dict:
        """Return the class definitions as plain values, so that stores can detect changes."""
        if self.split_keys:
            raise ValueError(
                "splits per group are a table and cannot be kept as settings"
            )
        return {
            "cuts": self._bins.by_feature,
            "categorical": self.categorical,
            "null_label": self.null_label,
        }

    def count(
        self, df: DataFrame, *keys: Column, weight: Column | None = None
    ) -> DataFrame:
        """Build the count table of ``df`` grouped by ``keys``, using one scan and one shuffle of partial counts.

        Each row contributes ``weight``; -1 retracts a row from an earlier count. Per-group splits that are
        too large to broadcast also require a salted join.
        """
        scalar_types(df, self.features)
        weight = (lit(1) if weight is None else weight).alias("_weight")
        join_bins = self._bins.lookup(df)
        values = unpivot(
            join_bins(df), self._cells(), *keys, weight, *self._bins.attached
        )
        key_columns = columns(values.columns[: len(keys)])
        bin_index = bins.bin_index(
            col("_value.number"), col("_own_cuts"), self._bins.max_cuts
        )
        is_categorical = col("_feature_no") >= len(self.numeric)
        category = when(
            is_categorical, coalesce("_value.text", lit(self.null_label))
        ).otherwise("")
        # Spark's fast hash map only supports non-null keys, so use sentinel values during aggregation.
        counts = (
            values.withColumn("_own_cuts", get(self._bins.cuts, "_feature_no"))
            .groupBy(
                *key_columns,
                "_feature_no",
                coalesce(bin_index, lit(-1)).alias("bin"),
                category.alias("_text"),
            )
            .agg(F.sum("_weight").alias("n_rows"))
            .withColumn("bin", nullif("bin", lit(-1)))
        )
        label = (
            when(is_categorical, col("_text"))
            .when(col("bin").isNull(), self.null_label)
            .otherwise(
                coalesce(
                    get(get(self._bins.labels, "_feature_no"), "bin"), lit(NAN_LABEL)
                )
            )
        )
        feature = name_at(self.features, "_feature_no")
        return join_bins(counts).select(
            *key_columns,
            feature.alias("feature"),
            "bin",
            label.alias("class_label"),
            "n_rows",
        )

    def _cells(self) -> Column:
        """Build one (number, text) struct per feature, populating only the field that matches its type."""
        pairs = [(quoted(name), "NULL") for name in self.numeric]
        pairs += [("NULL", quoted(name)) for name in self.categorical]
        struct_exprs = [
            f"struct(double({number}) AS number, string({text}) AS text)"
            for number, text in pairs
        ]
        return array_of(struct_exprs, "struct<number: double, text: string>")


class _SharedBins:
    """Per-feature ``cuts`` and ``labels`` shared by all rows. They are small enough to inline as literals."""

    attached = ()

    def __init__(
        self, spark: SparkSession, splits: Splits | None, features: Sequence[str]
    ) -> None:
        self.by_feature = cuts_by_feature(splits, features)
        self._table = create_small_table(
            spark, self.by_feature.items(), "feature string, cuts array<double>"
        )
        labels = dict(
            self._table.select("feature", bins.bin_labels(col("cuts"))).collect()
        )
        self.max_cuts = max(map(len, self.by_feature.values()), default=0)
        self.cuts = constant(list(self.by_feature.values()), "array<array<double>>")
        self.labels = constant(
            [labels[name] for name in features], "array<array<string>>"
        )

    def lookup(self, source_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        return lambda df: df

    def splits(self) -> DataFrame:
        return self._table.select(
            "feature", bins.splits_from_cuts(col("cuts")).alias("splits")
        )


class _GroupBins:
    """Per-group ``cuts`` and ``labels``. They grow with the group count, so are stored one row per group."""

    attached = ("_cuts",)

    def __init__(
        self, splits: DataFrame, features: Sequence[str], keys: Sequence[str]
    ) -> None:
        feature_names = constant(list(features), "array<string>")
        by_feature = map_from_entries(
            collect_list(struct("feature", bins.cuts_from_boundaries(col("splits"))))
        )
        empty_cuts = array().cast("array<double>")
        ordered_cuts = transform(
            feature_names,
            lambda name: coalesce(try_element_at("_cuts", name), empty_cuts),
        )
        self._features, self._keys = features, keys
        self._table = pin(
            splits.filter(array_contains(feature_names, col("feature")))
            .groupBy(*columns(keys))
            .agg(by_feature.alias("_cuts"))
            .withColumn("_cuts", ordered_cuts)
            .withColumn("_labels", transform("_cuts", bins.bin_labels))
        )
        self.max_cuts = (
            self._table.agg(F.max(array_max(transform("_cuts", size)))).first()[0] or 0
        )
        self.cuts = col("_cuts")
        self.labels = col("_labels")

    def lookup(self, source_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        return group_lookup(self._table, self._keys, source_df)

    def splits(self) -> DataFrame:
        keys = columns(self._keys)
        return unpivot(self._table, self.cuts, *keys).select(
            *keys,
            name_at(self._features, "_feature_no").alias("feature"),
            bins.splits_from_cuts(col("_value")).alias("splits"),
        )


def count_keys(counts: DataFrame) -> list[str]:
    """Return the key columns of a count table."""
    return columns_except(counts, [*CLASS_COLUMNS, "n_rows"])


def pool_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum a count table by ``keys`` and class, aggregating over all other keys."""
    return counts.groupBy(*columns(keys), *CLASS_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows")
    )
