"""Build connected components of verified matches from LSH buckets, without all-pairs comparison.

Pairs already in the same component cannot change the result and are skipped. A bucket of near duplicates therefore
costs one comparison per member, against its pivot, and only buckets that still span several components need
more. All filters are exact: they prune only pairs that cannot reach the similarity threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from featurewatch.llm.components import connected_components
from featurewatch.llm.frames import (
    lookup_join,
    salted_join,
    with_join_hint,
    materialize,
    with_group_aggregates,
)
from featurewatch.llm.minhash import PARITY_WORDS
from featurewatch.sources.tables import create_small_table

PROFILE_BYTES = 64 + 8 * PARITY_WORDS


class Linker:
    """Clusters materialized shingle ``sets`` into ``groups``, a table of ``id`` and ``component``."""

    def __init__(self, sets: DataFrame, min_percent: int) -> None:
        self.sets, self.percent = sets, min_percent
        self.groups = create_small_table(
            sets.sparkSession, [], "id long, component long"
        )

    def link(self, entries: DataFrame) -> DataFrame:
        """Cluster materialized ``entries`` of ``bucket``, ``id``, the bucket's ``pivot`` and the pivot's ``centrality``.

        Each member is compared with its most central pivot, then with any of its other pivots not yet in its
        component. Members of buckets that still span several components are compared if they share a rare shingle.
        """
        pivots = materialize(self._plausible_pivots(entries))
        self._confirm(pivots.selectExpr("id", "pivots[0] AS other"))
        remaining_pairs = pivots.selectExpr(
            "id", "explode(slice(pivots, 2, size(pivots))) AS other"
        )
        remaining_pairs = self._with_component(
            self._with_component(remaining_pairs, "other", "other_component")
        )
        self._confirm(remaining_pairs.filter("component <> other_component"))

        # All pairs involving a bucket's pivot are resolved at this point.
        unresolved_ids = materialize(
            self._divided(entries.filter("id <> pivot").select("bucket", "id"))
            .select("id")
            .distinct()
        )
        if not unresolved_ids.isEmpty():
            self._confirm(
                self._pairs_across(self._divided(self._prefixes(unresolved_ids)))
            )
        return self.groups

    def _plausible_pivots(self, entries: DataFrame) -> DataFrame:
        """Return the candidate ``pivots`` for each ``id`` by descending centrality, at most one per hash table."""
        pivot_pairs = materialize(
            entries.filter("id <> pivot")
            .selectExpr("id", "pivot AS other", "centrality")
            .distinct()
        )
        profiles = self.sets.select("id", "size", "parity")
        other_profiles = profiles.toDF("other", "other_size", "other_parity")
        pairs = lookup_join(
            profiles.join(with_join_hint(pivot_pairs, 24), "id"),
            other_profiles,
            "other",
            PROFILE_BYTES,
            col("id"),
        )
        sorted_pivots = sort_array(
            collect_list(struct("centrality", "other")), asc=False
        )
        return (
            pairs.filter(self._may_link())
            .groupBy("id")
            .agg(sorted_pivots.other.alias("pivots"))
        )

    def _confirm(self, candidates: DataFrame) -> None:
        """Compare the full shingle sets of ``id`` and ``other``, and merge the components of matching pairs."""
        pairs = materialize(candidates.select("id", "other"))
        if pairs.isEmpty():
            return
        pairs = with_join_hint(pairs, 16)
        sets = self.sets.select("id", "size", "shingles")
        other_sets = sets.toDF("other", "other_size", "other_shingles").join(
            pairs, "other", "semi"
        )
        joined = salted_join(sets.join(pairs, "id"), other_sets, "other", col("id"))
        edges = joined.filter(
            self._enough(size(array_intersect("shingles", "other_shingles")))
        )
        self.groups = connected_components(
            self.groups.union(edges.select("id", "other"))
        )

    def _enough(self, overlap: Column) -> Column:
        """Return whether two sets sharing ``overlap`` shingles meet the Jaccard similarity threshold."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (col("size") + col("other_size")) * self.percent
        )

    def _may_link(self) -> Column:
        """Return whether the upper bound on overlap, from set sizes and parity bitmaps, meets the threshold."""
        hamming_distance = " + ".join(
            f"bit_count(parity[{word}] ^ other_parity[{word}])"
            for word in range(PARITY_WORDS)
        )
        return self._enough(
            expr(
                f"least(size, other_size, (size + other_size - ({hamming_distance})) DIV 2)"
            )
        )

    def _with_component(
        self, df: DataFrame, join_key: str = "id", output_col: str = "component"
    ) -> DataFrame:
        joined = lookup_join(
            df,
            self.groups.toDF(join_key, output_col),
            join_key,
            16,
            struct(*df.columns),
            "left",
        )
        return joined.withColumn(output_col, coalesce(output_col, join_key))

    def _divided(self, entries: DataFrame) -> DataFrame:
        """Return entries of multi-component buckets, with their ``component`` and the bucket's ``largest`` component."""
        entries = self._with_component(entries)
        counts_by_bucket = (
            entries.groupBy("bucket", "component").count().groupBy("bucket")
        )
        buckets = counts_by_bucket.agg(
            count("*").alias("groups"),
            expr("max_by(component, (count, component)) AS largest"),
        )
        return lookup_join(
            entries,
            materialize(buckets.filter("groups > 1").drop("groups")),
            "bucket",
            16,
            col("id"),
        )

    def _prefixes(self, ids: DataFrame) -> DataFrame:
        """Re-bucket each set by its rarest shingles. ``rarer`` counts the set's shingles that rank before each one.

        Matching sets must share one of these shingles (prefix filtering), while sets sharing only boilerplate do not.
        """
        sets = self.sets.join(with_join_hint(ids, 8), "id", "semi")
        shingles = sets.select("id", "size", explode("shingles").alias("bucket"))
        with_counts = with_group_aggregates(
            shingles, "bucket", col("id"), count=count("*")
        )
        shared = with_counts.filter("count > 1").groupBy("id", "size")
        sorted_shingles = shared.agg(
            sort_array(collect_list(struct("count", "bucket"))).bucket.alias("shared")
        )
        prefix_length = f"size - (size * {self.percent} + 99) DIV 100 + 1"
        return materialize(
            sorted_shingles.withColumn("own", expr("size - size(shared)"))
            .selectExpr(
                "id",
                "own",
                f"posexplode(slice(shared, 1, greatest({prefix_length} - own, 0))) AS (place, bucket)",
            )
            .selectExpr("bucket", "id", "own + place AS rarer")
        )

    def _pairs_across(self, entries: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs per bucket, without self-joining its largest component."""
        entries = materialize(
            entries.join(
                with_join_hint(self.sets.drop("shingles"), PROFILE_BYTES), "id"
            )
        )
        other_cols = [
            col(name).alias(f"other_{name}")
            for name in ("component", "rarer", "size", "parity")
        ]
        minority_entries = entries.filter("component <> largest").select(
            "bucket", col("id").alias("other"), *other_cols
        )
        return (
            salted_join(entries, minority_entries, "bucket", col("id"))
            .filter("component = largest OR component < other_component")
            .filter(
                self._enough(expr("least(size - rarer, other_size - other_rarer)"))
                & self._may_link()
            )
            .select("id", "other")
            .distinct()
        )
