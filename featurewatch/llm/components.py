"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featurewatch.llm.frames import lookup_join, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``id`` with its ``component``, the minimum reachable id. Component roots are omitted.

    ``edges_df`` has two columns of integer ids. Each iteration converts every partition's edges to star graphs,
    then applies pointer jumping, which roughly halves the longest path. Each task processes about
    ``edges_per_task`` edges; a graph that fits in one task finishes in one iteration.
    """
    oriented = (
        edges_df.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS component")
    )
    edges = materialize(oriented)
    # Hash on both endpoints first to spread edges evenly. Each id then has at most one edge per task, avoiding skew.
    partition_cols = ["id", "component"]
    while True:
        n_partitions = math.ceil(max(edges.count(), 1) / edges_per_task)
        partitioned = (
            edges.repartition(n_partitions, *partition_cols)
            if n_partitions > 1
            else edges.coalesce(1)
        )
        stars = materialize(
            partitioned.mapInArrow(_to_star_edges, "id long, component long")
        )
        if n_partitions == 1:
            return stars
        parents = materialize(
            stars.groupBy("id").agg(
                F.min("component").alias("low"), F.max("component").alias("high")
            )
        )
        grandparents = parents.selectExpr("id AS component", "low AS further")
        joined = materialize(
            lookup_join(
                stars.distinct(), grandparents, "component", 16, col("id"), "left"
            )
        )
        if (
            parents.filter("low < high").isEmpty()
            and joined.filter("further IS NOT NULL").isEmpty()
        ):
            return joined.select("id", "component")
        edges = joined.selectExpr("id", "coalesce(further, component) AS component")
        partition_cols = ["id"]


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges to the minimum id of each local component, preserving connectivity."""
    endpoints = np.concatenate(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)],
        axis=1,
    )
    ids, nodes = np.unique(endpoints, return_inverse=True)
    nodes = nodes.reshape(2, -1)
    root = np.arange(len(ids))
    while (root[nodes[0]] != root[nodes[1]]).any():
        endpoint_roots = root[nodes]
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_root = root != np.arange(len(ids))
    yield pa.record_batch(
        [ids[non_root], ids[root[non_root]]], names=["id", "component"]
    )
