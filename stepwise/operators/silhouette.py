"""How well labels sit in their clusters: silhouettes from exact mean distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors of a block; a task holds two blocks.
BLOCK = 1000


def cluster_distances(placed: DataFrame, block_rows: int = BLOCK) -> DataFrame:
    """Sum of the Euclidean distances of every label to the labels of every
    cluster, and their number: ``preferred_label``, ``other``, ``total``, ``n``.

    ``placed`` has ``preferred_label``, ``cluster_id`` and ``embedding``. Every
    pair of blocks is a task of its own, which hands on sums and no pairs."""
    n = max(1, -(-placed.count() // block_rows))
    rows = placed.select("preferred_label", "cluster_id", F.col("embedding").cast("array<double>").alias("v"),
                         F.pmod(F.xxhash64("preferred_label"), F.lit(n)).alias("block"))
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = rows.select("preferred_label", "v", F.col("block").alias("a"), blocks.alias("b"))
    right = rows.select(F.col("cluster_id").alias("other"), F.col("v").alias("w"), F.col("block").alias("d"), blocks.alias("c"))

    def distances(some: pa.Table, others: pa.Table) -> pa.Table:
        clusters, at = np.unique(others["other"].to_numpy(), return_inverse=True)
        if not some.num_rows or not len(clusters):
            return pa.table({"preferred_label": pa.array([], pa.string()), "other": pa.array([], pa.int32()),
                             "total": pa.array([], pa.float64()), "n": pa.array([], pa.int64())})
        x, y = np.array(some["v"].to_pylist()), np.array(others["w"].to_pylist())
        totals = np.concatenate([np.bincount(at, np.sqrt(((y - v) ** 2).sum(axis=1)), len(clusters)) for v in x])
        return pa.table({"preferred_label": some["preferred_label"].take(np.repeat(np.arange(len(x)), len(clusters))),
                         "other": np.tile(clusters, len(x)).astype(np.int32), "total": totals,
                         "n": np.tile(np.bincount(at), len(x))})

    parts = left.groupBy("a", "b").cogroup(right.groupBy("c", "d")).applyInArrow(
        distances, "preferred_label string, other int, total double, n long")
    return parts.groupBy("preferred_label", "other").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def silhouettes(vectors: DataFrame, label_groups: DataFrame, block_rows: int = BLOCK) -> DataFrame:
    """Per label that has a vector and a cluster: its mean distance to the other
    labels of its cluster (null when alone), the nearest other cluster by mean
    distance (ties to the smaller id), and the silhouette, from -1 (misplaced)
    to 1. Alone in a cluster it is 0, and without another cluster null."""
    placed = vectors.where(F.col("embedding").isNotNull()).join(
        label_groups.select("preferred_label", "cluster_id"), "preferred_label")
    found = cluster_distances(placed, block_rows).join(placed.select("preferred_label", "cluster_id"), "preferred_label")
    own = F.col("other") == F.col("cluster_id")
    both = found.groupBy("preferred_label", "cluster_id").agg(
        F.max(F.when(own & (F.col("n") > 1), F.col("total") / (F.col("n") - 1))).alias("own_distance"),
        F.min(F.when(~own, F.struct((F.col("total") / F.col("n")).alias("distance"), "other"))).alias("next"))
    a, b = F.col("own_distance"), F.col("next.distance")
    silhouette = (F.when(b.isNull(), None).when(a.isNull() | (F.greatest(a, b) == 0), 0.0)
                  .otherwise((b - a) / F.greatest(a, b)))
    return both.select("preferred_label", "cluster_id", "own_distance", F.col("next.other").alias("next_cluster"),
                       b.alias("next_distance"), silhouette.alias("silhouette"))
