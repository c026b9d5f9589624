"""Renewing a curated taxonomy without losing its ids and names."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_matching(overlap: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column), each row and column in one at most, with the largest
    total overlap. Pairs without overlap are left out.

    Rows are placed one by one; each takes the cheapest chain of swaps among the
    columns taken so far (the Hungarian method)."""
    turned = overlap.shape[0] > overlap.shape[1]
    cost = -(overlap.T if turned else overlap).astype(np.int64)
    n, m = cost.shape
    row_price, column_price = np.zeros(n, np.int64), np.zeros(m, np.int64)
    owner = np.full(m, -1)
    for new in range(n):
        distance, back = np.full(m, np.iinfo(np.int64).max), np.full(m, -1)
        done = np.zeros(m, bool)
        row, column, so_far = new, -1, 0
        while row >= 0:
            through = so_far + cost[row] - row_price[row] - column_price
            closer = ~done & (through < distance)
            distance[closer], back[closer] = through[closer], column
            column = int(np.where(done, np.iinfo(np.int64).max, distance).argmin())
            so_far, done[column] = distance[column], True
            row = owner[column]
        reached = np.flatnonzero(done & (owner >= 0))
        row_price[owner[reached]] += so_far - distance[reached]
        row_price[new] += so_far
        column_price[done] -= so_far - distance[done]
        while column >= 0:
            owner[column] = owner[back[column]] if back[column] >= 0 else new
            column = back[column]
    pairs = [(int(r), c) for c, r in enumerate(owner) if r >= 0]
    return [(r, c) for r, c in ((c, r) if turned else (r, c) for r, c in pairs) if overlap[r, c] > 0]


def keep_curated_ids(assigned: DataFrame, label_groups: DataFrame, names: DataFrame) -> DataFrame:
    """Give new clusters the ids of the curated clusters they correspond to.

    ``assigned`` has ``preferred_label`` and ``cluster_id``, numbered from 0 by
    each cluster's smallest label. As many labels as possible keep their curated
    id; clusters that take over none are numbered on from the largest curated
    one. Only the numbers of labels shared by two clusters reach the driver."""
    spark = assigned.sparkSession
    curated = label_groups.select("preferred_label", F.col("cluster_id").alias("old_cluster_id"))
    both = assigned.select("preferred_label", F.col("cluster_id").alias("new")).join(curated, "preferred_label", "left")
    shared = both.where("old_cluster_id is not null").groupBy("new", "old_cluster_id").count().collect()
    fresh = [r[0] for r in assigned.select("cluster_id").distinct().orderBy("cluster_id").collect()]
    old = sorted({r["old_cluster_id"] for r in shared})
    overlap = np.zeros((len(fresh), len(old)), np.int64)
    for r in shared:
        overlap[fresh.index(r["new"]), old.index(r["old_cluster_id"])] = r["count"]
    taken = {fresh[i]: old[j] for i, j in best_matching(overlap)} if old else {}
    largest = label_groups.agg(F.max("cluster_id")).first()[0]
    following = (-1 if largest is None else largest) + 1
    ids = [(new, taken[new], True) for new in taken]
    ids += [(new, following + i, False) for i, new in enumerate(new for new in fresh if new not in taken)]
    renumbered = spark.createDataFrame(ids, "new int, cluster_id int, kept boolean").join(
        names.select("cluster_id", "name"), "cluster_id", "left")
    return both.join(F.broadcast(renumbered), "new").select(
        "preferred_label", "cluster_id", "old_cluster_id",
        F.coalesce(F.col("cluster_id") != F.col("old_cluster_id"), F.lit(False)).alias("moved"),
        F.when(F.col("kept"), F.col("name")).alias("name"))
