"""Exact top-k search by inner product over sorted lists.

Each dimension is a list of the candidates sorted by value. A query reads every
list from its best end, step by step. What it has read, and where it stands,
bound each candidate's score from below and above. The scores of the leaders are
settled on the way; a candidate whose upper bound is below the k-th of them is
out. A query stops reading once few candidates are left, and then settles their
scores. Queries that are still reading draw their bounds together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 8192, 1024        # vectors that meet in a task
STEPS = (0.5, 0.75, 0.875)              # shares of the lists after which bounds are drawn
TOGETHER = 64                           # queries that draw their bounds at once
FEW = 10                                # times k candidates are settled without reading on


class SortedLists:
    """A list of all candidates for each dimension, read from either end."""

    def __init__(self, candidates: np.ndarray):
        self._values, self._sorted = candidates, np.sort(candidates, axis=0)

    def read(self, depth: int) -> None:
        """Read ``depth`` entries, and those equal to the last, from both ends.
        An unread entry is at best the last one read and at worst the list's end."""
        x, last_high, last_low = self._values, self._sorted[-depth], self._sorted[depth - 1]
        self._high, self._low = np.maximum(x, last_high), np.minimum(x, last_low)
        self._least, self._most = np.where(x >= last_high, x, self._sorted[0]), np.where(x <= last_low, x, self._sorted[-1])

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every query (row) with every
        candidate. Lists with a positive weight are read from the top, the
        others from the bottom."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self._least.T + down @ self._most.T, up @ self._high.T + down @ self._low.T


def exact_scores(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers. Sums of 64-bit numbers wrap around, so
    they are right whenever the result itself fits; if not, this raises an error."""
    if (np.abs(candidates.astype(float) @ query.astype(float)) >= 2.0**63).any():
        raise OverflowError("a score does not fit 64 bits")
    return candidates @ query


def best_of_block(candidate_ids: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's k best candidates
    other than itself; ties go to the smaller id."""
    n, width = candidates.shape
    # Bounds are drawn from short floats between -1 and 1; they are off by less than the slack.
    largest, heaviest = (max(1.0, np.abs(x.astype(float)).max(initial=0)) for x in (candidates, queries))
    lists, weights = SortedLists((candidates / largest).astype(np.float32)), (queries / heaviest).astype(np.float32)
    slack = (width + 1)**2 * 2.0**-22
    left = [np.flatnonzero(candidate_ids != own) for own in query_ids]
    for share in STEPS if n > k else ():
        reading = np.flatnonzero([len(rows) > FEW * k for rows in left])
        if not len(reading):
            break
        lists.read(max(1, int(share * n)))
        for start in range(0, len(reading), TOGETHER):
            some = reading[start:start + TOGETHER]
            lower, upper = lists.bounds(weights[some])
            own = query_ids[some, None] == candidate_ids
            lower[own] = upper[own] = -np.inf
            leaders = np.argpartition(lower + upper, n - k, axis=1)[:, n - k:]
            for q, first, most in zip(some, leaders, upper):
                kth = exact_scores(candidates[first], queries[q]).min() / largest / heaviest
                left[q] = np.flatnonzero(most >= kth - slack)
    found = []
    for own, query, rows in zip(query_ids, queries, left):
        scores = exact_scores(candidates[rows], query)
        first = np.lexsort((candidate_ids[rows], ~scores))[:k]          # ~ turns the order round and can't overflow
        found.append((np.full(len(first), own), candidate_ids[rows][first], scores[first]))
    return tuple(map(np.concatenate, zip(*found)))


def top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k best matches of every query vector among all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` is a condition on vec_id. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``. Ties go to the smaller vec_id. Rows with a null in
    vec_id, vector or its components take no part; a repeated vec_id counts once,
    with its smallest vector; vectors only meet others of their length. Scores
    that don't fit 64 bits raise an error. Other columns are ignored.
    """
    rows = (vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("length", F.size("vector")))
    n, n_queries = rows.agg(F.count("vec_id"), F.count_if(F.expr(is_query))).first()
    blocks, query_blocks = max(1, math.ceil(n / CANDIDATES)), max(1, math.ceil(n_queries / QUERIES))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks))
    queries = rows.where(is_query).withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))

    def run(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if found.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        query_id, vec_id, score = best_of_block(
            found["vec_id"].to_numpy(), np.stack(found["vector"]), asked["vec_id"].to_numpy(), np.stack(asked["vector"]), k)
        return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    keys = ["length", "block", "query_block"]
    best = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
