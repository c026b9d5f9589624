"""Most likely ways from one occupation to another over real job changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.text import strip_ws
from stepwise.operators.sequences import build_sequences
from stepwise.session import spread

ROUTE = "from_label string, to_label string, probability double, n_moves int, route array<string>"


def occupation_moves(steps: DataFrame) -> DataFrame:
    """``from_label``, ``to_label`` and ``share``, the part of all moves from the
    first occupation that lead to the second. Steps without an occupation are
    skipped, then a person's equal neighbours count once."""
    named = steps.withColumn("label", F.nullif(strip_ws("preferred_label"), F.lit("")))
    labels = build_sequences(named, item="label").select(F.filter("items", lambda x: x.isNotNull()).alias("labels"))
    pairs = labels.select(F.explode(F.transform(
        F.slice("labels", F.lit(2), F.greatest(F.size("labels") - 1, F.lit(0))),
        lambda to, i: F.struct(F.get("labels", i).alias("from_label"), to.alias("to_label")))).alias("m")).select("m.*")
    counted = pairs.where("from_label != to_label").groupBy("from_label", "to_label").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("from_label", "to_label", (
        F.col("n") / F.sum("n").over(Window.partitionBy("from_label"))).alias("share"))


def best_routes(start: int, n: int, tails: np.ndarray, heads: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest probability of a route from ``start`` to each of ``n`` places, and
    the place before each on that route. Moves are sorted by their head."""
    best, before = np.zeros(n), np.full(n, -1)
    best[start] = 1.0
    ends, first = np.unique(heads, return_index=True)
    sizes = np.diff(np.append(first, len(heads)))
    while True:
        reached = best[tails] * shares
        top = np.maximum.reduceat(reached, first)
        better = top > best[ends]
        if not better.any():
            return best, before
        # The first move that reaches the new probability of each improved place.
        hits = np.flatnonzero((reached == np.repeat(top, sizes)) & np.repeat(better, sizes))
        places, at = np.unique(heads[hits], return_index=True)
        best[places], before[places] = reached[hits[at]], tails[hits[at]]


def career_routes(steps: DataFrame) -> DataFrame:
    """For every two occupations that moves connect, however many: the route with
    the highest product of shares, its probability and its number of moves.

    The moves are counted by Spark. What is left has a row for each pair of
    occupations at most, whatever the number of people, and goes to all tasks;
    each task then finds the routes from some of the occupations."""
    moves = occupation_moves(steps).toArrow()
    spark = steps.sparkSession
    if not moves.num_rows:
        return spark.createDataFrame([], ROUTE)
    labels, places = np.unique(np.concatenate([moves["from_label"].to_numpy(), moves["to_label"].to_numpy()]).astype(str),
                               return_inverse=True)
    tails, heads = np.split(places, 2)
    order = np.lexsort((tails, heads))
    shared = spark.sparkContext.broadcast((labels, tails[order], heads[order], moves["share"].to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tails, heads, shares = shared.value
        names = names.tolist()
        for batch in batches:
            for start in batch.column(0).to_pylist():
                best, before = best_routes(start, len(names), tails, heads, shares)
                ends = [end for end in np.flatnonzero(best).tolist() if end != start]
                routes = []
                for end in ends:
                    route = [end]
                    while route[-1] != start:
                        route.append(int(before[route[-1]]))
                    routes.append([names[place] for place in reversed(route)])
                yield pa.record_batch({
                    "from_label": pa.array([names[start]] * len(ends), pa.string()),
                    "to_label": pa.array([names[end] for end in ends], pa.string()), "probability": best[ends],
                    "n_moves": pa.array([len(route) - 1 for route in routes], pa.int32()),
                    "route": pa.array(routes, pa.list_(pa.string()))})

    return spread(spark.range(len(labels)), "id").mapInArrow(run, ROUTE)
