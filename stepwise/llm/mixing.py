"""Mixing the documents of several sources to target weights.

Each source's documents are numbered and cut into blocks. If all sources were
read at once, each at a speed in proportion to its weight, every block would be
read during some stretch of the mix. A block is released at the place where its
stretch starts and due where it ends, and of the released blocks the one due
first goes next. At every place, each source then has had its share to within
less than one block, however long the mix is: the weights are never rounded.
When a source runs out, the others go on in proportion to their weights.

Sources of one size and weight share a lane, in which their blocks take turns;
this keeps the bound for each of them. There can be millions of small sources,
but only few sizes: their number is at most the root of twice the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The table of sources is sent to all tasks if it has at most so many rows.
SENT_SOURCES = 100_000


def lane_order(sizes: Sequence[int], weights: Sequence[float], block_docs: int,
               sources: Sequence[int] | None = None) -> np.ndarray:
    """The lane of the block at each place of the mix. A lane has one source, or
    as many as ``sources`` says, each with ``sizes`` documents and a weight of
    ``weights``. A last block that isn't full takes its source less time."""
    size, weight = np.asarray(sizes, np.int64), np.asarray(weights, float)
    many = np.ones(len(size), np.int64) if sources is None else np.asarray(sources, np.int64)
    full, rest = size // block_docs, size % block_docs
    # Blocks a source goes through in a unit of time: ``weight``, then ``last`` in a block that isn't full.
    last = np.where(rest > 0, weight * block_docs / np.maximum(rest, 1), 0.0)
    turn, end = full / weight, size / block_docs / weight
    times, slower = np.concatenate([turn, end]), np.concatenate([many * (weight - last), many * last])
    by_time = np.argsort(times, kind="stable")
    times = np.concatenate([[0.0], times[by_time]])
    speed = np.cumsum(slower[by_time][::-1])[::-1]           # of all lanes, up to each of the times
    places = np.concatenate([[0.0], np.cumsum(speed * np.diff(times))])

    released, due, lanes = [], [], []
    for lane in range(len(size)):
        edge = np.arange(many[lane] * (full[lane] + (rest[lane] > 0)) + 1) / many[lane]
        beyond = np.maximum(edge - full[lane], 0) * rest[lane] / block_docs
        at = np.interp((np.minimum(edge, full[lane]) + beyond) / weight[lane], times, places)
        released.append(np.floor(at[:-1] + 1e-6).astype(np.int64))
        due.append(np.ceil(at[1:] - 1e-6).astype(np.int64))
        lanes.append(np.full(len(edge) - 1, lane))
    if not lanes:
        return np.zeros(0, np.int64)
    released, lanes = np.concatenate(released), np.concatenate(lanes)
    first = np.argsort(released, kind="stable")
    starts, keys = released[first].tolist(), (np.concatenate(due) * len(size) + lanes)[first].tolist()
    order, waiting, entered = np.empty(len(keys), np.int64), [], 0
    for place in range(len(keys)):
        while entered < len(keys) and (starts[entered] <= place or not waiting):
            heapq.heappush(waiting, keys[entered])
            entered += 1
        order[place] = heapq.heappop(waiting) % len(size)
    return order


def _numbered(rows: DataFrame, group: list[str], size: str, piece: int, order: list[str]) -> DataFrame:
    """Add ``number``, counted from 0 in each group of ``size`` rows. Groups are
    cut by ``hash`` into shards of about ``piece`` rows, as one may be huge."""
    rows = rows.withColumn("shard", F.pmod("hash", F.floor(F.col(size) / piece) + 1))
    before = Window.partitionBy(*group).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.where(F.col(size) >= piece).groupBy(*group, "shard").count()
               .select(*group, "shard", F.sum("count").over(before).alias("offset")))
    within = Window.partitionBy(*group, "shard").orderBy("hash", *order)
    return (rows.join(F.broadcast(offsets), [*group, "shard"], "left")
            .withColumn("number", F.row_number().over(within) - 1 + F.coalesce("offset", F.lit(0)))
            .drop("shard", "offset"))


def _placed(docs: DataFrame, weights: Mapping[str | None, float] | None, block_docs: int, parts: int) -> DataFrame:
    """The columns of ``mixed_order``, and ``part``: which of ``parts`` equal
    stretches of the mix holds the document."""
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    spark = docs.sparkSession
    sources = docs.groupBy("source").agg(F.count("*").alias("size"))
    if weights:
        given = spark.createDataFrame(list(weights.items()), "named string, given double")
        sources = (sources.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("named")), "left")
                   .select("source", "size", F.coalesce("given", F.lit(1.0)).alias("weight")))
    else:
        sources = sources.withColumn("weight", F.sqrt("size"))
    found = sources.groupBy("size", "weight").agg(F.count("*").alias("many")).orderBy("size", "weight").collect()
    size, weight, many = (np.array([r[name] for r in found]) for name in ("size", "weight", "many"))
    total = int((size * many).sum())

    order = lane_order(size, weight, block_docs, many)
    by_lane = np.argsort(order, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(order, minlength=len(found)))]).astype(np.int64)
    held = np.full(len(order), block_docs)                  # documents of the block at each place
    for lane in np.flatnonzero(size % block_docs if found else []):
        held[by_lane[ends[lane + 1] - many[lane]:ends[lane + 1]]] = size[lane] % block_docs
    part = (np.cumsum(held) - held) * parts // max(total, 1)
    lists = {name: pa.LargeListArray.from_arrays(ends, values[by_lane]).cast(pa.list_(pa.int64()))
             for name, values in (("slots", np.arange(len(order))), ("parts", part))}
    schedule = spark.createDataFrame(pa.table({"lane": pa.array(range(len(found)), pa.int32())} | lists))

    lanes = spark.createDataFrame([(i, *r) for i, r in enumerate(found)], "lane int, size long, weight double, many long")
    members = _numbered(sources.join(F.broadcast(lanes), ["size", "weight"]).withColumn("hash", F.xxhash64("source")),
                        ["lane"], "many", SENT_SOURCES, ["source"])
    members = members.select(F.col("source").alias("own_source"), "lane", "many", "size", F.col("number").alias("member"))
    if many.sum() <= SENT_SOURCES:
        members = F.broadcast(members)
    dealt = (docs.select(F.struct("*").alias("row")).withColumn("hash", F.xxhash64("row.doc_id"))
             .join(members, F.col("row.source").eqNullSafe(F.col("own_source"))))
    numbered = _numbered(dealt, ["lane", "member"], "size", 1 + total // 4096, ["row.doc_id"])
    at = (F.col("block") * F.col("many") + F.col("member")).cast("int")
    return (numbered.withColumn("block", F.floor(F.col("number") / block_docs)).join(F.broadcast(schedule), "lane")
            .select("row", "block", F.get("slots", at).alias("slot"), F.get("parts", at).cast("int").alias("part"), "number")
            .withColumn("position", F.col("slot") * block_docs + F.col("number") % block_docs))


def mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_docs: int = 64) -> DataFrame:
    """Place every document in a mix of all sources.

    ``weights`` gives the target weight of each source (others get 1); by
    default it is the square root of its number of documents, which lifts small
    sources. Returns the columns of ``docs`` in a struct ``row``, ``block`` (its
    number within the source), ``slot`` (the block's place in the mix) and
    ``position`` (slot * block_docs + place in the block): ascending positions
    are the mixed order. No row is dropped or repeated. A null source is a
    source of its own; documents of a source are in the order of a hash of
    their id, repeated rows together.
    """
    return _placed(docs, weights, block_docs, 1).select("row", "block", "slot", "position")


def mixed_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                    block_docs: int = 64) -> DataFrame:
    """All rows of ``docs``, with its columns, dealt to partitions and sorted in
    the mixed order: files written from it hold the mix from first to last."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = _placed(docs, weights, block_docs, n)
    return mixed.repartitionById(n, F.col("part")).sortWithinPartitions("position").select("row.*")
