"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked. They are cut
into blocks so that any linked pair agrees in some of them (pigeonhole), meet
where those blocks agree, and are then compared in full. Equal fingerprints are
one node throughout, and a task returns only links that join what was apart, so
the output never grows with the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import slices
from stepwise.llm.skew import join_counted
from stepwise.session import work_path

#: Fingerprints compared with each other in one go; larger groups are cut into
#: parts, and every two parts meet.
GROUP_ROWS = 4096


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """SimHash of a whole text as a signed 64-bit integer.

    A-Z count as a-z, words are separated by ASCII white space, and a text
    with fewer words than a shingle is one shingle. A bit is set if it is set
    in over half of the shingles' XXH64 hashes (seed 42). No words: zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, n, k = b" ".join(words), len(words), min(words_per_shingle, len(words))
    ends = list(accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[k - 1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n - k + 1).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            marks = [fingerprint(text, words_per_shingle) for text in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(marks, pa.int64())})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _block_keys(max_bits: int, shared: int) -> list[int]:
    """Masks of which any two fingerprints within ``max_bits`` agree on one:
    of ``max_bits + shared`` blocks, at least ``shared`` have no differing bit."""
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _joining_links(marks: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints within each run of equal ``groups``:
    enough pairs to join all that are linked, at most one for each row."""
    root = np.arange(len(marks))
    left, right = [], []
    for step in range(1, len(marks)):
        at = np.flatnonzero(groups[step:] == groups[:-step])
        if not len(at):
            break
        at = at[np.bitwise_count(marks[at] ^ marks[at + step]) <= max_bits]
        while len(at := at[root[at] != root[at + step]]):
            # Hang every larger root below one smaller root, then flatten.
            low, high = np.minimum(root[at], root[at + step]), np.maximum(root[at], root[at + step])
            high, first = np.unique(high, return_index=True)
            left.append(at[first])
            right.append(at[first] + step)
            root[high] = low[first]
            while not np.array_equal(root, flat := root[root]):
                root = flat
    none = np.empty(0, int)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links(nodes: DataFrame, max_bits: int = 4, shared: int = 2) -> DataFrame:
    """Links between distinct fingerprints: ``a`` and ``b``, the ``node`` ids
    of pairs within ``max_bits``, enough of them to join all linked nodes.

    ``shared`` blocks must agree for two fingerprints to meet. More of them
    mean smaller groups and more copies of each row: two do for some ten
    million distinct fingerprints, three for a few billion.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(m).alias("mask"))
                      for i, m in enumerate(_block_keys(max_bits, shared))])
    keyed = (nodes.select("node", "fingerprint", F.explode(masks).alias("m"))
             .select("node", "fingerprint", F.xxhash64("m.block", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("key")))
    # Fingerprints alone in their group have nobody to meet; large groups are cut into parts.
    parts = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("key", "n", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    total = nodes.count() * len(_block_keys(max_bits, shared))
    met = (join_counted(keyed, parts, "key", total).withColumn("part", part).withColumn("other", other)
           .select("node", "fingerprint",
                   F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("meeting")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            groups = table.column("meeting").to_numpy()
            cut = np.searchsorted(groups, groups[-1]) if len(groups) else 0     # the last group may go on
            rest = table.slice(cut)
            yield from found(table.slice(0, cut))
        if rest is not None:
            yield from found(rest)

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node = table.column("node").to_numpy()
        a, b = _joining_links(table.column("fingerprint").to_numpy().view(np.uint64), table.column("meeting").to_numpy(), max_bits)
        yield pa.record_batch({"a": node[a], "b": node[b]})

    n = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (met.repartition(n, "meeting").sortWithinPartitions("meeting")
            .mapInArrow(run, "a long, b long"))


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    with an edge (``a``, ``b``) and a component other than itself.

    Every round hangs each node's larger neighbours, then the node and its
    smaller neighbours, below the smallest of them, until nothing changes.
    Rounds are saved below ``folder``, which all executors share.
    """
    spark = edges.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def below_smallest(pairs: DataFrame) -> DataFrame:
        """For pairs (u, v): each v other than the smallest m of u's, with m."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("v").alias("n"))
        return join_counted(pairs, least, "u", 2 * marks[0])

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())

    now = saved(edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                .distinct(), "round-0")
    before, turn = None, 0
    while (marks := state(now)) != before:
        before, turn = marks, turn + 1
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            now.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        large = (below_smallest(both).where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        down = below_smallest(large.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
        small = (down.select(F.explode(F.array("u", "v")).alias("hi"), F.col("m").alias("lo"))
                 .where("hi != lo").distinct())
        now = saved(small, f"round-{turn}")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4,
                          shared: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest doc_id of the group, one row per input row. Texts without words
    (null, empty) have fingerprint zero and are linked like others. A row with
    a null doc_id never names a group; if no row with its fingerprint has a
    doc_id, it links nothing and its component_id is null. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "near_duplicates", unique=True)
    fingerprints(docs, words_per_shingle).write.parquet(f"{folder}/fingerprints")
    marks = spark.read.parquet(f"{folder}/fingerprints")
    # Equal fingerprints are one node, named by their smallest doc_id.
    marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    groups = components(links(nodes.where("node is not null"), max_bits, shared), f"{folder}/components")
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", "n", F.coalesce("component", "node").alias("component_id")))
    return (join_counted(marks, named, "fingerprint", marks.count())
            .select("doc_id", "fingerprint", "component_id"))
