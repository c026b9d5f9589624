"""Reversible removal of lines that many documents share.

``LineIndex`` keeps, in a shared folder, which documents hold which long line:
an append-only table of signed references, +1 when a document is inserted and
-1 when it is deleted. Their sums are the exact reference counts. Beside them
stand cuckoo filters, one for each shard of line keys, of the lines that enough
documents share. They take insertions and deletions as counts cross the
threshold, and let almost all lines skip the exact look-up.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm.batches import slices
from stepwise.llm.skew import join_counted

#: References that meet one copy of their shard's filter.
PART_ROWS = 1_000_000


class CuckooFilter:
    """A set of 64-bit hashes with deletion: 16-bit fingerprints in buckets of
    four, each in one of two buckets. It never misses a member and takes about
    one stranger in 8,000 for one."""

    SLOTS = 4

    def __init__(self, buckets: int):
        self._mask = np.uint64(buckets - 1)          # buckets: a power of two
        self.table = np.zeros((buckets, self.SLOTS), np.uint16)

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """A new filter of the hashes, at most half full."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, len(hashes)) / 2))))
        while True:
            made = cls(buckets)
            if all(made.insert(h) for h in hashes.tolist()):
                return made
            buckets *= 2       # equal hashes can overfill their two buckets

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        table = np.frombuffer(data, np.uint16).reshape(-1, cls.SLOTS).copy()
        made = cls(len(table))
        made.table = table
        return made

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)) | np.uint64(1)        # 0 marks a free slot
        first = hashes & self._mask
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, bucket, mark):
        return (bucket ^ (mark * np.uint64(0x5BD1E995))) & self._mask

    def insert(self, value: int) -> bool:
        """False if there is no room; the filter is then to be built anew."""
        (mark,), (first,), (second,) = self._places(np.array([value], np.uint64))
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for turn in range(500):
            slot = turn % self.SLOTS
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket = self._other(bucket, np.uint64(mark))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def delete(self, value: int) -> None:
        """Take out one entry of a hash that was inserted."""
        (mark,), (first,), (second,) = self._places(np.array([value], np.uint64))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(hashes)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(1)


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 128-bit key of a line without white space at its ends and with A-Z
    lower-cased, or None if fewer than ``min_chars`` characters are left.
    bytes.strip and bytes.lower know just the ASCII signs that count."""
    line = line.strip().lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "surrogatepass")) < min_chars:
        return None
    return hashlib.md5(line, usedforsecurity=False).digest()


class LineIndex:
    """References to long lines, below ``folder`` in storage all executors share."""

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 40, min_docs: int = 5,
                 shards: int = 64):
        if not 1 <= shards <= 256:
            raise ValueError("shards must be from 1 to 256")
        self._spark, self._folder = spark, folder
        self.min_chars, self._min_docs, self._shards = min_chars, min_docs, shards
        self._references: list[str] = []
        self._repeated = self._filters = ""       # folders of the latest state

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of new documents. Rows without doc_id or text count
        nothing, and a repeated row counts its document once."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out again; ``docs`` holds the rows they were inserted
        with. Lines that too few documents share from then on are kept."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> None:
        min_chars = self.min_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keys = [{line_key(line, min_chars) for line in text.encode("utf-8").split(b"\n")} - {None}
                        for text in batch.column(1).to_pylist()]
                yield pa.record_batch({
                    "doc_id": np.repeat(batch.column(0).to_numpy(), [len(own) for own in keys]),
                    "line_key": pa.array([key for own in keys for key in own], pa.binary())})

        step = f"{len(self._references):06d}-{uuid.uuid4().hex}"
        path = f"{self._folder}/references/{step}"
        (docs.where("doc_id is not null and text is not null")
             .selectExpr("cast(doc_id as bigint) doc_id", "text")
             .mapInArrow(run, "doc_id long, line_key binary")
             .withColumn("sign", F.lit(sign)).write.parquet(path))
        self._references.append(path)

        old_repeated, old_filters = self._repeated, self._filters
        self._repeated = f"{self._folder}/repeated/{step}"
        self._filters = f"{self._folder}/filters/{step}"
        (self._counted().groupBy("line_key")
             .agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
             .where(F.col("n_docs") >= self._min_docs).write.parquet(self._repeated))
        now = self.repeated().select("line_key", F.lit(1).alias("change"))
        filters = self._spark.createDataFrame([], "shard int, filter binary")
        if old_repeated:
            was = self._spark.read.parquet(old_repeated).select("line_key", F.lit(-1).alias("change"))
            now = now.unionAll(was).groupBy("line_key").agg(F.sum("change").cast("int").alias("change"))
            filters = self._spark.read.parquet(old_filters)
        (now.withColumn("shard", self._shard()).groupBy("shard")
                .cogroup(filters.groupBy("shard"))
                .applyInPandas(_updated_filter, "shard int, filter binary")
                .write.parquet(self._filters))

    def _counted(self) -> DataFrame:
        """One row for each line key and document that holds it now."""
        return (self._spark.read.parquet(*self._references)
                .groupBy("line_key", "doc_id").agg(F.sum("sign").alias("n"))
                .where("n > 0").select("line_key", "doc_id"))

    def repeated(self) -> DataFrame:
        """Exact counts of the lines that enough documents share: ``line_key``,
        ``n_docs`` and ``last_doc``, the largest doc_id that holds it."""
        return self._spark.read.parquet(self._repeated)

    def _shard(self) -> Column:
        return F.conv(F.hex(F.substring("line_key", 16, 1)), 16, 10).cast("int") % self._shards

    def _maybe_repeated(self, sizes: dict[int, int]) -> DataFrame:
        """Like ``_counted``, but only for lines that pass their shard's filter:
        all repeated ones and very few others. ``sizes`` has the shards' numbers
        of references; a large shard is dealt to several tasks, each with a copy
        of the filter, which comes before the references."""
        parts = F.element_at(F.array(*[F.lit(1 + sizes.get(shard, 0) // PART_ROWS) for shard in range(self._shards)]),
                             F.col("shard") + 1)
        references = self._spark.read.parquet(*self._references).withColumn("shard", self._shard()).withColumn(
            "part", F.pmod(F.xxhash64("line_key", "doc_id"), parts).cast("int"))
        filters = self._spark.read.parquet(self._filters).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
        met = (filters.unionByName(references, allowMissingColumns=True).repartition("shard", "part")
               .sortWithinPartitions("shard", "part", F.col("filter").isNull())
               .select("filter", "line_key", "doc_id", "sign"))
        return (met.mapInArrow(_passing, "line_key binary, doc_id long, sign int")
                .groupBy("line_key", "doc_id").agg(F.sum("sign").alias("n"))
                .where("n > 0").select("line_key", "doc_id"))

    def dropped(self) -> DataFrame:
        """``doc_id`` and ``dropped``, the keys of the lines it loses: those of
        repeated lines of which it isn't the last holder."""
        sizes = dict(self._spark.read.parquet(*self._references).groupBy(self._shard()).count().collect())
        return (join_counted(self._maybe_repeated(sizes), self.repeated(), "line_key", sum(sizes.values()), "n_docs")
                .where("doc_id != last_doc")
                .groupBy("doc_id").agg(F.collect_list("line_key").alias("dropped")))


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """References that pass the last filter before them."""
    members = None
    for batch in batches:
        filters = batch.column(0)
        starts = np.flatnonzero(filters.is_valid().to_numpy(zero_copy_only=False)).tolist()
        for start, end in zip([-1, *starts], [*starts, len(batch)]):
            if start >= 0:
                members = CuckooFilter.from_bytes(filters[start].as_py())
            own = batch.slice(start + 1, end - start - 1)
            if len(own) and members:
                hashes = _hashes(own.column(1).to_pylist())
                yield own.select([1, 2, 3]).filter(pa.array(members.contains(hashes)))


def _hashes(keys: list[bytes]) -> np.ndarray:
    """First eight bytes of each key as a number."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)[:, 0]


def _updated_filter(key, lines: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after its lines changed: 1 new, 0 as before, -1 gone."""
    hashes = _hashes(lines["line_key"].tolist())
    change = lines["change"].to_numpy()
    members = CuckooFilter.from_bytes(stored["filter"][0]) if len(stored) else None
    if members:
        for value in hashes[change < 0].tolist():
            members.delete(value)
    if not members or not all(members.insert(value) for value in hashes[change > 0].tolist()):
        members = CuckooFilter.holding(hashes[change >= 0])      # no room: from the exact table
    return pd.DataFrame({"shard": [key[0]], "filter": [members.table.tobytes()]})


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Remove from every text the lines that ``index`` drops from its document.

    Returns the columns of ``docs`` in a struct ``row``, ``n_lines`` (before),
    ``n_dropped`` and ``text``, one row per input row. A null or empty text has
    one empty line; a row without doc_id keeps all its lines; rows that repeat a
    doc_id all lose the document's dropped lines.
    """
    min_chars = index.min_chars

    @F.pandas_udf("n_dropped long, text string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, keys in zip(texts, dropped):
            if keys is None:
                out.append((0, None))
                continue
            lines, keys = text.encode("utf-8").split(b"\n"), set(keys)
            kept = [line for line in lines if line_key(line, min_chars) not in keys]
            out.append((len(lines) - len(kept), b"\n".join(kept).decode("utf-8")))
        return pd.DataFrame(out, columns=["n_dropped", "text"])

    # Only texts that lose a line go to Python.
    loses = F.col("dropped").isNotNull()
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row"))
            .join(index.dropped(), "doc_id", "left").withColumn("text", F.coalesce("row.text", F.lit("")))
            .withColumn("left", without(F.when(loses, F.col("text")), "dropped"))
            .select("row", F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"), F.col("left.n_dropped").alias("n_dropped"),
                    F.when(loses, F.col("left.text")).otherwise(F.col("text")).alias("text")))
