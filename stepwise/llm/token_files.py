"""Token files: every document's ids in a compressed frame of its own.

A file is a run of independent zstandard frames, one for each document, then
two frames that zstandard decoders skip: the document ids, and a seek table in
the public "seekable format" of zstandard (compressed size, size and checksum
of every frame). A reader takes the tables from the end of the file and then
reads, decompresses and verifies just the frames of the documents asked for.
Any zstandard tool can decompress a whole file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.llm.batches import slices
from stepwise.llm.words import library_memory

IDS_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")        # frames, flags (128: with checksums), magic
NO_ID = np.iinfo(np.int64).min        # stands for a null doc_id


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes frames, made by ``frame``, and the tables behind them."""

    def __init__(self, sink):
        self._sink = sink
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[int] = []

    @staticmethod
    def frame(ids: bytes) -> tuple[bytes, int, int]:
        """A document's compressed frame, its size before and its checksum."""
        return zstandard.ZstdCompressor(level=3).compress(ids), len(ids), _checksum(ids)

    def add(self, doc_id: int | None, frame: bytes, size: int, checksum: int) -> None:
        self._sink.write(frame)
        self._entries.append((len(frame), size, checksum))
        self._doc_ids.append(NO_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        doc_ids = np.array(self._doc_ids, "<i8").tobytes()
        table = np.array(self._entries, ENTRY).tobytes() + FOOTER.pack(len(self._entries), 128, END_MAGIC)
        for magic, content in ((IDS_MAGIC, doc_ids), (TABLE_MAGIC, table)):
            self._sink.write(struct.pack("<II", magic, len(content)) + content)


class TokenFileReader:
    """Reads documents by their place in the file; ``doc_ids`` names them."""

    def __init__(self, source):
        self._source = source
        end = source.size()
        count, _, magic = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != END_MAGIC:
            raise ValueError("not a finished token file")
        table = end - FOOTER.size - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(table, count * ENTRY.itemsize), ENTRY)
        self.doc_ids = np.frombuffer(self._read(table - 8 - 8 * count, 8 * count), "<i8")
        self._starts = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        self._unpack = zstandard.ZstdDecompressor().decompress

    def _read(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)

    def read(self, place: int) -> bytes:
        """Ids of one document; raises ValueError if its frame is damaged."""
        entry = self.entries[place]
        try:
            ids = self._unpack(self._read(int(self._starts[place]), int(entry["packed"])))
        except zstandard.ZstdError as error:
            raise ValueError(f"damaged frame of document {self.doc_ids[place]}") from error
        if _checksum(ids) != entry["checksum"]:
            raise ValueError(f"wrong checksum of document {self.doc_ids[place]}")
        return ids


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      partitions: int | None = None) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write token files below
    ``folder``, a path that ``pyarrow.fs`` and all executors can open.

    The tokenizer must drop white space. Documents stand in ascending
    ``doc_id`` order within and across files; null ids come first and repeated
    rows are all written. A null or empty text is just the end id. Returns the
    manifest, saved at ``folder``/manifest: ``shard``, ``path``, ``n_docs``,
    ``n_tokens`` and ``start``, the ids of all files before. Every attempt at a
    task writes a new file and only the manifest says which ones count, so lost
    executors and repeated tasks do no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = struct.pack("<I", end_id)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    # Texts are encoded where they are read, and only their frames move.
    cuts = np.array(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = library_memory(definition)
        for batch in slices(batches, 1024):
            frames = [TokenFileWriter.frame(ids + end) for ids in memory.ids(batch.column(1)).to_pylist()]
            shards = np.searchsorted(cuts, batch.column(0).fill_null(NO_ID).to_numpy())
            packed, sizes, checksums = zip(*frames)
            yield pa.record_batch({"shard": pa.array(shards, pa.int32()), "doc_id": batch.column(0), "frame": pa.array(packed, pa.binary()),
                                   "size": pa.array(sizes, pa.int64()), "checksum": pa.array(checksums, pa.int64())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, n_docs, n_bytes, writer = TaskContext.get().partitionId(), 0, 0, None
        for batch in slices(batches):
            if writer is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                name = f"{shard:06d}-{uuid.uuid4().hex}.tokens.zst"
                sink = store.open_output_stream(f"{root}/{name}", compression=None)
                writer = TokenFileWriter(sink)
            for doc_id, frame, size, checksum in zip(*[column.to_pylist() for column in batch.columns[1:]]):
                writer.add(doc_id, frame, size, checksum)
                n_docs += 1
                n_bytes += size
        if writer:
            writer.finish()
            sink.close()
            yield pa.record_batch({"shard": [shard], "path": [f"{folder}/{name}"],
                                   "n_docs": [n_docs], "n_tokens": [n_bytes // 4]})

    (docs.mapInArrow(encode, "shard int, doc_id long, frame binary, size long, checksum long")
         .repartitionById(n, "shard").sortWithinPartitions("doc_id")
         .mapInArrow(write, "shard long, path string, n_docs long, n_tokens long")
         .write.parquet(f"{folder}/manifest"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/manifest")        # one row for each file
            .withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))))


def read_token_files(spark: SparkSession, manifest: DataFrame,
                     wanted: Callable[[np.ndarray], Iterable[int]] | None = None) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``wanted`` maps a file's array of document ids to the places to read; the
    default is every document. Other frames are not decompressed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(file["path"])
            with store.open_input_file(path) as source:
                reader = TokenFileReader(source)
                counts = reader.entries["size"].astype(np.int64) // 4
                starts = file["start"] + np.cumsum(counts) - counts
                places = np.arange(len(counts)) if wanted is None else np.array(list(wanted(reader.doc_ids)), int)
                for i in range(0, len(places), 256):
                    at = places[i:i + 256]
                    yield pa.record_batch({
                        "doc_id": pa.array(reader.doc_ids[at], mask=reader.doc_ids[at] == NO_ID),
                        "start": starts[at], "n_tokens": counts[at],
                        "ids": pa.array([reader.read(p) for p in at], pa.binary())})

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (manifest.select("path", "start").repartition(files, "path")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
