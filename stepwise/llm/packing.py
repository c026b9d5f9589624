"""Packing of documents into token sequences of one length.

A long document first fills whole sequences by itself. What is left of the
documents is dealt out by the largest differencing method of Karmarkar and
Karp: every item starts as a partition of its own, with one filled window and
all others empty; the two partitions with the largest imbalance are merged, the
fullest windows of one with the emptiest of the other, until one is left. Its
windows are nearly equal. If one still exceeds the capacity, the items are dealt
out again over one window more.

Three items a window can't be balanced well. So about one document a window is
cut into halves, quarters and so on, whose small parts even out the others.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stepwise.llm.batches import slices
from stepwise.llm.words import library_memory

#: Windows that are balanced together, and the share of a window that is left
#: free for their differences; also the smallest part that a document is cut into.
WINDOWS, SPARE = 32, 1 / 256


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """The window, from 0, of every item, so that the windows' sums differ little."""
    if windows == 1 or not sizes:
        return np.zeros(len(sizes), int)
    # A partition is a node with its windows' sums, largest first. Sums count
    # from the emptiest window, as only differences matter.
    first = np.zeros(windows, np.int64)
    heap = []
    for item, size in enumerate(sizes):
        sums = first.copy()
        sums[0] = size
        heap.append((-size, item, sums))
    heapify(heap)
    merges = []                    # two nodes, and where the sorted windows came from
    while len(heap) > 1:
        _, a, sums = heappop(heap)
        _, b, others = heap[0]
        sums = sums + others[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        node = len(sizes) + len(merges)
        merges.append((a, b, order))
        heapreplace(heap, (-int(sums[0]), node, sums))
    # From the last merge back to the items: the final window of each place.
    places = {heap[0][1]: np.arange(windows)}
    found = np.empty(len(sizes), int)
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        before = np.empty(windows, int)
        before[order] = places.pop(node)
        places[a], places[b] = before, before[::-1]
    for item in range(len(sizes)):
        found[item] = places[item][0]
    return found


def deal_out(sizes: list[int], windows: int, capacity: int) -> tuple[np.ndarray, int]:
    """The window of every item and the number of windows: ``windows``, or more
    if the fullest would exceed the capacity. No item may exceed it."""
    while True:
        found = balance(sizes, windows)
        if np.bincount(found, sizes, windows).max() <= capacity:
            return found, windows
        windows += 1


class Packer:
    """Takes documents one by one and gives the rows of full sequences.

    It holds the items of one block of windows at a time. In the end, tokens
    that don't fill a window go to sequences whose lengths are powers of two,
    which need no padding in batches of their own."""

    COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        self._least = max(1, int(capacity * SPARE))
        self._window = capacity - self._least if capacity > 1 else 1
        self._items: list[tuple[tuple, int, int]] = []      # document, start, length
        self._total = self._since_cut = 0
        self._rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        doc = doc_id, ids, len(ids) // 4
        rest = doc[2] % self._capacity
        start = doc[2] - rest
        for at in range(0, start, self._capacity):
            self._emit([(doc, at, self._capacity)])
        self._since_cut += rest
        if self._since_cut >= self._capacity and rest * 8 >= self._capacity:
            self._since_cut = 0
            while rest >= 2 * self._least:
                self._put(doc, start, rest // 2)
                start += rest // 2
                rest -= rest // 2
        if rest:
            self._put(doc, start, rest)

    def rows(self) -> pa.RecordBatch:
        """The rows of all sequences filled since the last call."""
        names = [column.split()[0] for column in self.COLUMNS.split(", ")]
        types = [pa.binary() if name == "ids" else pa.int64() for name in names]
        columns = list(zip(*self._rows)) or [()] * len(names)
        self._rows = []
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    def finish(self) -> None:
        windows = self._total // self._window
        rest, tail = self._total - windows * self._window, []
        while rest:
            doc, start, length = self._items.pop()
            taken = min(length, rest)
            rest -= taken
            tail.append((doc, start + length - taken, taken))
            if taken < length:
                self._items.append((doc, start, length - taken))
        if windows:
            self._close(windows)
        rest = sum(length for _, _, length in tail)
        while rest:
            space, sequence = 1 << rest.bit_length() - 1, []
            rest -= space
            while space:
                doc, start, length = tail.pop()
                taken = min(length, space)
                space -= taken
                sequence.append((doc, start, taken))
                if taken < length:
                    tail.append((doc, start + taken, length - taken))
            self._emit(sequence)

    def _put(self, doc: tuple, start: int, length: int) -> None:
        space = WINDOWS * self._window - self._total
        taken = min(length, space)
        self._items.append((doc, start, taken))
        self._total += taken
        if taken == space:
            self._close(WINDOWS)
            if taken < length:
                self._put(doc, start + taken, length - taken)

    def _close(self, windows: int) -> None:
        found, windows = deal_out([length for _, _, length in self._items], windows, self._capacity)
        sequences = [[] for _ in range(windows)]
        for item, window in zip(self._items, found.tolist()):
            sequences[window].append(item)
        for sequence in filter(None, sequences):
            self._emit(sequence)
        self._items, self._total = [], 0

    def _emit(self, sequence: list[tuple[tuple, int, int]]) -> None:
        offset = 0
        for (doc_id, ids, size), start, length in sequence:
            self._rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], size, self._next_id, offset))
            offset += length
        self._next_id += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all ids into
    sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens`` (all ids of the document), ``sequence_id``
    and ``offset``, the place in its sequence. Every id lies in just one piece.

    Every task packs the rows that it reads, so nothing is shuffled, and a task
    that is repeated after the loss of an executor packs its rows anew. A null
    or empty text is just the end id; a null ``doc_id`` stays null; repeated
    rows are each packed; other columns are ignored; an empty table has no
    sequences. The tokenizer must drop white space.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = library_memory(definition)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in slices(batches, 1024):
            for doc_id, ids in zip(batch.column(0).to_pylist(), memory.ids(batch.column(1)).to_pylist()):
                packer.add(doc_id, ids + end)
            yield packer.rows()
        packer.finish()
        yield packer.rows()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, Packer.COLUMNS)
