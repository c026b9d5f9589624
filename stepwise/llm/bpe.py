"""Byte-pair encoding and decoding of whole texts.

A worker merges the new words of a batch together. It keeps an index from each
pair of neighbouring symbols to all positions where the pair stands, takes the
pairs in ascending rank, merges every position of the pair, and enters the
pairs that arise from it in the index. The cost of a merge is thus the number
of its positions, not the length of the texts.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stepwise.llm.batches import slices
from stepwise.llm.words import WordMemory


class PairMerger:
    """Merges words into token ids with ranked pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self._vocabulary = vocabulary
        self._suffix = suffix
        self._merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[merged])
                        for rank, (a, b) in enumerate(merges)
                        if (merged := a + b) in vocabulary}

    def merge(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word. A word is a string of base symbols; the last
        one carries the end-of-word suffix."""
        vocabulary, merges = self._vocabulary, self._merges
        symbols: list[int] = []          # -1: merged into its left neighbour
        left: list[int] = []             # position of the neighbour, or -1
        right: list[int] = []
        starts = [0]
        for word in words:
            first = len(symbols)
            symbols += [vocabulary[c] for c in word[:-1]]
            symbols.append(vocabulary[word[-1] + self._suffix])
            end = len(symbols)
            left.append(-1)
            left += range(first, end - 1)
            right += range(first + 1, end)
            right.append(-1)
            starts.append(end)

        places: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        for at, after in enumerate(right):
            if after >= 0 and (pair := (symbols[at], symbols[after])) in merges:
                places[pair].append(at)
        active = sorted((merges[pair][0], pair) for pair in places)   # a sorted list is a heap

        while active:
            rank, pair = heappop(active)
            found = places.pop(pair, None)
            if found is None:            # entered twice, done already
                continue
            found.sort()
            merged = merges[pair][1]
            for done, at in enumerate(found, 1):
                after = right[at]
                if after < 0 or symbols[at] != pair[0] or symbols[after] != pair[1]:
                    continue
                symbols[at], symbols[after] = merged, -1
                beyond = right[at] = right[after]
                right[after] = -1
                if beyond >= 0:
                    left[beyond] = at
                    self._enter(places, active, symbols, at, beyond)
                if (before := left[at]) >= 0:
                    self._enter(places, active, symbols, before, at)
                if active and active[0][0] < rank and done < len(found):
                    # A pair of lower rank has arisen; it goes before the rest.
                    places[pair] += found[done:]
                    heappush(active, (rank, pair))
                    break
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(starts, starts[1:])]

    def _enter(self, places, active, symbols, at: int, after: int) -> None:
        pair = (symbols[at], symbols[after])
        if rule := self._merges.get(pair):
            if pair not in places:
                heappush(active, (rule[0], pair))
            places[pair].append(at)


class BytePairCodec:
    """Encoder and decoder for the JSON text of a ``tokenizers`` file that
    holds a BPE model with an end-of-word suffix, drops white space and has no
    decoder step (decoded tokens are then joined by spaces)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("expected a BPE tokenizer with an end-of-word suffix and no decoder")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        steps = Tokenizer.from_str(definition)
        self._normalizer, self._pre_tokenizer = steps.normalizer, steps.pre_tokenizer
        self._merger = PairMerger(model["vocab"], merges, model["end_of_word_suffix"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")"
                                    if self._special else r"(?!)()")
        names = {i: s for s, i in (model["vocab"] | self._special).items()}
        self._tokens = [names.get(i, "") for i in range(max(names) + 1)]
        letters = "abcdefghijklmnopqrstuvwxyz"     # do the first steps leave such a word as it is?
        self._letters_stand = [p for p, _ in self._pre_tokenizer.pre_tokenize_str(
            self._normalizer.normalize_str(letters))] == [letters]
        self._memory = WordMemory(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        return self._memory.ids(texts)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        normalize, cut = self._normalizer.normalize_str, self._pre_tokenizer.pre_tokenize_str
        parts: list[list[str | int]] = []        # pieces to merge, and ids of special tokens
        for word in words:
            if self._letters_stand and word.isascii() and word.isalpha() and word.islower():
                parts.append([word])
                continue
            own: list[str | int] = []
            for text in self._specials.split(word):
                if text in self._special:
                    own.append(self._special[text])
                elif text:
                    own += [piece for piece, _ in cut(normalize(text))]
            parts.append(own)
        new = list({p for own in parts for p in own if isinstance(p, str)})
        ids = dict(zip(new, self._merger.merge(new), strict=True))
        return [array("I", [i for p in own for i in (ids[p] if isinstance(p, str) else (p,))]).tobytes() for own in parts]


@functools.lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    """One codec per Python worker, which keeps its words from task to task."""
    return BytePairCodec(definition)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, position: Column | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit
    integers), ``n_tokens`` and ``decoded``, one row per input row. A null or
    empty text has no ids and decodes to the empty string; a null ``doc_id``
    stays null; repeated rows each give a row; other columns are ignored. The
    values of ``position``, if given, are handed on in a column of that name.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in slices(batches):
            ids = codec.encode(batch.column(1))
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "ids": ids,
                "n_tokens": pc.divide(pc.binary_length(ids), 4).cast(pa.int64()),
                "decoded": pa.array(map(codec.decode, ids.to_pylist()), pa.string()),
            } | dict(zip(batch.schema.names[2:], batch.columns[2:])))

    handed_on = [] if position is None else [position.alias("position")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *handed_on)
    schema = StructType.fromDDL("doc_id long, ids binary, n_tokens long, decoded string")
    return texts.mapInArrow(run, StructType(schema.fields + texts.schema.fields[2:]))
