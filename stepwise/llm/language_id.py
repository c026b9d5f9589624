"""Language identification by the nearest of several centroids per language.

A text becomes a normalised vector of hashed character n-grams (one to three
letters), weighted by TF-IDF. Each language has a few centroids, found by
clustering labelled texts, as its texts may be of several kinds. The nearest
centroid by cosine names the language; a text further from it than nearly all
texts it was made of is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.batches import slices

SLOTS = 4096
#: Distinct labelled texts per language that centroids are clustered from, at most.
SAMPLE_TEXTS = 600
CENTROIDS = 4


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points of the basic plane are letters."""
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams of the lower-cased letters, a space for all
    else; None if there is no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    if codes.max(initial=0) > 0xFFFF:
        letter = np.fromiter((chr(c).isalpha() for c in codes.tolist()), bool, len(codes))
    if not letter.any():
        return None
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]      # single spaces
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(31) + one[1:]
    three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(31) + one[2:]
    slots = np.concatenate([one[codes != 32], two, three]) * np.uint32(0x85EBCA6B) >> np.uint32(20)
    return np.bincount(slots, minlength=SLOTS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Centroids are rows of unit length; ``reach`` is the least cosine with
    which a text is accepted by each."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray

    def vectors(self, counts: list[np.ndarray]) -> np.ndarray:
        return _unit(np.log1p(np.array(counts, np.float32)) * self.idf)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text is too far from it."""
        out = [("und", 0.0, True)] * len(texts)
        counts = {i: c for i, text in enumerate(texts) if (c := ngram_counts(text)) is not None}
        if counts and self.languages:
            cosines = self.vectors(list(counts.values())) @ self.centroids.T
            for i, best, row in zip(counts, cosines.argmax(1).tolist(), cosines):
                out[i] = (self.languages[best], min(1.0, max(0.0, float(row[best]))), bool(row[best] < self.reach[best]))
        return out


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of unit vectors by k-means on cosine, far apart at the start."""
    centres = _unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    before = None
    while not np.array_equal(before, nearest := (vectors @ centres.T).argmax(1)):
        before = nearest
        centres = _unit(np.array([vectors[nearest == i].mean(0) if (nearest == i).any() else centre
                                  for i, centre in enumerate(centres)]))
    return centres


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Texts with a letter, and how many of them hold each hashed n-gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, np.zeros(SLOTS, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                if (counts := ngram_counts(text)) is not None:
                    texts += 1
                    held += counts > 0
        yield pa.record_batch({"slot": np.arange(-1, SLOTS), "n": np.concatenate([[texts], held])})

    rows = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    found = {r.slot: r.n for r in rows}
    return found.get(-1, 0), np.array([found.get(i, 0) for i in range(SLOTS)])


def distinct_texts(known: DataFrame, limit: int) -> dict[str, list[str]]:
    """Up to ``limit`` distinct texts with a letter of every language that has
    one: those with the smallest hashes, however many copies there are."""
    rows = known.where(F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    smallest = Window.partitionBy("lang").orderBy("hash")
    chosen = (rows.select("lang", "hash").distinct().withColumn("place", F.row_number().over(smallest))
              .where(F.col("place") <= limit).select("lang", "hash"))
    texts: dict[str, list[str]] = {}
    for r in sorted(rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "text").distinct().collect()):
        texts.setdefault(r.lang, []).append(r.text)
    return texts


def learn_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from all rows with ``text`` and ``lang``. The IDF weights count
    every text; centroids come from up to ``sample_texts`` distinct texts per
    language, chosen by a hash of the text."""
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    texts, held = document_frequencies(known)
    idf = np.log((1 + texts) / (1 + held)).astype(np.float32) + 1
    model = LanguageModel([], idf, np.zeros((0, SLOTS), np.float32), np.zeros(0))
    for lang, own_texts in distinct_texts(known, sample_texts).items():
        counts = [c for text in own_texts if (c := ngram_counts(text)) is not None]
        if counts:
            vectors = model.vectors(counts)
            own = _clusters(vectors, centroids)
            cosines, nearest = (vectors @ own.T).max(1), (vectors @ own.T).argmax(1)
            reach = [np.quantile(cosines[nearest == i], 0.01) if (nearest == i).any() else 1.0 for i in range(len(own))]
            model.languages += [lang] * len(own)
            model.centroids = np.vstack([model.centroids, own.astype(np.float32)])
            model.reach = np.concatenate([model.reach, reach])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine with the nearest
    centroid, 0 to 1) and ``rejected`` (too far from it to be trusted). A text
    that is null or has no letter is ``und`` with score 0 and rejected, as is
    every text if nothing was learned. One row per input row, repeated rows
    alike; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, scores, rejected = zip(*model.predict(batch.column(1).to_pylist()))
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(langs, pa.string()),
                                   "score": pa.array(scores, pa.float64()), "rejected": pa.array(rejected, pa.bool_())})

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
