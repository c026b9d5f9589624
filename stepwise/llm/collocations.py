"""Phrases whose words stand together more often than their parts explain.

Phrases are counted in counting quotient filters. A phrase of up to four words
is packed from the numbers of its words, and the packed number is permuted by a
few invertible steps. The leading bits of the result, the quotient, name the
shard that counts the phrase; the rest, the remainder, is kept in full, so
filters are lossless: every entry can be turned back into its words. A filter is
sorted, and merging the filters of a shard adds up the counts of equal entries.

Only words that are frequent themselves can be part of a frequent phrase, so
only these get numbers. Pairs are counted first, and longer phrases only where
every pair in them may be frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.batches import slices
from stepwise.operators.ranking import global_row_number
from stepwise.session import materialize, work_path

#: Bytes in lower case, with line feeds for all signs that end a piece of text.
PLAIN_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")

#: Bits of the filter of frequent pairs, whatever their number.
PAIR_BITS = 2**26

#: Odd multipliers of the permutation's steps, one for each step.
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)


# ------------------------------------------------------------ words of texts

def number_words(texts: list[bytes]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The texts' words as numbers from 1, with 0 between pieces; the words
    themselves; and how often each occurs."""
    text = b"\n".join(texts).translate(PLAIN_BYTES).replace(b"\n", b" \n ")
    found = pc.split_pattern(pa.array([text], pa.string()), " ").flatten().dictionary_encode()
    words, codes = found.dictionary.to_numpy(zero_copy_only=False), found.indices.to_numpy()
    counts = np.bincount(codes, minlength=len(words))
    is_word = (words != "") & (words != "\n")
    order = np.argsort(np.where(is_word, -counts, 1), kind="stable")[:is_word.sum()]      # small numbers for common words
    numbers = np.zeros(len(words), "<u4")
    numbers[order] = np.arange(1, len(order) + 1)
    return numbers[codes[words[codes] != ""]], words[order].tolist(), counts[order]


def squeeze(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte by byte, as their upper bytes are mostly 0."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def numbered_texts(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Texts in chunks of one language each: ``chunk``, ``lang``, ``text`` (squeezed
    word numbers), ``words`` and ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, chunk = defaultdict(list), 0, TaskContext.get().partitionId() << 33

        def rows():
            for at, (lang, texts) in enumerate(waiting.items()):
                numbers, words, counts = number_words(texts)
                yield pa.record_batch([[chunk + at], [lang], [squeeze(numbers)], pa.array([words], pa.list_(pa.string())),
                                       pa.array([counts], pa.list_(pa.int64()))], ["chunk", "lang", "text", "words", "counts"])

        for batch in slices(batches):
            texts = batch.column(1).cast(pa.binary()).to_numpy(zero_copy_only=False)
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                waiting[lang].append(text)
                size += len(text)
                if size >= chunk_bytes:
                    yield from rows()
                    chunk += len(waiting)
                    waiting.clear()
                    size = 0
        yield from rows()

    return docs.selectExpr("coalesce(lang, 'und') lang", "coalesce(text, '') text").mapInArrow(
        run, "chunk long, lang string, text binary, words array<string>, counts array<long>")


# ---------------------------------------------------------- quotient filters

class PhraseCodec:
    """Packs phrases of ``n`` word numbers of ``bits`` bits into two parts of
    one or two words each, and permutes them."""

    def __init__(self, n: int, bits: int, quotient_bits: int):
        self.n, self._bits = n, np.uint64(bits)
        self._sizes = (n + 1) // 2 * bits, n // 2 * bits
        self._rest = max(0, self._sizes[0] - quotient_bits)

    def _mixed(self, part: np.ndarray, step: int) -> np.ndarray:
        product = (part ^ part >> np.uint64(self._sizes[1 - step % 2] // 2 + 1)) * np.uint64(MIXERS[step])
        return product >> np.uint64(64 - self._sizes[step % 2])

    def encode(self, words: list[np.ndarray]) -> list[np.ndarray]:
        half = (self.n + 1) // 2
        parts = [part[0] if len(part) == 1 else part[0] << self._bits | part[1] for part in (words[:half], words[half:])]
        for step in range(len(MIXERS)):
            parts[step % 2] = parts[step % 2] ^ self._mixed(parts[1 - step % 2], step)
        return parts

    def decode(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        parts = [left, right]
        for step in reversed(range(len(MIXERS))):
            parts[step % 2] = parts[step % 2] ^ self._mixed(parts[1 - step % 2], step)
        low, words = np.uint64(2 ** int(self._bits) - 1), []
        for part, size in zip(parts, self._sizes):
            words += [part] if size == self._bits else [part >> self._bits, part & low]
        return words

    def split(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quotient, and what remains of the left part."""
        if self._rest == 64:
            return np.zeros(len(left), np.int64), left
        return (left >> np.uint64(self._rest)).astype(np.int64), left & np.uint64(2 ** self._rest - 1)

    def join(self, quotient: int, rest: np.ndarray) -> np.ndarray:
        return rest | np.uint64(quotient << self._rest if quotient else 0)

    @property
    def widths(self) -> tuple[int, int]:
        """Bytes of a remainder's two parts."""
        return max(1, -(-self._rest // 8)), -(-self._sizes[1] // 8)


def _to_bytes(numbers: np.ndarray, width: int) -> np.ndarray:
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])


def _from_bytes(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return wide.view("<u8").ravel()


def _sorted_counts(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None):
    """Distinct entries in order, each with the sum of its counts."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])]) if len(left) else order
    if counts is None:
        sums = np.diff(np.r_[first, len(left)])
    else:
        sums = np.add.reduceat(counts[order], first) if len(first) else counts
    return left[first], right[first], sums


def phrase_filters(text: np.ndarray, codec: PhraseCodec, pairs: np.ndarray | None) -> Iterator[dict]:
    """The filter of one chunk, cut by quotients. ``text`` holds word numbers,
    with 0 for rare words and ends of pieces; ``pairs`` has the bits of pairs
    that may be frequent, or is None when all may."""
    size = len(text) - codec.n + 1
    shifted = [text[i:max(i, size + i)] for i in range(codec.n)]
    whole = np.logical_and.reduce([word != 0 for word in shifted])
    if pairs is not None:
        slots = pair_slots(text[:-1], text[1:])
        known = pairs[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 != 0
        whole = np.logical_and.reduce([whole, *[known[i:max(i, size + i)] for i in range(codec.n - 1)]])
    left, right, counts = _sorted_counts(*codec.encode([word[whole] for word in shifted]))
    quotients, rest = codec.split(left)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(left) else []
    rest, right = (_to_bytes(part, width) for part, width in zip((rest, right), codec.widths))
    counts = counts.astype("<u4")
    for a, b in zip(starts, [*starts[1:], len(left)]):
        yield {"n": codec.n, "quotient": quotients[a], "rest": rest[a:b].tobytes(), "other": right[a:b].tobytes(),
               "counts": counts[a:b].tobytes()}


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit that stands for a pair of word numbers."""
    mixed = (first * np.uint64(MIXERS[0]) ^ second) * np.uint64(MIXERS[1])
    return (mixed >> np.uint64(64 - PAIR_BITS.bit_length() + 1)).astype(np.int64)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """One bit for every frequent pair, in a filter of fixed size. Others may
    share its bit, so what passes the filter is still counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).flatten().to_numpy().astype(np.uint64).reshape(-1, 2)
            slots = pair_slots(words[:, 0], words[:, 1])
            yield pa.record_batch({"at": slots >> 5, "bits": 1 << (slots & 31)})

    found = pairs.select("phrase").mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(PAIR_BITS // 32, "<u4")
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def merge_filters(parts: pa.Table, codec: PhraseCodec, min_count: int) -> pa.Table:
    """Word numbers and counts of the frequent phrases of one length and quotient."""
    def joined(name: str) -> bytes:
        return b"".join(parts[name].to_pylist())

    rest, right = (_from_bytes(joined(name), width) for name, width in zip(("rest", "other"), codec.widths))
    left, right, counts = _sorted_counts(codec.join(parts["quotient"][0].as_py(), rest), right,
                                         np.frombuffer(joined("counts"), "<u4").astype(np.int64))
    often = counts >= min_count
    words = np.column_stack(codec.decode(left[often], right[often])).astype(np.int64)
    return pa.table({"phrase": pa.array(words.tolist(), pa.list_(pa.int64())),
                     "a": counts[often]})


# ----------------------------------------------------------------- all phrases

def count_phrases(docs: DataFrame, min_count: int, chunk_bytes: int = 2**24) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Number of words of every language; frequent words (``id``, ``lang``,
    ``word``, ``f``); and frequent phrases (``phrase``, an array of two to four
    word ids, and ``a``)."""
    spark = docs.sparkSession
    path = work_path(spark, "collocations", unique=True)
    numbered_texts(docs, chunk_bytes).write.option("compression", "zstd").parquet(path)
    chunks = spark.read.parquet(path)
    uses = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "chunk", "lang", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = materialize(chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
                         .groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = uses.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    words = materialize(global_row_number(frequent, ["lang", "word"], "id"))

    ids = materialize(uses.join(words.select("lang", "word", "id"), ["lang", "word"]).select("chunk", "at", "id"))

    n_words, n_all = words.count(), totals.agg(F.sum("n")).first()[0] or 0
    # About a million words of text for each quotient, so that one fits a task.
    codecs = {n: PhraseCodec(n, max(1, n_words.bit_length()), max(3, (n_all >> 20).bit_length())) for n in (2, 3, 4)}

    def counted(lengths: tuple[int, ...], pairs=None) -> DataFrame:
        def count(texts: pa.Table, ids: pa.Table) -> pa.Table:
            rows = []
            for text in texts["text"].to_pylist():
                text = unsqueeze(text)
                known = np.zeros(int(text.max(initial=0)) + 1, np.uint64)
                known[ids["at"].to_numpy() + 1] = ids["id"].to_numpy()
                text = known[text]
                for n in lengths:
                    rows += phrase_filters(text, codecs[n], pairs and pairs.value)
            return pa.Table.from_pylist(rows, pa.schema({
                "n": pa.int32(), "quotient": pa.int64(), "rest": pa.binary(), "other": pa.binary(), "counts": pa.binary()}))

        filters = spark.read.parquet(path).select("chunk", "text").groupBy("chunk").cogroup(ids.groupBy("chunk")).applyInArrow(
            count, "n int, quotient long, rest binary, other binary, counts binary")
        return materialize(filters.groupBy("n", "quotient").applyInArrow(
            lambda parts: merge_filters(parts, codecs[parts["n"][0].as_py()], min_count), "phrase array<long>, a long"))

    pairs = counted((2,))
    longer = counted((3, 4), spark.sparkContext.broadcast(pair_filter(pairs)))
    return totals, words, pairs.unionByName(longer)


def best_cut(phrase: Column, a: Column, counts: Column) -> Column:
    """Score of a phrase at the cut where it is lowest, with the counts of both
    parts; ``counts`` maps every part to its count."""
    def cut(k: Column) -> Column:
        left = counts[F.slice(phrase, F.lit(1), k)]
        right = counts[F.slice(phrase, k + 1, F.size(phrase) - k)]
        # Decimals, as the product may exceed 64 bits.
        score = F.call_function("div", a.cast("decimal(38,0)") * 2_000_000, (left + right).cast("decimal(38,0)"))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size(phrase) - 1), cut))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Texts are lower-cased (A to Z) and cut at line ends and the signs
    ``. , ; : ! ?``; words lie between spaces and tabs. A phrase with ``a``
    occurrences, at least ``min_count``, scores 2,000,000 * a / (l + r),
    rounded down, where l and r count its two parts at the cut that gives the
    lowest score. A phrase goes when a longer one explains 80% of its
    occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``; ties go to the larger
    ``a``, then to the smaller phrase.

    A null text is empty and a null language is ``und``; repeated rows all
    count; other columns are ignored; an empty table has no phrases.
    """
    totals, words, phrases = count_phrases(docs, min_count)

    # A phrase that lies in one two words longer also lies in one a single word
    # longer, which is at least as frequent. So the next length is enough.
    longer = phrases.where(F.size("phrase") > 2).select("a", F.explode(F.array(
        F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase") - 1))).alias("phrase"))
    covered = longer.groupBy("phrase").agg(F.max("a").alias("covered"))
    kept = phrases.join(covered, "phrase", "left").where(F.expr("covered is null or 5 * covered < 4 * a")).select("phrase", "a")

    # Every part of a frequent phrase is frequent, so all counts are at hand.
    known = words.select(F.array("id").alias("part"), F.col("f"), "word", "lang").unionByName(
        phrases.select(F.col("phrase").alias("part"), F.col("a").alias("f")), allowMissingColumns=True)
    sizes = F.sequence(F.lit(1), F.size("phrase") - 1)
    parts = F.array_distinct(F.concat(
        F.transform(sizes, lambda k: F.slice("phrase", F.lit(1), k)),
        F.transform(sizes, lambda k: F.slice("phrase", k + 1, F.size("phrase") - k)),
        F.transform("phrase", lambda word: F.array(word))))
    looked_up = (kept.select("phrase", "a", F.explode(parts).alias("part")).join(known, "part")
                 .groupBy("phrase", "a").agg(
                     F.max("lang").alias("lang"),
                     F.map_from_entries(F.collect_list(F.struct("part", "f"))).alias("f"),
                     F.map_from_entries(F.collect_list(F.struct("part", "word"))).alias("word")))
    scored = looked_up.select(
        "lang", F.array_join(F.transform("phrase", lambda w: F.col("word")[F.array(w)]), " ").alias("spelled"), "a",
        best_cut(F.col("phrase"), F.col("a"), F.col("f")).alias("cut")).select(
        "lang", F.col("spelled").alias("phrase"), "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
