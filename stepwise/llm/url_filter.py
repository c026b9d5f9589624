"""URL filter: host and path rules, and character models for all other URLs.

Two smoothed Markov models of characters are learned, one from all URLs that the
rules accept and one from all they reject. The order varies: each longer context
moves the estimate of the next shorter one as far as its count allows. The
difference of the two log-likelihoods per character, against a threshold
calibrated on URLs that neither model has seen, decides where no rule fits.

The counts grow with the URLs, so they stay in distributed tables. Pages are
scored in blocks, each of which looks up every sequence of characters once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.batches import slices
from stepwise.session import materialize

ORDER = 5                   # longest context, in bytes
STRENGTH = 2.0              # sightings that the shorter context's estimate counts for
HELD_OUT = 4                # one in so many URLs sets the threshold instead of being counted
BLOCK_PAGES = 8192          # pages that are scored together, about
STEPS = 4096                # steps of the threshold in a unit of score


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case (A-Z) host and path of a URL; empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[UrlRule]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest rule
    that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def sequences(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of all URLs with its ORDER predecessors (0 before the start) as
    one number, the byte itself last; and the URLs' lengths."""
    texts = [url.encode("utf-8", "surrogatepass") for url in urls]
    codes = np.frombuffer(b"".join(b"\0" * ORDER + text for text in texts), np.uint8).astype(np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(texts) + 1) * ORDER, lengths)
    return sum((codes[at - back] << (8 * back) for back in range(ORDER + 1)), np.zeros(len(at), np.int64)), lengths


def count_sequences(urls: DataFrame) -> DataFrame:
    """How often each sequence of ``url`` stands in accepted and in rejected
    URLs, by ``learn_from`` (allow, block or null); 0 if only in others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            found, lengths = sequences(batch.column(0).to_pylist())
            distinct, at = np.unique(found, return_inverse=True)
            kinds = np.repeat(np.array(batch.column(1).to_pylist(), object), lengths)
            yield pa.record_batch({"sequence": distinct} | {
                name: np.bincount(at[kinds == verdict], minlength=len(distinct)).astype(np.int64)
                for name, verdict in (("accepted", "allow"), ("rejected", "block"))})

    return (urls.select("url", "learn_from").mapInArrow(run, "sequence long, accepted long, rejected long")
            .groupBy("sequence").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``ratio`` of every ``sequence``: the logarithm of how much likelier its
    last byte is after the others in accepted URLs than in rejected ones."""
    # Contexts of up to one byte have at most 2^16 counts, whatever the input.
    pairs = np.zeros((2, 256, 256))
    for r in counts.groupBy(F.expr("sequence & 65535").alias("pair")).agg(F.sum("accepted"), F.sum("rejected")).collect():
        pairs[:, r[0] >> 8, r[0] & 255] = r[1], r[2]
    single = (pairs.sum(1) + STRENGTH / 256) / (pairs.sum((1, 2))[:, None] + STRENGTH)
    short = (pairs + STRENGTH * single[:, None]) / (pairs.sum(2, keepdims=True) + STRENGTH)
    known = counts.sparkSession.createDataFrame(pa.table(
        {"pair": np.arange(1 << 16), "accepted_chance": short[0].ravel(), "rejected_chance": short[1].ravel()}))

    # Longer contexts with the same last two bytes are in one partition.
    rows = (counts.withColumn("pair", F.expr("sequence & 65535")).join(F.broadcast(known), "pair")
            .withColumn("last_two", F.expr("(sequence >> 8) & 65535")).repartition("last_two"))
    for order in range(2, ORDER + 1):
        same = Window.partitionBy("last_two", F.expr(f"sequence & {(1 << 8 * (order + 1)) - 1}"))
        context = Window.partitionBy("last_two", F.expr(f"(sequence >> 8) & {(1 << 8 * order) - 1}"))
        rows = rows.withColumns({f"{kind}_chance": (F.sum(kind).over(same) + STRENGTH * F.col(f"{kind}_chance"))
                                 / (F.sum(kind).over(context) + STRENGTH) for kind in ("accepted", "rejected")})
    return rows.select("sequence", (F.log("accepted_chance") - F.log("rejected_chance")).alias("ratio"))


def _with_scores(pages: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add ``score``, the mean ratio of the URL's sequences; above 0 is more
    like accepted URLs."""
    blocks = max(1, math.ceil(pages.count() / BLOCK_PAGES))
    placed = pages.withColumn("in_block", F.pmod(F.xxhash64("page_id", "url"), F.lit(blocks)))

    def ask(block: pa.Table) -> pa.Table:
        found = np.unique(sequences(block["url"].to_pylist())[0])
        return pa.table({"in_block": np.full(len(found), block["in_block"][0].as_py()), "sequence": found})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found, lengths = sequences(block["url"].to_pylist())
        known, ratio = answers["sequence"].to_numpy(), answers["ratio"].to_numpy()
        order = np.argsort(known)
        own = ratio[order][np.searchsorted(known[order], found)]
        sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), own, len(lengths))
        return block.drop_columns("in_block").append_column("score", pa.array(sums / np.maximum(lengths, 1)))

    asked = placed.select("in_block", "url").groupBy("in_block").applyInArrow(ask, "in_block long, sequence long")
    answers = asked.join(ratios, "sequence").select("in_block", "sequence", "ratio")
    schema = ", ".join(f"{name} {kind}" for name, kind in pages.dtypes)
    return placed.groupBy("in_block").cogroup(answers.groupBy("in_block")).applyInArrow(score, f"{schema}, score double")


def best_threshold(scored: DataFrame) -> float:
    """The least score to accept, from the held-out URLs: of the thresholds that
    get the largest share of both verdicts right, to within its standard error,
    the one nearest 0, so that no single odd URL moves it far. If a verdict is
    missing, every URL gets the other; if both are, all are accepted."""
    held = scored.where("verdict is not null").select("url", "verdict", "held_out", F.floor(F.col("score") * STEPS).alias("step"))
    kinds = {r.verdict for r in held.select("verdict").distinct().collect()}
    if len(kinds) < 2:
        return math.inf if kinds == {"block"} else -math.inf
    rows = (held.where("held_out").distinct().groupBy("step")
            .agg(F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).orderBy("step").collect())
    steps, good, bad = np.array(rows, float).reshape(-1, 3).T
    if not good.any() or not bad.any():
        return 0.0
    cuts = np.concatenate([[steps[0]], (steps[1:] + steps[:-1] + 1) / 2]) / STEPS
    right = (np.cumsum(bad) - bad) / bad.sum() - (np.cumsum(good) - good) / good.sum()
    # Smoothed rates of error: none seen among few URLs doesn't mean none.
    missed = np.array([(np.cumsum(good) - good)[right.argmax()], (bad.sum() - np.cumsum(bad) + bad)[right.argmax()]]) + 1
    seen = np.array([good.sum(), bad.sum()]) + 2
    error = np.sqrt((missed / seen * (1 - missed / seen) / seen).sum())
    best = cuts[right >= right.max() - error]
    return float(best[np.abs(best).argmin()])


def filter_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Judge every URL by the longest rule that fits, or else by the models.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (or null), ``verdict``
    (``allow`` or ``block``) and ``score``, the models' score. The models learn
    from all distinct URLs that the rules judge, but for a share, chosen by a
    hash, that sets the threshold. A null URL counts as empty; repeated rows are
    judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    judged = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"))
              .select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("found", longest_rule(rules))
              .select("page_id", "url", "host", "path", "found.*")
              .withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0))
    urls = judged.select("url", F.when(~F.col("held_out"), F.col("verdict")).alias("learn_from")).distinct()
    scored = materialize(_with_scores(judged, log_ratios(materialize(count_sequences(urls)))))
    by_score = F.when(F.col("score") >= best_threshold(scored), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_score).alias("verdict"), "score")
