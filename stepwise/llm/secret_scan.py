"""Secrets in texts, found through a trigram index.

A text can match a rule only if it holds certain trigrams. Which ones is
derived from the rule's regular expression, as a Boolean query. An inverted
index lists the documents of each trigram that some rule asks for; the queries
intersect and unite these lists, and only the documents they name are searched
with the expression itself. Rules without mandatory trigrams search every text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents whose ids share a posting list, about.
BLOCK_DOCS = 5_000


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` must mean the same in Python and Java. A match counts if its
    ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = [
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The same matches as a run of any length of which 24 characters are asked for.
    SecretRule("hex", r"[0-9a-f]{24,}"),
]

#: Public formats of keys that carry their own mark.
FORMAT_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]

#: All groups must hold; a group holds if all trigrams of one of its sets occur.
TrigramQuery = list[list[frozenset[str]]]


def trigram_query(pattern: str, most: int = 16) -> TrigramQuery:
    """What the lower-cased text of any match must contain. An empty query
    asks for nothing. Strings with over ``most`` spellings are cut in two."""
    query: TrigramQuery = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            query.append(sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}, key=sorted))
        return {""}

    def spellings(items) -> set[str] | None:
        """All strings a part can match; None if they are many or unbounded."""
        found = {""}
        for op, value in items:
            own = one(str(op), value)
            if own is None or len(found) * len(own) > most:
                return None
            found = {a + b for a, b in product(found, own)}
        return found

    def one(op: str, value) -> set[str] | None:
        if op == "LITERAL":
            return {chr(value).lower()}
        if op == "SUBPATTERN":
            return spellings(value[-1])
        if op == "BRANCH":
            own = [spellings(branch) for branch in value[1]]
            return None if None in own else set().union(*own)
        if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op == "MAX_REPEAT" and value[1] == 1:
            own = spellings(value[2])
            return own and own | ({""} if value[0] == 0 else set())
        return None

    strings = {""}
    for op, value in re._parser.parse(pattern):
        own = one(str(op), value)
        if own is None or len(strings) * len(own) > most:
            strings = close(strings)
        if own is not None:
            strings = {a + b for a, b in product(strings, own)}
    close(strings)
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: for every ``block`` of documents, a map from each of
    the ``trigrams`` that occurs there to the sorted ids of its documents."""
    blocks = max(1, math.ceil(docs.count() / BLOCK_DOCS))
    found = F.transform(F.array(F.lower("text")),       # lower-cases the text once for all trigrams
                        lambda low: F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams])))[0]
    return (docs.where("doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(found).alias("trigram"))
            .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "trigram")
            .agg(F.sort_array(F.collect_set("doc_id")).alias("doc_ids"))
            .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "doc_ids"))).alias("postings")))


def _candidates(query: TrigramQuery) -> Column:
    """Ids that answer a query, from the ``postings`` of a block."""
    none = F.array().cast("array<bigint>")
    listed = lambda trigram: F.coalesce(F.try_element_at("postings", F.lit(trigram)), none)

    def merged(parts: list[Column], how) -> Column:
        result = parts[0]
        for part in parts[1:]:
            result = how(result, part)
        return result

    groups = [merged([merged([listed(t) for t in sorted(every)], F.array_intersect) for every in group], F.array_union)
              for group in query]
    return merged(groups, F.array_intersect)


def _matches(text: Column, rule: SecretRule, number: int) -> Column:
    """Spans of a rule's matches, leftmost first and without overlaps: the text
    between matches and the matches themselves give the places."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("group"))
    span = "struct<start:int,kind:int,end:int>"
    nothing = F.array().cast(f"array<{span}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        own = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")).cast(span)
        counts = F.coalesce(F.length(part["group"]) >= rule.min_chars, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], F.array(own))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def find_secrets(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Find all matches of all ``rules`` in every whole text.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind`` (the
    rule's place in ``rules``) and ``end`` in code points, end exclusive, by
    start and then kind; one row per input row. A null text has no spans. Rows
    without doc_id aren't in the index and are searched with every rule;
    repeated rows are all reported; other columns are ignored.
    """
    queries = {i: q for i, rule in enumerate(rules) if (q := trigram_query(rule.pattern))}
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if not queries:
        return docs.select("doc_id", F.array_sort(F.concat(*[_matches(F.col("text"), r, i) for i, r in enumerate(rules)])).alias("spans"))
    trigrams = sorted({t for query in queries.values() for group in query for every in group for t in every})
    named = (trigram_postings(docs, trigrams)
             .select(F.explode(F.array(*[F.struct(F.lit(i).alias("rule"), _candidates(q).alias("doc_ids"))
                                         for i, q in queries.items()])).alias("c"))
             .select(F.explode("c.doc_ids").alias("doc_id"), "c.rule")
             .groupBy("doc_id").agg(F.collect_set("rule").alias("rules")))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = [_matches(F.col("text"), rule, i) if i not in queries else
             F.when(F.col("doc_id").isNull() | F.array_contains("rules", i), _matches(F.col("text"), rule, i)).otherwise(nothing)
             for i, rule in enumerate(rules)]
    return (docs.join(named, "doc_id", "left")
            .select("doc_id", F.array_sort(F.concat(*spans)).alias("spans")))


def as_text(spans: Column, rules: list[SecretRule]) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
