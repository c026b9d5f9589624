"""Secrets, text statistics, learned rules, languages and URL verdicts."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stepwise.llm import corpus_jobs as CJ
from stepwise.llm import quality_rules as Q
from stepwise.llm import secret_scan as SS
from stepwise.llm import url_filter as U
from stepwise.llm import language_id as L
from stepwise.llm.language_id import identify_languages, learn_languages

RULES = SS.BASE_RULES + SS.FORMAT_RULES


def spans(text):
    found = []
    for kind, rule in enumerate(RULES):
        pattern = r"[0-9a-f]+" if rule.kind == "hex" else rule.pattern
        least = 24 if rule.kind == "hex" else rule.min_chars
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[rule.group]) >= least]
    return sorted(found)


def test_secrets_equal_a_plain_search(spark, odd_documents, no_documents):
    """All credentials here are made up from random characters."""
    draw = random.Random(2)
    signs = ["password", "ToKeN", "api_key", "apikey", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "deadbeef0123",
             "abc", "xoxb-", "ghp_", "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8", "\U0001F600", "é", "\n", "=abc/+_.-", "-----BEGIN ", "RSA PRIVATE KEY-----"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 25))) for _ in range(1500)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in SS.find_secrets(made, RULES).collect()}
    assert rows == {i: spans(text) for i, text in enumerate(texts)}
    assert len({kind for own in rows.values() for _, kind, _ in own}) >= 6
    odd = SS.find_secrets(odd_documents.unionByName(odd_documents.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
                                                    .withColumn("text", F.lit("token=abcdefgh"))), RULES).collect()
    assert len(odd) == odd_documents.count() + 1
    assert [tuple(r.spans[0]) for r in odd if r.spans] == [(0, 0, 14)]
    assert SS.find_secrets(no_documents, RULES).count() == 0
    assert SS.find_secrets(made, [RULES[2]]).where("size(spans) > 0").count() == sum(
        any(kind == 2 for _, kind, _ in own) for own in rows.values())


def test_secrets_are_counted_by_kind(spark, scratch):
    """All credentials here are made up for the test."""
    access, digits = "AKIA" + "ABCD1234" * 2, "0123456789ab" * 2
    texts = [f'token = "{digits}"', f"{access} {access}", f"{digits} {access} password=abcdef secret: ghijkl", None, "plain"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = CJ.document_secrets(spark, scratch).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in rows} == {
        0: (1, 0, 1), 1: (0, 2, 0), 2: (2, 1, 1), 3: (0, 0, 0), 4: (0, 0, 0)}


def test_trigram_queries():
    assert SS.trigram_query("[0-9a-f]{24,}") == []
    assert SS.trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert SS.trigram_query("(abcd|xyz)?[0-9]+end") == [[{"end"}]]
    assert SS.trigram_query("ab[cd]e") == [[{"abc", "bce"}, {"abd", "bde"}]]


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))


def test_text_statistics(spark, odd_documents):
    draw = random.Random(4)
    texts = [None, "", "a b c d e f g a b c d e", "x " * 3000] + [
        draw.choice([" ", "\n", "\t\x0b"]).join(draw.choices(["a", "b", "#$", "é|", "\U0001F600", ""], k=draw.randint(0, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frame in (docs, odd_documents):
        pairs = frame.select("text", Q.text_statistics(F.col("text")).alias("s")).collect()
        assert all((r.s.n_words, r.s.word_chars, r.s.n_symbols, r.s.n_dup_lines, r.s.n_repeat_words) == statistics(r.text) for r in pairs)


def test_rules_are_learned_and_applied(spark, odd_documents, no_documents):
    """Documents made up for the test: plain words, and words with symbols."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + ("$$$" if i % 5 == 0 else "") for _ in range(40))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "if(doc_id % 5 = 0, 0, 1) quality")
    rules = Q.learn_rules(*Q.labelled_statistics(docs, labels.unionAll(labels.limit(5))))
    assert rules and len(Q.labelled_statistics(docs, labels, limit=50)[1]) == 50
    assert {r.doc_id: r.kept for r in Q.judge(docs, rules).collect()} == {i: i % 5 != 0 for i, _ in rows}
    assert {r.doc_id for r in Q.keep_good(docs, rules).collect()} == {i for i, _ in rows if i % 5}
    judged = Q.judge(odd_documents, rules)
    assert judged.count() == odd_documents.count()
    assert {r.doc_id for r in judged.where("not base_failed").collect()}.isdisjoint({None, 400, 401, 402, 403, 404})
    assert Q.keep_good(odd_documents, rules).columns == odd_documents.columns
    none = Q.labelled_statistics(no_documents, labels.where("false"))
    assert Q.learn_rules(*none) == [] and Q.judge(no_documents, []).count() == 0


def test_languages_of_held_out_documents(spark, sf_dir, odd_documents, no_documents):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 3 != 0"))
    rows = identify_languages(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id").select("lang", "lang_pred", "score", "rejected").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows) and np.mean([r.rejected for r in rows]) < 0.1
    strange = spark.createDataFrame([(1, "ЖЩЮ ЫЪЭ " * 30), (2, "12 !?"), (3, None)], "doc_id long, text string")
    far = {r.doc_id: (r.lang_pred, r.rejected) for r in identify_languages(strange, model).collect()}
    assert far[1][1] and far[1][0] != "und" and far[2] == far[3] == ("und", True)
    assert identify_languages(odd_documents, model).count() == odd_documents.count()
    nothing = learn_languages(no_documents)
    assert {r.lang_pred for r in identify_languages(odd_documents, nothing).collect()} == {"und"}
    assert identify_languages(no_documents, model).count() == 0


def test_every_language_is_learned_from_a_bounded_sample(spark):
    """Texts made up for the test: one with very many copies, and many distinct ones."""
    docs = spark.range(60_000).selectExpr("'xx' lang", "'lamp river stone' text").unionAll(
        spark.range(500).selectExpr("'yy' lang", "concat('blaue Lampe ', id) text")).unionAll(
        spark.range(500).selectExpr("'zz' lang", "if(id = 7, 'une lampe', string(id)) text"))
    texts = L.distinct_texts(docs, 40)
    assert {lang: len(set(own)) for lang, own in texts.items()} == {lang: len(own) for lang, own in texts.items()} == {"xx": 1, "yy": 40, "zz": 1}
    assert set(learn_languages(docs, 40).languages) == {"xx", "yy", "zz"}


def test_url_rules_and_models(spark):
    rules = [U.UrlRule("allow", "com"), U.UrlRule("block", "example.com", "/en/"), U.UrlRule("allow", "www.example.com", "/en/"),
             U.UrlRule("block", "net")]
    draw = random.Random(8)
    word = lambda letters: "".join(draw.choices(letters, k=8))
    urls = [f"http://{word('abcde')}.com/{word('abcde')}" for _ in range(300)] + [f"http://{word('vwxyz')}.net/{word('vwxyz')}" for _ in range(300)]
    new = [f"http://{word('abcde')}.org/{word('abcde')}" for _ in range(50)] + [f"http://{word('vwxyz')}.org/{word('vwxyz')}" for _ in range(50)]
    cases = {"HTTP://WWW.Example.COM/en/A?x=/": ("www.example.com", "/en/A", "www.example.com/en/", "allow"),
             "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "x://example.com/en": ("example.com", "/en", "com/", "allow"), "x://notcom/": ("notcom", "/", None, None),
             "http://b.net#/es/": ("b.net", "", None, None), "no scheme": ("", "", None, None), "a://b://c/d": ("b:", "//c/d", None, None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *new, *cases, None, None])], "page_id long, url string")
    rows = sorted(U.filter_urls(pages.selectExpr("*", "1 score", "2 host", "'x' verdict"), rules).collect(), key=lambda r: r.page_id)
    assert len(rows) == pages.count() and {r.verdict for r in rows} == {"allow", "block"}
    right = [r.verdict == ("allow" if i < 50 else "block") for i, r in enumerate(rows[600:700])]
    assert np.mean(right) > 0.95
    for (url, (host, path, rule, verdict)), r in zip(cases.items(), rows[700:]):
        assert (r.host, r.path, r.rule) == (host, path, rule) and verdict in (None, r.verdict), url
    assert U.filter_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in U.filter_urls(pages, []).collect()} == {"allow"}


def test_url_scores_count_every_judged_url(spark):
    """Compared with plain counts of 21,000 accepted and 900 rejected URLs."""
    urls = [f"x://a.com/{i * 7919}" for i in range(21_000)] + [f"x://b.net/é{i}" for i in range(900)] + ["x://c.org/77", "", "zz"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    held = {r.url for r in pages.where(F.pmod(F.xxhash64("url"), F.lit(U.HELD_OUT)) == 0).collect()}
    counts = {"com": Counter(), "net": Counter()}
    pieces = lambda url: [(data[i - k:i], data[i]) for data in [bytes(U.ORDER) + url.encode()] for i in range(U.ORDER, len(data)) for k in range(U.ORDER + 1)]
    for url in set(urls) - held:
        for name, own in counts.items():
            if f".{name}/" in url:
                own.update(pieces(url))
                own.update(context for context, _ in pieces(url))

    def likelihood(own, url):
        total, chance = 0.0, 1 / 256
        for context, byte in pieces(url):
            chance = (own[context, byte] + U.STRENGTH * (chance if context else 1 / 256)) / (own[context] + U.STRENGTH)
            total += math.log(chance) if len(context) == U.ORDER else 0
        return total

    rows = U.filter_urls(pages, [U.UrlRule("allow", "com"), U.UrlRule("block", "net")]).where("page_id % 50 = 0 or page_id >= 21900").collect()
    for r in rows:
        url = urls[r.page_id]
        expected = (likelihood(counts["com"], url) - likelihood(counts["net"], url)) / max(1, len(url.encode()))
        assert math.isclose(r.score, expected, abs_tol=1e-9), url
