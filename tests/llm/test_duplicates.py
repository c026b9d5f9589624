"""Line removal and near-duplicate groups against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from stepwise.llm import line_dedup as D
from stepwise.llm import simhash as S
from stepwise.llm.line_dedup import CuckooFilter, LineIndex, drop_repeated_lines
from stepwise.session import work_path


def key(line):
    line = line.strip(" \t\n\x0b\f\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


def lines_left(rows, counted):
    """(doc_id, lines, dropped, text) of each row, by definition."""
    holders = defaultdict(set)
    for doc_id, text in counted:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                if len(key(line)) >= 40:
                    holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(h := holders.get(key(x), ())) < 5 or doc_id == max(h)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("part_rows", [D.PART_ROWS, 7])
def test_lines_and_their_return_after_a_deletion(spark, odd_documents, no_documents, monkeypatch, part_rows):
    monkeypatch.setattr(D, "PART_ROWS", part_rows)
    rows = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    index = LineIndex(spark, work_path(spark, "test_lines", unique=True), shards=3)
    index.insert(odd_documents.where("doc_id < 60"))
    index.insert(odd_documents.where("doc_id >= 60 or doc_id is null"))
    result = lambda docs: sorted(map(tuple, drop_repeated_lines(docs, index)
                                             .select("row.doc_id", "n_lines", "n_dropped", "text").collect()), key=str)
    expected = lines_left(rows, rows)
    assert sum(r[2] for r in expected) > 30
    assert result(odd_documents) == expected

    gone = odd_documents.where("doc_id % 17 = 0 or doc_id > 90")
    index.delete(gone)
    left = [r for r in rows if r[0] is not None and r[0] % 17 and r[0] <= 90]
    expected = lines_left(left, left)
    assert expected != lines_left(left, rows)
    assert result(odd_documents.where("doc_id % 17 != 0 and doc_id <= 90")) == expected
    assert drop_repeated_lines(no_documents, index).count() == 0
    empty = LineIndex(spark, work_path(spark, "test_lines", unique=True))
    empty.insert(no_documents)
    assert sum(r.n_dropped for r in drop_repeated_lines(odd_documents, empty).collect()) == 0


def test_cuckoo_filter_keeps_members_and_forgets_deleted_ones():
    values = np.random.default_rng(1).integers(0, 2**64, 6000, np.uint64)
    members = CuckooFilter.holding(values[:3000])
    assert members.contains(values[:3000]).all()
    assert members.contains(values[3000:]).mean() < 0.01
    for value in values[:1500].tolist():
        members.delete(value)
    assert members.contains(values[1500:3000]).all()
    assert members.contains(values[:1500]).mean() < 0.01
    assert CuckooFilter.holding(np.repeat(values[:1], 8)).contains(values[:1]).all()


def simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").replace("\r", "\n").split("\n") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, bits):
    """Smallest id reachable over pairs within ``bits``, for {id: fingerprint}."""
    ids = sorted(marks)
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if best[b] < best[a] and (marks[a] ^ marks[b]).bit_count() <= bits:
                    best[a], changed = best[b], True
    return best


def test_near_duplicate_groups(odd_documents, no_documents):
    texts = {r.doc_id: r.text for r in odd_documents.select("doc_id", "text").collect()}
    marks = {i: simhash(text) for i, text in texts.items()}
    rows = S.near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.fingerprint % 2**64 == marks[r.doc_id] for r in rows)
    expected = groups({i: m for i, m in marks.items() if i is not None}, 4)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert len({expected[300 + i] for i in range(12)}) == 1
    assert S.near_duplicate_groups(no_documents).count() == 0


def test_chains_and_large_groups_of_fingerprints_are_joined(spark, monkeypatch):
    monkeypatch.setattr(S, "GROUP_ROWS", 16)
    draw = random.Random(5)
    marks, base = {}, [draw.getrandbits(64) for _ in range(6)]
    for i in range(400):
        mark = marks[i - 6] if i >= 6 and draw.random() < 0.8 else draw.choice(base)
        for _ in range(draw.randint(0, 5)):
            mark ^= 1 << draw.randrange(64)
        marks[i] = mark
    unique = {m: i for i, m in reversed(marks.items())}
    marks = {i: m for m, i in unique.items()}
    signed = [(i, m - 2**64 if m >> 63 else m) for m, i in unique.items()]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    for shared in (1, 2, 3):
        edges = S.links(nodes, 4, shared)
        assert all((marks[r.a] ^ marks[r.b]).bit_count() <= 4 for r in edges.collect())
        found = {r.node: r.component for r in S.components(edges, work_path(spark, "test_groups", unique=True)).collect()}
        assert {i: found.get(i, i) for i in marks} == groups(marks, 4)
