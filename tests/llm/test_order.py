"""Exact search and source mixing against brute force."""

import math
import random

import numpy as np
import pytest

from stepwise.llm import mixing as M
from stepwise.llm import top_k as T


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(T, "CANDIDATES", 150)
    monkeypatch.setattr(T, "QUERIES", 20)
    draw = np.random.default_rng(1)
    vectors = {i: draw.integers(-9, 9, 6).tolist() for i in range(700)} | {i: [3, 3, 3, 3, 3, 3] for i in range(700, 740)}
    odd = [(None, [1] * 6), (9001, None), (9002, [1, None, 1, 1, 1, 1]), (20, vectors[20]), (9020, [1, 2]), (9003, [2, 2])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<long>").selectExpr("*", "0 block", "1 score")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in T.top_k(rows, "vec_id % 20 = 0", 7).collect()}
    expected = {(9020, 1): (9003, 6)}
    for q in range(0, 740, 20):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == expected
    assert T.top_k(rows.where("false"), "vec_id % 20 = 0").count() == 0


def test_bounds_hold_and_meet_when_all_is_read():
    draw = np.random.default_rng(2)
    x, q = draw.integers(-20, 20, (300, 8)), draw.integers(-20, 20, (11, 8))
    lists = T.SortedLists(x)
    for depth in (1, 40, 299, 300):
        lists.read(depth)
        lower, upper = lists.bounds(q)
        assert (lower <= q @ x.T).all() and (q @ x.T <= upper).all()
    assert (lower == upper).all()


def test_large_scores_are_exact():
    draw = random.Random(4)
    x = [[draw.randint(-10**9, 10**9) for _ in range(4)] for _ in range(300)]
    x += [[v + draw.randint(0, 1) for v in x[i]] for i in range(300)]       # scores that differ in their last digits
    ids, vectors = np.arange(600), np.array(x)
    query, vec, score = T.best_of_block(ids, vectors, ids[:50], vectors[:50], 10)
    want = []
    for q in range(50):
        best = sorted((-sum(a * b for a, b in zip(x[q], x[i])), i) for i in range(600) if i != q)[:10]
        want += [(q, i, -less) for less, i in best]
    assert list(zip(query.tolist(), vec.tolist(), score.tolist())) == want and max(score) > 2**60
    with pytest.raises(OverflowError):
        T.best_of_block(ids[:2], np.full((2, 2), 2**32), ids[:1], np.full((1, 2), 2**32), 1)


@pytest.mark.parametrize("weights", [[1.0, 1.0, 1.0], [1.0, 3000.0, 0.7], *[
    [random.Random(seed).uniform(0.1, 9) for _ in range(seed * 3 + 2)] for seed in range(5)]])
def test_each_source_keeps_its_exact_share_to_within_a_block(weights):
    blocks = 60_000
    order = M.lane_order([math.ceil(blocks * w / sum(weights)) * 4 for w in weights], weights, 4)
    places = np.arange(1, blocks - 2 * len(weights) - 5000)                    # before any source runs out
    for lane, weight in enumerate(weights):
        done = np.cumsum(order == lane)[:len(places)]
        assert np.abs(done - places * weight / sum(weights)).max() < 1


def test_mix_holds_every_document_once(spark, odd_documents, no_documents):
    weights = {"s0": 3.0, "s1": 1.0, None: 0.5}
    rows = sorted(M.mixed_order(odd_documents, weights, block_docs=4).collect(), key=lambda r: r.position)
    assert len({r.position for r in rows}) == len(rows) == odd_documents.count()
    slots = {}
    for r in rows:
        slots.setdefault(r.slot, set()).add((r.row.source, r.block))
    assert sorted(slots) == list(range(len(slots))) and all(len(x) == 1 for x in slots.values())
    blocks = [next(iter(slots[i])) for i in range(len(slots))]
    for source in {s for s, _ in blocks}:
        own = [b for s, b in blocks if s == source]
        assert own == list(range(len(own)))
    mixed = M.mixed_documents(odd_documents, weights, block_docs=4)
    assert mixed.columns == odd_documents.columns
    assert [r.doc_id for r in mixed.collect()] == [r.row.doc_id for r in rows]
    assert M.mixed_order(no_documents).count() == M.mixed_documents(no_documents).count() == 0
    with pytest.raises(ValueError):
        M.mixed_order(odd_documents, {"s0": 0.0})


def test_every_one_of_many_sources_has_its_share(spark):
    """Over 200 sources, of which the smallest have the largest weights."""
    sizes = {f"s{i}": 40 if i < 250 else 24 for i in range(300)}
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))], "doc_id long, source string")
    weights = {s: 5.0 if n == 24 else 1.0 for s, n in sizes.items()}
    rows = M.mixed_order(docs, weights, block_docs=4).select("row.source", "block", "slot").distinct().collect()
    assert sorted(r.slot for r in rows) == list(range(250 * 10 + 50 * 6))
    total = sum(weights.values())
    for r in rows:
        if r.slot < 50 * 6 * total / 250:                  # before the first source runs out
            share = weights[r.source] / total
            assert r.block + 1 - (r.slot + 1) * share < 1 and r.slot * share - r.block < 1
