"""Whitening against exact fractions and numpy's covariance."""

import random
from fractions import Fraction

import numpy as np
import pytest

from stepwise.llm import whitening as W


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string, i string").repartition(3)


@pytest.mark.parametrize("bits", [1, 11, 40, 63])
def test_digit_planes_give_exact_cross_products(bits):
    draw = random.Random(bits)
    rows = [[draw.getrandbits(bits) for _ in range(5)] for _ in range(130)]
    got = W.cross_products(np.array(rows, np.uint64), bits)
    for i in range(5):
        for j in range(i, 5):
            assert sum(int(part) << W.GROUP * g for g, part in enumerate(got[:, i, j])) == sum(r[i] * r[j] for r in rows)


@pytest.mark.parametrize("offset, spread", [(100_000, 300), (-5, 4), (10**15, 10**12)])
def test_whitened_vectors_equal_those_of_numpy(spark, monkeypatch, offset, spread):
    monkeypatch.setattr(W, "BLOCK", 64)
    draw = random.Random(5)
    rows = []
    for i in range(300):
        a, b = draw.randint(0, spread), draw.randint(0, spread // 2)
        rows.append((i, [offset + a, offset - a + b, offset + b // 2, offset + draw.randint(0, spread // 4)], "x", "y"))
    rows += rows[:20] + [(None, rows[3][1], "x", "y")]
    got = W.whiten(frame(spark, rows), components=3).collect()
    assert len(got) == len(rows) == got[0].n
    x = np.array([r[1] for r in rows], object)
    sums = x.sum(axis=0)
    centred = np.array([[float(Fraction(int(v)) - Fraction(int(s), len(rows))) for v, s in zip(r, sums)] for r in x])
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    want = {r[0]: (centred[at] @ directions[:, ::-1] / np.sqrt(values[::-1]), ((x[at] * len(rows) - sums) ** 2).sum())
            for at, r in enumerate(rows)}
    signs = np.sign([a * b for a, b in zip(got[0].whitened, want[got[0].vec_id][0])])
    for r in got:
        assert int(r.deviation) == want[r.vec_id][1]
        assert np.allclose(np.array(r.whitened) * signs, want[r.vec_id][0][:3], atol=1e-6)
        assert np.allclose(r.explained, (values[::-1] / values.sum())[:3])
        assert r.identity_error < 1e-8


def test_vectors_without_variance_and_odd_tables(spark):
    same = W.whiten(frame(spark, [(i, [7, 7], "x", "y") for i in range(4)])).collect()
    assert [(r.whitened, int(r.deviation), r.identity_error) for r in same] == [([None, None], 0, 0.0)] * 4
    line = W.whiten(frame(spark, [(i, [i, 2 * i], "x", "y") for i in range(4)])).collect()
    assert all(r.whitened[1] is None and abs(r.whitened[0]) > 0.1 for r in line)
    assert W.whiten(frame(spark, [])).count() == 0
    with pytest.raises(ValueError, match="one length"):
        W.whiten(frame(spark, [(1, [1, 2], "x", "y"), (2, [1], "x", "y")]))
