"""Routes, similar careers, the refreshed taxonomy and advice against brute-force versions."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stepwise.functions.text import normalize_text
from stepwise.operators.refresh import best_matching, keep_curated_ids
from stepwise.operators.routes import career_routes
from stepwise.plans import jobs
from stepwise.plans.training import predict_next_cluster
from stepwise.sources.tables import Tables

STEP = "person_id long, experience_order long, row_id long, preferred_label string, split string"


def all_best_routes(people):
    """Highest products of shares, by trying every occupation as a stop."""
    moves = Counter()
    for labels in people:
        named = [label.strip() for label in labels if label and label.strip()]
        moves.update((a, b) for a, b in itertools.pairwise(named) if a != b)
    leaving = Counter()
    for (a, _), n in moves.items():
        leaving[a] += n
    shares = {(a, b): n / leaving[a] for (a, b), n in moves.items()}
    best, places = dict(shares), sorted({place for pair in shares for place in pair})
    for stop, a, b in itertools.product(places, repeat=3):
        if a != b:
            best[a, b] = max(best.get((a, b), 0), best.get((a, stop), 0) * best.get((stop, b), 0))
    return shares, {pair: p for pair, p in best.items() if p}


def test_routes_equal_all_products_by_hand(spark):
    draw = random.Random(3)
    people = [[draw.choice(["a", "a ", "b", "\tc", "d", "e", "f", "", None]) for _ in range(draw.randint(1, 5))] for _ in range(25)]
    people += [["x", "y", "x", "y"], ["lonely"], ["a", "x"], [" é", "🙂"]]
    steps = [(p, i, 100 * p + i, label, "train") for p, labels in enumerate(people) for i, label in enumerate(labels)]
    rows = career_routes(spark.createDataFrame([*steps, (0, None, 9999, "unplaced", "train")], STEP)).collect()
    shares, want = all_best_routes([[label and label.replace(" ", " ") for label in labels] for labels in people])
    assert {(r.from_label, r.to_label): r.probability for r in rows} == pytest.approx(want) and len(rows) == len(want)
    for r in rows:
        assert (r.route[0], r.route[-1], len(r.route)) == (r.from_label, r.to_label, r.n_moves + 1) and len(set(r.route)) == len(r.route)
        assert r.probability == pytest.approx(np.prod([shares[pair] for pair in itertools.pairwise(r.route)]))
    assert max(r.n_moves for r in rows) > 2
    assert career_routes(spark.createDataFrame([], STEP)).count() == 0


def longest_common(a, b):
    if not a or not b:
        return 0
    if a[0] is not None and a[0] == b[0]:
        return 1 + longest_common(a[1:], b[1:])
    return max(longest_common(a[1:], b), longest_common(a, b[1:]))


def test_similar_careers_of_odd_tables(spark, odd_dir):
    rows = jobs.similar_careers(spark, odd_dir).collect()
    assert rows and all(0 < r.similarity <= 1 and r.common > 0 for r in rows)


def test_stop_words_are_looked_up_in_a_set(spark, capsys):
    spark.createDataFrame([("the oak",)], "t string").select(normalize_text("t")).explain()
    plan = capsys.readouterr().out
    assert "INSET" in plan and "array_contains" not in plan


def test_matching_is_the_best_of_all():
    draw = np.random.default_rng(1)
    for shape in [(1, 1), (3, 5), (5, 3), (5, 5)] * 20:
        overlap = draw.integers(0, 6, shape) * draw.integers(0, 2, shape)
        pairs = best_matching(overlap)
        wide = overlap if shape[0] <= shape[1] else overlap.T
        most = max(sum(wide[i, j] for i, j in enumerate(chosen))
                   for chosen in itertools.permutations(range(wide.shape[1]), wide.shape[0]))
        assert sum(overlap[pair] for pair in pairs) == most and all(overlap[pair] for pair in pairs)
        assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)


def test_clusters_without_a_counterpart_get_new_ids(spark):
    assigned = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1), ("e", 2), ("f", 3)], "preferred_label string, cluster_id int")
    curated = spark.createDataFrame([("a", 7), ("b", 7), ("c", 7), ("d", 4), ("gone", 9)], "preferred_label string, cluster_id int")
    names = spark.createDataFrame([(7, "seven"), (10, "ten")], "cluster_id int, name string")
    assert sorted(map(tuple, keep_curated_ids(assigned, curated, names).collect())) == [
        ("a", 7, 7, False, "seven"), ("b", 7, 7, False, "seven"), ("c", 4, 7, True, None), ("d", 4, 4, False, None),
        ("e", 10, None, False, None), ("f", 11, None, False, None)]


def test_refreshed_taxonomy_covers_all_labels(spark, sf_dir):
    rows = jobs.refresh_taxonomy(spark, sf_dir).collect()
    assert len(rows) == Tables(spark, sf_dir).label_vectors.count() and len({r.cluster_id for r in rows}) == 30
    assert sum(r.old_cluster_id is not None and not r.moved for r in rows) > 0
