"""Career paths, title links and silhouettes against brute-force versions."""

import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from stepwise.operators import silhouette as SI
from stepwise.operators import title_links as TL
from stepwise.operators.paths import cluster_histories, frequent_career_paths
from stepwise.plans import jobs
from stepwise.sources.tables import Tables

STEP = "person_id long, experience_order long, row_id long, preferred_label string, split string"
GROUP = "preferred_label string, cluster_id int"


def test_paths_equal_all_subsequences_counted_by_hand(spark):
    draw = random.Random(4)
    people = {p: [draw.choice(["a", "b", "c", "d", None, "unknown"]) for _ in range(draw.randint(1, 9))] for p in range(150)}
    steps = [(p, i, 100 * p + i, label, "train") for p, labels in people.items() for i, label in enumerate(labels)]
    steps.append((999, None, 99_999, "a", "train"))                    # has no place in a history
    clusters = {"a": 1, "b": 2, "c": 2, "d": 13}
    frames = spark.createDataFrame(steps, STEP), spark.createDataFrame(list(clusters.items()), GROUP)
    followed, total = Counter(), 0
    for labels in people.values():
        known = [clusters[label] for label in labels if label in clusters]
        known = [c for c, _ in itertools.groupby(known)]
        total += bool(known)
        followed.update({path for n in range(2, len(known) + 1) for path in itertools.combinations(known, n)})
    for least, share in ((10, 0.002), (1, 0.2)):
        got = {r.path: (r.length, r.n_persons, r.share) for r in frequent_career_paths(*frames, least, share).collect()}
        want = {" > ".join(map(str, p)): (len(p), n, pytest.approx(n / total)) for p, n in followed.items()
                if n >= least and n >= share * total}
        assert got == want and max(length for length, _, _ in got.values()) > 2


def test_paths_of_the_tables(spark, sf_dir, odd_dir):
    found = {r.path: r.n_persons for r in jobs.frequent_career_paths(spark, sf_dir).collect()}
    for path, n in found.items():
        ids = path.split(" > ")
        for left_out in range(len(ids)):
            if len(ids) > 2:
                assert found[" > ".join(ids[:left_out] + ids[left_out + 1:])] >= n
    t = Tables(spark, odd_dir)
    assert cluster_histories(t.career_steps, t.label_groups).where("size(clusters) = 0").count() == 0
    assert frequent_career_paths(t.career_steps.limit(0), t.label_groups).count() == 0


def words_of(text):
    plain = unicodedata.normalize("NFD", text.lower())
    return regex.findall(r"[\p{L}\p{Nd}]+", "".join(c for c in plain if not unicodedata.combining(c)))


def linked_by_hand(title, names):
    own, best = words_of(title), None
    for name, occupation, label in names:
        words = words_of(name or "")
        fits = words and any(own[i:i + len(words)] == words for i in range(len(own)))
        if fits and (best is None or (-len(words), occupation) < best[:2]):
            best = -len(words), occupation, label, len(words) == len(own)
    return best[1:] if best else (None, None, False)


def test_links_equal_a_search_by_hand(spark):
    occupations = [(5, "Payroll agent", ["Payroll-Clerk"]), (3, "agent", []), (9, "Café manager", None), (2, "CAFE Manager", ["!!"]),
                   (7, "head of café manager training", ["Ingénieur 2"]), (8, None, ["data  scientist"])]
    titles = ["Senior Payroll-Agent (m/f/d)", "payroll agent", "AGENT", "agents", " café MANAGER ", "Head of the café manager training",
              "ingenieur 2", "ingenieur 22", "", "---", "Data-Scientist / Agent", "secret agent agent", "İngenieur 2"]
    names = [(name, i, label) for i, label, others in occupations for name in [label, *(others or [])]]
    got = TL.link_titles(spark.createDataFrame([(t, i) for i, t in enumerate(titles)], "title string, n long"),
                         spark.createDataFrame(occupations, "occupation_id long, preferred_label string, alt_labels array<string>"))
    rows = {r.title: (r.occupation_id, r.preferred_label, r.whole) for r in got.collect()}
    assert rows == {t: linked_by_hand(t, names) for t in titles}
    assert rows["Senior Payroll-Agent (m/f/d)"] == (5, "Payroll agent", False)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_links_of_the_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = jobs.link_titles_to_occupations(spark, path).collect()
    t = Tables(spark, path)
    typed = Counter(r[0] for r in t.career_steps.select("job_title_cp").collect())
    typed.update(title for r in t.prediction_requests.select("history").collect() for title in r[0] or [])
    del typed[None]
    assert {r.title: r.n for r in rows} == typed and len(rows) == len(typed)
    names = [(name, r.occupation_id, r.preferred_label) for r in t.occupations.collect()
             for name in [r.preferred_label, *(r.alt_labels or [])]]
    by_word = defaultdict(list)
    for name in names:
        for word in set(words_of(name[0] or "")):
            by_word[word].append(name)
    for r in random.Random(1).sample(rows, min(300, len(rows))):
        near = [name for word in set(words_of(r.title)) for name in by_word[word]]
        assert (r.occupation_id, r.preferred_label, r.whole) == linked_by_hand(r.title, near), r.title


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_silhouettes_equal_a_matrix_of_all_distances(spark, many_partitions):
    draw = np.random.default_rng(6)
    labels = [f"label{i}" for i in range(60)]
    vectors = draw.normal(size=(60, 5)).astype(np.float32).tolist()
    vectors[11] = vectors[1]
    clusters = {label: i % 5 for i, label in enumerate(labels[:50])} | {"label50": 77, "label51": 78, "without vector": 3}
    vectors[50] = vectors[0]
    frame = spark.createDataFrame(list(zip(labels, vectors)), "preferred_label string, embedding array<float>")
    groups = spark.createDataFrame(list(clusters.items()), GROUP)
    got = {r.preferred_label: r for r in SI.silhouettes(frame, groups, block_rows=20).collect()}
    assert set(got) == set(labels[:52])
    points = np.array(vectors, float)
    for i, label in enumerate(labels[:52]):
        means = defaultdict(list)
        for j, other in enumerate(labels[:52]):
            if i != j:
                means[clusters[other]].append(np.sqrt(((points[i] - points[j]) ** 2).sum()))
        own = np.mean(means.pop(clusters[label])) if clusters[label] in means else None
        near, cluster = min((np.mean(d), c) for c, d in means.items())
        r = got[label]
        assert (r.next_cluster, r.next_distance, r.own_distance) == (cluster, pytest.approx(near), own and pytest.approx(own))
        assert r.silhouette == pytest.approx(0 if own is None else (near - own) / max(near, own))
    alone = SI.silhouettes(frame, groups.where("cluster_id = 2")).collect()
    assert len(alone) == 10 and all(r.silhouette is None and r.next_cluster is None and r.own_distance > 0 for r in alone)
    twins = spark.createDataFrame([(x, [1.0, 2.0]) for x in "abcd"], "preferred_label string, embedding array<float>")
    halves = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", 1)], GROUP)
    assert [(r.silhouette, r.next_cluster) for r in SI.silhouettes(twins, halves).orderBy("preferred_label").collect()] == [
        (0.0, 1), (0.0, 1), (0.0, 0), (0.0, 0)]


def test_silhouettes_of_the_tables(spark, sf_dir, odd_dir, many_partitions):
    rows = jobs.taxonomy_silhouette(spark, sf_dir).collect()
    t = Tables(spark, sf_dir)
    assert len(rows) == t.label_vectors.join(t.label_groups, "preferred_label").count() > 1000
    assert all(-1 <= r.silhouette <= 1 and (r.own_distance is None or (r.silhouette < 0) == (r.next_distance < r.own_distance)) for r in rows)
    assert jobs.taxonomy_silhouette(spark, odd_dir).where(F.abs("silhouette") > 1).count() == 0
