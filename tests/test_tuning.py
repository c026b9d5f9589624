"""Training in epochs: early stopping, one test of the winner, saved weights."""

import numpy as np
import pytest
from stepwise.models import next_cluster as NC
from stepwise.operators import metrics as M
from stepwise.plans import training as TR


def planted(spark, n=1500, k=4):
    """The class is the number behind the last of three terms."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(n):
        target = int(draw.integers(k))
        terms = [f"noise{draw.integers(30)}", f"first{draw.integers(k)}", f"last{target}"]
        rows.append((i, ("train", "train", "validation", "test")[i % 4], target, 1.0, terms))
    return spark.createDataFrame(rows, "sample_id long, split string, target int, importance double, terms array<string>")


def test_report_of_the_tuned_model(spark, sf_dir, monkeypatch):
    tunings = []

    class Watched(TR.ClusterTuning):
        def __init__(self, *args):
            super().__init__(*args)
            tunings.append(self)

    monkeypatch.setattr(TR, "ClusterTuning", Watched)
    rows = sorted(TR.next_cluster_test_report(spark, sf_dir).collect())
    tuning, k = tunings[0], len(rows)
    assert len(set(tuning.grid)) == 16 and {e["config_id"] for e in tuning.log} == set(range(16))
    assert [r.cluster_id for r in rows] == list(range(k)) and rows[7].name == "Cluster 7"
    test = tuning.data.samples.where("split = 'test'")
    assert {r.cluster_id: r.support for r in rows if r.support} == {
        r.target: r["count"] for r in test.groupBy("target").count().collect()}
    for r in rows:
        assert sum(r.confusion) == r.support and len(r.confusion) == k
        assert r.n_predicted == sum(other.confusion[r.cluster_id] for other in rows)
    right = sum(r.confusion[r.cluster_id] for r in rows)
    assert right >= 2 / k * test.count()
    # The saved bundle gives the same predictions.
    model, cfg, _, tables = NC.load(spark, tuning.bundle)
    again = NC.score(model, test, cfg, ["target"])
    assert again.where("predicted = target").count() == right
    assert tables["class_names"].count() >= k


def test_confusion_report_by_hand(spark):
    scored = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 0)], "target int, predicted int")
    domain = spark.createDataFrame([(i, f"Cluster {i}") for i in range(3)], "cluster_id int, name string")
    assert sorted(tuple(r) for r in M.confusion_report(scored, domain, 3).collect()) == [
        (0, "Cluster 0", 3, 3, 2 / 3, 2 / 3, pytest.approx(2 / 3), [2, 1, 0]),
        (1, "Cluster 1", 1, 1, 0.0, 0.0, 0.0, [1, 0, 0]),
        (2, "Cluster 2", 0, 0, 0.0, 0.0, 0.0, [0, 0, 0])]
