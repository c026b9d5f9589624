"""Training jobs as a whole: logs, saved models, all starts of the taxonomy."""

import math
import os

import pytest
from pyspark.sql import functions as F
from stepwise.operators import samples as S
from stepwise.operators import taxonomy as TA
from stepwise.plans import training as TR
from stepwise.sources.tables import Tables


def test_taxonomy_takes_the_best_of_ten_starts(spark, sf_dir, monkeypatch):
    asked = {}

    def watched(vectors, k_values, seeds, fit=TA.kmeans_fits):
        asked.update(models=fit(vectors, k_values, seeds), seeds=list(seeds), vectors=vectors)
        return asked["models"]

    monkeypatch.setattr(TR.TA, "kmeans_fits", watched)
    labels = TR.build_taxonomy(spark, sf_dir, k_values=range(4, 7))
    assert len(set(asked["seeds"])) == 10
    monkeypatch.undo()
    costs = [TA.kmeans_fits(asked["vectors"], [5], [seed])[5].summary.trainingCost for seed in asked["seeds"]]
    assert asked["models"][5].summary.trainingCost == pytest.approx(min(costs)) and min(costs) < max(costs)
    k = labels.first()["k"]
    assert labels.select("cluster_id").distinct().count() == k
    vectors = TR.embed_text(spark, sf_dir)
    assert labels.count() == vectors.count() == vectors.select("preferred_label").distinct().count()


def test_first_usable_texts_equal_those_of_all_cleaned_rows(spark, sf_dir, odd_dir):
    """Rows made up for the test: labels whose first rows have no text, and repeated and missing row ids."""
    made = [(1, "a", "the", "of"), (2, "a", "oak", "tree"), (3, "a", "late", "one"), (4, "b", None, None), (2, "b", "stone", None),
            (None, "b", "!", ""), (5, "c", "!", "a"), (6, "", "no", "label"), (7, None, "no", "label"), (8, "d", "river", "bank"),
            (8, "d", "river", "arm"), (8, "a", "", "pine")]
    rows = spark.createDataFrame([(*r, "train") for r in made] + [(0, "d", "held", "out", "test")],
                                 "row_id long, preferred_label string, job_title_occ string, job_description_cp string, split string")
    for steps in (rows, *(Tables(spark, folder).career_steps for folder in (sf_dir, odd_dir))):
        got, want = S.first_usable_text(steps), S.representative_text(S.filter_usable_rows(steps))
        assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()


def test_texts_are_embedded_from_saved_rows(spark, sf_dir):
    assert TR.embed_text(spark, sf_dir).inputFiles() == []


def test_few_vectors_are_clustered_in_few_tasks(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(TA.KMeans, "fit", lambda self, feats, fit=TA.KMeans.fit: seen.append(feats.rdd.getNumPartitions()) or fit(self, feats))
    vectors = spark.range(40).select(F.array(F.col("id") % 7, F.col("id") % 5).cast("array<float>").alias("embedding")).repartition(8)
    assert TA.kmeans_fits(vectors, [3], [1])[3].getK() == 3
    monkeypatch.setattr(TA, "PART_VALUES", 20)
    TA.kmeans_fits(vectors, [3], [1])
    assert seen == [1, 4]


def test_every_term_has_a_dimension_of_its_own(spark):
    texts = spark.createDataFrame([("a", "tree stone"), ("b", "stone river"), ("c", "lamp")], "preferred_label string, text string")
    vectors = {r.preferred_label: r.embedding for r in TR.EN.embed_text(texts).collect()}
    assert all(len(v) == 4 and sum(x * x for x in v) == pytest.approx(1) for v in vectors.values())
    dot = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    assert dot("a", "c") == dot("b", "c") == 0 < dot("a", "b") < 1


def test_scores_of_the_saved_model_for_every_sample(spark, sf_dir):
    scored = TR.score_sequences(spark, sf_dir)
    fitted = TR.NC.load(spark, TR.cluster_bundle(spark, sf_dir))
    samples = TR.ClusterData(spark, sf_dir).samples
    again = TR.NC.score(fitted[0], samples, fitted[1], ["sample_id", "split"])
    both = scored.join(again, ["sample_id", "split"]).where(F.col("scores") == F.col("probs"))
    assert both.count() == scored.count() == samples.count()
