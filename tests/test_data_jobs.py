"""Properties of jobs whose result is not a single SQL statement, checked on
the sf0.01 tables against exact or brute-force versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stepwise.operators import taxonomy as TA
from stepwise.plans import jobs


def test_approx_split_profile_within_error(spark, sf_dir):
    exact = {r["split"]: r for r in jobs.split_profile(spark, sf_dir).collect()}
    for r in jobs.approx_split_profile(spark, sf_dir).collect():
        e = exact[r["split"]]
        assert r["n_rows"] == e["n_rows"]
        for est, true in ((r["n_entities_est"], e["n_entities"]), (r["n_titles_est"], e["n_titles"])):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_approx_top_titles_within_error(spark, sf_dir):
    freq = {r["title"]: r["n"] for r in jobs.item_frequency(spark, sf_dir).collect()}
    n = sum(freq.values())
    got = jobs.approx_top_titles(spark, sf_dir).collect()
    assert len(got) <= 20
    for r in got:
        assert abs(r["n_est"] - freq[r["title"]]) <= 0.001 * n
    kth = sorted(freq.values(), reverse=True)[19]
    must = {t for t, c in freq.items() if c > kth + 0.002 * n}
    assert must <= {r["title"] for r in got}


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    lengths = jobs.history_length_profile(spark, sf_dir).toPandas()
    for r in jobs.approx_history_quantiles(spark, sf_dir).collect():
        part = lengths[lengths["split"] == r["split"]].sort_values("n_steps")
        values = np.repeat(part["n_steps"].to_numpy(), part["n_entities"].to_numpy())
        n = len(values)
        assert r["n_entities"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo = int(np.searchsorted(values, v, "left")) + 1
            hi = int(np.searchsorted(values, v, "right"))
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_assign_batches(spark, sf_dir):
    b = jobs.assign_batches(spark, sf_dir).toPandas()
    samples = jobs.make_item_samples(spark, sf_dir).select("entity_id", "first_row_id").toPandas()
    assert len(b) == len(samples) and b["entity_id"].is_unique
    for split, part in b.groupby("split"):
        sizes = part.groupby("batch_no").size().sort_index()
        assert (sizes.iloc[:-1] == 64).all() and 0 < sizes.iloc[-1] <= 64
        assert sorted(part["batch_no"] * 64 + part["pos"]) == list(range(len(part)))
        if split != "train":
            merged = part.merge(samples, on="entity_id").sort_values("first_row_id")
            assert list(merged["batch_no"] * 64 + merged["pos"]) == list(range(len(part)))
    again = jobs.assign_batches(spark, sf_dir).toPandas()
    pd.testing.assert_frame_equal(b.sort_values("entity_id").reset_index(drop=True),
                                  again.sort_values("entity_id").reset_index(drop=True))


def test_item_feature_table_laws(spark, sf_dir):
    table = jobs.item_feature_table(spark, sf_dir).toPandas().set_index("id")
    vocab = jobs.item_vocabulary(spark, sf_dir).toPandas()
    v = len(vocab) - 2
    assert sorted(table.index) == list(range(v + 2))
    feats = np.stack(table.sort_index()["features"].to_numpy())
    assert not feats[0].any()
    norms = np.linalg.norm(feats[1:v + 1], axis=1)
    assert np.all((np.abs(norms - 1) < 1e-9) | (norms == 0))
    assert np.allclose(feats[v + 1], feats[1:v + 1].sum(axis=0) / v)


def test_gather_features_rows_per_sample(spark, sf_dir):
    g = jobs.gather_features(spark, sf_dir).groupBy("entity_id").count()
    s = jobs.make_item_samples(spark, sf_dir).select("entity_id", "length")
    assert g.join(s, "entity_id", "full").where(
        F.col("count").isNull() | (F.col("count") != F.col("length"))).count() == 0


def test_cluster_preview_by_brute_force(spark, sf_dir):
    groups = spark.read.parquet(f"{sf_dir}/label_groups.parquet").toPandas()
    rep = jobs.representative_text(spark, sf_dir).toPandas().set_index("preferred_label")["row_id"]
    expect = []
    for cid, part in groups.groupby("cluster_id"):
        keys = sorted(part["preferred_label"], key=lambda l: (l not in rep.index,
                                                              rep.get(l, 0), l.encode()))
        expect += [(cid, i + 1, lab, len(keys) > 10) for i, lab in enumerate(keys[:10])]
    got = sorted(tuple(r) for r in jobs.cluster_preview(spark, sf_dir).collect())
    assert got == sorted(expect)


def test_assign_nearest_cluster_by_brute_force(spark, sf_dir):
    vec = spark.read.parquet(f"{sf_dir}/label_vectors.parquet").toPandas()
    groups = spark.read.parquet(f"{sf_dir}/label_groups.parquet").toPandas()
    both = vec.merge(groups, on="preferred_label")
    centres = {c: np.mean(np.stack(p["embedding"].to_numpy()).astype(np.float64), axis=0)
               for c, p in both.groupby("cluster_id")}
    ids = sorted(centres)
    mat = np.stack([centres[c] for c in ids])
    got = jobs.assign_nearest_cluster(spark, sf_dir).toPandas().set_index("preferred_label")
    for label, emb in zip(vec["preferred_label"], vec["embedding"]):
        d = ((mat - np.asarray(emb, dtype=np.float64)) ** 2).sum(axis=1)
        assert got.loc[label, "cluster_id"] == ids[int(d.argmin())]
        assert abs(got.loc[label, "distance"] - d.min()) < 1e-9


def test_kmeans_assign_is_a_fixed_point(spark, sf_dir):
    vec = spark.read.parquet(f"{sf_dir}/label_vectors.parquet").toPandas()
    got = jobs.kmeans_assign(spark, sf_dir).toPandas().merge(vec, on="preferred_label")
    assert sorted(got["cluster_id"].unique()) == list(range(30))
    x = np.stack(got["embedding"].to_numpy()).astype(np.float64)
    labels = got["cluster_id"].to_numpy()
    means = np.stack([x[labels == c].mean(axis=0) for c in range(30)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    smallest = got.groupby("cluster_id")["preferred_label"].min().sort_index()
    assert list(smallest) == sorted(smallest, key=lambda s: s.encode())


def test_stage_counts_agree_with_their_queries(spark, sf_dir):
    got = {r["stage"]: r["value"] for r in jobs.stage_counts(spark, sf_dir).collect()}
    samples = jobs.make_text_samples(spark, sf_dir)
    assert got["labels_with_text"] == jobs.representative_text(spark, sf_dir).count()
    assert got["samples_train"] == samples.where("split = 'train'").count()
    assert got["vocabulary"] == jobs.token_vocabulary(spark, sf_dir).count()
    assert got["classes_total"] == jobs.class_domain(spark, sf_dir).count()
    assert got["entities_with_history"] == jobs.filter_min_length(spark, sf_dir).count()


def test_planted_groups_are_recovered(spark):
    rng = np.random.default_rng(0)
    centres = np.eye(8)[:4] * 10
    rows = [(f"l{g}_{i:02d}", (centres[g] + rng.normal(0, 0.1, 8)).astype(float).tolist())
            for g in range(4) for i in range(20)]
    df = spark.createDataFrame(rows, "preferred_label string, embedding array<float>")
    got = TA.kmeans_assign(df, 4, seeds=(1,)).toPandas()
    got["group"] = got["preferred_label"].str[1]
    assert got.groupby("group")["cluster_id"].nunique().max() == 1
    assert got["cluster_id"].nunique() == 4


def test_kmeans_keeps_the_best_start(spark, sf_dir):
    vectors = jobs._t(spark, sf_dir).label_vectors.select("embedding")
    seeds = (1, 2, 3)
    costs = [TA.kmeans_fits(vectors, [12], [seed])[12].summary.trainingCost for seed in seeds]
    best = TA.kmeans_sweep(vectors, range(12, 13), seeds).first()
    assert best.inertia == pytest.approx(min(costs), rel=1e-6)
    assert max(costs) > min(costs) * (1 + 1e-6)
