"""Next-step models on planted data: they must learn what order decides."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from stepwise.models import next_cluster as NC
from stepwise.plans import jobs
from stepwise.plans import training as TR
from stepwise.sources.tables import CAREER_STEPS

T0 = datetime.datetime(2024, 1, 1)
ITEMS = [f"item{c}" for c in "abcdefgh"]


def planted_steps(spark, copies=3):
    """Histories [a, b, target] for every ordered pair a != b; the target is a
    fixed function of b alone, so [a, b] and [b, a] end differently."""
    rows, row_id, person = [], 0, 0
    splits = ["train", "train", "validation", "test"]
    for rep in range(copies + 1):
        for a, b in itertools.permutations(range(len(ITEMS)), 2):
            person += 1
            target = (b + 1) % len(ITEMS)
            for step, i in enumerate((a, b, target)):
                t = ITEMS[i]
                rows.append((row_id, person, step, t, None, t, t, None, f"{t}: work as {t}",
                             splits[rep % 4], T0))
                row_id += 1
    return spark.createDataFrame(rows, CAREER_STEPS)


@pytest.fixture(scope="module")
def cluster_data(spark):
    steps = planted_steps(spark)
    groups = spark.createDataFrame([(t, i, T0) for i, t in enumerate(ITEMS)],
                                   "preferred_label string, cluster_id int, assigned_at timestamp_ntz")
    notes = spark.createDataFrame([(1, "Header"), (2, "0 First group ")], "line_no int, line string")
    return TR.ClusterData(spark, steps=steps, label_groups=groups, notes=notes)


def accuracy(df, truth_col="target"):
    return df.agg(F.avg((F.col("predicted") == F.col(truth_col)).cast("double"))).first()[0]


def test_next_cluster_learns_order(cluster_data):
    cfg = NC.ClusterConfig(reg_param=0.001, max_iter=100)
    model = NC.fit(cluster_data.train, cluster_data.weights, cluster_data.k, cfg)
    scored = NC.score(model, cluster_data.held_out, cfg, ["sample_id", "split", "target"])
    assert accuracy(scored) > 0.9
    sums = scored.select(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-6 for r in sums)
    assert {len(r["probs"]) for r in scored.select("probs").collect()} == {cluster_data.k}


def test_next_cluster_fits_until_it_converges_with_a_feature_for_every_term(cluster_data):
    cfg = NC.ClusterConfig(reg_param=1e-6)
    model = NC.fit(cluster_data.train, cluster_data.weights, cluster_data.k, cfg)
    terms = cluster_data.train.select(F.explode(NC.step_terms("tokens", cfg.recency_cap))).distinct().count()
    progress = NC.progress(model, cfg)
    assert progress["converged"] and progress["n_terms"] == terms


def test_next_cluster_bundle_round_trip_and_request_laws(spark, cluster_data, scratch):
    cfg = NC.ClusterConfig(max_iter=30)
    model = NC.fit(cluster_data.train, cluster_data.weights, cluster_data.k, cfg)
    path = NC.save(f"{scratch}/bundle", model, cfg, cluster_data.k, cluster_data.samples.limit(1),
                   cluster_data.names, cluster_data.counts)
    loaded, cfg2, k, tables = NC.load(spark, path)
    assert cfg2 == cfg and k == cluster_data.k
    reqs = spark.createDataFrame(
        [(1, ["itemA", "itemB"], None), (2, ["  ITEMA!! ", "itemb"], None), (3, [], 3),
         (4, [None, "itemc"], 0), (5, ["itemd"], 100)],
        "request_id long, history array<string>, top_k int")
    out = NC.predict_requests(loaded, cfg2, k, reqs, tables["class_names"]).toPandas()
    sizes = out.groupby("request_id").size().to_dict()
    assert sizes == {1: 5, 2: 5, 3: 3, 5: k}
    for _, part in out.groupby("request_id"):
        conf = part.sort_values("rank")["confidence"].tolist()
        assert all(c > 0 for c in conf) and conf == sorted(conf, reverse=True) and sum(conf) <= 1 + 1e-9
    one = out[out.request_id == 1].sort_values("rank")[["cluster_id", "confidence"]].values.tolist()
    two = out[out.request_id == 2].sort_values("rank")[["cluster_id", "confidence"]].values.tolist()
    assert one == two
    assert set(out[out.cluster_id == 0]["name"]) <= {"First group"}


def test_next_item_requests_follow_the_laws(spark, sf_dir):
    """Default settings on the given tables, from a saved and reloaded bundle."""
    scored = TR.fit_next_item(spark, sf_dir).toPandas()
    samples = jobs.make_item_samples(spark, sf_dir).toPandas()
    truth = scored.merge(samples[["entity_id", "target"]], on="entity_id")
    test = truth[truth.split == "test"]
    common = samples[samples.split == "train"].target.value_counts().index[0]
    assert len(scored) == (samples.split != "train").sum()
    assert (test.predicted == test.target).mean() >= (test.target == common).mean()

    out = TR.predict_next_item(spark, sf_dir).toPandas().sort_values(["request_id", "rank"])
    requests = spark.read.parquet(f"{sf_dir}/prediction_requests.parquet").toPandas()
    terms = {r.term for r in jobs.item_vocabulary(spark, sf_dir).collect()} - {"<PAD>", "<UNK>"}
    k = requests.set_index("request_id").top_k.fillna(3).clip(upper=len(terms))
    assert out.groupby("request_id").size().to_dict() == k[k > 0].astype(int).to_dict()
    assert set(out.title) <= terms and (out.confidence > 0).all()
    groups = out.groupby("request_id")
    assert (groups.confidence.sum() <= 1 + 1e-9).all() and (groups.confidence.diff().dropna() <= 0).all()
    assert groups.title.agg(lambda t: tuple(t[:3])).nunique() > 5        # the history matters
    again = TR.predict_next_item(spark, sf_dir).toPandas().sort_values(["request_id", "rank"])
    assert again.values.tolist() == out.values.tolist()
