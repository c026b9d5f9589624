"""Small hand-built inputs with results worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F
from stepwise.functions import text as TX
from stepwise.operators import metrics as M
from stepwise.operators import samples as S
from stepwise.operators import selection as SEL
from stepwise.operators import sequences as Q
from stepwise.operators import taxonomy as TA
from stepwise.operators import vocab as V
from stepwise.sources.tables import CAREER_STEPS

T0 = datetime.datetime(2024, 1, 1)

# (row_id, person, step, label, title, description); person 3 is out of order.
HISTORY = [
    (0, 1, 0, "cook", "Cook", "Cook: Prepares meals"),
    (1, 1, 1, "chef", "Chef", "Chef: Runs the kitchen: menus"),
    (2, 1, 2, "manager", "Manager", None),
    (3, 2, 0, "analyst", "Analyst", "no prefix"),
    (4, 3, 1, "chef", "Chef", "Chef: Plans menus"),
    (5, 3, 0, "cook", "Cook", "Cook: Grills"),
    (6, 4, 0, "cook", "Cook", None),
    (7, 4, 1, None, "Pilot", "Pilot: Flies"),
]


@pytest.fixture
def steps(spark):
    rows = [(r, p, s, lab, None, t, t, None, d, "train", T0) for r, p, s, lab, t, d in HISTORY]
    return spark.createDataFrame(rows, CAREER_STEPS)


@pytest.fixture
def taxonomy(spark):
    return spark.createDataFrame([("cook", 0, T0), ("chef", 0, T0), ("manager", 1, T0),
                                  ("analyst", 1, T0)],
                                 "preferred_label string, cluster_id int, assigned_at timestamp_ntz")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_histories_and_min_length(steps):
    hist = Q.filter_min_length(Q.build_sequences(steps))
    assert as_dict(hist, "entity_id", "items") == {
        1: ["Cook", "Chef", "Manager"], 3: ["Cook", "Chef"], 4: ["Cook", "Pilot"]}


def test_entity_history_unknown_and_short(spark, steps):
    req = spark.createDataFrame([(10, 2), (11, 99), (12, 1), (13, None)],
                                "request_id long, person_id long")
    got = as_dict(Q.entity_history(req, Q.build_sequences(steps)), "request_id", "items")
    assert got == {10: [], 11: [], 12: ["Cook", "Chef", "Manager"]}


def test_segments_ignore_the_person(steps):
    seg = Q.segment_on_reset(steps)
    groups = {}
    for r in seg.collect():
        groups.setdefault(r["segment_id"], set()).add(r["row_id"])
    assert sorted(map(sorted, groups.values())) == [[0, 1, 2], [3, 4], [5], [6, 7]]


def test_item_vocabulary_and_samples(steps):
    vocab = V.item_vocabulary(steps)
    assert as_dict(vocab, "term", "id") == {"<PAD>": 0, "Analyst": 1, "Chef": 2, "Cook": 3,
                                            "Manager": 4, "Pilot": 5, "<UNK>": 6}
    samples = S.make_item_samples(steps, vocab)
    got = {r["entity_id"]: (r["input_ids"], r["target"]) for r in samples.collect()}
    assert got == {1: ([3, 2], 4), 3: ([3], 2), 4: ([3], 5)}
    padded = S.pad_to_batch_max(S.assign_batches(samples, 64, shuffle_splits=()))
    assert sorted((r["padded_ids"], r["length"]) for r in padded.collect()) == [
        ([3, 0], 1), ([3, 0], 1), ([3, 2], 2)]


def test_encode_unseen_titles(spark, steps):
    vocab = V.item_vocabulary(steps)
    req = spark.createDataFrame([(1, ["Cook", "cook", None, "Zed"]), (2, [])],
                                "request_id long, history array<string>")
    enc = {r["request_id"]: (r["input_ids"], r["n_unknown"]) for r in V.encode_items(req, vocab).collect()}
    assert enc == {1: ([3, 6, 6, 6], 3), 2: ([], 0)}
    dec = as_dict(V.decode_ids(V.encode_items(req, vocab), vocab), "request_id", "titles")
    assert dec == {1: ["Cook", "<UNK>", "<UNK>", "<UNK>"], 2: []}


def test_representative_text(steps):
    rep = as_dict(S.representative_text(S.filter_usable_rows(steps)), "preferred_label", "text")
    assert rep == {"cook": "cook cook prepares meals", "chef": "chef chef runs kitchen menus",
                   "analyst": "analyst prefix", "manager": "manager"}
    rep_none = as_dict(S.representative_text(S.filter_usable_rows(steps, null_text="None")),
                       "preferred_label", "text")
    assert rep_none["manager"] == "manager none"


def test_strip_prefix(steps):
    got = as_dict(steps.select("row_id", TX.strip_prefix("job_description_cp").alias("b")),
                  "row_id", "b")
    assert got[1] == "Runs the kitchen: menus"
    assert got[2] is None and got[3] is None and got[6] is None


def test_text_samples_vocabulary_and_encoding(steps, taxonomy):
    samples = S.make_text_samples(steps, taxonomy)
    got = {r["sample_id"]: (" ".join(r["tokens"]), r["target"]) for r in samples.collect()}
    assert got == {
        0: ("<cls> cook cook prepares meals <sep> chef chef runs the kitchen menus", 1),
        3: ("<cls> analyst no prefix", 0)}
    vocab = V.token_vocabulary(samples)
    by_id = {v: k for k, v in as_dict(vocab, "term", "id").items()}
    assert " ".join(by_id[i] for i in range(4, len(by_id))) == \
        "<cls> cook prepares meals <sep> chef runs the kitchen menus analyst no prefix"
    enc = V.encode_tokens(samples, vocab).select(
        "sample_id", TX.pad_or_truncate("ids", 6).alias("f"))
    assert as_dict(enc, "sample_id", "f") == {0: [4, 5, 5, 6, 7, 8], 3: [4, 14, 15, 16, 0, 0]}


def test_normalize_and_tokenize(spark):
    df = spark.createDataFrame([("The C++ e-learning Dev, don't!",),
                                ("C++ Dev <SEP> e-learning répétiteur",), (None,)], "t string")
    rows = df.select(TX.normalize_text("t").alias("n"), TX.tokenize("t").alias("k")).collect()
    assert rows[0]["n"] == "elearning dev dont"
    assert rows[1]["k"] == ["c", "dev", "<sep>", "e", "learning", "r", "p", "titeur"]
    assert rows[2]["n"] == "" and rows[2]["k"] == []


def test_elbow(spark):
    curve = spark.createDataFrame([(10, 100.0), (11, 60.0), (12, 30.0), (13, 25.0), (14, 22.0)],
                                  "k int, inertia double")
    rows = {r["k"]: r for r in TA.elbow_k(curve).collect()}
    assert [rows[k]["second_diff"] for k in (12, 13, 14)] == [10.0, 25.0, 2.0]
    assert [k for k, r in rows.items() if r["chosen"]] == [13]
    short = TA.elbow_k(spark.createDataFrame([(10, 5.0), (11, 4.0)], "k int, inertia double"))
    assert [r["k"] for r in short.collect() if r["chosen"] and r["at_edge"]] == [11]


def test_class_weights(spark):
    domain = spark.createDataFrame([(0, "Cluster 0", 1), (1, "Cluster 1", 1), (2, "Cluster 2", 0)],
                                   "cluster_id int, name string, n_labels long")
    counts = spark.createDataFrame([("train", 0, 3), ("train", 1, 1), ("test", 2, 5)],
                                   "split string, target int, n long")
    got = {k: round(v, 6) for k, v in as_dict(S.class_weights(domain, counts), "cluster_id", "weight").items()}
    assert got == {0: 0.444444, 1: 1.333332, 2: 1333333.333333}


def _preds(spark, pairs, batches=None, weights=None):
    rows = [(i, 0, 1, "validation", (batches or [0] * len(pairs))[i], a, p, 0.0)
            for i, (a, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, "sample_id long, config_id int, epoch int, split string, "
                                       "batch_id long, actual int, predicted int, nll double")


def test_classification_metrics(spark):
    preds = _preds(spark, [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)])
    assert M.accuracy(preds).first()["accuracy"] == 0.6
    report = {r["class_id"]: round(r["f1"], 6) for r in M.classification_report(preds, 4).collect()}
    assert report == {0: 0.8, 1: 0.5, 2: 0.0, 3: 0.0}
    assert round(M.macro_metrics(M.classification_report(preds, 4)).first()["f1"], 6) == 0.325
    assert round(M.weighted_metrics(M.classification_report(preds, 4)).first()["f1"], 6) == 0.58
    cm = M.confusion_matrix(preds, 4)
    assert cm.count() == 16 and cm.agg(F.sum("n")).first()[0] == 5


def test_weighted_loss_overall_and_by_batch(spark):
    rows = [(0, 0, 1, "v", 0, 0, 0, 1.0), (1, 0, 1, "v", 0, 1, 0, 2.0), (2, 0, 1, "v", 1, 0, 0, 4.0)]
    preds = spark.createDataFrame(rows, "sample_id long, config_id int, epoch int, split string, "
                                        "batch_id long, actual int, predicted int, nll double")
    weights = spark.createDataFrame([(0, 1.0), (1, 3.0)], "cluster_id int, weight double")
    got = M.weighted_log_loss(preds, weights).first()
    assert round(got["loss"], 6) == 2.2 and round(got["batch_loss"], 6) == 2.5


def _runs(spark, column, values):
    rows = [(7, 3, e + 1, "validation", v if column == "loss" else 1.0,
             v if column == "accuracy" else 0.0, None, T0, None) for e, v in enumerate(values)]
    rows.append(rows[1])  # a line logged twice after a restart
    return spark.createDataFrame(rows, "run_id long, config_id int, epoch int, split string, "
                                       "loss double, accuracy double, f1 double, "
                                       "logged_at timestamp_ntz, params struct<num_layers:int>")


def test_early_stop_and_best_epoch(spark):
    stop = SEL.early_stop(_runs(spark, "loss", [3.0, 2.5, 2.5, 2.6, 2.7, 2.0])).first()
    assert (stop["stop_epoch"], stop["best_epoch"], stop["best_loss"], stop["stopped_early"]) == \
        (5, 2, 2.5, True)
    best = SEL.best_epoch_by_accuracy(_runs(spark, "accuracy", [0.0, 0.2, 0.2, 0.3, 0.1])).first()
    assert (best["best_epoch"], best["n_marked"]) == (4, 2)
