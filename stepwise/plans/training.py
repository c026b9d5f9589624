"""Training, tuning and scoring jobs for the two next-step models.

Trained models are saved as bundles below the checkpoint root; scoring jobs
load a bundle, so a model trained once serves every later scoring run.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.models import encoders as EN
from stepwise.models import epochs as EP
from stepwise.models import next_cluster as NC
from stepwise.models import next_item as NI
from stepwise.operators import features as FE
from stepwise.operators import metrics as M
from stepwise.operators import samples as S
from stepwise.operators import taxonomy as TA
from stepwise.operators import vocab as V
from stepwise.session import materialize, work_path
from stepwise.sources.tables import Tables

#: Bundles trained in this process, by data folder, job and configuration.
_BUNDLES: dict[tuple[str, str, str], str] = {}

DEFAULT_GRID = [EP.EpochConfig(*values) for values in product((6.0, 18.0), (32, 64), (0.0, 0.3), (0.0, 0.001))]


class ClusterData:
    """Samples, class weights and names of the next-cluster job."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 steps: DataFrame | None = None, label_groups: DataFrame | None = None,
                 notes: DataFrame | None = None):
        if data_dir is not None:
            t = Tables(spark, data_dir)
            steps, label_groups, notes = t.career_steps, t.label_groups, t.cluster_notes
        # Materialized once in the checkpoint folder: every fit and score below
        # reads them back instead of re-running (and re-planning) the build.
        self.samples = materialize(S.make_text_samples(steps, label_groups))
        self.domain = materialize(S.class_domain(label_groups))
        self.k = self.domain.count()
        self.counts = materialize(S.class_counts(self.samples))
        self.weights = materialize(S.class_weights(self.domain, self.counts))
        self.names = TA.name_clusters(notes, self.domain)
        self.train = self.samples.where(F.col("split") == "train")
        self.held_out = self.samples.where(F.col("split").isin("validation", "test"))


def _train_cluster(spark: SparkSession, data: ClusterData, cfg: NC.ClusterConfig, path: str):
    model = NC.fit(data.train, data.weights, data.k, cfg)
    vocab = V.token_vocabulary(data.train)
    NC.save(path, model, cfg, data.k, vocab, data.names, data.counts)
    return model


def cluster_bundle(spark: SparkSession, data_dir: str, cfg: NC.ClusterConfig | None = None) -> str:
    """Path of a next-cluster bundle trained on ``data_dir`` (trained on first use)."""
    cfg = cfg or NC.ClusterConfig()
    key = (data_dir, "cluster", repr(cfg))
    if key not in _BUNDLES:
        data = ClusterData(spark, data_dir)
        path = work_path(spark, "bundles", "next_cluster", unique=True)
        _train_cluster(spark, data, cfg, path)
        _BUNDLES[key] = path
    return _BUNDLES[key]


def fit_next_cluster(spark: SparkSession, data_dir: str,
                     cfg: NC.ClusterConfig | None = None) -> DataFrame:
    """Train (class-weighted) on train samples, save the bundle, score
    validation and test samples."""
    cfg = cfg or NC.ClusterConfig()
    data = ClusterData(spark, data_dir)
    path = work_path(spark, "bundles", "next_cluster", unique=True)
    model = _train_cluster(spark, data, cfg, path)
    _BUNDLES[(data_dir, "cluster", repr(cfg))] = path
    return NC.score(model, data.held_out, cfg, ["sample_id", "split"])


class ClusterTuning:
    """All configurations of the next-cluster model, trained side by side on
    the train samples, each until its validation loss has stopped falling. The
    one with the lowest loss at its best epoch is saved as a bundle."""

    def __init__(self, spark: SparkSession, data: ClusterData, grid: list[EP.EpochConfig] | None = None):
        self.data, self.grid = data, grid or DEFAULT_GRID
        self.config, self.bundle, self.model = NC.ClusterConfig(), None, None
        importance = data.weights.select(F.col("cluster_id").alias("target"), F.col("weight").alias("importance"))
        samples = data.samples.where(F.col("split") != "test").join(F.broadcast(importance), "target").withColumn(
            "terms", NC.step_terms("tokens", self.config.recency_cap))
        folder = work_path(spark, "tuning", unique=True)
        self.log = EP.train(samples, data.k, self.grid, folder)
        self.best = EP.best_epoch(self.log)
        if self.best:
            chosen = EP.epoch_weights(spark, folder, self.best["epoch"], data.k).where(
                F.col("config_id") == self.best["config_id"])
            path = work_path(spark, "bundles", "next_cluster", unique=True)
            self.bundle = NC.save(path, EP.WeightTable(chosen, data.k), self.config, data.k,
                                  V.token_vocabulary(data.train), data.names, data.counts)
            self.model = NC.load(spark, path)[0]

    def test(self) -> DataFrame:
        """Scored test samples of the chosen configuration, the only one that sees them."""
        return NC.score(self.model, self.data.samples.where(F.col("split") == "test"), self.config,
                        ["sample_id", "split", "target"])


def grid_search(spark: SparkSession, data_dir: str, grid: list[EP.EpochConfig] | None = None) -> DataFrame:
    """One row per configuration: its settings, the epochs it ran, the best one
    by weighted validation loss, and for the chosen configuration the test
    figures and the path of the saved bundle."""
    tuning = ClusterTuning(spark, ClusterData(spark, data_dir), grid)
    test = tuning.best and NC.evaluate(materialize(tuning.test()), tuning.data.weights, "test").first()
    rows = []
    for i, config in enumerate(tuning.grid):
        epochs = [e for e in tuning.log if e["config_id"] == i]
        best = EP.best_epoch(epochs) or {}
        chosen = bool(tuning.best) and tuning.best["config_id"] == i
        rows.append((i, *asdict(config).values(), len(epochs), best.get("epoch"), best.get("val_loss"),
                     best.get("val_accuracy"), chosen, test["weighted_loss"] if chosen and test else None,
                     test["accuracy"] if chosen and test else None, tuning.bundle if chosen else None))
    return spark.createDataFrame(
        rows, "config_id int, learning_rate double, batch_size int, dropout double, decay double, epochs int, "
              "best_epoch int, val_loss double, val_accuracy double, chosen boolean, test_loss double, "
              "test_accuracy double, bundle string")


def train_next_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole next-cluster job: samples, weights, vocabulary, tuning on
    validation, one test of the winner, and a saved self-contained bundle."""
    return grid_search(spark, data_dir)


def next_cluster_test_report(spark: SparkSession, data_dir: str,
                             grid: list[EP.EpochConfig] | None = None) -> DataFrame:
    """Tune the next-cluster model, test the winner once and report precision,
    recall, F1 and all confusions for every class, also without test samples."""
    data = ClusterData(spark, data_dir)
    tuning = ClusterTuning(spark, data, grid)
    return M.confusion_report(materialize(tuning.test()), data.domain, data.k)


def predict_next_cluster(spark: SparkSession, data_dir: str, bundle: str | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Score every request with the model of ``fit_next_cluster`` (or the given
    bundle), write the top clusters as a table and return it."""
    path = bundle or cluster_bundle(spark, data_dir)
    model, cfg, k, tables = NC.load(spark, path)
    requests = Tables(spark, data_dir).prediction_requests
    target = out_path or work_path(spark, "predictions", "next_cluster", unique=True)
    NC.predict_requests(model, cfg, k, requests, tables["class_names"]).write.parquet(target)
    return spark.read.parquet(target)


def score_sequences(spark: SparkSession, data_dir: str, bundle: str | None = None) -> DataFrame:
    """Score vectors (class probabilities) of the saved next-cluster model for
    every text sample of every split."""
    path = bundle or cluster_bundle(spark, data_dir)
    model, cfg, k, _ = NC.load(spark, path)
    t = Tables(spark, data_dir)
    samples = S.make_text_samples(t.career_steps, t.label_groups)
    return NC.score(model, samples, cfg, ["sample_id", "split"]).select(
        "sample_id", "split", F.col("probs").alias("scores"))


# ------------------------------------------------------------------ next item

class ItemData:
    """Vocabulary, features, samples with their contexts, and counts of the next-item job."""

    def __init__(self, spark: SparkSession, data_dir: str | None, cfg: NI.ItemConfig,
                 steps: DataFrame | None = None):
        if data_dir is not None:
            steps = Tables(spark, data_dir).career_steps
        # Checkpointed tables: later steps read them back with short plans.
        self.vocab = materialize(V.item_vocabulary(steps))
        self.table = materialize(FE.ItemFeatures(steps, self.vocab).table())
        self.groups = NI.fit_groups(self.table, cfg)
        samples = materialize(S.make_item_samples(steps, self.vocab))
        self.samples = materialize(NI.add_context(samples, self.table, self.groups).select(
            "entity_id", "split", "target", *NI.CONTEXT))
        self.train = self.samples.where(F.col("split") == "train")
        self.held_out = self.samples.where(F.col("split").isin("validation", "test"))
        self.counts = {name: materialize(t) for name, t in NI.count_targets(self.train, self.vocab).items()}


def _train_item(spark: SparkSession, data: ItemData, cfg: NI.ItemConfig) -> tuple[tuple, DataFrame]:
    """Fit the strengths and judge every epoch on validation samples. Returns
    the strengths of the most accurate epoch (ties to the lower loss, then the
    earlier epoch) and the log of all epochs."""
    log = NI.fit_strengths(data.train, data.counts, cfg.epochs)
    epochs = spark.createDataFrame(log, f"{NI.STRENGTHS}, train_loss double")
    judged = materialize(epochs.join(NI.judge_epochs(
        data.samples.where(F.col("split") == "validation"), data.counts, epochs.drop("train_loss")), "epoch", "left"))
    best = judged.orderBy(F.desc_nulls_last("val_accuracy"), F.asc_nulls_last("val_loss"), "epoch").first()
    return ((best.epoch, best.last_strength, best.group_strength),
            judged.withColumn("kept", F.col("epoch") == best.epoch))


def item_bundle(spark: SparkSession, data_dir: str, cfg: NI.ItemConfig | None = None) -> str:
    """Path of a next-item bundle trained on ``data_dir`` (trained on first use)."""
    cfg = cfg or NI.ItemConfig()
    key = (data_dir, "item", repr(cfg))
    if key not in _BUNDLES:
        _fit_item(spark, data_dir, cfg)
    return _BUNDLES[key]


def _fit_item(spark: SparkSession, data_dir: str, cfg: NI.ItemConfig):
    data = ItemData(spark, data_dir, cfg)
    best, log = _train_item(spark, data, cfg)
    path = work_path(spark, "bundles", "next_item", unique=True)
    NI.save(path, data.groups, cfg, {"strengths": best}, data.vocab, data.table, data.counts)
    _BUNDLES[(data_dir, "item", repr(cfg))] = path
    return data, best, log


def fit_next_item(spark: SparkSession, data_dir: str, cfg: NI.ItemConfig | None = None) -> DataFrame:
    """Train on train samples, keep the epoch with the best validation accuracy,
    save the bundle, and score validation and test samples."""
    data, best, _ = _fit_item(spark, data_dir, cfg or NI.ItemConfig())
    return NI.predict(data.held_out, data.counts, spark.createDataFrame([best], NI.STRENGTHS),
                      ["entity_id", "split"]).drop("epoch")


def train_next_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole next-item job; returns the log of its epochs."""
    return _fit_item(spark, data_dir, NI.ItemConfig())[2]


def next_title_training_log(spark: SparkSession, data_dir: str, cfg: NI.ItemConfig | None = None,
                            out_path: str | None = None) -> DataFrame:
    """Train the next-title model and report every epoch: losses of the known
    titles, accuracies, and precision, recall and F1 weighted by the titles'
    numbers of validation samples. An epoch whose validation accuracy beats all
    earlier ones is marked, and its model saved as a bundle in ``epoch_<n>``
    below ``out_path``."""
    cfg = cfg or NI.ItemConfig()
    data = ItemData(spark, data_dir, cfg)
    _, judged = _train_item(spark, data, cfg)
    trained = NI.judge_epochs(data.train, data.counts, judged.select("epoch", "last_strength", "group_strength")).select(
        "epoch", F.col("val_accuracy").alias("train_accuracy"))
    sizes = {r["split"]: r["count"] for r in data.samples.groupBy("split").count().collect()}
    log = judged.join(trained, "epoch", "left").orderBy("epoch").collect()          # one row for each epoch
    path = out_path or work_path(spark, "bundles", "next_item_epochs", unique=True)
    rows, best = [], 0.0
    for e in log:
        saved = (e["val_accuracy"] or 0.0) > best
        if saved:
            best = e["val_accuracy"]
            strengths = e["epoch"], e["last_strength"], e["group_strength"]
            NI.save(f"{path}/epoch_{e['epoch']}", data.groups, cfg, {"strengths": strengths},
                    data.vocab, data.table, data.counts)
        rows.append((e["epoch"], sizes.get("train", 0), sizes.get("validation", 0), e["train_loss"], e["train_accuracy"],
                     e["val_loss"], e["val_accuracy"], e["val_precision"], e["val_recall"], e["val_f1"], saved))
    return spark.createDataFrame(
        rows, "epoch int, n_train long, n_validation long, train_loss double, train_accuracy double, val_loss double, "
              "val_accuracy double, val_precision double, val_recall double, val_f1 double, saved boolean")


def predict_next_item(spark: SparkSession, data_dir: str, bundle: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Load the saved next-item bundle, score every request, write and return the top k."""
    path = bundle or item_bundle(spark, data_dir)
    groups, tables, config = NI.load(spark, path)
    requests = Tables(spark, data_dir).prediction_requests
    encoded = V.encode_items(requests, tables["item_vocabulary"]).join(
        requests.select("request_id", "top_k"), "request_id")
    placed = NI.add_context(encoded, tables["feature_table"], groups, key="request_id")
    strengths = spark.createDataFrame([tuple(config["strengths"])], NI.STRENGTHS)
    target = out_path or work_path(spark, "predictions", "next_item", unique=True)
    NI.predict_top_k(materialize(placed.select("request_id", "top_k", *NI.CONTEXT)), tables, strengths) \
      .write.parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ taxonomy

def embed_text(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Vectors of each label's representative text (pluggable encoder)."""
    steps = Tables(spark, data_dir).career_steps
    rep = S.first_usable_text(steps)
    return EN.embed_text(rep, encoder=encoder).select("preferred_label", "embedding")


def build_taxonomy(spark: SparkSession, data_dir: str, k_values: range = range(10, 34),
                   encoder=None, out_path: str | None = None, seeds: Iterable[int] = TA.STARTS) -> DataFrame:
    """Representative texts -> vectors -> K by the elbow rule -> label clusters,
    each K by the best of ``seeds`` K-means starts."""
    vectors = materialize(embed_text(spark, data_dir, encoder))
    models = TA.kmeans_fits(vectors.select("embedding"), k_values, seeds)
    k = int(TA.elbow_k(TA.inertia_curve(spark, models)).where("chosen").first()["k"])
    assigned = TA.assign_clusters(vectors, models[k])
    path = out_path or work_path(spark, "taxonomy", unique=True)
    assigned.write.parquet(path)
    return spark.read.parquet(path).withColumn("k", F.lit(k))
