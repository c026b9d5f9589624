"""Ready-made jobs over a folder of the project's tables.

Each function takes a session and the folder holding the Parquet tables
(``career_steps.parquet``, ``label_groups.parquet``, ...) and returns the
result as a DataFrame. They compose the operators of ``stepwise.operators``
the way the next-cluster and next-item pipelines use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions import text
from stepwise.operators import features as FE
from stepwise.operators import metrics as M
from stepwise.operators import paths as PA
from stepwise.operators import profile as P
from stepwise.operators import refresh as RE
from stepwise.operators import routes as RO
from stepwise.operators import samples as S
from stepwise.operators import selection as SEL
from stepwise.operators import sequences as Q
from stepwise.operators import silhouette as SI
from stepwise.operators import similar as SM
from stepwise.operators import taxonomy as TA
from stepwise.operators import title_links as TL
from stepwise.operators import vocab as V
from stepwise.session import materialize, work_path
from stepwise.sources import csv_stage as CSV
from stepwise.sources import history_table as HT
from stepwise.sources import ingest as ING
from stepwise.sources.tables import Tables, table_path
from stepwise.streaming import scores as SC
from stepwise.streaming import steps as ST


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ------------------------------------------------------------------ profiling

def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.split_profile(_t(spark, data_dir).career_steps)


def approx_split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_split_profile(_t(spark, data_dir).career_steps)


def split_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.split_share(_t(spark, data_dir).career_steps)


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.item_frequency(_t(spark, data_dir).career_steps)


def frequency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.frequency_stats(item_frequency(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return P.top_items(item_frequency(spark, data_dir), n)


def approx_top_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return P.approx_top_titles(_t(spark, data_dir).career_steps, k)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return P.preview_rows(_t(spark, data_dir).career_steps, n)


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_items(_t(spark, data_dir).career_steps)


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.union_splits(_t(spark, data_dir).career_steps)


def history_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.history_length_profile(_t(spark, data_dir).career_steps)


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_history_quantiles(_t(spark, data_dir).career_steps)


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.history_quality_report(_t(spark, data_dir).career_steps)


def taxonomy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return P.taxonomy_coverage(t.career_steps, t.label_groups)


# ------------------------------------------------------------------ histories

def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.build_sequences(_t(spark, data_dir).career_steps)


def filter_min_length(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return Q.filter_min_length(build_sequences(spark, data_dir), n)


def split_history_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.split_history_target(build_sequences(spark, data_dir))


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.entity_history(t.prediction_requests, Q.build_sequences(t.career_steps))


def segment_on_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.segment_on_reset(_t(spark, data_dir).career_steps)


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return Q.cluster_transitions(t.career_steps, t.label_groups)


# ----------------------------------------------------------------------- text

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _t(spark, data_dir).career_steps
    return steps.select("row_id", text.normalize_text("job_description_cp").alias("text"))


def combine_text(spark: SparkSession, data_dir: str, null_text: str = "") -> DataFrame:
    steps = _t(spark, data_dir).career_steps
    return steps.select("row_id", text.combine_text("job_title_occ", "job_description_cp",
                                                    null_text).alias("text"))


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _t(spark, data_dir).career_steps
    return steps.select("row_id", text.strip_prefix("job_description_cp").alias("body"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _t(spark, data_dir).career_steps
    combined = text.combine_text("job_title_occ", "job_description_cp")
    return steps.select("row_id", text.tokenize(combined).alias("tokens"))


def serialize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    req = _t(spark, data_dir).prediction_requests
    return req.select("request_id", text.serialize_history("history").alias("tokens"),
                      F.size("history").cast("int").alias("n_steps"))


def filter_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.filter_usable_rows(_t(spark, data_dir).career_steps)


def representative_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.representative_text(filter_usable_rows(spark, data_dir))


# ------------------------------------------------------- next-cluster samples

def make_text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.make_text_samples(t.career_steps, t.label_groups)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_counts(make_text_samples(spark, data_dir))


def class_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_domain(_t(spark, data_dir).label_groups)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.class_weights(class_domain(spark, data_dir), class_counts(spark, data_dir))


def top_classes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return S.top_classes(make_text_samples(spark, data_dir), n)


def keep_top_classes(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    return S.keep_top_classes(make_text_samples(spark, data_dir), n)


def attach_target_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return S.attach_target_cluster(t.career_steps, t.label_groups)


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = make_text_samples(spark, data_dir)
    return V.token_vocabulary(samples.where(F.col("split") == "train"))


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = materialize(make_text_samples(spark, data_dir))
    vocab = V.token_vocabulary(samples.where(F.col("split") == "train"))
    return V.encode_tokens(samples, vocab)


def pad_or_truncate(spark: SparkSession, data_dir: str, length: int = 512) -> DataFrame:
    enc = encode_tokens(spark, data_dir)
    return enc.select("sample_id", "split", text.pad_or_truncate("ids", length).alias("fixed_ids"),
                      F.size("ids").cast("int").alias("n_ids"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels, samples, classes and tokens left after each stage of the
    next-cluster sample build."""
    t = _t(spark, data_dir)
    samples = materialize(S.make_text_samples(t.career_steps, t.label_groups))
    train = samples.where(F.col("split") == "train")

    def one(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(stage).alias("stage"), "value")

    parts = [
        one("labels_with_text", S.representative_text(S.filter_usable_rows(t.career_steps))),
        *[one(f"samples_{s}", samples.where(F.col("split") == s))
          for s in ("train", "validation", "test")],
        train.agg(F.countDistinct("target").alias("value")).select(
            F.lit("classes_observed").alias("stage"), "value"),
        one("classes_total", S.class_domain(t.label_groups)),
        one("vocabulary", V.token_vocabulary(train)),
        one("entities_with_history", Q.filter_min_length(Q.build_sequences(t.career_steps))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------- next-item samples

def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.item_vocabulary(_t(spark, data_dir).career_steps)


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return V.encode_items(t.prediction_requests, V.item_vocabulary(t.career_steps))


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    vocab = V.item_vocabulary(t.career_steps).cache()
    return V.decode_ids(V.encode_items(t.prediction_requests, vocab), vocab)


def make_item_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _t(spark, data_dir).career_steps
    return S.make_item_samples(steps, V.item_vocabulary(steps))


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 64,
                   seed: int = 42) -> DataFrame:
    batched = S.assign_batches(make_item_samples(spark, data_dir), batch_size, seed)
    return batched.select("entity_id", "split", "batch_no", "pos")


def pad_to_batch_max(spark: SparkSession, data_dir: str, batch_size: int = 64) -> DataFrame:
    batched = S.assign_batches(make_item_samples(spark, data_dir), batch_size, shuffle_splits=())
    return S.pad_to_batch_max(batched)


# ---------------------------------------------------------------- evaluation

def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.predictions(_t(spark, data_dir).scored_samples)


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.softmax_table(_t(spark, data_dir).scored_samples)


def argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.argmax_table(_t(spark, data_dir).scored_samples)


def top_k_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return M.top_k_predictions(_t(spark, data_dir).scored_samples, k)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy_of_scores(_t(spark, data_dir).scored_samples)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.log_loss(_preds(spark, data_dir))


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.weighted_log_loss(_preds(spark, data_dir), class_weights(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_preds(spark, data_dir))


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.macro_metrics(classification_report(spark, data_dir))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.weighted_metrics(classification_report(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_preds(spark, data_dir))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.training_history(_preds(spark, data_dir))


def evaluate_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.evaluate_test_split(_preds(spark, data_dir), class_weights(spark, data_dir))


def early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.early_stop(_t(spark, data_dir).train_runs)


def best_epoch_by_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.best_epoch_by_accuracy(_t(spark, data_dir).train_runs)


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.best_config(early_stop(spark, data_dir))



# ------------------------------------------------------------- item features

def first_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.first_description(_t(spark, data_dir).career_steps)


def _item_features(spark: SparkSession, data_dir: str) -> FE.ItemFeatures:
    steps = _t(spark, data_dir).career_steps
    return FE.ItemFeatures(steps, V.item_vocabulary(steps).persist())


def align_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _t(spark, data_dir).career_steps
    return FE.align_descriptions(V.item_vocabulary(steps), FE.first_description(steps))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_features(spark, data_dir).weights


def mean_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_features(spark, data_dir).mean_table()


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_features(spark, data_dir).table()


def gather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = _t(spark, data_dir).career_steps
    feats = FE.ItemFeatures(steps, V.item_vocabulary(steps).persist())
    samples = S.make_item_samples(steps, feats.vocab)
    return FE.gather_features(samples, feats.table())


# ------------------------------------------------------------------ taxonomy

def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.cluster_members(_t(spark, data_dir).label_groups)


def cluster_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    rep = S.representative_text(S.filter_usable_rows(t.career_steps))
    return TA.cluster_preview(t.label_groups, rep)


def write_cluster_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the report text file (to ``out_path`` or a fresh folder below the
    checkpoint root) and returns its lines."""
    lines = TA.cluster_report_lines(_t(spark, data_dir).label_groups)
    TA.write_cluster_report(lines, out_path or work_path(spark, "cluster_report", unique=True))
    return lines


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return TA.name_clusters(t.cluster_notes, S.class_domain(t.label_groups))


def assign_nearest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return TA.assign_nearest_cluster(t.label_vectors, t.label_groups)


def elbow_k(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return TA.elbow_k(TA.modulo_inertia_curve(t.label_vectors, t.label_groups))


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.kmeans_sweep(_t(spark, data_dir).label_vectors)


def kmeans_assign(spark: SparkSession, data_dir: str, k: int = 30,
                  out_path: str | None = None) -> DataFrame:
    """Clusters the label vectors, writes the label-to-cluster table and returns it."""
    assigned = TA.kmeans_assign(_t(spark, data_dir).label_vectors, k)
    path = out_path or work_path(spark, "label_clusters", unique=True)
    assigned.write.parquet(path)
    return spark.read.parquet(path)



# ------------------------------------------------------------ sources, sinks

def ingest_career_steps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or work_path(spark, "ingest", unique=True)
    return ING.ingest_career_steps(spark, table_path(data_dir, "career_steps"),
                                   f"{base}/steps", f"{base}/quarantine")


def stage_splits_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or work_path(spark, "staged_csv", unique=True)
    CSV.write_splits_csv(_t(spark, data_dir).career_steps, path)
    return CSV.read_splits_csv(spark, path)


def dedupe_career_steps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = out_dir or work_path(spark, "dedupe", unique=True)
    return HT.write_deduplicated(_t(spark, data_dir).career_steps, path)


def upsert_career_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the step table into a current-history table, then merge the same
    delivery again; the second merge changes nothing."""
    table = HT.HistoryTable(spark, out_dir or work_path(spark, "history", unique=True))
    steps = _t(spark, data_dir).career_steps
    table.merge(steps)
    table.merge(steps)
    return table.current()


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", name, unique=True)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "item_frequency")
    return ST.stream_item_frequency(spark, table_path(data_dir, "career_steps"), sink, ckpt)


def stream_career_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "career_steps")
    return ST.stream_career_steps(spark, table_path(data_dir, "career_steps"), sink, ckpt)


def stream_career_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "career_sequences")
    return ST.stream_career_sequences(spark, table_path(data_dir, "career_steps"), sink, ckpt)


def stream_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "training_history")
    return SC.stream_training_history(spark, table_path(data_dir, "scored_samples"), sink, ckpt)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from stepwise.plans.training import cluster_bundle
    sink, ckpt = _stream_dirs(spark, "request_scores")
    return SC.score_request_stream(spark, table_path(data_dir, "prediction_requests"),
                                   cluster_bundle(spark, data_dir), sink, ckpt)


# ---------------------------------------------------- careers and occupations

def frequent_career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of clusters that many people follow, detours allowed."""
    t = _t(spark, data_dir)
    return PA.frequent_career_paths(t.career_steps, t.label_groups)


def link_titles_to_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title as typed with the occupation that it names."""
    t = _t(spark, data_dir)
    return TL.link_titles(TL.typed_titles(t.career_steps, t.prediction_requests), t.occupations)


def taxonomy_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every label sits in its curated cluster."""
    t = _t(spark, data_dir)
    return SI.silhouettes(t.label_vectors, t.label_groups)


def career_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely way from every occupation to every other."""
    return RO.career_routes(_t(spark, data_dir).career_steps)


def similar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request the people with the most similar earlier careers."""
    return SM.similar_careers(_t(spark, data_dir).prediction_requests, split_history_target(spark, data_dir))


def refresh_taxonomy(spark: SparkSession, data_dir: str, k: int = 30, out_path: str | None = None) -> DataFrame:
    """Clusters the labels anew, keeps curated ids and names where clusters
    correspond, writes the label-to-cluster table to a new folder and returns it."""
    t = _t(spark, data_dir)
    assigned = materialize(TA.kmeans_assign(t.label_vectors, k))
    path = out_path or work_path(spark, "refreshed_taxonomy", unique=True)
    RE.keep_curated_ids(assigned, t.label_groups, name_clusters(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
