"""Next-cluster model: the cluster of a history's next step from its text.

Features are token counts, each token counted twice: once plain and once
tagged with how many steps lie after it (capped), so the model sees order
without a sequence network. Every term of the train samples has a feature of
its own. A multinomial logistic regression is fitted, until it converges, with
every sample weighted by its class weight. Only the terms and the coefficient
matrix (classes x terms) are held by the driver; the samples stay distributed.
"""

from __future__ import annotations

import warnings
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.arrays import top_k
from stepwise.functions.text import SEP, serialize_history
from stepwise.models.bundle import load_bundle, save_bundle
from stepwise.models.epochs import WeightTable
from stepwise.operators import metrics as M
from stepwise.session import spread


@dataclass(frozen=True)
class ClusterConfig:
    reg_param: float = 0.01
    elastic_net: float = 0.0
    recency_cap: int = 3
    max_iter: int = 1000


def step_terms(tokens: Column | str, recency_cap: int) -> Column:
    """Plain tokens plus tokens tagged with the number of later steps (capped).

    The token list is split back into steps at '<sep>' markers in linear time
    (join, split, reverse), never by scanning prefixes."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    steps = F.reverse(F.split(F.array_join(tokens, " "), f" ?{SEP} ?"))
    tagged = F.flatten(F.transform(steps, lambda s, i: F.transform(
        F.filter(F.split(s, " "), lambda t: t != ""),
        lambda t: F.concat(t, F.lit("|"), F.least(i, F.lit(recency_cap)).cast("string")))))
    return F.concat(F.filter(tokens, lambda t: t != F.lit(SEP)), tagged)


def _with_terms(df: DataFrame, cfg: ClusterConfig) -> DataFrame:
    return df.withColumn("terms", step_terms("tokens", cfg.recency_cap))


def _label(k: int) -> Column:
    return F.col("target").cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": int(k)}})


def fit(train: DataFrame, weights: DataFrame, k: int, cfg: ClusterConfig) -> PipelineModel:
    """Fit on train samples (tokens, target) weighted by ``weights`` (cluster_id, weight)."""
    w = weights.select(F.col("cluster_id").alias("target"), F.col("weight").alias("w"))
    data = _with_terms(train.join(F.broadcast(w), "target"), cfg).select("terms", _label(k), "w")
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="features", vocabSize=2**31 - 1),
        LogisticRegression(family="multinomial", weightCol="w", regParam=cfg.reg_param,
                           elasticNetParam=cfg.elastic_net, maxIter=cfg.max_iter,
                           probabilityCol="prob", rawPredictionCol="raw"),
    ])
    model = pipeline.fit(data)
    if not progress(model, cfg)["converged"]:
        warnings.warn(f"the next-cluster model still improved after {cfg.max_iter} iterations", stacklevel=2)
    return model


def progress(model: PipelineModel, cfg: ClusterConfig) -> dict:
    """Terms and iterations of a model just fitted, and whether it converged."""
    terms, regression = model.stages
    n = regression.summary.totalIterations
    return {"n_terms": len(terms.vocabulary), "iterations": n, "converged": n < cfg.max_iter}


def _with_probs(model: PipelineModel | WeightTable, samples: DataFrame, cfg: ClusterConfig) -> DataFrame:
    scored = model.transform(_with_terms(samples, cfg))
    return scored if isinstance(model, WeightTable) else scored.withColumn("probs", vector_to_array("prob"))


def score(model: PipelineModel | WeightTable, samples: DataFrame, cfg: ClusterConfig, keep: list[str]) -> DataFrame:
    """Probabilities (array indexed by cluster id), predicted class and confidence."""
    return _with_probs(model, samples, cfg).select(*keep, "probs").select(
        *keep, (F.array_position("probs", F.array_max("probs")) - 1).cast("int").alias("predicted"),
        F.array_max("probs").alias("confidence"), "probs")


def evaluate(scored: DataFrame, weights: DataFrame, split: str) -> DataFrame:
    """Weighted loss, accuracy and F1s of scored samples of one split."""
    part = scored.where(F.col("split") == split)
    preds = part.select(
        F.lit(0).alias("config_id"), F.lit(0).alias("epoch"), "split", F.lit(0).alias("batch_id"),
        F.col("target").alias("actual"), "predicted",
        (-F.log(F.greatest(F.try_element_at("probs", F.col("target") + 1), F.lit(1e-15)))).alias("nll"))
    k = int(weights.count())
    hist = M.training_history(preds, k)
    loss = M.weighted_log_loss(preds, weights).select("split", F.col("loss").alias("weighted_loss"))
    return hist.join(loss, "split").drop("config_id", "epoch")


BUNDLE_TABLES = ["token_vocabulary", "class_names", "class_sizes"]


def save(path: str, model: PipelineModel | WeightTable, cfg: ClusterConfig, k: int, vocab: DataFrame,
         names: DataFrame, sizes: DataFrame) -> str:
    tables = {"token_vocabulary": vocab, "class_names": names, "class_sizes": sizes}
    if isinstance(model, WeightTable):
        tables["weights"] = model.weights
    return save_bundle(path, None if isinstance(model, WeightTable) else model, tables, {**asdict(cfg), "num_classes": k})


def load(spark: SparkSession, path: str):
    model, tables, config = load_bundle(spark, path, BUNDLE_TABLES)
    k = config.pop("num_classes")
    if model is None:
        model = WeightTable(spark.read.parquet(f"{path}/weights"), k)
    return model, ClusterConfig(**config), k, tables


def predict_requests(model: PipelineModel | WeightTable, cfg: ClusterConfig, k: int, requests: DataFrame,
                     names: DataFrame, default_k: int = 5) -> DataFrame:
    """Top clusters per request: rank, cluster id, curated name, confidence.

    The ranking happens inside each row; only the K-row name table is joined."""
    samples = requests.select("request_id", "top_k",
                              serialize_history("history").alias("tokens"))
    scored = _with_probs(model, spread(samples, "request_id"), cfg).select("request_id", "top_k", "probs")
    want = F.least(F.coalesce(F.col("top_k"), F.lit(default_k)), F.lit(k))
    ranked = scored.select("request_id", F.explode(top_k("probs", want)).alias("t")).select(
        "request_id", F.col("t.rank").alias("rank"), F.col("t.class_id").alias("cluster_id"),
        F.col("t.p").alias("confidence"))
    return ranked.join(F.broadcast(names.select("cluster_id", "name")), "cluster_id", "left").select(
        "request_id", "rank", "cluster_id", "name", "confidence")
