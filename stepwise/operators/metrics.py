"""Evaluation of scored samples: probabilities, predictions and metrics.

Every metric starts from the confusion cells of a (config, epoch, split)
group: one aggregation that shrinks the scored rows to at most K x K counts
per group. Per-class reports, macro and weighted means are then computed on
that small table, so the cost of a report is one pass over the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.arrays import argmax, nll, softmax, top_k
from stepwise.operators.samples import CLASS_WEIGHTS_SQL

GROUP = ["config_id", "epoch", "split"]
SAMPLE_KEY = ["sample_id", "config_id", "epoch", "split"]
NUM_CLASSES = 30


def clean_scores(scored: DataFrame) -> DataFrame:
    """Scored rows with exact repeats once and failed (null-logit) rows out.

    Repeats share their key, so deduplicating on the key keeps one copy."""
    return scored.where(F.col("logits").isNotNull()).dropDuplicates(SAMPLE_KEY)


def predictions(scored: DataFrame) -> DataFrame:
    """Per scored sample: predicted class, correctness and its loss. Repeats go
    after the scores are reduced to these, so only narrow rows are grouped."""
    return scored.where(F.col("logits").isNotNull()).select(
        *SAMPLE_KEY, "batch_id", "actual", argmax("logits").alias("predicted"),
        nll("logits", "actual").alias("nll")).dropDuplicates(SAMPLE_KEY)


def softmax_table(scored: DataFrame) -> DataFrame:
    return clean_scores(scored).select(*SAMPLE_KEY, softmax("logits").alias("probs"))


def argmax_table(scored: DataFrame) -> DataFrame:
    p = predictions(scored)
    return p.select(*SAMPLE_KEY, "predicted", (F.col("predicted") == F.col("actual")).alias("correct"))


def top_k_predictions(scored: DataFrame, k: int = 5) -> DataFrame:
    probs = softmax_table(scored)
    return probs.select(*SAMPLE_KEY, F.explode(top_k("probs", k)).alias("t")).select(
        *SAMPLE_KEY, F.col("t.rank").alias("rank"), F.col("t.class_id").alias("class_id"),
        F.col("t.p").alias("probability"))


def accuracy(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("predicted") == F.col("actual"), 1)).alias("correct")).withColumn(
        "accuracy", F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n")), F.lit(0.0)))


def accuracy_of_scores(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """``accuracy`` with a row of n = 0 for groups of which every score failed."""
    predicted = F.when(F.col("logits").isNotNull(), argmax("logits"))
    samples = (scored.select(*SAMPLE_KEY, "actual", predicted.alias("predicted"))
               .groupBy(*SAMPLE_KEY).agg(F.max("predicted").alias("predicted"), F.max("actual").alias("actual")))
    return samples.groupBy(*group).agg(
        F.count("predicted").alias("n"),
        F.count(F.when(F.col("predicted") == F.col("actual"), 1)).alias("correct")).withColumn(
        "accuracy", F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n")), F.lit(0.0)))


def log_loss(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return preds.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg("nll").alias("loss"))


def weighted_log_loss(preds: DataFrame, weights: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """sum(w * nll) / sum(w) per group, and the same ratio per evaluation batch
    averaged over batches by their sample counts. ``weights`` is a small
    (cluster_id, weight) table with one row per class."""
    w = weights.select(F.col("cluster_id").alias("actual"), F.col("weight").alias("w"))
    joined = preds.join(F.broadcast(w), "actual")
    overall = joined.groupBy(*group).agg(
        (F.sum(F.col("w") * F.col("nll")) / F.sum("w")).alias("loss"))
    per_batch = joined.groupBy(*group, "batch_id").agg(
        (F.sum(F.col("w") * F.col("nll")) / F.sum("w")).alias("bl"),
        F.count(F.lit(1)).alias("bn"))
    batches = per_batch.groupBy(*group).agg(
        (F.sum(F.col("bl") * F.col("bn")) / F.sum("bn")).alias("batch_loss"))
    return overall.join(batches, group)


def confusion_cells(preds: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Observed (actual, predicted) counts per group: the small table every
    classification metric is derived from."""
    return preds.groupBy(*group, "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def _class_grid(groups: DataFrame, k: int, name: str = "class_id") -> DataFrame:
    return groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias(name))


def confusion_matrix(preds: DataFrame, k: int = NUM_CLASSES, group: list[str] = GROUP) -> DataFrame:
    """K x K counts per group, zero cells included (generated per group, not
    by a join of all pairs)."""
    cells = confusion_cells(preds, group)
    groups = cells.select(*group).distinct()
    grid = _class_grid(_class_grid(groups, k, "actual"), k, "predicted")
    return grid.join(cells, [*group, "actual", "predicted"], "left").select(
        *group, F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def classification_report(preds: DataFrame, k: int = NUM_CLASSES,
                          group: list[str] = GROUP) -> DataFrame:
    """Precision, recall, F1 and support for every class 0..K-1 per group;
    0 wherever a denominator is 0."""
    return report_from_cells(confusion_cells(preds, group), k, group)


def confusion_report(scored: DataFrame, domain: DataFrame, k: int) -> DataFrame:
    """One row for every class of ``domain`` (cluster_id 0..k-1, name) from rows
    with ``target`` and ``predicted``: support, number of predictions, precision,
    recall, F1 (each 0 where its denominator is 0) and ``confusion``, how many
    samples of the class were predicted as each of the k classes."""
    cells = scored.groupBy("target", "predicted").agg(F.count(F.lit(1)).alias("n"))
    own = cells.groupBy(F.col("target").alias("cluster_id")).agg(
        F.sum("n").alias("support"), F.map_from_entries(F.collect_list(F.struct("predicted", "n"))).alias("cells"))
    predicted = cells.groupBy(F.col("predicted").alias("cluster_id")).agg(F.sum("n").alias("n_predicted"))
    table = domain.join(own, "cluster_id", "left").join(predicted, "cluster_id", "left").select(
        "cluster_id", "name", F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("n_predicted", F.lit(0)).alias("n_predicted"),
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda p: F.coalesce(F.col("cells")[p], F.lit(0))).alias("confusion"))
    right = F.col("confusion")[F.col("cluster_id")]

    def share(part, whole):
        return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))

    rated = table.withColumn("precision", share(right, F.col("n_predicted"))).withColumn("recall", share(right, F.col("support")))
    p, r = F.col("precision"), F.col("recall")
    return rated.select("cluster_id", "name", "support", "n_predicted", "precision", "recall",
                        share(2 * p * r, p + r).alias("f1"), "confusion")


def report_from_cells(cells: DataFrame, k: int = NUM_CLASSES, group: list[str] = GROUP) -> DataFrame:
    """The per-class report computed from (group, actual, predicted, n) cells."""
    tp = cells.where(F.col("actual") == F.col("predicted")).groupBy(
        *group, F.col("actual").alias("class_id")).agg(F.sum("n").alias("tp"))
    support = cells.groupBy(*group, F.col("actual").alias("class_id")).agg(
        F.sum("n").alias("support"))
    predicted = cells.groupBy(*group, F.col("predicted").alias("class_id")).agg(
        F.sum("n").alias("n_pred"))
    groups = cells.select(*group).distinct()
    grid = _class_grid(groups, k)
    key = [*group, "class_id"]
    joined = (grid.join(tp, key, "left").join(support, key, "left").join(predicted, key, "left")
                  .fillna(0, subset=["tp", "support", "n_pred"]))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    scored = joined.select(*group, F.col("class_id").cast("int"), precision.alias("precision"),
                           recall.alias("recall"), F.col("support").cast("long"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return scored.select(*group, "class_id", "precision", "recall", f1.alias("f1"), "support")


def history_from_cells(cells: DataFrame, k: int = NUM_CLASSES, group: list[str] = GROUP) -> DataFrame:
    """training_history from cells that also carry ``nll`` (the summed loss of
    the cell's samples), so partial cells of many batches can be summed first."""
    report = report_from_cells(cells, k, group)
    f1s = report.groupBy(*group).agg(
        F.avg("f1").alias("macro_f1"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")),
                                F.sum("support").cast("double")), F.lit(0.0)).alias("weighted_f1"))
    base = cells.groupBy(*group).agg(
        F.sum("n").alias("n"), (F.sum("nll") / F.sum("n")).alias("loss"),
        (F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
         / F.sum("n")).alias("accuracy"))
    return base.join(f1s, group).select(*group, "n", "loss", "accuracy", "macro_f1", "weighted_f1")


def macro_metrics(report: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return report.groupBy(*group).agg(F.avg("precision").alias("precision"),
                                      F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))


def weighted_metrics(report: DataFrame, group: list[str] = GROUP) -> DataFrame:
    def wavg(c):
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")),
                                       F.sum("support").cast("double")), F.lit(0.0)).alias(c)
    return report.groupBy(*group).agg(wavg("precision"), wavg("recall"), wavg("f1"))


def training_history(preds: DataFrame, k: int = NUM_CLASSES, group: list[str] = GROUP) -> DataFrame:
    """Loss, accuracy, macro and weighted F1 per group."""
    report = classification_report(preds, k, group)
    f1s = report.groupBy(*group).agg(
        F.avg("f1").alias("macro_f1"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")),
                                F.sum("support").cast("double")), F.lit(0.0)).alias("weighted_f1"))
    base = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("nll").alias("loss"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"))
    return base.join(f1s, group).select(*group, "n", "loss", "accuracy", "macro_f1", "weighted_f1")


def evaluate_test_split(preds: DataFrame, weights: DataFrame, k: int = NUM_CLASSES) -> DataFrame:
    """Per config: test n, accuracy, weighted loss, macro and weighted F1 over
    all its test epochs, plus the best validation loss; ``chosen`` marks the
    config with the lowest best validation loss (ties to the smaller id)."""
    test = preds.where(F.col("split") == "test")
    g = ["config_id"]
    acc = accuracy(test, g)
    loss = weighted_log_loss(test, weights, g).select("config_id", "loss")
    report = classification_report(test, k, g)
    f1 = report.groupBy("config_id").agg(
        F.avg("f1").alias("macro_f1"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")),
                                F.sum("support").cast("double")), F.lit(0.0)).alias("weighted_f1"))
    val = weighted_log_loss(preds.where(F.col("split") == "validation"), weights) \
        .groupBy("config_id").agg(F.min("loss").alias("best_val_loss"))
    out = (acc.join(loss, g, "left").join(f1, g, "left").join(val, g, "left"))
    best = Window.orderBy(F.col("best_val_loss").asc_nulls_last(), "config_id")
    return out.select("config_id", "n", "accuracy", "loss", "macro_f1", "weighted_f1",
                      "best_val_loss",
                      (F.row_number().over(best) == 1).alias("chosen"))


# Reference SQL (DuckDB dialect) over views named after the tables.

CLEAN_SCORES_SQL = """
SELECT DISTINCT ON (sample_id, config_id, epoch, split) *
FROM scored_samples WHERE logits IS NOT NULL
"""

PREDICTIONS_SQL = f"""
SELECT sample_id, config_id, epoch, split, batch_id, actual,
       CAST(list_position(logits, list_max(logits)) - 1 AS INT) AS predicted,
       list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))
         - logits[actual + 1] AS nll
FROM ({CLEAN_SCORES_SQL})
"""

SOFTMAX_SQL = f"""
SELECT sample_id, config_id, epoch, split,
       list_transform(logits, lambda x: exp(x - list_max(logits))
         / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) AS probs
FROM ({CLEAN_SCORES_SQL})
"""

ARGMAX_SQL = f"""
SELECT sample_id, config_id, epoch, split, predicted, predicted = actual AS correct
FROM ({PREDICTIONS_SQL})
"""

TOP_K_PREDICTIONS_SQL = f"""
WITH e AS (SELECT sample_id, config_id, epoch, split, unnest(probs) AS probability,
                  CAST(generate_subscripts(probs, 1) - 1 AS INT) AS class_id
           FROM ({SOFTMAX_SQL}))
SELECT sample_id, config_id, epoch, split,
       CAST(row_number() OVER (PARTITION BY sample_id, config_id, epoch, split
                               ORDER BY probability DESC, class_id) AS INT) AS rank,
       class_id, probability
FROM e
QUALIFY rank <= 5
"""

ACCURACY_SQL = f"""
SELECT config_id, epoch, split, count(*) AS n, count(*) FILTER (WHERE predicted = actual) AS correct,
       coalesce(count(*) FILTER (WHERE predicted = actual) / count(*), 0.0) AS accuracy
FROM ({PREDICTIONS_SQL}) GROUP BY config_id, epoch, split
"""

LOG_LOSS_SQL = f"""
SELECT config_id, epoch, split, count(*) AS n, avg(nll) AS loss
FROM ({PREDICTIONS_SQL}) GROUP BY config_id, epoch, split
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
g AS (SELECT DISTINCT config_id, epoch, split FROM p),
grid AS (SELECT g.*, CAST(c AS INT) AS class_id FROM g, range(0, 30) t(c)),
r AS (
  SELECT grid.config_id, grid.epoch, grid.split, grid.class_id,
         (SELECT count(*) FROM p WHERE p.config_id = grid.config_id AND p.epoch = grid.epoch
            AND p.split = grid.split AND p.actual = grid.class_id AND p.predicted = grid.class_id) AS tp,
         (SELECT count(*) FROM p WHERE p.config_id = grid.config_id AND p.epoch = grid.epoch
            AND p.split = grid.split AND p.predicted = grid.class_id) AS n_pred,
         (SELECT count(*) FROM p WHERE p.config_id = grid.config_id AND p.epoch = grid.epoch
            AND p.split = grid.split AND p.actual = grid.class_id) AS support
  FROM grid),
m AS (
  SELECT *, CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM r)
SELECT config_id, epoch, split, class_id, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1,
       support
FROM m
"""

MACRO_METRICS_SQL = f"""
SELECT config_id, epoch, split, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
FROM ({CLASSIFICATION_REPORT_SQL}) GROUP BY config_id, epoch, split
"""

WEIGHTED_METRICS_SQL = f"""
SELECT config_id, epoch, split,
       coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0) AS precision,
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0) AS recall,
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0) AS f1
FROM ({CLASSIFICATION_REPORT_SQL}) GROUP BY config_id, epoch, split
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
g AS (SELECT DISTINCT config_id, epoch, split FROM p),
c AS (SELECT config_id, epoch, split, actual, predicted, count(*) AS n FROM p
      GROUP BY config_id, epoch, split, actual, predicted)
SELECT g.config_id, g.epoch, g.split, CAST(a.i AS INT) AS actual, CAST(b.i AS INT) AS predicted,
       coalesce(c.n, 0) AS n
FROM g, range(0, 30) a(i), range(0, 30) b(i)
LEFT JOIN c ON c.config_id = g.config_id AND c.epoch = g.epoch AND c.split = g.split
           AND c.actual = a.i AND c.predicted = b.i
"""

TRAINING_HISTORY_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
r AS ({CLASSIFICATION_REPORT_SQL}),
f AS (SELECT config_id, epoch, split, avg(f1) AS macro_f1,
             coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0) AS weighted_f1
      FROM r GROUP BY config_id, epoch, split)
SELECT p.config_id, p.epoch, p.split, count(*) AS n, avg(nll) AS loss,
       avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy,
       any_value(f.macro_f1) AS macro_f1, any_value(f.weighted_f1) AS weighted_f1
FROM p JOIN f USING (config_id, epoch, split)
GROUP BY p.config_id, p.epoch, p.split
"""


def weighted_log_loss_sql(class_weights_sql: str) -> str:
    return f"""
WITH p AS ({PREDICTIONS_SQL}),
w AS (SELECT cluster_id, weight FROM ({class_weights_sql})),
j AS (SELECT p.*, w.weight AS w FROM p JOIN w ON w.cluster_id = p.actual),
o AS (SELECT config_id, epoch, split, sum(w * nll) / sum(w) AS loss FROM j
      GROUP BY config_id, epoch, split),
b AS (SELECT config_id, epoch, split, batch_id, sum(w * nll) / sum(w) AS bl, count(*) AS bn FROM j
      GROUP BY config_id, epoch, split, batch_id),
bb AS (SELECT config_id, epoch, split, sum(bl * bn) / sum(bn) AS batch_loss FROM b
       GROUP BY config_id, epoch, split)
SELECT o.config_id, o.epoch, o.split, o.loss, bb.batch_loss
FROM o JOIN bb USING (config_id, epoch, split)
"""


WEIGHTED_LOG_LOSS_SQL = weighted_log_loss_sql(CLASS_WEIGHTS_SQL)

EVALUATE_TEST_SPLIT_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
w AS (SELECT cluster_id, weight FROM ({CLASS_WEIGHTS_SQL})),
t AS (SELECT p.*, w.weight AS w FROM p JOIN w ON w.cluster_id = p.actual WHERE p.split = 'test'),
tall AS (SELECT * FROM p WHERE split = 'test'),
base AS (SELECT config_id, count(*) AS n,
                coalesce(count(*) FILTER (WHERE predicted = actual) / count(*), 0.0) AS accuracy
         FROM tall GROUP BY config_id),
loss AS (SELECT config_id, sum(w * nll) / sum(w) AS loss FROM t GROUP BY config_id),
grid AS (SELECT DISTINCT config_id, CAST(c AS INT) AS class_id FROM tall, range(0, 30) r(c)),
cls AS (
  SELECT grid.config_id, grid.class_id,
         count(*) FILTER (WHERE tall.actual = grid.class_id AND tall.predicted = grid.class_id) AS tp,
         count(*) FILTER (WHERE tall.predicted = grid.class_id) AS n_pred,
         count(*) FILTER (WHERE tall.actual = grid.class_id) AS support
  FROM grid JOIN tall ON tall.config_id = grid.config_id GROUP BY grid.config_id, grid.class_id),
pr AS (SELECT *, CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS pc,
                 CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS rc FROM cls),
f AS (SELECT config_id,
             avg(CASE WHEN pc + rc = 0 THEN 0.0 ELSE 2 * pc * rc / (pc + rc) END) AS macro_f1,
             coalesce(sum(CASE WHEN pc + rc = 0 THEN 0.0 ELSE 2 * pc * rc / (pc + rc) END * support)
                      / nullif(sum(support), 0), 0.0) AS weighted_f1
      FROM pr GROUP BY config_id),
v AS (SELECT config_id, min(loss) AS best_val_loss FROM ({WEIGHTED_LOG_LOSS_SQL})
      WHERE split = 'validation' GROUP BY config_id),
o AS (SELECT base.config_id, base.n, base.accuracy, loss.loss, f.macro_f1, f.weighted_f1,
             v.best_val_loss
      FROM base LEFT JOIN loss USING (config_id) LEFT JOIN f USING (config_id)
                LEFT JOIN v USING (config_id))
SELECT *, row_number() OVER (ORDER BY best_val_loss NULLS LAST, config_id) = 1 AS chosen FROM o
"""
