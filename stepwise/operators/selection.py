"""Model selection over per-epoch training logs.

Each run's epochs are a short ordered series, so the rules (early stopping,
best-accuracy checkpoints) are window functions partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _validation(runs: DataFrame) -> DataFrame:
    """Validation lines, a line logged twice after a restart counted once."""
    return runs.where(F.col("split") == "validation").dropDuplicates(["run_id", "epoch", "split"])


def early_stop(runs: DataFrame, patience: int = 3) -> DataFrame:
    """Where patience-based early stopping on validation loss stops, and the
    epoch it keeps (the last strict improvement up to the stop)."""
    val = _validation(runs).select("run_id", "config_id", "epoch", "loss")
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (val.withColumn("_i", F.row_number().over(w))
                 .withColumn("_prev_min", F.min("loss").over(before))
                 .withColumn("_improved", F.col("_prev_min").isNull() | (F.col("loss") < F.col("_prev_min")))
                 .withColumn("_last_imp", F.max(F.when(F.col("_improved"), F.col("_i"))).over(upto))
                 .withColumn("_stale", F.col("_i") - F.col("_last_imp")))
    per_run = marked.groupBy("run_id").agg(
        F.min("config_id").alias("config_id"),
        F.min(F.when(F.col("_stale") >= patience, F.col("_i"))).alias("_stop_i"),
        F.max("_i").alias("_last_i"))
    joined = marked.join(per_run.drop("config_id"), "run_id")
    stop_i = F.coalesce(F.col("_stop_i"), F.col("_last_i"))
    kept = joined.where(F.col("_i") <= stop_i)
    return kept.groupBy("run_id").agg(
        F.min("config_id").alias("config_id"),
        F.max(F.when(F.col("_improved"), F.struct(F.col("_i"), F.col("epoch"), F.col("loss"))))
         .alias("_best"),
        F.max(F.struct(F.col("_i"), F.col("epoch"))).alias("_stop"),
        F.max(F.col("_stop_i").isNotNull()).alias("stopped_early")).select(
        "run_id", "config_id", F.col("_best.epoch").alias("best_epoch"),
        F.col("_best.loss").alias("best_loss"), F.col("_stop.epoch").alias("stop_epoch"),
        "stopped_early")


def best_epoch_by_accuracy(runs: DataFrame) -> DataFrame:
    """Epochs whose validation accuracy beats 0 and every earlier epoch are
    checkpointed; the last one is kept."""
    val = _validation(runs).select("run_id", "epoch", "accuracy")
    before = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    marked = val.withColumn(
        "_mark", F.col("accuracy") > F.coalesce(F.max("accuracy").over(before), F.lit(0.0))) \
        .withColumn("_mark", F.col("_mark") & (F.col("accuracy") > 0))
    return marked.groupBy("run_id").agg(
        F.max(F.when(F.col("_mark"), F.struct("epoch", "accuracy"))).alias("_b"),
        F.count(F.when(F.col("_mark"), 1)).cast("int").alias("n_marked")).select(
        "run_id", F.col("_b.epoch").alias("best_epoch"), F.col("_b.accuracy").alias("best_accuracy"),
        "n_marked")


def best_config(stops: DataFrame) -> DataFrame:
    """The run with the lowest best validation loss; ties to the smaller
    config id, then the smaller run id."""
    return stops.orderBy(F.col("best_loss").asc_nulls_last(), "config_id", "run_id").limit(1) \
                .select("config_id", "run_id", "best_loss", "best_epoch")


# Reference SQL (DuckDB dialect) over a view of train_runs.

_VALIDATION_SQL = """
SELECT DISTINCT ON (run_id, epoch, split) * FROM train_runs WHERE split = 'validation'
"""

EARLY_STOP_SQL = f"""
WITH v AS ({_VALIDATION_SQL}),
m AS (
  SELECT run_id, config_id, epoch, loss,
         row_number() OVER w AS i,
         min(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM v WINDOW w AS (PARTITION BY run_id ORDER BY epoch)),
im AS (SELECT *, prev_min IS NULL OR loss < prev_min AS improved FROM m),
st AS (SELECT *, i - max(CASE WHEN improved THEN i END)
                   OVER (PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS stale
       FROM im),
r AS (SELECT run_id, min(i) FILTER (WHERE stale >= 3) AS stop_i, max(i) AS last_i FROM st
      GROUP BY run_id),
k AS (SELECT st.*, r.stop_i FROM st JOIN r USING (run_id) WHERE st.i <= coalesce(r.stop_i, r.last_i))
SELECT run_id, min(config_id) AS config_id,
       arg_max(epoch, CASE WHEN improved THEN i END) AS best_epoch,
       arg_max(loss, CASE WHEN improved THEN i END) AS best_loss,
       arg_max(epoch, i) AS stop_epoch, bool_or(stop_i IS NOT NULL) AS stopped_early
FROM k GROUP BY run_id
"""

BEST_EPOCH_BY_ACCURACY_SQL = f"""
WITH v AS ({_VALIDATION_SQL}),
m AS (SELECT run_id, epoch, accuracy,
             accuracy > 0 AND accuracy > coalesce(max(accuracy) OVER (
               PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS mark
      FROM v)
SELECT run_id, max(epoch) FILTER (WHERE mark) AS best_epoch,
       arg_max(accuracy, epoch) FILTER (WHERE mark) AS best_accuracy,
       CAST(count(*) FILTER (WHERE mark) AS INT) AS n_marked
FROM m GROUP BY run_id
"""

BEST_CONFIG_SQL = f"""
SELECT config_id, run_id, best_loss, best_epoch FROM ({EARLY_STOP_SQL})
ORDER BY best_loss NULLS LAST, config_id, run_id LIMIT 1
"""
