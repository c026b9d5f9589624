"""Streaming jobs over delivered step rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.sources.history_table import CONTENT, OUT
from stepwise.sources.tables import CAREER_STEPS
from stepwise.streaming.common import latest_per_key, read_stream, run_until_caught_up


def stream_item_frequency(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep per-title counts of training rows current as rows arrive.

    The running counts live in the query's state store; each batch emits the
    titles it changed."""
    rows = read_stream(spark, source, CAREER_STEPS, files_per_batch)
    counts = (rows.where((F.col("split") == "train") & F.col("job_title_cp").isNotNull())
                  .groupBy(F.col("job_title_cp").alias("title")).agg(F.count(F.lit(1)).alias("n")))
    run_until_caught_up(counts, sink, checkpoint)
    return latest_per_key(spark, sink, ["title"]).select("title", "n")


def stream_career_steps(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Drop repeated rows however late they arrive: one row per distinct
    content with its earliest (loaded_at, row_id) copy and the copy count."""
    rows = read_stream(spark, source, CAREER_STEPS, files_per_batch)
    grouped = rows.groupBy(*CONTENT).agg(
        F.min(F.struct("loaded_at", "row_id")).alias("_first"), F.count(F.lit(1)).alias("copies"))
    flat = grouped.select(F.col("_first.row_id").alias("row_id"), *CONTENT,
                          F.col("_first.loaded_at").alias("loaded_at"), "copies")
    run_until_caught_up(flat, sink, checkpoint)
    return latest_per_key(spark, sink, CONTENT).select(*OUT, "copies")


def stream_career_sequences(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep each person's ordered title history current; a late row takes its
    ordered place. Each person's rows are the state of a streaming
    aggregation keyed by person (kept in the checkpointed state store); every
    batch re-emits the persons it touched with their re-sorted history."""
    rows = read_stream(spark, source, CAREER_STEPS, files_per_batch).where(
        F.col("experience_order").isNotNull())
    state = rows.groupBy(F.col("person_id").alias("entity_id")).agg(
        F.min("split").alias("split"),
        F.collect_list(F.struct(F.col("experience_order").alias("s"), F.col("row_id").alias("o"),
                                F.col("job_title_cp").alias("v"))).alias("_rows"),
        F.max("loaded_at").alias("last_loaded_at"))
    histories = state.select(
        "entity_id", "split", F.transform(F.array_sort("_rows"), lambda x: x["v"]).alias("items"),
        F.size("_rows").cast("int").alias("n_steps"), "last_loaded_at")
    run_until_caught_up(histories, sink, checkpoint)
    return latest_per_key(spark, sink, ["entity_id"]).select(
        "entity_id", "split", "items", "n_steps", "last_loaded_at")


# Reference SQL (DuckDB dialect): the batch results the streams must converge to.

STREAM_CAREER_STEPS_SQL = """
SELECT arg_min(row_id, (loaded_at, row_id)) AS row_id, person_id, experience_order, preferred_label,
       job_title_occ, job_title_cp, job_description_cp, split,
       min(loaded_at) AS loaded_at, count(*) AS copies
FROM career_steps
GROUP BY person_id, experience_order, preferred_label, job_title_occ, job_title_cp,
         job_description_cp, split
"""

STREAM_CAREER_SEQUENCES_SQL = """
SELECT person_id AS entity_id, min(split) AS split,
       list(job_title_cp ORDER BY experience_order, row_id) AS items,
       CAST(count(*) AS INT) AS n_steps, max(loaded_at) AS last_loaded_at
FROM career_steps WHERE experience_order IS NOT NULL GROUP BY person_id
"""
