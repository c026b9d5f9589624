"""Ingesting raw step rows: validation, quarantine and partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.sources.tables import CAREER_STEPS, SPLITS

RENAMES = [("row_id", "row_id"), ("person_id", "entity_id"), ("experience_order", "step"),
           ("preferred_label", "label"), ("job_title_occ", "title_occ"),
           ("job_title_cp", "title"), ("job_description_cp", "description"),
           ("split", "split"), ("loaded_at", "loaded_at")]


def require_columns(spark: SparkSession, path: str, required: list[str]) -> None:
    """Fail before reading rows when the source lacks a declared column
    (only the Parquet footers are read)."""
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"source {path} lacks columns: {', '.join(missing)}")


def invalid_reason(step: str = "experience_order", split: str = "split"):
    return (F.when(F.col(step).isNull(), F.lit("null step"))
             .when(F.col(step) < 0, F.lit("negative step"))
             .when(F.col(split).isNull() | ~F.col(split).isin(*SPLITS), F.lit("unknown split")))


def ingest_career_steps(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Read raw rows with the declared schema, quarantine invalid rows with a
    reason, write valid rows renamed and partitioned by split.

    Both outputs are replaced on every run, so a rerun never appends twice.
    Values are copied unchanged."""
    require_columns(spark, source, [f.name for f in CAREER_STEPS.fields])
    raw = spark.read.schema(CAREER_STEPS).parquet(source).withColumn("_reason", invalid_reason())
    (raw.where(F.col("_reason").isNotNull())
        .withColumnRenamed("_reason", "reason").drop("description_en", "job_description_occ")
        .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(quarantine))
    clean = raw.where(F.col("_reason").isNull()).select(*[F.col(a).alias(b) for a, b in RENAMES])
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "static")
          .partitionBy("split").parquet(target))
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    cols = [b for _, b in RENAMES]
    return spark.read.parquet(target).select(*cols)


# Reference SQL (DuckDB dialect): the valid rows an ingest writes.
INGEST_CAREER_STEPS_SQL = """
SELECT row_id, person_id AS entity_id, experience_order AS step, preferred_label AS label,
       job_title_occ AS title_occ, job_title_cp AS title, job_description_cp AS description,
       split, loaded_at
FROM career_steps
WHERE experience_order IS NOT NULL AND experience_order >= 0
  AND split IN ('train', 'validation', 'test')
"""
