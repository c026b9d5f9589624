"""Declared schemas and readers for the project's tables.

Every table is read with an explicit schema, so a scan never infers types and
only the columns a query selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAREER_STEPS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("experience_order", T.LongType()),
    T.StructField("preferred_label", T.StringType()),
    T.StructField("description_en", T.StringType()),
    T.StructField("job_title_occ", T.StringType()),
    T.StructField("job_title_cp", T.StringType()),
    T.StructField("job_description_occ", T.StringType()),
    T.StructField("job_description_cp", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

OCCUPATIONS = T.StructType([
    T.StructField("occupation_id", T.LongType()),
    T.StructField("preferred_label", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("group_code", T.StringType()),
    T.StructField("alt_labels", T.ArrayType(T.StringType())),
])

LABEL_GROUPS = T.StructType([
    T.StructField("preferred_label", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("assigned_at", T.TimestampNTZType()),
])

CLUSTER_NOTES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LABEL_VECTORS = T.StructType([
    T.StructField("preferred_label", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

PREDICTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("history", T.ArrayType(T.StringType())),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SCORED_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("config_id", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampNTZType()),
])

TRAIN_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("config_id", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("params", T.StructType([
        T.StructField("num_layers", T.IntegerType()),
        T.StructField("num_heads", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
    ])),
])

SCHEMAS = {
    "career_steps": CAREER_STEPS,
    "occupations": OCCUPATIONS,
    "label_groups": LABEL_GROUPS,
    "cluster_notes": CLUSTER_NOTES,
    "label_vectors": LABEL_VECTORS,
    "prediction_requests": PREDICTION_REQUESTS,
    "scored_samples": SCORED_SAMPLES,
    "train_runs": TRAIN_RUNS,
}

SPLITS = ("train", "validation", "test")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``data_dir`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).career_steps``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
