"""Staging step rows as headed CSV folders, one per split, and reading them back.

The options make the round trip lossless: every field is quoted, quotes are
doubled, whitespace is never trimmed, multi-line fields are allowed, nulls are
written as an explicit marker distinct from the empty string, and timestamps
keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stepwise.sources.tables import CAREER_STEPS

NULL_MARKER = "␀NULL␀"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

STAGED_SCHEMA = T.StructType([f for f in CAREER_STEPS.fields
                              if f.name not in ("description_en", "job_description_occ")])

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TS_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_splits_csv(steps: DataFrame, path: str) -> None:
    """One CSV folder per split value (``split=<value>``), each with a header.
    Splits staged there before are replaced, also those the new rows lack."""
    cols = [f.name for f in STAGED_SCHEMA.fields]
    (steps.select(*cols).write.mode("overwrite").options(**_OPTIONS)
          .option("partitionOverwriteMode", "static")
          .partitionBy("split").csv(path))


def read_splits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged folders back with the declared schema."""
    opts = {k: v for k, v in _OPTIONS.items() if k not in ("quoteAll", "lineSep")}
    df = (spark.read.schema(STAGED_SCHEMA).options(**opts).option("multiLine", "true")
               .option("mode", "FAILFAST").csv(path))
    return df.select(*[f.name for f in STAGED_SCHEMA.fields])


# Reference SQL (DuckDB dialect): a lossless round trip returns the input rows.
STAGE_SPLITS_CSV_SQL = """
SELECT row_id, person_id, experience_order, preferred_label, job_title_occ, job_title_cp,
       job_description_cp, split, loaded_at
FROM career_steps
"""
