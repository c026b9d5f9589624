"""Deduplicated and merged step tables written for downstream jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.session import path_exists

CONTENT = ["person_id", "experience_order", "preferred_label", "job_title_occ", "job_title_cp",
           "job_description_cp", "split"]
KEY = ["person_id", "experience_order"]
OUT = ["row_id", "person_id", "experience_order", "preferred_label", "job_title_occ",
       "job_title_cp", "job_description_cp", "split", "loaded_at"]

#: A key's row with the largest values in this order wins.
WINNER = ["loaded_at", "row_id", "preferred_label", "job_title_occ", "job_title_cp", "job_description_cp", "split"]
HISTORY = ("person_id long, experience_order long, row_id long, preferred_label string, job_title_occ string, "
           "job_title_cp string, job_description_cp string, split string, loaded_at timestamp_ntz, versions long")


def dedupe_steps(steps: DataFrame) -> DataFrame:
    """One row per group of repeats (equal content, nulls equal): the copy with
    the smallest row_id and the group size. Grouping pre-aggregates on the map
    side, so a group holding a large share of the rows is combined per task
    before the shuffle."""
    grouped = steps.groupBy(*CONTENT).agg(
        F.min("row_id").alias("row_id"), F.min_by("loaded_at", "row_id").alias("loaded_at"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select(*OUT, "copies")


def write_deduplicated(steps: DataFrame, path: str) -> DataFrame:
    dedupe_steps(steps).write.parquet(path)
    return steps.sparkSession.read.parquet(path)


class HistoryTable:
    """A current-history table keyed by (person_id, experience_order).

    Every merge adds a run, which holds the delivery's winning row of each key
    and the ids of all its rows; earlier files stay as they are. Readers merge
    the runs: the latest loaded_at wins, ties to the larger row_id, and versions
    counts distinct row ids, so a row that is delivered again changes nothing.
    When ``fan_in`` runs of a level have come together, they are merged into one
    run of the next level; each row is thus rewritten only a few times.

    Layout below ``path``:
      runs/<name>/winners, runs/<name>/ids    the runs
      manifest/version=<n>                    the runs that count since merge n

    A manifest is one file and is written last. A merge that stops before has no
    effect and can be run again. Runs that were merged into another stay on
    disk for readers of older manifests.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8):
        self.spark, self.path, self.fan_in = spark, path.rstrip("/"), fan_in

    def _manifest(self) -> tuple[int, list[tuple[str, int, list[str]]]]:
        """The latest version and its runs: name, level and deliveries."""
        if not path_exists(self.spark, f"{self.path}/manifest"):
            return 0, []
        found = self.spark.read.parquet(f"{self.path}/manifest")
        version = found.agg(F.max("version")).first()[0]
        runs = found.where(F.col("version") == version).select("run", "level", "deliveries").collect()
        return version, [(r.run, r.level, list(r.deliveries)) for r in runs]

    def _read(self, part: str, runs: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/runs/{run}/{part}" for run in runs])

    def _write_run(self, winners: DataFrame, ids: DataFrame) -> str:
        run = uuid.uuid4().hex
        winners.groupBy(*KEY).agg(F.max("w").alias("w")).write.parquet(f"{self.path}/runs/{run}/winners")
        ids.select(*KEY, "row_id").distinct().write.parquet(f"{self.path}/runs/{run}/ids")
        return run

    def merge(self, delivery: DataFrame) -> None:
        """Merge delivered rows; rows without an experience_order are left out."""
        rows = delivery.where(F.col("experience_order").isNotNull())
        n, digest = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("row_id", "loaded_at").cast("decimal(38,0)"))).first()
        delivery_id = f"{n}_{digest}"
        version, runs = self._manifest()
        if not n or any(delivery_id in deliveries for _, _, deliveries in runs):
            return
        runs.append((self._write_run(rows.select(*KEY, F.struct(*WINNER).alias("w")), rows), 0, [delivery_id]))
        level = 0
        while len(same := [r for r in runs if r[1] == level]) >= self.fan_in:
            names = [run for run, _, _ in same]
            merged = self._write_run(self._read("winners", names), self._read("ids", names))
            runs = [r for r in runs if r[1] != level]
            level += 1
            runs.append((merged, level, [d for _, _, deliveries in same for d in deliveries]))
        self.spark.createDataFrame(runs, "run string, level int, deliveries array<string>").coalesce(1).write.parquet(
            f"{self.path}/manifest/version={version + 1}")

    def current(self) -> DataFrame:
        """The winning row of every key, with ``versions``."""
        runs = [run for run, _, _ in self._manifest()[1]]
        if not runs:
            return self.spark.createDataFrame([], HISTORY)
        both = self._read("winners", runs).unionByName(
            self._read("ids", runs).withColumnRenamed("row_id", "id"), allowMissingColumns=True)
        merged = both.groupBy(*KEY).agg(F.max("w").alias("w"), F.countDistinct("id").alias("versions"))
        names = [c for c in WINNER if c not in ("loaded_at", "row_id")]
        return merged.select(
            *KEY, "w.row_id", *[f"w.{name}" for name in names], "w.loaded_at", "versions")


# Reference SQL (DuckDB dialect) over a view of career_steps.

DEDUPE_CAREER_STEPS_SQL = """
SELECT min(row_id) AS row_id, person_id, experience_order, preferred_label, job_title_occ,
       job_title_cp, job_description_cp, split, arg_min(loaded_at, row_id) AS loaded_at,
       count(*) AS copies
FROM career_steps
GROUP BY person_id, experience_order, preferred_label, job_title_occ, job_title_cp,
         job_description_cp, split
"""

UPSERT_CAREER_HISTORY_SQL = """
SELECT person_id, experience_order,
       arg_max(row_id, (loaded_at, row_id)) AS row_id,
       arg_max_null(preferred_label, (loaded_at, row_id)) AS preferred_label,
       arg_max_null(job_title_occ, (loaded_at, row_id)) AS job_title_occ,
       arg_max_null(job_title_cp, (loaded_at, row_id)) AS job_title_cp,
       arg_max_null(job_description_cp, (loaded_at, row_id)) AS job_description_cp,
       arg_max_null(split, (loaded_at, row_id)) AS split,
       max(loaded_at) AS loaded_at, count(DISTINCT row_id) AS versions
FROM career_steps WHERE experience_order IS NOT NULL
GROUP BY person_id, experience_order
"""
