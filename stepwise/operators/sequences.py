"""Histories: grouping step rows into ordered per-person sequences.

A history is one row per entity holding its items in step order. Building it
is one shuffle on the entity key with map-side partial aggregation; ties on
the step number are broken by the file order column, so results never depend
on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.operators.ranking import segment_numbers


def build_sequences(steps: DataFrame, entity: str = "person_id",
                    step: str = "experience_order", order: str = "row_id",
                    item: str = "job_title_cp", split: str = "split") -> DataFrame:
    """One row per entity: ``items`` in (step, order) order, all repeats kept.

    Rows with a null step are left out. ``split`` is the smallest split value
    of the entity's rows and ``first_row_id`` its smallest order value.
    Columns: entity_id, split, items, n_steps, first_row_id.
    """
    rows = steps.where(F.col(step).isNotNull())
    grouped = rows.groupBy(F.col(entity).alias("entity_id")).agg(
        F.min(split).alias("split"),
        F.array_sort(F.collect_list(F.struct(
            F.col(step).alias("s"), F.col(order).alias("o"), F.col(item).alias("v")))).alias("_seq"),
        F.min(order).alias("first_row_id"))
    return grouped.select(
        "entity_id", "split",
        F.transform("_seq", lambda x: x["v"]).alias("items"),
        F.size("_seq").alias("n_steps"),
        "first_row_id")


def filter_min_length(histories: DataFrame, n: int = 2) -> DataFrame:
    """Keep histories with at least ``n`` steps (an input and a target)."""
    return histories.where(F.col("n_steps") >= n)


def split_history_target(histories: DataFrame) -> DataFrame:
    """One sample per history: all items but the last as input, the last as target."""
    eligible = filter_min_length(histories, 2)
    return eligible.select(
        "entity_id", "split",
        F.slice("items", 1, F.col("n_steps") - 1).alias("inputs"),
        F.element_at("items", -1).alias("target"),
        (F.col("n_steps") - 1).alias("length"))


def entity_history(requests: DataFrame, histories: DataFrame, min_steps: int = 2) -> DataFrame:
    """The stored history of the entity named by each request.

    Requests without an entity are left out; an unknown entity or one with
    fewer than ``min_steps`` steps gets an empty list, never null.
    """
    hist = histories.where(F.col("n_steps") >= min_steps).select("entity_id", "items")
    named = requests.where(F.col("person_id").isNotNull()).select(
        "request_id", F.col("person_id").alias("entity_id"))
    return (named.join(hist, "entity_id", "left")
                 .select("request_id", "entity_id",
                         F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def segment_on_reset(steps: DataFrame, step: str = "experience_order",
                     order: str = "row_id", split: str = "split",
                     keep: list[str] | None = None) -> DataFrame:
    """Cut each split's rows, in file order, into segments at every step 0.

    The entity key plays no part, so one segment may span entities. Returns
    row_id, split, segment_id (first row of the segment), pos and seg_len,
    plus any ``keep`` columns carried along.
    """
    keep = list(keep or [])
    rows = steps.select(order, split, step, *keep)
    marked = segment_numbers(rows, [split, order], F.coalesce(F.col(step) == 0, F.lit(False)), "_seg")
    seg = Window.partitionBy(split, "_seg")
    return marked.select(
        F.col(order).alias("row_id"), split,
        F.min(order).over(seg).alias("segment_id"),
        (F.row_number().over(seg.orderBy(order)) - 1).cast("int").alias("pos"),
        F.count(F.lit(1)).over(seg).cast("int").alias("seg_len"), *keep)


def cluster_transitions(steps: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Moves between the clusters of consecutive steps of each person, per split.

    Steps follow build_sequences order; a move is skipped when either step's
    label has no cluster. ``share`` is the move's fraction of all moves of the
    same split and source cluster.
    """
    rows = steps.where(F.col("experience_order").isNotNull()).select(
        "person_id", "experience_order", "row_id", "preferred_label", "split")
    clusters = label_groups.select("preferred_label", "cluster_id")
    person = Window.partitionBy("person_id")
    ordered = person.orderBy("experience_order", "row_id")
    tagged = (rows.join(clusters, "preferred_label", "left")
                  .withColumn("person_split", F.min("split").over(person))
                  .withColumn("from_cluster", F.lag("cluster_id").over(ordered))
                  .withColumn("has_prev", F.lag(F.lit(True)).over(ordered)))
    moves = tagged.where(F.col("has_prev") & F.col("from_cluster").isNotNull()
                         & F.col("cluster_id").isNotNull())
    counts = moves.groupBy(F.col("person_split").alias("split"), "from_cluster",
                           F.col("cluster_id").alias("to_cluster")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("split", "from_cluster")))


# Reference SQL (DuckDB dialect) over views named after the tables.

BUILD_SEQUENCES_SQL = """
SELECT person_id AS entity_id, min(split) AS split,
       list(job_title_cp ORDER BY experience_order, row_id) AS items,
       CAST(count(*) AS INT) AS n_steps, min(row_id) AS first_row_id
FROM career_steps WHERE experience_order IS NOT NULL GROUP BY person_id
"""

FILTER_MIN_LENGTH_SQL = f"SELECT * FROM ({BUILD_SEQUENCES_SQL}) WHERE n_steps >= 2"

SPLIT_HISTORY_TARGET_SQL = f"""
SELECT entity_id, split, list_slice(items, 1, n_steps - 1) AS inputs,
       items[n_steps] AS target, CAST(n_steps - 1 AS INT) AS length
FROM ({FILTER_MIN_LENGTH_SQL})
"""

ENTITY_HISTORY_SQL = f"""
SELECT r.request_id, r.person_id AS entity_id, coalesce(h.items, []::VARCHAR[]) AS items
FROM prediction_requests r LEFT JOIN ({FILTER_MIN_LENGTH_SQL}) h ON h.entity_id = r.person_id
WHERE r.person_id IS NOT NULL
"""

SEGMENT_ON_RESET_SQL = """
WITH m AS (
  SELECT row_id, split,
         sum(CASE WHEN experience_order = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY split ORDER BY row_id ROWS UNBOUNDED PRECEDING) AS seg
  FROM career_steps)
SELECT row_id, split, min(row_id) OVER (PARTITION BY split, seg) AS segment_id,
       CAST(row_number() OVER (PARTITION BY split, seg ORDER BY row_id) - 1 AS INT) AS pos,
       CAST(count(*) OVER (PARTITION BY split, seg) AS INT) AS seg_len
FROM m
"""

CLUSTER_TRANSITIONS_SQL = """
WITH r AS (
  SELECT s.person_id, s.experience_order, s.row_id, s.split, g.cluster_id
  FROM career_steps s LEFT JOIN label_groups g ON s.preferred_label = g.preferred_label
  WHERE s.experience_order IS NOT NULL),
t AS (
  SELECT min(split) OVER (PARTITION BY person_id) AS split,
         lag(cluster_id) OVER (PARTITION BY person_id ORDER BY experience_order, row_id) AS from_cluster,
         cluster_id AS to_cluster
  FROM r)
SELECT split, from_cluster, to_cluster, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY split, from_cluster) AS share
FROM t WHERE from_cluster IS NOT NULL AND to_cluster IS NOT NULL
GROUP BY split, from_cluster, to_cluster
"""
