"""Label taxonomy: clustering label vectors, naming and reporting clusters.

Vectors are clustered with MLlib's distributed K-means. Anything shipped to
every task is bounded by the number of clusters (centres, names), never by
the number of labels or steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.functions.text import RE2_WHITESPACE, strip_ws

#: Seeds of the K-means starts of which the best is kept.
STARTS = range(42, 52)

#: Independent fits that run side by side.
PARALLEL_FITS = 8

#: Numbers in the vectors that a task of a K-means pass reads, at least.
PART_VALUES = 500_000

# ------------------------------------------------------------- curated groups


def cluster_members(label_groups: DataFrame) -> DataFrame:
    """Each cluster's size and its labels sorted by code point, as stored."""
    return label_groups.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("preferred_label")).alias("members"))


def cluster_preview(label_groups: DataFrame, representative: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` labels of each cluster by first appearance in training
    rows (labels without a representative row follow in code-point order)."""
    firsts = representative.select("preferred_label", F.col("row_id").alias("_first"))
    members = label_groups.select("cluster_id", "preferred_label").join(
        firsts, "preferred_label", "left")
    cluster = Window.partitionBy("cluster_id")
    ranked = members.select(
        "cluster_id", "preferred_label",
        F.row_number().over(cluster.orderBy(F.col("_first").asc_nulls_last(), "preferred_label"))
         .cast("int").alias("rank"),
        (F.count(F.lit(1)).over(cluster) > n).alias("more"))
    return ranked.where(F.col("rank") <= n).select("cluster_id", "rank", "preferred_label", "more")


def cluster_report_lines(label_groups: DataFrame) -> DataFrame:
    """Report lines: per cluster in id order a header with its size, one line
    per member (sorted by code point), then an empty line. line_no from 1."""
    members = cluster_members(label_groups)
    lines = F.concat(
        F.array(F.format_string("--- Cluster %d (Size: %d) ---", F.col("cluster_id"), F.col("n"))),
        F.transform("members", lambda m: F.concat(F.lit("- "), m)),
        F.array(F.lit("")))
    before = Window.orderBy("cluster_id").rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = members.select(
        "cluster_id", lines.alias("lines"),
        F.coalesce(F.sum(F.col("n") + 2).over(before), F.lit(0)).alias("_offset"))
    return with_offsets.select(F.col("_offset"), F.posexplode("lines").alias("pos", "line")).select(
        (F.col("_offset") + F.col("pos") + 1).cast("long").alias("line_no"), "line")


def write_cluster_report(lines: DataFrame, path: str) -> None:
    """Write the report as one text file in a new folder, one line per row, in line order.

    The report has one line per taxonomy label, so a single writer task is
    bounded by the taxonomy's size."""
    (lines.coalesce(1).sortWithinPartitions("line_no").select("line")
          .write.text(path))


def name_clusters(notes: DataFrame, domain: DataFrame) -> DataFrame:
    """Names from hand-written note lines ``<id> <name>``, for every cluster id
    of the domain or of a note; the smaller line number wins a repeated id."""
    parsed = notes.select(
        "line_no",
        F.regexp_extract("line", r"(?s)^(\d+) ", 1).alias("_id"),
        F.regexp_extract("line", r"(?s)^\d+ (.*)$", 1).alias("_rest"))
    named = parsed.where(F.col("_id") != "").select(
        "line_no", F.col("_id").cast("decimal(38,0)").alias("_id"), strip_ws("_rest").alias("name"))
    first = named.groupBy("_id").agg(F.min(F.struct("line_no", "name")).alias("f")).select(
        F.col("_id").cast("int").alias("cluster_id"), F.col("f.name").alias("name"))
    ids = domain.select("cluster_id", F.lit(True).alias("in_domain"))
    return ids.join(first, "cluster_id", "full").select(
        "cluster_id", "name", F.coalesce("in_domain", F.lit(False)).alias("in_domain"))


# ------------------------------------------------------------ vector centres


def curated_centres(vectors: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Mean vector (doubles) per curated cluster over its labels that have a
    vector; one row per cluster with an ``centre`` array."""
    labelled = vectors.join(label_groups.select("preferred_label", "cluster_id"), "preferred_label")
    per_pos = (labelled.select("cluster_id", F.posexplode("embedding").alias("pos", "x"))
                       .groupBy("cluster_id", "pos").agg(F.avg(F.col("x").cast("double")).alias("m")))
    return per_pos.groupBy("cluster_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "m"))).alias("_c")).select(
        "cluster_id", F.transform("_c", lambda s: s["m"]).alias("centre"))


def nearest_centre(vectors: DataFrame, centres: list[tuple[int, list[float]]],
                   label: str = "preferred_label", vec: str = "embedding") -> DataFrame:
    """(label, cluster_id, distance): the centre at the smallest squared
    Euclidean distance, ties to the smaller cluster id. The centres (one per
    cluster) travel with the task closure; the vectors stay partitioned."""
    ordered = sorted(centres, key=lambda c: c[0])
    ids = np.array([c[0] for c in ordered], dtype=np.int64)
    mat = np.array([c[1] for c in ordered], dtype=np.float64)
    schema = T.StructType([T.StructField(label, T.StringType()),
                           T.StructField("cluster_id", T.IntegerType()),
                           T.StructField("distance", T.DoubleType())])

    def assign(batches):
        for pdf in batches:
            if len(pdf) == 0 or len(ids) == 0:
                yield pd.DataFrame({label: pdf[label], "cluster_id": pd.Series(dtype="Int32"),
                                    "distance": pd.Series(dtype="float64")})
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[vec]])
            d = np.stack([((x - centre) ** 2).sum(axis=1) for centre in mat], axis=1)
            best = d.argmin(axis=1)
            yield pd.DataFrame({label: pdf[label], "cluster_id": ids[best].astype(np.int32),
                                "distance": d[np.arange(len(best)), best]})

    return vectors.select(label, vec).mapInPandas(assign, schema)


def assign_nearest_cluster(vectors: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Every label vector placed in the curated cluster with the nearest mean."""
    centres = [(r["cluster_id"], r["centre"]) for r in curated_centres(vectors, label_groups).collect()]
    nearest = nearest_centre(vectors, centres)
    curated = label_groups.select("preferred_label", F.col("cluster_id").alias("_curated"))
    return nearest.join(curated, "preferred_label", "left").select(
        "preferred_label", "cluster_id", "distance",
        F.col("_curated").isNotNull().alias("in_taxonomy"),
        F.coalesce(F.col("_curated") == F.col("cluster_id"), F.lit(False)).alias("agrees"))


# --------------------------------------------------------------- elbow and K


def modulo_inertia_curve(vectors: DataFrame, label_groups: DataFrame,
                         k_values: range = range(10, 34)) -> DataFrame:
    """A stand-in inertia curve needing no fit: for each K, labels grouped by
    curated cluster id mod K, inertia = sum of squared distances to group means.

    Per (K, group, position) it keeps n, sum(x) and sum(x^2), so the curve is
    one aggregation: inertia = sum(sum(x^2) - sum(x)^2 / n)."""
    both = vectors.join(label_groups.select("preferred_label", "cluster_id"), "preferred_label")
    ks = F.explode(F.array(*[F.lit(k) for k in k_values])).alias("k")
    points = both.select("cluster_id", F.posexplode("embedding").alias("pos", "x")).select(
        ks, "cluster_id", "pos", F.col("x").cast("double").alias("x"))
    per_group = points.groupBy("k", F.pmod("cluster_id", "k").alias("g"), "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss"))
    return per_group.groupBy(F.col("k").cast("int").alias("k")).agg(
        F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n")).alias("inertia"))


def elbow_k(curve: DataFrame) -> DataFrame:
    """second_diff(K) = I(K) - 2 I(K-1) + I(K-2); the K with the largest one is
    chosen (smallest K on ties; the last K when fewer than three exist).
    The curve has one row per K, so a global window is fine here."""
    by_k = Window.orderBy("k")
    everything = Window.partitionBy()
    diffs = curve.select(
        "k", "inertia",
        (F.col("inertia") - 2 * F.lag("inertia", 1).over(by_k) + F.lag("inertia", 2).over(by_k))
        .alias("second_diff"))
    ranked = diffs.select(
        "*",
        F.row_number().over(Window.orderBy(F.col("second_diff").desc_nulls_last(), "k")).alias("_r"),
        F.count(F.lit(1)).over(everything).alias("_n"),
        F.max("k").over(everything).alias("_kmax"))
    chosen = F.when(F.col("_n") < 3, F.col("k") == F.col("_kmax")).otherwise(F.col("_r") == 1)
    return ranked.select("k", "inertia", "second_diff", chosen.alias("chosen"),
                         (chosen & (F.col("k") == F.col("_kmax"))).alias("at_edge"))


# ------------------------------------------------------------------- K-means


def as_features(vectors: DataFrame, vec: str = "embedding") -> DataFrame:
    return vectors.withColumn("features", array_to_vector(F.col(vec).cast("array<double>")))


def kmeans_fits(vectors: DataFrame, k_values: Iterable[int], seeds: Iterable[int] = STARTS,
                max_iter: int = 300) -> dict[int, KMeansModel]:
    """For each K with enough vectors, the start with the lowest within-cluster
    sum of squares, ties to the earlier seed.

    Every fit runs until its centres stop moving, so the result is a fixed point
    of nearest-mean assignment; the tolerance only covers rounding, which differs
    with the order of partial sums. The fits don't depend on each other and share
    the cluster's free slots."""
    n, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    # Every fit takes many passes: with few vectors, starting tasks would take most of the time.
    feats = as_features(vectors).select("features").coalesce(max(1, -(-n * width // PART_VALUES))).persist()

    def fit(k: int, seed: int) -> KMeansModel:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6,
                       featuresCol="features", predictionCol="_c").fit(feats)
        if model.summary.numIter >= max_iter:
            raise RuntimeError(f"K-means with {k} clusters still moves after {max_iter} iterations")
        return model

    best: dict[int, KMeansModel] = {}
    try:
        with ThreadPool(PARALLEL_FITS) as pool:
            for model in pool.starmap(fit, [(k, seed) for k in k_values if k <= n for seed in seeds]):
                k = model.getK()
                if k not in best or model.summary.trainingCost < best[k].summary.trainingCost:
                    best[k] = model
    finally:
        feats.unpersist()
    return best


def inertia_curve(spark: SparkSession, models: dict[int, KMeansModel]) -> DataFrame:
    """Within-cluster sum of squares and iterations of each K's model."""
    return spark.createDataFrame(
        [(k, float(m.summary.trainingCost), int(m.summary.numIter)) for k, m in sorted(models.items())],
        "k int, inertia double, iterations int")


def kmeans_sweep(vectors: DataFrame, k_values: range = range(10, 34), seeds: Iterable[int] = STARTS) -> DataFrame:
    """Within-cluster sum of squares for each K (best of ``seeds`` starts)."""
    return inertia_curve(vectors.sparkSession, kmeans_fits(vectors.select("embedding"), k_values, seeds))


def assign_clusters(vectors: DataFrame, model: KMeansModel, label: str = "preferred_label") -> DataFrame:
    """Each label's cluster; ids ordered by each cluster's smallest label."""
    assigned = model.transform(as_features(vectors.select(label, "embedding"))).select(label, "_c")
    order = assigned.groupBy("_c").agg(F.min(label).alias("_min"))
    renumber = order.select("_c", (F.row_number().over(Window.orderBy("_min")) - 1)
                            .cast("int").alias("cluster_id"))
    return assigned.join(F.broadcast(renumber), "_c").select(label, "cluster_id")


def kmeans_assign(vectors: DataFrame, k: int = 30, seeds: Iterable[int] = STARTS,
                  label: str = "preferred_label") -> DataFrame:
    """Each label in one of K clusters, by the best of ``seeds`` starts."""
    return assign_clusters(vectors, kmeans_fits(vectors.select("embedding"), [k], seeds)[k], label)


# Reference SQL (DuckDB dialect) over views named after the tables.

CLUSTER_MEMBERS_SQL = """
SELECT cluster_id, count(*) AS n, list_sort(list(preferred_label)) AS members
FROM label_groups GROUP BY cluster_id
"""

WRITE_CLUSTER_REPORT_SQL = """
WITH m AS (SELECT cluster_id, count(*) AS n, list_sort(list(preferred_label)) AS members
           FROM label_groups GROUP BY cluster_id),
o AS (SELECT *, coalesce(sum(n + 2) OVER (ORDER BY cluster_id ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS off FROM m),
l AS (SELECT off, ['--- Cluster ' || cluster_id || ' (Size: ' || n || ') ---']
                  || list_transform(members, lambda x: '- ' || x) || [''] AS lines FROM o)
SELECT CAST(off + generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS line FROM l
"""

ELBOW_K_SQL = """
WITH b AS (SELECT v.preferred_label, v.embedding, g.cluster_id
           FROM label_vectors v JOIN label_groups g USING (preferred_label)),
e AS (SELECT cluster_id, unnest(embedding)::DOUBLE AS x,
             generate_subscripts(embedding, 1) AS pos FROM b),
kk AS (SELECT k FROM range(10, 34) t(k)),
g AS (SELECT kk.k, e.cluster_id % kk.k AS grp, e.pos, count(*) AS n, sum(x) AS s, sum(x * x) AS ss
      FROM e, kk GROUP BY kk.k, grp, e.pos),
c AS (SELECT CAST(k AS INT) AS k, sum(ss - s * s / n) AS inertia FROM g GROUP BY k),
d AS (SELECT k, inertia, inertia - 2 * lag(inertia, 1) OVER (ORDER BY k)
                         + lag(inertia, 2) OVER (ORDER BY k) AS second_diff FROM c),
r AS (SELECT *, row_number() OVER (ORDER BY second_diff DESC NULLS LAST, k) AS rk,
             count(*) OVER () AS cnt, max(k) OVER () AS kmax FROM d)
SELECT k, inertia, second_diff,
       CASE WHEN cnt < 3 THEN k = kmax ELSE rk = 1 END AS chosen,
       (CASE WHEN cnt < 3 THEN k = kmax ELSE rk = 1 END) AND k = kmax AS at_edge
FROM r
"""

NAME_CLUSTERS_SQL = f"""
WITH p AS (SELECT line_no, regexp_extract(line, '^([0-9]+) ', 1) AS id,
                  regexp_extract(line, '^[0-9]+ ([\\s\\S]*)$', 1) AS rest FROM cluster_notes),
n AS (SELECT CAST(CAST(id AS DECIMAL(38, 0)) AS INT) AS cluster_id,
             arg_min(regexp_replace(rest, '^{RE2_WHITESPACE}+|{RE2_WHITESPACE}+$', '', 'g'), line_no) AS name
      FROM p WHERE id <> '' GROUP BY 1),
d AS (SELECT CAST(i AS INT) AS cluster_id
      FROM range(0, (SELECT max(cluster_id) + 1 FROM label_groups)) t(i))
SELECT coalesce(d.cluster_id, n.cluster_id) AS cluster_id, n.name, d.cluster_id IS NOT NULL AS in_domain
FROM d FULL JOIN n ON d.cluster_id = n.cluster_id
"""
