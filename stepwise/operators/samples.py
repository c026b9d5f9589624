"""Training samples for the next-cluster and next-item models.

Next-cluster samples come from file-order segments (a new history at every
step 0) and carry the tokens of the earlier steps' text plus the curated
cluster of the last step. Next-item samples come from per-person histories
encoded as item ids. Class statistics (counts, weights, top classes) are
small aggregates of those samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.text import (CLS, SEP, combine_text, combine_text_sql, normalize_text,
                                     normalize_text_sql, tokenize, tokenize_sql)
from stepwise.operators.ranking import global_row_number, segment_numbers
from stepwise.operators.sequences import build_sequences
from stepwise.operators.vocab import ITEM_VOCABULARY_SQL, real_items, unknown_id
from stepwise.session import materialize


# ---------------------------------------------------------------- next cluster

def filter_usable_rows(steps: DataFrame, null_text: str = "") -> DataFrame:
    """Training rows with a label and some text left after cleaning."""
    cleaned = normalize_text(combine_text("job_title_occ", "job_description_cp", null_text))
    return (steps.where((F.col("split") == "train") & F.col("preferred_label").isNotNull()
                        & (F.col("preferred_label") != ""))
                 .select("row_id", "preferred_label", cleaned.alias("text"))
                 .where(F.col("text") != ""))


def representative_text(usable: DataFrame) -> DataFrame:
    """Per label, the cleaned text of its first usable row in file order."""
    first = usable.groupBy("preferred_label").agg(F.min(F.struct("row_id", "text")).alias("f"))
    return first.select("preferred_label", F.col("f.text").alias("text"),
                        F.col("f.row_id").alias("row_id"))


def first_usable_text(steps: DataFrame) -> DataFrame:
    """``representative_text`` of all usable rows, saved for repeated reading.

    Cleaning texts is slow, so only the first row of each label is cleaned, and
    the other rows of those labels alone whose first row has no text. Rows are
    saved before they are cleaned, or the test for text would go ahead of the join."""
    labelled = steps.where((F.col("split") == "train") & (F.col("preferred_label") != "")).select(
        "row_id", "split", "preferred_label", "job_title_occ", "job_description_cp")
    first = labelled.groupBy(F.col("preferred_label").alias("_label")).agg(
        F.when(F.count("row_id") == F.count(F.lit(1)), F.min("row_id")).alias("_first"))     # null comes first
    is_first = (F.col("preferred_label") == F.col("_label")) & F.col("row_id").eqNullSafe(F.col("_first"))
    clean = lambda rows: representative_text(filter_usable_rows(materialize(rows)))
    found = materialize(clean(labelled.join(F.broadcast(first), is_first, "left_semi")))
    others = labelled.join(F.broadcast(found.select("preferred_label")), "preferred_label", "left_anti")
    texts = found.unionByName(clean(others))
    return materialize(texts.coalesce(-(-texts.count() // 10_000) or 1))


def make_text_samples(steps: DataFrame, label_groups: DataFrame, null_text: str = "") -> DataFrame:
    """Segments of 2+ rows to (tokens of the earlier steps, cluster of the last).

    Rows are cut into file-order segments (a new one at every step 0); each
    segment joins its earlier rows' texts with ' <sep> ', tokenizes the result
    once and puts '<cls>' in front. Segments whose last label has no cluster
    are dropped. sample_id is the segment's first row_id.
    """
    rows = steps.select("row_id", "split", "experience_order", "preferred_label",
                        combine_text("job_title_occ", "job_description_cp", null_text).alias("text"))
    marked = segment_numbers(rows, ["split", "row_id"],
                             F.coalesce(F.col("experience_order") == 0, F.lit(False)), "_seg")
    grouped = (marked.groupBy("split", "_seg")
                     .agg(F.min("row_id").alias("sample_id"),
                          F.array_sort(F.collect_list(F.struct(
                              F.col("row_id").alias("o"), F.col("text").alias("t"),
                              F.col("preferred_label").alias("l")))).alias("_a"))
                     .where(F.size("_a") >= 2))
    joined = F.array_join(F.transform(F.slice("_a", 1, F.size("_a") - 1), lambda x: x["t"]),
                          f" {SEP} ")
    samples = grouped.select(
        "sample_id", "split", F.concat(F.array(F.lit(CLS)), tokenize(joined)).alias("tokens"),
        F.element_at("_a", -1)["l"].alias("_last"), F.size("_a").cast("int").alias("n_steps"))
    clusters = label_groups.select(F.col("preferred_label").alias("_last"),
                                   F.col("cluster_id").alias("target"))
    return samples.join(clusters, "_last").select("sample_id", "split", "tokens", "target",
                                                  "n_steps")


def class_counts(samples: DataFrame) -> DataFrame:
    """Samples per (split, target class); absent classes get no row."""
    return samples.groupBy("split", "target").agg(F.count(F.lit(1)).alias("n"))


def class_domain(label_groups: DataFrame) -> DataFrame:
    """Every class 0..K-1 (K = 1 + largest cluster id) with its default name
    and number of taxonomy labels."""
    k = label_groups.agg(F.max("cluster_id").alias("mx"))
    ids = k.where(F.col("mx").isNotNull()) \
           .select(F.explode(F.sequence(F.lit(0), F.col("mx"))).alias("cluster_id"))
    sizes = label_groups.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_labels"))
    return ids.join(sizes, "cluster_id", "left").select(
        F.col("cluster_id").cast("int"), F.concat(F.lit("Cluster "), F.col("cluster_id").cast("string")).alias("name"),
        F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"))


def class_weights(domain: DataFrame, counts: DataFrame, split: str = "train",
                  eps: float = 1e-6) -> DataFrame:
    """N / (K * (n + eps)) for every class of the domain; absent classes have n = 0.

    The domain has one row per class, so the totals are windows over K rows.
    """
    train = counts.where(F.col("split") == split).select(F.col("target").alias("cluster_id"), "n")
    per_class = domain.select("cluster_id").join(train, "cluster_id", "left") \
                      .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    everything = Window.partitionBy()
    return per_class.select(
        "cluster_id", "n",
        (F.sum("n").over(everything).cast("double")
         / (F.count(F.lit(1)).over(everything) * (F.col("n") + F.lit(eps)))).alias("weight"))


def top_classes(samples: DataFrame, n: int | None = 10, split: str = "train") -> DataFrame:
    """The ``n`` most frequent target classes of one split, ties to the first seen."""
    counts = samples.where(F.col("split") == split).groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.min("sample_id").alias("first"))
    order = [F.desc("n"), F.asc("first")]
    top = counts.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("target").alias("cluster_id"), "n")


def keep_top_classes(samples: DataFrame, n: int | None = 10) -> DataFrame:
    """Samples of every split whose target is one of the top ``n`` training classes."""
    if n is None:
        return samples
    top = top_classes(samples, n).select(F.col("cluster_id").alias("target"))
    return samples.join(F.broadcast(top), "target", "left_semi").select(*samples.columns)


def attach_target_cluster(steps: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Per person with 2+ ordered steps, the curated cluster of the last step's
    label (exact match); persons whose label has no cluster are dropped."""
    rows = steps.where(F.col("experience_order").isNotNull())
    last = rows.groupBy(F.col("person_id").alias("entity_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min("split").alias("split"),
        F.max(F.struct("experience_order", "row_id", "preferred_label")).alias("_last"))
    clusters = label_groups.select(F.col("preferred_label").alias("target_label"), "cluster_id")
    return (last.where(F.col("n") >= 2)
                .select("entity_id", "split", F.col("_last.preferred_label").alias("target_label"))
                .join(clusters, "target_label")
                .select("entity_id", "split", "target_label", "cluster_id"))


# ------------------------------------------------------------------- next item

def encode_step_items(steps: DataFrame, vocab: DataFrame, title: str = "job_title_cp") -> DataFrame:
    """Step rows with an ``item_id``: the title's id, V+1 when null or unknown.

    Encoding the step rows before grouping keeps to a single regroup."""
    unk = unknown_id(vocab)
    known = real_items(vocab).select(F.col("term").alias(title), F.col("id").alias("item_id"))
    return steps.join(known, title, "left").withColumn(
        "item_id", F.coalesce("item_id", F.lit(unk)).cast("int"))


def make_item_samples(steps: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per person with 2+ steps: input item ids, the target id, the length."""
    encoded = encode_step_items(steps, vocab)
    hist = build_sequences(encoded, item="item_id").where(F.col("n_steps") >= 2)
    return hist.select(
        "entity_id", "split",
        F.slice("items", 1, F.col("n_steps") - 1).alias("input_ids"),
        F.element_at("items", -1).alias("target"),
        (F.col("n_steps") - 1).cast("int").alias("length"),
        "first_row_id")


def assign_batches(samples: DataFrame, batch_size: int = 64, seed: int = 42,
                   shuffle_splits: tuple[str, ...] = ("train",)) -> DataFrame:
    """Fixed-size batches per split: in first_row_id order, or, for the
    ``shuffle_splits``, in a pseudo-random order fixed by ``seed``."""
    shuffled = F.col("split").isin(list(shuffle_splits)) if shuffle_splits else F.lit(False)
    key = F.when(shuffled, F.xxhash64(F.lit(seed), F.col("entity_id"))).otherwise(F.lit(0))
    keyed = samples.withColumn("_k", key).withColumn(
        "_o", F.when(shuffled, F.col("entity_id")).otherwise(F.col("first_row_id")))
    ranked = global_row_number(keyed, ["_k", "_o"], "_r", group_cols=["split"])
    return ranked.withColumn("batch_no", ((F.col("_r") - 1) / batch_size).cast("int")) \
                 .withColumn("pos", ((F.col("_r") - 1) % batch_size).cast("int")) \
                 .drop("_k", "_o", "_r")


def pad_to_batch_max(batched: DataFrame) -> DataFrame:
    """Right-pad input ids with 0 to the longest input of the sample's batch."""
    longest = F.max("length").over(Window.partitionBy("split", "batch_no"))
    return batched.select(
        "entity_id", "split", "batch_no",
        F.concat("input_ids", F.array_repeat(F.lit(0), longest - F.col("length"))).alias("padded_ids"),
        "length", "target")


# Reference SQL (DuckDB dialect) over views named after the tables.

FILTER_USABLE_ROWS_SQL = f"""
SELECT row_id, preferred_label, text FROM (
  SELECT row_id, preferred_label,
         {normalize_text_sql(combine_text_sql('job_title_occ', 'job_description_cp'))} AS text
  FROM career_steps
  WHERE split = 'train' AND preferred_label IS NOT NULL AND preferred_label <> '')
WHERE text <> ''
"""

REPRESENTATIVE_TEXT_SQL = f"""
SELECT preferred_label, arg_min(text, row_id) AS text, min(row_id) AS row_id
FROM ({FILTER_USABLE_ROWS_SQL}) GROUP BY preferred_label
"""

MAKE_TEXT_SAMPLES_SQL = f"""
WITH m AS (
  SELECT row_id, split, preferred_label,
         {tokenize_sql(combine_text_sql('job_title_occ', 'job_description_cp'))} AS tokens,
         sum(CASE WHEN experience_order = 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY split ORDER BY row_id ROWS UNBOUNDED PRECEDING) AS seg
  FROM career_steps),
g AS (
  SELECT split, min(row_id) AS sample_id, list(tokens ORDER BY row_id) AS toks,
         list(preferred_label ORDER BY row_id)[-1] AS last_label, count(*) AS n
  FROM m GROUP BY split, seg HAVING count(*) >= 2)
SELECT g.sample_id, g.split,
       ['<cls>'] || flatten(list_transform(list_slice(g.toks, 1, g.n - 1),
                                           lambda x, i: CASE WHEN i = 1 THEN x ELSE ['<sep>'] || x END))
         AS tokens,
       lg.cluster_id AS target, CAST(g.n AS INT) AS n_steps
FROM g JOIN label_groups lg ON lg.preferred_label = g.last_label
"""

CLASS_COUNTS_SQL = f"""
SELECT split, target, count(*) AS n FROM ({MAKE_TEXT_SAMPLES_SQL}) GROUP BY split, target
"""

CLASS_DOMAIN_SQL = """
SELECT CAST(i AS INT) AS cluster_id, 'Cluster ' || CAST(i AS VARCHAR) AS name,
       (SELECT count(*) FROM label_groups g WHERE g.cluster_id = i) AS n_labels
FROM range(0, (SELECT max(cluster_id) + 1 FROM label_groups)) t(i)
"""

CLASS_WEIGHTS_SQL = f"""
WITH d AS ({CLASS_DOMAIN_SQL}),
c AS (SELECT target, count(*) AS n FROM ({MAKE_TEXT_SAMPLES_SQL}) WHERE split = 'train'
      GROUP BY target),
j AS (SELECT d.cluster_id, coalesce(c.n, 0) AS n FROM d LEFT JOIN c ON c.target = d.cluster_id)
SELECT cluster_id, n, sum(n) OVER () / (count(*) OVER () * (n + 0.000001)) AS weight FROM j
"""

TOP_CLASSES_SQL = f"""
WITH c AS (SELECT target, count(*) AS n, min(sample_id) AS first
           FROM ({MAKE_TEXT_SAMPLES_SQL}) WHERE split = 'train' GROUP BY target)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first) AS INT) AS rank, target AS cluster_id, n
FROM c ORDER BY n DESC, first LIMIT 10
"""

KEEP_TOP_CLASSES_SQL = f"""
SELECT * FROM ({MAKE_TEXT_SAMPLES_SQL})
WHERE target IN (SELECT cluster_id FROM ({TOP_CLASSES_SQL}))
"""

ATTACH_TARGET_CLUSTER_SQL = """
WITH p AS (
  SELECT person_id AS entity_id, min(split) AS split, count(*) AS n,
         list(preferred_label ORDER BY experience_order DESC, row_id DESC)[1] AS target_label
  FROM career_steps WHERE experience_order IS NOT NULL GROUP BY person_id)
SELECT p.entity_id, p.split, p.target_label, g.cluster_id
FROM p JOIN label_groups g ON g.preferred_label = p.target_label WHERE p.n >= 2
"""

TOKEN_VOCABULARY_SQL = f"""
WITH s AS (SELECT sample_id, tokens FROM ({MAKE_TEXT_SAMPLES_SQL}) WHERE split = 'train'),
e AS (SELECT sample_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM s),
f AS (SELECT term, sample_id, pos FROM e
      QUALIFY row_number() OVER (PARTITION BY term ORDER BY sample_id, pos) = 1)
SELECT * FROM (VALUES ('<PAD>', 0), ('<CLS>', 1), ('<SEP>', 2), ('<UNK>', 3)) t(term, id)
UNION ALL
SELECT term, CAST(row_number() OVER (ORDER BY sample_id, pos) + 3 AS INT) AS id FROM f
"""

ENCODE_TOKENS_SQL = f"""
WITH s AS ({MAKE_TEXT_SAMPLES_SQL}),
v AS ({TOKEN_VOCABULARY_SQL}),
e AS (SELECT sample_id, split, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM s)
SELECT e.sample_id, e.split, list(coalesce(v.id, 3) ORDER BY e.pos) AS ids
FROM e LEFT JOIN v ON e.term = v.term GROUP BY e.sample_id, e.split
"""

PAD_OR_TRUNCATE_SQL = f"""
SELECT sample_id, split,
       list_slice(ids, 1, 512) || list_transform(range(greatest(512 - len(ids), 0)), lambda x: 0)
         AS fixed_ids,
       CAST(len(ids) AS INT) AS n_ids
FROM ({ENCODE_TOKENS_SQL})
"""

MAKE_ITEM_SAMPLES_SQL = f"""
WITH v AS ({ITEM_VOCABULARY_SQL}),
unk AS (SELECT id FROM v WHERE term = '<UNK>'),
real AS (SELECT term, id FROM v WHERE id BETWEEN 1 AND (SELECT id FROM unk) - 1),
s AS (SELECT c.person_id, c.split, c.experience_order, c.row_id,
             coalesce(real.id, (SELECT id FROM unk)) AS item_id
      FROM career_steps c LEFT JOIN real ON c.job_title_cp = real.term
      WHERE c.experience_order IS NOT NULL),
h AS (SELECT person_id AS entity_id, min(split) AS split,
             list(item_id ORDER BY experience_order, row_id) AS items, count(*) AS n,
             min(row_id) AS first_row_id
      FROM s GROUP BY person_id)
SELECT entity_id, split, list_slice(items, 1, n - 1) AS input_ids, items[n] AS target,
       CAST(n - 1 AS INT) AS length, first_row_id
FROM h WHERE n >= 2
"""

PAD_TO_BATCH_MAX_SQL = f"""
WITH b AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY split ORDER BY first_row_id) - 1) // 64 AS INT)
              AS batch_no
  FROM ({MAKE_ITEM_SAMPLES_SQL}))
SELECT entity_id, split, batch_no,
       input_ids || list_transform(range(max(length) OVER (PARTITION BY split, batch_no) - length),
                                   lambda x: 0) AS padded_ids,
       length, target
FROM b
"""
