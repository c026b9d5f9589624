"""Vocabularies and id encodings for the two next-step models.

Vocabularies are tables (term, id), never driver-side dictionaries, so they
can grow with the data. Encoding explodes arrays, joins the vocabulary and
regroups in position order; the join is broadcast by the planner while the
vocabulary is small and becomes a skew-aware sort-merge join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.operators.ranking import global_row_number

PAD, CLS, SEP, UNK = "<PAD>", "<CLS>", "<SEP>", "<UNK>"


def item_vocabulary(steps: DataFrame, title: str = "job_title_cp") -> DataFrame:
    """Distinct non-null titles in code-point order get ids 1..V;
    '<PAD>' is 0 and '<UNK>' is V+1."""
    spark = steps.sparkSession
    titles = steps.where(F.col(title).isNotNull()).select(F.col(title).alias("term")).distinct()
    real = global_row_number(titles, ["term"], "id").select("term", F.col("id").cast("int"))
    unk = real.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("int").alias("id")) \
              .select(F.lit(UNK).alias("term"), "id")
    pad = spark.createDataFrame([(PAD, 0)], "term string, id int")
    return pad.unionByName(real).unionByName(unk)


def real_items(vocab: DataFrame) -> DataFrame:
    """Only the real titles (ids 1..V) of an item vocabulary."""
    return vocab.where((F.col("term") != PAD) & (F.col("term") != UNK))


def unknown_id(vocab: DataFrame) -> int:
    """The unknown id V+1 of an item vocabulary (one scalar to the driver)."""
    row = vocab.where(F.col("term") == UNK).agg(F.max("id")).first()
    return int(row[0]) if row and row[0] is not None else 1


def token_vocabulary(train_samples: DataFrame) -> DataFrame:
    """Four reserved ids, then every training token from id 4 in order of first
    appearance (samples by sample_id, tokens by position)."""
    spark = train_samples.sparkSession
    tokens = train_samples.select("sample_id", F.posexplode("tokens").alias("pos", "term"))
    first = tokens.groupBy("term").agg(F.min(F.struct("sample_id", "pos")).alias("f")) \
                  .select("term", F.col("f.sample_id").alias("s"), F.col("f.pos").alias("p"))
    numbered = global_row_number(first, ["s", "p"], "rn").select(
        "term", (F.col("rn") + 3).cast("int").alias("id"))
    fixed = spark.createDataFrame([(PAD, 0), (CLS, 1), (SEP, 2), (UNK, 3)], "term string, id int")
    return fixed.unionByName(numbered)


def _regroup(exploded: DataFrame, key: list[str], value: str, name: str) -> DataFrame:
    return exploded.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos").alias("p"), F.col(value).alias("v"))))
         .alias("_a")).select(*key, F.transform("_a", lambda x: x["v"]).alias(name))


def encode_tokens(samples: DataFrame, vocab: DataFrame, unknown: int = 3) -> DataFrame:
    """Token ids in order; a token outside the vocabulary gets ``unknown``."""
    exploded = samples.select("sample_id", "split", F.posexplode("tokens").alias("pos", "term"))
    joined = exploded.join(vocab, "term", "left").withColumn(
        "id", F.coalesce(F.col("id"), F.lit(unknown)))
    return _regroup(joined, ["sample_id", "split"], "id", "ids")


def encode_items(requests: DataFrame, vocab: DataFrame) -> DataFrame:
    """Title histories to item ids; anything not exactly a real title,
    nulls included, becomes V+1. Empty histories stay empty."""
    exploded = requests.select("request_id", F.posexplode("history").alias("pos", "term"))
    known = real_items(vocab)
    unk = unknown_id(vocab)
    joined = (exploded.join(known, "term", "left")
                      .withColumn("is_unk", F.col("id").isNull())
                      .withColumn("id", F.coalesce("id", F.lit(unk))))
    grouped = joined.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos").alias("p"), F.col("id").alias("v"))))
         .alias("_a"),
        F.count(F.when(F.col("is_unk"), 1)).cast("int").alias("n_unknown"))
    encoded = grouped.select("request_id", F.transform("_a", lambda x: x["v"]).alias("input_ids"),
                             "n_unknown")
    return (requests.select("request_id").join(encoded, "request_id", "left")
                    .select("request_id",
                            F.coalesce("input_ids", F.array().cast("array<int>")).alias("input_ids"),
                            F.coalesce("n_unknown", F.lit(0)).alias("n_unknown")))


def decode_ids(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Ids back to terms; an id outside the vocabulary becomes '<UNK>'."""
    exploded = encoded.select("request_id", F.posexplode("input_ids").alias("pos", "id"))
    joined = exploded.join(vocab, "id", "left").withColumn(
        "term", F.coalesce("term", F.lit(UNK)))
    decoded = _regroup(joined, ["request_id"], "term", "titles")
    return (encoded.select("request_id").join(decoded, "request_id", "left")
                   .select("request_id",
                           F.coalesce("titles", F.array().cast("array<string>")).alias("titles")))


# Reference SQL (DuckDB dialect) over views named after the tables.

ITEM_VOCABULARY_SQL = """
WITH t AS (SELECT DISTINCT job_title_cp AS term FROM career_steps WHERE job_title_cp IS NOT NULL),
r AS (SELECT term, CAST(row_number() OVER (ORDER BY term) AS INT) AS id FROM t)
SELECT '<PAD>' AS term, 0 AS id
UNION ALL SELECT term, id FROM r
UNION ALL SELECT '<UNK>' AS term, CAST(count(*) + 1 AS INT) AS id FROM r
"""

ENCODE_ITEMS_SQL = f"""
WITH v AS ({ITEM_VOCABULARY_SQL}),
unk AS (SELECT id FROM v WHERE term = '<UNK>'),
real AS (SELECT term, id FROM v WHERE id BETWEEN 1 AND (SELECT id FROM unk) - 1),
e AS (SELECT request_id, unnest(history) AS term, generate_subscripts(history, 1) AS pos
      FROM prediction_requests),
j AS (SELECT e.request_id, e.pos, coalesce(real.id, (SELECT id FROM unk)) AS id,
             real.id IS NULL AS is_unk
      FROM e LEFT JOIN real ON e.term = real.term),
g AS (SELECT request_id, list(id ORDER BY pos) AS input_ids,
             CAST(count(*) FILTER (WHERE is_unk) AS INT) AS n_unknown
      FROM j GROUP BY request_id)
SELECT r.request_id, coalesce(g.input_ids, []::INT[]) AS input_ids,
       coalesce(g.n_unknown, 0) AS n_unknown
FROM prediction_requests r LEFT JOIN g USING (request_id)
"""

DECODE_IDS_SQL = f"""
WITH v AS ({ITEM_VOCABULARY_SQL}),
enc AS ({ENCODE_ITEMS_SQL}),
e AS (SELECT request_id, unnest(input_ids) AS id, generate_subscripts(input_ids, 1) AS pos FROM enc),
g AS (SELECT e.request_id, list(coalesce(v.term, '<UNK>') ORDER BY e.pos) AS titles
      FROM e LEFT JOIN v ON e.id = v.id GROUP BY e.request_id)
SELECT enc.request_id, coalesce(g.titles, []::VARCHAR[]) AS titles
FROM enc LEFT JOIN g USING (request_id)
"""
