"""Profiles of the step table: sizes, shares, title frequencies and shapes.

Each profile is one aggregation with map-side partial aggregation, so only a
few rows per task cross the shuffle however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.text import RE2_WHITESPACE, strip_ws
from stepwise.operators.ranking import global_row_number

SPLIT_RANK = {"train": 0, "validation": 1, "test": 2}


def split_profile(steps: DataFrame, entity: str = "person_id",
                  title: str = "job_title_cp") -> DataFrame:
    """Rows, distinct entities and distinct non-null titles per split."""
    return steps.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(entity).alias("n_entities"),
        F.countDistinct(title).alias("n_titles"))


def approx_split_profile(steps: DataFrame, entity: str = "person_id",
                         title: str = "job_title_cp", rsd: float = 0.01) -> DataFrame:
    """split_profile with HyperLogLog++ distinct counts (fixed memory per group)."""
    return steps.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(entity, rsd).alias("n_entities_est"),
        F.approx_count_distinct(title, rsd).alias("n_titles_est"))


def split_share(steps: DataFrame) -> DataFrame:
    """Each split's rows and their share of the whole table."""
    per_split = steps.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_split.select("split", "n_rows", total.alias("total"),
                            (F.col("n_rows") / total).alias("share"))


def item_frequency(steps: DataFrame, title: str = "job_title_cp",
                   split: str | None = "train") -> DataFrame:
    """Occurrences of each non-null title (of one split), compared exactly."""
    rows = steps if split is None else steps.where(F.col("split") == split)
    return (rows.where(F.col(title).isNotNull())
                .groupBy(F.col(title).alias("title"))
                .agg(F.count(F.lit(1)).alias("n")))


def frequency_stats(freq: DataFrame) -> DataFrame:
    """Count of titles, most and least common, mean and median occurrences."""
    top = F.min(F.struct((-F.col("n")).alias("k"), F.col("title").alias("t")))
    bottom = F.min(F.struct(F.col("n").alias("k"), F.col("title").alias("t")))
    agg = freq.agg(
        F.count(F.lit(1)).alias("n_titles"), top.alias("_top"), bottom.alias("_bot"),
        F.avg("n").alias("mean_n"), F.median("n").alias("median_n"))
    return agg.select(
        "n_titles",
        F.col("_top.t").alias("top_title"), (-F.col("_top.k")).alias("top_n"),
        F.col("_bot.t").alias("bottom_title"), F.col("_bot.k").alias("bottom_n"),
        "mean_n", F.col("median_n").cast("double").alias("median_n"))


def top_items(freq: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most common titles, ties by title in code-point order."""
    ranked = freq.orderBy(F.desc("n"), "title").limit(n)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("n"), "title")).cast("int").alias("rank"),
        "title", "n")


def approx_top_titles(steps: DataFrame, k: int = 20, title: str = "job_title_cp",
                      split: str = "train", max_tracked: int = 10000) -> DataFrame:
    """Heavy-hitter titles from a frequent-items sketch of fixed size.

    Each task keeps at most ``max_tracked`` counters; the estimate of any
    title is off by at most about 3.5 / max_tracked of the rows.
    """
    rows = steps.where((F.col("split") == split) & F.col(title).isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(`{title}`, {int(k)}, {int(max_tracked)})").alias("t"))
    items = top.select(F.posexplode("t").alias("p", "e"))
    return items.select((F.col("p") + 1).cast("int").alias("rank"),
                        F.col("e.item").alias("title"),
                        F.col("e.count").cast("long").alias("n_est"))


def preview_rows(steps: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest row_id, without the catalogue text."""
    return steps.drop("description_en").orderBy("row_id").limit(n)


def distinct_items(steps: DataFrame, title: str = "job_title_cp") -> DataFrame:
    """Distinct non-null titles across all splits."""
    return steps.where(F.col(title).isNotNull()).select(F.col(title).alias("title")).distinct()


def union_splits(steps: DataFrame) -> DataFrame:
    """Train, validation and test rows in one sequence: (split rank, row_id)."""
    rank = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1) \
            .when(F.col("split") == "test", 2)
    rows = steps.select("row_id", "split", rank.cast("int").alias("split_rank")) \
                .where(F.col("split_rank").isNotNull())
    numbered = global_row_number(rows, ["split_rank", "row_id"], "seq")
    return numbered.select(F.col("seq").cast("long").alias("seq"), "row_id", "split", "split_rank")


def _lengths(steps: DataFrame) -> DataFrame:
    return (steps.where(F.col("experience_order").isNotNull())
                 .groupBy("split", "person_id")
                 .agg(F.count(F.lit(1)).alias("n_steps")))


def history_length_profile(steps: DataFrame) -> DataFrame:
    """Persons per history length, per split (a person counts in each split)."""
    return _lengths(steps).groupBy("split", "n_steps").agg(
        F.count(F.lit(1)).alias("n_entities"))


def approx_history_quantiles(steps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of history length per split."""
    q = F.percentile_approx("n_steps", [0.5, 0.9, 0.99], accuracy)
    return _lengths(steps).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_entities"), q.alias("q")).select(
        "split", "n_entities", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def history_quality_report(steps: DataFrame) -> DataFrame:
    """Persons per split whose histories break the expected shape."""
    rows = steps.where(F.col("experience_order").isNotNull()).select(
        "split", "person_id", "row_id", "experience_order")
    by_file = Window.partitionBy("split", "person_id").orderBy("row_id")
    flagged = rows.withColumn(
        "_down", F.lag("experience_order").over(by_file) > F.col("experience_order"))
    per_person = flagged.groupBy("split", "person_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("experience_order").alias("nd"),
        F.min("experience_order").alias("lo"), F.max("experience_order").alias("hi"),
        F.max(F.col("_down").cast("int")).alias("down"))
    report = per_person.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.count(F.when(F.col("n") == 1, 1)).alias("n_single"),
        F.count(F.when(F.col("lo") > 0, 1)).alias("n_late_start"),
        F.count(F.when(F.col("nd") < F.col("hi") - F.col("lo") + 1, 1)).alias("n_gaps"),
        F.count(F.when(F.col("n") > F.col("nd"), 1)).alias("n_ties"),
        F.count(F.when(F.col("down") == 1, 1)).alias("n_shuffled"))
    nulls = steps.groupBy("split").agg(
        F.count(F.when(F.col("experience_order").isNull(), 1)).alias("n_null_steps"))
    return (report.join(nulls, "split", "full")
                  .select("split", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                     ["n_entities", "n_single", "n_late_start", "n_gaps",
                                      "n_ties", "n_shuffled", "n_null_steps"]]))


def clean_taxonomy_label(c) -> "F.Column":
    """Surrounding whitespace, then one pair of enclosing quotes, then whitespace again."""
    once = strip_ws(c)
    quoted = once.startswith('"') & once.endswith('"') & (F.length(once) >= 2)
    unquoted = F.when(quoted,
                      once.substr(F.lit(2), F.length(once) - 2)).otherwise(once)
    return strip_ws(unquoted)


def taxonomy_coverage(steps: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Per split: rows, labelled rows, and rows the taxonomy maps exactly or
    after cleaning its labels of stray spaces and quotes."""
    exact = label_groups.select(F.col("preferred_label").alias("_l")).distinct() \
                        .withColumn("_exact", F.lit(True))
    cleaned = label_groups.select(clean_taxonomy_label(F.col("preferred_label")).alias("_l")) \
                          .distinct().withColumn("_clean", F.lit(True))
    rows = steps.select("split", F.col("preferred_label").alias("_l"))
    joined = rows.join(exact, "_l", "left").join(cleaned, "_l", "left")
    return joined.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_l").isNotNull() & (F.col("_l") != ""), 1)).alias("n_labeled"),
        F.count(F.when(F.col("_exact"), 1)).alias("n_exact"),
        F.count(F.when(F.col("_clean"), 1)).alias("n_cleaned"))


# Reference SQL (DuckDB dialect) stating what each profile returns, over
# views named after the tables; the tests compare the jobs with it.

ITEM_FREQUENCY_SQL = """
SELECT job_title_cp AS title, count(*) AS n
FROM career_steps WHERE split = 'train' AND job_title_cp IS NOT NULL GROUP BY 1
"""

SPLIT_PROFILE_SQL = """
SELECT split, count(*) AS n_rows, count(DISTINCT person_id) AS n_entities,
       count(DISTINCT job_title_cp) AS n_titles
FROM career_steps GROUP BY split
"""

SPLIT_SHARE_SQL = """
SELECT split, n_rows, sum(n_rows) OVER () AS total, n_rows / sum(n_rows) OVER () AS share
FROM (SELECT split, count(*) AS n_rows FROM career_steps GROUP BY split)
"""

FREQUENCY_STATS_SQL = f"""
WITH f AS ({ITEM_FREQUENCY_SQL})
SELECT count(*) AS n_titles,
       (SELECT title FROM f ORDER BY n DESC, title LIMIT 1) AS top_title, max(n) AS top_n,
       (SELECT title FROM f ORDER BY n, title LIMIT 1) AS bottom_title, min(n) AS bottom_n,
       avg(n) AS mean_n, CAST(median(n) AS DOUBLE) AS median_n
FROM f
"""

TOP_ITEMS_SQL = f"""
WITH f AS ({ITEM_FREQUENCY_SQL})
SELECT CAST(row_number() OVER (ORDER BY n DESC, title) AS INT) AS rank, title, n
FROM f ORDER BY n DESC, title LIMIT 20
"""

DISTINCT_ITEMS_SQL = """
SELECT DISTINCT job_title_cp AS title FROM career_steps WHERE job_title_cp IS NOT NULL
"""

PREVIEW_ROWS_SQL = """
SELECT * EXCLUDE (description_en) FROM career_steps ORDER BY row_id LIMIT 5
"""

UNION_SPLITS_SQL = """
SELECT row_number() OVER (ORDER BY split_rank, row_id) AS seq, row_id, split, split_rank
FROM (SELECT row_id, split,
             CAST(CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1
                             WHEN 'test' THEN 2 END AS INT) AS split_rank
      FROM career_steps)
WHERE split_rank IS NOT NULL
"""

HISTORY_LENGTH_PROFILE_SQL = """
SELECT split, n_steps, count(*) AS n_entities
FROM (SELECT split, person_id, count(*) AS n_steps FROM career_steps
      WHERE experience_order IS NOT NULL GROUP BY split, person_id)
GROUP BY split, n_steps
"""

HISTORY_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT split, person_id, experience_order,
         lag(experience_order) OVER (PARTITION BY split, person_id ORDER BY row_id)
           > experience_order AS down
  FROM career_steps WHERE experience_order IS NOT NULL),
p AS (
  SELECT split, person_id, count(*) AS n, count(DISTINCT experience_order) AS nd,
         min(experience_order) AS lo, max(experience_order) AS hi,
         bool_or(coalesce(down, false)) AS down
  FROM r GROUP BY split, person_id),
rep AS (
  SELECT split, count(*) AS n_entities,
         count(*) FILTER (WHERE n = 1) AS n_single,
         count(*) FILTER (WHERE lo > 0) AS n_late_start,
         count(*) FILTER (WHERE nd < hi - lo + 1) AS n_gaps,
         count(*) FILTER (WHERE n > nd) AS n_ties,
         count(*) FILTER (WHERE down) AS n_shuffled
  FROM p GROUP BY split),
nul AS (
  SELECT split, count(*) FILTER (WHERE experience_order IS NULL) AS n_null_steps
  FROM career_steps GROUP BY split)
SELECT split, coalesce(n_entities, 0) AS n_entities, coalesce(n_single, 0) AS n_single,
       coalesce(n_late_start, 0) AS n_late_start, coalesce(n_gaps, 0) AS n_gaps,
       coalesce(n_ties, 0) AS n_ties, coalesce(n_shuffled, 0) AS n_shuffled,
       coalesce(n_null_steps, 0) AS n_null_steps
FROM rep FULL JOIN nul USING (split)
"""

_STRIP = f"'^{RE2_WHITESPACE}+|{RE2_WHITESPACE}+$'"

TAXONOMY_COVERAGE_SQL = f"""
WITH s1 AS (SELECT preferred_label AS raw,
                   regexp_replace(preferred_label, {_STRIP}, '', 'g') AS once FROM label_groups),
s2 AS (SELECT CASE WHEN length(once) >= 2 AND starts_with(once, '"') AND ends_with(once, '"')
                   THEN substr(once, 2, length(once) - 2) ELSE once END AS unq FROM s1),
ex AS (SELECT DISTINCT preferred_label AS l FROM label_groups),
cl AS (SELECT DISTINCT regexp_replace(unq, {_STRIP}, '', 'g') AS l FROM s2)
SELECT c.split, count(*) AS n_rows,
       count(*) FILTER (WHERE c.preferred_label IS NOT NULL AND c.preferred_label <> '') AS n_labeled,
       count(ex.l) AS n_exact, count(cl.l) AS n_cleaned
FROM career_steps c LEFT JOIN ex ON c.preferred_label = ex.l
                    LEFT JOIN cl ON c.preferred_label = cl.l
GROUP BY c.split
"""
