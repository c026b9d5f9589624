"""Links from titles as people type them to occupations of a catalogue.

Names and titles are compared word by word, without case, accents, punctuation
or white space. All runs of words in a title are looked up among the names, so a
title costs its own length, however large the catalogue is.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

WORDS = regex.compile(r"[\p{L}\p{Nd}]+")


@F.pandas_udf(ArrayType(StringType()))
def words(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Lower-case words of letters and decimal digits, without accents."""
    def of(text: str | None) -> list[str]:
        plain = unicodedata.normalize("NFD", (text or "").lower())
        return WORDS.findall("".join(c for c in plain if not unicodedata.combining(c)))

    for batch in texts:
        yield batch.map(of)


def _runs(found: Column, longest: int) -> Column:
    """All runs of up to ``longest`` neighbouring words, joined by spaces."""
    lengths = F.sequence(F.lit(1), F.least(F.size(found), F.lit(longest)))
    runs = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(found) - n + 1), lambda start: F.array_join(F.slice(found, start, n), " "))))
    return F.array_distinct(runs)


def typed_titles(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Every distinct title of both tables, with ``n``, how often it occurs."""
    typed = steps.select(F.col("job_title_cp").alias("title")).unionByName(requests.select(F.explode("history").alias("title")))
    return typed.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n"))


def link_titles(titles: DataFrame, occupations: DataFrame) -> DataFrame:
    """``titles`` (title, n) with the occupation whose name fits best.

    A name, the preferred label or an alternative one, fits when its words stand
    side by side in the title. The name with the most words wins, then the
    smaller occupation id. ``whole`` tells whether the name has all the title's
    words. Titles without a fitting name keep null ids and labels."""
    names = occupations.select("occupation_id", "preferred_label", F.explode(
        F.concat(F.array("preferred_label"), F.coalesce("alt_labels", F.array().cast("array<string>")))).alias("name"))
    spelled = names.withColumn("words", words("name")).where(F.size("words") > 0).select(
        F.array_join("words", " ").alias("run"), F.size("words").alias("n_words"), "occupation_id", "preferred_label")
    index = spelled.groupBy("run", "n_words").agg(F.min(F.struct("occupation_id", "preferred_label")).alias("occupation"))
    longest = index.agg(F.max("n_words")).first()[0] or 0

    worded = titles.withColumn("words", words("title"))
    runs = worded.where((F.size("words") > 0) & F.lit(longest > 0)).select(
        "title", F.size("words").alias("title_words"), F.explode(_runs(F.col("words"), max(1, longest))).alias("run"))
    best = runs.join(index, "run").groupBy("title").agg(
        F.min(F.struct((-F.col("n_words")).alias("less"), "occupation.occupation_id", "occupation.preferred_label",
                       (F.col("n_words") == F.col("title_words")).alias("whole"))).alias("best"))
    return titles.join(best, "title", "left").select(
        "title", "n", "best.occupation_id", "best.preferred_label", F.coalesce("best.whole", F.lit(False)).alias("whole"))
