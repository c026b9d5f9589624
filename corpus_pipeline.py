"""From raw documents to token ids, ready for language-model training.

Each stage takes the session, the documents the stage before has kept and the
data folder, and returns a DataFrame. ``run`` writes every result below the
folder that all executors share and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm.bpe import encode_and_decode
from stepwise.llm.corpus_jobs import table, word_tokenizer
from stepwise.llm.line_dedup import LineIndex, drop_repeated_lines
from stepwise.llm.mixing import mixed_documents
from stepwise.llm.quality_rules import keep_good, labelled_statistics, learn_rules
from stepwise.llm.simhash import near_duplicate_groups
from stepwise.session import work_path


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents by rules learned from the labelled ones."""
    return keep_good(docs, learn_rules(*labelled_statistics(docs, table(spark, data_dir, "labels"))))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out long lines that at least five documents share, but for the last
    of them; ``n_chars`` follows the text."""
    index = LineIndex(spark, work_path(spark, "lines", unique=True))
    index.insert(docs)
    changed = F.col("n_dropped") > 0
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return drop_repeated_lines(docs, index).select(
        *[F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c)
          for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.
    Rows without an id stay."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that mixes their sources evenly."""
    return mixed_documents(docs)


def place_in_files(docs: DataFrame) -> Column:
    """A value that ascends in the order in which the rows of ``docs`` were
    written. Spark reads files in an order of its own, so this comes from the
    names of the files (a longer name has a higher number) and the rows in them.
    Rows that aren't read from files have the order of the DataFrame."""
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    try:
        docs.select(name, row)
    except AnalysisException:
        name, row = F.lit(""), F.monotonically_increasing_id()
    return F.struct(F.length(name).alias("name_length"), name.alias("file"), row.alias("row"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to. Sorting by
    ``position`` gives the mixed order."""
    return encode_and_decode(docs, word_tokenizer(), place_in_files(docs))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-pair encoding", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = work_path(spark, "pipeline", unique=True)
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
