"""Ready-made jobs over the corpus tables of a data folder.

Each function takes a session and the folder holding ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet`` and returns a DataFrame with one
row for every row of its table, unless it says otherwise. Jobs that need a
tokenizer read it from the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm.bpe import encode_and_decode
from stepwise.llm.collocations import collocations
from stepwise.llm.language_id import identify_languages, learn_languages
from stepwise.llm.line_dedup import LineIndex, drop_repeated_lines
from stepwise.llm.mixing import mixed_order
from stepwise.llm.packing import pack_documents
from stepwise.llm.quality_rules import judge, labelled_statistics, learn_rules
from stepwise.llm.secret_scan import BASE_RULES, FORMAT_RULES, as_text, find_secrets
from stepwise.llm.simhash import near_duplicate_groups
from stepwise.llm.token_files import read_token_files, write_token_files
from stepwise.llm.top_k import top_k
from stepwise.llm.url_filter import UrlRule, filter_urls
from stepwise.llm.whitening import whiten
from stepwise.session import work_path
from stepwise.sources.tables import table_path

URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]

#: Whether an embedding is there and holds only finite numbers.
FINITE = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_tokenizer() -> str:
    """Path of the lower-case word tokenizer that the jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to,
    to compare the encoding of a corpus between versions."""
    coded = encode_and_decode(table(spark, data_dir, "documents"), word_tokenizer())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long lines that at least five
    documents share; the document with the largest id keeps them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, work_path(spark, "lines", unique=True))
    index.insert(docs)
    return drop_repeated_lines(docs, index).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back."""
    manifest = write_token_files(table(spark, data_dir, "documents"), word_tokenizer(),
                                 work_path(spark, "token_files", unique=True), end_id=1)
    return read_token_files(spark, manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. One in four documents is held out
    from learning, to measure the predictions on."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    rules = BASE_RULES + FORMAT_RULES
    found = find_secrets(table(spark, data_dir, "documents"), rules)
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{rule.kind}") for kind, rule in enumerate(BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(as_text(base, rules), 256).alias("base_sha256"),
                        as_text(F.col("spans"), rules).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by inner product of whole-number vectors, of every
    twentieth embedding among all others."""
    vectors = table(spark, data_dir, "embeddings").where(FINITE).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return top_k(vectors, "vec_id % 20 = 0", k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, judged by its URL."""
    return filter_urls(table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix in which each source has a share
    in proportion to the square root of its size."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mixed_order(docs).select("row.doc_id", "row.source", "block", "slot", "position")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict for every document, with rules learned from
    the labelled ones."""
    docs = table(spark, data_dir, "documents")
    rules = learn_rules(*labelled_statistics(docs, table(spark, data_dir, "labels")))
    return judge(docs, rules)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048
    tokens, with a checksum of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), word_tokenizer(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first eight principal components, each scaled to
    variance 1, from whole-number vectors: one row for each vector and component.
    ``deviation`` is null where it exceeds a long."""
    vectors = table(spark, data_dir, "embeddings").where(FINITE).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")) + 100_000).alias("vector"))
    found = whiten(vectors, components=8).select(
        "vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "explained", "identity_error",
        F.posexplode("whitened").alias("at", "whitened"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                        F.element_at("explained", F.col("at") + 1).alias("explained"), "identity_error")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language, such as fixed expressions
    and names, to extend a vocabulary with."""
    return collocations(table(spark, data_dir, "documents"), min_count=30, top=2000)
