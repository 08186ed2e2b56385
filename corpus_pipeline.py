"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the stage before it left (doc_id, text,
lang, source, n_chars) and all but the last return documents again.  Between
stages the documents are written as Parquet, so a lost executor costs no
more than the stage that is running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode_and_decode
from ledgerloom.llm.language_id import identify, learn_languages
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.secret_scan import masked
from ledgerloom.llm.token_queries import tokenizer_file
from ledgerloom.session import stage
from ledgerloom.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps every text that has letters, with the language found as its ``lang``."""
    network = learn_languages(documents)
    found = documents.select(F.struct("*").alias("document"), identify(F.col("text"), network).alias("found"))
    kept = found.where("found.score > 0").select(F.col("document").withField("lang", F.col("found.language")).alias("document"))
    return kept.select("document.*")


def one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates, the one with the smallest doc_id.

    Rows are told apart by a number of their own, so copies go even if they
    share a doc_id or have none.
    """
    # Written, so that a row keeps its number when the table is read again.
    rows = stage(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    members = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "document.doc_id"), "row")
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    # Written first: a join straight after the grouping could not split a large group over several tasks.
    groups = stage(members.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"), "groups")
    gone = members.join(groups, "component_id").where("row != first").select("row")
    return rows.join(gone, "row", "left_anti").select("document.*")


def without_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps all documents, with a mark in the place of every secret."""
    return documents.withColumn("text", masked(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def mixed_by_source(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents until the sources have their target weights."""
    copies = mix_sources(documents).where("copies > 0").select("doc_id", "source", F.col("copies").cast("int")).distinct()
    whole = documents.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & F.col("document.source").eqNullSafe(F.col("source"))
    repeated = whole.join(copies, same).select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document"))
    return repeated.select("document.*")


def encoded(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    codec = encode_and_decode(F.col("text"), tokenizer_file())
    return documents.select("doc_id", "source", "lang", codec.alias("codec")).select("doc_id", "source", "lang", "codec.*")


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed_by_source),
    ("encode", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to token ids."""
    documents = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        documents = stage(function(spark, documents, tables_dir), f"corpus-{name}")
    return documents
