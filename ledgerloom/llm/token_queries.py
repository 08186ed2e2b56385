"""Jobs over the ``documents`` table that need a tokenizer file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode_and_decode
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.sources.tables import read_table

WORD_BPE_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str = WORD_BPE_FILE) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    documents = read_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", encode_and_decode(F.col("text"), tokenizer_file()).alias("codec"))
    return encoded.select(
        "doc_id",
        F.size("codec.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("codec.ids", " "), 256).alias("ids_sha256"),
        F.sha2("codec.decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens per document, marking those longer than the context."""
    documents = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    counted = documents.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_file()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
