"""Importance resampling of documents towards a target text distribution.

A document's features are its runs of one to three words, hashed into
buckets.  A bucket gains weight where the target texts hold it more often
than the corpus does.  Documents are drawn without replacement by their
summed gains plus Gumbel noise, which favours texts like the target without
cutting off the rest.

Texts are read twice: once to count the corpus's buckets and once to weigh
the documents.  Only one number per bucket reaches the driver between the two,
whatever the size of the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_words import Words, small_batches, split_words
from ledgerloom.operators.keys import number_rows
from ledgerloom.session import stage
from ledgerloom.sources.tables import read_table

#: Words are runs of digits, letters and anything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 3
_CRC_TABLE = np.array([zlib.crc32(bytes([n])) ^ zlib.crc32(b"\0") for n in range(256)], np.uint32)


def pushed(crc: np.ndarray, tables: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """CRCs after some zero bytes, by the tables that ``crc_ahead`` made for their number."""
    parts = [tables[which, place, (crc >> np.uint32(8 * place)) & np.uint32(255)] for place in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@lru_cache(maxsize=4096)
def crc_ahead(length: int) -> np.ndarray:
    """What each of the four bytes of a CRC-32 adds to it once ``length`` further bytes follow."""
    if length > 1:
        return pushed(crc_ahead(length // 2), crc_ahead(length - length // 2)[None])
    crc = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    return (crc >> np.uint32(8)) ^ _CRC_TABLE[crc & np.uint32(255)] if length else crc


class Features:
    """Hashed runs of words of some texts, each distinct run hashed once."""

    def __init__(self, texts: pa.Array):
        self.texts = len(texts)
        self.words: Words = split_words(texts, BETWEEN_WORDS)
        distinct = self.words.distinct.cast(pa.binary())
        self.crc = np.array([zlib.crc32(word) for word in distinct.to_pylist()], np.uint32)
        lengths, places = np.unique(pc.binary_length(distinct).to_numpy(), return_inverse=True)
        tables = lambda more: np.array([crc_ahead(length + more) for length in lengths.tolist()], np.uint32).reshape(-1, 4, 256)
        #: The CRC of each word with a space before it, and what that makes of the CRC of a run that it follows.
        self.after = pushed(np.full(len(places), zlib.crc32(b" "), np.uint32), tables(0), places) ^ self.crc
        self.ahead, self.ahead_of = tables(1), places

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length of runs: every distinct run's bucket, then each run's place among them and its text.

        A run is a shorter run and one more word, so pairs of their numbers
        stand for it; its CRC follows from those of its two parts.
        """
        numbers, owners = self.words.numbers, self.words.owners
        distinct = max(1, len(self.crc))
        crc, places = self.crc, numbers
        yield crc % BUCKETS, places, owners
        for more in range(1, LONGEST_RUN):
            # Runs that would reach into the next text are numbered too, so that longer runs line up with them.
            pairs = pa.array(places[:-1] * distinct + numbers[more:]).dictionary_encode()
            first, last = np.divmod(pairs.dictionary.to_numpy(), distinct)
            crc = pushed(crc[first], self.ahead, self.ahead_of[last]) ^ self.after[last]
            places = pairs.indices.to_numpy().astype(np.int64)
            inside = owners[: len(places)] == owners[more:]
            yield crc % BUCKETS, places[inside], owners[: len(places)][inside]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            for buckets, places, _ in Features(batch.column("text")).runs():
                totals += np.bincount(buckets[places], minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, rounded down."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1) * in_corpus / ((s + 1) * in_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight) of documents (doc_id, text)."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            features = Features(batch.column("text"))
            counts, weights = np.zeros((2, features.texts), np.int64)
            for buckets, places, owners in features.runs():
                each = np.bincount(owners, minlength=features.texts)
                summed = np.concatenate([[0], np.cumsum(gains[buckets][places])])
                ends = np.cumsum(each)
                weights += summed[ends] - summed[ends - each]
                counts += each
            words = np.bincount(features.words.owners, minlength=features.texts)
            columns = [batch.column("doc_id"), *map(pa.array, (words, counts, weights))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long"
    )


def importance_sample(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Draws ``percent`` % of the documents, preferring those that read like the target texts.

    Takes documents (doc_id, text) and target texts (text), further columns
    are ignored.  Returns for every document doc_id, n_features, weight,
    score and rank: 1, 2, 3... for the drawn ones by falling score, ties to
    the smaller doc_id, null for the rest.  Documents under ``least_words``
    words are never drawn and do not count towards the share.  A null or
    empty text has no features and weighs 0.  Rows that repeat a doc_id are
    drawn each by itself; a null doc_id counts like the text ``null`` and
    comes first in ties.  The noise depends on ``seed`` and doc_id alone.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weigh(documents, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = stage(scored, "weighed")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = number_rows(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its weight, and a rank for the 5 % drawn towards the benchmark texts."""
    return importance_sample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
