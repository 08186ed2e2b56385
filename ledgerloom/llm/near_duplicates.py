"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are alike if they share most of their word shingles.  Each gets a
signature of minimum hashes; documents that agree on a band of it are
candidates.  A candidate pair's signatures are compared one batch at a time,
and the pair is dropped once the posterior probability that it is similar
enough falls below a chosen chance of a miss.  What survives is verified on
the full shingle sets.

Groups of copies can be very large, so pairs within a group are never all
made.  Documents with equal shingle sets are one to begin with.  The rest of
a bucket meets one centre first, then a few others, and only where a bucket
still falls into separate groups do the remaining pairs across them count;
they are compared and verified block by block inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.session import stage
from ledgerloom.sources.tables import read_table

#: At a similarity of 0.8, one pair in 14,000 agrees on no band.
BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
BATCH = 20
#: Documents per side of a block of signature comparisons.
BLOCK = 256
#: Shingles of the texts that a task takes at a time, about, and columns of a matrix of them.
SHINGLES_AT_ONCE = 1 << 22
COLUMNS_AT_ONCE = 1 << 12

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BYTE_VALUES[[*range(9, 14), 32]] = 0
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_FACTORS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _BASE))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z as a-z.  A
    text of fewer words is one shingle, one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.array([], np.uint64)
    places = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int(places.max()) + 1
    values = _BYTE_VALUES[data[starts[0] :]] * powers(1 << longest.bit_length())[places]
    hashes = mixed(np.add.reduceat(values, starts - starts[0]))
    words = min(words, len(hashes))
    count = len(hashes) - words + 1
    shingles = np.zeros(count, np.uint64)
    for place in range(words):
        shingles += hashes[place : place + count] * _PLACES[place]
    return np.unique(mixed(shingles + np.uint64(words)))


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    values = shingles.astype(np.uint32)
    lowest = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 2048):
        part = values[start : start + 2048]
        lowest = np.minimum(lowest, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1))
    return lowest


def sketch(text: Column, words: int) -> Column:
    """A struct of a text's ``n_shingles``, ``set_hash``, ``signature`` (a byte
    per minimum hash) and ``buckets`` (one per band); null but for the first
    if it has no words."""

    @F.arrow_udf("struct<n_shingles: long, set_hash: binary, signature: binary, buckets: array<long>>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, sets, signatures, buckets = [], [], [], []
            for value in batch:
                shingles = shingle_set(value.as_py(), words)
                counts.append(len(shingles))
                if not len(shingles):
                    for column in (sets, signatures, buckets):
                        column.append(None)
                    continue
                lowest = minimum_hashes(shingles)
                bands = (lowest.astype(np.uint64).reshape(BANDS, BAND_ROWS) * _PLACES[:BAND_ROWS]).sum(axis=1)
                sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(lowest.astype(np.uint8).tobytes())
                buckets.append(mixed(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64))
            yield pa.StructArray.from_arrays(
                [
                    pa.array(counts, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.array(signatures, pa.binary()),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                ["n_shingles", "set_hash", "signature", "buckets"],
            )

    return sketched(text)


@lru_cache(maxsize=4)
def least_matches(similarity: float, miss: float) -> np.ndarray:
    """Per number of batches compared, the fewest matching hashes that keep a pair.

    With every similarity equally likely at first, fewer matches leave less
    than ``miss`` probability that the pair's is ``similarity`` or more.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    agree = grid + (1 - grid) / 256
    least = []
    for compared in range(BATCH, HASHES + 1, BATCH):
        matches = np.arange(compared + 1)[:, None]
        log_chance = matches * np.log(agree) + (compared - matches) * np.log1p(-agree)
        chance = np.exp(log_chance - log_chance.max(axis=1, keepdims=True))
        similar = chance[:, grid >= similarity].sum(axis=1) / chance.sum(axis=1)
        least.append(int(np.argmax(similar >= miss)))
    return np.array(least)


def may_be_similar(one: np.ndarray, other: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Places of the signature pairs, rows of both arrays, that no batch rules out."""
    alive = np.arange(len(one))
    matches = np.zeros(len(one), int)
    for batch, least in enumerate(least_matches(similarity, miss)):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (one[alive, part] == other[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, HASHES)


def verified(one: str, other: str, words: int, similarity: float, miss: float) -> Column:
    """Whether the documents in struct columns ``one`` and ``other`` are similar."""
    percent = round(100 * similarity)

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        sets = lru_cache(maxsize=64)(lambda text: shingle_set(text, words))
        for one_signature, other_signature, one_text, other_text in batches:
            found = np.zeros(len(one_text), bool)
            pairs = [signatures(column.to_pylist()) for column in (one_signature, other_signature)]
            for place in may_be_similar(*pairs, similarity, miss):
                left, right = sets(one_text[place].as_py()), sets(other_text[place].as_py())
                shared = len(np.intersect1d(left, right, assume_unique=True))
                found[place] = 100 * shared >= percent * (len(left) + len(right) - shared)
            yield pa.array(found)

    return similar(f"{one}.signature", f"{other}.signature", f"{one}.text", f"{other}.text")


def near_duplicates(
    documents: DataFrame, words: int = 5, similarity: float = 0.8, miss: float = 1e-4
) -> DataFrame:
    """Groups of near-duplicates among documents (doc_id, text).

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``similarity`` (in whole percent) or more.  Returns
    doc_id, n_shingles, component_id (the smallest doc_id that links reach)
    and kept (true for that document).  Texts that are null or have no words
    are linked with nothing.  doc_id must be unique.
    """
    sketches = stage(documents.select("doc_id", sketch(F.col("text"), words).alias("s")).select("doc_id", "s.*"), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    # Here and below groups are written before they are joined: a join straight after
    # the grouping could not split one text's copies or a large bucket over several tasks.
    sets = stage(sets.where("n > 1").drop("n"), "repeated")
    members = stage(
        sketches.join(sets, "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("id")),
        "copies",
    )
    firsts = members.where("doc_id = id and n_shingles > 0").select("id")
    listed = sketches.withColumnRenamed("doc_id", "id").join(firsts, "id", "left_semi")
    listed = listed.select("id", F.explode("buckets").alias("bucket"))
    shared = listed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    bucketed = stage(listed.join(stage(shared, "shared"), "bucket"), "buckets")
    suspects = bucketed.select("id").distinct()
    described = sketches.select(F.col("doc_id").alias("id"), "n_shingles", "signature").join(suspects, "id")
    texts = stage(
        documents.select(F.col("doc_id").alias("id"), "text").join(described, "id"),
        "suspects",
    )

    def links_among(pairs: DataFrame) -> DataFrame:
        side = lambda name: texts.select(F.col("id").alias(name), F.struct("n_shingles", "signature", "text").alias(f"{name}_is"))
        near_sizes = F.least("a_is.n_shingles", "b_is.n_shingles") * 100 >= round(100 * similarity) * F.greatest(
            "a_is.n_shingles", "b_is.n_shingles"
        )
        both = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        both = both.join(side("a"), "a").join(side("b"), "b").where(near_sizes)
        return both.where(verified("a_is", "b_is", words, similarity, miss)).select("a", "b")

    def apart(components: DataFrame | None) -> DataFrame:
        """Members (id, bucket, component) of the buckets that hold several components."""
        if components is None:
            return bucketed.withColumn("component", F.col("id"))
        now = bucketed.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        split = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return now.join(stage(split.where("low < high").select("bucket"), "split"), "bucket")

    def with_centres(open_buckets: DataFrame, order: Column) -> DataFrame:
        centres = open_buckets.groupBy("bucket").agg(F.min_by(F.struct("id", "component"), order).alias("centre"))
        met = open_buckets.join(stage(centres, "centres"), "bucket").where("component != centre.component")
        return met.select(F.col("id").alias("a"), F.col("centre.id").alias("b"))

    links = stage(links_among(with_centres(apart(None), F.col("id"))), "near")
    components = stage(connected_components(links), "components")
    by_chance = F.struct(F.xxhash64("id", "bucket"), F.col("id"))
    by_new_centres = lambda rest: links_among(with_centres(rest, by_chance))
    by_blocks = lambda rest: links_across(rest, texts, words, similarity, miss)
    for more_links in (by_new_centres, by_blocks):
        rest = stage(apart(components), "apart")
        if rest.isEmpty():
            break
        links = stage(more_links(rest), "near")
        tied = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        components = stage(connected_components(tied.union(links)), "components")

    component = F.coalesce("component", "id")
    return members.join(components, "id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common, as a matrix."""
    owners = np.repeat(np.arange(len(sets)), [len(part) for part in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    numbers = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[columns]
    order = np.argsort(numbers, kind="stable")
    owners, numbers = owners[order], numbers[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(numbers[-1]) + 1, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(numbers, [start, start + COLUMNS_AT_ONCE]))
        present = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        present[owners[part], numbers[part] - start] = 1
        shared += present @ present.T
    return shared


def links_across(open_buckets: DataFrame, texts: DataFrame, words: int, similarity: float, miss: float) -> DataFrame:
    """Links (a, b) between the separate components of each bucket.

    Members outside of a bucket's largest component meet all its members.
    Both are dealt into blocks and each two blocks are compared by
    themselves: signatures first, then the full sets of the survivors.  So a
    comparison holds two blocks in memory, texts travel once per block and
    not per pair, and one link at most returns for each two components.
    """
    parts = open_buckets.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("stray_blocks"),
    )
    sizes = stage(sizes, "bucket-sizes")
    block_of = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    meeting = lambda stray_block, block, stray: F.struct(
        F.xxhash64("bucket", stray_block, block).alias("comparison"), F.lit(stray).alias("stray")
    )
    as_member = F.transform(F.expr("sequence(0, stray_blocks - 1)"), lambda other: meeting(other, block_of("blocks"), False))
    as_stray = F.transform(F.expr("sequence(0, blocks - 1)"), lambda other: meeting(block_of("stray_blocks"), other, True))
    dealt = (
        open_buckets.join(sizes, "bucket")
        .join(texts.select("id", "n_shingles"), "id")
        .withColumn("meeting", F.explode(F.when(F.col("component") == F.col("main"), as_member).otherwise(F.concat(as_member, as_stray))))
        .select("id", "component", "n_shingles", "meeting.*")
    )
    packs = 1 + (dealt.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_AT_ONCE
    packed = dealt.drop("n_shingles").withColumn("pack", F.pmod("comparison", F.lit(packs)))
    percent = round(100 * similarity)

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.sort_values(["comparison", "id"], ignore_index=True)
        ids, components, signs = pack.id.to_numpy(), pack.component.to_numpy(), signatures(pack.signature)
        stray, texts_here = pack.stray.to_numpy(), dict(zip(pack.id, pack.text, strict=True))
        set_of = lru_cache(maxsize=4 * BLOCK)(lambda number: shingle_set(texts_here[number], words))
        found = []
        edges = np.flatnonzero(np.diff(pack.comparison.to_numpy(), prepend=0, append=0) != 0)
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            one, other = start + np.flatnonzero(stray[start:end]), start + np.flatnonzero(~stray[start:end])
            left, right = np.repeat(one, len(other)), np.tile(other, len(one))
            apart = components[left] != components[right]
            left, right = left[apart], right[apart]
            near = may_be_similar(signs[left], signs[right], similarity, miss)
            if not len(near):
                continue
            met, places = np.unique(ids[np.stack([left[near], right[near]])], return_inverse=True)
            left_set, right_set = places.reshape(2, -1)
            sets = [set_of(number) for number in met.tolist()]
            lengths = np.array([len(part) for part in sets])
            shared = shared_shingles(sets)[left_set, right_set]
            linked = near[100 * shared >= percent * (lengths[left_set] + lengths[right_set] - shared)]
            table = {"a": ids[left[linked]], "b": ids[right[linked]], "c": components[left[linked]], "d": components[right[linked]]}
            found.append(pd.DataFrame(table).drop_duplicates(["c", "d"]))
        return pd.concat(found)[["a", "b"]] if found else pd.DataFrame({"a": ids[:0], "b": ids[:0]})

    described = packed.join(texts.select("id", "signature", "text"), "id")
    return described.groupBy("pack").applyInPandas(compare, "a long, b long")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
