"""Exact top-k search by inner product, pruned a block at a time.

Vectors are cut into ranges of ids, and a range into small blocks that keep
the highest and lowest value of each component.  From these follows the most
that any vector of a block can score for a query.  A query visits the blocks
in descending order of that bound and stops when it falls below the query's
k-th best score so far, so nothing that could enter its result is skipped.

Queries and candidates meet range by range: the ranges, not the rows, are
paired, and each pair returns k rows per query at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

#: Consecutive ids per candidate range and per query range; both bound a task's memory.
CANDIDATE_RANGE = 1 << 13
QUERY_RANGE = 1 << 16
BLOCK = 64
QUERIES_AT_ONCE = 256
LOWEST = np.iinfo(np.int64).min


def quantised(vector: Column) -> Column:
    """Components as floor(256 x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def search_range(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids, both (queries, k), of each query's best vectors; unused places have ``LOWEST``."""
    order = np.argsort(ids, kind="stable")
    pad = -len(ids) % BLOCK
    ids = np.concatenate([ids[order], np.full(pad, -1)]).reshape(-1, BLOCK)
    real = np.concatenate([np.ones(len(order), bool), np.zeros(pad, bool)]).reshape(-1, BLOCK)
    vectors = vectors[order]
    vectors = np.concatenate([vectors, np.repeat(vectors[-1:], pad, axis=0)]).reshape(len(ids), BLOCK, -1)
    bounds = np.maximum(queries, 0) @ vectors.max(axis=1).T + np.minimum(queries, 0) @ vectors.min(axis=1).T
    visits = np.argsort(-bounds, axis=1, kind="stable")

    best = np.full((len(queries), k), LOWEST)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    open_queries = np.arange(len(queries))
    for step in range(len(ids)):
        blocks = visits[open_queries, step]
        going = bounds[open_queries, blocks] >= best[open_queries, -1]
        open_queries, blocks = open_queries[going], blocks[going]
        if not len(open_queries):
            break
        scores = np.matmul(vectors[blocks], queries[open_queries, :, None])[:, :, 0].astype(np.int64)
        scores[~real[blocks] | (ids[blocks] == query_ids[open_queries, None])] = LOWEST
        scores = np.concatenate([best[open_queries], scores], axis=1)
        found = np.concatenate([best_ids[open_queries], ids[blocks]], axis=1)
        top = np.lexsort((found, -scores.astype(np.float64)), axis=1)[:, :k]
        best[open_queries] = np.take_along_axis(scores, top, axis=1)
        best_ids[open_queries] = np.take_along_axis(found, top, axis=1)
    return best, best_ids


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best-scoring other vectors of each query among (vec_id, embedding).

    ``is_query`` picks the queries; every vector is a candidate.  A score is
    the integer inner product of the quantised vectors; equal scores go to
    the smaller vec_id.  Vectors that are null or hold nulls, NaN or
    infinities take no part, and vectors only meet others of their length.
    vec_id must be unique.  Scores must stay below 2**53.

    Returns query_id, rank (from 1), vec_id and score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id",
        quantised(F.col("embedding")).alias("vector"),
        F.size("embedding").alias("length"),
        F.floor(F.col("vec_id") / CANDIDATE_RANGE).alias("range"),
        F.floor(F.col("vec_id") / QUERY_RANGE).alias("query_range"),
        is_query.alias("is_query"),
    )
    queries = usable.where("is_query").drop("range")
    candidates = usable.drop("query_range")
    # New columns throughout, as both sides of the cogroup come from one table.
    anew = lambda table: table.select([F.col(name).alias(name) for name in table.columns])
    pairs = queries.select("length", "query_range").distinct().join(candidates.select("length", "range").distinct().transform(anew), "length")
    keys = ["length", "query_range", "range"]
    empty = {"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], np.int64)}

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame(empty)
        matrix = lambda column: np.array(column.tolist(), dtype=np.float64).reshape(len(column), -1)
        wanted, stored, ids = matrix(asked.vector), matrix(given.vector), given.vec_id.to_numpy()
        found = []
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            query_ids = asked.vec_id.to_numpy()[part]
            scores, matches = search_range(wanted[part], query_ids, stored, ids, k)
            table = {"query_id": np.repeat(query_ids, k), "vec_id": matches.ravel(), "score": scores.ravel()}
            found.append(pd.DataFrame(table)[scores.ravel() != LOWEST])
        return pd.concat(found)

    best_of_ranges = (
        anew(anew(queries).join(pairs, ["length", "query_range"]))
        .groupBy(*keys)
        .cogroup(candidates.join(pairs, ["length", "range"]).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best_of_ranges.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
