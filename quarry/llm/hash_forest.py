"""Approximate nearest neighbours with a forest of sorted hash prefixes.

Rows are dealt into blocks of bounded size. In each block every tree keeps the long
hash strings of its rows in a sorted array. A query goes down each tree to the longest
prefix that it shares with a row, then up in all trees at once, one bit at a time,
until the shared prefixes hold enough candidates, which are then measured exactly.
The best of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.sources.tables import read_table

BLOCK_ROWS, QUERY_ROWS = 8192, 2048
TREES, BITS, SEED = 64, 32, 5
#: Candidates that the trees of a block must offer together, counted once a tree, before the ascent ends.
#: Embeddings without clusters need about this many for nine in ten of the true neighbours.
CANDIDATES = 8192


def hashes(vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = SEED) -> np.ndarray:
    """A hash string for each tree and vector: on which sides of random planes it lies, first plane first."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), trees, bits)
    return (sides * (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))).sum(2).T


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, candidates: int = CANDIDATES) -> pd.DataFrame:
    """The ``k`` nearest rows that the forest finds for each query, never a row of the query's own id."""
    codes, wanted = hashes(vectors), hashes(queries)
    order = np.argsort(codes, 1, kind="stable")
    codes = np.take_along_axis(codes, order, 1)
    open_, low, high = np.ones(len(queries), bool), np.zeros((TREES, len(queries)), np.int64), np.zeros((TREES, len(queries)), np.int64)
    for length in range(BITS, -1, -1):
        at = np.flatnonzero(open_)
        if not len(at):
            break
        rest = BITS - length
        for tree in range(TREES):
            start = wanted[tree, at] >> rest << rest
            low[tree, at] = np.searchsorted(codes[tree], start)
            high[tree, at] = np.searchsorted(codes[tree], start + (1 << rest))
        open_[at] = (high[:, at] - low[:, at]).sum(0) < candidates
    found = []
    for q in range(len(queries)):
        seen = np.zeros(len(ids), bool)
        for tree in range(TREES):
            seen[order[tree, low[tree, q] : high[tree, q]]] = True
        seen &= ids != query_ids[q]
        near = np.flatnonzero(seen)
        score = np.sqrt(((vectors[near] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[near], score))[:k]
        found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(rows: DataFrame, vec_id: Column, vector: Column, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (Euclidean distance) of each query's neighbours.

    Ids and vectors that are null, and vectors that are all zero or hold null or
    non-finite parts, take no part. Ties go to the smaller id; repeated rows count once.
    Vectors must have one length.
    """
    session.checkpoint_root(rows.sparkSession)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.select(vec_id.cast("long").alias("id"), vector.cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & sound).dropDuplicates(["id", "vector"]).checkpoint()
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("asks").cast("long")).alias("asks")).first()
    blocks, batches = -(-counts["n"] // BLOCK_ROWS) or 1, -(-(counts["asks"] or 0) // QUERY_ROWS) or 1
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.select("id", "vector", spread(blocks, 1).alias("block"), every(batches).alias("batch"))
    queries = rows.where("asks").select("id", "vector", spread(batches, 2).alias("batch"), every(blocks).alias("block"))

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if data.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(data["id"].to_numpy(), np.stack(data["vector"]), queries["id"].to_numpy(), np.stack(queries["vector"]), k)

    found = data.groupBy("block", "batch").cogroup(queries.groupBy("block", "batch")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest found for every hundredth embedding."""
    rows = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    return nearest(rows, F.col("vec_id"), F.col("embedding"), F.col("vec_id") % 100 == 0)
