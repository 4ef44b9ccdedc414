"""Connected components of links between integer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each key's neighbours (only those on one side of it, by ``larger``) to the smallest of them and the key."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    side = both.where("b > a" if larger else "b < a").join(smallest, F.col("a") == F.col("k"))
    moved = side.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(smallest.where("m < k").select(F.col("k").alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root``, the smallest key that links lead to, for every linked key but the roots.

    ``links`` has two columns of integers. In each round every key's larger
    neighbours, then its smaller ones, are tied to the smallest of them, until only
    stars are left; that takes about as many rounds as the logarithm of the number of
    keys. Links stay in Spark; each round is checkpointed.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        known, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return now.select(F.col("a").alias("key"), F.col("b").alias("root"))
        now = _toward_smallest(_toward_smallest(now, True), False).checkpoint()
