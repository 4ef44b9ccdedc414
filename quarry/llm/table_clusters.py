"""K-means over integer vectors with tables of squared differences.

A vector's components are few different integers. Each block of vectors keeps, for every
dimension, the integers that occur in it and each vector's place among them. A round then
squares one difference for each dimension, occurring integer and centroid; distances are
looked up in these tables and added. All arithmetic is exact, so results don't depend on
how rows are spread.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.sources.tables import read_table

#: Integers for each unit of a component.
SCALE = 1024
#: Vectors with a greater integer are left out: squared distances must fit 64 bits.
GREATEST = 1 << 27


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right length and only finite components within bounds."""
    bound = F.lit(GREATEST / SCALE)
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < bound, F.lit(False))), F.lit(False))


def to_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors: their ids, the integers that occur in each dimension, and each vector's places among these."""

    def pack(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
            found = [np.unique(column, return_inverse=True) for column in np.floor(x * SCALE).astype(np.int64).T]
            values, places = zip(*found)
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([batch.column(0)], pa.list_(pa.int64())),
                "counts": pa.array([[len(v) for v in values]], pa.list_(pa.int32())),
                "integers": [np.concatenate(values).tobytes()],
                "places": [np.array(places, np.uint32).reshape(dimensions, -1).tobytes()],
            })

    return vectors.mapInArrow(pack, "ids array<long>, counts array<int>, integers binary, places binary")


class Block:
    """One block's integers and places, by dimension."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.integers = np.split(np.frombuffer(row["integers"], np.int64), np.cumsum(row["counts"])[:-1])
        self.places = np.frombuffer(row["places"], np.uint32).reshape(len(self.integers), -1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (ties: the smaller number) and squared distance."""
        total = np.zeros((len(self.ids), len(centroids)), np.int64)
        for integers, places, centres in zip(self.integers, self.places, centroids.T):
            table = (integers[:, None] - centres) ** 2
            total += table[places]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, n: int) -> np.ndarray:
        """Sum of the vectors of each cluster, from how often each integer occurs in it."""
        out = np.empty((n, len(self.integers)), np.int64)
        for d, (integers, places) in enumerate(zip(self.integers, self.places)):
            times = np.bincount(places.astype(np.int64) * n + cluster, minlength=len(integers) * n).reshape(-1, n)
            out[:, d] = integers @ times
        return out


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the floor of their vectors' mean; one without vectors stays. Only sums by cluster reach the driver."""
    n, dimensions = centroids.shape

    def add(batches):
        import pyarrow as pa

        count, total = np.zeros(n, np.int64), np.zeros((n, dimensions), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                cluster, _ = block.nearest(centroids)
                count += np.bincount(cluster, minlength=n)
                total += block.sums(cluster, n)
        which, dimension = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": which, "dimension": dimension, "n": count[which], "total": total.ravel()})

    parts = blocks.mapInArrow(add, "cluster long, dimension long, n long, total long")
    sums = parts.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    new = centroids.copy()
    for row in sums.where("n > 0").collect():
        new[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return new


def cluster(vectors: DataFrame, vector_id: Column, vector: Column, dimensions: int, k: int, rounds: int, seed: int) -> tuple[DataFrame, list[list[int]]]:
    """``vector_id``, ``cluster`` and squared ``distance`` of every usable vector, and the final centroids.

    Components become integers, SCALE to a unit. The first centroids are the ``k`` vectors whose
    ids hash lowest with the seed (all, if there are fewer). Vectors that are null, of another
    length, or hold a null, infinite or very large component take no part.
    """
    session.checkpoint_root(vectors.sparkSession)
    rows = vectors.select(vector_id.cast("long").alias("id"), vector.alias("vector")).where(usable(F.col("vector"), dimensions))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.select(order.alias("order"), "vector").orderBy("order", "vector").limit(k).collect()
    centroids = np.floor(np.array([r["vector"] for r in chosen], np.float64).reshape(-1, dimensions) * SCALE).astype(np.int64)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vector_id long, cluster int, distance long"), []
    blocks = to_blocks(rows, dimensions).checkpoint()
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches):
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                nearest, distance = Block(row).nearest(centroids)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["vector_id", "cluster", "distance"])

    return blocks.mapInArrow(assign, "vector_id long, cluster int, distance long"), centroids.tolist()


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with each vector's distance and the inertia of its cluster and of all."""
    session.prepare(spark)
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    members, centroids = cluster(vectors, F.col("vec_id"), F.col("embedding"), dimensions=64, k=8, rounds=10, seed=3)
    members = members.checkpoint()
    inertia = {r["cluster"]: r["s"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(facts), "cluster").select(
        F.col("vector_id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
