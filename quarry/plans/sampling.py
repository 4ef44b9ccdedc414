"""Repeatable random splits and samples, decided by a seeded hash of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SEED = 42


def _chance(*cols):
    """A number from 0 to 1 that depends on the seed and the columns alone."""
    return F.pmod(F.xxhash64(F.lit(SEED), *cols), F.lit(1_000_000)) / 1_000_000


def random_split(spark: SparkSession, tables_dir: str, test_part: float = 0.2) -> DataFrame:
    """Each request in the training or the test set."""
    requests = read_table(spark, tables_dir, "msg_requests", ["req_id"])
    return requests.select("req_id", F.when(_chance("req_id") < test_part, "test").otherwise("train").alias("split"))


def sample_rows(df: DataFrame, part: float) -> DataFrame:
    """Distinct rows with ``sampled``, how many of their copies the sample has, and ``held``.

    Copies are drawn one by one. The holdout is what equals no sampled row: all copies or none.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    drawn = F.size(F.filter(F.sequence(F.lit(1), F.col("_copies")), lambda i: _chance(*df.columns, i) < part)).cast("long")
    return copies.withColumn("sampled", drawn).withColumn("held", F.when(F.col("sampled") > 0, 0).otherwise(F.col("_copies"))).drop("_copies")


def sample_holdout(spark: SparkSession, tables_dir: str, part: float = 0.1) -> DataFrame:
    """A tenth of the assignment actions, and the actions that equal none of them, counted by action."""
    rows = sample_rows(read_table(spark, tables_dir, "task_actions"), part)
    return rows.groupBy("action_id").agg(F.sum("sampled").alias("sampled"), F.sum("held").alias("held"))
