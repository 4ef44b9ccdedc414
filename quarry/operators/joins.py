"""Joins against dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sides whose optimizer estimate is below this are broadcast; larger ones are
# shuffled, where adaptive execution splits skewed partitions.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Most rows that a task should sort for a join.
ROWS_A_PART = 500_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (file sizes for scans; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast when the estimate proves the side small, else leave it to the planner."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def dealt_by_key(df: DataFrame, key: str, rows: int, rows_a_part: int = ROWS_A_PART) -> DataFrame:
    """Deal ``rows`` rows by a join key to as many partitions as keep the memory of a task bounded.

    Tables for which the session's number of shuffle partitions is enough are left to the planner.
    """
    parts = -(-rows // rows_a_part)
    return df.repartition(parts, key) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
