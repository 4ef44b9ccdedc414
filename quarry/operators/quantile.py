"""Exact quantiles of groups of any size.

A group's values are counted in equal ranges between its least and greatest; the range with
the wanted rank is divided again, until it holds one value. Only counts are shuffled, at most
RANGES a group, so a group with most of all rows is no more work than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.joins import small_side

RANGES = 4096


def exact_quantile(df: DataFrame, keys: list[str], value: str, part: int, of: int, out: str) -> DataFrame:
    """Per group, the least value that at least ``part`` of ``of`` equal parts of its rows don't exceed.

    ``value`` is a whole number; rows without one don't count, and groups without any are left out.
    Keys must not be null.
    """
    session.checkpoint_root(df.sparkSession)
    rows = df.select(*keys, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    rank = F.expr(f"({part} * count(1) + {of - 1}) div {of}")
    open_groups = rows.groupBy(*keys).agg(F.min("_v").alias("_low"), (F.max("_v") - F.min("_v") + 1).alias("_width"), rank.alias("_rank")).checkpoint()
    while open_groups.where("_width > 1").limit(1).count():
        step = F.expr(f"(_width + {RANGES - 1}) div {RANGES}")
        inside = rows.join(small_side(open_groups.withColumn("_step", step)), keys).where("_v >= _low and _v < _low + _width")
        counts = inside.groupBy(*keys, "_low", "_step", "_rank", F.expr("(_v - _low) div _step").alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range"))
        hit = counts.withColumn("_upto", upto).where("_upto >= _rank and _upto - _n < _rank")
        open_groups = hit.select(*keys, F.expr("_low + _range * _step").alias("_low"), F.col("_step").alias("_width"), F.expr("_rank - (_upto - _n)").alias("_rank")).checkpoint()
    return open_groups.select(*keys, F.col("_low").alias(out))
