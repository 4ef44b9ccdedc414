"""Power iteration over a graph that links members of common groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.joins import small_side
from quarry.sources.tables import write_table


def _normalized(values: DataFrame) -> DataFrame:
    """Values divided by the sum of their magnitudes."""
    total = values.select(F.sum(F.abs("x"))).first()[0]
    return values.withColumn("x", F.col("x") / F.lit(total))


def _start(member: str, seed: int):
    """A normally distributed number for each member, the same in every run."""
    uniform = lambda i: (F.pmod(F.xxhash64(F.lit(seed + i), F.col(member)), F.lit(1 << 40)) + 1) / F.lit(float(1 << 40))
    return F.sqrt(-2 * F.log(uniform(0))) * F.cos(2 * math.pi * uniform(1))


def power_iteration(pairs: DataFrame, group: str, member: str, others: str, steps: int, seed: int) -> DataFrame:
    """A value ``x`` for each member, near those of members that it shares many groups with.

    ``pairs`` are distinct (group, member) rows with the number of ``others`` in the group. In
    each step a member takes the mean of its neighbours, weighted by the groups they share. That is
    the sum over its groups without its own value, so work grows with the pairs and not with
    the links between members. It ends early once values change at a steady pace.
    """
    folder = session.scratch_path(pairs.sparkSession, "power_iteration")
    values = write_table(pairs.select(member).distinct().withColumn("x", _start(member, seed)), f"{folder}/0")
    steady = max(1e-5 / max(values.count(), 1), 1e-8)
    values, last = _normalized(values), math.inf
    for step in range(1, steps + 1):
        known = pairs.join(small_side(values.select(member, "x")), member)
        around = known.withColumn("around", F.sum("x").over(Window.partitionBy(group)) - F.col("x"))
        means = around.groupBy(member).agg((F.sum("around") / F.sum(others)).alias("x"), F.first("x").alias("before"))
        values = _normalized(write_table(means, f"{folder}/{step}"))
        change = values.select(F.sum(F.abs(F.col("x") - F.col("before")))).first()[0]
        if change is None or abs(change - last) <= steady:
            break
        last = change
    return values.select(member, "x")
