"""Drop repeats of a key within a time horizon of the last kept row.

Rows of one key are taken in time order. The first is kept; a later row is a repeat when it
arrives less than ``horizon`` after the last *kept* row of its key, otherwise it is kept too.
Rows with a null key or time are always kept.

Time is cut into slices one horizon long, so at most one row of a key is kept in a slice.
Every slice is reduced to its first row and last time, which tell the kept rows except where
the last kept row stands in the way of part of a slice. Such slices are looked up again for
the first row after it. So a key with most of all rows is spread over all tasks, and what is
known of it in one place is a row for each slice. The rows themselves are never shuffled
while the keys that repeat are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.joins import small_side
from quarry.sources.tables import write_table


def kept_rows(times: DataFrame, horizon: int) -> DataFrame:
    """``key`` and the ``ids`` of its kept rows, for every key with several rows; ``times`` has key, t and id."""
    slices = times.withColumn("slice", F.expr(f"(t - pmod(t, {horizon})) div {horizon}"))
    facts = slices.groupBy("key", "slice").agg(F.min(F.struct("t", "id")).alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n"))
    left = facts.groupBy("key").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("slice", "first", "last"))).alias("slices"))
    left = left.where("n > 1").select("key", "slices", F.expr("slice(array(slices[0].first), 1, 0)").alias("kept"))
    # ``part`` is the slice in which the next kept row is to be looked up.
    walk = F.expr(f"""
        aggregate(slices, named_struct('kept', kept, 'part', cast(null as bigint)), (a, s) -> CASE
            WHEN a.part IS NOT NULL THEN a
            WHEN size(a.kept) = 0 OR s.first.t >= element_at(a.kept, -1).t + {horizon}
                THEN named_struct('kept', concat(a.kept, array(s.first)), 'part', cast(null as bigint))
            WHEN s.last < element_at(a.kept, -1).t + {horizon} THEN a
            ELSE named_struct('kept', a.kept, 'part', s.slice) END)
    """)
    done = None
    while True:
        walked = left.select("key", "slices", walk.alias("w")).select("key", "slices", "w.*").checkpoint()
        settled = walked.where("part IS NULL").select("key", F.col("kept.id").alias("ids"))
        done = settled if done is None else done.union(settled)
        partly = walked.where("part IS NOT NULL")
        if partly.isEmpty():
            return done
        after = partly.select("key", F.col("part").alias("slice"), F.expr(f"element_at(kept, -1).t + {horizon}").alias("after"))
        found = slices.join(after, ["key", "slice"]).where("t >= after").groupBy("key").agg(F.min(F.struct("t", "id")).alias("next"))
        left = partly.join(found, "key").select("key", F.expr("filter(slices, s -> s.slice > part)").alias("slices"), F.expr("concat(kept, array(next))").alias("kept"))


def mark_repeats(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    horizon_seconds: int = 86400,
    out: str = "is_repeat",
) -> DataFrame:
    """Add boolean ``out``: true for rows that repeat a kept row of ``key`` within the horizon.

    Rows of one time are taken in order of ``tie``, which must be unique.
    """
    spark = df.sparkSession
    session.checkpoint_root(spark)
    times = df.select(F.col(key).alias("key"), F.unix_micros(ts).alias("t"), F.col(tie).alias("id")).where("key IS NOT NULL AND t IS NOT NULL")
    folder = session.scratch_path(spark, "repeats")
    kept = write_table(kept_rows(write_table(times, f"{folder}/times"), horizon_seconds * 1_000_000), f"{folder}/kept")
    marks = small_side(kept.select(F.col("key").alias("_repeated"), F.col("ids").alias("_kept")))
    joined = df.join(marks, F.col(key) == F.col("_repeated"), "left")
    repeat = F.col(ts).isNotNull() & ~F.array_contains("_kept", F.col(tie))
    return joined.select(*df.columns, F.coalesce(repeat, F.lit(False)).alias(out))
