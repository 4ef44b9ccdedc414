"""Repeats within a horizon, with one key that has most of all rows."""

import random

from pyspark.sql import functions as F

from quarry.operators.dedup import mark_repeats


def restated(rows, horizon):
    last, out = {}, {}
    for t, i, key in sorted((t, i, key) for i, t, key in rows if key is not None and t is not None):
        out[i] = key in last and t - last[key] < horizon
        if not out[i]:
            last[key] = t
    return {i: out.get(i, False) for i, _, _ in rows}


def test_repeats(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(-500, 3000), "hot") for i in range(700)] + [(1000 + i, rng.randint(0, 900), f"k{i % 150}") for i in range(600)]
    rows += [(2000, 5, None), (2001, 5, None), (2002, None, "k1"), (2003, 7, "alone"), (2004, 40, "edge"), (2005, 140, "edge"), (2006, 40, "edge"), (2007, 239, "edge")]
    df = spark.createDataFrame(rows, "i long, s long, k string").select("i", F.timestamp_seconds("s").alias("at"), "k", F.lit(1).alias("key")).repartition(6)
    for horizon in (100, 900, 10_000):
        assert {r.i: r.is_repeat for r in mark_repeats(df, "k", "at", "i", horizon).collect()} == restated(rows, horizon)
    assert mark_repeats(df.limit(0), "k", "at", "i").count() == 0
