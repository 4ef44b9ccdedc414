"""Partitions of large joins."""

from quarry.operators.joins import dealt_by_key


def test_partitions_grow_with_rows(spark):
    rows, other = spark.range(4000).withColumnRenamed("id", "k"), spark.range(0, 4000, 2)
    most = []
    for n in (2000, 4000):
        joined = dealt_by_key(rows.limit(n), "k", n, 100).join(other.hint("merge"), rows["k"] == other["id"])
        sizes = [len(part) for part in joined.rdd.glom().collect()]
        assert sum(sizes) == n // 2 and len(sizes) == n // 100
        most.append(max(sizes))
    assert max(most) <= 100
    assert dealt_by_key(rows, "k", 4000, 1000) is rows
