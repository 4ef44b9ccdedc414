"""Clusters by lookup tables against plain arithmetic, and what fingerprints must have in common."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import phrase_prints, table_clusters


def test_clusters(spark):
    rng = np.random.default_rng(5)
    x = [v.tolist() for v in np.concatenate((rng.normal(0, 1, (200, 6)), rng.normal(4, 1, (150, 6))))] + [[0.0] * 6] * 5
    odd = [None, [], [1.0] * 5, [None] * 6, [math.inf] * 6, [math.nan] * 6, [1e30] * 6]
    df = spark.createDataFrame([(i, v, "taken") for i, v in enumerate(x + odd)], "vec_id long, v array<double>, cluster string").repartition(5)
    members, centroids = table_clusters.cluster(df, F.col("vec_id"), F.col("v"), dimensions=6, k=4, rounds=7, seed=3)

    points = [[math.floor(1024 * c) for c in v] for v in x]
    start = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:4]
    centres = [points[i] for i in start]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres))

    for _ in range(7):
        own = [nearest(p)[1] for p in points]
        groups = [[p for p, o in zip(points, own) if o == k] for k in range(4)]
        centres = [[sum(c) // len(g) for c in zip(*g)] if g else centres[k] for k, g in enumerate(groups)]
    assert centroids == centres
    assert {(r.vector_id, r.distance, r.cluster) for r in members.collect()} == {(i, *nearest(p)) for i, p in enumerate(points)}


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5])], "vec_id long, v array<double>")
    members, centroids = table_clusters.cluster(one, F.col("vec_id"), F.col("v"), dimensions=2, k=8, rounds=2, seed=3)
    assert centroids == [[512, -512]] and [tuple(r) for r in members.collect()] == [(1, 0, 0)]
    members, centroids = table_clusters.cluster(one.limit(0), F.col("vec_id"), F.col("v"), dimensions=2, k=8, rounds=2, seed=3)
    assert centroids == [] and members.count() == 0


def made_up(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop 中é", k=rng.randint(2, 9))) for _ in range(n))


def test_phrases_do_not_depend_on_their_place():
    shared = made_up(1, 400)
    texts = [shared, made_up(2, 37) + shared, "x" * 5000 + shared + "y" * 999]
    names = []
    for t in texts:
        symbols, first = np.frombuffer(t.encode("utf-32-le"), np.uint32).astype(np.uint64), np.array([0])
        for _ in range(phrase_prints.LEVELS):
            symbols, first = phrase_prints.parse(symbols, first)
        names.append(symbols.tolist())
    inner = names[0][6:-6]
    assert len(inner) > 100
    for other in names[1:]:
        at = other.index(inner[0])
        assert other[at : at + len(inner)] == inner


def test_fingerprints_of_texts_together_and_alone():
    texts = ["", "a", "aaaa", "ab", "ab" * 900, made_up(3, 300), made_up(4, 1), "\x00", made_up(3, 300)]
    assert phrase_prints.fingerprints(texts) == [phrase_prints.fingerprints([t])[0] for t in texts]
    assert phrase_prints.fingerprints([]) == [] and len(set(phrase_prints.fingerprints(texts))) == len(set(texts))


def test_likeness_follows_the_shared_part(spark):
    first, second = made_up(5, 900), made_up(6, 900)
    rows = [(share, first, first[: int(len(first) * share)] + second[int(len(second) * share) :], "taken") for share in (0.0, 0.5, 0.9, 1.0)]
    df = spark.createDataFrame([*rows, (-1.0, None, "", "taken"), (-2.0, "", "text", "taken")], "share double, a string, b string, likeness string")
    prints = phrase_prints.add_fingerprints(df, {"a": "x", "b": "y"})
    found = {r.share: r.near for r in prints.select("share", phrase_prints.likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert found[1.0] == found[-1.0] == 1.0 and found[-2.0] == 0.0 and found[0.0] < 0.1
    assert abs(found[0.5] - 0.5) < 0.2 and abs(found[0.9] - 0.9) < 0.1
    assert phrase_prints.add_fingerprints(df.limit(0), {"a": "x"}).count() == 0
