"""Related articles against exact cosines over all pairs."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import related, search


def exact_lists(ix):
    """Per article all candidates, most similar first."""
    docs = {r.doc_id: r for r in ix.docs.collect()}
    vectors, holders = defaultdict(dict), defaultdict(int)
    postings = [r for r in ix.postings.collect() if r.field == "content"]
    for r in postings:
        holders[r.term] += 1
    for r in postings:
        vectors[r.doc_id][r.term] = math.sqrt(r.tf) * (1 + math.log(len(docs) / (holders[r.term] + 1)))
    norms = {i: math.sqrt(sum(w * w for w in v.values())) for i, v in vectors.items()}
    firsts = {}
    for i in sorted(vectors):
        firsts.setdefault(docs[i].content, i)
    out = {}
    for i, v in vectors.items():
        like = {j: sum(w * vectors[j].get(t, 0) for t, w in v.items()) / norms[i] / norms[j] for c, j in firsts.items() if c != docs[i].content}
        out[i] = sorted(((round(-s, 12), j) for j, s in like.items() if s > 0))
    return docs, out


@pytest.mark.parametrize("cell", [1000, 20])
def test_related_articles(spark, sf01, cell):
    ix = search.article_index(spark, sf01)
    docs, exact = exact_lists(ix)
    found = defaultdict(list)
    for r in related.related(ix, cell=cell).collect():
        found[r.doc_id].append((r.rank, r.related_id, r.similarity))
        assert r.title == docs[r.related_id].title
    assert found.keys() <= exact.keys()
    for i, rows in found.items():
        like = {j: -s for s, j in exact[i]}
        assert [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert all(s == pytest.approx(like[j]) for _, j, s in rows)
        assert sorted(rows) == [(n, j, s) for n, (_, j, s) in enumerate(sorted(rows, key=lambda r: (-r[2], r[1])), 1)]
        if cell == 1000:
            assert [j for _, j, _ in sorted(rows)] == [j for _, j in exact[i][:10]]
    best = -sum(s for rows in exact.values() for s, _ in rows[:10])
    assert sum(s for rows in found.values() for _, _, s in rows) >= 0.95 * best


def test_few_articles(spark):
    texts = [(1, "a", "red kite"), (2, "b", "red kite"), (3, "c", "blue kite"), (4, "d", None), (5, "e", "the"), (6, "f", "green boat"), (7, None, "kite red")]
    ix = search.build_index(spark.createDataFrame(texts, "id long, title string, content string"))
    found = defaultdict(list)
    for r in related.related(ix).orderBy("doc_id", "rank").collect():
        found[r.doc_id].append(r.related_id)
    assert found == {1: [7, 3], 2: [7, 3], 3: [1, 7], 7: [1, 3]}
    assert related.related(search.build_index(spark.createDataFrame([], "id long, title string, content string"))).count() == 0


def test_large_cell(spark):
    """A large cell's articles go to as few tasks as can hold them, and slices of a task find what all at once would."""
    everyone = pd.DataFrame([(i, [0, 1 + i % 7], [1.0, 0.1 + i / 1000]) for i in range(160)], columns=["doc_id", "terms", "weights"])
    placed = spark.createDataFrame(everyone).withColumn("cells", F.array(F.lit(0)))
    assert [side.count() for side in related.dealt(placed, 160)] == [160, 160]
    assert [side.count() for side in related.dealt(placed, 80)] == [320, 320]
    best = related.most_similar(everyone, everyone)
    assert related.most_similar_in_slices(everyone, everyone, size=20).reset_index(drop=True).equals(best.reset_index(drop=True))
    centres = np.ones((1, related.SLOTS), np.float32)
    found = {(r.doc_id, r["rank"]): r.related_id for r in related.neighbours(placed.drop("cells").withColumn("slots", F.col("terms")), centres, cell=5).collect()}
    assert found == {(i, n): j for i, ids in best.groupby("doc_id")["related_id"] for n, j in enumerate(ids, 1)}
