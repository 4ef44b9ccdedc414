import math

import pandas as pd
import regex
from pyspark.sql import functions as F

from quarry.functions.text import STOP_WORDS, cjk_tokens, dictionary_tokens
from quarry.plans import search as S

TOKEN = regex.compile(r"[\p{L}\p{Nd}--\p{Han}]+|\p{Han}", regex.V1)


def py_index(articles):
    post = {}
    lengths = {}
    for r in articles.itertuples(index=False):
        for field in ("title", "content"):
            text = getattr(r, field)
            if not text:
                continue
            toks = [t.lower() for t in TOKEN.findall(text)]
            kept = [(i, t) for i, t in enumerate(toks) if t not in STOP_WORDS]
            if kept:
                lengths[(field, r.id)] = len(kept)
            for i, t in kept:
                post.setdefault((field, t, r.id), []).append(i)
    return post, lengths


def test_index_matches_plain_python(spark, sf01):
    arts = pd.read_parquet(f"{sf01}/articles.parquet")
    post, lengths = py_index(arts)
    ix = S.article_index(spark, sf01)
    got = {(r.field, r.term, r.doc_id): (r.tf, list(r.positions)) for r in ix.postings.collect()}
    assert got == {k: (len(v), v) for k, v in post.items()}
    assert {(r.field, r.doc_id): r.length for r in ix.doc_stats.collect()} == lengths


def test_ranked_matches_plain_python(spark, sf01):
    arts = pd.read_parquet(f"{sf01}/articles.parquet")
    post, lengths = py_index(arts)
    q = ["tigraix", "paivurend", "娴"]
    n = len(arts)
    df = {t: sum(1 for (f, tt, d) in post if f == "content" and tt == t) for t in q}
    idf = {t: 1 + math.log(n / (df[t] + 1)) for t in q}
    qn = 1 / math.sqrt(sum(v * v for v in idf.values()))
    scores = {}
    for (f, t, d), pos in post.items():
        if f == "content" and t in q:
            scores.setdefault(d, []).append(math.sqrt(len(pos)) * idf[t] ** 2)
    full = {d: len(v) / len(q) * qn * sum(v) / math.sqrt(lengths[("content", d)]) for d, v in scores.items()}
    want = sorted(full.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = S.search_ranked(spark, sf01).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [d for d, _ in want]
    assert all(abs(r.score - s) < 1e-9 for r, (_, s) in zip(got, want))
    assert got[0].total_hits == len(full)


def test_four_small_documents(spark):
    docs = spark.createDataFrame(
        [(1, "notes on my garden shed", None), (2, "garden春天花园", None), (3, "garden春天花园第三页", None),
         (4, "garden paths by season", None)],
        "id long, title string, content string",
    )
    ix = S.build_index(docs)
    assert {r.doc_id for r in S.term_query(ix, "title", ["garden"]).collect()} == {1, 2, 3, 4}
    assert S.wildcard_query(ix, "title", ["*.java"]).count() == 0
    assert S.phrase_query(ix, "title", ["garden", "season"]).count() == 0
    hits = S.ranked_query(ix, "title", ["season", "garden"], 10).orderBy("rank").collect()
    assert len(hits) == 4 and hits[0].doc_id == 4
    assert S.range_query(ix.docs, 1, 5).count() == 4


def test_analyzers(spark):
    df = spark.createDataFrame([("春天花园的PLAN很美 x",)], "t string")
    assert df.select(cjk_tokens(F.col("t"))).first()[0] == ["春天", "天花", "花园", "园的", "plan", "很美", "x"]
    seg = df.select(dictionary_tokens(F.col("t"), ["花园", "很美"], ["的", "天"])).first()[0]
    assert seg == ["春", "花园", "plan", "很美", "x"]


def test_update_equals_rebuild(spark, sf01):
    from pyspark.sql.functions import col, concat, lit

    arts = spark.read.parquet(f"{sf01}/articles.parquet").select("id", "title", "content")
    ix = S.build_index(arts)
    _, gone = S.delete_by_term(ix, "content", "fax")
    repl = arts.join(gone.withColumnRenamed("doc_id", "id"), "id", "left_semi").select(
        "id", "title", concat(lit("revised "), col("content")).alias("content"))
    updated = S.update_by_term(ix, "content", "fax", repl).doc_stats
    rebuilt = S.build_index(arts.join(repl, "id", "left_anti").unionByName(repl)).doc_stats
    assert updated.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(updated).count() == 0
