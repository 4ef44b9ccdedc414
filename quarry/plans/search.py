"""Full-text search as tables: an inverted index and queries over it.

The index is three DataFrames: ``postings(field, term, doc_id, tf, positions)``,
``doc_stats(field, doc_id, length)`` and ``docs`` (stored fields with an
internal document number). Queries are functions of the index, not a query
language, and every one is a join or aggregate over postings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.functions.text import STOP_WORDS, cjk_tokens, dictionary_tokens, search_tokens
from quarry.sources.stored import built_once
from quarry.sources.tables import read_table, table_path, write_table

FIELDS = ["title", "content"]


@dataclass
class Index:
    postings: DataFrame
    doc_stats: DataFrame
    docs: DataFrame


def analyze(docs: DataFrame, fields: list[str] = FIELDS, id_col: str = "id") -> DataFrame:
    """(field, doc_id, pos, term) for every kept token; stop words leave position gaps."""
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    per_field = [
        docs.select(F.lit(f).alias("field"), F.col(id_col).alias("doc_id"), F.posexplode(search_tokens(F.col(f))).alias("pos", "term"))
        for f in fields
    ]
    toks = per_field[0]
    for p in per_field[1:]:
        toks = toks.unionByName(p)
    return toks.filter(~F.array_contains(stops, F.col("term")))


def build_index(docs: DataFrame, fields: list[str] = FIELDS, id_col: str = "id") -> Index:
    """Postings with term frequencies and sorted positions, per-field lengths, stored documents."""
    toks = analyze(docs, fields, id_col)
    postings = toks.groupBy("field", "term", "doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("tf"), F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions")
    )
    stats = toks.groupBy("field", "doc_id").agg(F.count(F.lit(1)).cast("int").alias("length"))
    stored = docs.select(F.col(id_col).alias("doc_id"), *fields, F.col(id_col).alias("internal_id"))
    return Index(postings, stats, stored)


def store_index(ix: Index, folder: str) -> Index:
    """Write an index and return it as read back; postings lie in order of term, so a query skips the files of others."""
    ordered = ix.postings.repartitionByRange("field", "term").sortWithinPartitions("field", "term", "doc_id")
    return Index(
        write_table(ordered, f"{folder}/postings"), write_table(ix.doc_stats, f"{folder}/doc_stats"), write_table(ix.docs, f"{folder}/docs")
    )


def read_index(spark: SparkSession, folder: str) -> Index:
    """An index that ``store_index`` wrote."""
    return Index(*[spark.read.parquet(f"{folder}/{part}") for part in ("postings", "doc_stats", "docs")])


def article_index(spark: SparkSession, tables_dir: str) -> Index:
    """The stored index of the articles: texts are analysed when it is first asked for, and queries read postings."""
    session.prepare(spark)
    articles = read_table(spark, tables_dir, "articles", ["id", "title", "content"])
    folder = built_once(spark, "article-index", [table_path(tables_dir, "articles")], lambda folder: store_index(build_index(articles), folder))
    return read_index(spark, folder)


def search_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of the article index."""
    return article_index(spark, tables_dir).postings


def term_query(ix: Index, field: str, terms: list[str]) -> DataFrame:
    """Documents holding each exact (unanalyzed) term."""
    p = ix.postings.filter((F.col("field") == field) & F.col("term").isin(*terms))
    return p.select(F.col("term").alias("query"), "doc_id", "tf")


def search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-term lookups of 'zeaket' and 'Zeaket' in article content."""
    return term_query(article_index(spark, tables_dir), "content", ["zeaket", "Zeaket"])


def range_query(docs: DataFrame, lo: int, hi: int) -> DataFrame:
    total = docs.count()
    return docs.filter(F.col("doc_id").between(lo, hi)).select("doc_id", "title", F.lit(total).cast("long").alias("total_docs"))


def search_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with id in [1, 5000] and the total document count."""
    session.prepare(spark)
    docs = read_table(spark, tables_dir, "articles", ["id", "title"]).withColumnRenamed("id", "doc_id")
    return range_query(docs, 1, 5000)


def wildcard_like(pattern: str) -> str:
    """LIKE pattern of a wildcard: '*' any run, '?' one character, everything else literal."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def wildcard_query(ix: Index, field: str, patterns: list[str]) -> DataFrame:
    """Documents with at least one term matching each pattern, and how many distinct terms match."""
    p = ix.postings.filter(F.col("field") == field)
    hits = None
    for pat in patterns:
        part = p.filter(F.col("term").like(wildcard_like(pat))).select(F.lit(pat).alias("pattern"), "doc_id", "term")
        hits = part if hits is None else hits.unionByName(part)
    return hits.groupBy("pattern", "doc_id").agg(F.count_distinct("term").cast("int").alias("n_terms"))


def search_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wildcard matches of 'cha*', '?ri' and '*.java' in article content."""
    return wildcard_query(article_index(spark, tables_dir), "content", ["cha*", "?ri", "*.java"])


def phrase_query(ix: Index, field: str, phrase: list[str]) -> DataFrame:
    """Documents where the phrase terms sit at consecutive positions; freq counts the starts."""
    p = ix.postings.filter((F.col("field") == field) & F.col("term").isin(*phrase))
    rows = None
    for i, t in enumerate(phrase):
        part = p.filter(F.col("term") == t).select("doc_id", F.explode("positions").alias("pos")).select(
            "doc_id", (F.col("pos") - i).alias("start"), F.lit(i).alias("k")
        )
        rows = part if rows is None else rows.unionByName(part)
    starts = rows.groupBy("doc_id", "start").agg(F.count_distinct("k").alias("nk")).filter(F.col("nk") == len(phrase))
    return starts.groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("freq")).select(
        F.lit(" ".join(phrase)).alias("phrase"), "doc_id", "freq"
    )


def search_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase matches of 'tri pus' and 'pus tri zeaket' in article content."""
    ix = article_index(spark, tables_dir)
    return phrase_query(ix, "content", ["tri", "pus"]).unionByName(phrase_query(ix, "content", ["pus", "tri", "zeaket"]))


def boolean_query(ix: Index, field: str, name: str, must=(), should=(), must_not=()) -> DataFrame:
    """Documents with all must terms, no must-not term and, without must terms, a should term."""
    terms = list(must) + list(should) + list(must_not)
    p = ix.postings.filter((F.col("field") == field) & F.col("term").isin(*terms))
    per_doc = p.groupBy("doc_id").agg(
        F.count_distinct(F.when(F.col("term").isin(*must), F.col("term"))).alias("n_must") if must else F.lit(0).alias("n_must"),
        F.count_distinct(F.when(F.col("term").isin(*should), F.col("term"))).alias("n_should") if should else F.lit(0).alias("n_should"),
        F.count_distinct(F.when(F.col("term").isin(*must_not), F.col("term"))).alias("n_not") if must_not else F.lit(0).alias("n_not"),
    )
    ok = (F.col("n_must") == len(set(must))) & (F.col("n_not") == 0)
    if not must:
        ok = ok & (F.col("n_should") > 0)
    return per_doc.filter(ok).select(F.lit(name).alias("query"), "doc_id", F.col("n_should").cast("int").alias("n_should"))


def search_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query A: tri OR fax. Query B: +zeaket (tri fax) -bes."""
    ix = article_index(spark, tables_dir)
    a = boolean_query(ix, "content", "A", should=["tri", "fax"])
    b = boolean_query(ix, "content", "B", must=["zeaket"], should=["tri", "fax"], must_not=["bes"])
    return a.unionByName(b)


def analyze_query(spark: SparkSession, text: str) -> list[str]:
    """Distinct analyzed terms of a keyword query, in first-seen order."""
    q = spark.createDataFrame([(text,)], "q string").select(search_tokens(F.col("q")).alias("t")).first()["t"]
    seen = []
    for t in q:
        if t not in STOP_WORDS and t not in seen:
            seen.append(t)
    return seen


def ranked_query(ix: Index, field: str, terms: list[str], k: int = 10) -> DataFrame:
    """Classic TF-IDF with coordination and query norm; top k by score then doc id, with the hit count.

    score = |matched|/|Q| * 1/sqrt(sum idf^2) * sum sqrt(tf) * idf^2 / sqrt(len),
    idf = 1 + ln(N / (df + 1)). Only postings of the query terms are read.
    """
    n_docs = ix.docs.count()
    p = ix.postings.filter((F.col("field") == field) & F.col("term").isin(*terms))
    dfs = {r["term"]: r["df"] for r in p.groupBy("term").agg(F.count(F.lit(1)).alias("df")).collect()}
    idf = {t: 1.0 + math.log(n_docs / (dfs.get(t, 0) + 1)) for t in terms}
    qnorm = 1.0 / math.sqrt(sum(v * v for v in idf.values())) if terms else 0.0
    idf_col = F.create_map(*[x for t in terms for x in (F.lit(t), F.lit(idf[t]))])
    lengths = ix.doc_stats.filter(F.col("field") == field).select("doc_id", "length")
    per_doc = p.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.sum(F.sqrt(F.col("tf")) * F.pow(idf_col[F.col("term")], 2)).alias("raw"),
    ).join(lengths, "doc_id")
    scored = per_doc.select(
        "doc_id",
        (F.col("matched") / F.lit(len(terms)) * F.lit(qnorm) * F.col("raw") / F.sqrt(F.col("length"))).alias("score"),
    )
    total = scored.count()
    top = scored.orderBy(F.desc("score"), "doc_id").limit(k)
    ranked = top.join(ix.docs.select("doc_id", "title"), "doc_id")
    w = Window.orderBy(F.desc("score"), "doc_id")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "doc_id", "score", "title",
                         F.lit(total).cast("long").alias("total_hits"))


def search_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten articles for the keyword query 'Tigraix paivurend 娴'."""
    ix = article_index(spark, tables_dir)
    return ranked_query(ix, "content", analyze_query(spark, "Tigraix paivurend 娴"), 10)


def delete_by_term(ix: Index, field: str, term: str) -> tuple[Index, DataFrame]:
    """Remove every document whose field holds the term; returns the new index and the removed ids."""
    gone = ix.postings.filter((F.col("field") == field) & (F.col("term") == term)).select("doc_id").distinct()
    def keep(df: DataFrame) -> DataFrame:
        return df.join(gone, "doc_id", "left_anti").select(*df.columns)

    return Index(keep(ix.postings), keep(ix.doc_stats), keep(ix.docs)), gone


def add_documents(ix: Index, docs: DataFrame, fields: list[str] = FIELDS, id_col: str = "id") -> Index:
    new = build_index(docs, fields, id_col)
    return Index(ix.postings.unionByName(new.postings), ix.doc_stats.unionByName(new.doc_stats), ix.docs.unionByName(new.docs))


def update_by_term(ix: Index, field: str, term: str, replacements: DataFrame) -> Index:
    """Delete every document holding the term, then add the replacement documents."""
    kept, _ = delete_by_term(ix, field, term)
    return add_documents(kept, replacements)


def merge(a: Index, b: Index) -> DataFrame:
    """Documents of two indexes appended, with internal numbers of b shifted past those of a."""
    shift = (a.docs.agg(F.max("internal_id")).first()[0] or 0) + 1
    da = a.docs.select("doc_id", "internal_id", F.lit("a").alias("origin"))
    db = b.docs.select("doc_id", (F.col("internal_id") + F.lit(shift)).alias("internal_id"), F.lit("b").alias("origin"))
    return da.unionByName(db)


def merged_postings(a: Index, b: Index) -> DataFrame:
    return a.postings.withColumn("origin", F.lit("a")).unionByName(b.postings.withColumn("origin", F.lit("b")))


def cjk_bigram_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bigram tokens of Han runs and whole lower-cased words of every article content."""
    session.prepare(spark)
    a = read_table(spark, tables_dir, "articles", ["id", "content"]).filter(F.col("content").isNotNull())
    return a.select(F.col("id").alias("doc_id"), F.posexplode(cjk_tokens(F.col("content"))).alias("pos", "token")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def han_dictionary(texts: DataFrame, col: str, n_pairs: int = 500, n_stop: int = 5) -> tuple[list[str], list[str]]:
    """Most frequent adjacent Han pairs and single Han characters (ties by code point)."""
    runs = texts.select(F.explode(F.regexp_extract_all(F.col(col), F.lit(r"\p{IsHan}+"), 0)).alias("r"))
    pairs = runs.filter(F.length("r") >= 2).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("r") - 1), lambda i: F.substring("r", i, 2))).alias("p")
    ).groupBy("p").count().orderBy(F.desc("count"), "p").limit(n_pairs)
    chars = runs.select(F.explode(F.regexp_extract_all("r", F.lit(r"\p{IsHan}"), 0)).alias("c")).groupBy("c").count().orderBy(
        F.desc("count"), "c"
    ).limit(n_stop)
    return [r["p"] for r in pairs.collect()], [r["c"] for r in chars.collect()]


def dictionary_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary segmentation of article contents with a dictionary of frequent pairs and stop list."""
    session.prepare(spark)
    a = read_table(spark, tables_dir, "articles", ["id", "content"]).filter(F.col("content").isNotNull())
    pairs, stops = han_dictionary(a, "content")
    return a.select(F.col("id").alias("doc_id"), F.posexplode(dictionary_tokens(F.col("content"), pairs, stops)).alias("pos", "token")).select(
        "doc_id", F.col("pos").cast("int").alias("pos"), "token"
    )
