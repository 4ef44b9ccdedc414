"""Articles that are most like an article, by the cosine of their term weights.

Comparing all articles would take the square of their number. Instead, k-means lays articles
into cells of about ``CELL``, and each is compared exactly with all members of its ``PROBES``
nearest cells. So work grows in proportion to the articles; lists can miss some of the best.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.joins import small_side
from quarry.operators.sequence import dense_sequence
from quarry.plans.search import Index, article_index
from quarry.sources.tables import write_table

TOP = 10
CELL = 1000
PROBES = 5
# Terms are added up in this many slots to find an article's cells; similarities use the terms themselves.
SLOTS = 512
# Articles that the cells are learnt from, for each cell.
LEARNT = 200
# Most columns of terms that are multiplied at once.
WIDTH = 4096
# A task takes up to this many times ``CELL`` articles of each side, and compares ``CELL`` with ``CELL`` at once.
# An article is sent to all tasks that need it, so large tasks move fewer bytes.
TASK = 8
TASK_KEYS = ["cell", "block", "part"]


def term_vectors(ix: Index, field: str) -> DataFrame:
    """(doc_id, terms, weights, slots), weighing a term by the root of its count and its rarity.

    Terms are numbered, the most frequent first: small numbers and equal weights pack well. Slots are
    hashes of the terms themselves, so that they don't depend on what other articles hold.
    """
    postings = ix.postings.where(F.col("field") == field)
    rarity = postings.groupBy("term").agg((1 + F.log(F.lit(ix.docs.count()) / (F.count(F.lit(1)) + 1))).alias("idf"))
    rarity = write_table(dense_sequence(rarity, ["idf", "term"], out="number", start=0), session.scratch_path(postings.sparkSession, "article-terms"))
    slot = F.pmod(F.xxhash64("term"), F.lit(SLOTS)).cast("int")
    weighed = postings.join(small_side(rarity), "term").select(
        "doc_id", F.struct(F.col("number").cast("int").alias("term"), (F.sqrt("tf") * F.col("idf")).alias("weight"), slot.alias("slot")).alias("t"))
    vectors = weighed.groupBy("doc_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return vectors.select("doc_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.slot").alias("slots"))


def in_slots(slots: pd.Series, weights: pd.Series) -> np.ndarray:
    """A row of ``SLOTS`` sums for each article."""
    rows = np.repeat(np.arange(len(slots)), slots.str.len())
    at = rows * SLOTS + np.concatenate([*slots, np.empty(0, np.int64)]).astype(np.int64)
    return np.bincount(at, np.concatenate([*weights, np.empty(0)]), len(slots) * SLOTS).reshape(-1, SLOTS)


def cell_centres(vectors: DataFrame, count: int, cell: int = CELL, seed: int = 7) -> np.ndarray:
    """Centres of about ``count / cell`` cells, learnt from ``LEARNT`` articles for each."""
    cells = max(2, math.ceil(count / cell))
    share = min(1.0, cells * LEARNT / count)
    learnt = vectors.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) <= int(share * (1 << 20)))

    @F.pandas_udf("array<double>")
    def summed(slots: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series(list(in_slots(slots, weights)))

    points = learnt.select(array_to_vector(summed("slots", "weights")).alias("features"))
    model = KMeans(k=cells, seed=seed, maxIter=10, distanceMeasure="cosine").fit(points)
    centres = np.array(model.clusterCenters())
    return (centres / np.linalg.norm(centres, axis=1, keepdims=True)).astype(np.float32)


def most_similar(queries: pd.DataFrame, members: pd.DataFrame, top: int = TOP) -> pd.DataFrame:
    """Each query's ``top`` members by exact cosine above 0, ties by smaller id; nobody meets themselves."""
    members = members.sort_values("doc_id")
    sides = []
    for side in (queries, members):
        rows = np.repeat(np.arange(len(side)), side["terms"].str.len())
        weights = np.concatenate(side["weights"].to_list())
        lengths = np.sqrt(np.bincount(rows, weights * weights, len(side)))
        sides.append((rows, np.concatenate(side["terms"].to_list()), weights / lengths[rows], len(side)))
    common = np.intersect1d(sides[0][1], sides[1][1])
    cosine = np.zeros((len(queries), len(members)))
    for low in range(0, len(common), WIDTH):
        columns = common[low : low + WIDTH]
        tables = []
        for rows, terms, weights, height in sides:
            at = np.minimum(np.searchsorted(columns, terms), len(columns) - 1)
            held = columns[at] == terms
            tables.append(np.zeros((height, len(columns))))
            tables[-1][rows[held], at[held]] = weights[held]
        cosine += tables[0] @ tables[1].T
    ids, related = queries["doc_id"].to_numpy(), members["doc_id"].to_numpy()
    # Sums of the same terms in another order differ in the last digits, which must not settle a tie.
    cosine = np.round(np.where(ids[:, None] == related, 0, cosine), 12)
    best = np.argsort(-cosine, axis=1, kind="stable")[:, :top]
    found = pd.DataFrame({"doc_id": np.repeat(ids, best.shape[1]), "related_id": related[best].ravel(), "similarity": np.take_along_axis(cosine, best, 1).ravel()})
    return found[found["similarity"] > 0]


def most_similar_in_slices(queries: pd.DataFrame, members: pd.DataFrame, top: int = TOP, size: int = CELL) -> pd.DataFrame:
    """``most_similar`` for any number of articles, comparing at most ``size`` with ``size`` at once."""
    found = []
    for q in range(0, len(queries), size):
        lists = pd.concat([most_similar(queries[q : q + size], members[m : m + size], top) for m in range(0, len(members), size)])
        lists = lists.sort_values(["doc_id", "similarity", "related_id"], ascending=[True, False, True])
        found.append(lists.groupby("doc_id").head(top))
    return pd.concat(found)


def dealt(placed: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Articles as queries of all their ``cells`` and as members of the first, dealt to tasks of about ``size`` of each."""
    members = placed.withColumn("cell", F.col("cells")[0])
    queries = placed.withColumn("cell", F.explode("cells"))
    parts = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))
    sizes = F.broadcast(parts(members, "blocks").join(parts(queries, "parts"), "cell"))

    def spread(rows: DataFrame, own: str, owns: str, other: str, others: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))
        # New names for the vectors' columns, as both sides come from the same table.
        vector = [F.col(c).alias(c) for c in ("doc_id", "terms", "weights")]
        return rows.join(sizes, "cell").select("cell", F.pmod(F.xxhash64("doc_id"), owns).alias(own), every.alias(other), *vector)

    return spread(queries, "part", "parts", "block", "blocks"), spread(members, "block", "blocks", "part", "parts")


def neighbours(vectors: DataFrame, centres: np.ndarray, top: int = TOP, probes: int = PROBES, cell: int = CELL) -> DataFrame:
    """(doc_id, related_id, similarity, rank) of the most similar articles in each one's nearest cells.

    Cells that came out large are cut, so that no task gets more than about ``TASK * cell`` articles of a side.
    """
    probes = min(probes, len(centres))

    @F.pandas_udf("array<int>")
    def nearest(slots: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-(in_slots(slots, weights) @ centres.T), axis=1, kind="stable")[:, :probes].astype(np.int32)))

    placed = write_table(vectors.withColumn("cells", nearest("slots", "weights")), session.scratch_path(vectors.sparkSession, "article-cells"))
    queries, members = dealt(placed, TASK * cell)
    found = queries.groupBy(*TASK_KEYS).cogroup(members.groupBy(*TASK_KEYS)).applyInPandas(
        lambda q, m: most_similar_in_slices(q, m, top, cell) if len(q) and len(m) else pd.DataFrame({"doc_id": [], "related_id": [], "similarity": []}),
        "doc_id long, related_id long, similarity double",
    )
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("similarity"), "related_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def related(ix: Index, top: int = TOP, probes: int = PROBES, cell: int = CELL) -> DataFrame:
    """The ``top`` articles most like each one in content, reposted copies counting as one.

    Of articles with equal content only the one with the smallest id is compared and listed; all
    of them get its list.
    """
    spark = ix.docs.sparkSession
    contents = ix.docs.select("doc_id", F.sha2("content", 256).alias("digest")).where("digest is not null")
    firsts = contents.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    vectors = term_vectors(ix, "content").join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    vectors = write_table(vectors, session.scratch_path(spark, "article-vectors"))
    count = vectors.count()
    if not count:
        return spark.createDataFrame([], "doc_id long, related_id long, rank int, similarity double, title string")
    lists = neighbours(vectors, cell_centres(vectors, count, cell), top, probes, cell).withColumnRenamed("doc_id", "first_id")
    titles = ix.docs.select(F.col("doc_id").alias("related_id"), "title")
    return contents.join(firsts, "digest").join(lists.join(titles, "related_id"), "first_id").select("doc_id", "related_id", "rank", "similarity", "title")


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to show beneath every article: the ten others most like it."""
    return related(article_index(spark, tables_dir))
