"""Feature transforms over embeddings, approval amounts, task groups and document attributes.

Scalers, normalizers, expansions and projections are ``pyspark.ml`` stages:
each fit is one distributed aggregate (a summary of the slots), and each
transform is a narrow map. Arrays and vectors convert with the built-in
``array_to_vector`` / ``vector_to_array``.
"""

from __future__ import annotations

from pyspark.ml.feature import (
    DCT, PCA, ElementwiseProduct, MinMaxScaler, Normalizer, PolynomialExpansion, RFormula, StandardScaler,
    StringIndexer, VectorAssembler, VectorIndexer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.sequence import dense_sequence, running_totals
from quarry.sources.tables import read_table

DIM = 64
FEW_CATEGORIES = 100_000


def full_vectors(emb: DataFrame, col: str = "embedding", dim: int = DIM) -> DataFrame:
    """Rows whose array has exactly ``dim`` non-null elements, with a double vector ``v``."""
    ok = F.col(col).isNotNull() & (F.size(col) == dim) & F.forall(col, lambda x: x.isNotNull())
    return emb.filter(ok).withColumn("v", array_to_vector(F.transform(col, lambda x: x.cast("double"))))


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"])


def _bucket(a, splits: list[float]):
    expr = None
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = (a >= lo) if hi == float("inf") else ((a >= lo) & (a < hi)) if lo != float("-inf") else (a < hi)
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return F.when(a.isNotNull(), expr)


def discrete_quantiles(df: DataFrame, col: str, fractions: list[tuple[int, int]]) -> list:
    """For each fraction num/den: the smallest value with at least num/den of the non-null values at or below it.

    Values are counted per distinct value and cumulated with range-partitioned
    prefix sums; the ranks use integer arithmetic so no rounding creeps in.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    m = counts.agg(F.sum("_n")).first()[0] or 0
    if m == 0:
        return []
    cum = running_totals(counts, "_x", ["_n"], descending=False).checkpoint(eager=True)
    out = []
    for num, den in fractions:
        k = (m * num + den - 1) // den
        out.append(cum.filter(F.col("cum__n") >= k).agg(F.min("_x")).first()[0])
    return out


def amount_buckets(instances: DataFrame, col: str = "amount") -> DataFrame:
    a = F.col(col)
    cuts = discrete_quantiles(instances, col, [(1, 3), (2, 3)])
    inner = sorted({float(c) for c in cuts if c is not None})
    qsplits = [float("-inf")] + inner + [float("inf")]
    return instances.select(
        "inst_id",
        F.when(a.isNotNull(), F.when(a > 1000, 1.0).otherwise(0.0)).alias("flag"),
        _bucket(a, [float("-inf"), 500.0, 1000.0, float("inf")]).alias("bucket"),
        _bucket(a, qsplits).alias("quantile_bucket"),
    )


def amount_discretize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag, fixed bucket and quantile bucket of every approval amount."""
    session.prepare(spark)
    return amount_buckets(read_table(spark, tables_dir, "wf_instances", ["inst_id", "amount"]))


def encode_categories(df: DataFrame, id_col: str, col: str) -> DataFrame:
    """Frequency index (ties by name), one-hot with the last category dropped, and the name restored.

    Categories are numbered as a table and join the rows by value; only a table of up to
    ``FEW_CATEGORIES`` is broadcast.
    """
    cats = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_cat")).agg((-F.count(F.lit(1))).alias("_rarity"))
    table = dense_sequence(cats, ["_rarity", "_cat"], out="_at", start=0).select("_cat", F.col("_at").cast("double").alias("group_index")).checkpoint()
    k = table.count()
    j = df.join(F.broadcast(table) if k <= FEW_CATEGORIES else table, F.col(col) == F.col("_cat"), "left")
    idx = F.col("group_index")
    one_hot = F.when(idx.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(k - 2)), lambda i: F.when(i == idx, 1.0).otherwise(0.0))) if k > 1 else F.when(idx.isNotNull(), F.array().cast("array<double>"))
    return j.select(id_col, idx.alias("group_index"), one_hot.alias("one_hot"), F.col("_cat").alias("restored"))


def category_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index, one-hot and restored name of every task's candidate group."""
    session.prepare(spark)
    return encode_categories(read_table(spark, tables_dir, "wf_tasks", ["task_id", "candidate_group"]), "task_id", "candidate_group")


def scale_vectors(emb: DataFrame) -> DataFrame:
    """L1 and max-norm rows, std scaling without centring, min-max to [0,1], slot weights i mod 3."""
    v = full_vectors(emb)
    weights = Vectors.dense([float(i % 3) for i in range(DIM)])
    v = Normalizer(p=1.0, inputCol="v", outputCol="_l1").transform(v)
    v = Normalizer(p=float("inf"), inputCol="v", outputCol="_linf").transform(v)
    v = StandardScaler(withMean=False, withStd=True, inputCol="v", outputCol="_std").fit(v).transform(v)
    v = MinMaxScaler(inputCol="v", outputCol="_mm").fit(v).transform(v)
    v = ElementwiseProduct(scalingVec=weights, inputCol="v", outputCol="_prod").transform(v)
    return v.select(
        "vec_id", vector_to_array("_l1").alias("l1"), vector_to_array("_linf").alias("linf"),
        vector_to_array("_std").alias("std_scaled"), vector_to_array("_mm").alias("minmax"), vector_to_array("_prod").alias("product"),
    )


def vector_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized and rescaled embedding vectors."""
    return scale_vectors(_embeddings(spark, tables_dir))


def assemble_slice_index(emb: DataFrame, max_categories: int = 10) -> DataFrame:
    """[label, embedding, 1.0] assembled, slots 0, 1, 65 sliced, categorical slots re-indexed by value rank."""
    v = full_vectors(emb).filter(F.col("label").isNotNull()).withColumn("label_d", F.col("label").cast("double")).withColumn("bias", F.lit(1.0))
    v = VectorAssembler(inputCols=["label_d", "v", "bias"], outputCol="assembled").transform(v)
    arr = vector_to_array("assembled")
    v = v.withColumn("a", arr)
    model = VectorIndexer(maxCategories=max_categories, inputCol="assembled", outputCol="_ix").fit(v)
    ranks = {slot: {val: float(i) for i, val in enumerate(sorted(m))} for slot, m in model.categoryMaps.items()}
    maps = {
        slot: F.create_map(*[x for val, r in mp.items() for x in (F.lit(float(val)), F.lit(r))]) for slot, mp in ranks.items()
    }
    indexed = F.transform(
        F.col("a"),
        lambda x, i: _per_slot(x, i, maps),
    )
    return v.select("vec_id", F.col("a").alias("assembled"), F.array(F.col("a")[0], F.col("a")[1], F.col("a")[65]).alias("sliced"),
                    indexed.alias("indexed"))


def _per_slot(x, i, maps):
    expr = None
    for slot, m in maps.items():
        expr = F.when(i == slot, m[x]) if expr is None else expr.when(i == slot, m[x])
    return x if expr is None else expr.otherwise(x)


def vector_assemble_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled, sliced and categorically re-indexed embedding vectors."""
    return assemble_slice_index(_embeddings(spark, tables_dir))


def poly_and_dct(emb: DataFrame) -> DataFrame:
    """Degree-3 expansion of slots 0-1 and orthonormal DCT-II of slots 0-3."""
    ok = F.col("embedding").isNotNull() & (F.size("embedding") >= 4) & F.forall(F.slice("embedding", 1, 4), lambda x: x.isNotNull())
    e = emb.filter(ok).select(
        "vec_id",
        array_to_vector(F.transform(F.slice("embedding", 1, 2), lambda x: x.cast("double"))).alias("xy"),
        array_to_vector(F.transform(F.slice("embedding", 1, 4), lambda x: x.cast("double"))).alias("v4"),
    )
    e = PolynomialExpansion(degree=3, inputCol="xy", outputCol="_p").transform(e)
    e = DCT(inverse=False, inputCol="v4", outputCol="_d").transform(e)
    return e.select("vec_id", vector_to_array("_p").alias("poly"), vector_to_array("_d").alias("dct"))


def polynomial_dct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polynomial terms and DCT coefficients of leading embedding slots."""
    return poly_and_dct(_embeddings(spark, tables_dir))


def project_pca(emb: DataFrame, k: int = 3) -> DataFrame:
    """Projection of each (uncentred) vector on the top-k principal components of the covariance."""
    v = full_vectors(emb)
    model = PCA(k=k, inputCol="v", outputCol="_pc").fit(v)
    return model.transform(v).select("vec_id", vector_to_array("_pc").alias("pc"))


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings on their top three principal components."""
    return project_pca(_embeddings(spark, tables_dir))


CHI_FEATURES = ["lang", "source", "size"]


def chi_square_rank(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Pearson chi-square of each categorical feature against the label; the strongest is selected.

    Null values are their own category (mapped to a sentinel before indexing).
    """
    null_tag = "\u0000null"
    cols = []
    d = df
    for f in features:
        d = d.withColumn(f"_{f}", F.coalesce(F.col(f).cast("string"), F.lit(null_tag)))
        d = StringIndexer(inputCol=f"_{f}", outputCol=f"_{f}_ix", stringOrderType="alphabetAsc").fit(d).transform(d)
        cols.append(f"_{f}_ix")
    d = VectorAssembler(inputCols=cols, outputCol="_x").transform(d).withColumn("_y", F.col(label).cast("double"))
    res = ChiSquareTest.test(d, "_x", "_y").first()
    rows = [(f, float(res.statistics[i]), int(res.degreesOfFreedom[i]), float(res.pValues[i])) for i, f in enumerate(features)]
    best = min(rows, key=lambda r: (r[3], -r[1], r[0]))[0]
    spark = df.sparkSession
    return spark.createDataFrame(
        [(f, s, dof, p, f == best) for f, s, dof, p in rows], "feature string, statistic double, dof long, p_value double, selected boolean"
    )


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source", "n_chars"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    return docs.join(labels.filter(F.col("quality").isNotNull()), "doc_id")


def chi_square_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square ranking of language, source and size class against document quality."""
    d = labelled_documents(spark, tables_dir).withColumn("size", F.floor(F.log10(F.col("n_chars") + 1)))
    return chi_square_rank(d, CHI_FEATURES, "quality")


def formula_design(df: DataFrame, formula: str = "quality ~ lang + source") -> DataFrame:
    """Design matrix of an R-style formula: frequency-indexed one-hot blocks, the label as double."""
    rf = RFormula(formula=formula, featuresCol="_f", labelCol="label", stringIndexerOrderType="frequencyDesc")
    out = rf.fit(df).transform(df)
    return out.select("doc_id", vector_to_array("_f").alias("features"), F.col("label").cast("double").alias("label"))


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and label of quality ~ lang + source."""
    d = labelled_documents(spark, tables_dir).filter(F.col("lang").isNotNull() & F.col("source").isNotNull())
    return formula_design(d.select("doc_id", "lang", "source", "quality"))
