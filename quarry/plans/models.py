"""Model training jobs on ``pyspark.ml``: classifiers, regressors, clustering, topics, factorization.

Splits hash a stable row key with the seed, so a row lands in the same part
however the data is partitioned. Fitted models and their reports (loss
histories, coefficients, tree texts, metrics) are written under the session's
checkpoint folder; the returned DataFrames hold per-row predictions.
"""

from __future__ import annotations

import json
import logging

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes,
    NaiveBayesModel, OneVsRest, RandomForestClassifier,
)
from pyspark.ml.clustering import LDA, BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import PCA, CountVectorizerModel, HashingTF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import (
    AFTSurvivalRegression, DecisionTreeRegressor, GBTRegressor, IsotonicRegression, LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder, TrainValidationSplit
from pyspark.mllib.clustering import KMeans as VectorKMeans
from pyspark.mllib.clustering import KMeansModel as VectorKMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.operators.best_products import best_products
from quarry.operators.joins import dealt_by_key
from quarry.operators.power_iteration import power_iteration
from quarry.plans import features as FT
from quarry.plans import metrics as MT
from quarry.plans import text as TX
from quarry.sources.tables import read_table, write_table

log = logging.getLogger(__name__)
SEED = 42
MIXTURE_NOISE = 0.3


def hash_split(df: DataFrame, key_cols: list[str], weights: list[float], seed: int = SEED) -> list[DataFrame]:
    """Disjoint parts by a seeded hash of the key: repeatable and independent of partitioning."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1_000_000)) / F.lit(1_000_000.0)
    total = float(sum(weights))
    bounds = np.cumsum([0.0] + [w / total for w in weights])
    tagged = df.withColumn("_u", u)
    return [
        tagged.filter((F.col("_u") >= float(lo)) & ((F.col("_u") < float(hi)) if i < len(weights) - 1 else F.lit(True))).drop("_u")
        for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]))
    ]


def write_report(spark: SparkSession, name: str, report: dict) -> str:
    path = session.scratch_path(spark, name)
    spark.createDataFrame([(json.dumps(report, default=float),)], "value string").coalesce(1).write.text(path)
    log.info("%s: %s", name, report)
    return path


def _emb(spark, tables_dir):
    session.prepare(spark)
    e = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"])
    return FT.full_vectors(e).select("vec_id", F.col("v").alias("features"), "label")


def _labelled_emb(spark, tables_dir):
    return _emb(spark, tables_dir).filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))


KMEANS_STEPS, KMEANS_SEEDS = 20, 10
# Sums in another order move a centre by less than this; a vector that changes its cluster moves it by more.
KMEANS_STILL = 1e-9


def sq_dist(v_arr, c_arr):
    return F.aggregate(F.zip_with(v_arr, c_arr, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def settled_centres(df: DataFrame, centres: list[np.ndarray]) -> list[np.ndarray]:
    """Go on from these centres, in runs of ``KMEANS_STEPS``, until they are their members' means."""
    vectors = df.select("features").rdd.map(lambda row: row.features.toArray()).cache()
    try:
        while True:
            model = VectorKMeans.train(vectors, len(centres), KMEANS_STEPS, epsilon=KMEANS_STILL, initialModel=VectorKMeansModel(centres))
            moved, centres = np.abs(np.array(model.clusterCenters) - np.array(centres)).max(), model.clusterCenters
            if moved <= KMEANS_STILL:
                return centres
    finally:
        vectors.unpersist()


def kmeans_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k = 10 clusters, squared distance to the final centre, total cost.

    Centres are their members' means only once they stand still, so seeds are tried in
    turn until one gets there within the iterations allowed. Many vectors without clear
    clusters need more; the cheapest of the tries then goes on from where it stopped.
    """
    df = _emb(spark, tables_dir).cache()
    tries = []
    for seed in range(SEED, SEED + KMEANS_SEEDS):
        model = KMeans(k=10, maxIter=KMEANS_STEPS, seed=seed, tol=0.0, featuresCol="features").fit(df)
        if model.summary.numIter < KMEANS_STEPS:
            centres = model.clusterCenters()
            break
        tries.append((model.summary.trainingCost, seed, model.clusterCenters()))
    else:
        centres = settled_centres(df, min(tries, key=lambda t: t[:2])[2])
    v = vector_to_array("features")
    nearest = F.array_min(F.array(*[
        F.struct(sq_dist(v, F.array(*[F.lit(float(x)) for x in c])).alias("dist2"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]))
    out = df.select("vec_id", nearest.alias("n")).select("vec_id", "n.cluster", "n.dist2")
    cost = out.agg(F.sum("dist2")).first()[0]
    return out.withColumn("cost", F.lit(cost))


def bisecting_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four leaf clusters by repeated splits; distance to the mean of each cluster's members."""
    df = _emb(spark, tables_dir)
    model = BisectingKMeans(k=4, seed=SEED, featuresCol="features").fit(df)
    pred = model.transform(df).select("vec_id", F.col("prediction").cast("int").alias("cluster"), vector_to_array("features").alias("a"))
    dim = FT.DIM
    means = pred.groupBy("cluster").agg(F.array(*[F.avg(F.col("a")[i]) for i in range(dim)]).alias("m"))
    j = pred.join(F.broadcast(means), "cluster")
    out = j.select("vec_id", "cluster", sq_dist(F.col("a"), F.col("m")).alias("dist2"))
    cost = out.agg(F.sum("dist2")).first()[0]
    return out.withColumn("cost", F.lit(cost))


def _log_likelihood(df: DataFrame, model) -> float:
    """Mean log-likelihood of rows under a fitted mixture, computed per partition with NumPy."""
    g = model.gaussians
    weights = np.array(model.weights)
    means = [np.array(x.mean.toArray()) for x in g]
    covs = [np.array(x.cov.toArray()) for x in g]
    inv, logdet = [], []
    for c in covs:
        sign, ld = np.linalg.slogdet(c)
        inv.append(np.linalg.pinv(c))
        logdet.append(ld)
    d = len(means[0])

    def score(batches):
        for pdf in batches:
            x = np.stack(pdf["a"].to_numpy())
            comps = []
            for w, mu, iv, ld in zip(weights, means, inv, logdet):
                z = x - mu
                comps.append(np.log(w) - 0.5 * (d * np.log(2 * np.pi) + ld + np.einsum("ij,jk,ik->i", z, iv, z)))
            m = np.max(comps, axis=0)
            ll = m + np.log(np.sum(np.exp(np.array(comps) - m), axis=0))
            yield pd.DataFrame({"ll": ll})

    scored = df.select(vector_to_array("features").alias("a")).mapInPandas(score, "ll double")
    return scored.agg(F.avg("ll")).first()[0]


def _fit_mixture(df: DataFrame, k: int):
    return GaussianMixture(k=k, seed=SEED, featuresCol="features", maxIter=50, tol=1e-3).fit(df)


def with_noise(df: DataFrame, key: str, share: float) -> DataFrame:
    """Four copies of every vector, moved by a repeatable noise that sums to zero over the copies.

    Fitted covariances so gain ``share`` squared of the mean variance in every direction, which
    keeps them regular where a component has fewer vectors than dimensions.
    """
    rows = df.select(key, vector_to_array("features").alias("a"))
    values = rows.select(F.explode("a").alias("x")).agg(F.stddev("x")).first()[0] or 0.0
    copies = rows.withColumn("copy", F.explode(F.array(*[F.lit(i) for i in range(4)])))
    sign = F.when(F.col("copy") % 2 == 0, 1.0).otherwise(-1.0)
    bit = lambda i: F.shiftright(F.xxhash64(F.col(key), F.floor(F.col("copy") / 2), i), 63)
    moved = F.transform("a", lambda x, i: x + sign * (2 * bit(i) + 1) * F.lit(share * values))
    return copies.select(key, array_to_vector(moved).alias("features"))


def gaussian_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixture size chosen by held-out likelihood (k = 2..5), refit on all rows, soft memberships."""
    df = _emb(spark, tables_dir).cache()
    train, held = hash_split(df, ["vec_id"], [0.8, 0.2])
    train = with_noise(train, "vec_id", MIXTURE_NOISE).cache()
    scores = {k: _log_likelihood(held, _fit_mixture(train, k)) for k in range(2, 6)}
    best = max(sorted(scores), key=lambda k: (scores[k], -k))
    write_report(spark, "gaussian_mixture_report", {"heldout_loglik": scores, "k": best})
    model = _fit_mixture(with_noise(df, "vec_id", MIXTURE_NOISE).cache(), best)
    out = model.transform(df)
    return out.select("vec_id", F.lit(best).alias("k"), F.col("prediction").cast("int").alias("cluster"),
                      vector_to_array("probability").alias("probs"))


def lda_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten topics over the TF-IDF vocabulary; per-article mixtures, top terms written with the bounds."""
    tokens = TX.content_tokens(TX._articles(spark, tables_dir), stop_words=True)
    vocab = [r["term"] for r in TX.vocabulary(tokens).collect()]
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="counts")
    counts = cv.transform(tokens).filter(F.size(vector_to_array("counts")) > 0)
    counts = counts.filter(F.aggregate(vector_to_array("counts"), F.lit(0.0), lambda a, x: a + x) > 0).cache()
    model = LDA(k=10, maxIter=10, seed=SEED, optimizer="online", featuresCol="counts").fit(counts)
    topics = model.describeTopics(10).select(
        "topic", F.transform("termIndices", lambda i: F.element_at(F.array(*[F.lit(v) for v in vocab]), i + 1)).alias("terms"),
        "termWeights",
    )
    topics.write.mode("overwrite").parquet(session.scratch_path(spark, "lda_top_terms"))
    write_report(spark, "lda_report", {"log_likelihood": model.logLikelihood(counts), "log_perplexity": model.logPerplexity(counts)})
    mix = vector_to_array("topicDistribution")
    return model.transform(counts).select("doc_id", mix.alias("mixture"))


def supplier_graph(lineitem: DataFrame) -> DataFrame:
    """The co-order graph of suppliers, as distinct (order, supplier) pairs with the order's number of other suppliers.

    Suppliers are linked once for every order that has both. The links aren't laid out, as
    an order has the square of its suppliers. Orders with one supplier link nothing and are left out.
    """
    lines = lineitem.select("l_orderkey", "l_suppkey").dropna()
    pairs = dealt_by_key(lines, "l_orderkey", lines.count()).distinct()
    others = F.count(F.lit(1)).over(Window.partitionBy("l_orderkey")) - 1
    return pairs.withColumn("others", others).filter("others > 0")


def supplier_graph_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two clusters of the supplier co-order graph by power iteration."""
    session.prepare(spark)
    graph = supplier_graph(read_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_suppkey"])).cache()
    values = power_iteration(graph, "l_orderkey", "l_suppkey", "others", steps=10, seed=SEED)
    graph.unpersist()
    mean, spread = values.select(F.mean("x"), F.stddev_pop("x")).first()
    if mean is None:
        return spark.createDataFrame([], "supplier_id long, cluster int")
    # Values of many suppliers are tiny and close together, so they are spread for k-means to tell them apart.
    points = values.select(F.col("l_suppkey").cast("long").alias("supplier_id"), array_to_vector(F.array((F.col("x") - mean) / (spread or 1.0))).alias("features")).cache()
    return KMeans(k=2, seed=SEED).fit(points).transform(points).select("supplier_id", F.col("prediction").cast("int").alias("cluster"))


def ratings(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    j = orders.join(lineitem, F.col("o_orderkey") == F.col("l_orderkey"))
    return j.groupBy(F.col("o_custkey").alias("user"), F.col("l_partkey").alias("item")).agg(
        (F.avg("l_quantity") / 10.0).alias("rating")
    )


def als_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten parts per customer from an explicit factorization; MSE and ranking metrics reported."""
    session.prepare(spark)
    r = ratings(read_table(spark, tables_dir, "orders", ["o_orderkey", "o_custkey"]),
                read_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_partkey", "l_quantity"])).cache()
    model = ALS(rank=10, maxIter=10, regParam=0.01, seed=SEED, userCol="user", itemCol="item", ratingCol="rating",
                coldStartStrategy="drop").fit(r)
    base = session.scratch_path(spark, "als")
    model.userFactors.write.mode("overwrite").parquet(f"{base}/user_factors")
    model.itemFactors.write.mode("overwrite").parquet(f"{base}/item_factors")
    mse = RegressionEvaluator(metricName="mse", labelCol="rating", predictionCol="prediction").evaluate(model.transform(r))
    recs = best_products(model.userFactors, model.itemFactors, 10)
    recs = write_table(recs.select(F.col("left_id").alias("user_id"), F.col("rank").cast("int").alias("rank"), F.col("right_id").alias("item_id"),
                                   F.col("score").cast("double").alias("score")), f"{base}/recommendations")
    relevant = r.filter(F.col("rating") - 2.5 > 0).groupBy(F.col("user").alias("user_id")).agg(F.collect_set("item").alias("relevant"))
    lists = recs.groupBy("user_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "item_id"))), lambda s: s["item_id"]).alias("ranked"))
    joined = lists.join(relevant, "user_id", "left").withColumn("relevant", F.coalesce("relevant", F.array().cast("array<bigint>")))
    rank_m = MT.ranking_metrics(joined, "ranked", "relevant")
    write_report(spark, "als_report", {"mse": mse, "ranking": [row.asDict() for row in rank_m.collect()]})
    return recs.select("user_id", "rank", "item_id", "score")


def _labelled_docs(spark, tables_dir):
    d = FT.labelled_documents(spark, tables_dir).filter(F.col("text").isNotNull())
    return d.select("doc_id", "text", F.col("quality").cast("double").alias("label"))


def text_pipeline(num_features: int = 1000, reg: float = 0.001) -> Pipeline:
    """Lower-case white-space tokens hashed into term counts, then logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+", gaps=True, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(regParam=reg, maxIter=10),
    ])


def doc_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality probabilities from the hashed-token classifier, predicted by the reloaded model."""
    train, test = hash_split(_labelled_docs(spark, tables_dir), ["doc_id"], [0.8, 0.2])
    model = text_pipeline().fit(train)
    path = session.scratch_path(spark, "doc_quality_model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    p1 = vector_to_array("probability")[1]
    return reloaded.transform(test).select("doc_id", p1.alias("probability"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def doc_quality_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2-fold cross-validation over hashed slots x regularization by ROC area; the best is refit and saved."""
    data = _labelled_docs(spark, tables_dir)
    data = data.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(2)).cast("int")).cache()
    pipe = text_pipeline()
    hashing, lr = pipe.getStages()[1], pipe.getStages()[2]
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, [10, 100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
                        numFolds=2, foldCol="fold")
    model = cv.fit(data)
    rows = [(int(m[hashing.numFeatures]), float(m[lr.regParam]), float(a)) for m, a in zip(grid, model.avgMetrics)]
    best = max(rows, key=lambda r: (r[2], -r[0], r[1]))
    model.bestModel.write().overwrite().save(session.scratch_path(spark, "doc_quality_cv_best"))
    return spark.createDataFrame([(n, r, a, (n, r, a) == best) for n, r, a in rows],
                                 "num_features int, reg_param double, mean_auc double, best boolean")


def embedding_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net and plain L2 logistic models on label parity: margins, probabilities, predictions."""
    df = _labelled_emb(spark, tables_dir).withColumn("label", F.col("label") % 2).cache()
    configs = {
        "elastic": LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True),
        "l2": LogisticRegression(maxIter=20, regParam=0.1, elasticNetParam=0.0, tol=1e-4, standardization=False),
    }
    outs, report = [], {}
    for name, est in configs.items():
        m = est.fit(df)
        report[name] = {"coefficients": m.coefficients.toArray().tolist(), "intercept": m.intercept,
                        "loss_history": list(m.summary.objectiveHistory)}
        margin = vector_to_array("rawPrediction")[1]
        prob = 1.0 / (1.0 + F.exp(-margin))
        outs.append(m.transform(df).select(F.lit(name).alias("config"), "vec_id", margin.alias("margin"), prob.alias("probability"),
                                           F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction")))
    write_report(spark, "embedding_logistic_report", report)
    return outs[0].unionByName(outs[1])


def embedding_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax and one-vs-rest logistic models; test-split predictions."""
    train, test = hash_split(_labelled_emb(spark, tables_dir), ["vec_id"], [0.8, 0.2])
    train = train.cache()
    soft = LogisticRegression(family="multinomial", maxIter=100).fit(train)
    ovr = OneVsRest(classifier=LogisticRegression(maxIter=100)).fit(train)
    a = soft.transform(test).select(F.lit("multinomial").alias("model"), "vec_id", "label", "prediction")
    b = ovr.transform(test).select(F.lit("one_vs_rest").alias("model"), "vec_id", "label", "prediction")
    return a.unionByName(b)


def naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes on counts of the 100 most frequent tokens; predicted by the reloaded model."""
    d = _labelled_docs(spark, tables_dir)
    toks = d.withColumn("tokens", F.filter(F.split(F.lower("text"), r"\s+", -1), lambda t: t != ""))
    top = toks.select(F.explode("tokens").alias("t")).groupBy("t").count().orderBy(F.desc("count"), "t").limit(100)
    vocab = [r["t"] for r in top.collect()]
    feats = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features").transform(toks).cache()
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(feats)
    path = session.scratch_path(spark, "naive_bayes_model")
    model.write().overwrite().save(path)
    reloaded = NaiveBayesModel.load(path)
    raw = vector_to_array("rawPrediction")
    return reloaded.transform(feats).select("doc_id", raw[0].alias("score_0"), raw[1].alias("score_1"),
                                            F.when(raw[1] > raw[0], 1.0).otherwise(0.0).alias("prediction"))


def _parity_split(spark, tables_dir, weights):
    df = _labelled_emb(spark, tables_dir).withColumn("parity", (F.col("label") % 2).cast("string"))
    df = StringIndexer(inputCol="parity", outputCol="y", stringOrderType="alphabetAsc").fit(df).transform(df)
    return hash_split(df, ["vec_id"], weights)


def tree_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 Gini and entropy trees on label parity; test predictions, tree texts and errors reported."""
    train, test = _parity_split(spark, tables_dir, [0.7, 0.3])
    train = train.cache()
    outs, report = [], {}
    for imp in ("gini", "entropy"):
        m = DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity=imp, labelCol="y", seed=SEED).fit(train)
        p = m.transform(test).select(F.lit(imp).alias("impurity"), "vec_id", F.col("y").alias("label"), "prediction")
        report[imp] = {"tree": m.toDebugString, "depth": m.depth}
        outs.append(p)
    out = outs[0].unionByName(outs[1])
    errs = out.groupBy("impurity").agg(F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("e")).collect()
    report["test_error"] = {r["impurity"]: r["e"] for r in errs}
    write_report(spark, "tree_classifiers_report", report)
    return out


def ensemble_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-tree forest and 10-round boosted trees on label parity; test probabilities."""
    train, test = _parity_split(spark, tables_dir, [0.7, 0.3])
    train = train.cache()
    rf = RandomForestClassifier(numTrees=3, maxDepth=5, seed=12345, labelCol="y").fit(train)
    gbt = GBTClassifier(maxIter=10, maxDepth=5, seed=SEED, labelCol="y").fit(train)
    p1 = vector_to_array("probability")[1]
    a = rf.transform(test).select(F.lit("forest").alias("model"), "vec_id", p1.alias("probability"), "prediction")
    b = gbt.transform(test).select(F.lit("boosted").alias("model"), "vec_id", p1.alias("probability"), "prediction")
    return a.unionByName(b)


def mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-5-4-10 feed-forward network; test predictions."""
    train, test = hash_split(_labelled_emb(spark, tables_dir), ["vec_id"], [0.6, 0.4], seed=1234)
    m = MultilayerPerceptronClassifier(layers=[64, 5, 4, 10], blockSize=128, maxIter=100, seed=1234).fit(train.cache())
    return m.transform(test).select("vec_id", "label", "prediction")


def price_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of line price on quantity; the elastic-net variant's loss history is recorded."""
    session.prepare(spark)
    li = read_table(spark, tables_dir, "lineitem", ["l_quantity", "l_extendedprice"]).dropna()
    df = VectorAssembler(inputCols=["l_quantity"], outputCol="features").transform(li).withColumnRenamed("l_extendedprice", "label").cache()
    m = LinearRegression(regParam=0.0, solver="normal").fit(df)
    en = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(df)
    write_report(spark, "price_regression_report", {"elastic_net_loss": list(en.summary.objectiveHistory),
                                                    "elastic_net_coefficients": en.coefficients.toArray().tolist()})
    s = m.summary
    return spark.createDataFrame([(float(m.coefficients[0]), float(m.intercept), float(s.rootMeanSquaredError), float(s.r2), int(s.numInstances))],
                                 "coefficient double, intercept double, rmse double, r2 double, n long")


TREE_FEATURES = ["l_quantity", "l_discount", "l_tax", "p_size", "p_retailprice", "o_totalprice"]


def tree_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression tree, 3-tree forest and boosted trees for line price; test predictions."""
    session.prepare(spark)
    li = read_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_discount", "l_tax", "l_extendedprice"])
    part = read_table(spark, tables_dir, "part", ["p_partkey", "p_size", "p_retailprice"])
    orders = read_table(spark, tables_dir, "orders", ["o_orderkey", "o_totalprice"])
    lines = li.count()
    j = dealt_by_key(li, "l_partkey", lines).join(part, F.col("l_partkey") == F.col("p_partkey"))
    j = dealt_by_key(j, "l_orderkey", lines).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    j = j.dropna(subset=TREE_FEATURES + ["l_extendedprice"]).withColumn("label", F.col("l_extendedprice"))
    j = VectorAssembler(inputCols=TREE_FEATURES, outputCol="features").transform(j)
    train, test = hash_split(j, ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"], [0.7, 0.3])
    train = train.cache()
    models = {
        "tree": DecisionTreeRegressor(maxDepth=5, maxBins=32, seed=SEED),
        "forest": RandomForestRegressor(numTrees=3, maxDepth=4, seed=SEED),
        "boosted": GBTRegressor(maxIter=10, maxDepth=5, seed=SEED),
    }
    outs = [est.fit(train).transform(test).select(F.lit(n).alias("model"), "l_orderkey", "l_linenumber", "label", "prediction")
            for n, est in models.items()]
    return outs[0].unionByName(outs[1]).unionByName(outs[2])


def survival_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weibull AFT on approval duration (running instances censored) with 0.3 and 0.6 quantiles."""
    session.prepare(spark)
    inst = read_table(spark, tables_dir, "wf_instances", ["inst_id", "amount", "start_time", "end_time"]).filter(F.col("amount").isNotNull())
    latest = inst.agg(F.greatest(F.max("start_time"), F.max("end_time"))).first()[0]
    end = F.coalesce(F.col("end_time"), F.lit(latest).cast("timestamp"))
    hours = (F.unix_micros(end) - F.unix_micros("start_time")) / 3.6e9
    # AFT takes the log of the duration, so a zero duration is lifted to one second.
    df = inst.select("inst_id", F.greatest(hours, F.lit(1 / 3600.0)).alias("label"),
                     F.col("end_time").isNotNull().cast("double").alias("censor"),
                     array_to_vector(F.array(F.log1p(F.col("amount").cast("double")))).alias("features"))
    m = AFTSurvivalRegression(quantileProbabilities=[0.3, 0.6], quantilesCol="q").fit(df)
    q = vector_to_array("q")
    return m.transform(df).select("inst_id", "prediction", q[0].alias("q30"), q[1].alias("q60"))


def isotonic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-decreasing fit of mean duration against amount, equal amounts pooled with weight n."""
    session.prepare(spark)
    inst = read_table(spark, tables_dir, "wf_instances", ["amount", "start_time", "end_time"]).filter(
        F.col("amount").isNotNull() & F.col("end_time").isNotNull())
    hours = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 3.6e9
    pts = inst.groupBy("amount").agg(F.count(F.lit(1)).alias("n"), F.avg(hours).alias("mean_hours"))
    df = pts.select("amount", "n", "mean_hours", F.col("mean_hours").alias("label"), F.col("n").cast("double").alias("w"),
                    F.col("amount").cast("double").alias("x"))
    m = IsotonicRegression(isotonic=True, featuresCol="x", labelCol="label", weightCol="w").fit(df)
    return m.transform(df).select("amount", "n", "mean_hours", F.col("prediction").alias("fitted"))


def daily_counts(requests: DataFrame) -> DataFrame:
    tenant = F.split(F.col("topic"), "/").getItem(1).try_cast("long")
    return requests.groupBy(tenant.alias("tenant_id"), F.to_date("recv_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def lag_pair_rows(requests: DataFrame) -> DataFrame:
    """Daily request counts per tenant with the tenant's previous active day's count."""
    d = daily_counts(requests)
    return d.withColumn("prev", F.lag("n").over(Window.partitionBy("tenant_id").orderBy("day")))


def lag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return lag_pair_rows(read_table(spark, tables_dir, "msg_requests", ["topic", "recv_at"]))


def lag_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One least-squares line of n on prev over all tenants (closed form from one aggregate)."""
    session.prepare(spark)
    pairs = lag_pair_rows(read_table(spark, tables_dir, "msg_requests", ["topic", "recv_at"])).filter(F.col("prev").isNotNull()).cache()
    s = pairs.agg(F.covar_samp("n", "prev").alias("c"), F.var_samp("prev").alias("v"), F.avg("n").alias("my"), F.avg("prev").alias("mx")).first()
    slope = (s["c"] / s["v"]) if s["v"] else 0.0
    intercept = s["my"] - slope * s["mx"]
    return pairs.select("tenant_id", "day", "n", (F.lit(intercept) + F.lit(slope) * F.col("prev")).alias("prediction"),
                        F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"))


def regression_train_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear regression tuned on a 2x2x3 grid with one 80/20 split by RMSE; the best is refit on all rows."""
    session.prepare(spark)
    li = read_table(spark, tables_dir, "lineitem", ["l_partkey", "l_quantity", "l_discount", "l_tax", "l_extendedprice"])
    part = read_table(spark, tables_dir, "part", ["p_partkey", "p_retailprice"])
    j = li.join(part, F.col("l_partkey") == F.col("p_partkey")).dropna()
    feats = ["l_quantity", "l_discount", "l_tax", "p_retailprice"]
    j = VectorAssembler(inputCols=feats, outputCol="features").transform(j).withColumnRenamed("l_extendedprice", "label")
    train, valid = hash_split(j, ["l_partkey", "l_quantity", "l_discount", "l_tax", "label"], [0.8, 0.2])
    train, valid = train.cache(), valid.cache()
    lr = LinearRegression(maxIter=100)
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build())
    ev = RegressionEvaluator(metricName="rmse")
    rows = []
    for pm in grid:
        rmse = ev.evaluate(lr.fit(train, pm).transform(valid))
        rows.append((float(pm[lr.regParam]), bool(pm[lr.fitIntercept]), float(pm[lr.elasticNetParam]), float(rmse)))
    best = min(rows, key=lambda r: r[3])
    best_map = grid[rows.index(best)]
    lr.fit(j, best_map).write().overwrite().save(session.scratch_path(spark, "price_regression_best"))
    return spark.createDataFrame([r + (r == best,) for r in rows],
                                 "reg_param double, fit_intercept boolean, elastic_net double, rmse double, best boolean")


class LinearScorer(Estimator, Params):
    """A linear classifier whose fit leaves all weights at zero; raw output is (-margin, margin)."""

    maxIter = Param(Params._dummy(), "maxIter", "maximum iterations", typeConverter=TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> features column", typeConverter=TypeConverters.toString)

    def __init__(self, maxIter: int = 10, featuresCol: str = "features"):
        super().__init__()
        self._setDefault(maxIter=10, featuresCol="features")
        self._set(maxIter=maxIter, featuresCol=featuresCol)

    def _fit(self, dataset: DataFrame) -> "LinearScorerModel":
        dim = dataset.select(F.max(F.size(self.getOrDefault(self.featuresCol)))).first()[0] or 0
        return LinearScorerModel([0.0] * dim, self.getOrDefault(self.featuresCol))


class LinearScorerModel(Model):
    def __init__(self, weights: list[float], features_col: str):
        super().__init__()
        self.weights = weights
        self.features_col = features_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = F.array(*[F.lit(float(x)) for x in self.weights])
        margin = F.aggregate(F.zip_with(F.col(self.features_col), w, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        raw = F.array(-margin, margin)
        return dataset.withColumn("raw", raw).withColumn("prediction", F.when(raw[1] > raw[0], 1.0).otherwise(0.0))


def linear_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the zero-weight custom classifier on every embedding."""
    df = _emb(spark, tables_dir).select("vec_id", vector_to_array("features").alias("features"))
    return LinearScorer(maxIter=10).fit(df).transform(df).select("vec_id", "raw", "prediction")


LAG_PAIRS_SQL = """
WITH d AS (SELECT CAST(split_part(topic, '/', 2) AS BIGINT) AS tenant_id, CAST(recv_at AS DATE) AS day, count(*) AS n
           FROM msg_requests GROUP BY 1, 2)
SELECT tenant_id, day, n, lag(n) OVER (PARTITION BY tenant_id ORDER BY day) AS prev FROM d
"""

PRICE_LINEAR_REGRESSION_SQL = """
WITH l AS (SELECT l_quantity AS x, l_extendedprice AS y FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM l)
SELECT f.b AS coefficient, f.a AS intercept, sqrt(avg((y - a - b * x) ^ 2)) AS rmse,
       1 - sum((y - a - b * x) ^ 2) / sum((y - (SELECT avg(y) FROM l)) ^ 2) AS r2, count(*) AS n
FROM l, f GROUP BY f.a, f.b
"""
