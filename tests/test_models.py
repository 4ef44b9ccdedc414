import math

import numpy as np
from quarry.plans import models as MO
from tests.oracle import assert_same


def test_lag_pairs_oracle(spark, sf01):
    assert_same(MO.lag_pairs(spark, sf01), MO.LAG_PAIRS_SQL, sf01)


def test_price_regression_oracle(spark, sf01):
    assert_same(MO.price_linear_regression(spark, sf01), MO.PRICE_LINEAR_REGRESSION_SQL, sf01, digits=5)


def test_kmeans_laws(spark, sf01):
    k = MO.kmeans_clustering(spark, sf01).collect()
    assert {r.cluster for r in k} <= set(range(10))
    assert math.isclose(k[0].cost, sum(r.dist2 for r in k), rel_tol=1e-9)


def test_linear_scorer_predicts_zero(spark, sf01):
    rows = MO.linear_scorer(spark, sf01).collect()
    assert all(r.prediction == 0.0 and list(r.raw) == [0.0, 0.0] for r in rows)


def test_isotonic_is_monotone(spark, sf01):
    rows = sorted(MO.isotonic_fit(spark, sf01).collect(), key=lambda r: r.amount)
    assert all(a.fitted <= b.fitted + 1e-9 for a, b in zip(rows, rows[1:]))


def test_survival_quantiles(spark, sf01):
    rows = MO.survival_regression(spark, sf01).collect()
    assert all(0 < r.q30 <= r.q60 and r.prediction > 0 and math.isfinite(r.prediction) for r in rows)


def test_split_is_disjoint_and_repeatable(spark):
    df = spark.range(10000).withColumnRenamed("id", "k")
    a, b = MO.hash_split(df, ["k"], [0.8, 0.2])
    assert a.join(b, "k").count() == 0 and a.count() + b.count() == 10000
    a2, _ = MO.hash_split(df.repartition(7), ["k"], [0.8, 0.2])
    assert a.exceptAll(a2).count() == 0
    assert abs(b.count() - 2000) < 4 * math.sqrt(0.16 * 10000)


def test_cluster_centres_are_means_of_members(spark, sf01):
    rows = MO.kmeans_clustering(spark, sf01).join(spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding"), "vec_id").collect()
    for c in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == c]
        x = np.array([r.embedding for r in own], float)
        assert np.allclose(((x - x.mean(0)) ** 2).sum(1), [r.dist2 for r in own], atol=1e-6)


def test_vectors_without_clusters_get_settled_centres(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MO, "KMEANS_STEPS", 3)
    monkeypatch.setattr(MO, "KMEANS_SEEDS", 2)
    x = np.random.default_rng(5).normal(size=(1500, 64)).astype(np.float32)
    spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = sorted(MO.kmeans_clustering(spark, str(tmp_path)).collect(), key=lambda r: r.vec_id)
    own = np.array([r.cluster for r in rows])
    x = x.astype(float)
    centres = np.array([x[own == c].mean(0) for c in range(10)])
    distances = ((x[:, None] - centres) ** 2).sum(2)
    assert len(rows) == 1500 and (distances.argmin(1) == own).all() and np.allclose(distances.min(1), [r.dist2 for r in rows], atol=1e-6)


def test_mixture_memberships(spark, sf01):
    rows = MO.gaussian_mixture(spark, sf01).collect()
    assert len({r.k for r in rows}) == 1 and len(rows) == len({r.vec_id for r in rows}) > 400
    for r in rows:
        assert len(r.probs) == r.k and math.isclose(sum(r.probs), 1, abs_tol=1e-6) and r.cluster == int(np.argmax(r.probs))


def test_noise_leaves_the_mean_and_widens_the_variance(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(2, 1, (400, 3)))], "k long, a array<double>")
    from pyspark.ml.functions import array_to_vector, vector_to_array

    df = df.select("k", array_to_vector("a").alias("features"))
    array = lambda d: np.array([r[0] for r in d.select(vector_to_array("features")).collect()])
    x, y = array(df), array(MO.with_noise(df, "k", 0.5))
    assert np.allclose(x.mean(0), y.mean(0)) and np.allclose(np.cov(y.T, bias=True), np.cov(x.T, bias=True) + np.eye(3) * 0.25 * x.std() ** 2, atol=0.05)


def accuracy(rows):
    return sum(r.prediction == r.label for r in rows) / len(rows)


def test_classifiers_find_what_tells_labels_apart(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.1, 64) + 2.0 * (np.arange(64) % 10 == i % 10)], i % 10) for i in range(400)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job, least in ((MO.embedding_multiclass, 0.95), (MO.mlp_classifier, 0.3)):
        rows = job(spark, str(tmp_path)).collect()
        assert accuracy(rows) > least and all(r.label == r.vec_id % 10 for r in rows)
    first, again = [sorted(map(tuple, MO.tree_classifiers(spark, str(tmp_path)).collect())) for _ in range(2)]
    assert first == again and {r[0] for r in first} == {"gini", "entropy"} and sum(r[2] == r[3] for r in first) > 0.7 * len(first)
    for r in MO.embedding_logistic(spark, str(tmp_path)).collect():
        assert math.isclose(r.probability, 1 / (1 + math.exp(-r.margin))) and r.prediction == float(r.probability > 0.5)
    ensembles = MO.ensemble_classifiers(spark, str(tmp_path)).where("probability BETWEEN 0 AND 1").collect()
    assert {r.model for r in ensembles} == {"forest", "boosted"} and sum(r.prediction == r.vec_id % 2 for r in ensembles) > 0.7 * len(ensembles)


def test_document_classifiers(spark, sf01):
    quality = {r.doc_id: float(r.quality) for r in spark.read.parquet(f"{sf01}/labels.parquet").where("quality IS NOT NULL").collect()}
    share = lambda rows: sum(r.prediction == quality[r.doc_id] for r in rows) / len(rows)
    assert share(MO.doc_quality_classifier(spark, sf01).collect()) > 0.55 and share(MO.naive_bayes(spark, sf01).collect()) > 0.55
    grid = MO.doc_quality_cv(spark, sf01).collect()
    assert len(grid) == 6 and [r.mean_auc for r in grid if r.best] == [max(r.mean_auc for r in grid)]


def test_regressors_find_what_makes_the_price(spark, tmp_path):
    rng = np.random.default_rng(9)
    lines = [(i // 3, i % 3, i % 40, float(q), 0.0, 0.0, float(q) * 100.0) for i, q in enumerate(rng.integers(1, 50, 900))]
    spark.createDataFrame(lines, "l_orderkey long, l_linenumber int, l_partkey long, l_quantity double, l_discount double, l_tax double, l_extendedprice double").write.parquet(f"{tmp_path}/lineitem.parquet")
    spark.createDataFrame([(i, i, float(i)) for i in range(40)], "p_partkey long, p_size int, p_retailprice double").write.parquet(f"{tmp_path}/part.parquet")
    spark.createDataFrame([(i, float(i % 7)) for i in range(300)], "o_orderkey long, o_totalprice double").write.parquet(f"{tmp_path}/orders.parquet")
    rows = MO.tree_regressors(spark, str(tmp_path)).collect()
    for name, most in (("tree", 0.1), ("forest", 0.95), ("boosted", 0.1)):  # a forest's few trees may not see the quantity
        y, p = np.array([(r.label, r.prediction) for r in rows if r.model == name]).T
        assert ((y - p) ** 2).mean() < most * y.var()


def test_topics_clusters_and_recommendations(spark, sf01):
    assert all(math.isclose(sum(r.mixture), 1, abs_tol=1e-6) and len(r.mixture) == 10 for r in MO.lda_topics(spark, sf01).collect())
    assert {r.cluster for r in MO.supplier_graph_clusters(spark, sf01).collect()} <= {0, 1}
    assert len({r.cluster for r in MO.bisecting_kmeans(spark, sf01).collect()}) == 4
    by_user = {}
    for r in MO.als_recommendations(spark, sf01).collect():
        by_user.setdefault(r.user_id, []).append((r["rank"], -r.score, r.item_id))
    assert all([x[0] for x in sorted(v)] == list(range(1, 11)) and [x[1:] for x in sorted(v)] == sorted(x[1:] for x in v) for v in by_user.values())
