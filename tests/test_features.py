import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.plans import features as FT


def test_amount_buckets(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate([499, 500, 1000, 1001, None, 500, 20])], "inst_id long, amount long")
    got = {r.inst_id: (r.flag, r.bucket, r.quantile_bucket) for r in FT.amount_buckets(df).collect()}
    assert got[0][:2] == (0.0, 0.0) and got[1][:2] == (0.0, 1.0) and got[2][:2] == (0.0, 2.0) and got[3][:2] == (1.0, 2.0)
    assert got[4] == (None, None, None)
    # six amounts sorted 20,499,500,500,1000,1001: q(1/3)=499, q(2/3)=500
    assert got[6][2] == 0.0 and got[0][2] == 1.0 and got[1][2] == 2.0 and got[3][2] == 2.0


def test_category_encoding(spark):
    groups = ["sales", "legal", "sales", "depot", "legal", "sales", "sales", None, "depot", "depot"]
    got = {r.task_id: r for r in FT.encode_categories(spark.createDataFrame(list(enumerate(groups)), "task_id long, g string"), "task_id", "g").collect()}
    for i, name in enumerate(groups):
        index = None if name is None else ["sales", "depot", "legal"].index(name)
        one_hot = None if name is None else [float(index == k) for k in range(2)]
        assert (got[i].group_index, got[i].one_hot, got[i].restored) == (index, one_hot, name)


def test_scaling_against_numpy(spark, sf01):
    emb = pd.read_parquet(f"{sf01}/embeddings.parquet")
    ok = emb[emb.embedding.map(lambda e: e is not None and len(e) == 64 and not any(x is None or (isinstance(x, float) and math.isnan(x)) for x in e))]
    x = np.stack([np.asarray(e, dtype=np.float32).astype(np.float64) for e in ok.embedding])
    got = FT.vector_scaling(spark, sf01).toPandas().set_index("vec_id").loc[ok.vec_id]
    std = x.std(axis=0, ddof=1)
    mn, mx = x.min(axis=0), x.max(axis=0)
    np.testing.assert_allclose(np.stack(got.std_scaled.values), np.where(std > 0, x / np.where(std > 0, std, 1), 0), rtol=1e-9)
    np.testing.assert_allclose(np.stack(got.minmax.values), np.where(mx > mn, (x - mn) / np.where(mx > mn, mx - mn, 1), 0.5), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(np.stack(got.l1.values), x / np.abs(x).sum(axis=1, keepdims=True), rtol=1e-9)


def test_dct_and_poly(spark):
    x = np.array([2.0, 0.5, -1.25, 4.0])
    r = FT.poly_and_dct(spark.createDataFrame([(1, x.tolist())], "vec_id long, embedding array<float>")).first()
    waves = np.cos(np.pi * np.outer(np.arange(4), np.arange(4) + 0.5) / 4) * np.sqrt(np.where(np.arange(4) == 0, 0.25, 0.5))[:, None]
    assert np.allclose(r.dct, waves @ x, atol=1e-9)
    a, b = x[:2]
    assert np.allclose(r.poly, [a, a**2, a**3, b, a * b, a**2 * b, b**2, a * b**2, b**3])


def test_pca_and_assemble(spark, sf01):
    p = FT.pca_projection(spark, sf01)
    assert p.filter(F.size("pc") != 3).count() == 0
    a = FT.vector_assemble_slice(spark, sf01).first()
    assert len(a.assembled) == 66 and a.sliced == [a.assembled[0], a.assembled[1], 1.0] and a.indexed[65] == 0.0


def test_chi_square_and_formula(spark, sf01):
    c = FT.chi_square_selection(spark, sf01).collect()
    assert sum(r.selected for r in c) == 1 and {r.feature for r in c} == {"lang", "source", "size"}
    f = FT.formula_features(spark, sf01)
    assert f.select(F.size("features")).distinct().count() == 1
