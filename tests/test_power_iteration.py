import numpy as np

from quarry.operators.power_iteration import power_iteration
from quarry.plans import models as MO


def _lines(spark, orders):
    return spark.createDataFrame([(o, s) for o, suppliers in enumerate(orders) for s in suppliers], "l_orderkey long, l_suppkey long")


def test_graph_grows_with_the_lines_and_not_with_the_links(spark):
    graph = MO.supplier_graph(_lines(spark, [range(3000), [1, 1, 2, None], [7, 7]]))
    assert sorted(map(tuple, graph.filter("l_orderkey > 0").collect())) == [(1, 1, 1), (1, 2, 1)]
    assert graph.filter("l_orderkey = 0 AND others = 2999").count() == 3000 == graph.count() - 2


def test_a_step_is_the_mean_of_neighbours_by_shared_orders(spark):
    orders = [[0, 1, 2], [0, 1], [2, 3], [3, 4, 0], [1, 4]]
    graph = MO.supplier_graph(_lines(spark, orders)).cache()
    one, two = [np.array([r.x for r in power_iteration(graph, "l_orderkey", "l_suppkey", "others", steps, 1).orderBy("l_suppkey").collect()]) for steps in (1, 2)]
    has = np.array([[float(s in o) for s in range(5)] for o in orders])
    links = has.T @ has
    np.fill_diagonal(links, 0)
    want = links @ one / links.sum(axis=1)
    assert np.allclose(two, want / np.abs(want).sum())


def test_suppliers_that_share_orders_share_a_cluster(spark, tmp_path):
    rng = np.random.default_rng(3)
    orders = [[int(s) for s in rng.integers(0, 30, 4) + 30 * (i % 2)] for i in range(600)] + [[i, i + 30] for i in range(5)] + [[99]]
    _lines(spark, orders).write.parquet(f"{tmp_path}/lineitem.parquet")
    rows = MO.supplier_graph_clusters(spark, str(tmp_path)).collect()
    cluster = {r.supplier_id: r.cluster for r in rows}
    assert sorted(r.supplier_id for r in rows) == list(range(60))
    assert {cluster[s] for s in range(30)} != {cluster[s] for s in range(30, 60)} and len({(s // 30, c) for s, c in cluster.items()}) == 2


def test_no_lines_give_no_clusters(spark, tmp_path):
    _lines(spark, []).write.parquet(f"{tmp_path}/lineitem.parquet")
    assert MO.supplier_graph_clusters(spark, str(tmp_path)).collect() == []
