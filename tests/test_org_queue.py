import datetime as dt
import re

from pyspark.sql import functions as F

from quarry.plans import org, queue
from tests.oracle import assert_same


def test_subtree_oracle(spark, sf01):
    assert_same(org.dept_subtree_members(spark, sf01), org.SUBTREE_SQL, sf01)


def test_memberships_oracle(spark, sf01):
    assert_same(org.person_memberships(spark, sf01), org.PERSON_MEMBERSHIPS_SQL, sf01)


def test_subscribe_oracle(spark, sf01):
    assert_same(queue.topic_subscribe(spark, sf01), queue.TOPIC_SUBSCRIBE_SQL, sf01)


def _amqp_match(pattern, key):
    p, k = pattern.split("."), key.split(".")

    def m(i, j):
        if i == len(p):
            return j == len(k)
        if p[i] == "#":
            return any(m(i + 1, jj) for jj in range(j, len(k) + 1))
        return j < len(k) and (p[i] == "*" or p[i] == k[j]) and m(i + 1, j + 1)

    return m(0, 0)


def test_topic_patterns_against_brute_force():
    keys = ["form.create", "form", "sync", "sync.a.b", "task.ack", "a.b.ack", "", "form.create.x", "x.sync", "a..b"]
    for pattern in ["form.*", "*.ack", "sync.#", "#", "#.ack", "a.#.b", "#.#", "*", "*.*.ack", "form.#.x"]:
        rx = re.compile(queue.topic_regex(pattern))
        for k in keys:
            assert bool(rx.match(k)) == _amqp_match(pattern, k), (pattern, k)


def test_lenient_decode(spark):
    # Made-up envelope bodies in the dirty shapes producers write.
    rows = [
        (1, "{'id': 'a', 'tenantId': '3', 'status': '1', 'createTime': 1000}"),
        (2, '/* note */ {id: "b", "viewId": 12, "params": {"amount": "5", "note": "n"}}'),
        (3, '{"id": "c", "errorMsg": "x\ty"}'),
        (4, '{"id": "d", "status": "x1"'),
        (5, ""),
    ]
    df = spark.createDataFrame(rows, "env_id long, content string")
    got = {r.env_id: r for r in queue.decode(df).collect()}
    assert got[1].ok and got[1].tenant_id == "3" and got[1].status == 1 and str(got[1].create_time).startswith("1970-01-01 00:00:01")
    assert got[2].ok and got[2].view_id == 12
    assert got[3].ok and got[3].error_msg == "x\ty"
    assert not got[4].ok and got[4].body_id is None
    assert not got[5].ok
    assert {r.env_id for r in queue.unreadable(df).collect()} == {4, 5}
    paths = {(r.env_id, r.path): r.value for r in queue.extract_paths(df).collect()}
    assert paths[(2, "params.amount")] == "5" and paths[(2, "viewId")] == "12" and paths[(1, "params.note")] is None


def test_poll_marks_everything(spark, sf01):
    out = queue.poll_and_mark(spark, sf01)
    n_new = spark.read.parquet(f"{sf01}/mq_envelopes.parquet").filter("state = 'NEW'").count()
    agg = out.agg(F.count("*"), F.count("processed_seq"), F.max("processed_seq"), F.countDistinct("state")).first()
    assert agg[1] == n_new and agg[2] == n_new and agg[3] == 1


def test_restarted_poll_processes_only_new_rows(spark, tmp_path):
    columns = "env_id long, sent_at timestamp, state string, content string, tag string"
    at = dt.datetime(2026, 3, 1)
    first = [(1, at, "DONE", "{}", "x"), (2, at, "NEW", '{"id":1}', "x"), (3, at - dt.timedelta(1), "NEW", "no", "x")]
    spark.createDataFrame(first, columns).write.parquet(f"{tmp_path}/a/mq_envelopes.parquet")
    spark.createDataFrame([*first, (4, at, "NEW", "{}", "x")], columns).write.parquet(f"{tmp_path}/b/mq_envelopes.parquet")
    run = lambda tables: {r.env_id: (r.state, r.processed_seq) for r in queue.poll_and_mark(spark, f"{tmp_path}/{tables}", f"{tmp_path}/run").collect()}
    assert run("a") == {1: ("DONE", None), 2: ("DONE", 2), 3: ("DONE", 1)}
    assert run("a") == {i: ("DONE", None) for i in (1, 2, 3)}
    assert run("b") == {i: ("DONE", 1 if i == 4 else None) for i in (1, 2, 3, 4)}


def test_department_spending(spark, sf01):
    assert_same(org.department_spending(spark, sf01), org.DEPARTMENT_SPENDING_SQL, sf01)


def test_one_person_in_two_places(spark):
    paths = spark.createDataFrame([("/1/2/", 11, 2), ("/1/2/3/", 11, 3), ("/1/2/4/", 11, 4), ("/1/20/", 11, 20), ("/1/2/3/", 2, 7), ("/1/2/4/", 2, 7), ("/1/2/4/", 2, 7), ("/1/2/", 2, 8)],
                                  "path string, security_type int, ref long")
    started = spark.createDataFrame([(7, 10, 1, None), (7, 5, None, None), (7, 90, 1, "void"), (8, None, 1, None), (6, 1, 1, None)], "starter_id long, amount long, end_time int, delete_reason string")
    found = {r.dept_id: tuple(r)[2:] for r in org.spending(paths, started).collect()}
    assert found == {2: (2, 4, 10, 5), 3: (1, 3, 10, 5), 4: (1, 3, 10, 5), 20: (0, 0, 0, 0)}
