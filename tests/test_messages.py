import datetime

import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.dedup import mark_repeats
from quarry.plans import messages as M
from tests import brute
from tests.oracle import assert_same


def test_intake_matches_plain_python(spark, sf01):
    req = pd.read_parquet(f"{sf01}/msg_requests.parquet")
    prin = pd.read_parquet(f"{sf01}/principals.parquet")
    stored, dups = brute.intake(req, prin)
    r = M.read_intake(spark, sf01)
    got = {row.req_id: row.route for row in r.messages.select("req_id", "route").collect()}
    assert got == {d["req_id"]: d["route"] for d in stored}
    assert {row.req_id for row in r.resends.select("req_id").collect()} == {d["req_id"] for d in dups}


def test_repeat_chain_longer_than_horizon(spark):
    # Re-sends every 10 hours: kept at 0h, 30h (first >= 24h after 0h), 60h; null keys always kept.
    hours = [0, 10, 20, 30, 40, 50, 60]
    t0 = datetime.datetime(2026, 3, 1)
    rows = [("u", i, t0 + datetime.timedelta(hours=h)) for i, h in enumerate(hours)]
    rows += [(None, 100, t0), (None, 101, t0)]
    df = spark.createDataFrame(rows, "k string, id long, ts timestamp")
    out = {r.id: r.is_repeat for r in mark_repeats(df, "k", "ts", "id", 86400).collect()}
    assert [out[i] for i in range(7)] == [False, True, True, False, True, True, False]
    assert out[100] is False and out[101] is False


def test_event_json_round_trip(spark, sf01):
    ev = M.message_event_json(spark, sf01)
    parsed = ev.select("req_id", F.get_json_object("payload", "$.content.sourceId").alias("sid"))
    msgs = M.message_intake(spark, sf01).select("req_id", F.col("source_id").cast("string").alias("sid"))
    assert parsed.exceptAll(msgs).count() == 0


def test_sequence_dense(spark, sf01):
    s = M.message_sequence(spark, sf01)
    n = s.count()
    agg = s.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()
    assert tuple(agg) == (1, n, n)


def test_partition_keeps_conversation_order(spark, sf01):
    q = M.message_partition(spark, sf01)
    m = M.message_intake(spark, sf01)
    j = q.join(m, "req_id")
    key = M.partition_key(F.col("route"), F.col("source_id"), F.col("target_id"))
    assert j.groupBy(key).agg(F.countDistinct("queue").alias("n")).filter("n > 1").count() == 0
    per_queue = q.groupBy("queue").agg(F.count("*").alias("n"), F.max("seq").alias("mx"), F.min("seq").alias("mn"))
    assert per_queue.filter("n != mx or mn != 1").count() == 0


def test_page(spark, sf01):
    p = M.message_page(spark, sf01).orderBy("position").collect()
    assert [r.position for r in p] == list(range(101, 151))
    assert len({r.total for r in p}) == 1


def test_sender_enrich_oracle(spark, sf01):
    assert_same(M.sender_enrich(spark, sf01), M.SENDER_ENRICH_SQL, sf01)


def test_millisecond_text(spark):
    from quarry.functions.columns import format_millis_text

    t = datetime.datetime(2026, 3, 1, 8, 9, 10)
    rows = [(t,), (t.replace(microsecond=120000),), (t.replace(microsecond=5999),), (t.replace(microsecond=1000),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(format_millis_text(F.col("ts"))).collect()]
    assert got == ["2026-03-01 08:09:10", "2026-03-01 08:09:10.12", "2026-03-01 08:09:10.005",
                   "2026-03-01 08:09:10.001", None]
