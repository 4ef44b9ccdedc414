import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.plans import logs
from tests.oracle import assert_same


def test_lines_of_one_reader_are_added(spark):
    line = '172.16.4.9 - "Ana" [{}] "POST /orders/7 HTTP/1.1" 201 {} "https://shop.example/cart" "probe/2.1" extra=1'
    df = spark.createDataFrame([(line.format("05/Mar/2026:11:22:33 +0800", 40),), (line.format("05/Mar/2026:11:25:01 +0800", 2),)], "line string")
    (r,) = logs.log_stats(df).collect()
    assert (r.ip, r.user, r.request, r.n, r.bytes) == ("172.16.4.9", '"Ana"', "POST /orders/7 HTTP/1.1", 2, 42)


def test_odd_lines(spark):
    lines = [
        "",  # empty
        "ping",
        '::1 - - [01/Mar/2026:08:00:40 +0800] "GET / HTTP/1.1" 200 1 "-" "x"',  # IPv6 is unparsed
        '1.2.3.4 - - [01/Mar/2026:08:00:40 +0800] "GET / HTTP/1.1" 200 - "-" "x"',  # user '-'
        '1.2.3.4 - bob [01/Mar/2026:08:00:40 +0800] "GET / HTTP/1.1" 200 - "-" "x"\nrest',  # bytes '-'
        '1.2.3.4 - bob [01/Mar/2026:08:00:40 +0800] "GET /\x00 HTTP/1.1" 200 7 "-" "x"',  # NUL inside a field
        '1.2.3.4 - bob [01/Mar/2026:08:00:40 +0800] "GET / HTTP/1.1" 200 5 "-"',  # truncated
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    parsed = {r.line_id: r for r in logs.parse_lines(df).collect()}
    assert [parsed[i].parsed for i in range(7)] == [False, False, False, True, True, True, False]
    assert parsed[4].bytes is None and parsed[4].user == "bob" and parsed[4].status == 200
    assert parsed[5].request == "GET /\x00 HTTP/1.1" and parsed[5].bytes == 7
    assert str(parsed[3].ts) == "2026-03-01 00:00:40"
    stats = {(r.ip, r.user, r.request): (r.n, r.bytes) for r in logs.log_stats(df).collect()}
    assert stats[(None, None, None)] == (5, 0)
    assert stats[("1.2.3.4", "bob", "GET / HTTP/1.1")] == (1, 0)


def test_stats_oracle(spark, sf01):
    assert_same(logs.access_log_stats(spark, sf01), logs.ACCESS_LOG_STATS_SQL, sf01)


def test_line_frequency_oracle(spark, sf01):
    assert_same(logs.line_frequency(spark, sf01), logs.LINE_FREQUENCY_SQL, sf01)


def test_parse_matches_stats(spark, sf01):
    p = logs.access_log_parse(spark, sf01)
    assert p.count() == spark.read.parquet(f"{sf01}/access_lines.parquet").count()
    assert p.filter(~F.col("parsed") & F.col("ip").isNotNull()).count() == 0


def expected_visits(lines):
    by_visitor = defaultdict(list)
    for r in lines:
        if r.ts is not None:
            by_visitor[r.ip, r.agent].append(r)
    out = set()
    for visitor, rows in by_visitor.items():
        told = []
        for r in sorted(rows, key=lambda r: (r.ts, r.line_id)):
            if not told or r.ts - told[-1][-1].ts > dt.timedelta(minutes=30):
                told.append([])
            told[-1].append(r)
        for n, v in enumerate(told, 1):
            out.add((*visitor, n, v[0].ts, v[-1].ts, len(v), sum(r.status >= 400 for r in v), sum(r.bytes or 0 for r in v), v[0].request, v[-1].request))
    return out


def test_web_visits(spark, sf01):
    found = logs.web_visits(spark, sf01).collect()
    expected = expected_visits(logs.access_log_parse(spark, sf01).collect())
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 0


def test_pauses_of_half_an_hour(spark):
    minutes = [0, 29, 59, 89, 119.02, 149, 200, 200, 260]
    start = dt.datetime(2026, 3, 1, 7, 44)
    rows = [(9 - i, "1.1.1.1", "-", start + dt.timedelta(minutes=m), f"r{i}", 399 + i % 2, None) for i, m in enumerate(minutes)] + [(99, "1.1.1.1", "-", None, "lost", 500, 1)]
    lines = spark.createDataFrame(rows, "line_id long, ip string, agent string, ts timestamp, request string, status int, bytes long")
    found = logs.visits(lines).collect()
    assert set(map(tuple, found)) == expected_visits(lines.collect()) and sorted(r.requests for r in found) == [1, 2, 2, 4]
