"""Process steps, transcripts, department moves, briefs, announcements and reminders against plain Python."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quarry.operators.quantile import exact_quantile
from quarry.plans import archive, messages, org, outreach
from quarry.sources.tables import read_table


def rows(spark, tables, name):
    return read_table(spark, tables, name).collect()


@pytest.fixture
def many_partitions(spark):
    """Small tables stay in several partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_exact_quantile(spark):
    rng = random.Random(1)
    groups = {"ties": [5] * 50, "one": [7], "wide": [rng.randint(-(10**12), 10**12) for _ in range(999)], "pair": [1, 2], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v long").repartition(7)
    for part, of in ((9, 10), (1, 2), (1, 1)):
        found = {r.g: r.q for r in exact_quantile(df, ["g"], "v", part, of, "q").collect()}
        assert found == {g: sorted(v)[math.ceil(part * len(v) / of) - 1] for g, v in groups.items() if g != "none"}


def test_conversation_archive(spark, sf01, many_partitions):
    stored = messages.stored_messages(spark, sf01)
    requests = messages.parse_requests(read_table(spark, sf01, "msg_requests"))
    gone = {r.message_req_id for r in messages.cancel_outcomes(requests, stored).collect() if r.outcome == "cancelled"}
    people = {r.id: r.fullname if r.fullname is not None else r.name for r in rows(spark, sf01, "principals")}
    talks = defaultdict(list)
    for m in stored.collect():
        pair = sorted((m.source_id, m.target_id))
        talks[f"g/{m.target_id}" if m.route == "group" else f"p/{pair[0]}/{pair[1]}"].append(m)
    expected = {}
    for name, talk in talks.items():
        for seq, m in enumerate(sorted(talk, key=lambda m: (m.created_at, m.req_id)), 1):
            text = None
            if m.content_type == 0 and m.req_id not in gone and m.content is not None:
                said = json.loads(m.content, strict=False)
                text = said.get("text") if isinstance(said, dict) and isinstance(said.get("text"), str) else None
            kind = 5 if m.req_id in gone else m.content_type
            expected[m.req_id] = (name, seq, people[m.source_id], m.created_at, kind, text, m.req_id in gone)
    written = archive.conversation_archive(spark, sf01)
    assert gone and {r.req_id: tuple(r)[1:] for r in written.collect()} == expected
    files = written.groupBy(F.input_file_name()).agg(F.min("conversation").alias("low"), F.max("conversation").alias("high")).collect()
    assert sum(f.low <= "p/10100/9" <= f.high for f in files) <= 1 < len(files)


def test_department_move(spark, sf01):
    given = rows(spark, sf01, "org_paths")
    moves = {}
    for tenant in {r.tenant_id for r in given}:
        paths = sorted({r.path for r in given if r.tenant_id == tenant and r.security_type == 11}, key=str.encode)
        if len(paths) > 1:
            moves[tenant] = paths[1], max((p for p in paths if not p.startswith(paths[1])), key=str.encode)
    expected = Counter()
    for r in given:
        source, parent = moves.get(r.tenant_id, ("none", ""))
        moved = r.path.startswith(source)
        path = parent + source.split("/")[-2] + "/" + r.path[len(source) :] if moved else r.path
        expected[path, r.path, r.security_type, r.ref, r.path_source, r.tenant_id, moved] += 1
    assert Counter(map(tuple, org.department_move(spark, sf01).collect())) == expected


def test_weekly_company_brief(spark, sf01):
    people = {r.id: r for r in rows(spark, sf01, "principals")}
    week = lambda t: t.date() - dt.timedelta(days=t.weekday())
    sent, approved = defaultdict(Counter), defaultdict(list)
    for m in messages.stored_messages(spark, sf01).collect():
        sent[people[m.source_id].tenant_id, week(m.created_at)][m.source_id] += 1
    for i in rows(spark, sf01, "wf_instances"):
        approved[i.tenant_id, week(i.start_time)].append(i.amount or 0)
    users = Counter(p.tenant_id for p in people.values() if p.type == 2 and p.status == 0)
    label = lambda i: people[i].fullname if people[i].fullname is not None else people[i].name
    expected = set()
    for key in sent.keys() | approved.keys():
        top = sorted(sent[key].items(), key=lambda s: (-s[1], s[0]))[:3]
        lines = tuple(f"{label(i)} ({n})" for i, n in top)
        expected.add((*key, sum(sent[key].values()), len(sent[key]), len(approved[key]), sum(approved[key]), lines, users[key[0]]))
    found = outreach.weekly_company_brief(spark, sf01).collect()
    assert {(*r[:6], tuple(r.top_senders), r.recipients) for r in found} == expected and len(found) == len(expected)


def test_waves_that_are_stopped(spark, tmp_path, monkeypatch):
    people = [(i, i % 3, 2, int(i % 50 == 0)) for i in range(1, 400)] + [(1000, 1, 7, 2), (900, 1, 7, 0), (1001, 2, 7, 0)]
    waves = outreach.announcement_waves(spark.createDataFrame(people, "id long, tenant_id long, type int, status int"), size=50)
    users = [(i, t) for i, t, kind, status in people if kind == 2 and status == 0 and t in (1, 2)]
    expected = [(i, t, {1: 900, 2: 1001}[t], f"u/{i}", n // 50 + 1) for n, (i, t) in enumerate(users)]

    class Stopped(Exception):
        pass

    def stop(query):
        while not query.recentProgress:
            query.processAllAvailable() if not query.isActive else query.awaitTermination(0.05)
        query.stop()
        raise Stopped

    monkeypatch.setattr(outreach, "drain", stop)
    with pytest.raises((Stopped, StreamingQueryException)):
        outreach.publish_waves(waves, "Hello", str(tmp_path))
    monkeypatch.undo()
    for _ in range(2):
        assert sorted(map(tuple, outreach.publish_waves(waves, "Hello", str(tmp_path)).collect())) == expected


def test_reminders(spark):
    day = dt.datetime(2026, 3, 25)
    people = spark.createDataFrame([(i, 1, 2, 0, f"n{i}") for i in range(1, 7)] + [(7, 1, 2, 1, "off"), (8, 1, 1, 0, "group")], "id long, tenant_id long, type int, status int, name string")
    chats = spark.createDataFrame([(1, 7, 0, 2), (1, 7, 1, 3), (2, 7, 0, 1), (3, 7, 0, 1), (4, 7, 3, 9), (5, 7, 0, 0), (6, 2, 0, 4), (7, 7, 0, 1), (8, 7, 0, 1)],
                                  "source_id long, target_type int, status int, unread int")
    sent = spark.createDataFrame([(2, day), (3, day - dt.timedelta(microseconds=1)), (3, day - dt.timedelta(days=3))], "source_id long, created_at timestamp")
    found = outreach.silent_users(sent, chats, people, "2026-04-01 00:00:00")
    assert sorted(map(tuple, found.collect())) == [(1, 1, "n1", 5, None), (3, 1, "n3", 1, day - dt.timedelta(microseconds=1))]
