"""Suggested colleagues and searches in one's own conversations against plain Python."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

from quarry.plans import contacts, messages
from quarry.sources.tables import read_table


def active(spark, tables):
    return {r.id: r.tenant_id for r in read_table(spark, tables, "principals").collect() if r.type == 2 and r.status == 0}


def expected_suggestions(chats, tenants):
    knows = defaultdict(set)
    for a, b in chats:
        if a != b and a in tenants and b in tenants:
            knows[a].add(b)
            knows[b].add(a)
    out = set()
    for user, tenant in tenants.items():
        shared = Counter(v for c in knows[user] for v in knows[c] if v != user and v not in knows[user] and tenants[v] == tenant)
        best = sorted(shared.items(), key=lambda s: (-s[1], s[0]))[:10]
        out |= {(user, rank, v, n) for rank, (v, n) in enumerate(best, 1)}
    return out


def test_contact_suggestions(spark, sf01):
    chats = [(r.source_id, r.target_id) for r in read_table(spark, sf01, "chats").collect()]
    found = contacts.contact_suggestions(spark, sf01).collect()
    assert set(map(tuple, found)) == expected_suggestions(chats, active(spark, sf01)) and len(found) == len(set(found)) > 0


def test_someone_who_knows_everybody(spark, monkeypatch):
    monkeypatch.setattr(contacts, "PART", 7)
    tenants = {i: i % 3 // 2 for i in range(60)}
    chats = [(0, i) for i in range(1, 60)] + [(i, 0) for i in range(5)] + [(i, i + 6) for i in range(1, 50)] + [(4, 4), (5, 99)]
    people = spark.createDataFrame([(i, t, 2, 0) for i, t in tenants.items()] + [(99, 0, 2, 1)], "id long, tenant_id long, type int, status int")
    found = contacts.suggestions(spark.createDataFrame(chats, "source_id long, target_id long"), people)
    assert set(map(tuple, found.collect())) == expected_suggestions(chats, tenants)


def expected_hits(stored, gone, chats, users, terms):
    groups = defaultdict(set)
    for c in chats:
        if c.status != 3:
            groups[c.target_id].add(c.source_id)
    seen = defaultdict(list)
    for m in stored:
        said = json.loads(m.content, strict=False) if m.content_type == 0 and m.content and m.req_id not in gone else None
        text = said.get("text") if isinstance(said, dict) else None
        if isinstance(text, str) and terms <= set(re.findall("[a-z0-9]+", text.lower())):
            viewers = groups[m.target_id] if m.route == "group" else {m.source_id} | ({m.target_id} if m.route == "single" else set())
            for user in viewers & users.keys():
                seen[user].append((m.created_at, m.req_id, text))
    return {(u, n, i, at, text, len(hits)) for u, hits in seen.items() for n, (at, i, text) in enumerate(sorted(hits, reverse=True)[:10], 1)}


def test_message_search(spark, sf01):
    stored = messages.stored_messages(spark, sf01)
    requests = messages.parse_requests(read_table(spark, sf01, "msg_requests"))
    gone = {r.message_req_id for r in messages.cancel_outcomes(requests, stored).collect() if r.outcome == "cancelled"}
    chats, users, rows = read_table(spark, sf01, "chats").collect(), active(spark, sf01), stored.collect()
    for query in ("Zeaket tigraix", "TRI the"):
        expected = expected_hits(rows, gone, chats, users, set(query.lower().split()) - {"the"})
        found = contacts.message_search(spark, sf01, query).collect()
        assert set(map(tuple, found)) == expected and len(found) == len(expected) > 0
    assert contacts.message_search(spark, sf01, "the ...").count() == 0


def test_who_sees_a_message(spark):
    at = dt.datetime(2026, 3, 1)
    said = '{"text": "Blue  Kite"}'  # made up for the test
    sent = [(1, 10, 11, "single", 0, said, at), (2, 10, 10, "single", 0, said, at), (3, 11, 7, "assistant", 0, said, at),
            (4, 11, 50, "group", 0, said, at), (5, 10, 11, "single", 0, '{"text": 5}', at), (6, 10, 11, "single", 1, said, at), (7, 10, 11, "single", 0, said, at)]
    rows = spark.createDataFrame(sent, "req_id long, source_id long, target_id long, route string, content_type int, content string, created_at timestamp")
    recalls = spark.createDataFrame([(7, "cancelled"), (1, "too_late")], "message_req_id long, outcome string")
    chats = spark.createDataFrame([(10, 50, 1), (11, 50, 3), (12, 50, 0), (13, 50, 0)], "source_id long, target_id long, status int")
    people = spark.createDataFrame([(10, 2, 0), (11, 2, 0), (12, 2, 0), (13, 2, 1), (7, 7, 0)], "id long, type int, status int")
    found = contacts.visible_hits(rows, recalls, chats, people, ["kite", "blue"]).collect()
    assert sorted((r.user_id, r.rank, r.req_id, r.total_hits) for r in found) == [(10, 1, 4, 3), (10, 2, 2, 3), (10, 3, 1, 3), (11, 1, 3, 2), (11, 2, 1, 2), (12, 1, 4, 1)]
