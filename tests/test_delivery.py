"""Deliveries, acks, recalls, attachments and push jobs against plain Python."""

import datetime
import json

import pandas as pd
import pytest
from quarry.plans import messages as M

T0 = datetime.datetime(2026, 3, 1, 12)


def _request(i, source, target, kind, content, uuid=None, action="message/send", minutes=0):
    # Requests made up for these tests.
    body = {"action": action, "content": {"uuid": uuid, "sourceId": source, "targetId": target, "contentType": kind, "content": content, "createdAt": 5000 + i}}
    return (i, T0 + datetime.timedelta(minutes=minutes), f"m/1/{source}", json.dumps(body))


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Users 1 to 3, helper 7 and group 50 with all users; user 2 has muted user 1, user 3 the group."""
    folder = str(tmp_path_factory.mktemp("tables"))
    text = json.dumps({"text": "x" * 31})
    requests = [
        _request(1, 1, 2, 0, text, "a"),
        _request(2, 2, 1, 0, text, "b"),
        _request(3, 2, 1, 0, text, "b", minutes=1),
        _request(4, 1, 50, 1, "{}", "c"),
        _request(5, 3, 50, 6, None, "d"),
        _request(6, 2, 1, 4, '{"name":"f"}', "e"),
        _request(7, 3, 7, 0, "help", "f"),
        _request(8, 2, 1, 0, None, "b", "message/cancel", 4),
        _request(9, 1, 1, 0, None, "b", "message/cancel", 4),
        _request(10, 2, 1, 0, None, "e", "message/cancel", 5),
        _request(11, 2, 1, 0, None, "a?", "message/cancel"),
        _request(12, 1, 2, 0, None, "a", "message/cancel", 6),
        _request(13, 9, 1, 0, text, "g"),
        (14, T0, "m/1/1", "ping"),
    ]
    spark.createDataFrame(requests, "req_id long, recv_at timestamp, topic string, body string").write.parquet(f"{folder}/msg_requests.parquet")
    people = [(1, 1, 2, "ann", None), (2, 1, 2, "bo", "Bo B"), (3, 1, 2, "cy", None), (7, 1, 7, "helper", None), (50, 1, 1, "all", None)]
    spark.createDataFrame(people, "id long, tenant_id long, type int, name string, fullname string").write.parquet(f"{folder}/principals.parquet")
    chats = [(2, 1, 0, False), (1, 50, 0, None), (2, 50, 0, True), (3, 50, 0, False), (4, 50, 3, True), (2, 50, 0, True)]
    spark.createDataFrame(chats, "source_id long, target_id long, status int, notify boolean").write.parquet(f"{folder}/chats.parquet")
    pushes = [
        (1, "sms", "t1", "555", [("phones", "0"), ("x", "1"), ("x", "2"), (None, "3"), ("y", None)], "b"),
        (2, "voice", "v1", "555", [("x", "1")], None),
        (3, "app", "n", "1,2", None, None),
        (4, "helper", "h", "3", [("Topic", "u/0")], "b"),
        (5, "mail", "h", "3", None, "b"),
        (6, "app", None, "3", None, "b"),
        (7, "app", "n", "", None, "b"),
        (8, "helper", "h", "3", [("Topic", "u/0"), ("Topic", "u/3")], "b"),
    ]
    schema = "push_id long, channel string, push_type string, target string, headers array<struct<name:string,value:string>>, body string"
    spark.createDataFrame(pushes, schema).write.parquet(f"{folder}/push_requests.parquet")
    return folder


def test_acks_name_stored_and_repeated_messages(spark, small):
    got = {r.req_id: (r.topic, r.kind, r.ack_id, json.loads(r.payload)["content"].get("createdAt")) for r in M.message_acks(spark, small).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    at = int(pd.Timestamp(T0, tz="UTC").timestamp() * 1000)
    assert got[2][:3] == ("u/2", "new", 2) and got[3] == ("u/2", "duplicate", None, 5003)
    assert got[2][3] == at


def test_intake_is_replaced_not_appended(spark, small, tmp_path):
    raw, people = spark.read.parquet(f"{small}/msg_requests.parquet"), spark.read.parquet(f"{small}/principals.parquet")
    for _ in range(2):
        r = M.store_intake(raw, people, str(tmp_path / "messages"))
    assert sorted(x.req_id for x in r.messages.collect()) == [1, 2, 4, 5, 6, 7]
    assert {x.req_id: x.reason for x in r.quarantine.collect()} == {13: "unknown_sender", 14: "not_json_object"}


def test_recalls_blank_messages_and_retire_files(spark, small):
    outcomes = M.message_cancel(spark, small)
    got = {r.req_id: (r.outcome, r.message_req_id) for r in outcomes.collect()}
    assert got == {8: ("cancelled", 2), 9: ("not_sender", 2), 10: ("cancelled", 6), 11: ("not_found", None), 12: ("too_late", 1)}
    stored = M.stored_messages(spark, small)
    left, files = M.apply_cancels(stored, M.attachments(stored), outcomes)
    assert {r.req_id for r in left.filter("content_type = 5 AND content IS NULL").collect()} == {2, 6}
    assert [(r.req_id, r.status) for r in files.collect()] == [(6, 1)]


def test_attachments_feedback_and_keys(spark, small, tmp_path):
    (file,) = M.attachment_extract(spark, small).collect()
    assert json.loads(file.file_meta_data) == {"name": "f", "createdAt": str(int(pd.Timestamp(T0, tz="UTC").timestamp() * 1000))}
    (echo,) = M.assistant_delivery(spark, small).collect()
    assert (echo.topic, echo.created_by_id, echo.content, echo.type) == ("u/3", 3, "help", 2)
    stored = M.stored_messages(spark, small)
    first = {r.key_index: r.secret_key for r in M.ensure_keys(stored.filter("source_id < 3"), str(tmp_path / "keys")).collect()}
    again = M.ensure_keys(stored, str(tmp_path / "keys")).collect()
    assert len(again) == 3 and first.items() <= {r.key_index: r.secret_key for r in again}.items()
    contents = {r.req_id: r.content for r in stored.collect()}
    assert {r.req_id: r.decrypted for r in M.message_encrypt(spark, small).collect()} == contents
