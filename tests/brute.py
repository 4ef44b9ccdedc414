"""Plain-Python restatements of job rules, used as independent checks on small tables."""

from __future__ import annotations

import json
import re

import pandas as pd

DIGITS = re.compile(r"^-?[0-9]+$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, (dict, list)) else str(v)


def _digits(v):
    t = _text(v)
    if t is None:
        return None
    t = t.strip()
    return int(t) if DIGITS.match(t) else None


def parse_body(body):
    if body is None:
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(body.lstrip())
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


ROUTES = {1: "group", 11: "group", 2: "single", 13: "single", 7: "assistant"}


def intake(requests: pd.DataFrame, principals: pd.DataFrame):
    ptype = dict(zip(principals["id"], principals["type"]))
    rows = []
    for r in requests.itertuples(index=False):
        obj = parse_body(r.body)
        if obj is None:
            continue
        if obj.get("action") != "message/send":
            continue
        c = obj.get("content")
        if not isinstance(c, dict):
            continue
        sid, tid = _digits(c.get("sourceId")), _digits(c.get("targetId"))
        if sid not in ptype or ptype[sid] == 7 or tid not in ptype or ptype[tid] not in ROUTES:
            continue
        rows.append(dict(req_id=r.req_id, recv_at=pd.Timestamp(r.recv_at), uuid=_text(c.get("uuid")),
                         source_id=sid, target_id=tid, route=ROUTES[ptype[tid]]))
    rows.sort(key=lambda d: (d["recv_at"], d["req_id"]))
    last: dict = {}
    stored, dups = [], []
    for d in rows:
        u = d["uuid"]
        if u is None:
            stored.append(d)
            continue
        if u in last and (d["recv_at"] - last[u]) < pd.Timedelta(hours=24):
            dups.append(d)
        else:
            last[u] = d["recv_at"]
            stored.append(d)
    return stored, dups


def refresh_chats(messages: list[dict], chats: pd.DataFrame, principals: pd.DataFrame):
    """Apply stored messages one by one to a dict snapshot, in (created_at, req_id) order."""
    snap = {}
    for r in chats.itertuples(index=False):
        snap.setdefault((r.source_id, r.target_id), dict(status=r.status, unread=r.unread, update=None, touched=False,
                                                         created=None, new=False))
    ten = dict(zip(principals["id"], principals["tenant_id"]))
    members: dict = {}
    for (s, t), v in snap.items():
        if v["status"] != 3:
            members.setdefault(t, []).append(s)
    for m in sorted(messages, key=lambda d: (d["created_at"], d["req_id"])):
        s, t, ts = m["source_id"], m["target_id"], m["created_at"]

        def touch(key, inc, create):
            if key not in snap:
                if not create:
                    return
                snap[key] = dict(status=0, unread=0, update=None, touched=True, created=ts, new=True, tenant=ten.get(key[0]))
            c = snap[key]
            if c["status"] == 3:
                return
            c.update(status=0, unread=c["unread"] + inc, update=ts, touched=True)

        if m["route"] == "single":
            touch((s, t), 0, True)
            touch((t, s), 1, True)
        elif m["route"] == "assistant":
            touch((s, t), 0, True)
        else:
            own = snap.get((s, t))
            if own is None or own["status"] == 3:
                continue
            for mem in members.get(t, []):
                touch((mem, t), 0 if mem == s else 1, False)
    return snap
