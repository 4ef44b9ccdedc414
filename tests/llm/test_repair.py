"""The cheapest repair of conversations against a plain search over all edits."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import repair

NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}
SCHEMA = "conv long, turn long, role string, text string, cost string, position int"


def judged(rows):
    """Each turn with its first fault."""
    seen, out = set(), []
    for role, text in rows:
        said = text.strip(repair.SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def restated(rows):
    """Cost, edits and turns of the cheapest repair, one turn after the other, all states kept."""

    def insert(ways):
        ways = dict(ways)
        for _ in range(3):
            for last, (cost, audit, turns) in list(ways.items()):
                new = (cost + 5, audit + "I", [*turns, (NEXT[last], "")])
                ways[NEXT[last]] = min(new, ways.get(NEXT[last], new))
        return ways

    ways = {"": (0, "", [])}
    for role, text, fault in judged(rows):
        after = {}
        for last, (cost, audit, turns) in insert(ways).items():
            options = [(last, (cost + 2, audit + "D", turns))]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                options.append((NEXT[last], (cost + 1 + extra, audit + "R", [*turns, (NEXT[last], text)])))
                if role == NEXT[last] or (role == "system" and last == ""):
                    options.append((role, (cost + extra, audit + "K", [*turns, (role, text)])))
            for now, way in options:
                after[now] = min(way, after.get(now, way))
        ways = after
    return min(way for last, way in insert(ways).items() if last in ("", "assistant"))


@pytest.mark.parametrize("most", [6, 40, 200])
def test_cheapest_edits(most):
    rng = random.Random(most)
    letter = {"user": 0, "assistant": 1, "system": 2, "tool": 3}
    for _ in range(150 if most < 100 else 10):
        rows = [(rng.choice(list(letter)), rng.choice(["", f"say {i}.", f"say {i}.", f"cut {i}"])) for i in range(rng.randint(0, most))]
        kinds = {None: repair.SOUND, "truncated": repair.CUT_OFF}
        turns = "".join(kinds.get(fault, repair.DEAD)[letter[role]] for role, _, fault in judged(rows))
        assert repair.cheapest_edits(turns) == restated(rows)[:2], turns


#: Made-up turns: nulls, repeated rows, shared numbers, gaps, and a conversation longer than a stretch.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."),
    (2, None, None, None), (2, None, "user", "é!\n"), (2, 7, "user", "cut"),
    (3, 1, "assistant", "First."), (None, 1, "user", "Lost?"),
    *[(4, i, "user" if i % 3 else "assistant", f"Word {i}" + "." * (i % 5)) for i in range(300)],
]


def test_conversations(spark):
    df = spark.createDataFrame([(*r, "taken", 0) for r in ROWS], SCHEMA)
    report, turns = repair.repair(df, F.col("conv"), F.col("turn"), F.col("role"), F.col("text"))
    digests = {r.conversation: r.sha256 for r in repair.transcript_digests(turns).collect()}
    left = {}
    for r in turns.orderBy("position").collect():
        left.setdefault(r.conversation, []).append((r.role, r.text))
    found = {r.conversation: r for r in report.collect()}
    assert len(found) == report.count() == 5
    for conv, r in found.items():
        rows = sorted((t is not None, t or 0, role or " ", text or " ") for c, t, role, text in ROWS if c == conv)
        cost, audit, kept = restated([row[2:] for row in rows])
        faults = [f for *_, f in judged([row[2:] for row in rows])]
        assert (r.cost, r.audit, left.get(conv, [])) == (cost, audit, kept)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        if kept:
            assert digests[conv] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept).encode()).hexdigest()
    assert found[1].gaps == 2 and found[2].gaps == 0 and found[1].illegal == 1 and found[2].illegal == 2


def test_no_conversations(spark):
    report, turns = repair.repair(spark.createDataFrame([], SCHEMA), F.col("conv"), F.col("turn"), F.col("role"), F.col("text"))
    assert report.count() == turns.count() == repair.transcript_digests(turns).count() == 0
