"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant. Every edit has a cost; the cheapest edits are
found by a depth-first search that gives up a branch once it can't beat the best repair
known, or once another way to the same point was better.

Texts stay where they are: the search sees one letter a turn, and texts are joined to the
turns that are left.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import session

SPACE = " \t\n\x0b\f\r"
#: Costs of edits. A cut-off turn that stays costs CUT on top.
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
#: Letters for turns by the first letter of their role (``o`` for any other): sound, cut off, to be deleted.
SOUND, CUT_OFF, DEAD = "uaso", "UASO", "1234"
#: Who speaks after whom; the empty state is the beginning.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns searched at a time. Stretches are joined by what they cost from each state to each other.
STRETCH = 32
#: Turns whose letters are put together in one group; a long conversation has many such groups.
BLOCK_BITS = 12


def _moves(turn: str, state: str) -> list[tuple[int, str, str]]:
    """Cost, letter and next state of what can be done with a turn, cheapest last."""
    moves = [(DELETE, "D", state)]
    if turn not in DEAD:
        cut = CUT if turn in CUT_OFF else 0
        moves.append((REROLE + cut, "R", NEXT[state]))
        if turn.lower() == NEXT[state] or (turn.lower() == "s" and state == ""):
            moves.append((cut, "K", turn.lower()))
    return sorted(moves, reverse=True)


@lru_cache(maxsize=1 << 16)
def search(turns: str, begin: str, end: str) -> tuple[int, str] | None:
    """The cheapest edits, ties to the first in ASCII order, that lead over all turns from state to state."""
    least = [0]  # no way over the turns from here on is cheaper
    for turn in reversed(turns):
        least.append(least[-1] + (0 if turn in "uas" else REROLE if turn == "o" else DELETE))
    least.reverse()
    best = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, begin)]
    while stack:
        cost, audit, at, state = stack.pop()
        if best is not None and (cost + least[at], audit) >= best:
            continue
        if reached.get((at, state), (cost + 1, "")) <= (cost, audit):
            continue
        reached[at, state] = (cost, audit)
        if at == len(turns):
            if state == end:
                best = (cost, audit)
            continue
        stack.append((cost + INSERT, audit + "I", at, NEXT[state]))
        stack += [(cost + c, audit + letter, at + 1, after) for c, letter, after in _moves(turns[at], state)]
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair: Keep, Rerole, Delete and Insert.

    Between stretches, edits are compared by rank. No sequence of edits is the beginning of
    another one there, as each ends with an edit of the same turn.
    """
    ways = {"": (0, 0, None)}  # state: cost, rank among all ways, edits as linked pieces
    for at in range(0, len(turns), STRETCH):
        found = {}
        for end in NEXT:
            options = []
            for begin, (cost, rank, pieces) in ways.items():
                if piece := search(turns[at : at + STRETCH], begin, end):
                    options.append((cost + piece[0], rank, piece[1], begin))
            if options:
                found[end] = min(options)
        order = sorted(found, key=lambda end: found[end][1:3])
        ways = {end: (found[end][0], order.index(end), (ways[found[end][3]][2], found[end][2])) for end in found}
    closing = {"": "", "a": "", "u": "I", "s": "II"}
    cost, _, state = min((cost + INSERT * len(closing[state]), rank, state) for state, (cost, rank, _) in ways.items())
    letters, pieces = [closing[state]], ways[state][2]
    while pieces:
        pieces, piece = pieces
        letters.append(piece)
    return cost, "".join(reversed(letters))


def breaks(turns: str) -> int:
    """How many neighbouring turns don't follow each other in a sound conversation."""
    roles = turns.translate(str.maketrans(CUT_OFF + DEAD, SOUND * 2))
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))


def _solve(batches):
    import pyarrow as pa

    for batch in batches:
        rows = []
        for conversation, parts in zip(batch.column(0), batch.column(1).to_pylist()):
            turns = "".join(p["letters"] for p in parts)
            cost, audit = cheapest_edits(turns)
            rows.append((conversation, parts, breaks(turns), cost, audit))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.string())],
            names=["conversation", "parts", "illegal", "cost", "audit"],
        )


def _apply(batches):
    """The turns that a repair leaves: their position, role and place in the sorted input (null if inserted)."""
    import pyarrow as pa

    schema = None
    for batch in batches:
        schema = schema or batch.schema.field(0).type
        for conversation, parts, audit in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns = ((p["place"] + i, letter) for p in parts for i, letter in enumerate(p["letters"]))
            state, out = "", []
            for edit in audit:
                place, letter = (None, None) if edit == "I" else next(turns)
                if edit == "D":
                    continue
                state = letter.lower() if edit == "K" else NEXT[state]
                out.append((place, None if edit == "K" else ROLES[state]))
                if len(out) % 10_000 == 0:
                    yield _left(conversation, schema, out, len(out) - 10_000)
            if len(out) % 10_000:
                yield _left(conversation, schema, out, len(out) // 10_000 * 10_000)


def _left(conversation, kind, out: list, start: int):
    import pyarrow as pa

    places, roles = zip(*out[start:])
    return pa.RecordBatch.from_arrays(
        [pa.array([conversation.as_py()] * len(places), kind), pa.array(range(start + 1, start + 1 + len(places)), pa.int64()),
         pa.array(places, pa.int64()), pa.array(roles, pa.string())],
        names=["conversation", "position", "place", "new_role"],
    )


def repair(turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column) -> tuple[DataFrame, DataFrame]:
    """A report of each conversation, and the turns of all repaired conversations.

    Turns are taken by number, null first; turns of one number by role, then text. A null role
    or text is one space. A turn is blank, a duplicate (of an earlier role and text of the
    conversation) or truncated (its last character isn't one of ``.!?``), whichever comes first.

    The report has ``conversation``, ``gaps`` (missing numbers between the least and the greatest),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that don't follow each other),
    ``cost`` and ``audit``, the edits' first letters. Repaired turns have ``conversation``,
    ``position`` from 1, ``role`` and ``text``. A conversation may be long: only its letters, one a
    turn, meet in one task.
    """
    session.checkpoint_root(turns.sparkSession)
    rows = turns.select(
        conversation.alias("conversation"), turn.cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
    )
    same = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    ending = F.rtrim("text", F.lit(SPACE))
    seen = rows.select(
        "conversation", "turn", "role", F.left("text", F.lit(64)).alias("head"), same.alias("same"),
        (ending == "").alias("blank"), (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("cut"),
    )
    order = ["conversation", "turn", "role", "head", "same"]
    seen = seen.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    seen = seen.drop("head").checkpoint()  # places must stay the same in all that follows

    first = seen.groupBy("conversation", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    judged = seen.join(first, "place", "left").withColumn("fault", fault)
    kind = F.coalesce(F.nullif(F.instr(F.lit(SOUND[:3]), F.left("role", F.lit(1))), F.lit(0)), F.lit(4))
    kind = F.when(F.col("role") == "", 4).otherwise(kind)
    letters = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT_OFF).otherwise(DEAD)
    judged = judged.withColumn("letter", F.substring(letters, kind, F.lit(1)))

    counts = judged.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    blocks = judged.groupBy("conversation", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("turns")
    )
    blocks = blocks.select("conversation", F.struct("place", F.array_join("turns.letter", "").alias("letters")).alias("part"))
    whole = blocks.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    solved = whole.mapInArrow(_solve, T.StructType([*whole.schema.fields, *T._parse_datatype_string("illegal long, cost long, audit string").fields]))
    report = counts.withColumnRenamed("conversation", "_of").join(solved.drop("parts"), F.col("_of").eqNullSafe(F.col("conversation"))).select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    left_schema = T.StructType([whole.schema["conversation"], *T._parse_datatype_string("position long, place long, new_role string").fields])
    left = solved.select("conversation", "parts", "audit").mapInArrow(_apply, left_schema)
    kept = left.where("place is not null").join(seen.select("place", "same"), "place")
    # Turns that stay are the first of their role and text, so either copy has the right text.
    texts = rows.select(F.col("conversation").alias("_of"), same.alias("_same"), "role", "text").dropDuplicates(["_of", "_same"])
    kept = kept.join(texts, F.col("conversation").eqNullSafe(F.col("_of")) & (F.col("same") == F.col("_same")))
    kept = kept.select("conversation", "position", F.coalesce("new_role", "role").alias("role"), "text")
    return report, kept.union(left.where("place is null").select("conversation", "position", F.col("new_role"), F.lit("")))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` of its turns as lines of ``role:text``, read in order without holding them."""
    ordered = turns.select("conversation", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = ordered.repartition("conversation").sortWithinPartitions("conversation", "position")

    def digest(batches):
        import hashlib

        import pyarrow as pa

        now, sha, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for of, position, line in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 1:
                    if sha:
                        done.append((now, sha.hexdigest()))
                    now, sha = of, hashlib.sha256()
                sha.update((("\n" if position > 1 else "") + line).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], names=["conversation", "sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([sha.hexdigest()])], names=["conversation", "sha256"])

    return ordered.mapInArrow(digest, T.StructType([turns.schema["conversation"], T.StructField("sha256", T.StringType())]))
