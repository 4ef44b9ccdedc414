"""A class-based bigram language model for scoring texts.

A word's probability is that of its class after the class before it, times that of
the word within its class. The most frequent words start the classes by exchange:
each moves to the class that makes the corpus most likely, until none does. Then all
words seen LEAST times or more choose their class by the classes of their neighbours,
again and again until few move. Rarer words belong to classes by their shape.

Tasks know words by a hash. Each holds some words with all their neighbours and
chooses their classes against a table of how often classes follow each other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.llm.shared import ascii_lower, words
from quarry.sources.tables import read_table

#: Times a word must be seen to be clustered, words that start the classes, classes for them, shapes of the others.
LEAST, SEEDS, CLASSES, SHAPES = 3, 256, 24, 8
#: Clustering ends when a smaller part of the words moves, or after so many rounds.
FEW, ROUNDS = 0.02, 20
#: Bytes of text looked at together, pairs counted together, pairs that one group of words has on average.
CHUNK, PAIRS, GROUP = 1 << 20, 4 << 20, 4 << 20
SMOOTH = 0.1

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


def shape(word: str) -> int:
    """Class of a word that isn't clustered: other scripts or accents, a closing mark, length."""
    return 4 * (not word.isascii()) + 2 * (word[-1] in ".,;:!?") + (len(word) > 7)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def find_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in one, and for each word its start, stop, number of its text and hash."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    start, stop = edges[::2], edges[1::2]
    up, down = _powers(max(2 * CHUNK, 1 << len(data).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[: len(data)])))
    hashes = (sums[stop] - sums[start]) * down[start]
    hashes ^= hashes >> np.uint64(32)
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return joined, start, stop, np.searchsorted(np.cumsum(size), start, side="right"), hashes


def chunks(column):
    """Lists of texts as bytes, of about CHUNK bytes."""
    some, size = [], 0
    for text in column:
        some.append(text.as_py().encode())
        size += len(some[-1])
        if size >= CHUNK:
            yield some
            some, size = [], 0
    if some:
        yield some


def units(texts: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, list[tuple[int, str]]]:
    """Numbers of all words, with one end after each text, and the words that aren't in ``keys`` with their text.

    Words count by their place in ``keys``, the sorted hashes; after these come the shapes and the end.
    """
    data, start, stop, owner, hashes = find_words(texts)
    distinct, where = np.unique(hashes, return_inverse=True)
    at = np.searchsorted(keys, distinct)
    at[at == len(keys)] = 0
    known = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
    found, listed = at[where], known[where]
    others = []
    for i in np.flatnonzero(~listed).tolist():
        word = data[start[i] : stop[i]].decode()
        found[i] = len(keys) + shape(word)
        others.append((int(owner[i]), word))
    line = np.full(len(found) + len(texts), len(keys) + SHAPES)
    line[np.arange(len(found)) + owner] = found
    return line, others


def exchange(pairs: np.ndarray, fixed: int, classes: int = CLASSES, sweeps: int = 20) -> np.ndarray:
    """The class of every row of ``pairs``, counts of units that follow each other.

    The last ``fixed`` units keep a class of their own.
    """
    movable = len(pairs) - fixed
    of = np.concatenate((np.arange(movable) % classes, classes + np.arange(fixed)))
    member = np.eye(classes + fixed)[of]
    joint = member.T @ pairs @ member
    log = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    worth = lambda g: log(g) - log(g.sum(0)) - log(g.sum(1))
    for _ in range(sweeps):
        moved = 0
        for w in np.flatnonzero(pairs[:movable].sum(1) + pairs[:, :movable].sum(0)):
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            after[of[w]] -= own
            before[of[w]] -= own

            def shifted(c: int, sign: int) -> np.ndarray:
                g = joint.copy()
                g[c] += sign * after
                g[:, c] += sign * before
                g[c, c] += sign * own
                return g

            joint, old = shifted(of[w], -1), of[w]
            options = [shifted(c, 1) for c in range(classes)]
            values = [worth(g) for g in options]
            best = int(np.argmax(values))
            if values[best] <= values[old] + 1e-6:
                best = old
            joint, of[w] = options[best], best
            member[w] = np.eye(classes + fixed)[best]
            moved += best != old
        if not moved:
            break
    return of


def _vocabulary(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the words seen LEAST times or more, their counts and shapes."""

    def work(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                found = batch.column(0).to_pylist()
                hashes = find_words([w.encode() for w in found])[4]
                yield pa.RecordBatch.from_pydict({"key": hashes.view(np.int64), "n": batch.column(1), "shape": pa.array(map(shape, found), pa.int64())})

    table = counts.where(F.col("n") >= LEAST).select("word", "n").mapInArrow(work, "key long, n long, shape long").toArrow()
    keys, n, shapes = (table[c].to_numpy() for c in ("key", "n", "shape"))
    keys, order = np.unique(keys.view(np.uint64), return_index=True)
    return keys, n[order], shapes[order]


def _pack(values: np.ndarray) -> bytes:
    import pyarrow as pa

    return pa.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    import pyarrow as pa

    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel().astype(np.int64)


def _neighbours(training: DataFrame, keys, movable: int, groups: int) -> DataFrame:
    """For each group of words, packed: the words, twice their neighbour (one more if it stands before), and how often."""
    total = movable + SHAPES + 1

    def work(batches):
        import pyarrow as pa

        held, size = [], 0

        def emit():
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            a, b = np.divmod(pairs, total)
            word, other, n = np.concatenate((a, b)), np.concatenate((2 * b, 2 * a + 1)), np.concatenate((n, n))
            # Shapes and ends choose no class, so their pairs are spread by the neighbour.
            by = np.where(word < movable, word, other // 2)
            group = np.where(by < movable, by * groups // max(movable, 1), 0)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            for g in np.flatnonzero(np.diff(cuts)).tolist():
                i = order[cuts[g] : cuts[g + 1]]
                yield pa.RecordBatch.from_pydict({"g": [g], "size": [len(i)], "word": [_pack(word[i])], "other": [_pack(other[i])], "n": [_pack(n[i])]})

        for batch in batches:
            for texts in chunks(batch.column(0)):
                line = units(texts, keys.value)[0]
                held.append(np.concatenate(([total - 1], line[:-1])) * total + line)
                size += len(line)
                if size >= PAIRS:
                    yield from emit()
                    held, size = [], 0
        if held:
            yield from emit()

    packed = training.select("text").mapInArrow(work, "g long, size long, word binary, other binary, n binary")
    return packed.groupBy("g").agg(F.collect_list(F.struct("size", "word", "other", "n")).alias("parts")).checkpoint()


def _visit(neighbours: DataFrame, labels: np.ndarray, movable: int, groups: int, table: np.ndarray | None = None, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """How often labels follow each other; with a ``table`` of gains, half of the words choose their labels first.

    The other half's turn is the next one, so that neighbours don't move past each other.
    """
    kinds = int(labels.max()) + 1
    known = neighbours.sparkSession.sparkContext.broadcast(labels)

    def work(batches):
        import pyarrow as pa

        old, joint = known.value, np.zeros(kinds * kinds)
        for batch in batches:
            for g, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = parts.as_py()
                word, other, n = (np.concatenate([_unpack(p[c], p["size"]) for p in parts]) for c in ("word", "other", "n"))
                before, beside = other & 1, old[other >> 1].astype(np.int64)
                first, last = -(-g * movable // groups), -(-(g + 1) * movable // groups)
                new = old[first:last].copy()
                own = old[word].astype(np.int64)
                if table is not None:
                    mine = word < movable
                    cell = (word[mine] - first) * 2 * kinds + before[mine] * kinds + beside[mine]
                    gains = np.bincount(cell, n[mine], len(new) * 2 * kinds).reshape(-1, 2 * kinds) @ table
                    best, rows = gains.argmax(1), np.arange(len(new))
                    stay = (new < CLASSES) & (gains[rows, np.minimum(new, CLASSES - 1)] >= gains[rows, best] - 1e-6)
                    moves = ~stay & ((rows + first + turn) % 2 == 0)
                    new[moves] = best[moves]
                    own[mine] = new[word[mine] - first]
                joint += np.bincount(np.where(before == 1, beside * kinds + own, own * kinds + beside), n, kinds * kinds)
                if table is not None:
                    yield pa.RecordBatch.from_pydict({"first": [first], "data": [new.tobytes()]})
        yield pa.RecordBatch.from_pydict({"first": [-1], "data": [pa.compress(joint.tobytes(), codec="zstd", asbytes=True)]})

    import pyarrow as pa

    joint, chosen = np.zeros(kinds * kinds), labels.copy()
    for row in neighbours.mapInArrow(work, "first long, data binary").collect():
        if row["first"] < 0:
            joint += np.frombuffer(pa.decompress(bytes(row["data"]), 8 * kinds * kinds, codec="zstd", asbytes=True))
        else:
            new = np.frombuffer(row["data"], labels.dtype)
            chosen[row["first"] : row["first"] + len(new)] = new
    known.destroy()
    return joint.reshape(kinds, kinds) / 2, chosen  # every pair is held by both of its words


def cluster(training: DataFrame, keys, n: np.ndarray, shapes: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word, shape and the end, and how often classes follow each other."""
    movable, groups = len(n), max(1, min(len(n), 2 * tokens // GROUP))
    neighbours = _neighbours(training, keys, movable, groups)
    seeds = np.argsort(-n, kind="stable")[:SEEDS]
    fixed = np.arange(SHAPES + 1)
    start = np.concatenate((SEEDS + shapes, SEEDS + fixed)).astype(np.uint16)
    start[seeds] = np.arange(len(seeds))
    labels = exchange(_visit(neighbours, start, movable, groups)[0], SHAPES + 1)[start].astype(np.uint8)
    joint = _visit(neighbours, labels, movable, groups)[0]
    for turn in range(ROUNDS):
        log = np.log(joint + SMOOTH)
        rows, columns = (np.log(joint.sum(axis) + SMOOTH * len(joint)) for axis in (1, 0))
        table = np.concatenate(((log - rows[:, None]).T, log - columns))[:, :CLASSES]
        joint, chosen = _visit(neighbours, labels, movable, groups, table, turn)
        moved, labels = int((chosen != labels).sum()), chosen
        if turn and moved <= FEW / 2 * movable:
            break
    return labels, _visit(neighbours, labels, movable, groups)[0]


def score_texts(docs: DataFrame, text: Column, held_out: Column, carry: list[str]) -> DataFrame:
    """Train on the texts that aren't held out and score all of them.

    Returns ``doc`` (the columns to carry along), ``held_out``, ``n_tokens`` with one end
    a text, ``n_known`` of them seen in training, ``train_tokens``, ``base_score`` by word
    frequency alone and ``score`` by the model, both log10, and ``perplexity``. A null text
    is an empty one. Without training texts all tokens are equally likely.
    """
    spark = docs.sparkSession
    session.checkpoint_root(spark)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), held_out.alias("held_out"), ascii_lower(F.coalesce(text, F.lit(""))).alias("text")
    )
    training = rows.where(~F.col("held_out"))
    counts = training.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    texts = training.count()
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = (total["n"] or 0) + texts, total["distinct"] + (texts > 0)
    keys, n, shapes = _vocabulary(counts)
    keys = spark.sparkContext.broadcast(keys)
    classes, joint = cluster(training, keys, n, shapes, tokens)
    follows = np.log10((joint + SMOOTH) / (joint.sum(1, keepdims=True) + SMOOTH * len(joint)))
    within = np.log10(joint.sum(0) + SMOOTH * (distinct + 1))
    within[-1] = 0  # the end is alone in its class
    levels, level = np.unique(n, return_inverse=True)
    table = spark.sparkContext.broadcast((classes, level.astype(np.uint32), np.log10(levels + SMOOTH), follows, within))

    def work(batches):
        import pyarrow as pa

        class_of, level, log_count, follows, within = table.value
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(2)):
                line, others = units(texts, keys.value)
                ends = np.flatnonzero(line == len(class_of) - 1)
                begins = np.concatenate(([0], ends[:-1] + 1))
                path = class_of[line]
                score = follows[np.concatenate((path[-1:], path[:-1])), path] - within[path]
                listed = line < len(level)
                logs = np.zeros(len(line))
                logs[listed] = log_count[level[line[listed]]]
                rare = [[] for _ in texts]
                for i, word in others:
                    rare[i].append(word)
                some = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(ends - begins), pa.array(np.add.reduceat(listed.astype(np.int64), begins)), *(pa.array(np.add.reduceat(x, begins)) for x in (logs, score)), pa.array(map(" ".join, rare), pa.string())],
                    names=["doc", "held_out", "n_words", "n_listed", "log_listed", "by_class", "others"],
                )

    kind = rows.schema["doc"].dataType.simpleString()
    scored = rows.mapInArrow(work, f"doc {kind}, held_out boolean, n_words long, n_listed long, log_listed double, by_class double, others string")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # rows keep their numbers from here on
    others = scored.where("others <> ''").select("row", F.explode(F.split("others", " ")).alias("word"))
    seen = others.join(counts, "word", "left").groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("log_rare"))
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_listed") + F.coalesce("log_rare", F.lit(0.0))
    ends = float(np.log10(texts + SMOOTH))
    result = scored.drop("others").join(seen, "row", "left").select(
        "doc",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_listed") + F.coalesce("n_rare", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (log_counts + ends - n_tokens * float(np.log10(tokens + SMOOTH * (distinct + 1)))).alias("base_score"),
        (log_counts + F.col("by_class")).alias("score"),
    )
    return result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by a checksum of the id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    return score_texts(docs, F.col("text"), held_out, ["doc_id"]).select("doc.doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
