"""Near-duplicate documents by SimHash fingerprints within a few bits.

The 64 bits are split into parts, correlated bits together. If two fingerprints
differ in at most ``d`` bits, then for any thresholds whose values plus one add up to
``d + 1`` some part differs in no more bits than its threshold. The thresholds are
chosen to give the fewest candidates, as estimated from all fingerprints; candidates
that share a part are then compared.

A part's value that very many fingerprints share would give a square number of
candidates. Those fingerprints are linked another way, which is exact as well: two of
them are within two bits if and only if changing at most one bit of each can make
them equal.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.llm.components import components
from quarry.sources.tables import read_table

SHINGLE, MAX_BITS, PARTS = 3, 2, 3
#: Fingerprints that may share a value of a part and still be compared in pairs.
CROWD = 32


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    A and bytes of other scripts keep their case; bytes split at ASCII white space.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: Column, text: Column, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of every document; a null text has no words."""
    rows = docs.select(doc_id.cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def work(batches):
        import pyarrow as pa

        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())], names=["doc_id", "text_hash", "fingerprint"])

    return rows.mapInArrow(work, "doc_id long, text_hash long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together."""

    def work(batches):
        import pyarrow as pa

        total = np.zeros((65, 64), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(values), 1 << 16):
                bits = np.unpackbits(values[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).astype(np.float64)
                total[:64] += (bits.T @ bits).astype(np.int64)
                total[64] += len(bits)
        yield pa.RecordBatch.from_pydict({"bit": list(range(65)), "n": total.tolist()})

    sums = prints.select("fingerprint").mapInArrow(work, "bit long, n array<long>")
    rows = sums.groupBy("bit").agg(*[F.sum(F.col("n")[i]).alias(str(i)) for i in range(64)]).orderBy("bit").collect()
    table = np.array([list(r)[1:] for r in rows], dtype=np.float64).reshape(-1, 64)
    return (int(table[64, 0]), table[:64]) if len(table) else (0, np.zeros((64, 64)))


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, those that go together in the same one."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for size in (len(x) for x in np.array_split(np.arange(64), parts)):
        group = [min(free)] if len(groups) == parts - 1 else [max(sorted(free), key=lambda b: related[b, sorted(free - {b})].max(initial=0))]
        free.discard(group[0])
        while len(group) < size:
            nearest = max(sorted(free), key=lambda b: related[b, group].sum())
            group.append(nearest)
            free.discard(nearest)
        groups.append(sorted(group))
    return groups


def mask(bits) -> int:
    """The signed integer with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def thresholds(n: int, p: np.ndarray, groups: list[list[int]], equal_pairs: list[int], max_bits: int) -> list[int]:
    """For each group the bits in which it may differ (-1: it is not looked at), by dynamic programming.

    Candidates with no differing bit are counted; how many more differ in some bits is
    estimated from how often each bit is set. A value probed counts like a candidate.
    """
    costs = []
    for bits, pairs in zip(groups, equal_pairs):
        differ = np.array([1.0])
        for b in bits:
            chance = min(max(2 * p[b] * (1 - p[b]), 1e-6), 1 - 1e-6)
            differ = np.convolve(differ, [1 - chance, chance])
        probes, candidates = np.cumsum([len(list(combinations(bits, t))) for t in range(max_bits + 1)]), np.cumsum(differ[: max_bits + 1])
        costs.append([0.0] + [float((pairs + n * n * 2.0**-64) * c / candidates[0] + n * k) for c, k in zip(candidates, probes)])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for (used, (total, chosen)), units in product(best.items(), range(max_bits + 2)):
            now = used + units
            if now <= max_bits + 1 and (now not in step or total + cost[units] < step[now][0]):
                step[now] = (total + cost[units], chosen + [units - 1])
        best = step
    return best[max_bits + 1][1]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Where fingerprints crowd, the links lead to one of them instead of between all pairs.
    """
    if max_bits > 2:
        raise ValueError("crowded fingerprints are only linked up to two differing bits")
    n, together = bit_statistics(prints)
    groups = group_bits(n, together, parts)
    value = F.col("fingerprint")
    keys = prints.select("fingerprint", F.explode(F.array(*[F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(mask(g))).alias("key")) for i, g in enumerate(groups)])).alias("x"))
    sizes = keys.groupBy("x.part", "x.key").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    pairs = {r["part"]: int(r["pairs"]) for r in sizes.groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).collect()}
    allowed = thresholds(n, np.diag(together) / max(n, 1), groups, [pairs.get(i, 0) for i in range(parts)], max_bits)

    index = keys.select("fingerprint", "x.*").where(F.col("part").isin([i for i, t in enumerate(allowed) if t >= 0]))
    flips = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(mask(f)).alias("flip")) for i, (g, t) in enumerate(zip(groups, allowed)) for k in range(t + 1) for f in combinations(g, k)])
    kept = F.element_at(F.create_map(*[x for i, g in enumerate(groups) for x in (F.lit(i), F.lit(mask(g)))]), F.col("f.part"))
    probes = prints.select("fingerprint", F.explode(flips).alias("f")).select(F.col("fingerprint").alias("other"), F.col("f.part").alias("p"), value.bitwiseAND(kept).bitwiseXOR(F.col("f.flip")).alias("k"))
    hit = (F.col("part") == F.col("p")) & (F.col("key") == F.col("k"))

    few = index.join(sizes.where(F.col("n") <= CROWD).select("part", "key"), ["part", "key"])
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    links = few.join(probes, hit & (F.col("fingerprint") < F.col("other")) & near).select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))

    crowded = probes.join(sizes.where(F.col("n") > CROWD).select("part", "key"), hit).select(F.col("other").alias("fingerprint")).distinct()
    reach = 1 if max_bits == 2 else 0 if max_bits == 0 else None
    changes = [()] + [(b,) for b in range(64)] if reach != 0 else [()]
    around = crowded.select("fingerprint", F.explode(F.array(*[value.bitwiseXOR(F.lit(mask(c))) for c in changes])).alias("spot"))
    met = around.groupBy("spot").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)  # 65 at most: the spot and its neighbours
    stars = met.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")
    if max_bits == 1:
        stars = around.where(F.col("spot") > F.col("fingerprint")).join(crowded.select(F.col("fingerprint").alias("spot")), "spot").select(F.col("fingerprint").alias("a"), F.col("spot").alias("b"))
    return links.union(stars)


def group_documents(docs: DataFrame, doc_id: Column, text: Column, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Documents without words share a fingerprint and so a group. A group whose
    ids are all null has a null component. Every input row gives a row.
    """
    session.checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, doc_id, text, shingle).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(close_pairs(distinct, max_bits))
    tied = distinct.join(roots, F.col("fingerprint") == F.col("key"), "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    firsts = tied.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = tied.select(F.col("fingerprint").alias("print"), "root").join(firsts, "root").select("print", "component_id")
    return rows.join(groups, F.col("fingerprint") == F.col("print")).select("doc_id", "text_hash", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), F.col("doc_id"), F.col("text"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id, with the columns it came with.

    Documents are told apart by id and text, so repeated rows count once and rows that
    share an id or have none are still judged by their texts.
    """
    grouped = group_documents(docs, F.col("doc_id"), F.col("text"))
    ranked = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    group = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    best = grouped.groupBy("component_id", group.alias("g")).agg(F.min_by(F.struct("doc_id", "text_hash"), ranked).alias("best")).select("best.doc_id", "best.text_hash")
    best = best.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    told = rows.select("doc", F.col("doc.doc_id").alias("id"), F.xxhash64(F.coalesce("doc.text", F.lit(""))).alias("hash"))
    kept = told.join(best, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left_semi")
    return kept.dropDuplicates(["id", "hash"]).select("doc.*")
