"""Removal of passages that also stand in an earlier document, byte by byte.

Suffixes are sorted in buckets, one at a time, and never all together. Every window
of LENGTH bytes belongs to the bucket of a sample: the part of it, SAMPLE bytes long,
with the smallest hash. Equal windows hold the same sample, so they always meet. The
samples cover every window as a difference cover would, but are chosen by content,
which takes a third as many.

First the samples alone are compared, to find those that more than one document
has. Only windows around these are sent to their buckets, sorted and compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

LENGTH, SAMPLE = 50, 16
PIECE = 2 << 20
#: Text that one bucket stands for, on average.
BUCKET_BYTES = 12 << 20
HELD_BYTES = 24 << 20

_BYTES = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64)
_ODD = np.random.default_rng(2).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(data: np.ndarray, upto: int) -> dict[int, np.ndarray]:
    """Hashes of all stretches of 1, 2, 4 ... ``upto`` bytes."""
    out = {1: _BYTES[data]}
    size, level = 1, 0
    while size < upto:
        h = out[size]
        joined = h[:-size] * _ODD[level]
        joined += h[size:]
        joined ^= joined >> np.uint64(31)
        size, level = 2 * size, level + 1
        out = {k: v for k, v in out.items() if k in (2, 16)} | {size: joined}
    return out


def window_samples(data: np.ndarray) -> np.ndarray:
    """For each window, the hash of its sample; windows start at every byte but the last LENGTH - 1."""
    least = _hashes(data, SAMPLE)[SAMPLE] * _ODD[7]
    width, reach = 1, LENGTH - SAMPLE + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - (reach - width)], least[reach - width :]) if reach > width else least


def pieces(texts) -> list[tuple[int, int, np.ndarray]]:
    """Number of the text, offset and bytes of stretches that hold each window once."""
    out = []
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        out += [(i, at, data[at : at + PIECE + LENGTH - 1]) for at in range(0, max(0, len(data) - LENGTH + 1), PIECE)]
    return out


def runs(texts):
    """Stretches of neighbouring windows with one sample: text number, offset, windows, sample; and their bytes."""
    group, size = [], 0
    todo = pieces(texts)
    for i, piece in enumerate(todo):
        group.append(piece)
        size += len(piece[2])
        if size < PIECE and i + 1 < len(todo):
            continue
        data = np.concatenate([p[2] for p in group])
        sizes = np.array([len(p[2]) for p in group])
        begins = np.cumsum(sizes) - sizes
        samples = window_samples(data)
        first = np.empty(len(samples), bool)
        first[0] = True
        np.not_equal(samples[1:], samples[:-1], out=first[1:])
        first[begins] = True
        stop = begins + sizes - LENGTH + 1  # windows from here on reach into the next piece
        first[stop[stop < len(samples)]] = True
        at = np.flatnonzero(first)
        count = np.diff(np.append(at, len(samples)))
        owner = np.searchsorted(begins, at, side="right") - 1
        inside = at < stop[owner]
        at, count, owner = at[inside], count[inside], owner[inside]
        number, offset = np.array([p[0] for p in group]), np.array([p[1] for p in group])
        # The smallest of many hashes is always small; mixed again, samples spread over all buckets.
        mixed = samples[at] * _ODD[4]
        mixed ^= mixed >> np.uint64(32)
        yield number[owner], offset[owner] + at - begins[owner], count, mixed * _ODD[3], data, at
        group, size = [], 0


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest bytes of sorted integers, byte by byte, which compresses better."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unplaned(data: bytes, width: int) -> np.ndarray:
    full = np.zeros((len(data) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return full.view("<u8").ravel()


def _bucket(samples: np.ndarray, buckets: int) -> np.ndarray:
    return ((samples >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def shared_samples(rows: DataFrame, buckets: int) -> DataFrame:
    """``doc_id`` and ``samples``, those of its samples that other documents have too (by 48 bits, so rarely some more)."""

    def scan(batches):
        import pyarrow as pa

        docs, held, size = [], [], 0

        def emit():
            owner, samples = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
            order = np.argsort(samples)
            owner, samples = owner[order], samples[order]
            cuts = np.searchsorted(_bucket(samples, buckets), np.arange(buckets + 1))
            full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            parts = [slice(cuts[b], cuts[b + 1]) for b in full]
            ids = np.array(docs, np.int64)
            used = [np.unique(owner[p], return_inverse=True) for p in parts]
            return pa.RecordBatch.from_pydict({
                "bucket": full,
                "samples": [_planes(samples[p] >> np.uint64(16), 6) for p in parts],
                "owners": [_planes(u[1], 3) for u in used],
                "docs": [ids[u[0]].tobytes() for u in used],
            })

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                for number, _, _, samples, data, _ in runs(some.column(2).to_pylist()):
                    held.append((number + len(docs), samples))
                    size += len(data)
                docs += some.column(0).to_pylist()
                if size >= 2 * HELD_BYTES:
                    yield emit()
                    docs, held, size = [], [], 0
        if held:
            yield emit()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        samples = np.concatenate([_unplaned(x, 6) for x in group["samples"]])
        docs = np.concatenate([np.frombuffer(d, np.int64)[_unplaned(o, 3).astype(np.int64)] for d, o in zip(group["docs"], group["owners"])])
        order = np.argsort(samples)
        samples, docs = samples[order], docs[order]
        starts = np.flatnonzero(np.concatenate(([True], samples[1:] != samples[:-1])))
        several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
        kept = np.repeat(several, np.diff(np.append(starts, len(samples))))
        return pd.DataFrame({"doc_id": docs[kept], "sample": samples[kept].astype(np.int64)})

    found = rows.mapInArrow(scan, "bucket long, samples binary, owners binary, docs binary")
    found = found.groupBy("bucket").applyInPandas(compare, "doc_id long, sample long")
    return found.groupBy("doc_id").agg(F.collect_list("sample").alias("samples"))


def sort_bucket(data: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For windows that start at ``at``, belonging to ``docs``: whether a document with a smaller id has an equal one."""
    h = _hashes(data, 32)
    n = len(data) - LENGTH + 1
    whole = (h[32][:n] * _ODD[5] + h[16][32 : 32 + n]) * _ODD[6] + h[2][48 : 48 + n]
    names = whole[at]
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    a, b = at[order[1:][same]], at[order[:-1][same]]
    if not all(np.array_equal(eight[a + i], eight[b + i]) for i in (0, 8, 16, 24, 32, 40, LENGTH - 8)):
        # Two different windows share a hash: name them by their bytes.
        names = np.unique(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at], axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
    starts = np.flatnonzero(np.concatenate(([True], ~same)))
    first = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, len(order))))
    out = np.empty(len(at), bool)
    out[order] = docs[order] > first
    return out


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, stretches of ``text`` covered by windows that an earlier document has.

    ``rows`` has these columns and ``text_hash``. A span names the hash of its text, as rows may
    share an id; such rows don't take from each other.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    sound = rows.where("doc_id is not null and text is not null").select("doc_id", "text_hash", "text")
    known = shared_samples(sound, buckets).withColumnRenamed("doc_id", "known")
    # All columns go along, so that the shuffle of texts serves the last join as well.
    suspects = rows.join(known, F.col("doc_id") == F.col("known"), "left")
    buckets *= 4

    def cut(batches):
        import pyarrow as pa

        held, size = [], 0

        def emit():
            docs, hashes, start, count, bucket, length = (np.concatenate(x) for x in zip(*(h[:6] for h in held)))
            data = np.concatenate([h[6] for h in held])
            begin = np.cumsum(length) - length
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            out = {k: [] for k in ("bucket", "windows", "about", "data")}
            for b in full:
                i = order[cuts[b] : cuts[b + 1]]
                n = length[i]
                out["bucket"].append(b)
                picked = data[np.repeat(begin[i] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
                out["windows"].append(len(i))
                out["about"].append(pa.compress(np.stack((docs[i], hashes[i], start[i], count[i])).astype(np.int64).tobytes(), codec="zstd", asbytes=True))
                out["data"].append(pa.compress(picked.tobytes(), codec="zstd", asbytes=True))
            return pa.RecordBatch.from_pydict(out)

        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                some = batch.slice(row, 256)
                some = some.filter(some["samples"].is_valid())
                if not some.num_rows:
                    continue
                ids, hashes = (some[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "text_hash"))
                shared = np.unique(some["samples"].flatten().to_numpy()).astype(np.uint64)
                for number, offset, count, samples, data, at in runs([t or "" for t in some["text"].to_pylist()]):
                    short = samples >> np.uint64(16)
                    hit = shared[np.minimum(np.searchsorted(shared, short), len(shared) - 1)] == short
                    number, offset, count, samples, at = (x[hit] for x in (number, offset, count, samples, at))
                    length = count + LENGTH - 1
                    bytes_ = data[np.repeat(at - np.cumsum(length) + length, length) + np.arange(int(length.sum()))]
                    held.append((ids[number], hashes[number], offset, count, _bucket(samples, buckets), length, bytes_))
                    size += len(bytes_)
                if size >= HELD_BYTES:
                    yield emit()
                    held, size = [], 0
        if held:
            yield emit()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        import pyarrow as pa

        unpack = lambda data, size: pa.decompress(data, size, codec="zstd", asbytes=True)
        about = [np.frombuffer(unpack(x, 32 * n), np.int64).reshape(4, n) for x, n in zip(group["about"], group["windows"])]
        data = np.frombuffer(b"".join(unpack(x, int((a[3] + LENGTH - 1).sum())) for x, a in zip(group["data"], about)), np.uint8)
        docs, hashes, starts, counts = np.concatenate(about, 1)
        length = counts + LENGTH - 1
        run = np.repeat(np.arange(len(docs)), counts)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        gone = sort_bucket(data, docs[run], (np.cumsum(length) - length)[run] + inside)
        begins = gone & ~np.concatenate(([False], gone[:-1] & (run[1:] == run[:-1])))
        ends = gone & ~np.concatenate((gone[1:] & (run[1:] == run[:-1]), [False]))
        a, b = np.flatnonzero(begins), np.flatnonzero(ends)
        return pd.DataFrame({"doc_id": docs[run[a]], "text_hash": hashes[run[a]], "start": starts[run[a]] + inside[a], "stop": starts[run[b]] + inside[b] + LENGTH})

    packed = suspects.mapInArrow(cut, "bucket long, windows long, about binary, data binary")
    spans = packed.groupBy("bucket").applyInPandas(compare, "doc_id long, text_hash long, start long, stop long")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("text_hash", "start", "stop")).alias("spans"))


def merge(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the spans, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame, doc_id: Column, text: Column, carry: list[str], as_text: bool = False) -> DataFrame:
    """``doc`` (the columns to carry along), ``n_bytes``, ``removed`` (start and stop of maximal runs) and ``kept``, the bytes left.

    With ``as_text``, what is left is text, without characters of which only a part remains, and null if it was.
    A null text is an empty one. Documents without an id neither lose nor take anything.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), doc_id.cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    spans = repeated_spans(rows).withColumnRenamed("doc_id", "known")
    joined = rows.join(spans, F.col("doc_id") == F.col("known"), "left")

    def work(batches):
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                sizes, removed, kept = [], [], []
                for text, text_hash, spans in zip(*(some[c].to_pylist() for c in ("text", "text_hash", "spans"))):
                    gone = merge([s for s in spans or [] if s["text_hash"] == text_hash])
                    data, last, parts = (text or "").encode(), 0, []
                    for start, stop in gone:
                        parts.append(data[last:start])
                        last = stop
                    sizes.append(len(data))
                    removed.append([{"start": a, "stop": b} for a, b in gone])
                    left = b"".join(parts) + data[last:]
                    kept.append(left if not as_text else None if text is None else left.decode(errors="ignore"))
                span = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
                yield pa.RecordBatch.from_arrays([some["doc"], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.string() if as_text else pa.binary())], names=["doc", "n_bytes", "removed", "kept"])

    kind = rows.schema["doc"].dataType.simpleString()
    return joined.mapInArrow(work, f"doc {kind}, n_bytes long, removed array<struct<start:long,stop:long>>, kept {'string' if as_text else 'binary'}")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to earlier ones, and a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), F.col("doc_id"), F.col("text"), ["doc_id"])
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["stop"] - s["start"])
    return found.select("doc.doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the passages of earlier ones, with the columns they came with and ``n_chars`` as it is now.

    Documents that lose everything are dropped; those without any text stay.
    """
    others = [c for c in docs.columns if c != "text"]
    found = remove_repeats(docs, F.col("doc_id"), F.col("text"), others, as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.when(F.size("removed") == 0, F.col("doc.n_chars")).otherwise(F.length("kept").cast("long"))}
    return found.where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0)).select(*[new[c].alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])
