"""Document fingerprints from locally consistent parsing.

A text is cut into phrases where the symbols around a place say so, never by counting from
the start. Deterministic coin tossing turns neighbouring symbols into small labels that
differ, and a phrase begins at each label greater than both its neighbours. Phrases get names
that depend on their symbols only; these are the symbols of the next level. So equal
stretches of two texts have equal names inside, wherever they stand.

A fingerprint keeps the smallest names of the top level, a fair sample of all its phrases.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Times a text is parsed; a phrase of the last level spans about a dozen characters.
LEVELS = 2
#: Names that a fingerprint keeps, and hex digits of each.
KEPT, DIGITS = 64, 8
#: Characters parsed together. A longer text is parsed alone, at about 60 bytes a character.
TOGETHER = 1 << 19


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shorter labels that still differ from their neighbours: the lowest bit that differs from the label before, and its value."""
    differs = np.empty_like(labels)
    differs[1:] = labels[1:] ^ labels[:-1]
    differs[first] = 1
    lowest = differs & (~differs + labels.dtype.type(1))
    at = np.frexp(lowest.astype(np.float64))[1] - 1
    at = np.maximum(at, 0).astype(labels.dtype)
    return (at << labels.dtype.type(1)) | ((labels >> at) & labels.dtype.type(1))


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several texts one after the other, and where each text begins; none is empty."""
    starts = np.ones(len(symbols), bool)
    starts[1:] = symbols[1:] != symbols[:-1]
    starts[first] = True
    at = np.flatnonzero(starts)
    first = np.searchsorted(at, first)
    runs = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    names = _mix(symbols[at] + runs * np.uint64(0x9E3779B97F4A7C15))  # a run of equal symbols is one symbol

    labels = _toss(names, first).astype(np.uint8)
    labels = _toss(_toss(labels, first), first)
    rises = np.ones(len(labels), bool)
    rises[1:] = labels[1:] > labels[:-1]
    rises[first] = True
    falls = np.ones(len(labels), bool)
    falls[:-1] = labels[:-1] > labels[1:]
    falls[first[1:] - 1] = True
    starts = rises & falls
    starts[first] = True
    at = np.flatnonzero(starts)
    place = (np.arange(len(names)) - np.repeat(at, np.diff(np.append(at, len(names))))).astype(np.uint64)
    return _mix(np.add.reduceat(_mix(names + place * np.uint64(0xD1342543DE82EF95)), at)), np.searchsorted(at, first)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: its smallest names in order, as hex digits; none for an empty text."""
    out = [""] * len(texts)
    full = [i for i, t in enumerate(texts) if t]
    while full:
        size, n = 0, 0
        while n < len(full) and (n == 0 or size + len(texts[full[n]]) <= TOGETHER):
            size += len(texts[full[n]])
            n += 1
        group, full = full[:n], full[n:]
        first = np.cumsum([0] + [len(texts[i]) for i in group[:-1]])
        names = np.frombuffer("".join(texts[i] for i in group).encode("utf-32-le"), np.uint32).astype(np.uint64)
        for _ in range(LEVELS):
            names, first = parse(names, first)
        names = (names >> np.uint64(64 - 4 * DIGITS)).astype(">u4")
        for i, mine in zip(group, np.split(names, first[1:])):
            out[i] = np.unique(mine)[:KEPT].tobytes().hex()
    return out


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints, under the names given; a null text is an empty one."""
    rest = [c for c in df.columns if c not in columns]
    texts = df.select(*[F.col(f"`{c}`") for c in rest], *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in columns])
    schema = T.StructType([*texts.schema.fields[: len(rest)], *[T.StructField(name, T.StringType()) for name in columns.values()]])

    def work(batches):
        import pyarrow as pa

        for batch in batches:
            prints = [pa.array(fingerprints(c.to_pylist()), pa.string()) for c in batch.columns[len(rest) :]]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(rest)], *prints], names=schema.names)

    return texts.mapInArrow(work, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of phrases that two fingerprints have in common, from 0 to 1; 1 for two empty texts."""
    names = lambda c: F.regexp_extract_all(c, F.lit(f".{{{DIGITS}}}"), F.lit(0))
    sample = F.slice(F.array_sort(F.array_union(names(a), names(b))), 1, KEPT)  # as fair a sample of both texts' phrases
    both = F.size(F.array_intersect(sample, F.array_intersect(names(a), names(b))))
    return F.when(a == b, 1.0).otherwise(2.0 * both / (F.size(sample) + both))
