"""Token ids in binary files, compressed by a grammar of frequent pairs.

Each file holds the ids of consecutive documents. Pairs of ids that stand together
often are replaced by new symbols, again and again; the file stores the rules, how
many ids each symbol stands for, and where documents start, so that any stretch can
be decoded without what is before it.

Layout, little-endian: magic, five counts (first free symbol, rules, symbols,
documents, bytes a symbol), rules as pairs of u32, expansion lengths as u32, document
starts as u64 (one more than documents), symbols.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import accumulate
from itertools import compress as compress_by

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.llm.shared import new_file, open_folder
from quarry.sources.tables import read_table

MAGIC = b"QTOKENS1"
FILE_IDS = 4 << 20
ROUNDS, PAIRS_A_ROUND, LEAST = 6, 2048, 16
END = 1
#: Words that a worker remembers; beyond that it starts afresh, which changes no result.
REMEMBERED = 1_500_000
#: A word that is one token, set between words that are encoded together; how many go together.
BETWEEN, TOGETHER = "\x01", 200
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Lower-case letters that normalizing leaves alone, and marks that always make tokens apart from letters before them.
LETTERS, MARKS = re.compile("[a-zß-öø-ÿ]+"), '.,;:!?$%&#*()-"'


def _slots(pairs: np.ndarray) -> np.ndarray:
    """Each pair's place in a table of 2**20, by multiplicative hashing."""
    odd, width = (2654435769, 32) if pairs.dtype == np.uint32 else (11400714819323198485, 64)
    return (pairs * pairs.dtype.type(odd)) >> pairs.dtype.type(width - 20)


def compress(ids: np.ndarray, free: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules for ids below ``free``; rule ``r`` says what symbol ``free + r`` stands for.

    Each round takes the most frequent pairs that occur at least LEAST times and
    replaces them from left to right, never two that overlap.
    """
    rules = np.empty((0, 2), np.uint32)
    seq = ids.astype(np.uint32)
    for _ in range(ROUNDS):
        room = min(PAIRS_A_ROUND, (65536 if free <= 65536 else 2**32) - free - len(rules))
        if len(seq) < 2 * LEAST or room <= 0:
            break
        if free + len(rules) <= 65536:
            pairs = (seq[:-1] << np.uint32(16)) | seq[1:]
        else:
            pairs = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= LEAST)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:room]]
        chosen = np.sort(ordered[starts[often]])
        bits = np.uint32(16) if chosen.dtype == np.uint32 else np.uint64(32)
        first, second = (chosen >> bits).astype(np.uint32), (chosen & chosen.dtype.type((1 << int(bits)) - 1)).astype(np.uint32)
        size = free + len(rules)
        listed = np.full(1 << 20, -1, np.int32)  # of chosen pairs that share a slot, one is replaced in this round
        listed[_slots(chosen)] = np.arange(len(chosen))
        which = listed[_slots(pairs)]
        at = np.flatnonzero(which >= 0)
        which = which[at]
        hit = chosen[which] == pairs[at]
        at, which = at[hit], which[hit]
        run = np.concatenate(([True], at[1:] != at[:-1] + 1))  # in a run of overlapping pairs, every other one stays
        in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at, which = at[in_run % 2 == 0], which[in_run % 2 == 0]
        seq[at] = size + which
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
        rules = np.concatenate((rules, np.stack((first, second), 1)))
    return seq, rules


def expansions(rules: np.ndarray, free: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    sizes = [1] * free
    for a, b in rules.tolist():
        sizes.append(sizes[a] + sizes[b])
    return np.array(sizes[free:], np.uint32)


def pack(ids: np.ndarray, starts: np.ndarray, free: int) -> bytes:
    """A file's content; ``starts`` has where each document begins, and the end."""
    seq, rules = compress(ids, free)
    width = 2 if free + len(rules) <= 65536 else 4
    counts = np.array([free, len(rules), len(seq), len(starts) - 1, width], "<u8")
    parts = [counts, rules.astype("<u4"), expansions(rules, free).astype("<u4"), starts.astype("<u8"), seq.astype(f"<u{width}")]
    return MAGIC + b"".join(p.tobytes() for p in parts)


class TokenFile:
    """Random access to the ids of a packed file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.free, n_rules, n_seq, n_docs, width = map(int, np.frombuffer(data, "<u8", 5, 8))
        at = 48
        rules = np.frombuffer(data, "<u4", 2 * n_rules, at).reshape(-1, 2)
        sizes = np.frombuffer(data, "<u4", n_rules, at := at + 8 * n_rules)
        self.starts = np.frombuffer(data, "<u8", n_docs + 1, at := at + 4 * n_rules).astype(np.int64)
        self.seq = np.frombuffer(data, f"<u{width}", n_seq, at + 8 * (n_docs + 1))
        self.sizes = np.concatenate((np.ones(self.free, np.int64), sizes))
        spelled = []  # every rule's ids; a rule only refers to earlier ones
        part = lambda s: [s] if s < self.free else spelled[s - self.free]
        for a, b in rules.tolist():
            spelled.append(part(a) + part(b))
        self.ids = np.concatenate((np.arange(self.free), np.array([i for s in spelled for i in s], np.int64))).astype("<u4")
        self.at = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.ends = np.cumsum(self.sizes[self.seq])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` to ``stop``, from the symbols that cover them."""
        if stop <= start:
            return np.empty(0, "<u4")
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        seq = self.seq[low : high + 1]
        sizes = self.sizes[seq]
        begin = np.cumsum(sizes) - sizes
        out = self.ids[np.repeat(self.at[seq] - begin, sizes) + np.arange(int(sizes.sum()))]
        skipped = int(self.ends[low]) - int(sizes[0])
        return out[start - skipped : stop - skipped]


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All different words of some texts, the number of each word in order, and where each text's words end.

    Words stand between white space; some of them may be empty. Unlike Arrow, the tokenizer
    doesn't count the four separators U+001C to U+001F as white space.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    if any(c in t for t in texts for c in SEPARATORS):
        lists = pa.array([re.findall(rf"(?:\S|[{SEPARATORS}])+", t) for t in texts], pa.large_list(pa.large_string()))
    else:
        lists = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
    found = lists.flatten().dictionary_encode()
    words = pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    different = pc.binary_join(words, pa.scalar("\n", pa.large_string()))[0].as_py().split("\n") if len(found.dictionary) else []
    return different, found.indices.to_numpy(zero_copy_only=False), ends


class WordEncoder:
    """Encodes words apart: the tokenizer drops white space and case, and no token reaches over white space.

    Most words are letters with marks behind them. The two are encoded apart, the letters in
    lower case and without the tokenizer's normalizing and splitting, which would not change them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {"": b""}
        (self.between,) = self.library.encode(BETWEEN, add_special_tokens=False).ids

    def remember(self, words: list[str]) -> None:
        """Remember the ids of new words, as little-endian u32."""
        known = self.known
        bare = [w.rstrip(MARKS) for w in words]
        lower = [b.lower() for b in bare]
        plain = list(map(LETTERS.fullmatch, lower))
        marks = [w[len(b) :] if p else w for w, b, p in zip(words, bare, plain)]
        self._ask(self.plain, [w for w in set(compress_by(lower, plain)) if w not in known])
        self._ask(self.library, [w for w in set(marks) if w not in known])
        for w, low, mark, p in zip(words, lower, marks, plain):
            if p:
                known[w] = known[low] + known[mark] if mark else known[low]

    def _ask(self, library, words: list[str]) -> None:
        alone = [w for w in words if BETWEEN in w]
        for w, e in zip(alone, library.encode_batch_fast(alone, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, "<u4").tobytes()
        if alone:
            words = [w for w in words if BETWEEN not in w]
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        joined = [f" {BETWEEN} ".join(group) for group in groups]
        for group, e in zip(groups, library.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = [*(np.flatnonzero(ids == self.between) * 4).tolist(), 4 * len(ids)]
            data, start = ids.tobytes(), 0
            for w, end in zip(group, ends, strict=True):
                self.known[w] = data[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Every different word is looked up once, and ids are then copied to all its places."""
        if not texts:
            return []
        words, word, upto = split_words(texts)
        ids = list(map(self.known.get, words))
        new = [w for w, x in zip(words, ids) if x is None]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {"": b""}
                new = words
            self.remember(new)
            ids = list(map(self.known.__getitem__, words))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        data = np.frombuffer(b"".join(ids), "<u4")
        long = sizes[word]
        ends = np.cumsum(long)
        begin = (np.cumsum(sizes) - sizes)[word] - (ends - long)
        out = data[np.repeat(begin, long) + np.arange(ends[-1] if len(ends) else 0)]
        return np.split(out, np.concatenate(([0], ends))[upto][:-1])


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer, made once in each worker."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, doc_id: Column, text: Column, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode all texts, each followed by END, in ascending order of id, and return the finished files.

    ``part`` and ``start`` place a file in the whole: the parts follow each other, and ``start``
    counts the ids before the file in its part. A null text is an empty one; null ids come first.
    """
    with open(tokenizer_path) as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(doc_id.cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())

    def write(batches):
        import pyarrow as pa

        e = encoder(definition.value)
        free = e.library.get_vocab_size(True)
        system, path = open_folder(folder)
        part, before, held, ids, docs = 0, 0, 0, [], []
        end = np.array([END], "<u4")

        def finish():
            name = new_file(path, ".tokens")
            starts = np.fromiter(accumulate(map(len, ids), initial=0), np.int64)
            with system.open_output_stream(name, compression=None) as out:
                out.write(pack(np.concatenate(ids), starts, free))
            found = {"path": [name], "part": [part], "start": [before], "n_tokens": [int(starts[-1])], "docs": pa.array([docs], pa.list_(pa.int64()))}
            return int(starts[-1]), pa.RecordBatch.from_pydict(found)

        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                some = batch.slice(at, 2048)
                part = some.column(2)[0].as_py()
                new = [np.append(x, end) for x in e.encode(some.column(1).to_pylist())]
                ids += new
                docs += some.column(0).to_pylist()
                held += sum(map(len, new))
                if held >= FILE_IDS:
                    n, row = finish()
                    before, held, ids, docs = before + n, 0, [], []
                    yield row
        if ids:
            yield finish()[1]

    return rows.mapInArrow(write, "path string, part long, start long, n_tokens long, docs array<long>").checkpoint()


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """A row for each document in the files: ``start`` in the whole, ``n_tokens`` and the checksum of its ids.

    One number for each part of the write goes through the driver to place the parts.
    """
    sizes = {r["part"]: r["n"] for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    offsets, total = {}, 0
    for part in sorted(sizes):
        offsets[part], total = total, total + sizes[part]

    def read(batches):
        import pyarrow as pa

        system, _ = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_stream(row["path"], compression=None) as stream:
                    f = TokenFile(stream.read())
                begin = offsets[row["part"]] + row["start"]
                ids = f.read(0, int(f.starts[-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(f.starts[:-1], f.starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], pa.int64()), pa.array(f.starts[:-1] + begin), pa.array(np.diff(f.starts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return what a reader finds; the tokenizer is in the folder in TOKENIZER_DIR."""
    folder = session.scratch_path(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    files = write_token_files(docs, F.col("doc_id"), F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_token_files(files, folder)
