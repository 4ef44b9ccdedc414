"""SentencePiece encoding of merge-type vocabularies by a table of prefixes.

The pieces of a text's prefix end in one piece only, whatever follows. For each
prefix the encoder stores that last piece: of the pieces that an automaton finds to
end there, the one that may follow the last piece of the prefix before it. Read
from the end, the table gives the ids. Two pieces may stand side by side if merging
their joined text gives the two again; such tests are remembered.

No piece has a space after another character, so a text is encoded unit by unit (a
run of spaces with what follows), and frequent units are looked up.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Units and pairs that a worker remembers; beyond that it starts afresh, which changes no result.
REMEMBERED = 400_000


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece model given as bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.library
        usable = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        self.score = {p.id_to_piece(i): p.get_score(i) for i in usable}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.score):
            raise ValueError("the vocabulary has pieces that reach over a space or a line break")
        self.id = {p.id_to_piece(i): i for i in usable}
        self.first_byte = p.piece_to_id("<0x00>")
        self.follows: dict[tuple[str, str], bool] = {}
        self.units: dict[str, tuple[int, ...]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.score:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by definition: join the neighbours of the best score, the first of equals, until none join."""
        parts = list(text)
        while True:
            joins = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not joins:
                return parts
            i = min(joins)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, a: str, b: str) -> bool:
        known = self.follows.get((a, b))
        if known is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            known = self.follows[a, b] = self.merged(a + b) == [a, b]
        return known

    def unit(self, text: str) -> tuple[int, ...]:
        """Ids of one unit; characters that no piece holds become their bytes."""
        last: list[str | None] = [None] * (len(text) + 1)
        for end, piece in self.automaton.iter(text):
            start = end + 1 - len(piece)
            if last[end + 1] is None and (last[start] is None or self.may_follow(last[start], piece)):
                # Without a last piece, the unit starts here or an unknown character stands before.
                if start == 0 or last[start] is not None or text[start - 1] not in self.id:
                    last[end + 1] = piece
        ids, end = [], len(text)
        while end:
            if piece := last[end]:
                ids.append(self.id[piece])
                end -= len(piece)
            else:
                end -= 1
                ids += [self.first_byte + b for b in reversed(text[end].encode())]
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known, ids = self.units, []
        for unit in UNITS.findall(SPACE + text.replace(" ", SPACE)):
            found = known.get(unit)
            if found is None:
                found = self.unit(unit)
                if len(unit) <= 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[unit] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, made once in each worker."""
    return PieceEncoder(model)


def round_trip(docs: DataFrame, text: Column, carry: list[str], model_path: str) -> DataFrame:
    """``doc`` (the columns to carry along), ``ids`` and ``decoded``, the text that they give back.

    A null text is an empty one, which has no ids. The model is read once, on the driver.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))

    def work(batches):
        import pyarrow as pa

        e = encoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                ids, decoded = [], []
                for text in some.column(1):
                    found = e.encode(text.as_py())
                    ids.append(np.array(found, np.int32))
                    decoded.append(e.decode(found))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(decoded, pa.string())], names=["doc", "ids", "decoded"]
                )

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc {kind}, ids array<int>, decoded string")


def encode_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ids``, their number and digests of the ids and of the text decoded from them.

    The model comes from the folder in TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip(docs, F.col("text"), ["doc_id"], model).select(
        "doc.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document."""
    return encode_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).drop("ids")
