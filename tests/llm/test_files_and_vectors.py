"""Archives, tokenizers, token files and neighbours: round trips, library comparisons and recall."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry import session
from quarry.llm import hash_forest, pieces, token_files, warc

#: Made-up texts with what tokenizers treat specially.
ODD = ["", "  ", " a  b ", "\n\n x\n", "ｆ 中文 \x00 ▁▁a <s> <0x0A> </s>", "a" * 300, " " * 40, "it's <|endoftext|> 12 don't", "é ́x İ ΣΑΣ.", "x\x1fy z", "Ab!! ÀB?. Àb. ß-ß KK. don't.'s (x) --"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("ab the▁ \nin<>éñ中\t.,1ing") for _ in range(rng.randint(1, 50))) for _ in range(300)]


def test_archives_round_trip(spark):
    pages = [(3, "http://a\r\nb", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é" * 9), (None, "u", "z"), (1, "again", "other")]
    folder = session.scratch_path(spark, "warc-test")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(df, F.col("page_id"), F.col("url"), F.col("html"), folder), folder).collect()
    assert sorted((str(r.page_id), r.payload_bytes, r.record_type, r.refers_to) for r in found) == sorted(
        [("3", 4, "revisit", 1), ("1", 4, "response", None), ("2", 0, "response", None), ("4", 0, "revisit", 2), ("5", 18, "response", None), ("None", 1, "response", None), ("1", 5, "response", None)]
    )
    assert {r.payload.decode() for r in found if r.payload} == {"same", "é" * 9, "z", "other"}


def test_damaged_record_is_refused():
    data = zlib.decompress(warc.record(1, None, b"text", None, "2026-03-01T00:00:00Z"), 31)
    assert warc.read_record(data)[0]["WARC-Date"] == "2026-03-01T00:00:00Z"
    with pytest.raises(ValueError):
        warc.read_record(data.replace(b"text", b"tex!"))


def test_pieces_equal_the_library(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        e = pieces.PieceEncoder(f.read())
    for text in texts:
        assert e.encode(text) == e.library.encode(text), text


def test_encoded_documents_keep_their_ids(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as f:
        library = pieces.PieceEncoder(f.read()).library
    df = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    for r in pieces.round_trip(df, F.col("text"), ["doc_id"], model).collect():
        ids = library.encode(texts[r.doc.doc_id] if r.doc.doc_id >= 0 else "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))
    for r in pieces.encode_documents(df).collect():
        assert r.n_tokens == len(r.ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()


def test_words_equal_the_library(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        e = token_files.WordEncoder(f.read())
    for text, ids in zip(texts, e.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == e.library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("free", [50, 65530, 70000])
def test_packed_ids_can_be_read_anywhere(free):
    ids = np.concatenate((np.tile([1, 2, 3, 3, 3], 400), np.random.default_rng(1).integers(0, free, 3000), [7] * 501)).astype(np.uint32)
    data = token_files.pack(ids, np.array([0, 5, len(ids)]), free)
    f = token_files.TokenFile(data)
    for a, b in ((0, len(ids)), (0, 0), (7, 8), (1999, 2500), (len(ids) - 3, len(ids))):
        assert f.read(a, b).tolist() == ids[a:b].tolist()
    assert len(f.seq) < len(ids)


def test_token_files_keep_the_order(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)][::-1] + [(5, None)], "doc_id long, text string")
    folder = session.scratch_path(spark, "tokens-test")
    files = token_files.write_token_files(df, F.col("doc_id"), F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    rows = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(texts)), 5])
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert rows[0].ids_crc32 == zlib.crc32((1).to_bytes(4, "little"))


def test_neighbours(spark):
    x = np.random.default_rng(2).standard_normal((3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, x[0].tolist()), (3001, [0.0] * 16), (3002, None), (3003, [None] * 16), (3004, [float("nan")] * 16), (None, x[1].tolist()), (7, x[7].tolist())]
    found = hash_forest.nearest(spark.createDataFrame(rows, "vec_id long, v array<double>"), F.col("vec_id"), F.col("v"), F.col("vec_id") % 100 == 0).collect()
    x = np.vstack((x, x[:1]))
    hits = 0
    for q in range(0, 3001, 100):
        true = [i for i in np.lexsort((np.arange(3001), np.sqrt(((x - x[q]) ** 2).sum(1)))) if i != q][:10]
        hits += len({r.vec_id for r in found if r.query_id == q} & set(true))
    assert hits >= 0.9 * 310 and len(found) == 310
    assert next(r for r in found if r.query_id == 0 and r["rank"] == 1).vec_id == 3000
