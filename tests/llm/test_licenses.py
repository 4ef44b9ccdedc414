"""License detection against a plain scan, on texts with few and very many detections."""

import random
import re

from pyspark.sql import functions as F

from quarry.llm import licenses

SCHEMA = "doc_id long, text string"


def restated(text):
    """All matches of all rules, and those that no match of higher priority, or of the same and longer, covers."""
    clean = " " + re.sub(licenses.NOT_WORD, " ", text.lower()).strip() + " "
    found = []
    for label, priority, _, regex, _, base in licenses.rules():
        for m in re.finditer(f" (?:{regex})(?= )", clean):
            start = clean[: m.start()].count(" ")
            found.append((start, start + m[0].count(" "), priority, label, base))
    found.sort(key=lambda s: (s[0], -s[1], -s[2]))
    outer = [s for i, s in enumerate(found) if not any(t[1] >= s[1] and t[2] >= s[2] for t in found[:i])]
    return len(clean.split()), {s[:2] for s in found if s[4]}, {s[:3] for s in outer}


def test_detections_equal_a_plain_scan(spark):
    rng = random.Random(7)
    parts = ["MIT License", "GNU General Public License v2", "under the", "released", "Apache 2.0", "is licensed under the Mozilla Public License 2.0", "(or)", "word", "all rights reserved", "GPL-3.0", "license"]
    texts = ["", "license", "Mozilla Public License 2.0", *[" ".join(rng.choices(parts, k=k)) for k in (3, 10, 40, 200, 400)]]
    found = licenses.detect(spark.createDataFrame(list(enumerate(texts)), SCHEMA), F.col("text"), ["doc_id"])
    for r in found.select("doc.doc_id", "*").collect():
        spans = lambda rows, n: {tuple(s)[:n] for s in rows}
        assert (r.n_words, spans(r.phrases, 2), spans(r.detections, 3)) == restated(texts[r.doc_id]), texts[r.doc_id]


def test_version_makes_a_name_stand_alone(spark):
    texts = ["Mozilla Public License 2.0", "mit Erlaubnis der license"]
    found = licenses.detect(spark.createDataFrame(list(enumerate(texts)), SCHEMA), F.col("text"), ["doc_id"]).select("doc.doc_id", "detections").collect()
    assert {r.doc_id: [s.label for s in r.detections] for r in found} == {0: ["mpl-2.0"], 1: []}


def test_a_text_full_of_phrases(spark):
    df = spark.createDataFrame([(1, "mit license " * 90_000)], SCHEMA)
    (r,) = licenses.detect(df, F.col("text"), ["doc_id"]).select(F.size("phrases").alias("n"), F.element_at("phrases", -1).start.alias("last")).collect()
    assert (r.n, r.last) == (90_000, 179_998)
