"""Document operators against plain restatements, on small rows with odd ones among them."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import class_lm, licenses, mixing, passages, quality, simhash

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, words string, row int"
LINE = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
#: All texts are made up. The last columns share names with what operators compute.
TEXTS = [
    None,
    "",
    " \t\n",
    LINE,
    LINE + " lambda",
    f"{LINE}\n{LINE}\nother\n\n",
    "É " * 40 + "$ # x",
    " ".join(f"w{i % 23}" for i in range(400)),
    " ".join(f"v{i}" for i in range(9000)),
    "Use the MIT License, mit  license; or the GNU General-Public license 2.0!",
    "SPDX-License-Identifier: Apache-2.0",
    "x" * 49 + "é" * 30,
    "y" + "é" * 30,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", "en", len(t or ""), "taken", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (100, LINE, None, None, None, None, None), (None, LINE, "s1", "en", 5, None, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_measures(docs):
    got = by_id(quality.measure(docs, F.col("text"), F.col("source"), ["doc_id"]).select("doc.doc_id", "*"))
    for i, text in enumerate(TEXTS):
        words = split(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(windows) < 1000 else set()
        lines = [x for x in (text or "").split("\n") if split(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text


def test_hosts_are_judged_by_shrunken_rates(spark):
    good, bad = " ".join(f"word{i}" for i in range(50)), "short"
    rows = [(i, bad if i % 10 else good, "bad") for i in range(200)] + [(1000 + i, good, f"h{i % 5}") for i in range(200)] + [(9999, good, "one"), (9998, bad, "two")]
    kept = by_id(quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert set(kept) == set(range(1000, 1200)) | {9999}


def test_fingerprint_groups(spark, docs):
    base = [7, 7 ^ 1, 7 ^ 3, 7 ^ 15, 1 << 40] + [(1 << 20) ^ (1 << a) ^ (1 << b) for a in range(30, 38) for b in range(39, 46)]
    prints = spark.createDataFrame([(x,) for x in sorted(set(base))], "fingerprint long")
    roots = {r["key"]: r["root"] for r in simhash.components(simhash.close_pairs(prints)).collect()}
    group = {x: x for x in base}
    for _ in base:
        for a in base:
            for b in base:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {x: roots.get(x, x) for x in base} == group
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sum(r.text == LINE for r in kept.collect()) == 1
    assert simhash.fingerprint("") == 0 and simhash.fingerprint("A b C") == simhash.fingerprint(" a B\nc")


def test_license_places(docs):
    found = by_id(licenses.detect(docs, F.col("text"), ["doc_id"]).select("doc.doc_id", "n_words", "phrases", "detections"))
    r = found[9]
    assert r.n_words == 14 and [(s.start, s.label) for s in sorted(r.phrases)] == [(2, "mit"), (4, "mit"), (9, "gpl")]
    assert "gpl-2.0" in {s.label for s in r.detections} and "gpl" not in {s.label for s in r.detections}
    assert [s.label for s in found[10].detections] == ["apache-2.0"]
    assert found[0].n_words == 0 and found[0].phrases == [] and found[2].n_words == 0
    assert len(licenses.rules()) > 200


def spellings(parsed):
    """All texts that a parsed pattern of letters, choices and optional parts matches."""
    out = [""]
    for kind, value in parsed:
        if str(kind) == "LITERAL":
            some = [chr(value)]
        elif str(kind) == "IN":
            some = [chr(c) for _, c in value]
        elif str(kind) == "BRANCH":
            some = [x for branch in value[1] for x in spellings(branch)]
        elif str(kind) == "SUBPATTERN":
            some = spellings(value[3])
        else:
            assert str(kind) == "MAX_REPEAT" and value[:2] == (0, 1)
            some = ["", *spellings(value[2])]
        out = [a + b for a in out for b in some]
    return out


def test_every_license_name_passes_the_filters():
    for label, names, keyword in licenses._table(licenses.NAMES):
        missed = [n for n in spellings(re._parser.parse(names)) if not re.search(f" (?:{keyword})", f" {n} ")]
        assert not missed, label
    for *_, form in licenses._table(licenses.FORMS):
        assert all(re.search(licenses.GATE, f" {x} ") for x in spellings(re._parser.parse(form.replace("{}", "name"))))


def test_licenses_named_without_their_family(spark):
    texts = {
        "0bsd": "SPDX-License-Identifier: 0BSD",
        "bsd-2-clause": "released under the FreeBSD license",
        "mit": "licensed under the Expat license",
        "lgpl-2.0": "licensed under the GNU Lesser General Public License version 2",
        "lgpl-2.1": "licensed under the GNU Library General Public License version 2.1",
    }
    found = licenses.detect(spark.createDataFrame(list(texts.items()), "label string, text string"), F.col("text"), ["label"])
    for r in found.select("doc.label", "detections").collect():
        assert r.label in {s.label for s in r.detections}


def test_repeated_bytes(spark, docs):
    texts = [(r.doc_id, r.text) for r in docs.collect()] + [(-5, "zz" + LINE[:52] + "é" + LINE), (200, "é" * 25 + LINE * 3)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    seen: dict[bytes, int] = {}
    for i, t in texts:
        data = (t or "").encode()
        for k in range(len(data) - 49) if i is not None else ():
            seen[data[k : k + 50]] = min(i, seen.get(data[k : k + 50], i))
    expected = []
    for i, t in texts:
        data = (t or "").encode()
        gone = {j for k in range(len(data) - 49) if i is not None and seen[data[k : k + 50]] < i for j in range(k, k + 50)}
        expected.append((str(i), hashlib.sha256(bytes(b for j, b in enumerate(data) if j not in gone)).hexdigest()))
    found = passages.remove_repeats(df, F.col("doc_id"), F.col("text"), ["doc_id"]).select("doc.doc_id", F.sha2("kept", 256))
    assert sorted((str(a), b) for a, b in found.collect()) == sorted(expected)
    assert passages.without_repeats(docs).columns == docs.columns


def test_mix_redistributes_shortages(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 300), (None, "z", 5000)], "d string, l string, n_tokens long")
    shares = {(r.d, r.l): round(r.share) for r in mixing.budgets(leaves, ["d", "l"], {("a",): 2.0}, 1600, 1).collect()}
    # a gets half, its short leaf x leaves the rest to y; b runs short and the others share what it lacks.
    assert shares == {("a", "x"): 100, ("a", "y"): 767, ("b", "z"): 300, (None, "z"): 433}


def test_mix_takes_a_prefix(docs):
    levels = {"origin": F.col("source")}
    mixed = mixing.mix(docs, levels, F.col("doc_id"), F.col("text"), ["doc_id"], {}, part=1.0, max_epochs=1)
    assert mixed.count() == docs.count()  # the whole budget takes every document once
    half = mixing.mix(docs, levels, F.col("doc_id"), F.col("text"), ["doc_id"], {}, part=0.3, max_epochs=3)
    assert 0 < half.agg(F.sum(F.col("n_tokens") * F.col("copies"))).first()[0] >= 0.3 * docs.select(F.sum(mixing.tokens(F.coalesce("text", F.lit(""))))).first()[0]


def test_class_model_beats_word_frequency(spark):
    rows = [(i, " ".join(["the", f"n{(i * 7 + k) % 40}", "runs", f"q{(i + k) % 30}."][k % 4] for k in range(60))) for i in range(300)] + [(500, None), (501, "")]
    scored = class_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("text"), F.col("doc_id") % 10 == 0, ["doc_id"])
    sums = {r.held_out: (r.base, r.model) for r in scored.groupBy("held_out").agg(F.sum("base_score").alias("base"), F.sum("score").alias("model")).collect()}
    assert sums[True][1] > sums[True][0]
    assert {r.n_tokens for r in scored.where("doc.doc_id >= 500").collect()} == {1}


def test_rare_words_get_trained_classes(spark):
    # Made-up nouns and verbs take turns; all have the same shape, and there are more of them than seeds.
    rows = [(i, " ".join(f"{'nv'[k % 2]}{(i * 37 + k * k) % 600}" for k in range(60))) for i in range(600)]
    scored = class_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("text"), F.col("doc_id") % 10 == 0, ["doc_id"])
    base, model, tokens = scored.where("held_out").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (model - base) / tokens > 0.25  # knowing the kind of the next word is worth log10(2) = 0.30


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert quality.keep_good(none).count() == 0
    assert simhash.keep_one_of_each(none).count() == 0
    assert passages.without_repeats(none).count() == 0
    assert licenses.detect(none, F.col("text"), ["doc_id"]).count() == 0
    assert class_lm.score_texts(none, F.col("text"), F.col("doc_id") > 0, ["doc_id"]).count() == 0
