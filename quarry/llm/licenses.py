"""License detection with an ordered table of signature rules.

Rules are regular expressions over the words of a text. A rule only runs on texts
that hold its keyword. Where detections overlap, one that lies inside another of
higher priority, or of the same priority and longer, is dropped. Everything is
array work inside one row: nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import ascii_lower, bind
from quarry.sources.tables import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that always count, whatever else covers them.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: label | names of the license as words | keywords, words or their beginnings, of which every name holds one
NAMES = """
mit | mit(?: expat)?|expat | mit|expat
mit-0 | mit (?:0|no attribution) | mit
apache-1.0 | apache(?: software)?(?: license)?(?: version)? 1 0 | apache
apache-1.1 | apache(?: software)?(?: license)?(?: version)? 1 1 | apache
apache-2.0 | apache(?: software)?(?: license)?(?: version)? 2(?: 0)? | apache
gpl-1.0 | (?:gnu )?(?:gpl|general public license)(?: version| v)? ?1(?: 0)?|gplv1 | gpl|general
gpl-2.0 | (?:gnu )?(?:gpl|general public license)(?: version| v)? ?2(?: 0)?|gplv2 | gpl|general
gpl-3.0 | (?:gnu )?(?:gpl|general public license)(?: version| v)? ?3(?: 0)?|gplv3 | gpl|general
lgpl-2.0 | (?:gnu )?(?:lgpl|(?:lesser|library) general public license)(?: version| v)? ?2(?: 0)?|lgplv2 | lgpl|library|lesser
lgpl-2.1 | (?:gnu )?(?:lgpl|(?:lesser|library) general public license)(?: version| v)? ?2 1|lgplv2 1 | lgpl|library|lesser
lgpl-3.0 | (?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?3(?: 0)?|lgplv3 | lgpl|lesser
agpl-1.0 | affero(?: general public license)?(?: version)? 1(?: 0)? | affero
agpl-3.0 | (?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?3(?: 0)?|agplv3 | agpl|affero
bsd-1-clause | bsd 1 clause|1 clause bsd | bsd
bsd-2-clause | bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd | bsd|freebsd
bsd-3-clause | bsd 3 clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd | bsd
bsd-4-clause | bsd 4 clause|(?:4|four) clause bsd|(?:original|old) bsd | bsd
0bsd | 0bsd|zero clause bsd|bsd 0 clause | bsd|0bsd
mpl-1.0 | (?:mpl|mozilla public license)(?: version)? 1 0 | mpl|mozilla
mpl-1.1 | (?:mpl|mozilla public license)(?: version)? 1 1 | mpl|mozilla
mpl-2.0 | (?:mpl|mozilla public license)(?: version)? 2(?: 0)? | mpl|mozilla
epl-1.0 | (?:epl|eclipse public license)(?: version)? 1(?: 0)? | epl|eclipse
epl-2.0 | (?:epl|eclipse public license)(?: version)? 2(?: 0)? | epl|eclipse
edl-1.0 | eclipse distribution license(?: version)?(?: 1 0)? | eclipse
cddl-1.0 | (?:cddl|common development and distribution license)(?: version)? 1(?: 0)? | cddl|common
cddl-1.1 | (?:cddl|common development and distribution license)(?: version)? 1 1 | cddl|common
cpl-1.0 | (?:cpl|common public license)(?: version)? 1(?: 0)? | cpl|common
isc | isc|internet systems consortium | isc|consortium
zlib | zlib(?: libpng)? | zlib
libpng | libpng | libpng
boost-1.0 | (?:bsl|boost(?: software)?(?: license)?)(?: version)? 1(?: 0)? | bsl|boost
unlicense | unlicense | unlicense
wtfpl | wtfpl|do what the fuck you want to public license | wtfpl|fuck
cc0-1.0 | cc0(?: 1 0)?|creative commons zero(?: v?1 0)? | cc0|creative
cc-by-2.0 | cc by 2 0|creative commons attribution 2 0 | cc|creative
cc-by-3.0 | cc by 3 0|creative commons attribution 3 0 | cc|creative
cc-by-4.0 | cc by 4 0|creative commons attribution 4 0 | cc|creative
cc-by-sa-2.0 | cc by sa 2 0|creative commons attribution share ?alike 2 0 | cc|creative
cc-by-sa-3.0 | cc by sa 3 0|creative commons attribution share ?alike 3 0 | cc|creative
cc-by-sa-4.0 | cc by sa 4 0|creative commons attribution share ?alike 4 0 | cc|creative
cc-by-nc-3.0 | cc by nc 3 0|creative commons attribution non ?commercial 3 0 | cc|creative
cc-by-nc-4.0 | cc by nc 4 0|creative commons attribution non ?commercial 4 0 | cc|creative
cc-by-nd-4.0 | cc by nd 4 0|creative commons attribution no ?deriv(?:ative)?s 4 0 | cc|creative
cc-by-nc-sa-4.0 | cc by nc sa 4 0|creative commons attribution non ?commercial share ?alike 4 0 | cc|creative
cc-by-nc-nd-4.0 | cc by nc nd 4 0|creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0 | cc|creative
artistic-1.0 | (?:perl )?artistic(?: license)?(?: version)? 1(?: 0)? | artistic
artistic-2.0 | (?:perl )?artistic(?: license)?(?: version)? 2(?: 0)? | artistic
afl-3.0 | (?:afl|academic free license)(?: version)? 3(?: 0)? | afl|academic
osl-3.0 | (?:osl|open software license)(?: version)? 3(?: 0)? | osl|open
ofl-1.1 | (?:sil )?(?:ofl|open font license)(?: version)?(?: 1 1)? | ofl|font
odbl-1.0 | odbl(?: 1 0)?|open (?:data commons open )?database license | odbl|database
odc-by-1.0 | odc by(?: 1 0)?|open data commons attribution license | odc|commons
pddl-1.0 | pddl(?: 1 0)?|public domain dedication and license | pddl|dedication
eupl-1.1 | (?:eupl|european union public licen[cs]e)(?: version| v)? ?1 1 | eupl|european
eupl-1.2 | (?:eupl|european union public licen[cs]e)(?: version| v)? ?1 2 | eupl|european
ms-pl | ms pl|microsoft public license | ms|microsoft
ms-rl | ms rl|microsoft reciprocal license | ms|microsoft
psf-2.0 | psf(?: 2 0)?|python software foundation license(?: version 2)? | psf|python
python-2.0 | python 2 0 license|python license 2 0 | python
ruby | ruby license | ruby
php-3.01 | php(?: license)?(?: version)? 3 01 | php
postgresql | postgresql(?: license)? | postgresql
openssl | openssl(?: license)? | openssl
ncsa | ncsa|university of illinois open source license | ncsa|illinois
w3c | w3c(?: software notice and)?(?: license)? | w3c
qpl-1.0 | (?:qpl|q public license)(?: version)?(?: 1 0)? | qpl|public
sleepycat | sleepycat(?: license)? | sleepycat
beerware | beer ?ware | beer
bluoak-1.0.0 | blue oak model license(?: 1 0 0)? | oak
mulan-psl-2.0 | mulan (?:psl|permissive software license)(?: version| v)? ?2(?: 0)? | mulan
sspl-1.0 | sspl(?: 1 0)?|server side public license(?: version 1)? | sspl|server
busl-1.1 | busl 1 1|business source license(?: version)?(?: 1 1)? | busl|business
upl-1.0 | upl 1 0|universal permissive license(?: version| v)?(?: ?1 0)? | upl|universal
vim | vim license | vim
x11 | x11(?: license)? | x11
"""

#: priority | weight | how a name is used in a sentence; {} is the name
FORMS = """
3 | 1.0 | spdx license identifier (?:{})(?: only| or later)?
2 | 0.9 | (?:licensed|released|distributed|published|available|covered) under (?:the )?(?:terms of )?(?:the )?(?:{})(?: licen[cs]e)?
2 | 0.8 | licen[cs]e (?:is )?(?:the )?(?:{})
1 | 0.6 | (?:{}) licen[cs]ed?
"""

#: The same for names that stand alone, only of licenses whose label has a version: "mit" or "zlib" alone may mean anything.
BARE = """
1 | 0.6 | (?:{})
"""
VERSIONED = re.compile(r"-\d+\.\d")

#: label | priority | weight | regex of a text's own wording | keyword
WORDINGS = """
mit | 4 | 1.0 | permission is hereby granted free of charge to any person obtaining a copy | hereby
isc | 4 | 1.0 | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee | fee
bsd-2-clause | 3 | 0.7 | redistribution and use in source and binary forms with or without modification are permitted | redistribution
bsd-3-clause | 4 | 0.9 | neither the name of .{1,80}? may be used to endorse or promote products | endorse
apache-2.0 | 4 | 1.0 | you may not use this (?:file|work) except in compliance with the license | compliance
gpl | 4 | 0.9 | redistribute it and or modify it under the terms of the gnu general public license | redistribute
unlicense | 4 | 1.0 | this is free and unencumbered software released into the public domain | unencumbered
zlib | 4 | 0.9 | this software is provided as is without any express or implied warranty in no event will the authors | warranty
public-domain | 2 | 0.7 | (?:released|placed|dedicated) (?:in|into|to) the public domain | domain
proprietary | 2 | 0.6 | all rights reserved | reserved
"""

#: Every rule needs one of these; texts without any are not looked at further.
GATE = r" (?:licen[cs]|spdx|permission is|permission to|redistribut|neither the name|free and un|without any express|public domain|all rights|you may not use|released|distributed|published|available|covered)"

#: Marks around a match; neither is in a text of words. Priorities are below PRIORITIES.
BEGIN, END = "\x01", "\x02"
PRIORITIES = 5
#: Spans of one block when looking for the outermost.
BLOCK = 64


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.rsplit(" | ")] for line in text.strip().splitlines()]


def rules() -> list[tuple[str, int, float, str, str, bool]]:
    """Label, priority, weight, regex, keywords and whether it is one of PHRASES, highest priority first."""
    out = [(label, 0, 0.5, phrase, phrase, True) for label, phrase in PHRASES.items()]
    out += [(label, int(p), float(w), regex, word, False) for label, p, w, regex, word in _table(WORDINGS)]
    for label, name, word in _table(NAMES):
        forms = _table(FORMS) + (_table(BARE) if VERSIONED.search(label) else [])
        out += [(label, int(p), float(w), form.replace("{}", name), word, False) for p, w, form in forms]
    return sorted(out, key=lambda r: -r[1])


def _rule_groups() -> Column:
    """The rules by keywords, so that a text is searched for these once a group."""
    groups: dict[str, list[Column]] = {}
    for label, priority, weight, regex, word, base in rules():
        rule = F.struct(
            F.lit(label).alias("label"),
            F.lit(priority).alias("priority"),
            F.lit(weight).alias("weight"),
            F.lit(f" (?:{regex})(?= )").alias("regex"),
            F.lit(base).alias("base"),
        )
        groups.setdefault(f" (?:{word})", []).append(rule)
    return F.array(*[F.struct(F.lit(word).alias("keyword"), F.array(*found).alias("rules")) for word, found in groups.items()])


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(found: Column) -> Column:
    """Where the matches of one rule start and end, counted in words.

    In the text, every match stands between two marks. A match begins with the space before
    its first word, so its first mark is at the end of the word before.
    """
    rule = found["rule"]

    def spans(words: Column) -> Column:
        at = lambda mark: F.filter(F.transform(words, lambda w, i: F.when(F.contains(w, F.lit(mark)), i)), lambda i: i.isNotNull())
        return F.zip_with(
            at(BEGIN),
            at(END),
            lambda start, end: F.struct(
                start.alias("start"), end.alias("end"), rule["priority"].alias("priority"), rule["weight"].alias("weight"), rule["label"].alias("label"), rule["base"].alias("base")
            ),
        )

    return bind(F.split(found["marked"], " "), spans)


def _reach(spans: Column, start: Column) -> Column:
    """How far spans reach, by priority, given how far those before them do."""
    return F.transform(start, lambda end, p: F.greatest(end, F.array_max(F.transform(spans, lambda s: F.when(s["priority"] == p, s["end"])))))


def _outermost(spans: Column) -> Column:
    """Spans that don't lie inside one of higher priority, or of the same priority and longer.

    Spans are taken in order, in blocks, as what is kept so far is copied with every span.
    """
    nothing = F.array(*[F.lit(-1)] * PRIORITIES)

    def add(a: Column, s: Column) -> Column:
        inside = F.exists(F.slice(a["reach"], s["priority"] + 1, PRIORITIES), lambda end: end >= s["end"])
        reach = F.transform(a["reach"], lambda end, p: F.when(p == s["priority"], F.greatest(end, s["end"])).otherwise(end))
        return F.struct(reach.alias("reach"), F.when(inside, a["kept"]).otherwise(F.concat(a["kept"], F.array(s))).alias("kept"))

    def by_block(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(nothing), lambda a, block: F.concat(a, F.array(_reach(block, F.element_at(a, -1)))))
        outer = lambda block, reach: F.aggregate(block, F.struct(reach.alias("reach"), F.slice(block, 1, 0).alias("kept")), add, lambda a: a["kept"])
        return bind(before, lambda before: F.flatten(F.transform(blocks, lambda block, i: outer(block, before[i]))))

    def blocks(ordered: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(ordered), F.lit(BLOCK)), lambda at: F.slice(ordered, at + 1, BLOCK))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], -s["end"], -s["priority"], s.alias("span"))))
    return bind(bind(F.transform(in_order, lambda s: s["span"]), blocks), by_block)


def detect(docs: DataFrame, text: Column, carry: list[str]) -> DataFrame:
    """``doc`` (the columns to carry along), ``n_words``, ``phrases`` and ``detections`` of every document.

    Both are arrays of spans with their first word, the word after their last,
    label, priority and weight: all places of PHRASES, and the rules' detections
    after suppression. A null text is an empty one.
    """
    clean = F.concat(F.lit(" "), F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(NOT_WORD), F.lit(" ")), F.lit(" "))

    def scan(t: Column) -> Column:
        t = F.regexp_replace(t, F.lit("^  +|  +$"), F.lit(" "))

        def spans(t: Column) -> Column:
            gated = F.flatten(F.transform(F.filter(_rule_groups(), lambda g: F.rlike(t, g["keyword"])), lambda g: g["rules"]))
            looked = F.transform(gated, lambda r: F.struct(r.alias("rule"), F.regexp_replace(t, r["regex"], F.lit(f"{BEGIN}$0{END}")).alias("marked")))
            return F.flatten(F.transform(F.filter(looked, lambda x: F.length(x["marked"]) > F.length(t)), _places))

        return bind(t, lambda t: F.struct((_spaces(t) - 1).cast("long").alias("n_words"), F.when(t.rlike(GATE), spans(t)).alias("spans")))

    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), bind(clean, scan).alias("found"))
    return found.select("doc", "found.n_words", F.coalesce("found.spans", F.array()).alias("spans")).select(
        "doc",
        "n_words",
        F.filter("spans", lambda s: s["base"]).alias("phrases"),
        bind(F.col("spans"), _outermost).alias("detections"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the three license phrases, all labels and a confidence for every document."""
    found = detect(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), F.col("text"), ["doc_id"])
    labels = lambda spans: F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"])))
    starts = F.transform("phrases", lambda s: s["start"])
    return found.select(
        "doc.doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(labels(F.col("phrases")), ",").alias("base_labels"),
        F.array_join(labels(F.concat("phrases", "detections")), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("phrases", "detections"), lambda s: s["weight"])), F.lit(0.0)).alias("score"),
    )
