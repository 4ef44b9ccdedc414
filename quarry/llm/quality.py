"""Quality rules for documents, judged one by one and by host.

Every document is measured with DataFrame functions only. Rule failures are
added up by host, each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, and hosts that still fail too often lose
all their documents. A host with few documents is thus not condemned by them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import session
from quarry.llm.shared import WORD, bind, words
from quarry.sources.tables import read_table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
HOST_LIMIT = 0.5
SYMBOLS = r"[#*$%&|<>]"


def _covered(at: Column) -> Column:
    """Words covered by windows that start at the sorted positions ``at``."""
    return F.aggregate(
        at,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, p: F.struct((p + WINDOW).alias("end"), (a["total"] + p + WINDOW - F.greatest(a["end"], p)).alias("total")),
        lambda a: a["total"],
    )


def _window_hashes(words_: Column) -> Column:
    """A hash of each run of eight words, from the hashes of pairs and of fours."""

    def joined(hashes: Column, step: int) -> Column:
        return bind(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes = joined(joined(joined(F.transform(words_, lambda w: F.xxhash64(w)), 1), 2), 4)
    return F.slice(hashes, 1, F.greatest(F.size(words_) - WINDOW + 1, F.lit(0)))


def _repeated_starts(words_: Column) -> Column:
    """Sorted starts of the windows of words that occur more than once."""
    spell = lambda i: F.struct(F.array_join(F.slice(words_, i + 1, WINDOW), " ").alias("w"), i.alias("at"))

    def starts(s: Column) -> Column:
        same = lambda x, j: x["w"].eqNullSafe(F.get(s, j)["w"])
        return F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    return F.sort_array(bind(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words_) - WINDOW), spell)), starts))


def repeat_words(words_: Column) -> Column:
    """Words in windows found twice or more in the text.

    Windows are compared by hash first; only texts in which two hashes agree have
    the windows themselves compared.
    """
    suspect = bind(_window_hashes(words_), lambda h: F.size(F.array_distinct(h)) < F.size(h))
    return F.when(suspect, _covered(_repeated_starts(words_))).otherwise(0)


def measure(docs: DataFrame, text: Column, host: Column, carry: list[str]) -> DataFrame:
    """One row per document: ``doc`` (the columns to carry along, whatever their names), ``host`` and the measures.

    A null text has no words.
    """
    text = F.coalesce(text, F.lit(""))
    by_word = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = bind(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
        host.alias("host"),
        by_word.alias("by_word"),
        by_line.alias("by_line"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    return rows.select("doc", "host", "by_word.*", "by_line.*", "n_symbols")


def rule_failures() -> dict[str, Column]:
    """Conditions under which a document fails, by rule name."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repeats": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("word_chars"),
        "lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
    }


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, and for each rule the shrunk failure rate, by host.

    The prior of a rule is the beta distribution whose mean and variance are
    those of the hosts' own rates; three numbers a rule go through the driver.
    """
    rules = rule_failures()
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c.cast("long")).alias(r) for r, c in rules.items()])
    moments = hosts.agg(
        F.sum("n").alias("n"), *[F.sum(r).alias(r) for r in rules], *[F.var_pop(F.col(r) / F.col("n")).alias(f"var_{r}") for r in rules]
    ).first()
    shrunk = []
    for r in rules:
        mean = (moments[r] or 0) / max(1, moments["n"] or 0)
        spread = moments[f"var_{r}"] or 0.0
        strength = min(1000.0, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 0 else 1000.0
        shrunk.append(((F.col(r) + mean * strength) / (F.col("n") + strength)).alias(r))
    return hosts.select("host", F.col("n").alias("host_docs"), *shrunk)


def judge(docs: DataFrame, text: Column, host: Column, carry: list[str]) -> DataFrame:
    """The measures with ``base_failed``, ``host_rate`` (worst rule) and ``kept`` for every document.

    Repeated rows are judged like any others; documents without a host form one
    host. An empty table gives an empty result.
    """
    session.checkpoint_root(docs.sparkSession)
    measured = measure(docs, text, host, carry).checkpoint()
    rates = host_rates(measured)
    rates = rates.select(F.col("host").alias("judged"), F.greatest(*[F.col(r) for r in rule_failures()]).alias("host_rate"))
    rules = rule_failures()
    failed = rules["short"] | rules["repeats"]
    return (
        measured.join(rates, F.col("host").eqNullSafe(F.col("judged")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("host_rate") <= HOST_LIMIT))
        .drop("judged")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, its source taken as the host."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    judged = judge(docs, F.col("text"), F.col("source"), ["doc_id"])
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    judged = judge(docs, F.col("text"), F.col("source"), docs.columns)
    return judged.where("kept").select("doc.*")
