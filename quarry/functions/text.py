"""Tokenizers as native array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed from the search index (a fixed list of 33).
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it", "no", "not",
    "of", "on", "or", "such", "that", "the", "their", "then", "there", "these", "they", "this", "to", "was",
    "will", "with",
]

# A search token: a run of letters and digits other than Han, or one Han character.
WORD_OR_HAN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+|\p{IsHan}"
# Runs for bigram analysis: a run of non-Han letters and digits, or a run of Han characters.
WORD_OR_HAN_RUN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+|\p{IsHan}+"
HAN_RUN = r"^\p{IsHan}+$"


def java_split_words(line: Column) -> Column:
    """Split on single spaces after right-trimming spaces; '' gives [''], all spaces give []."""
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased tokens split on runs of white space, empty tokens dropped."""
    return F.filter(F.split(F.lower(text), r"\s+", -1), lambda t: t != "")


def drop_stop_words(tokens: Column, stop: list[str] = STOP_WORDS) -> Column:
    stops = F.array(*[F.lit(w) for w in stop])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))


def ascii_word_tokens(text: Column) -> Column:
    """Lower-cased pieces between characters that are not ASCII letters, digits or underscore."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9_]+", -1), lambda t: t != "")


def search_tokens(text: Column) -> Column:
    """Lower-cased search tokens in order (stop words still present, so positions count them)."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_OR_HAN), 0), lambda t: F.lower(t))


def han_bigrams(run: Column) -> Column:
    """Overlapping two-character pairs of a Han run; the run itself when it has one character."""
    n = F.length(run)
    return F.when(n < 2, F.array(run)).otherwise(
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(run, i, 2))
    )


def cjk_tokens(text: Column, stop: list[str] = STOP_WORDS) -> Column:
    """Han runs as overlapping bigrams; other runs lower-cased words without stop words."""
    stops = F.array(*[F.lit(w) for w in stop])
    runs = F.regexp_extract_all(text, F.lit(WORD_OR_HAN_RUN), 0)
    per_run = F.transform(
        runs,
        lambda r: F.when(r.rlike(HAN_RUN), han_bigrams(r)).otherwise(
            F.filter(F.array(F.lower(r)), lambda w: ~F.array_contains(stops, w))
        ),
    )
    return F.flatten(per_run)


def pairs_regex(pairs: list[str]) -> str:
    """Alternation of two-character words grouped by first character, tried before single characters."""
    by_first: dict[str, list[str]] = {}
    for p in sorted(pairs):
        by_first.setdefault(p[0], []).append(p[1])
    parts = []
    for first, seconds in by_first.items():
        seconds = sorted(set(seconds))
        tail = seconds[0] if len(seconds) == 1 else "[" + "".join(seconds) + "]"
        parts.append(first + tail)
    return "|".join(parts)


def dictionary_tokens(text: Column, pairs: list[str], stop_chars: list[str]) -> Column:
    """Longest match from the left: a dictionary pair where one starts, else one Han character."""
    alt = pairs_regex(pairs)
    pattern = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+|" + (alt + "|" if alt else "") + r"\p{IsHan}"
    stops = F.array(*[F.lit(c) for c in stop_chars]) if stop_chars else F.array().cast("array<string>")
    toks = F.regexp_extract_all(text, F.lit(pattern), 0)
    toks = F.transform(toks, lambda t: F.when(t.rlike(HAN_RUN), t).otherwise(F.lower(t)))
    return F.filter(toks, lambda t: ~F.array_contains(stops, t))
