"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of the text and the range it must lie in.  The
measures (lengths, symbols, stop words, repeated lines and words) and all
comparisons are built-in functions over one row, so the rules run inside the
scan, without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.syncmers import words_of

# Common function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": ["the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "it", "for", "was", "on", "are"],
    "de": ["der", "die", "das", "und", "in", "zu", "den", "ist", "nicht", "von", "mit", "sich", "auf", "ein"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "en", "que", "qui", "dans", "pour", "du", "est"],
    "es": ["el", "la", "los", "las", "de", "que", "y", "en", "un", "una", "con", "por", "para", "del", "se"],
}


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    known_language: bool = False  # only for texts in a language with a stop-word list


RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "repeated_word_share", high=0.5),
    Rule("word_length", "mean_word_chars", low=2, high=14),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("repeated_lines", "repeated_line_share", high=0.5),
    Rule("few_stop_words", "n_stop_words", low=2, known_language=True),
)


def _repeated_starts(codes: str) -> Column:
    """Sorted positions of the codes that occur twice or more.

    Sorting (code, position) pairs puts equal codes side by side; texts
    without a repeated code, most of them, skip the sort.
    """
    code = F.col(codes)
    pairs = F.sort_array(F.transform(code, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(code)) == F.size(code),
                  F.array().cast("array<struct<h: bigint, i: int>>")).otherwise(pairs)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text; a null text counts as empty.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line), ``n_repeat_words`` (words in three-word runs found twice or
    more), ``n_stop_words`` (different stop words) and the ratios the rules
    use.  Existing columns of these names are replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    stops = sorted({w for ws in STOP_WORDS.values() for w in ws})
    out = docs.withColumn("__words", words_of(whole))
    words = F.col("__words")
    out = out.withColumn("__windows", F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - 2, F.lit(0))))
    out = out.withColumn("__sorted", _repeated_starts("__windows")).withColumn(
        "__lines", F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    pairs = F.col("__sorted")
    out = out.withColumn("__at", F.sort_array(F.filter(
        pairs, lambda x, i: (x["h"] == F.get(pairs, i + 1)["h"])
        | (x["h"] == F.get(pairs, i - 1)["h"]))["i"]))
    out = out.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        # A repeated window covers the words up to the next one, three at most.
        "n_repeat_words": F.aggregate(
            F.transform("__at", lambda x, i: F.least(
                F.lit(3), F.coalesce(F.get(F.col("__at"), i + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x).cast("long"),
        "n_stop_words": F.size(F.array_intersect(
            "__words", F.array(*[F.lit(w) for w in stops]))).cast("long"),
    }).drop("__words", "__windows", "__sorted", "__at", "__lines")
    per = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return out.withColumns({
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
    })


def failed_rules(rules: Sequence[Rule] = RULES, lang: Column | None = None) -> Column:
    """The names of the rules a measured text breaks.

    ``lang`` is the text's language code; without one (or for a language
    without a stop-word list) the rules for known languages are skipped.
    """
    known = F.coalesce(lang.isin(*STOP_WORDS), F.lit(False)) if lang is not None else F.lit(False)
    checks = []
    for rule in rules:
        value = F.col(rule.measure)
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken & known if rule.known_language else broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def apply_rules(docs: DataFrame, text: str = "text", lang: str | None = "lang",
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with its measures, ``failed_rules`` and ``kept``."""
    language = F.col(f"`{lang}`") if lang and lang in docs.columns else None
    return (measure_texts(docs, text).withColumn("failed_rules", failed_rules(rules, language))
            .withColumn("kept", F.size("failed_rules") == 0))
