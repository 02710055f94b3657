"""Document fingerprints from closed syncmers over words.

A text is read as its sequence of words (separated by ASCII white space); a
word of over ``LONGEST`` characters, as in scripts without blanks, is read as
its characters, each a word of its own.  Of all runs of ``K`` words, those are kept whose smallest inner run of ``S``
words, by hash, is the first or the last one.  Whether a run is kept depends
on its own words only, so an edit elsewhere in the text never changes it: the
kept runs are anchors at which two versions of a text can be aligned.

Everything is a projection of built-in functions; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 8
S = 2
LONGEST = 32
SPACES = "\t\n\x0b\f\r"  # each separates words, as a blank does


def words_of(text: Column) -> Column:
    """The text's words in order; none for a null or blank text."""
    spaced = F.coalesce(text, F.lit(""))
    for space in SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    parts = F.split(spaced, " ")
    gaps = (spaced == "") | spaced.contains("  ") | spaced.startswith(" ") | spaced.endswith(" ")
    return F.when(gaps, F.array_remove(parts, "")).otherwise(parts)


def cut_long(words: Column) -> Column:
    """Each word of over ``LONGEST`` characters replaced by its characters."""
    def pieces(w: Column) -> Column:
        return F.when(F.length(w) > LONGEST, F.regexp_extract_all(w, F.lit("(?s)."), F.lit(0))).otherwise(F.array(w))
    return F.when(F.exists(words, lambda w: F.length(w) > LONGEST), F.flatten(F.transform(words, pieces))).otherwise(words)


def add_anchors(docs: DataFrame, text: str, name: str = "anchors") -> DataFrame:
    """Add the text's anchors: an array of ``(position, code)`` in text order.

    ``position`` counts words from 0 and ``code`` is a hash of the ``K`` words
    that start there.  A text of which no run is kept, as all of fewer than
    ``K`` words, has one anchor for the whole of it; a null or blank text has
    none.
    """
    words, inner = f"__{name}_words", f"__{name}_inner"
    last = K - S

    def closed(h: Column, i: Column) -> Column:
        run = [F.get(F.col(inner), i + j) for j in range(1, last)]
        end = F.get(F.col(inner), i + last)
        middle = F.least(*run)
        return (i <= F.size(inner) - K) & (F.least(h, end) <= middle)

    def anchor(pair: Column) -> Column:
        i = pair["position"]
        spaced = [F.get(F.col(inner), i + j) for j in range(0, last + 1, S)]
        return F.struct(i.alias("position"), F.hash(*spaced).alias("code"))

    hashed = (
        docs.withColumn(words, words_of(F.col(f"`{text}`"))).withColumn(words, cut_long(F.col(words)))
        .withColumn(inner, F.transform(words, lambda w, i: F.xxhash64(w, F.get(F.col(words), i + 1)))))
    picked = F.filter(
        F.transform(inner, lambda h, i: F.when(closed(h, i), F.struct(i.alias("position")))),
        lambda x: x.isNotNull())
    whole = F.array(F.struct(F.lit(0).alias("position"),
                             F.hash(F.concat_ws(" ", words)).alias("code")))
    return hashed.withColumn(name, F.transform(picked, anchor)).withColumn(
        name, F.when((F.size(name) == 0) & (F.size(words) > 0), whole).otherwise(F.col(name))).drop(words, inner)


def fingerprint(codes: Column) -> Column:
    """An array of anchor codes as text: 8 hexadecimal digits each, in text order."""
    digits = F.transform(codes, lambda c: F.right(F.hex(c.cast("long") + F.lit(1 << 32)), F.lit(8)))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors as a part of all anchors of two texts, from 0 to 1.

    ``a`` and ``b`` are the codes of the anchors, which count once each,
    wherever they lie.  Two texts without anchors
    are alike (1.0).
    """
    left, right = F.array_distinct(a), F.array_distinct(b)
    shared = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - shared
    return F.when(union == 0, F.lit(1.0)).otherwise(shared / union)


def shared_positions(a: Column, b: Column) -> Column:
    """For each anchor of ``a`` that ``b`` has too: its position in both texts.

    Where ``b`` repeats an anchor, its first position counts.
    """
    codes = b["code"]
    return F.filter(
        F.transform(a, lambda x: F.struct(
            x["position"].alias("left"),
            F.get(b["position"], (F.array_position(codes, x["code"]) - 1).cast("int")).alias("right"))),
        lambda x: x["right"].isNotNull())
