"""Phrases that occur more often than their parts suggest, counted over a whole corpus.

A suffix is the run of up to four words that starts at a word of a piece of
text.  Sorting pointers to suffixes word by word brings equal beginnings
together, and the size of such a partition is the count of its phrase.  Each
step abandons what is rare before it is sent:

1. Words are counted over the corpus.
2. Pairs of frequent words are counted; suffixes are cut before a rare pair.
3. The remaining suffixes go to tasks by their leading words.  Each task sorts
   its pointers with a three-way quicksort on one word after another and
   abandons partitions below the least count.

Equal words, pairs and suffixes of a task are added up before any shuffle, so
a phrase that fills the corpus still crosses it as one row a task.  What the
tasks know of frequent words and pairs is a bit table of fixed size: on very
large corpora it lets more rare suffixes through, and the counts stay exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.byte_words import RollingHash, byte_set, find_words, stretches, text_buffer
from tallystream.llm.shingles import mix
from tallystream.session import checkpoint_root

LONGEST = 4
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
SEPARATORS = BREAKS | byte_set(b" \t")
BITS = 1 << 26              # size of the table of frequent words or pairs: 8 MB
WORDS_HELD = 1 << 19        # different words that a task adds up before passing them on
SUFFIXES_HELD = 1 << 21     # pairs or suffixes likewise
SUFFIXES_SORTED = 1 << 21   # suffixes that a sorting task gets at most, on average
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For each stretch of text: its bytes, word starts, ends, keys, languages and links.

    A word's key is its hash mixed with that of its language.  A word is
    linked if it follows the one before it in the same piece.
    """
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        salts = np.array([_text_hash(name) for name in names], dtype=np.uint64)
        codes = langs.indices.to_numpy(zero_copy_only=False)
        for at, stop in stretches(data, offsets, BREAKS):
            part = data[at:stop]
            starts, ends = find_words(part, SEPARATORS, offsets[(offsets > at) & (offsets < stop)] - at)
            if not len(starts):
                continue
            text = np.searchsorted(offsets, starts + at, "right") - 1
            keys = mix(RollingHash(part).of(starts, ends) ^ salts[codes[text]])
            breaks = np.cumsum(BREAKS[part], dtype=np.int32)[starts]
            linked = np.append(False, (breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1]))
            yield part, starts, ends, keys, codes[text], names, linked


def _text_hash(text: str) -> np.uint64:
    data = np.frombuffer(text.encode() + b" ", dtype=np.uint8)
    return RollingHash(data).of(np.array([0]), np.array([len(data)]))[0]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, int] = {}
    words: dict[int, tuple[str, bytes]] = {}
    totals: dict[str, int] = {}

    def passed_on() -> pa.RecordBatch:
        rows = [(*words[k], k, n) for k, n in counts.items()] + [(lang, None, 0, n) for lang, n in totals.items()]
        counts.clear(), words.clear(), totals.clear()
        lang, word, key, n = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(word, pa.binary()).cast(pa.string()),
             pa.array(key, pa.int64()), pa.array(n, pa.int64())], names=["lang", "word", "key", "n"])

    for data, starts, ends, keys, codes, names, _ in _pieces(batches):
        found, first, n = np.unique(keys.view(np.int64), return_index=True, return_counts=True)
        text = _LOWER[data].tobytes()
        for key, at, count in zip(found.tolist(), first.tolist(), n.tolist()):
            if key in counts:
                counts[key] += count
            else:
                counts[key] = count
                words[key] = names[codes[at]], text[starts[at]:ends[at]]
        for code, count in enumerate(np.bincount(codes, minlength=len(names)).tolist()):
            totals[names[code]] = totals.get(names[code], 0) + count
        if len(counts) > WORDS_HELD:
            yield passed_on()
    yield passed_on()


def _added_up(rows: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """Equal columns of ``rows`` (one line per word position) as one row with their number ``n``."""
    table = np.concatenate(rows, axis=1) if rows else np.empty((len(names), 0), dtype=np.uint64)
    key = table[0]
    for other in table[1:]:
        key = mix(key) ^ other
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [*[pa.array(column[first].view(np.int64)) for column in table], pa.array(n, pa.int64())],
        names=[*names, "n"])


def _pair_bit(first, second):
    """The place of a pair in its bit table; the same for numpy arrays and columns."""
    if isinstance(first, Column):
        return F.shiftrightunsigned(first, 17).bitwiseXOR(second)
    return first >> np.uint64(17) ^ second


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    places = places & np.uint64(BITS - 1)
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_pairs(batches: Iterable[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for *_, keys, _, _, linked in _pieces(batches):
        known = _has(frequent, keys)
        at = np.flatnonzero(linked[1:] & known[1:] & known[:-1])
        held.append(np.stack([keys[at], keys[at + 1]]))
        size += len(at)
        if size > SUFFIXES_HELD:
            yield _added_up(held, ["w1", "w2"])
            held, size = [], 0
    yield _added_up(held, ["w1", "w2"])


def _suffixes(batches: Iterable[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes of three or four words without a rare pair; the fourth is 0 where there is none."""
    names, held, size = ["w1", "w2", "w3", "w4"], [], 0
    for *_, keys, _, _, linked in _pieces(batches):
        paired = np.zeros(len(keys) + 2, dtype=bool)
        paired[:len(keys) - 1] = linked[1:] & _has(frequent, _pair_bit(keys[:-1], keys[1:]))
        at = np.flatnonzero(paired[:-2] & paired[1:-1])
        fourth = np.where(paired[at + 2], keys[np.minimum(at + 3, len(keys) - 1)], np.uint64(0))
        held.append(np.stack([keys[at], keys[at + 1], keys[at + 2], fourth]))
        size += len(at)
        if size > SUFFIXES_HELD:
            yield _added_up(held, names)
            held, size = [], 0
    yield _added_up(held, names)


def frequent_beginnings(words: np.ndarray, counts: np.ndarray, least: int,
                        shortest: int = 1) -> Iterator[tuple[int, int, int]]:
    """Beginnings of suffixes that occur ``least`` times: length, a pointer to one, count.

    ``words`` holds one line per word position and one column per suffix,
    ``counts`` how often each suffix occurs.  Pointers are partitioned around a
    pivot word into lower, equal and higher ones; the equal ones go on with
    their next word.  A partition below ``least`` is abandoned.
    """
    waiting = [(np.arange(len(counts)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if counts[pointers].sum() < least:
            continue
        keys = words[depth][pointers]
        pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
        lower, higher = keys < pivot, keys > pivot
        waiting += [(pointers[lower], depth), (pointers[higher], depth)]
        equal = pointers[~(lower | higher)]
        total = int(counts[equal].sum())
        if pivot and total >= least:
            if depth + 1 >= shortest:
                yield depth + 1, int(equal[0]), total
            if depth + 1 < len(words):
                waiting.append((equal, depth + 1))


def _sort_suffixes(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    found = []
    if table is not None and table.num_rows:
        words = np.stack([table[f"w{i}"].to_numpy().view(np.uint64) for i in range(1, LONGEST + 1)])
        found = [(words[:length, at].view(np.int64).tolist(), total) for length, at, total in
                 frequent_beginnings(words, table["n"].to_numpy(), least, shortest=3)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([w for w, _ in found], pa.list_(pa.int64())), pa.array([n for _, n in found], pa.int64())],
        names=["words", "f"])


def _bit_table(spark: SparkSession, places: DataFrame):
    """Broadcast bits that are set at the ``place`` of each row; at most ``BITS`` / 64 rows reach the driver."""
    bit = F.col("place").bitwiseAND(F.lit(BITS - 1))
    rows = places.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, int(place & 63))").alias("bit"))
    found = rows.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, dtype=np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(bits)


def _frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Words (``lang``, ``word``, ``key``, ``n``; without a word: the total) and phrases (``words``, ``f``)."""
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases/{uuid.uuid4().hex}"

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def per_task(run: Callable, frequent) -> Callable:
        return lambda batches: run(batches, frequent.value)

    words = written(docs.mapInArrow(_count_words, "lang string, word string, key bigint, n bigint")
                    .groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
                    .where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    known = _bit_table(spark, words.where("word is not null").select(F.col("key").alias("place")))
    pairs = written(docs.mapInArrow(per_task(_count_pairs, known), "w1 bigint, w2 bigint, n bigint")
                    .groupBy("w1", "w2").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "pairs")
    known = _bit_table(spark, pairs.select(_pair_bit(F.col("w1"), F.col("w2")).alias("place")))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, 1 + total // SUFFIXES_SORTED)
    longer = written(
        docs.mapInArrow(per_task(_suffixes, known), "w1 bigint, w2 bigint, w3 bigint, w4 bigint, n bigint")
        .repartition(tasks, "w1", "w2", "w3")
        .mapInArrow(lambda batches: _sort_suffixes(batches, least), "words array<bigint>, f bigint"), "longer")
    return words, longer.unionByName(pairs.select(F.array("w1", "w2").alias("words"), F.col("n").alias("f")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, lang_column: str = "lang",
                 text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how strongly their parts attract.

    Texts are split at ``.,;:!?`` and line ends into pieces, and those at
    spaces and tabs into words; A-Z are lower-cased.  A candidate occurs
    ``a >= least`` times.  Cut in two, its parts occur ``l`` and ``r`` times,
    and its score is 2,000,000 * a / (l + r), rounded down, at the cut where
    that is lowest (the first such cut).  Candidates inside a longer one with
    80 % of their count or more are left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.  A null language is ``und``, a
    null text is empty, and repeated rows count each time.  Words are known by
    64-bit hashes.
    """
    rows = docs.select(F.coalesce(F.col(f"`{lang_column}`"), F.lit("und")).alias("lang"),
                       F.col(f"`{text_column}`").alias("text"))
    words, phrases = _frequent_phrases(rows, least)
    known = phrases.unionByName(words.where("word is not null").select(
        F.array("key").alias("words"), F.col("n").alias("f")))

    def part(name: str) -> DataFrame:
        return known.select(F.col("words").alias(f"{name}_words"), F.col("f").alias(name))

    cuts = phrases.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = (cuts.withColumn("l_words", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("r_words", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
            .join(part("l"), "l_words").join(part("r"), "r_words"))
    score = F.expr("(cast(a as decimal(38, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> "
                   "transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    longer = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "f")
    longer = longer.groupBy("words").agg(F.max("f").alias("longer"))
    kept = scored.join(longer, "words", "left").where(
        F.expr("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80"))

    spelled = (kept.select("*", F.posexplode("words").alias("at", "key"))
               .join(words.where("word is not null").select("key", "lang", "word"), "key")
               .groupBy("words", "a", "cut", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (spelled.select("lang", "a", "cut.*", F.array_join("spelled.word", " ").alias("phrase"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    totals = words.where("word is null").select("lang", "n")  # one row per language
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
