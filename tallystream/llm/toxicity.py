"""Toxic texts, found by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of vectors for its hash and those of its first
letters, so words unknown to the training texts are recognised by their stem.
Filters one, two and three words wide slide over the whole text, the highest
response of each is kept, and a logistic layer weighs them.  All labelled texts
are learned from.  In each round every task goes once through its share of four
fifths of them, from common weights, and what the tasks changed is averaged.  The
other fifth turns responses into probabilities and gives each language a threshold.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.byte_words import RollingHash, byte_set, find_words, stretches, text_buffer
from tallystream.session import checkpoint_root, finished_shuffles_removed

SHARE_ROWS = 12_000         # labelled texts that one task learns from in a round, on average
SHARE_BYTES = 48 << 20      # and their length together
FAN_IN = 16                 # changes of so many tasks are added up at once
BINS = 32                   # responses are counted in steps of 1 / BINS
HELD_BACK = 5               # one text in so many serves for probabilities and thresholds
STEMS = (4, 5, 6, 7)        # bytes of a word that have a vector of their own
BUCKETS = 1 << 15
SIZE, FILTERS, WIDTHS = 12, 12, (1, 2, 3)
ROUNDS, BATCH, RATE = 6, 48, 0.08  # half the rounds do when several tasks learn
SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_PAD = max(WIDTHS) - 1


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the rows of its vectors, and the number of words of each text.  Row 0 is no vector."""
    starts, ends = find_words(data, SEPARATORS, offsets[1:-1])
    sums, columns = RollingHash(data), []
    for length in (None, *STEMS):
        stop = ends if length is None else np.minimum(ends, starts + length)
        row = 1 + (sums.of(starts, stop) % np.uint64(BUCKETS - 1)).astype(np.int32)
        columns.append(row if length is None else np.where(stop < ends, row, 0))
    return np.stack(columns, 1), np.diff(np.searchsorted(starts, offsets))


class Network:
    """The weights: vectors, filters (by width and place), their offsets, and the last layer."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        rng = np.random.default_rng(7)
        self.w = weights or {
            "vectors": rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
            "filters": rng.normal(0, 0.3, (sum(WIDTHS), SIZE, FILTERS)).astype(np.float32),
            "offsets": np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
            "last": np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32),
            "scale": np.array([-2.0, 1.0, 0.0])}  # offset of the last layer; slope and offset of the calibration
        self.w["vectors"][0] = 0

    def responses(self, rows: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """Each width's filter responses at every word of ``padded`` rows; none to padding at ``ends``."""
        words = self.w["vectors"][rows[:, 0]]
        for column in rows.T[1:]:
            words += self.w["vectors"][column]
        blank, first = (ends[:, None] + np.arange(_PAD)).ravel(), 0
        for width in WIDTHS:
            out = words[:len(words) - _PAD] @ self.w["filters"][first]
            for place in range(1, width):
                out += words[place:len(words) - _PAD + place] @ self.w["filters"][first + place]
            out[blank] = 0  # else the next text's first words would count
            yield out
            first += width

    def logits(self, highest: np.ndarray) -> np.ndarray:
        """What the last layer makes of each text's highest responses."""
        return np.maximum(highest + self.w["offsets"], 0) @ self.w["last"] + self.w["scale"][0]

    def scores(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits * self.w["scale"][1] + self.w["scale"][2], -30, 30)))


def padded(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows with ``_PAD`` empty words after each text and at the end, and where each text starts."""
    text = np.repeat(np.arange(len(counts)), counts)
    out = np.zeros((len(rows) + _PAD * len(counts) + _PAD, rows.shape[1]), dtype=rows.dtype)
    out[np.arange(len(rows)) + _PAD * text] = rows
    return out, np.cumsum(counts + _PAD) - counts - _PAD


def pooled(network: Network, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each filter's highest response in each text; a text's padding counts as words without meaning."""
    rows, starts = padded(rows, counts)
    return np.concatenate([np.maximum.reduceat(out, starts) for out in network.responses(rows, starts + counts)], 1)


def strongest(network: Network, column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's highest response in each text, and for each width the rows of the words it responds to."""
    highest = np.zeros((len(column), len(WIDTHS) * FILTERS), dtype=np.float32)
    windows = [np.zeros((len(column), FILTERS, width, 1 + len(STEMS)), dtype=np.int32) for width in WIDTHS]
    for first, rows, counts in _rows_of(column):
        rows, starts = padded(rows, counts)
        ends = starts + counts + _PAD
        texts = slice(first, first + len(counts))
        for k, out in enumerate(network.responses(rows, starts + counts)):
            place = np.stack([out[s:e].argmax(0) + s for s, e in zip(starts, ends)])
            found, best = np.take_along_axis(out, place, 0), highest[texts, k * FILTERS:(k + 1) * FILTERS]
            higher = found > best
            best[higher] = found[higher]
            windows[k][texts][higher] = rows[place[higher][:, None] + np.arange(WIDTHS[k])]
    return highest, windows


class Training:
    """A network that learns, with the squared gradients that slow its steps down."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, square: dict[str, np.ndarray] | None = None):
        self.network = Network(weights)
        self.square = square or {k: np.full_like(v, 1e-4) for k, v in self.network.w.items()}

    def copy(self) -> Training:
        return Training(*({k: v.copy() for k, v in part.items()} for part in (self.network.w, self.square)))

    def _step(self, name: str, gradient: np.ndarray, at=slice(None)) -> None:
        square = self.square[name][at] + gradient ** 2
        self.square[name][at] = square
        self.network.w[name][at] -= RATE * gradient / np.sqrt(square)

    def learn(self, texts: pa.Array, labels: np.ndarray) -> None:
        """One step towards the labels of a few texts."""
        w = self.network.w
        highest, windows = strongest(self.network, texts)
        hidden = np.maximum(highest + w["offsets"], 0)
        score = 1 / (1 + np.exp(-np.clip(hidden @ w["last"] + w["scale"][0], -30, 30)))
        error = ((score - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * w["last"] * (hidden > 0)
        words, vectors, first = [], [], 0
        filters = np.zeros_like(w["filters"])
        for k, width in enumerate(WIDTHS):
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            for place in range(width):
                rows = windows[k][:, :, place]  # text, filter, vectors of the word
                filters[first + place] = np.einsum("tf,tfs->sf", part, w["vectors"][rows].sum(2))
                words.append(rows.reshape(-1, rows.shape[2]))
                vectors.append((part[:, :, None] * w["filters"][first + place].T).reshape(-1, SIZE))
            first += width
        touched = np.concatenate(words).ravel()
        order = np.argsort(touched, kind="stable")
        row, starts = np.unique(touched[order], return_index=True)
        total = np.add.reduceat(np.concatenate(vectors)[order // (1 + len(STEMS))], starts)
        self._step("last", hidden.T @ error)
        self._step("offsets", back.sum(0))
        self._step("filters", filters)
        self._step("vectors", total[row > 0], row[row > 0])
        self._step("scale", np.array([error.sum(), 0, 0]))

    def changes(self, before: Training, texts: int) -> np.ndarray:
        """What has changed since ``before``, times ``texts``, then how many texts changed each vector and the rest."""
        parts = [(now[k] - old[k]).ravel() * texts for now, old in
                 ((self.network.w, before.network.w), (self.square, before.square)) for k in sorted(now)]
        moved = (self.square["vectors"] != before.square["vectors"]).any(axis=1) * texts
        return np.concatenate([*parts, moved, [texts]]).astype(np.float32)

    def apply(self, total: np.ndarray) -> None:
        """Add the mean of several tasks' changes; for a word's vector, of the tasks that changed it."""
        moved, texts, at = np.maximum(total[-1 - BUCKETS:-1, None], 1), total[-1], 0
        for part in (self.network.w, self.square):
            for k in sorted(part):
                change = total[at:at + part[k].size].reshape(part[k].shape)
                part[k] += change / (moved if k == "vectors" else texts)
                at += part[k].size


def calibrate(network: Network, logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
    """Choose slope and offset so that scores are the share of toxic texts (logistic regression)."""
    center = np.average(logits, weights=weights)
    spread = np.sqrt(np.average((logits - center) ** 2, weights=weights)) + 1e-6
    x = np.stack([(logits - center) / spread, np.ones(len(logits))], 1)
    # Labels are drawn in a little, so that a clean split doesn't give an endless slope.
    positive, negative = (weights[labels == k].sum() for k in (1, 0))
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(hessian, x.T @ (weights * (target - p)) - 1e-3 * beta), -2, 2)
    slope = max(beta[0], 1e-3) / spread
    network.w["scale"][1:] = slope, beta[1] - slope * center


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the highest F1, halfway to the next lower score."""
    order = np.argsort(-scores)
    scores, right = scores[order], (labels * weights)[order]
    f1 = 2 * np.cumsum(right) / (np.cumsum(weights[order]) + right.sum())
    f1[:-1][scores[1:] == scores[:-1]] = 0
    best = int(f1.argmax())
    return float((scores[best] + (scores[best + 1] if best + 1 < len(scores) else 0)) / 2)


def _rows_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word rows and counts of stretches of texts; a count covers the part of its text in the stretch."""
    data, offsets = text_buffer(column)
    for at, stop in stretches(data, offsets, SEPARATORS):
        first = int(np.searchsorted(offsets, at, "right")) - 1
        last = int(np.searchsorted(offsets, stop, "left"))
        inner = np.clip(offsets[first:last + 1], at, stop) - at
        yield first, *word_features(data[at:stop], inner)


def _learn(batches: Iterable[pa.RecordBatch], start: Training, seed: int) -> Iterator[pa.RecordBatch]:
    """Go once through a task's texts; returns what that changes."""
    training, rng, texts = start.copy(), np.random.default_rng(seed), 0
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for part in np.array_split(rng.permutation(len(batch)), max(1, len(batch) // BATCH)):
            if len(part):
                training.learn(batch.column("text").take(pa.array(part)), labels[part])
        texts += len(batch)
    if texts:
        yield _binary(training.changes(start, texts))


def _binary(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([numbers.tobytes()], pa.binary())], names=["changes"])


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for changes in batch.column(0):
            numbers = np.frombuffer(changes.as_buffer(), dtype=np.float32)
            total = numbers.copy() if total is None else total + numbers
    if total is not None:
        yield _binary(total)


def _respond(batches: Iterable[pa.RecordBatch], network: Network) -> Iterator[pa.RecordBatch]:
    """The response to each text, in steps of 1 / BINS."""
    for batch in batches:
        steps = np.rint(network.logits(_highest(network, batch.column("text"))) * BINS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("label"), pa.array(steps)],
                                         names=["lang", "label", "step"])


def _set_limits(network: Network, held: DataFrame) -> dict[str, float]:
    """Calibrate the network by all texts held back; returns the threshold of each language.

    Only counts reach the driver, one per step, label and language with enough toxic texts.
    """
    shared = held.sparkSession.sparkContext.broadcast(network)
    counts = (held.select("text", "lang", "label")
              .mapInArrow(lambda batches: _respond(batches, shared.value), "lang string, label int, step long")
              .groupBy("lang", "label", "step").agg(F.count(F.lit(1)).alias("n")).checkpoint())

    def columns(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([r.step for r in rows]) / BINS, np.array([r.label for r in rows]),
                np.array([r.n for r in rows], dtype=np.float64))

    logits, labels, n = columns(counts.groupBy("label", "step").agg(F.sum("n").alias("n")).orderBy("label", "step")
                                .collect())
    calibrate(network, logits, labels, n)
    limits = {"": best_threshold(network.scores(logits), labels, n)}  # for all other languages
    known = counts.where("label = 1 and lang <> ''").groupBy("lang").agg(F.sum("n").alias("toxic")).where("toxic >= 20")
    rows: dict[str, list] = {}
    for row in counts.join(known, "lang", "left_semi").orderBy("lang", "label", "step").collect():
        rows.setdefault(row.lang, []).append(row)
    for lang, found in rows.items():
        logits, labels, n = columns(found)
        limits[lang] = best_threshold(network.scores(logits), labels, n)
    return limits


def fit(labelled: DataFrame) -> bytes:
    """Learn from rows of ``text``, ``label`` (1 is toxic) and ``lang``; returns the model, about 2 MB.

    Every row with a text and a label of 0 or 1 is used.  They are written
    once below ``spark.checkpoint.dir``, as each round reads them.  ``lang``
    serves only to choose thresholds.  If all labels are alike, the model is
    empty.
    """
    spark = labelled.sparkSession
    folder = f"{checkpoint_root(spark)}/toxicity/{uuid.uuid4().hex}"
    with finished_shuffles_removed(spark):
        (labelled.select("text", F.col("label").cast("int").alias("label"), F.col("lang").cast("string").alias("lang"))
         .where("label in (0, 1) and length(text) > 0").write.option("compression", "zstd").parquet(folder))
        rows = spark.read.parquet(folder)
        held: Column = F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0
        sizes = rows.groupBy(held.alias("held"), "label").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()
        if len({r.label for r in sizes}) < 2:
            return b""  # nothing to tell apart
        # A few texts may leave one side without a label; then all serve for both.
        learned, judged = (rows.where(~held), rows.where(held)) if len(sizes) == 4 else (rows, rows)
        shares = 1 + max(sum(r.n for r in sizes) // SHARE_ROWS, sum(r.bytes for r in sizes) // SHARE_BYTES)
        training = Training()
        for number in range(ROUNDS if shares == 1 else ROUNDS // 2):
            training.apply(_changes(learned.select("text", "label").coalesce(shares), training, number, shares))
    limits = _set_limits(training.network, judged)
    out = io.BytesIO()
    np.savez(out, **training.network.w, names=np.array(list(limits)), limits=np.array(list(limits.values())))
    return out.getvalue()


def _changes(rows: DataFrame, training: Training, number: int, shares: int) -> np.ndarray:
    """The sum of all tasks' changes in one round, added up in a tree."""
    shared = rows.sparkSession.sparkContext.broadcast(training)
    parts = rows.mapInArrow(lambda batches: _learn(batches, shared.value, number), "changes binary")
    while shares > 1:
        shares = -(-shares // FAN_IN)
        parts = parts.repartition(shares).mapInArrow(_add, "changes binary")
    return np.frombuffer(parts.first().changes, dtype=np.float32)


@lru_cache(maxsize=1)
def _load(model: bytes) -> tuple[Network, dict[str, float]]:
    with np.load(io.BytesIO(model)) as found:
        weights = {k: found[k] for k in found.files}
    return Network(weights), dict(zip(weights.pop("names").tolist(), weights.pop("limits").tolist()))


def _highest(network: Network, column: pa.Array) -> np.ndarray:
    """Each filter's highest response in each whole text."""
    nothing = np.zeros((0, 1 + len(STEMS)), dtype=np.int32)
    highest = np.repeat(pooled(network, nothing, np.zeros(1, dtype=np.int64)), len(column), axis=0)
    for first, rows, counts in _rows_of(column):
        part = highest[first:first + len(counts)]
        np.maximum(part, pooled(network, rows, counts), out=part)
    return highest


def _score(batches: Iterable[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    network, limits = _load(model)
    for batch in batches:
        scores = network.scores(network.logits(_highest(network, batch.column("text")))).astype(np.float64)
        limit = [limits.get(lang, limits[""]) for lang in batch.column("lang").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(scores), pa.array(scores >= limit)],
            names=["id", "score", "toxic"])


def score_toxicity(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text",
                   lang_column: str = "lang") -> DataFrame:
    """The probability that each whole text is toxic, and whether that passes its language's threshold.

    Returns one row per row of ``docs``: the id column, ``score`` and
    ``toxic``.  Only the text decides the score, so equal texts have equal
    ones; a null text counts as empty, and both have the score of a text
    without words.  Languages that ``fit`` saw too little of share one
    threshold.  With an empty model all scores are 0.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                       F.col(f"`{lang_column}`").cast("string").alias("lang"))
    if not model:
        return rows.select(F.col("id").alias(id_column), F.lit(0.0).alias("score"), F.lit(False).alias("toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _score(batches, shared.value), f"id {kind}, score double, toxic boolean"
                           ).withColumnRenamed("id", id_column)
