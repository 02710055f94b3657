"""Token counts of byte-level BPE vocabularies by merging whole arrays at once.

The distinct pre-tokens of a batch lie side by side in one flat array of
symbols.  Every round looks up the rank of each neighbouring pair, takes each
pre-token's lowest rank and merges that pair in all pre-tokens simultaneously.
A pre-token without a mergeable pair is finished, and its surviving symbols
are its tokens.  Only counts are needed, so no token text is ever built.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split of byte-level BPE vocabularies into pre-tokens, and the same for ASCII texts.
PRE_TOKENS = regex.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
ASCII_PRE_TOKENS = re.compile(
    r" ?[A-Za-z]++|'(?:s|t|re|ve|m|ll|d)| ?[0-9]++| ?[^\sA-Za-z0-9]++|\s+(?!\S)|\s+", re.ASCII)
BATCH_CHARS = 1 << 20
CACHE_SIZE = 1 << 19  # pre-tokens remembered by a Python worker before it starts afresh
LONG_WORD = 1 << 10   # bytes from which a pre-token is merged by itself
_NO_RANK = np.int64(1 << 40)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairMerger:
    """The merge table of a ``tokenizers`` JSON file, as sorted arrays."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level BPE without a prefix space is supported")
        vocab = model["vocab"]
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in byte_symbols().items():
            self.byte_ids[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.results = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.merged = self.results.tolist()
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    @cached_property
    def by_pair(self) -> dict[int, int]:
        """The rank of each pair, for single lookups."""
        return dict(zip(self.keys.tolist(), self.order.tolist()))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << np.int64(32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], _NO_RANK)

    def count_long(self, word: bytes) -> int:
        """The number of tokens of one long pre-token.

        It has few equal lowest pairs, so after each merge only the pairs
        beside it are looked up again; a heap holds the others.
        """
        symbols = self.byte_ids[np.frombuffer(word, dtype=np.uint8)]
        ranks = self.ranks(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks < _NO_RANK)
        heap = list(zip(ranks[at].tolist(), at.tolist()))
        heapq.heapify(heap)
        left, symbols = len(symbols), symbols.tolist()
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        current = ranks.tolist()  # the rank of the pair that starts at each symbol
        while heap:
            rank, i = heapq.heappop(heap)
            if current[i] != rank:
                continue  # one of its symbols has been merged since
            j = after[i]
            symbols[i], after[i] = self.merged[rank], after[j]
            current[i] = None
            if j < len(current):
                current[j] = None
            if after[i] < len(symbols):
                before[after[i]] = i
            left -= 1
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(symbols)
                if b < len(symbols):
                    current[a] = self.by_pair.get(symbols[a] << 32 | symbols[b])
                    if current[a] is not None:
                        heapq.heappush(heap, (current[a], a))
        return left

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        long = [i for i, word in enumerate(words) if len(word) >= LONG_WORD]
        if long:
            counts = self._count_together([word if len(word) < LONG_WORD else b"" for word in words])
            counts[long] = [self.count_long(words[i]) for i in long]
            return counts
        return self._count_together(words)

    def _count_together(self, words: list[bytes]) -> np.ndarray:
        counts = np.zeros(len(words), dtype=np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        while len(symbols):
            rank = np.full(len(symbols), _NO_RANK)
            rank[:-1] = np.where(word[1:] == word[:-1], self.ranks(symbols[:-1], symbols[1:]), _NO_RANK)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            going = lowest < _NO_RANK
            finished = starts[~going[starts]]
            counts[word[finished]] = sizes[~going[starts]]
            chosen = going & (rank == lowest)
            # Of overlapping pairs, as in a run of one symbol, every other one merges.
            at = np.flatnonzero(chosen)
            run = np.cumsum(np.append(True, np.diff(at) > 1)) - 1 if len(at) else at
            first = at[np.searchsorted(run, run)] if len(at) else at
            at = at[(at - first) % 2 == 0]
            symbols[at] = self.results[rank[at]]
            stays = going
            stays[at + 1] = False
            symbols, word = symbols[stays], word[stays]
        return counts


class TokenCounter:
    """Counts the tokens of texts, each different pre-token once."""

    def __init__(self, definition: str):
        self.merger = PairMerger(definition)
        self.special = regex.compile("|".join(map(regex.escape, self.merger.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def split(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and the number of special strings in it."""
        pattern = ASCII_PRE_TOKENS if text.isascii() else PRE_TOKENS
        if not any(s in text for s in self.merger.special):
            return pattern.findall(text), 0
        pieces = self.special.split(text)
        return [w for piece in pieces for w in pattern.findall(piece)], len(pieces) - 1

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.split(t) for t in texts]
        new = list(set().union(*(words for words, _ in parts)).difference(self.known))
        if new:
            self.known.update(zip(new, self.merger.count([w.encode() for w in new]).tolist()))
        totals = [sum(map(self.known.__getitem__, words)) + extra for words, extra in parts]
        if len(self.known) > CACHE_SIZE:
            self.known.clear()
        return totals


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter for all tasks that a Python worker runs in turn."""
    return TokenCounter(definition)


def _count_batches(definition: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _counter(definition)
    for batch in batches:
        totals, waiting, chars = [], [], 0
        for text in batch.column(1):
            waiting.append(text.as_py() or "")
            chars += len(waiting[-1])
            if chars >= BATCH_CHARS:
                totals += counter.count(waiting)
                waiting, chars = [], 0
        totals += counter.count(waiting)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
            names=["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, definition: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The UTF-8 length and number of tokens of every whole text.

    ``definition`` is the content of a ``tokenizers`` JSON file with a
    byte-level BPE model.  Strings of its added tokens count as one token
    each, as that library does by default; nothing is added or truncated.  A
    null or empty text has 0 bytes and 0 tokens.  Returns one row per row of
    ``docs``: the id column, ``n_bytes`` and ``n_tokens``.
    """
    text = F.col(f"`{text_column}`")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(lambda batches: _count_batches(definition, batches),
                              f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumnRenamed("id", id_column)
