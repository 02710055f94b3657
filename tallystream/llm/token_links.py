"""Links between the tokens of two tokenizers, and how common each link is.

Two tokens of a text are linked if their byte ranges overlap.  Both
vocabularies cut a text before a space that follows a word, so each different
stretch from there to the next such space is encoded once and remembered with
its links.

Which documents hold a pair of linked tokens is kept in an inverted index:
documents are numbered within blocks, and a pair has one posting per block, a
compressed bitmap in several planes.  Plane p has the bit of a document if bit
p of the pair's number of links there is set.  The planes OR-merged and
popcounted give the number of documents; summed over the blocks, that is the
pair's count.  The postings then return the counts to their documents.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.token_counts import byte_symbols
from tallystream.session import checkpoint_root

# The split of byte-level BPE vocabularies into pre-tokens, for tiktoken.
PRE_TOKENS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
CUT = re.compile(r"(?<=\S)(?= +\S)")
UNEVEN_SPACES = re.compile(r"  |\s \s| \Z")
BATCH_CHARS = 1 << 20
CACHE_CHARS = 1 << 22       # characters of different stretches that a worker remembers
BLOCK_DOCUMENTS = 1 << 16   # documents numbered together
BLOCK_POSTINGS = 3 << 20    # pairs of a document, summed over its documents, after which a block ends
# Eight documents of a bitmap plane: which plane, which eight, and their bits.
ENTRY = np.dtype([("plane", "u1"), ("bits", "u1"), ("place", "<u2")])
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


class TokenPair:
    """Encodes stretches of text with both tokenizers.

    ``definition`` is a ``tokenizers`` JSON file with a byte-level BPE model,
    ``model`` a SentencePiece model that keeps texts as they are.
    """

    def __init__(self, definition: str, model: bytes):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or any(
                vocab[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError("only byte-level BPE with ids in the order of its merges is supported")
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if i < 256 + len(merges)}
        self.first = tiktoken.Encoding("first", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.first_sizes = np.zeros(len(ranks), dtype=np.int64)
        for token, i in ranks.items():
            self.first_sizes[i] = len(token)

        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("only models whose pieces end before a space are supported")
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]
        self.second_sizes = np.array([len(p) for p in self.pieces])
        # Every id in decimal with each mark that may follow it.
        self.marked = [f"{i}{mark}" for i in range(max(len(ranks), len(pieces))) for mark in ",|;\n"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str | None] = []
        self.numbers = np.zeros((0, 4), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.uint64)
        self.ends = np.zeros(1, dtype=np.int64)

    def learn(self, stretches: Iterable[str]) -> None:
        """Encode new stretches, given without their leading space.

        Stretches with white space at an end are encoded by themselves, since
        it could join that of their neighbours.
        """
        plain, parts = [], []
        for text in stretches:
            plain.append(text) if text and not (text[0].isspace() or text[-1].isspace()) else parts.append([text])
        parts += [plain[i:i + 20] for i in range(0, len(plain), 20)]
        second = self.second.encode([" ".join(p) for p in parts], num_threads=1)
        right = []
        for i, ids in enumerate(second):
            if b"".join(map(self.pieces.__getitem__, ids)) == f" {' '.join(parts[i])}".encode():
                right.append(i)
            elif len(parts[i]) > 1:  # one of them is changed by the second tokenizer: find out which
                for text in parts[i]:
                    self.learn([text])
            else:
                self._remember(parts[i], None)
        if right:
            self._remember([t for i in right for t in parts[i]],
                           (self._first_ids([parts[i] for i in right]), [t for i in right for t in second[i]]))

    def _first_ids(self, parts: list[list[str]]) -> list[int]:
        return [t for part in parts for t in self.first.encode_ordinary(" " + " ".join(part))]

    def _remember(self, texts: list[str], ids: tuple[list[int], list[int]] | None) -> None:
        start = len(self.known)
        self.known.update(zip(texts, range(start, start + len(texts))))
        self.chars += sum(map(len, texts))
        if ids is None:
            self.groups.append(None)
            self.numbers = np.concatenate([self.numbers, np.zeros((1, 4), dtype=np.int64)])
            self.ends = np.append(self.ends, self.ends[-1])
            return
        a, b = np.array(ids[0]), np.array(ids[1])
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Between two neighbouring ends lies the overlap of exactly one pair of tokens.
        ends = np.union1d(a_ends, b_ends)
        linked = [ids[np.searchsorted(of, ends)].astype(np.uint64) for ids, of in ((a, a_ends), (b, b_ends))]
        self.links = np.concatenate([self.links, linked[0] << np.uint64(24) | linked[1]])

        def per_text(at: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(at, text_ends, "right"), prepend=0)

        self.numbers = np.concatenate([self.numbers, np.stack([per_text(x) for x in (a_ends, b_ends, cuts, ends)], 1)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(per_text(ends))])
        # All ids by group, those of the first tokenizer before the others, each with the mark behind it.
        group = np.concatenate([np.searchsorted(cuts, a_ends) * 2, np.searchsorted(cuts, b_ends) * 2 + 1])
        order = np.argsort(group, kind="stable")
        group, values = group[order], np.concatenate([a, b])[order]
        mark = np.append(group[1:] != group[:-1], True) * (1 + group % 2)
        last = np.searchsorted(group, np.searchsorted(cuts, text_ends) * 2 + 1, "right") - 1
        mark[last] = 3
        self.groups += "".join(map(self.marked.__getitem__, (values * 4 + mark).tolist())).split("\n")[:-1]


def _stretches(text: str) -> list[str]:
    """Cut ``text`` where both tokenizers do, leaving out the space that each stretch starts with."""
    padded = " " + text
    if UNEVEN_SPACES.search(padded):
        return [part[1:] for part in CUT.split(padded)]
    return text.split(" ")


@lru_cache(maxsize=1)
def _token_pair(definition: str, model: bytes) -> TokenPair:
    """One encoder for all tasks that a Python worker runs in turn."""
    return TokenPair(definition, model)


class Block:
    """Documents numbered together, and the pairs that each holds."""

    def __init__(self, number: int):
        self.number, self.size, self.postings = number, 0, 0
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, links: np.ndarray, documents: np.ndarray, size: int) -> None:
        found, times = np.unique(links << np.uint64(16) | documents.astype(np.uint64), return_counts=True)
        self.held.append((found, times))
        self.postings += len(found)
        self.size += size

    def rows(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Each pair, in how many documents it is, and its bitmap planes."""
        found, times = (np.concatenate(x) for x in zip(*self.held))
        order = np.argsort(found, kind="stable")
        found, times = found[order], times[order]
        keys, entries = [], []
        for plane in range(int(times.max(initial=0)).bit_length()):
            at = found[times >> plane & 1 == 1]
            if not len(at):
                continue
            eights = at >> np.uint64(3)  # pair and place
            first = np.flatnonzero(np.append(True, eights[1:] != eights[:-1]))
            part = np.zeros(len(first), dtype=ENTRY)
            part["plane"], part["place"] = plane, eights[first] & np.uint64(0x1FFF)
            part["bits"] = np.bitwise_or.reduceat(np.uint8(1) << (at & np.uint64(7)).astype(np.uint8), first)
            keys.append(eights[first])
            entries.append(part)
        if not keys:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), pa.array([], pa.binary())
        keys, entries = np.concatenate(keys), np.concatenate(entries)
        order = np.argsort(keys, kind="stable")
        keys, entries = keys[order], entries[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        merged = np.bitwise_count(np.bitwise_or.reduceat(entries["bits"], first)).astype(np.int64)
        pairs = keys >> np.uint64(13)
        start = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        documents = np.add.reduceat(merged, np.searchsorted(first, start))
        ends = np.append(start, len(pairs)).astype(np.int32) * ENTRY.itemsize
        planes = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(entries)])
        return pairs[start], documents, planes


def _index(batches: Iterable[pa.RecordBatch], definition: str, model: bytes, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row for each document, with its tokens' numbers, and for each pair of a block, with its posting."""
    encoder = _token_pair(definition, model)
    block = Block(TaskContext.get().partitionId() << 32)

    def table(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema],
            schema=schema)

    def postings() -> pa.RecordBatch:
        pairs, documents, planes = block.rows()
        return table(len(pairs), block=np.full(len(pairs), block.number), a=(pairs >> np.uint64(24)).astype(np.int64),
                     b=(pairs & np.uint64(0xFFFFFF)).astype(np.int64), n=documents, planes=planes)

    def described(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        if encoder.chars > CACHE_CHARS:
            encoder.forget()
        parts = [_stretches(text) if text else [] for text in texts]
        encoder.learn(set().union(*parts).difference(encoder.known))
        at = [list(map(encoder.known.__getitem__, part)) for part in parts]
        digests = []
        for i, part in enumerate(at):
            groups = list(map(encoder.groups.__getitem__, part))
            if None in groups:
                at[i], groups = [], []
            digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        sizes = np.array(list(map(len, at)))
        flat = np.array([k for part in at for k in part], dtype=np.int64)
        document = np.repeat(np.arange(len(at)), sizes)
        numbers = np.zeros((len(at), 4), dtype=np.int64)
        np.add.at(numbers, document, encoder.numbers[flat])
        many = encoder.numbers[flat, 3]
        links = np.repeat(encoder.ends[flat] - np.cumsum(many) + many, many) + np.arange(many.sum())
        position = np.arange(block.size, block.size + len(at))
        block.add(encoder.links[links], np.repeat(document + block.size, many), len(at))
        return table(len(at), id=ids, block=np.full(len(at), block.number), position=position, groups_sha256=digests,
                     **dict(zip(NUMBERS, numbers.T)))

    for batch in batches:
        start, waiting, chars = 0, [], 0
        for i, text in enumerate(batch.column("text"), 1):
            waiting.append(text.as_py())
            chars += len(waiting[-1] or "")
            if chars >= BATCH_CHARS or i == len(batch) or block.size + len(waiting) == BLOCK_DOCUMENTS:
                yield described(batch.column("id")[start:i], waiting)
                start, waiting, chars = i, [], 0
                if block.postings >= BLOCK_POSTINGS or block.size == BLOCK_DOCUMENTS:
                    yield postings()
                    block = Block(block.number + 1)
    if block.held:
        yield postings()


def _return_counts(table: pa.Table) -> pa.Table:
    """For each document of a block: the links that are their token's most common, and the counts of all."""
    planes = table["planes"].combine_chunks()
    entries = np.frombuffer(b"".join(planes.to_pylist()), dtype=ENTRY)
    row = np.repeat(np.arange(len(table)), np.array([len(p) for p in planes.to_pylist()]) // ENTRY.itemsize)
    count, best = table["count"].to_numpy()[row], table["best"].to_numpy()[row].astype(np.int64)
    times = np.int64(1) << entries["plane"].astype(np.int64)
    sums = np.zeros((2, BLOCK_DOCUMENTS), dtype=np.int64)
    for bit in range(8):
        at = np.flatnonzero(entries["bits"] >> bit & 1)
        document = entries["place"][at].astype(np.int64) * 8 + bit
        np.add.at(sums[0], document, (times * best)[at])
        np.add.at(sums[1], document, (times * count)[at])
    found = np.flatnonzero(sums[1])
    return pa.table({"block": np.full(len(found), table["block"][0].as_py()), "position": found,
                     "n_best": sums[0][found], "count_sum": sums[1][found]})


def link_tokens(docs: DataFrame, definition: str, model: bytes, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers align in every whole text, and how common their links are.

    The texts are encoded with a space before them and no special tokens.
    Where tokens of both end at the same byte, a group ends.  A link's count
    is the number of documents that hold its pair of ids linked.

    Returns one row per row of ``docs``: the id column; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``n_best``, the links whose count is the
    highest of their first id; ``count_sum`` over the links; and
    ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    A null or empty text has no tokens, nor has one that the second tokenizer
    changes: all zeros, and an empty digest.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    layout = (f"id {kind}, block bigint, position bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
              "groups_sha256 string, a bigint, b bigint, n bigint, planes binary")
    schema = pa.schema([(f.name, f.type) for f in spark.createDataFrame([], layout).toArrow().schema])
    path = f"{checkpoint_root(spark)}/token-links/{uuid.uuid4().hex}"
    rows.mapInArrow(lambda batches: _index(batches, definition, model, schema), layout).write.parquet(path)
    index = spark.read.schema(layout).parquet(path)

    postings = index.where("planes is not null").select("block", "a", "b", "n", "planes")
    counts = postings.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = (postings.join(counts, ["a", "b"]).select("block", "planes", "count", "best").groupBy("block")
                .applyInArrow(_return_counts, "block bigint, position bigint, n_best bigint, count_sum bigint"))
    zero = F.lit(0).cast("bigint")
    return (index.where("planes is null").join(returned, ["block", "position"], "left")
            .select(F.col("id").alias(id_column), *NUMBERS, F.coalesce("n_best", zero).alias("n_best"),
                    F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))
