"""SentencePiece models run by the ``tokenizers`` library.

The model file is a protocol buffer.  Its pieces, scores and normaliser
settings are read here and rebuilt as a ``tokenizers`` pipeline: the
normaliser, the marker that stands for a blank, the unigram or BPE model with
byte fallback, and the decoder.  Before a task encodes anything it checks that
the rebuilt pipeline and the ``sentencepiece`` library agree on a set of
awkward texts.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tallystream.llm.worker_memory import returning_memory

MARK = "▁"  # stands for a blank inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
BATCH_BYTES = 1 << 20
CACHE_CHARS = 1 << 20  # characters of different words that a task remembers before it starts afresh
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

PROBES = ["", " ", "a", "Hello world", "  two  blanks ", "tabs\tand\nlines\r\n", "café naïve",
          "你好, 世界", "\U0001f600\U0001f680 \u0000\u0001", "<s>text</s> <unk>",
          "1234567890 3.14", "x" * 300, "▁mark ▁", "a b　c", "The quick brown fox."]


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7)
        if size is None:
            size = varint()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, kind
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    remove_extra_blanks: bool = True
    escape_blanks: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
            elif number == 2:
                trainer = dict(_fields(value))
                model.model_type = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                normalizer = dict(_fields(value))
                model.charsmap = normalizer.get(2, b"")
                model.dummy_prefix = bool(normalizer.get(3, 1))
                model.remove_extra_blanks = bool(normalizer.get(4, 1))
                model.escape_blanks = bool(normalizer.get(5, 1))
        return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best score first."""
    ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = []
    for text, i in ids.items():
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            if left in ids and right in ids:
                found.append((-pieces[i][1], i, ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def _words_stand_alone(model: PieceModel) -> bool:
    """Whether no piece runs on into the next word, so that words can be encoded apart."""
    return not any(a != MARK and b == MARK for text, _, kind in model.pieces if kind == NORMAL
                   for a, b in zip(text, text[1:]))


def build_tokenizer(data: bytes):
    """The ``tokenizers`` pipeline of a SentencePiece model, given as its file's bytes."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    model = PieceModel.parse(data)
    texts = [text for text, _, _ in model.pieces]
    kinds = [kind for _, _, kind in model.pieces]
    if model.model_type not in (UNIGRAM, BPE) or USER_DEFINED in kinds or not model.escape_blanks:
        raise ValueError("only unigram and BPE models without user-defined pieces are supported")
    unknown = kinds.index(UNKNOWN)
    if model.model_type == BPE:
        core = models.BPE(vocab={t: i for i, t in enumerate(texts)}, merges=_merges(model.pieces),
                          unk_token=texts[unknown], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        # Control pieces must not match text: no normalised text holds a plain blank.  Byte pieces
        # need their names, so a text that spells one out, as in <0x41>, may be read as that byte.
        lowest = min(s for _, s, k in model.pieces if k == NORMAL)
        scores = [(t, s) if k == NORMAL else (t if k == BYTE else " " + t, lowest) for t, s, k in model.pieces]
        core = models.Unigram(scores, unknown, model.byte_fallback)

    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_blanks:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    steps.append(normalizers.Replace(" ", MARK))

    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if _words_stand_alone(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORDS.pattern), "isolated")
    tail = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *tail])
    return tokenizer


class Encoder:
    """Encodes texts in batches, each different word once.

    Where no piece crosses a word boundary, the ids of a text are those of its
    words in order.  Words not met before go to the library in one
    multithreaded batch; their ids are remembered.  For other models whole
    texts are encoded.
    """

    def __init__(self, data: bytes, threads: int = 2):
        # The library reads these when its first batch starts.
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        self.tokenizer = build_tokenizer(data)
        self.normalizer = self.tokenizer.normalizer
        self.model = PieceModel.parse(data)
        self.by_word = _words_stand_alone(self.model) and not self.model.remove_extra_blanks
        if self.by_word:  # the library then gets words cut from normalised text
            self.tokenizer.normalizer = self.tokenizer.pre_tokenizer = None
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.check_parity(data)

    def check_parity(self, data: bytes, texts: Sequence[str] = PROBES) -> None:
        """Raise an error unless ``sentencepiece`` gives the same ids for all texts."""
        import sentencepiece

        reference = sentencepiece.SentencePieceProcessor(model_proto=data)
        for text, ids in zip(texts, self.encode(texts)):
            if np.frombuffer(ids, np.int32).tolist() != reference.encode(text):
                raise ValueError(f"the rebuilt tokenizer disagrees with sentencepiece on {text[:80]!r}")

    def normalize(self, text: str) -> str:
        """What the pipeline's normaliser does, without its character alignment."""
        if self.model.charsmap:
            return self.normalizer.normalize_str(text)
        marked = text.replace(" ", MARK)
        return MARK + marked if marked and self.model.dummy_prefix else marked

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as the bytes of 32-bit integers."""
        if not self.by_word:
            return [array("i", e.ids).tobytes()
                    for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        parts = [WORDS.findall(self.normalize(t)) for t in texts]
        new = list(set().union(*parts).difference(self.known))
        for word, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("i", e.ids).tobytes()
            self.known_chars += len(word)
        ids = [b"".join(map(self.known.__getitem__, words)) for words in parts]
        if self.known_chars > CACHE_CHARS:
            self.forget()
        return ids

    def forget(self) -> None:
        self.known.clear()
        self.known_chars = 0


@lru_cache(maxsize=1)
def _encoder(data: bytes, threads: int) -> Encoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return Encoder(data, threads)


def _encoded(batches: Iterable[pa.RecordBatch], model: bytes, threads: int, text_column: str,
             ids_column: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model, threads)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_pylist()
        for start, end in _chunks(sizes, BATCH_BYTES):
            part = batch.slice(start, end - start)
            texts = part.column(text_column)
            ids = encoder.encode(texts.fill_null("").to_pylist())
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(ids), np.int32), mask=texts.is_null())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, ids_column])
    encoder.forget()  # the worker may wait idle for long


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "ids",
                 threads: int = 2) -> DataFrame:
    """Add the piece ids of every whole text; a null text has null ids.

    ``model`` is the content of a SentencePiece model file.  No begin or end
    piece is added.  An existing ids column is replaced.
    """
    rows = docs.drop(ids_column)
    schema = StructType([*rows.schema.fields, StructField(ids_column, ArrayType(IntegerType()))])
    return rows.mapInArrow(returning_memory(
        lambda batches: _encoded(batches, model, threads, text_column, ids_column)), schema)


def encode_and_decode(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "ids",
                      decoded_column: str = "decoded", threads: int = 2) -> DataFrame:
    """What ``decode_ids(encode_texts(...))`` returns, with one Python worker a task instead of two."""
    rows = docs.drop(ids_column, decoded_column)
    schema = StructType([*rows.schema.fields, StructField(ids_column, ArrayType(IntegerType())),
                         StructField(decoded_column, StringType())])
    return rows.mapInArrow(returning_memory(lambda batches: _decoded(
        _encoded(batches, model, threads, text_column, ids_column), model, ids_column, decoded_column)), schema)


def _piece_bytes(model: PieceModel) -> pa.Array:
    """The bytes each piece adds to a decoded text."""
    special = {CONTROL: b"", UNKNOWN: " \u2047 ".encode()}
    return pa.array([bytes([int(t[3:5], 16)]) if k == BYTE else
                     special.get(k, t.replace(MARK, " ").encode()) for t, _, k in model.pieces],
                    pa.large_binary())


def _decoded(batches: Iterable[pa.RecordBatch], model: bytes, ids_column: str,
             text_column: str) -> Iterator[pa.RecordBatch]:
    parsed = PieceModel.parse(model)
    pieces = _piece_bytes(parsed)
    for batch in batches:
        sizes = pc.fill_null(pc.list_value_length(batch.column(ids_column)), 0).to_pylist()
        for start, end in _chunks(sizes, BATCH_BYTES):
            part = batch.slice(start, end - start)
            lists = part.column(ids_column)
            taken = pieces.take(lists.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int64)
            data = taken.buffers()[2].to_pybytes() if len(taken) else b""
            stops = np.cumsum([0, *sizes[start:end]])
            texts = []
            for a, b, valid in zip(stops[:-1], stops[1:], lists.is_valid().to_pylist()):
                text = data[ends[a]:ends[b]].decode("utf-8", "replace") if b > a else ""
                text = text[1:] if parsed.dummy_prefix and text.startswith(" ") else text
                texts.append(text if valid else None)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[*part.schema.names, text_column])


def decode_ids(docs: DataFrame, model: bytes, ids_column: str = "ids",
               text_column: str = "decoded") -> DataFrame:
    """Add the text that the ids of ``ids_column`` stand for; null ids have a null text.

    The bytes of all pieces of a batch are laid end to end and cut into texts.
    Bytes that are not valid UTF-8, which only altered ids can give, are
    replaced by U+FFFD.  An existing text column of that name is replaced.
    """
    rows = docs.drop(text_column)
    schema = StructType([*rows.schema.fields, StructField(text_column, StringType())])
    return rows.mapInArrow(lambda batches: _decoded(batches, model, ids_column, text_column), schema)


def _chunks(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items of about ``limit`` in total."""
    start = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit or end == len(sizes):
            yield start, end
            start, total = end, 0
