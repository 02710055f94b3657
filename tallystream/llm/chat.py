"""Chat formatting with a grammar that reads back exactly what was written.

A turn is rendered as ``<s>[INST] role [/INST] text</s>``.  Text or roles that
contain one of these control strings would change how the result parses or
show a model a turn that isn't one, so every rendered turn is parsed again and
its conflicting content escaped until no control string is left inside and the
parser recovers the source: ``</s>`` becomes ``<\\/s>``, and a string that
already looks escaped gets one more backslash.

A conversation can be longer than any one task should hold.  The result is
therefore one row per turn, with its offset in the conversation's text, and
both writing and reading back work through the sorted turns as a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, HEAD_END, END = "<s>[INST] ", " [/INST] ", "</s>"
_CONTROL = r"(/?s>|/?INST\])"
_LIVE = re.compile(r"[<\[]" + _CONTROL)
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)

PARTS = ("conv_id bigint, turn bigint, part bigint, offset bigint, formatted string, "
         "loss_start bigint, loss_end bigint")
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text; an error if it isn't well formed."""
    turns, at = [], 0
    while at < len(text):
        head, end = text.find(HEAD_END, at), text.find(END, at)
        if not text.startswith(BEGIN, at) or head < 0 or end < head:
            raise ValueError(f"not a turn at character {at}")
        turns.append((unescape(text[at + len(BEGIN):head]),
                      unescape(text[head + len(HEAD_END):end])))
        at = end + len(END)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as formatted text, and where its own text starts and ends in it."""
    wanted, shown = [(role, text)], (role, text)
    for _ in range(3):
        head = BEGIN + shown[0] + HEAD_END
        formatted = head + shown[1] + END
        try:
            if not any(map(_LIVE.search, shown)) and parse(formatted) == wanted:
                return formatted, len(head), len(formatted) - len(END)
        except ValueError:
            pass
        shown = (escape(role), escape(text))
    raise ValueError("a turn cannot be formatted reversibly")


def _format(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, part, offset = object(), 0, 0
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            key = None if pd.isna(row.conv_id) else int(row.conv_id)
            if key != conv:
                conv, part, offset = key, 0, 0
            formatted, start, end = render(row.role, row.text)
            loss = (offset + start, offset + end) if row.role == "assistant" else (None, None)
            turn = None if pd.isna(row.turn) else int(row.turn)
            rows.append((key, turn, part, offset, formatted, *loss))
            part, offset = part + 1, offset + len(formatted)
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "part", "offset", "formatted",
                                          "loss_start", "loss_end"], dtype=object)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns`` (conv_id, turn, role, text).

    Returns one row per turn: ``formatted``, its number ``part`` and character
    ``offset`` in the conversation's text (joining the parts in order gives
    the whole), and for assistant turns the range ``loss_start`` to
    ``loss_end`` of the text to train on.  Turns are ordered by ``turn``, ties
    by role and text; repeated rows stay.  Null roles and texts are empty, a
    null turn comes first, and rows with a null ``conv_id`` form one
    conversation.  Other columns are ignored.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(*_as_text("conv_id", "turn"), "role", "text").mapInPandas(_format, PARTS)


def _as_text(*columns: str) -> list[Column]:
    """Numbers as text: beside a null, pandas would round large ones to a double."""
    return [F.col(c).cast("string").alias(c) for c in columns]


def _read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, state = None, None

    def result() -> tuple:
        return (conv, state["turns"], state["all"].hexdigest(), state["loss_chars"],
                state["loss"].hexdigest(), state["chars"])

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            key = None if pd.isna(row.conv_id) else int(row.conv_id)
            if state is None or key != conv:
                if state is not None:
                    done.append(result())
                conv = key
                state = {"turns": 0, "chars": 0, "loss_chars": 0,
                         "all": hashlib.sha256(), "loss": hashlib.sha256()}
            for role, text in parse(row.formatted):
                state["all"].update(f"{role}\n{text}\n".encode())
                state["turns"] += 1
            if not pd.isna(row.loss_start):
                start, end = int(row.loss_start - row.offset), int(row.loss_end - row.offset)
                learnt = unescape(row.formatted[start:end])
                state["loss"].update(learnt.encode())
                state["loss_chars"] += len(learnt)
            state["chars"] += len(row.formatted)
        yield pd.DataFrame(done, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                          "loss_sha256", "formatted_chars"], dtype=object)
    if state is not None:
        yield pd.DataFrame([result()], columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                                "loss_sha256", "formatted_chars"], dtype=object)


def read_back(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations again and digest what they say.

    Per conversation: the number of turns, the SHA-256 of role, line feed,
    text, line feed of each turn, the length and SHA-256 of the unescaped text
    under the loss ranges, and the length of the formatted text.
    """
    ordered = (parts.select("conv_id", "part", "offset", "formatted", "loss_start", "loss_end")
               .repartition("conv_id").sortWithinPartitions("conv_id", "part")
               .select(*_as_text("conv_id"), "offset", "formatted", "loss_start", "loss_end"))
    return ordered.mapInPandas(_read, DIGESTS)
