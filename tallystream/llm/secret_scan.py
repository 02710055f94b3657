"""Secrets in texts: fixed patterns plus assignments read as code.

Fixed patterns find well-known shapes (assignments to names such as
``password``, access key ids, long hexadecimal strings).  An
assignment-aware lexer adds what they miss: it reads ``name = value`` pairs of
source code and configuration files, follows names to the constants they
stand for, and scores each literal by how sensitive the names it reaches are
and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame

from tallystream.llm.spans import Span, Taken, add_spans

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")

# How much a part of a name says that its value is secret.
NAME_SCORES = {"password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 2.5, "secret": 3.0, "token": 2.0,
               "apikey": 3.0, "credential": 2.5, "credentials": 2.5, "auth": 1.5, "private": 1.5,
               "access": 1.0, "api": 1.0, "key": 1.5, "bearer": 2.5, "signature": 1.5, "salt": 1.0}
_NAME_HINTS = tuple(sorted({n for n, s in NAME_SCORES.items() if s >= 1.5}))
THRESHOLD = 4.0
MIN_LENGTH = 6

# A name may stand in brackets, as in env["NAME"], and have a type behind it.  A value may hold
# escaped quotes, stand in three quotes, or be joined from several strings.
_PAIR = re.compile(r"""
    (?<![\w.-]) ["']? (?P<name>[A-Za-z_][A-Za-z0-9_.-]{0,63}) ["']? \]? [ \t]*+
    (?: (?::[ \t]*+ [A-Za-z_][\w.]{0,40}+ (?:\[[\w.,| ]{0,40}+\])? [ \t]*+)? (?<!:) =(?!=) | :=|=>|:(?!:)) [ \t]*
    (?: \"{3}(?P<long>[^"]++)\"{3} | '{3}(?P<long_single>[^']++)'{3}
      | "(?P<double>(?:[^"\\\n]|\\.)*+(?:"[ \t]*+\+?[ \t]*+"(?:[^"\\\n]|\\.)++)*+)"
      | '(?P<single>(?:[^'\\\n]|\\.)*+(?:'[ \t]*+\+?[ \t]*+'(?:[^'\\\n]|\\.)++)*+)'
      | \$?\{?(?P<ref>[A-Za-z_][A-Za-z0-9_.]*)\}?(?=[ \t]*(?:[;,\#)\n]|$)) )""", re.VERBOSE)
# A line of a configuration file whose value has no quotes; it ends with the line or before a comment.
_LINE = re.compile(r"""
    ^[ \t]*+ (?:(?:export|set|-)[ \t]++)* ["']? (?P<name>[A-Za-z_][A-Za-z0-9_.-]{0,63}) ["']? [ \t]*+
    (?:=(?!=)|:(?![:=])) [ \t]*+ (?P<plain>[^\s"']\S*+) (?=[ \t\r]*+(?:$|\#|;|//))""", re.VERBOSE | re.MULTILINE)
_JOINT = re.compile(r"""(["'])[ \t]*\+?[ \t]*\1""")
_CODE = re.compile(r"[A-Za-z_][\w.]*(?:\(.*\)|\[.*\])?[;,)]|[A-Za-z_][\w.]*[(\[].*[)\]]")  # names in statements, and calls


def _name_score(name: str) -> float:
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return sum(NAME_SCORES.get(p.lower(), 0.0) for p in dict.fromkeys(parts))


def _value_score(value: str) -> float:
    """Up to 3 for values that look random; negative for plain words and templates."""
    value = _JOINT.sub("", value).strip()
    if len(value) < MIN_LENGTH or re.search(r"\s|^<.*>$|^\$|^\{", value):
        return -10.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(bits, 4.0) / 2 + (classes - 2) / 2


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """The literals that sensitive names are given, directly or through other names.

    A value without quotes is a literal unless it is the name of a known
    constant or reads as code.
    """
    literals: dict[str, tuple[int, int]] = {}
    scores: dict[tuple[int, int], float] = {}
    for m in sorted([*_PAIR.finditer(text), *_LINE.finditer(text)], key=lambda m: m.start("name")):
        group = m.lastgroup
        if group == "plain":
            value = m["plain"]
            if value.strip("${};,") in literals or value == m["name"].split(".")[-1] or _CODE.fullmatch(value):
                continue
        span = literals.get(m["ref"]) if group == "ref" else m.span(group)
        if span is None:
            continue
        literals[m["name"]] = span
        scores[span] = max(scores.get(span, 0.0), _name_score(m["name"]))
    return [span for span, score in scores.items()
            if score >= 1.5 and score + _value_score(text[slice(*span)]) >= THRESHOLD]


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start and then by kind as in ``KINDS``."""
    lower = text.lower()
    spans: list[Span] = []
    if any(w in lower for w in _ASSIGN_WORDS):
        spans += [("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span(), True) for m in _HEX.finditer(text)]
    if ("=" in text or ":" in text) and any(h in lower for h in _NAME_HINTS):
        taken = Taken(spans)
        spans += [("assign", *span, False) for span in assigned_secrets(text) if taken.free(*span)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the ``spans`` of the secrets in every whole text; null texts have none."""
    return add_spans(docs, text_column, lambda: find_secrets)
