"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

Fixed patterns find e-mail addresses, IP addresses, payment cards (with a
valid check digit) and international phone numbers.  The random field adds
other ways of writing them.  It scores whole candidate spans, not single
tokens: how many digits a span has and how they are grouped, whether its check
digit fits, which words stand before it.  A dynamic programme over spans of at
most ``MAX_TOKENS`` tokens then chooses boundaries and kinds jointly.

The field is trained on examples made up by ``examples``: sentences with
entities in many formats, and look-alikes (dates, amounts, versions, order
numbers) that are not personal data.  Training takes about a second, always
gives the same weights, and needs no labelled documents.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tallystream.llm.spans import Span, Taken, add_spans
from tallystream.llm.worker_memory import returning_memory

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 16

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_FOUR_BYTES = re.compile(r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.(?!\Z)|\Z)){4}")
_NUMBER_BEFORE, _NUMBER_AFTER = re.compile(r"[0-9][\x20.,:;/-]?\Z"), re.compile(r"[\x20.,:;/-]?[0-9]")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost first and without overlaps per kind."""
    spans: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at  # the name before the @ starts as far left as it can
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            spans.append(("email", start, free, True))
        at = text.find("@", max(at + 1, free))
    if _TRIGGER.search(text):
        spans += [("ip", *m.span(), True) for m in _IP.finditer(text)
                  if all(len(p) < 4 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
        spans += [("card", *m.span(), True) for m in _CARD.finditer(text)
                  if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        spans += [("phone", *m.span(), True) for m in _PHONE.finditer(text)
                  if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _regions(text: str) -> list[tuple[int, int]]:
    """Runs of neighbouring words that hold a digit or an @."""
    found: list[tuple[int, int]] = []
    end = 0
    for m in _TRIGGER.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        if found and start - found[-1][1] == 1 and text[start - 1] == " ":
            start = found.pop()[0]
        found.append((start, end))
    return found


def _features(text: str, start: int, stop: int, before: str) -> list[str]:
    """What a whole span looks like, and the word before it."""
    span = text[start:stop]
    digits = _digits(span)
    shape = re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), re.sub(r"[A-Za-z]+", "a", span))
    left = text[start - 1:start]
    right = text[stop:stop + 1]
    found = [f"digits={len(digits)}", f"shape={shape}", f"word={before}",
             f"edges={left.isalnum() or left in '.-/@+(' and left != ''}"
             f"{right.isalnum() or right != '' and right in '-/@'}",
             f"first={'9' if span[0].isdigit() else 'a' if span[0].isalpha() else span[0]}",
             f"letters={any(c.isalpha() for c in span)}", f"at={span.count('@')}", f"dots={min(span.count('.'), 4)}"]
    if "@" in span:
        found.append(f"domain={bool(re.fullmatch(r'[^@ ]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+', span))}")
    elif len(digits) >= 13:
        found.append(f"check={len(digits) <= 19 and luhn(digits)}")
    elif span.count(".") == 3:
        found.append(f"bytes={all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in span.split('.'))}")
    return found


def _candidates(text: str, region: tuple[int, int]) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """The region's length in tokens, and its possible spans.

    A span is (first token, token after the last, start, stop, features).  It
    holds an @ or seven digits at least (four numbers, for an IP address), and
    starts and ends with a letter, a digit, ``+`` or ``(``.
    """
    tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text, *region)]
    earlier = re.search(r"([^\W\d_]+)\W*$", text[max(0, region[0] - 24):region[0]])
    found = []
    before = earlier[1].lower() if earlier else ""
    for i, (start, end) in enumerate(tokens):
        if text[start].isalnum() or text[start] in "+(":
            digits = ats = dots = letters = 0
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                a, b = tokens[j]
                c = text[a]
                digits += (b - a) * ("0" <= c <= "9")
                ats, dots, letters = ats + (c == "@"), dots + (c == "."), letters + c.isalpha()
                if ats > 1 or digits > 19 or letters and not ats and c == " ":
                    break
                if c.isalnum() and (ats or not letters and (digits >= 7 or dots == 3)):
                    found.append((i, j + 1, start, b, _features(text, start, b, before)))
        if text[start].isalpha():
            before = text[start:end].lower()
    return len(tokens), found


Weights = dict[tuple[str, str], float]


def _scores(weights: Weights, features: list[str]) -> list[float]:
    return [sum(weights.get((kind, f), 0.0) for f in features) for kind in KINDS]


def may_be(kind: str, text: str, start: int, stop: int) -> bool:
    """Whether a span can be of this kind at all, however it scores.

    A number with another one beside it belongs to a row of figures.  Cards
    need a valid check digit, IP addresses four bytes, and phone numbers the
    same mark between all their groups unless they start with + or (.
    """
    if kind == "email":
        return "@" in text[start:stop]
    if _NUMBER_BEFORE.search(text[max(0, start - 2):start]) or _NUMBER_AFTER.match(text[stop:stop + 2]):
        return False
    span = text[start:stop]
    digits = _digits(span)
    if kind == "ip":
        return _FOUR_BYTES.fullmatch(span) is not None
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and (span[0] in "+(" or len(set(re.findall(r"[^0-9]+", span))) == 1)


def best_spans(text: str, region: tuple[int, int], weights: Weights) -> list[tuple[str, int, int]]:
    """The highest-scoring choice of spans in a region that do not overlap."""
    length, candidates = _candidates(text, region)
    ending: dict[int, list] = {}
    for first, after, start, stop, features in candidates:
        scores = _scores(weights, features)
        top = max(scores)
        if top > 0 and not may_be(KINDS[scores.index(top)], text, start, stop):
            scores = [s if s > 0 and may_be(kind, text, start, stop) else 0.0 for s, kind in zip(scores, KINDS)]
            top = max(scores)
        if top > 0:
            ending.setdefault(after, []).append((top, first, KINDS[scores.index(top)], start, stop))
    best, choice = [0.0] * (length + 1), [None] * (length + 1)
    for j in range(1, length + 1):
        best[j] = best[j - 1]
        for score, first, *span in ending.get(j, ()):
            if best[first] + score > best[j]:
                best[j], choice[j] = best[first] + score, (first, tuple(span))
    spans, j = [], length
    while j:
        if choice[j]:
            spans.append(choice[j][1])
            j = choice[j][0]
        else:
            j -= 1
    return spans[::-1]


def _log_add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high + math.log1p(math.exp(low - high))


def train(labelled: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 8, rate: float = 0.3,
          decay: float = 1e-3) -> Weights:
    """Fit the field's weights by gradient steps on the log-likelihood of whole texts."""
    weights: Weights = {}
    prepared = []
    for text, entities in labelled:
        for region in _regions(text):
            length, candidates = _candidates(text, region)
            prepared.append((length, candidates, {(a, b): kind for kind, a, b in entities}))
    for step in range(rounds):
        for length, candidates, truth in prepared:
            scored = [(first, after, _scores(weights, f)) for first, after, _, _, f in candidates]
            forward, backward = [0.0] * (length + 1), [0.0] * (length + 1)
            ends: dict[int, list] = {}
            begins: dict[int, list] = {}
            for first, after, scores in scored:
                for score in scores:
                    ends.setdefault(after, []).append((first, score))
                    begins.setdefault(first, []).append((after, score))
            for j in range(1, length + 1):
                forward[j] = forward[j - 1]
                for first, score in ends.get(j, ()):
                    forward[j] = _log_add(forward[j], forward[first] + score)
            for i in range(length - 1, -1, -1):
                backward[i] = backward[i + 1]
                for after, score in begins.get(i, ()):
                    backward[i] = _log_add(backward[i], backward[after] + score)
            speed = rate / (1 + step)
            for (first, after, start, stop, features), (_, _, scores) in zip(candidates, scored):
                for kind, score in zip(KINDS, scores):
                    expected = math.exp(forward[first] + score + backward[after] - forward[length])
                    error = (truth.get((start, stop)) == kind) - expected
                    if abs(error) > 1e-3:
                        for f in features:
                            old = weights.get((kind, f), 0.0)
                            weights[kind, f] = old + speed * (error - decay * old)
    return weights


def examples(n: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """``n`` made-up texts with the kind and place of the personal data in them."""
    rng = random.Random(seed)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        body = rng.choice("3456") + number(14)
        digits = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return rng.choice(["", " ", "-", "."]).join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice([f"+{rng.randint(1, 99)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}",
                           f"+{rng.randint(1, 99)} {a} {b} {c}", f"{a}.{b}.{c}"])

    make = {
        "email": lambda: f"{word()}{rng.choice(['', '.' + word(), number(2), '.' + number(2)])}"
                         f"@{word()}{rng.choice(['', number(1)])}"
                         f"{rng.choice(['', '.' + word()])}.{rng.choice(['com', 'org', 'net', 'de'])}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": phone,
        "": lambda: rng.choice([
            f"20{number(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", f"{number(rng.randint(1, 6))}",
            f"{number(rng.randint(7, 12))}", f"{number(3)},{number(3)}.{number(2)}", f"{number(1)}.{number(1)}.",
            f"{rng.randint(1, 9)}.{number(2)}.{number(4)}", f"{number(5)}-{number(4)}", f"{word()}{number(3)}",
            f"@{word()}", f"{number(3)}.{rng.randint(300, 999)}.{number(3)}.{number(3)}",
            next(d for _ in range(99) if not luhn(d := number(16)))]),
    }
    cues = {"email": ["mail", "contact"], "ip": ["host", "from"], "card": ["card", "visa"],
            "phone": ["call", "phone", "tel"], "": ["version", "order", "on", "total"]}
    found = []
    for _ in range(n):
        text, entities = word(), []
        for kind in rng.choices(list(make), k=rng.randint(1, 3)):
            text += f" {rng.choice(cues[kind]) if rng.random() < 0.4 else word()} "
            value = make[kind]()
            if kind:
                entities.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice(["", "", ".", ",", "!!"]) + rng.choice(["", f" {word()}"])
        found.append((text, entities))
    return found


@lru_cache(maxsize=1)
def trained_weights(n: int = 400, seed: int = 7) -> Weights:
    """The weights the detector uses, fitted on ``n`` made-up texts."""
    return train(examples(n, seed))


def find_personal_data(text: str, weights: Weights) -> list[Span]:
    """All personal data of a text, by kind as in ``KINDS`` and then by start.

    Spans of the random field are added where no fixed pattern matched.
    """
    if not _TRIGGER.search(text):
        return []
    spans = base_spans(text)
    taken = Taken(spans)
    for region in _regions(text):
        spans += [(*span, False) for span in best_spans(text, region, weights) if taken.free(*span[1:])]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def scan_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the ``spans`` of personal data in every whole text; null texts have none."""
    weights = trained_weights()
    return add_spans(docs, text_column, lambda: lambda text: find_personal_data(text, weights))


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in square brackets.

    Of overlapping spans the first (the longer, from the same start) names
    the kind, and all of their characters go.
    """
    parts, at = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with all personal data in its texts replaced by the kind's name; null texts stay null."""
    weights = trained_weights()
    at = docs.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and mask_spans(t, find_personal_data(t, weights)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, text_column, pa.array(texts, pa.string()))

    return docs.mapInArrow(returning_memory(run), docs.schema)
