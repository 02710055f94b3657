"""Phrases, links between tokenizers and toxicity, against plain versions and held-out texts."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm import token_links, toxicity
from tallystream.llm.phrases import collocations, frequent_beginnings
from tallystream.llm.token_counts import byte_symbols

DOCS = "doc_id long, text string, lang string, block string, n long, word string"


def table(spark, rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, lang, "b", 5, "w") for i, text, lang in rows], DOCS).repartition(3)


# Phrases

def phrases_plainly(rows, least, top):
    counts, total, out = collections.defaultdict(collections.Counter), collections.Counter(), set()
    for _, text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for phrase, a in candidates.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    longer[phrase[i:i + n]] = max(longer[phrase[i:i + n]], a)
        rows = []
        for phrase, a in candidates.items():
            score, k = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
            if 100 * longer[phrase] < 80 * a:
                rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(5)
    words = ["the", "The", "of", "red", "é", "New", "york", "city", "a-b", "x", "x"]
    texts = [None, "", " \t\n", "one", "," * 50, "ha " * 400, "x" * 5000, "New York City. new\tyork  city, New York"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ". ", "\n", "\t"]) for _ in range(150))
              for _ in range(40)]
    rows = [(i, t, [None, "en", "de"][i % 3]) for i, t in enumerate(texts)] + [(8, texts[8], "de")] * 3
    for least, top in ((3, 2000), (9, 7)):
        found = {tuple(r) for r in collocations(table(spark, rows), least, top).collect()}
        assert found == phrases_plainly(rows, least, top)
        assert len(found) > 10
    assert collocations(table(spark, []), 3).count() == 0


def test_three_way_quicksort_counts_every_beginning():
    rng = np.random.default_rng(1)
    words = rng.integers(1, 5, (4, 3000)).astype(np.uint64)
    words[3, rng.random(3000) < 0.3] = 0  # no fourth word
    counts = rng.integers(1, 4, 3000)
    want = collections.Counter()
    for suffix, n in zip(words.T.tolist(), counts.tolist()):
        for length in range(1, 5 if suffix[3] else 4):
            want[tuple(suffix[:length])] += n
    found = {tuple(words[:length, at].tolist()): n for length, at, n in frequent_beginnings(words, counts, 40)}
    assert found == {p: n for p, n in want.items() if n >= 40}


# Token links

ODD_TEXTS = [None, "", " ", "  ", "a", "a ", "a  ", " a", "\n", "\n \n b", "a \n  b\n c", "tab\t  z \t q", "　 a　 　b",
             "x▁y z", "a\x00b c", "<s> </s> <|endoftext|> <0x41>", "é  ü\r\n \r\n", "x" * 3000, "a  b   c", "end \n "]


def links_plainly(rows, folder):
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    symbols, found, counts = byte_symbols(), [], collections.Counter()
    for i, text, _ in rows:
        whole = f" {text or ''}".encode()
        a, b = first.encode(whole.decode(), add_special_tokens=False), second.encode(text or "")
        sides = [[(t, bytes(symbols[c] for c in s)) for t, s in zip(a.ids, a.tokens)],
                 [(t, bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode())
                  for t, p in ((t, second.id_to_piece(t)) for t in b)]]
        if not text or any(b"".join(s for _, s in side) != whole for side in sides):
            found.append((i, [], [], 0, [], ""))
            continue
        owner = [[t for t, s in side for _ in s] for side in sides]          # of each byte
        place = [[k for k, (_, s) in enumerate(side) for _ in s] for side in sides]
        links = [counts_as for _, counts_as in sorted(set(zip(zip(*place), zip(*owner))))]
        groups, at = [], [0, 0]
        for end in range(1, len(whole) + 1):
            if end == len(whole) or all(p[end] != p[end - 1] for p in place):
                stop = [p[end - 1] + 1 for p in place]
                groups.append("|".join(",".join(str(t) for t, _ in side[x:y]) for side, x, y in zip(sides, at, stop)))
                at = stop
        counts.update(set(links))
        found.append((i, a.ids, b, len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = collections.Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return sorted((i, len(a), len(b), n, len(links), sum(counts[x] == highest[x[0]] for x in links),
                   sum(counts[x] for x in links), digest) for i, a, b, n, links, digest in found)


@pytest.mark.parametrize("blocks", [1, 7])
def test_token_links_equal_a_plain_version(spark, blocks):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(2)
    pick = ["token", "izers", "Überraschung", "the", "\n", " ", "2024", "naïve", "日本語", "'s", "!!", "🙂"]
    texts = ODD_TEXTS + [" ".join(rng.choice(pick) for _ in range(rng.randint(1, 80))) for _ in range(30)]
    rows = [(i, t, "en") for i, t in enumerate(texts)] + [(25, texts[25], "en")] * 2
    args = open(f"{folder}/byte_bpe_50k.json").read(), open(f"{folder}/piece_bpe_32k.model", "rb").read()
    docs = table(spark, rows).repartition(blocks)
    found = sorted(tuple(r) for r in token_links.link_tokens(docs, *args).collect())
    assert found == links_plainly(rows, folder)
    assert token_links.link_tokens(table(spark, []), *args).count() == 0


# Toxicity

def made_up_text(rng, toxic):
    """Made-up words; toxic texts hold a few insults that start with a made-up stem."""
    def word():
        return "".join(rng.choice(["ba", "do", "ki", "lu", "me", "no", "pra", "sti"]) for _ in range(rng.randint(1, 4)))
    words = [word() for _ in range(rng.randint(30, 200))]
    for _ in range(rng.randint(2, 5) if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(["grumpf", "zorka"]) + word()
    return " ".join(words)


def test_toxic_texts_are_found_among_held_out_ones(spark):
    rng = random.Random(4)
    labels = [int(i % 8 == 0) for i in range(2400)]
    rows = [(i, made_up_text(rng, label), ["en", "de"][i % 2]) for i, label in enumerate(labels)]
    docs = table(spark, rows)
    label = F.when(F.col("doc_id") % 8 == 0, 1).otherwise(0)
    model = toxicity.fit(docs.where("doc_id < 1600").withColumn("label", label))
    odd = table(spark, [(-1, None, "en"), (-2, "", None), (-3, rows[0][1], None), (-3, rows[0][1], None),
                        (None, "x" * 100000, "fr"), (-4, "good " * 300000 + rows[0][1], "en")])
    found = toxicity.score_toxicity(docs.where("doc_id >= 1600").unionByName(odd), model).collect()
    held_out = [(labels[r.doc_id], r.score >= 0.3, r.toxic) for r in found if (r.doc_id or -1) >= 0]
    for k in (1, 2):
        assert sum(r[0] == r[k] for r in held_out) >= 0.97 * len(held_out)
        assert sum(r[0] and r[k] for r in held_out) >= 0.9 * sum(r[0] for r in held_out)
    score = collections.defaultdict(set)
    for r in found:
        assert 0 <= r.score <= 1
        score[r.doc_id].add(r.score)
    assert score[-1] == score[-2] and max(score[-1]) < 0.3 and len(score[-3]) == 1 and len(found) == 806


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    rng, learned, changes = random.Random(9), [], toxicity._changes
    rows = [(i, made_up_text(rng, i % 4 == 0), "en") for i in range(1500)]
    docs = table(spark, rows).withColumn("label", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0))
    monkeypatch.setattr(toxicity, "SHARE_ROWS", 400)  # so that several tasks learn
    monkeypatch.setattr(toxicity, "FAN_IN", 2)
    monkeypatch.setattr(toxicity, "_changes", lambda *given: learned.append(changes(*given)) or learned[-1])
    model = toxicity.fit(docs)
    held_back = docs.where(F.pmod(F.xxhash64("text"), F.lit(toxicity.HELD_BACK)) == 0).count()
    assert {int(total[-1]) for total in learned} == {1500 - held_back}
    new = [(i, made_up_text(rng, i % 4 == 0), "en") for i in range(400)]
    found = toxicity.score_toxicity(table(spark, new), model).collect()
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in found) >= 380


def test_toxicity_without_anything_to_learn(spark):
    empty = table(spark, [])
    assert toxicity.fit(empty.withColumn("label", F.lit(1))) == b""
    same = table(spark, [(1, "a b", "en")])
    assert toxicity.fit(same.withColumn("label", F.lit(1))) == b""
    assert [tuple(r) for r in toxicity.score_toxicity(same, b"").collect()] == [(1, 0.0, False)]
    assert toxicity.score_toxicity(empty, b"").count() == 0
