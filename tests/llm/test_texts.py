"""Detectors and tokenizers on single texts, against brute force and the original libraries."""

import os
import random
import re
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallystream.llm import personal_data, secret_scan, sentence_pieces, token_counts
from tallystream.llm.queries import tokenizer_file

ODD = ["", " ", "a<|endoftext|>b", "aaaaaaaaaaaaa", "I'll we've 'tis", "x  \n\n y ", "\x1c a\x85b　  c", "é\U0001f600" * 5,
       "a" * 3000, "ab" * 900, "12345 67.8", "<s>a</s> <0x41>", "你好 世界"]


def random_texts(n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdef 0123456789.@+-()\n'é=:\"") for _ in range(rng.randint(0, 200))) for _ in range(n)]


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer

    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    texts = ODD + random_texts(300)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(definition).count(texts) == expected


def test_bpe_pieces_equal_sentencepiece(spark):
    import sentencepiece

    data = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ODD + random_texts(200)
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    found = sentence_pieces.decode_ids(sentence_pieces.encode_texts(rows, data), data).collect()
    for row in found:
        assert row.ids == (None if row.text is None else library.encode(row.text))
        assert row.decoded == row.text
    assert sentence_pieces.encode_texts(rows.limit(0), data).count() == 0


def test_unigram_pieces_equal_sentencepiece():
    """A small unigram model made up here, written as a protocol buffer."""
    import sentencepiece

    def message(number, body):
        size, out = len(body), b""
        while size > 127:
            out, size = out + bytes([size & 127 | 128]), size >> 7
        return bytes([number << 3 | 2]) + out + bytes([size]) + body

    def piece(text, score, kind=1):
        return message(1, message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))

    letters = [piece(c, -5.0 - i / 10) for i, c in enumerate("abcdefgh▁")]
    pieces = [piece("<unk>", 0, 2), piece("<s>", 0, 3), piece("</s>", 0, 3),
              *[piece(f"<0x{b:02X}>", 0, 6) for b in range(256)], *letters,
              piece("ab", -4.1), piece("▁ab", -4.3), piece("cde", -6.2), piece("bcd", -5.9), piece("▁a", -3.7)]
    trainer = message(2, bytes([0x18, 1]) + b"\x98\x02\x01")
    data = b"".join(pieces) + trainer + message(3, b"\x18\x01\x20\x00\x28\x01")
    assert sentence_pieces.PieceModel.parse(data).byte_fallback
    encoder = sentence_pieces.Encoder(data)
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in ["abcde", "ab abcd  hgf", "a", "bcde cde"]:
        assert np.frombuffer(encoder.encode([text])[0], np.int32).tolist() == library.encode(text)


def plain_spans(text, patterns):
    return sorted((kind, m.start(), m.end()) for kind, pattern, flags, fits in patterns
                  for m in re.finditer(pattern, text, flags) if fits(m))


def test_fixed_patterns_for_personal_data():
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 0, lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 0, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", 0, lambda m: 13 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0, lambda m: 9 <= len(digits(m)) <= 15)]
    # Made-up addresses and numbers.
    extra = ["a@b.c@d.e x@y z@@q.r", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111 5", "+1 (017) 555-7713 + 1",
             "4111111111111111", "me.x@mail7.example.com!!", "0001.2.3.4"]
    for text in extra + random_texts(3000):
        assert sorted(s[:3] for s in personal_data.base_spans(text)) == plain_spans(text, patterns), text


def test_random_field_on_held_out_texts():
    weights = personal_data.trained_weights()
    right = wrong = missed = 0
    for text, entities in personal_data.examples(400, seed=1234):
        found = {s for region in personal_data._regions(text) for s in personal_data.best_spans(text, region, weights)}
        right += len(found & set(entities))
        wrong += len(found - set(entities))
        missed += len(set(entities) - found)
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.95


def test_masking():
    text = "write to ab@c.de or 10.0.0.1"  # made up
    spans = personal_data.find_personal_data(text, personal_data.trained_weights())
    assert personal_data.mask_spans(text, spans) == "write to [email] or [ip]"


def test_fixed_patterns_for_secrets():
    patterns = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.IGNORECASE | re.ASCII, lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)]
    # Made-up credentials.
    extra = ['token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "Api_Key:abc123 PASSWORD=x", "AKIA" + "A1" * 9]
    for text in extra + random_texts(500):
        found = [s[:3] for s in secret_scan.find_secrets(text) if s[3]]
        assert sorted(found) == plain_spans(text, patterns), text


@pytest.mark.parametrize("text, found", [  # made-up credentials
    ('x = "Zk9$fj2Lq0"\nDB_PWD = x\n', ["Zk9$fj2Lq0"]),
    ('private_key: "aB3xx91kLm"', ["aB3xx91kLm"]),
    ("DB_PWD=hunter2Xyz9", ["hunter2Xyz9"]),
    ("[db]\r\nexport AWS_SECRET_ACCESS_KEY=wJalr/K7x+Qz9  # old\r\n", ["wJalr/K7x+Qz9"]),
    ("db:\n  - private_key: aB3xx91kLm#7\n  - port: 5432", ["aB3xx91kLm#7"]),
    ("base=Zk9fj2Lq0\nDB_PWD=${base}\n", ["Zk9fj2Lq0"]),
    ('connect(user=x,private_key="aB3xx91kLm")', ["aB3xx91kLm"]),
    ("self.private_key = private_key\nprivate_key = load_key2(path)\nprivate_key = otherKey7;", []),
    ('title = "my secret garden"\nkeyboard: "qwertyuiop"', []),
])
def test_assignments_are_followed(text, found):
    assert [text[a:b] for _, a, b, base in secret_scan.find_secrets(text) if not base] == found


def test_tokenizer_folder_is_named_by_the_environment():
    assert tokenizer_file("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"])[:1] == b"\n"


def test_rows_of_figures_are_not_personal_data():
    from tallystream.llm.personal_data import find_personal_data, trained_weights
    rng = random.Random(8)
    weights = trained_weights()
    figures = [" ".join(f"{rng.randint(1000, 9999)}" for _ in range(60)),
               " ".join(f"{rng.uniform(0, 99):.2f}" for _ in range(60)),
               "\n".join(" ".join(f"{rng.randint(0, 99999)}" for _ in range(7)) for _ in range(20)),
               "Revenue was 1.250.300 in 2023 and 1.410.900 in 2024, up 12.8 %.", "See ISO 8601-1:2019 and RFC 3339.",
               "2024-01-15 10:22:31,123 INFO took 1532 ms", "order 4539148803436468 was shipped"]
    assert [[s for s in find_personal_data(text, weights) if not s[3]] for text in figures] == [[]] * len(figures)
    # Made-up numbers in formats that the fixed patterns miss.
    for text in ("Please call (030) 555-0143 after six.", "Phone: 212-555-0187", "card 4539.1488.0343.6467 expires soon"):
        assert any(not s[3] for s in find_personal_data(text, weights)), text


# Made-up credentials in several languages' ways of assigning them.
@pytest.mark.parametrize("line", [
    'db_passphrase: str = "hunter2Xyz9"', 'os.environ["DB_PWD"] = "hunter2Xyz9"', 'const pwd: string = "hunter2Xyz9";',
    'db_pwd = """hunter2Xyz9"""', r'db_pwd = "hunt\"er2Xyz9"', 'db_pwd = "hunter" + "2Xyz9"', "pwd: Optional[str] = 'hunter2Xyz9'"])
def test_assignments_in_several_languages(line):
    found = [s for s in secret_scan.find_secrets(f"x = 1\n{line}\ny = 2") if not s[3]]
    assert len(found) == 1 and "hunt" in f"x = 1\n{line}\ny = 2"[found[0][1]:found[0][2]]


@pytest.mark.parametrize("line", [
    "def pwd(path: str = None): return path", 'key: str = "name"', 'keys = {"key": "value", "other": "thing"}',
    'print("key" + "board")', "for key in keys: total += key", 'self.auth = auth', 'label = "private" + "beach"'])
def test_ordinary_code_has_no_secrets(line):
    assert secret_scan.find_secrets(line) == []


def test_long_words_are_counted_like_the_library_does():
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    rng = random.Random(6)
    words = ["x" * 5000, "".join(rng.choice("abcdeiourstn") for _ in range(70000)), "ab" * 1024, "日本" * 900,
             "".join(rng.choice("the") for _ in range(1024)), "short"]
    counter = token_counts.TokenCounter(definition)
    assert counter.count(words) == [len(library.encode(w).ids) for w in words]
