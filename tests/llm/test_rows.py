"""Every operator on small tables: odd rows, empty tables and clashing column names."""

import collections
import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystream.llm import mixing, quality, sharding, syncmers
from tallystream.llm.chat import escape, format_conversations, parse, read_back, render, unescape
from tallystream.llm.personal_data import mask_personal_data, scan_personal_data
from tallystream.llm.secret_scan import scan_secrets
from tallystream.llm import similarity_join
from tallystream.llm.similarity_join import similar_texts

DOCS = "doc_id long, text string, lang string, source string, spans string, shard string"


def words(rng, n):
    return " ".join(rng.choice(["red", "tree", "The", "of", "lamp", "stone", "and", "river", "to", "blue"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null, blank, repeated and long texts, null ids and sources."""
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c", words(rng, 60), words(rng, 20000), "x" * 50000]
    texts += [words(rng, rng.randint(40, 120)) for _ in range(60)]
    texts += [texts[10]] * 20 + [texts[11] + " end"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "kept", "kept") for i, t in enumerate(texts)]
    rows += [(None, "no id", None, None, None, None), rows[9], rows[9]]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_balanced_and_move_little(spark, docs, empty):
    rows = sharding.assign_shards(docs.select("doc_id", "text"), "doc_id", 7).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty.select("doc_id"), "doc_id", 7).count() == 0

    ids = spark.range(20000).withColumnRenamed("id", "doc_id")
    before = sharding.assign_shards(ids, "doc_id", 24).withColumnRenamed("shard", "old")
    after = sharding.assign_shards(ids, "doc_id", 25)
    assert before.join(after, "doc_id").where("old <> shard").count() < 0.12 * 20000


def test_one_key_may_hold_most_rows(spark):
    rows = spark.range(3000).select(F.lit("hot").alias("key"), "id")
    counts = [r["count"] for r in sharding.assign_shards(rows, "key", 8).groupBy("shard").count().collect()]
    assert counts == [375] * 8


def test_syncmers_do_not_depend_on_their_surroundings(spark, empty):
    rng = random.Random(1)
    a, b, c = ([f"w{rng.randrange(10**6)}" for _ in range(300)] for _ in range(3))
    df = spark.createDataFrame([(" ".join(a + b),), (" ".join(c + b),), ("two words",), (None,)], "text string")
    first, second, short, none = [{x.code for x in r.anchors} for r in
                                  syncmers.add_anchors(df, "text").select("anchors").collect()]
    inside = {x.code for x in syncmers.add_anchors(
        spark.createDataFrame([(" ".join(b),)], "text string"), "text").first().anchors}
    assert inside <= first & second and len(inside) > 300 / (syncmers.K - syncmers.S + 1)
    assert len(short) == 1 and not none
    assert syncmers.add_anchors(empty, "text").count() == 0
    alike = syncmers.likeness(F.array(F.lit(1), F.lit(2)), F.array(F.lit(2), F.lit(3)))
    assert spark.range(1).select(alike).first()[0] == pytest.approx(1 / 3)


def test_only_empty_texts_lack_anchors(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in range(1, 20) for _ in range(20)]
    found = syncmers.add_anchors(spark.createDataFrame([(t,) for t in texts], "text string"), "text").collect()
    codes = [tuple(a.code for a in r.anchors) for r in found]
    assert all(codes) and len(set(codes)) == len(texts)


def test_quality_measures_match_a_plain_count(docs, empty):
    for row in quality.apply_rules(docs).collect():
        text = row.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(found, found[1:], found[2:]))
        covered = {j for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1
                   for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(covered))
        assert row.kept == (not row.failed_rules) and (row.n_words >= 50 or not row.kept)
    assert quality.apply_rules(empty).count() == 0


def test_chat_turns_survive_markup(spark):
    for text in ["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST]", "</s", " [/INST] ", "", "\\", "<s><s>"]:
        assert unescape(escape(text)) == text
        assert parse(render(text, text)[0] + render("user", "x")[0]) == [(text, text), ("user", "x")]
    for text in ["<s>[INST] user", "a [/INST]", "[INST]", "<s>"]:  # made-up turns that the parser would let through
        shown, start, end = render("user", text)
        assert shown[start:end] == escape(text) != text
    # Made-up turns, out of order, with nulls and a repeated row.
    turns = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", None), (2, None, None, "a"), (2, 3, "assistant", "b"),
             (2, 3, "assistant", "b"), (None, 0, "user", "c")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_back(format_conversations(df)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\n\nassistant\nyes </s>\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (8, digest("yes </s>"))
    assert (found[2].n_turns, found[2].loss_sha256) == (3, digest("bb"))
    assert found[None].n_turns == 1
    assert read_back(format_conversations(df.limit(0))).count() == 0


def test_detectors_keep_all_rows(docs, empty):
    for scan in (scan_personal_data, scan_secrets):
        found = scan(docs)
        assert found.count() == docs.count() and found.where("size(spans) > 0").count() == 0
        assert scan(empty).count() == 0
    assert mask_personal_data(docs).exceptAll(docs).count() == 0


def test_similar_texts_match_all_pairs(docs, empty):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    sets = {}
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = set(zip(*(w[i:] for i in range(4)))) if len(w) >= 4 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest ids spread over the links until nothing changes
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if before == root:
            break
    found = similar_texts(docs, 4, 85).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(s), root[i]) for i, s in sets.items()}
    assert similar_texts(empty, 4, 85).count() == 0


def test_near_copies_never_become_all_pairs(spark, monkeypatch):
    """Made-up copies of one text with a few words changed: some pairs are similar, all look so."""
    rng = random.Random(8)
    base, sets, rows = [f"w{i}" for i in range(80)], {}, []
    for i in range(240):
        text = list(base)
        for at in rng.sample(range(80), rng.choice([1, 2, 3])):
            text[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
        sets[i] = set(zip(*(text[k:] for k in range(4))))
    root = {i: i for i in sets}
    similar = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(root)
        for a, b in similar:
            root[a] = min(root[a], root[b])
        if before == root:
            break
    for block in (4096, 50):
        monkeypatch.setattr(similarity_join, "BLOCK", block)
        found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
        assert {r.doc_id: r.component_id for r in found} == root

    n = 500
    group = pa.RecordBatch.from_pydict({
        "set_id": pa.array(range(n)), "centre": pa.array([7] * n), "root": pa.array(range(n)),
        "i": pa.array([0] * n, pa.int32()), "j": pa.array([0] * n, pa.int32()), "side": pa.array([0] * n, pa.int32()),
        "n_shingles": pa.array([20] * n), "sketch": pa.array([b"12345678"] * n)})
    returned = pa.Table.from_batches(similarity_join._possible_pairs([group.slice(0, 200), group.slice(200)], 85))
    assert sorted(returned["a"].to_pylist()) == list(range(n)) and returned["b"].null_count == n


@pytest.mark.parametrize("weights", [
    {"a": 5000, "b": 3000, "c": 1999, "d": 1},
    {"big": 9.5, **{f"s{i}": 1.0 for i in range(19)}},
    {f"s{i}": (i + 1) ** 0.5 for i in range(30)},
])
def test_every_prefix_follows_the_weights(weights):
    total, seen = sum(weights.values()), collections.Counter()
    order = mixing.turns(weights, dict.fromkeys(weights, 0))
    for n, source in enumerate(itertools.islice(order, 60000), 1):
        seen[source] += 1
        assert all(abs(seen[s] * total - n * w) < total for s, w in weights.items())


def test_runs_of_turns_join_without_a_seam(monkeypatch):
    blocks, weights = {"a": 900, "b": 250, "c": 31, "d": 0}, {"a": 3.0, "b": 1.7, "c": 0.01, "d": 1.0}
    whole = [x for run in mixing.plan(blocks, weights) for x in mixing.slots_of(run).items()]
    monkeypatch.setattr(mixing, "RUN_SLOTS", 7)
    monkeypatch.setattr(mixing, "SLOTS_PER_SOURCE", 1)
    found = collections.defaultdict(list)
    for run in mixing.plan(blocks, weights):
        for source, (first, slots) in mixing.slots_of(run).items():
            assert first == len(found[source])
            found[source] += slots
    assert sorted(sum(found.values(), [])) == list(range(1181))
    assert {s: len(x) for s, x in found.items()} == {"a": 900, "b": 250, "c": 31}
    assert all(found[s][first:first + len(slots)] == slots for s, (first, slots) in whole)


def test_many_sources_need_few_states():
    blocks = {f"site{i}": 1 + i % 90 for i in range(2000)}
    runs = mixing.plan(blocks, {s: n ** 0.5 for s, n in blocks.items()})
    assert sum(len(sources) for _, _, sources in runs) <= sum(blocks.values()) / mixing.SLOTS_PER_SOURCE + len(blocks)
    found = collections.Counter()
    for run in runs:
        for source, (first, slots) in mixing.slots_of(run).items():
            assert first == found[source]
            found[source] += len(slots)
    assert found == blocks


def test_mixing_places_every_row_once(docs, empty, spark):
    found = mixing.mix_sources(docs)
    places = [r.position for r in found.select("position").collect()]
    assert len(set(places)) == len(places) == docs.count()
    assert found.drop("slot", "position").exceptAll(docs).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    many = spark.range(9000).select("id", F.when(F.col("id") < 6000, "big").otherwise("small").alias("source"))
    first = mixing.mix_sources(many, key="id", weights={"big": 1, "small": 1}).orderBy("position").limit(3200)
    counts = {r.source: r["count"] for r in first.groupBy("source").count().collect()}
    assert abs(counts["big"] - counts["small"]) <= 2 * mixing.BLOCK_ROWS


def test_large_conversation_ids_stay_apart(spark):
    ids = [2**53, 2**53 + 1, None]  # as doubles, the first two are equal
    turns = spark.createDataFrame([(i, 0, "user", "hello") for i in ids],  # made-up turns
                                  "conv_id long, turn long, role string, text string").coalesce(1)
    found = read_back(format_conversations(turns)).collect()
    assert {(r.conv_id, r.n_turns) for r in found} == {(i, 1) for i in ids}


def test_anchors_are_whole_runs_of_words(spark):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choice("abcdef") for _ in range(6)) for _ in range(n)) for n in [7] * 40 + [8] * 40 + [60]]
    rows = syncmers.add_anchors(spark.createDataFrame([(t,) for t in texts], "text string"), "text").collect()
    for r in rows:
        n = len(r.text.split())
        assert [a.position for a in r.anchors] == [0] if n == syncmers.K - 1 else all(
            a.position + syncmers.K <= n for a in r.anchors)


def units_of(text):
    """The text's words, long ones as single characters."""
    return [w for word in re.findall(r"[^ \t-\r]+", text)
            for w in (list(word) if len(word) > syncmers.LONGEST else [word])]


def test_anchors_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [words(rng, 90), "".join(rng.choice("天地玄黄宇宙洪荒日月𠀀") for _ in range(400)),
             words(rng, 20) + " " + "".join(rng.choice("abcdefgh") for _ in range(70)) + "\n" + words(rng, 5)]
    units = [units_of(t) for t in texts]
    pairs = sorted({p for u in units for p in zip(u, u[1:])})
    code = {(r.a, r.b): r.h for r in spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", F.xxhash64("a", "b").alias("h")).collect()}
    found = syncmers.add_anchors(spark.createDataFrame(list(enumerate(texts)), "n long, text string"), "text").collect()
    for r in found:
        u, k, last = units[r.n], syncmers.K, syncmers.K - syncmers.S
        inner = [[code[p] for p in zip(u[i:i + k], u[i + 1:i + k])] for i in range(len(u) - k + 1)]
        assert [a.position for a in r.anchors] == [
            i for i, h in enumerate(inner) if min(h[0], h[last]) == min(h)]


def test_texts_without_blanks_are_compared_by_characters(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefghijkl") for _ in range(1600))
    other = "".join(rng.choice("abcdefghijkl") for _ in range(1600))
    changed = text[:800] + "z" + text[801:]
    a, b, c = [r.codes for r in syncmers.add_anchors(
        spark.createDataFrame([(0, text), (1, changed), (2, other)], "n long, text string"), "text")
        .orderBy("n").select(F.col("anchors.code").alias("codes")).collect()]
    assert len(set(a) & set(b)) / len(set(a) | set(b)) > 0.95 and len(set(a) & set(c)) < 0.05 * len(a)
