"""Reports, exports and audits against brute-force Python over the same rows."""

import json
import math
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from tallystream.plans import audits, exports, timeseries
from tests import model

UTC = timezone.utc


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=UTC)


def _day(ts):
    return ts.astimezone(UTC).date()


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def usable_rows(data_dir):
    return model.usable(data_dir)


@pytest.fixture(scope="module")
def titles_map(data_dir):
    return {r["movie_id"]: r["movie_name"] for r in model.load(data_dir, "titles")}


def test_summary_log_compaction(spark, data_dir):
    rows = model.load(data_dir, "summary_records")
    latest = {}
    for r in rows:
        key = r["record_key"]
        if key is None or len(key) != 8:
            continue
        k = int.from_bytes(key, "big", signed=True)
        value = r["record_value"]
        status = "null_value"
        if value is not None:
            try:
                doc = json.loads(value.decode())
                ok = isinstance(doc, dict) and isinstance(doc.get("count"), int) and not isinstance(
                    doc.get("count"), bool) and all(
                    isinstance(doc.get(f), (int, float)) and not isinstance(doc.get(f), bool)
                    or isinstance(doc.get(f), str) for f in ("sum", "average"))
                status = "ok" if ok else "bad"
            except ValueError:
                status = "bad"
        if status == "bad":
            continue
        pos = (r["log_partition"], r["log_offset"])
        if k not in latest or pos > latest[k][0]:
            latest[k] = (pos, status)
    want = {k for k, (_, s) in latest.items() if s == "ok"}
    got = {r.movie_id for r in exports.compact_summary_records(spark, data_dir).collect()}
    assert got == want


def test_bursts_and_spikes(spark, data_dir, usable_rows):
    per_movie = defaultdict(list)
    for r in usable_rows:
        per_movie[r["movie_id"]].append(r)
    want = {}
    gap = timedelta(minutes=10)
    for m, rows in per_movie.items():
        rows = sorted(rows, key=lambda r: r["event_time"])
        cur = [rows[0]]
        for r in rows[1:]:
            if r["event_time"] - cur[-1]["event_time"] >= gap:
                want[(m, cur[0]["event_time"])] = (len(cur), cur[-1]["event_time"] + gap)
                cur = [r]
            else:
                cur.append(r)
        want[(m, cur[0]["event_time"])] = (len(cur), cur[-1]["event_time"] + gap)
    got = {(r.movie_id, _utc(r.burst_start)): (r.ratings, _utc(r.burst_end))
           for r in timeseries.rating_bursts(spark, data_dir).collect()}
    assert got == want
    hourly = Counter()
    for r in usable_rows:
        h = r["event_time"].replace(minute=0, second=0, microsecond=0)
        hourly[(r["movie_id"], h)] += 1
    spikes = set()
    for (m, h), c in hourly.items():
        base = sum(hourly.get((m, h - timedelta(hours=k)), 0) for k in range(1, 25)) / 24
        if c >= 20 and c > 3 * base:
            spikes.add((m, h))
    got = {(r.movie_id, _utc(r.hour_start)) for r in timeseries.rating_spike_alerts(spark, data_dir).collect()}
    assert got == spikes


def test_event_time_windows_and_reconciliation(spark, data_dir, usable_rows):
    closed, _, _ = model.windows(usable_rows, "event_time")
    got = {(r.movie_id, _utc(r.window_start)): r.ratings
           for r in timeseries.event_time_window_counts(spark, data_dir).collect()}
    assert got == closed
    assert all(r.balanced for r in timeseries.window_reconciliation(spark, data_dir).collect())


def _norm(t):
    return unicodedata.normalize("NFC", t).strip().casefold()


def test_publish_and_roundtrip(spark, data_dir):
    reqs = {(r["request_id"], r["seq"]): r for r in model.load(data_dir, "rating_requests")}
    got = exports.publish_ratings(spark, data_dir).collect()
    assert len(got) == len(reqs)
    for r in got:
        q = reqs[(r.request_id, r.seq)]
        doc = json.loads(bytes(r.record_value))
        assert set(doc) == {"movieId", "rating", "movie", "time"}
        assert doc["movieId"] == q["movie_id"] and doc["movie"] == q["movie"]
        assert (doc["rating"] is None) == (q["rating"] is None)
        if q["created_at"] is None:
            assert doc["time"] is None
        else:
            c = q["created_at"].astimezone(UTC)
            h = c.hour % 12 or 12
            assert doc["time"] == f"{c:%d-%m-%Y} {h:02d}:{c:%M:%S}"
        if not q["sorted"]:
            assert r.position == q["seq"] + 1
    for r in exports.time_roundtrip_loss(spark, data_dir).collect():
        assert r.shift_hours == -12
    sorted_pos = exports.sort_request_ratings(spark, data_dir).collect()
    by_req = defaultdict(list)
    for r in sorted_pos:
        by_req[r.request_id].append(r)
    for rid, rows in by_req.items():
        rows.sort(key=lambda r: r.position)
        keys = [(r.movie_id is None, r.movie_id or 0, r.seq) for r in rows]
        assert keys == sorted(keys)


def test_audits(spark, data_dir):
    raw = model.load(data_dir, "rating_log")
    recs = model.records(data_dir)
    timed = model.timed(data_dir)
    usable = {(r["log_partition"], r["log_offset"]) for r in model.usable(data_dir)}
    prof = {r.log_partition: r for r in audits.partition_profile(spark, data_dir).collect()}
    for p in {r["log_partition"] for r in raw}:
        rows = [r for r in raw if r["log_partition"] == p]
        offs = {r["log_offset"] for r in rows}
        g = prof[p]
        assert (g.rows, g.records) == (len(rows), len(offs))
        assert g.offset_gaps == max(offs) - min(offs) + 1 - len(offs)
        assert g.bad == sum(1 for r in recs if r["log_partition"] == p and r["reason"])
        tp = [r for r in timed if r["log_partition"] == p]
        assert g.undated == sum(1 for r in tp if r["event_time"] is None)
        assert g.unusable == sum(1 for r in tp if (p, r["log_offset"]) not in usable)
    groups = defaultdict(set)
    for r in recs:
        if r["record_value"] is not None:
            groups[(r["log_partition"], r["record_key"], bytes(r["record_value"]))].add(r["log_offset"])
    want = {(p, min(o)): len(o) for (p, _, _), o in groups.items() if len(o) > 1}
    got = {(r.log_partition, r.first_offset): r.copies for r in audits.resent_records(spark, data_dir).collect()}
    assert got == want
    want = {}
    for r in recs:
        if r["reason"] is None and r["movie_id"] is not None:
            k = r["record_key"]
            if k is None:
                want[(r["log_partition"], r["log_offset"])] = "null_key"
            elif len(k) != 8:
                want[(r["log_partition"], r["log_offset"])] = "bad_key"
            elif int.from_bytes(k, "big", signed=True) != r["movie_id"]:
                want[(r["log_partition"], r["log_offset"])] = "other_movie"
    got = {(r.log_partition, r.log_offset): r.issue
           for r in audits.key_payload_mismatch(spark, data_dir).collect()}
    assert got == want
    commits = model.load(data_dir, "consumer_offsets")
    ends = defaultdict(int)
    for r in raw:
        ends[r["log_partition"]] = max(ends[r["log_partition"]], r["log_offset"] + 1)
    audit = {(r.group_id, r.log_partition): r for r in audits.commit_audit(spark, data_dir).collect()}
    per = defaultdict(list)
    for c in commits:
        per[(c["group_id"], c["log_partition"])].append(c)
    for k, cs in per.items():
        distinct = sorted({(c["committed_at"], c["committed_offset"]) for c in cs})
        back = sum(1 for a, b in zip(distinct, distinct[1:]) if b[1] < a[1])
        g = audit[k]
        assert (g.commits, g.repeated_rows, g.backwards) == (len(distinct), len(cs) - len(distinct), back)
        assert g.beyond_end == sum(1 for _, o in distinct if k[1] in ends and o > ends[k[1]])
    lag = {(r.group_id, r.log_partition): r for r in audits.consumer_lag(spark, data_dir).collect()}
    for k, cs in per.items():
        latest = max(cs, key=lambda c: (c["committed_at"], c["committed_offset"]))
        offs = {r["log_offset"] for r in raw if r["log_partition"] == k[1]}
        assert lag[k].committed_offset == latest["committed_offset"]
        assert lag[k].lag_records == sum(1 for o in offs if o >= latest["committed_offset"])
