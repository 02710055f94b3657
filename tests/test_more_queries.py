"""More queries against brute-force Python over the same rows."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest
from tallystream.plans import audits, exports, timeseries
from tests import model

UTC = timezone.utc


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=UTC)


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def timed_rows(data_dir):
    return model.timed(data_dir)


@pytest.fixture(scope="module")
def usable_rows(data_dir):
    return model.usable(data_dir)


def test_quality_and_partition_time(spark, data_dir, timed_rows):
    names = {t["movie_id"] for t in model.load(data_dir, "titles")}
    want = defaultdict(Counter)
    for r in timed_rows:
        c = want[r["log_time"].astimezone(UTC).date()]
        x = r["rating"]
        c["records"] += 1
        c["null_movie"] += r["movie_id"] is None
        c["null_rating"] += x is None
        c["null_time"] += r["time"] is None
        c["fallback_time"] += r["event_time"] is not None and not r["has_own_time"]
        c["nan_rating"] += x is not None and math.isnan(x)
        c["out_of_range"] += x is not None and not math.isnan(x) and not 0 <= x <= 10
        c["late_payload"] += r["has_own_time"] and r["time"] < r["log_time"] - timedelta(hours=1)
        c["untitled"] += r["movie_id"] is not None and r["movie_id"] not in names
    got = {r.day: r for r in audits.rating_quality_profile(spark, data_dir).collect()}
    assert set(got) == set(want)
    for day, c in want.items():
        for k, v in c.items():
            assert got[day][k] == v, (day, k)
    per = defaultdict(list)
    for r in timed_rows:
        per[r["log_partition"]].append(r)
    got = {r.log_partition: r for r in audits.partition_time_progress(spark, data_dir).collect()}
    for p, rows in per.items():
        own = [r for r in rows if r["has_own_time"]]
        g = got[p]
        assert g.records == len(rows) and g.own_time == len(own)
        assert g.borrowed == sum(1 for r in rows if r["event_time"] is not None and not r["has_own_time"])
        assert g.undated == sum(1 for r in rows if r["event_time"] is None)
        assert _utc(g.partition_time) == (max(r["event_time"] for r in own) if own else None)
        assert g.first_dated_offset == (min(r["log_offset"] for r in own) if own else None)


def test_delay_quantiles(spark, data_dir, timed_rows):
    per = defaultdict(list)
    for r in timed_rows:
        if r["has_own_time"]:
            per[r["log_partition"]].append((r["log_time"] - r["event_time"]).total_seconds())
    for g in timeseries.ingest_delay_quantiles(spark, data_dir).collect():
        xs = sorted(per[g.log_partition])
        n = len(xs)
        assert g.rows == n and _same(g.max, xs[-1])
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, math.ceil(0.01 * n))


def test_time_series(spark, data_dir, usable_rows):
    def window_sums(width, step):
        out = defaultdict(list)
        for r in usable_rows:
            us = int((r["event_time"] - model.EPOCH).total_seconds() * 1e6)
            last = us - us % (step * 10**6)
            start = last
            while start > us - width * 10**6:
                out[(r["movie_id"], start)].append(r["rating"])
                start -= step * 10**6
        return out

    hourly = window_sums(3600, 3600)
    got = {(r.movie_id, int((_utc(r.window_start) - model.EPOCH).total_seconds() * 1e6)): r
           for r in timeseries.hourly_movie_ratings(spark, data_dir).collect()}
    assert set(got) == set(hourly)
    for k, xs in hourly.items():
        assert got[k].ratings == len(xs) and _same(got[k].rating_sum, sum(xs))
    hop = window_sums(3600, 900)
    got = {(r.movie_id, int((_utc(r.window_start) - model.EPOCH).total_seconds() * 1e6)): r
           for r in timeseries.hopping_rating_counts(spark, data_dir).collect()}
    assert set(got) == set(hop)
    for k, xs in hop.items():
        assert got[k].ratings == len(xs) and _same(got[k].rating_avg, sum(xs) / len(xs))
    daily = defaultdict(list)
    for r in usable_rows:
        daily[(r["movie_id"], r["event_time"].astimezone(UTC).date())].append(r["rating"])
    got = {(r.movie_id, r.day): r for r in timeseries.daily_movie_summary(spark, data_dir).collect()}
    assert set(got) == set(daily)
    for k, xs in daily.items():
        assert got[k].ratings == len(xs) and _same(got[k].rating_sum, sum(xs))


def test_stored_summary_check(spark, data_dir):
    rows = exports.compact_summary_records(spark, data_dir).collect()
    want = {}
    for r in rows:
        if r.rating_count == 0:
            want[r.movie_id] = "zero_count"
        else:
            e = r.rating_sum / r.rating_count
            if math.isnan(e) != math.isnan(r.rating_avg) or (
                    not math.isnan(e) and abs(r.rating_avg - e) > 1e-9 * abs(e)):
                want[r.movie_id] = "stale_average"
    got = {r.movie_id: r.issue for r in exports.stored_summary_check(spark, data_dir).collect()}
    assert got == want


def test_hot_movies_per_partition(spark, data_dir, usable_rows):
    per = defaultdict(Counter)
    for r in usable_rows:
        per[r["log_partition"]][r["movie_id"]] += 1
    want = set()
    for p, c in per.items():
        total = sum(c.values())
        for i, (m, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5], 1):
            want.add((p, i, m, n, round(n / total, 9)))
    got = {(r.log_partition, r.rank, r.movie_id, r.ratings, round(r.share, 9))
           for r in audits.hot_movies_per_partition(spark, data_dir).collect()}
    assert got == want
