"""A record-at-a-time Python model of the rating jobs, used as a test oracle.

It reads the same Parquet tables with pyarrow and applies the decoding,
event-time, changelog and window rules one record after another, the way a
single-threaded consumer would.  It is deliberately simple and slow; the
Spark jobs must agree with it.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
WIRE = re.compile(r"(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})")
INTEGER = re.compile(r"-?[0-9]+")


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v) -> bool:
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def parse_wire(text: str):
    m = WIRE.fullmatch(text)
    if not m:
        return None
    d, mo, y, h, mi, s = (int(g) for g in m.groups())
    if h > 23 or mi > 59 or s > 59:
        return None
    if h == 12:
        h = 0
    try:
        return datetime(y, mo, d, h, mi, s, tzinfo=UTC)
    except ValueError:
        return None


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def decode(value: bytes | None):
    """(reason, fields) for one record value; reason None when good."""
    if value is None:
        return "null_value", None
    text = value.decode("utf-8", errors="replace")
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        return "empty", None
    try:
        doc = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "not_object", None
    if not isinstance(doc, dict):
        return "not_object", None
    mid = doc.get("movieId")
    if mid is None:
        movie_id = None
    elif _is_int(mid) and -2**63 <= mid < 2**63:
        movie_id = mid
    elif isinstance(mid, str) and INTEGER.fullmatch(mid) and -2**63 <= int(mid) < 2**63:
        movie_id = int(mid)
    else:
        return "bad_movie_id", None
    r = doc.get("rating")
    if r is None:
        rating = None
    elif _is_num(r):
        rating = float(r)
    elif isinstance(r, str):
        try:
            rating = float(r)
        except ValueError:
            return "bad_rating", None
    else:
        return "bad_rating", None
    t = doc.get("time")
    if t is None:
        time = None
    elif _is_num(t):
        time = EPOCH + timedelta(milliseconds=math.floor(t))
    elif isinstance(t, str):
        time = parse_wire(t)
        if time is None:
            return "bad_time", None
    else:
        return "bad_time", None
    movie = doc.get("movie")
    if movie is not None and not isinstance(movie, str):
        movie = json.dumps(movie, separators=(",", ":"))
    return None, {"movie_id": movie_id, "rating": rating, "movie": movie, "time": time}


def records(data_dir: str, log: str = "rating_log") -> list[dict]:
    """Distinct records of a log, decoded."""
    seen = {}
    for row in load(data_dir, log):
        key = (row["log_partition"], row["log_offset"])
        if key in seen:
            continue
        reason, fields = decode(row["record_value"])
        rec = dict(row, reason=reason, **(fields or {}))
        seen[key] = rec
    return list(seen.values())


def timed(data_dir: str, log: str = "rating_log") -> list[dict]:
    """Good records with event_time / has_own_time, by partition and offset."""
    good = sorted((r for r in records(data_dir, log) if r["reason"] is None),
                  key=lambda r: (r["log_partition"], r["log_offset"]))
    high: dict[int, datetime] = {}
    for r in good:
        own = r["time"] if r["time"] is not None and r["time"] >= EPOCH else None
        p = r["log_partition"]
        r["has_own_time"] = own is not None
        r["event_time"] = own if own is not None else high.get(p)
        if own is not None and (p not in high or own > high[p]):
            high[p] = own
    return good


def usable(data_dir: str, log: str = "rating_log") -> list[dict]:
    rows = [r for r in timed(data_dir, log)
            if r["movie_id"] is not None and r["rating"] is not None and r["event_time"] is not None]
    rows.sort(key=lambda r: (r["log_time"], r["log_partition"], r["log_offset"]))
    for i, r in enumerate(rows, 1):
        r["arrival_rank"] = i
    return rows


def changelog(data_dir: str, titles: dict | None = None) -> list[dict]:
    state: dict[int, list] = {}
    out = []
    stream = None
    for r in usable(data_dir):
        s = state.setdefault(r["movie_id"], [0, 0.0, None])
        s[0] += 1
        s[1] += r["rating"]
        s[2] = r["event_time"] if s[2] is None else max(s[2], r["event_time"])
        stream = s[2] if stream is None else max(stream, s[2])
        out.append(dict(log_partition=r["log_partition"], log_offset=r["log_offset"],
                        arrival_rank=r["arrival_rank"], movie_id=r["movie_id"],
                        rating_count=s[0], rating_sum=s[1], rating_avg=s[1] / s[0],
                        movie_name=(titles or {}).get(r["movie_id"]), update_time=s[2],
                        stream_time=stream))
    return out


def windows(rows: list[dict], time_key: str, size_s: int = 20, grace_s: int = 86380):
    """(closed counts, open counts, late rows) over rows in arrival order."""
    counts: dict[tuple, int] = {}
    late = []
    stream = None
    for r in rows:
        t = r[time_key]
        stream = t if stream is None else max(stream, t)
        micros = int((t - EPOCH).total_seconds() * 1_000_000)
        start_us = micros - micros % (size_s * 1_000_000)
        start = EPOCH + timedelta(microseconds=start_us)
        end = start + timedelta(seconds=size_s)
        if end + timedelta(seconds=grace_s) <= stream:
            late.append((r, start, stream))
            continue
        counts[(r["movie_id"], start)] = counts.get((r["movie_id"], start), 0) + 1
    closed, pending = {}, {}
    for (m, start), n in counts.items():
        end = start + timedelta(seconds=size_s)
        (closed if end + timedelta(seconds=grace_s) <= stream else pending)[(m, start)] = n
    return closed, pending, late
