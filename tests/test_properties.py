"""Random small logs: the Spark jobs agree with the record-at-a-time model.

The generated records are made up for the test: two log partitions, a few
movies, ratings that may be null, NaN or out of range, and times that may
be missing, before the epoch, or out of order.
"""

import json
import math
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tests import model

T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)

record = st.tuples(
    st.integers(0, 1),                                            # log partition
    st.one_of(st.none(), st.integers(0, 4)),                      # movie id
    st.one_of(st.none(), st.just(float("nan")), st.floats(0, 11, allow_nan=False)),
    st.one_of(st.none(), st.just(-5_000), st.integers(0, 200_000)),  # payload time, seconds
)


def _write(rows) -> str:
    folder = tempfile.mkdtemp(prefix="tallystream-prop-")
    offsets = {0: 100, 1: 500}
    cols = {k: [] for k in ("log_partition", "log_offset", "log_time", "record_key", "record_value")}
    for i, (part, movie, rating, secs) in enumerate(rows):
        offsets[part] += 1
        doc = {"movieId": movie, "rating": "NaN" if rating is not None and math.isnan(rating) else rating,
               "movie": "m", "time": None if secs is None else int(secs * 1000)}
        cols["log_partition"].append(part)
        cols["log_offset"].append(offsets[part])
        cols["log_time"].append(T0 + timedelta(seconds=10 * i))
        cols["record_key"].append(None)
        cols["record_value"].append(json.dumps(doc).encode())
    schema = pa.schema([("log_partition", pa.int32()), ("log_offset", pa.int64()),
                        ("log_time", pa.timestamp("us", tz="UTC")), ("record_key", pa.binary()),
                        ("record_value", pa.binary())])
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, "rating_log.parquet"))
    titles = pa.table({"movie_id": pa.array([0, 1, 2], pa.int64()),
                       "movie_name": pa.array(["a", None, "c"], pa.string())})
    pq.write_table(titles, os.path.join(folder, "titles.parquet"))
    return folder


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


# Made-up record values: valid ratings and deliberately broken variants of them.
field_value = st.one_of(
    st.none(), st.integers(-5, 2**63 - 1), st.floats(-1e3, 1e3, allow_nan=False),
    st.sampled_from(["7.5", "NaN", "abc", "", "1.9", "12", "-3", " 4"]), st.booleans(),
    st.just([1]), st.just({"x": 1}))
time_value = st.one_of(
    st.none(), st.integers(-10**12, 4 * 10**12),
    st.sampled_from(["01-05-2026 01:05:09", "1-5-2026 1:5:9", "32-05-2026 01:05:09",
                     "01-05-2026 24:00:00", "29-02-2024 12:00:00", "29-02-2023 12:00:00",
                     "01-05-2026 13:59:59", "01/05/2026 01:05:09", "01-05-2026 01:05"]))
document = st.fixed_dictionaries(
    {}, optional={"movieId": field_value, "rating": field_value, "time": time_value,
                  "movie": st.text(max_size=5), "movieid": st.integers(0, 3)})


def _mutate(text: str, how: str) -> str:
    if how == "truncate":
        return text[: max(1, len(text) // 2)]
    if how == "array":
        return "[" + text + "]"
    if how == "quotes":
        return text.replace('"', "'")
    if how == "spaces":
        return "  " + text + "\n"
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(document, st.sampled_from(["keep", "keep", "truncate", "array",
                                                     "quotes", "spaces"])),
                min_size=1, max_size=60))
def test_decoding_follows_the_model(spark, docs):
    from tallystream.operators.ingest import decode_rating_log
    rows = [(0, i, T0, None, _mutate(json.dumps(d), how).encode()) for i, (d, how) in enumerate(docs)]
    raw = spark.createDataFrame(rows, "log_partition int, log_offset long, log_time timestamp, "
                                      "record_key binary, record_value binary")
    got = {r.log_offset: r for r in decode_rating_log(raw).collect()}
    for i, (_, _, _, _, value) in enumerate(rows):
        reason, fields = model.decode(value)
        g = got[i]
        assert g.reason == reason, (value, g.reason, reason)
        if reason is None:
            assert g.movie_id == fields["movie_id"], value
            assert _same(g.rating, fields["rating"]) or (g.rating is None and fields["rating"] is None)
            want_time = fields["time"]
            assert (g.time is None) == (want_time is None), value
            if want_time is not None:
                assert g.time.replace(tzinfo=timezone.utc) == want_time, value
