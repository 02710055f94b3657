"""Column functions on small, hand-made rows (values below are made up for the tests)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tallystream.functions.wire_time import format_wire_time, parse_wire_time
from tallystream.operators.ingest import decode_rating_log

# Made-up record values covering each decoding rule.
CODEC_CASES = [
    ('{"movieId":1,"rating":5} x', "not_object", None, None),
    ('{"movieId":1,"rating":5} {"movieId":2}', "not_object", None, None),
    ('{"movieId":1,"rating":5},{"movieId":2}', "not_object", None, None),
    ('{"movieId":1,"rating":7,"x":1}', None, 1, 7.0),
    ('{"movieId":"1","rating":"7.5"}', None, 1, 7.5),
    ('{"movieId":1.9,"rating":7}', "bad_movie_id", None, None),
    ('{"movieId":"abc","rating":7}', "bad_movie_id", None, None),
    ('{"movieId":1,"rating":"NaN"}', None, 1, float("nan")),
    ('{"movieId":1,"rating":"seven"}', "bad_rating", None, None),
    ('{"movieId":1,"rating":true}', "bad_rating", None, None),
    ("{}", None, None, None),
    ('{"movieid":1}', None, None, None),
    ("{bad", "not_object", None, None),
    ('[{"movieId":1}]', "not_object", None, None),
    ("{'movieId':1}", "not_object", None, None),
    ("null", "not_object", None, None),
    ("", "empty", None, None),
    ("  \n", "empty", None, None),
    ("\u0000\u0000", "not_object", None, None),
    (None, "null_value", None, None),
    ('{"movieId":2,"rating":5,"time":"32-05-2023 01:05:09"}', "bad_time", None, None),
    ('{"movieId":2,"rating":5,"time":"01-05-2023 24:05:09"}', "bad_time", None, None),
    ('{"movieId":2,"rating":5,"time":true}', "bad_time", None, None),
]


def test_decode_cases(spark):
    rows = [(0, i, datetime(2026, 5, 1), None, None if v is None else v.encode())
            for i, (v, *_rest) in enumerate(CODEC_CASES)]
    raw = spark.createDataFrame(rows, "log_partition int, log_offset long, log_time timestamp, "
                                      "record_key binary, record_value binary")
    got = {r.log_offset: r for r in decode_rating_log(raw).collect()}
    for i, (value, reason, movie_id, rating) in enumerate(CODEC_CASES):
        r = got[i]
        assert r.reason == reason, (value, r.reason)
        if reason is None:
            assert r.movie_id == movie_id, value
            if rating is not None and rating != rating:
                assert r.rating != r.rating
            else:
                assert r.rating == rating, value


@pytest.mark.parametrize("text,expected", [
    ("01-05-2023 01:05:09", datetime(2023, 5, 1, 1, 5, 9)),
    ("01-05-2023 12:05:09", datetime(2023, 5, 1, 0, 5, 9)),
    ("01-05-2023 13:05:09", datetime(2023, 5, 1, 13, 5, 9)),
    ("01-05-2023 00:05:09", datetime(2023, 5, 1, 0, 5, 9)),
    ("1-5-2023 1:5:9", datetime(2023, 5, 1, 1, 5, 9)),
    ("32-05-2023 01:05:09", None),
    ("29-02-2023 01:05:09", None),
    ("01-05-2023 01:60:09", None),
    ("01-05-2023 01:05:09\n", None),
])
def test_parse_wire_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_wire_time(F.col("t"))).first()[0]
    assert got == expected


def test_format_wire_time(spark):
    df = spark.createDataFrame([(datetime(2026, 5, 20, 17, 21, 34, 701275),),
                                (datetime(2026, 5, 1, 0, 5, 9),),
                                (datetime(2026, 5, 1, 12, 5, 9),), (None,)], "ts timestamp")
    got = [r[0] for r in df.select(format_wire_time(F.col("ts"))).collect()]
    assert got == ["20-05-2026 05:21:34", "01-05-2026 12:05:09", "01-05-2026 12:05:09", None]


def test_global_row_number_matches_a_sort(spark):
    from tallystream.operators.running import global_row_number
    # Made-up scores with many ties on the leading key.
    rows = [(i, float((i * 37) % 11), i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score double, g int")
    got = {r.id: r.n for r in global_row_number(
        df, [("score", False), ("id", True)], "n", buckets=8).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i for i, r in enumerate(want, 1)}


def test_decoder_edges(spark):
    # Values made up for this test.
    from tallystream.functions.json_codec import decode_rating_values
    values = {'{"movieId":1,"rating":5,"rating":6}': (None, 6.0),
              '{"movieId":1,"x":1,"x":2,"rating":"7.5"}': (None, 7.5),
              '{"movieId":1,"rating":"5d"}': ("bad_rating", None),
              '{"movieId":1,"rating":"0x1p3"}': ("bad_rating", None),
              '{"movieId":1,"rating":5,"time":253402300800000}': (None, 5.0)}
    rows = spark.createDataFrame([(v,) for v in values], "raw_value string")
    found = decode_rating_values(rows).select("raw_value", "reason", "rating").collect()
    assert {r.raw_value: (r.reason, r.rating) for r in found} == values


def test_text_after_an_object_makes_a_value_bad(spark):
    from tallystream.functions.json_codec import decode_rating_values
    from tallystream.operators.exports import decode_summaries
    rating, summary = '{"movieId":1,"rating":5}', '{"movieId":1,"count":1,"sum":5,"average":5}'
    tails = ["", " \n", "] {}", "} {}", " {}", ",{}", ",1] {}", " x"]  # only the first two are blank
    got = decode_rating_values(spark.createDataFrame([(rating + t,) for t in tails], "raw_value string"), "raw_value")
    assert [r.reason for r in got.collect()] == [None, None] + ["not_object"] * 6
    records = spark.createDataFrame([(0, i, None, None, (summary + t).encode()) for i, t in enumerate(tails)],
                                    "log_partition int, log_offset long, log_time timestamp, record_key binary, record_value binary")
    assert [r.status for r in decode_summaries(records).orderBy("log_offset").collect()] == ["ok"] * 2 + ["bad"] * 6
