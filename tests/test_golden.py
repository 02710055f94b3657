"""Fixed traces with known answers.

The 13-record trace and its expected rows are made up for the test: one log
partition, event times given in seconds after 2024-01-01 UTC, covering a
missing first time, out-of-order ratings, rows dropped for a null movie or
rating, a late rating and windows closed exactly at the one-day limit.
"""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from tallystream.operators.changelog import rating_changelog
from tallystream.operators.event_time import assign_event_time, order_usable
from tallystream.operators.ingest import typed_ratings
from tallystream.operators.windows import place_in_windows, window_counts
from tests.conftest import data_root

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)

# (offset, movie_id, rating, seconds after T0 or None)
TRACE = [
    (0, 0, 9.0, None), (1, 0, 8.0, 5), (2, 1, 4.0, 19), (3, 0, 6.0, 25), (4, 0, 10.0, 3),
    (5, 1, 5.0, None), (6, None, 7.0, 45), (7, 1, None, 30), (8, 4, 3.0, None),
    (9, 2, 7.0, 86400), (10, 3, 3.0, 1), (11, 1, 9.0, 2), (12, 2, 8.0, 86420),
]
# Title list used with the trace.
TITLES = [(0, "Top Gun II"), (1, "Gladiator"), (2, "London Has Fallen"), (3, "Blood Diamond"),
          (4, "Troy")]


def _secs(ts):
    return int((ts.replace(tzinfo=timezone.utc) - T0).total_seconds())


@pytest.mark.parametrize("scale,expected", [
    ("sf0.001", dict(null_times=59, changelog=976, movies=15, moved=80, late=11, windows=890,
                     closed=854)),
    ("sf0.01", dict(null_times=589, changelog=9783, movies=150, moved=789, late=125, windows=8961,
                    closed=8667)),
])
def test_events_with_nulls_and_disorder(spark, scale, expected):
    """The shared events table turned into a keyed log with nulls, old and missing times."""
    path = os.path.join(data_root(), scale, "events.parquet")
    events = spark.read.parquet(path)
    ms = F.unix_millis(F.col("ts").cast("timestamp"))
    eid = F.col("event_id")
    time_ms = (F.when(eid % 17 == 0, F.lit(None))
               .when(eid % 13 == 0, ms - 172_800_000)
               .when(eid % 11 == 0, ms - 7_200_000)
               .otherwise(ms))
    value = F.to_json(F.struct(
        F.when(eid % 97 != 1, F.col("user_id")).alias("movieId"),
        F.when(eid % 89 != 2, F.col("value")).alias("rating"),
        time_ms.alias("time")), {"ignoreNullFields": "false"})
    raw = events.select(F.lit(0).alias("log_partition"), eid.alias("log_offset"),
                        F.col("ts").cast("timestamp").alias("log_time"),
                        F.lit(None).cast("binary").alias("record_key"),
                        F.encode(value, "UTF-8").alias("record_value"))
    timed = assign_event_time(typed_ratings(raw))
    assert timed.where(~F.col("has_own_time")).count() == expected["null_times"]
    changelog = rating_changelog(order_usable(timed)).cache()
    assert changelog.count() == expected["changelog"]
    assert changelog.select("movie_id").distinct().count() == expected["movies"]
    assert changelog.where(F.col("update_time") != F.col("event_time")).count() == expected["moved"]
    placed = place_in_windows(changelog, "update_time")
    assert placed.where("late").count() == expected["late"]
    counts = window_counts(placed, "update_count")
    assert counts.count() == expected["windows"]
    assert counts.where("closed").count() == expected["closed"]
    changelog.unpersist()
