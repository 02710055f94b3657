"""Physical plans keep the properties the jobs rely on at scale."""

import re

from tallystream.operators.changelog import CHANGELOG_COLUMNS
from tallystream.operators.ingest import ingest_records, rating_numbers
from tallystream.plans import base
from tallystream.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_is_parsed_once(spark, data_dir):
    plan = _plan(ingest_records(read_table(spark, data_dir, "rating_log")))
    assert plan.count("parseJson") == 1


def test_running_values_never_gather_the_log(spark, data_dir):
    from tallystream.operators.changelog import rating_changelog
    plan = _plan(rating_changelog(base.ordered(spark, data_dir), base.titles(spark, data_dir)))
    singles = plan.count("SinglePartition")
    assert singles <= 1
    assert re.search(r"Window \[.*windowspecdefinition\(movie_id#\d+L?, __block", plan)


def test_copies_are_looked_for_after_the_exchange_only(spark, data_dir):
    plan = _plan(rating_numbers(ingest_records(read_table(spark, data_dir, "rating_log"))))
    found, exchange, before = plan.partition("Exchange hashpartitioning(log_partition")
    assert "Aggregate" in found and exchange and "Aggregate" not in before
    assert "Sort" not in plan


def test_event_times_are_stored_without_titles(spark, data_dir):
    assert "movie" not in base.timed(spark, data_dir).columns


def test_ordered_ratings_are_stored_without_working_columns(spark, data_dir):
    assert not {"time", "has_own_time", "__slice"} & set(base.ordered(spark, data_dir).columns)


def test_updates_are_stored_without_working_columns(spark, data_dir):
    assert base.changelog(spark, data_dir).columns == [*CHANGELOG_COLUMNS, "stream_time"]
