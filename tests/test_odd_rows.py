"""The brute-force checks again, on the small tables with NULLs, repeated rows and
repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import pipelines
from tests import test_search_vectors_docs as search_checks
from tests import test_timeseries_tasks as series_checks

CHECKS = [series_checks.test_task_states_match_a_sequential_replay,
          series_checks.test_parsed_points_match_a_line_by_line_parse,
          series_checks.test_series_aggregates_match_points,
          search_checks.test_bm25_matches_a_direct_computation,
          search_checks.test_bool_filters_restrict_but_do_not_score,
          search_checks.test_text_chunks_match_python_split]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("check", CHECKS, ids=[c.__name__ for c in CHECKS])
def test_check_holds_on_odd_rows(spark, odd, check):
    check(spark, odd)


def test_flight_load_on_odd_rows(spark, odd):
    flight, feed = spark.read.parquet(f"{odd}/flight.parquet"), spark.read.parquet(f"{odd}/flight_feed.parquet")
    table, classified = pipelines.load_flights(flight, feed, spark.read.parquet(f"{odd}/aircraft.parquet"))
    assert table.select("id").distinct().count() == table.count()
    for r in pipelines.ingest_report(classified).collect():
        assert (r.inserted + r.already_present + r.skipped == r.records) if r.accepted else r.inserted == 0
    assert table.where(F.col("flight_number").isNull() | (F.col("flight_number") == "")).count() == \
        flight.where(F.col("flight_number").isNull() | (F.col("flight_number") == "")).count()
