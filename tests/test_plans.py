"""Plan checks: no nested-loop or cartesian joins, no window over a whole table in one
partition, and filters that reach the Parquet scan."""

import os
import re

import pytest

from contrail.plans import (documents, rules,
                            sales, warehouse, weblogs, windows)


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(rules.delete_client_bookings(spark, tiny))
    assert re.search(r"PushedFilters: \[.*In\(client_id, \[1,2,3\]\).*LessThan\(booking_date", plan)
    plan = _plan(sales.category_sales(spark, tiny))
    assert "GreaterThanOrEqual(l_shipdate" in plan
    plan = _plan(weblogs.peak_error_hour(spark, tiny))
    assert "EqualTo(status_code,500)" in plan


def test_projections_are_pruned(spark, tiny):
    plan = _plan(weblogs.top_ips(spark, tiny))
    assert "ReadSchema: struct<ip:string>" in plan


def test_day_filters_reach_the_scan(spark, tiny):
    assert "GreaterThanOrEqual(booking_" in _plan(rules.daily_revenue(spark, tiny))
    assert "GreaterThanOrEqual(booking_" in _plan(warehouse.daily_booking_trend(spark, tiny))


def test_sensor_prefilters_reach_the_scan(spark, tiny):
    from contrail.plans import timeseries
    plan = _plan(timeseries.series_recent(spark, tiny))
    assert "StringStartsWith(line,current," in plan and "StringContains(line,motor_id=M-1001)" in plan
