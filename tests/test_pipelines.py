import json
import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import pipelines as pl


def test_airline_load_is_idempotent_and_rejects_whole_files(spark, sf):
    lines = spark.read.parquet(f"{sf}/airline.parquet")
    empty = spark.createDataFrame([], pl.AIRLINE_SCHEMA)
    once, rejected = pl.load_airlines(empty, lines)
    twice, _ = pl.load_airlines(once, lines)
    assert sorted(once.collect()) == sorted(twice.collect())
    bad = {r.source_file for r in rejected.collect()}
    good_codes = {r.iata_code for r in once.collect()}
    assert all(2 <= len(c) <= 3 and c == c.upper() for c in good_codes)
    for r in lines.collect():
        if r.source_file not in bad:
            assert r.iata_code.strip().upper() in good_codes


def test_airline_rules_on_made_up_lines(spark):
    rows = [("a.csv", 2, " ab\t", " Alpha Air "), ("a.csv", 3, "AB", "Alpha Air Group"),
            ("b.csv", 2, "CD", "Charlie"), ("b.csv", 3, "X", "Too Short"),
            ("c.csv", 2, "ab", "Alpha  Again")]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, iata_code string, name string")
    table, rejected = pl.load_airlines(spark.createDataFrame([], pl.AIRLINE_SCHEMA), lines)
    assert dict(table.collect()) == {"AB": "Alpha  Again"}
    assert [(r.source_file, r.line_no) for r in rejected.collect()] == [("b.csv", 3)]


def test_flight_load_counts_add_up_and_rerun_inserts_nothing(spark, sf):
    flight = spark.read.parquet(f"{sf}/flight.parquet")
    feed = spark.read.parquet(f"{sf}/flight_feed.parquet")
    aircraft = spark.read.parquet(f"{sf}/aircraft.parquet")
    table, classified = pl.load_flights(flight, feed, aircraft)
    report = pl.ingest_report(classified).collect()
    inserted = sum(r.inserted for r in report)
    assert table.count() == flight.count() + inserted
    assert table.select("id").distinct().count() == table.count()
    for r in report:
        if r.accepted:
            assert r.inserted + r.already_present + r.skipped == r.records
        else:
            assert r.inserted == r.already_present == r.skipped == 0
    again, classified2 = pl.load_flights(table, feed, aircraft)
    assert sum(r.inserted for r in pl.ingest_report(classified2).collect()) == 0


def test_flight_feed_rules_on_made_up_records(spark):
    flight = spark.createDataFrame([(1, "AA1", 10)], "id bigint, flight_number string, aircraft_id bigint").select(
        "id", "flight_number", "aircraft_id", F.lit(None).cast("timestamp").alias("departure_time"),
        F.lit(None).cast("timestamp").alias("arrival_time"), F.lit(1).alias("status_id"),
        F.array().cast("array<string>").alias("flight_tags"),
        F.lit(None).cast("struct<lower:timestamp,upper:timestamp,lower_inc:boolean,upper_inc:boolean>").alias("booking_window"),
        F.lit(None).cast("timestamp").alias("actual_departure"))
    aircraft = spark.createDataFrame([(10, "M", 100, "AA")], "id bigint, model string, capacity int, airline_iata_code string")
    schema = ("source_file string, record_no int, id bigint, flight_number string, aircraft_id bigint, "
              "departure_time string, arrival_time string, status_id int, flight_tags array<string>, "
              "booking_window string, actual_departure string")
    good = ("2025-01-01 10:00:00+03", "2025-01-01 12:00:00Z")
    rows = [("a", 0, 1, "AA1", 10, *good, 1, None, None, None),          # already present
            ("a", 1, 2, "AA2", 10, *good, 1, None, '["2025-01-01 00:00:00+00", "2025-01-02 00:00:00+00"]', None),
            ("a", 2, 3, "AA3", 99, *good, 1, ["x"], None, None),         # unknown aircraft
            ("b", 0, 2, "AA2", 10, *good, 2, None, None, None),          # inserted by an earlier record
            ("c", 0, 4, "AA4", 10, "2025-01-01 12:00:00Z", "2025-01-01 11:00:00Z", 1, None, None, None)]
    feed = spark.createDataFrame(rows, schema)
    table, classified = pl.load_flights(flight, feed, aircraft)
    got = {r.source_file: (r.accepted, r.records, r.inserted, r.already_present, r.skipped)
           for r in pl.ingest_report(classified).collect()}
    assert got == {"a": (True, 3, 1, 1, 1), "b": (True, 1, 0, 1, 0), "c": (False, 1, 0, 0, 0)}
    new = table.where("id = 2").first()
    assert new.flight_tags == [] and new.booking_window.lower_inc and new.booking_window.upper_inc
    assert new.departure_time.isoformat().startswith("2025-01-01T07:00")
    fares = pl.fares_for_new_flights(classified.where("outcome = 'inserted'"), aircraft).collect()
    assert sorted((r.fare_class_id, r.price, r.available_seats) for r in fares) == [(1, 10000, 100), (2, 25000, 100), (3, 50000, 100)]


def test_feed_changes_are_field_level(spark, sf):
    changes = pl.flight_feed_changes(spark, sf)
    flight = {r.id: r for r in spark.read.parquet(f"{sf}/flight.parquet").collect()}
    for r in changes.collect():
        old = flight[r.id][r.field]
        if r.field.endswith("_time"):
            old = None if old is None else str(int(old.timestamp() * 1_000_000))
        else:
            old = None if old is None else str(old)
        assert old == r.old_value and r.old_value != r.new_value


def test_reconcile_fails_on_empty_mart(spark, sf):
    flight = spark.read.parquet(f"{sf}/flight.parquet")
    ok = pl.reconcile_counts(spark, sf).collect()
    assert {r.table_name: r.status for r in ok} == {"flight": "OK", "booking": "OK"}
    pairs = {"flight": (flight, flight.limit(3))}
    mismatch = pl.reconcile(pairs, pl.daily_stats(flight, spark.read.parquet(f"{sf}/aircraft.parquet"))).collect()
    assert mismatch[0].status == "MISMATCH"
    with pytest.raises(Exception):
        pl.reconcile(pairs, flight.limit(0)).collect()


def test_mirrors_are_stored_sorted(spark, sf, scratch):
    pl.write_mirrors(spark, sf, scratch)
    pl.write_mirrors(spark, sf, scratch)
    stored = spark.read.parquet(f"{scratch}/flight")
    assert stored.count() == spark.read.parquet(f"{sf}/flight.parquet").count()
    plan = stored.where(F.col("departure_time") > F.lit("2025-06-01T00:00:00Z").cast("timestamp"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
