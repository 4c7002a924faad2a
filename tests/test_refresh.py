"""The load from feed files, its published versions, and imports by e-mail. All file contents
and e-mail addresses here are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import imports
from contrail.sources.versions import new_version, publish, published_tables, read_published

FLIGHT = {"flight_number": "AA1", "aircraft_id": 1, "departure_time": "2025-03-01 23:30:00-05:00", "arrival_time": "2025-03-02T08:00:00Z", "status_id": 1}


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)


@pytest.fixture()
def feeds(scratch):
    write(f"{scratch}/airline", "a1.csv", 'iata_code,name\r\naa," Alpha, ""Air""\nLines "\r\n\r\nBB,Beta\r\n')
    write(f"{scratch}/airline", "a2.csv", "iata_code,name\nCC,Gamma\nTOOLONG,Delta\n")
    write(f"{scratch}/flight", "f1.json", json.dumps([{**FLIGHT, "id": 900}, {**FLIGHT, "id": 901, "aircraft_id": 77}, {**FLIGHT, "id": 900, "flight_number": "AA2"}]))
    write(f"{scratch}/flight", "f2.json", json.dumps([{**FLIGHT, "id": 902}, {**FLIGHT, "id": 903, "flight_number": ""}]))
    return scratch


def test_published_tables_change_together(spark, scratch):
    for value in (1, 2):
        version = new_version(scratch)
        spark.range(value).write.parquet(f"{version}/a")
        assert read_published(spark, scratch, "a").count() == value - 1 if value > 1 else published_tables(spark, scratch) == {}
        publish(spark, scratch, {"a": f"{version}/a", f"b{value}": f"{version}/a"})
    assert read_published(spark, scratch, "a").count() == 2 and set(published_tables(spark, scratch)) == {"a", "b1", "b2"}


BOOKING = "id long, client_id long, booking_date timestamp, total_cost int, status_id int, discount_code string, channel string, insurance_amount decimal(10,2)"


def test_import_applies_records_one_after_the_other(spark):
    client = spark.createDataFrame([(7, "a@x.test"), (8, "b@x.test"), (9, "two@x.test"), (10, "two@x.test")], "id long, email string")
    emails = ["b@x.test", "a@x.test", "A@x.test", None, "two@x.test", "a@x.test", "b@x.test", "a@x.test"]
    days = [1, 1, 1, 1, 1, 1, 2, 1]
    records = spark.createDataFrame([(n, e, f"2025-01-0{d} 00:00:00", n * 10, n, f"code{n}", None if n == 8 else "WEB") for n, (e, d) in enumerate(zip(emails, days), 1)],
                                    "record_no long, email string, day string, total_cost int, status_id int, discount_code string, channel string")
    records = records.select("*", F.col("day").cast("timestamp").alias("booking_date"), F.lit(None).cast("decimal(10,2)").alias("insurance_amount")).drop("day")
    empty = spark.createDataFrame([], BOOKING)
    table, rejected = imports.import_records(empty, records, client)
    shown = lambda t: sorted((r.id, r.client_id, r.booking_date.day, r.total_cost, r.status_id, r.discount_code, r.channel) for r in t.collect())
    want = [(1, 8, 1, 10, 1, "code1", "WEB"), (2, 7, 1, 80, 2, "code2", None), (3, 8, 2, 70, 7, "code7", "WEB")]
    assert shown(table) == want
    assert sorted((r.record_no, r.reason) for r in rejected.collect()) == [(3, "unknown e-mail"), (4, "no e-mail"), (5, "e-mail of several clients")]
    assert shown(imports.import_records(table, records, client)[0]) == want


def test_clients_are_looked_up_once_for_accepted_and_rejected_records(spark):
    client = spark.createDataFrame([(1, "a@x.test"), (2, None), (3, ""), (4, "two@x.test"), (4, "two@x.test")], "id long, email string")
    records = spark.createDataFrame([(1, "a@x.test", "2025-01-01"), (1, "a@x.test", "2025-01-01"), (2, "a@x.test", None), (3, None, None), (4, "", "2025-01-01"), (5, "two@x.test", None)],
                                    "record_no long, email string, day string").withColumn("booking_date", F.col("day").cast("timestamp")).drop("day")
    accepted, rejected = imports.find_clients(records, client)
    assert accepted.columns == ["record_no", "booking_date", "client_id"] and rejected.columns == ["email", "record_no", "booking_date", "reason"]
    assert sorted((r.record_no, r.client_id) for r in accepted.collect()) == [(1, 1), (1, 1), (4, 3)]
    assert sorted((r.record_no, r.reason) for r in rejected.collect()) == [(2, "no booking date"), (3, "no e-mail"), (5, "e-mail of several clients")]
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in (accepted, rejected))


def test_only_kept_columns_are_taken_from_the_first_record(spark):
    client = spark.createDataFrame([(1, "a@x.test")], "id long, email string")
    stored = spark.createDataFrame([], BOOKING)
    records = spark.createDataFrame([(n, "a@x.test", None if n == 1 else n, n, None, channel) for n, channel in ((1, "WEB"), (2, None))],
                                    "record_no long, email string, total_cost int, status_id int, discount_code string, channel string")
    records = records.withColumns({"booking_date": F.lit("2025-01-01").cast("timestamp"), "insurance_amount": F.lit(None).cast("decimal(10,2)")})
    shuffled = []
    with pytest.MonkeyPatch.context() as patch:
        number = imports.assign_ids
        patch.setattr(imports, "assign_ids", lambda target, rows, order: shuffled.append(rows) or number(target, rows, order))
        table = imports.import_records(stored, records, client)[0]
    assert [(r.id, r.total_cost, r.status_id, r.discount_code, r.channel) for r in table.collect()] == [(1, 2, 1, None, None)]
    first = shuffled[0]._jdf.queryExecution().optimizedPlan().toString().split("min_by(struct(")[1].split(")")[0]
    assert "status_id" in first and "discount_code" in first and not any(c in first for c in imports.REPLACED)
