"""Backup and restore, bulk loads and links within large groups, against plain Python. All
texts and names here are made up for the tests."""

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contrail.plans import docstore, keyed
from contrail.sources.storage import export_table, restore_table

TEXTS = [None, "", "\\N", "N", "\\", "\\\\N", "\\n", "a\tb", "line\nbreak", "cr\rlf\r\n", '"quoted", \'text\'', "  outer space \u00a0", "\\x5C", "\\t\t\\",
         "Żółć Привет 你好 🛫", "\u2028\u0085\x0b\x00", "null", "{}", "x" * 100_000]


def test_every_value_survives_a_backup(spark, scratch):
    points = [None, (None, None), (0.1 + 0.2, -0.0), (1e-310, float("inf"))]
    times = [None, dt.datetime(2025, 3, 30, 1, 30, 0, 123456), dt.datetime(1890, 1, 1)]
    rows = [(n, t, points[n % 4], Decimal("12345678901234567890.123456789") if n % 2 else None, times[n % 3], [t, None, "\\N"] if n % 2 else [],
             dt.date(1, 1, 1), bytearray(b"\x00\t\n\\")) for n, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "id long, `a text` string, place struct<x:double,y:double>, amount decimal(38,9), at timestamp, tags array<string>, day date, raw binary")
    export_table(table, f"{scratch}/backup")
    back = restore_table(spark, f"{scratch}/backup")
    assert back.schema == table.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_actions_apply_in_order_and_report_every_conflict(spark):
    stored = {1: "old", 2: None, 9: "kept"}
    actions = [(n, a, i, t) for n, (a, i, t) in enumerate([
        ("create", 1, "a"), ("index", 2, "b"), ("create", 2, "c"), ("create", 3, "d"), ("create", 3, "e"), ("index", 4, "f"), ("index", 4, None),
        ("create", 4, "g"), ("create", 5, "h"), ("index", 5, "i"), ("create", 6, None), ("create", 6, "j")])]
    want, conflicts = dict(stored), []
    for n, action, i, text in actions:
        if action == "create" and i in want:
            conflicts.append((n, i))
        else:
            want[i] = text
    table, refused = docstore.apply_actions(spark.createDataFrame(list(stored.items()), "_id long, text string"),
                                            spark.createDataFrame(actions, "n long, action string, _id long, text string"), ["n"])
    assert dict(tuple(r) for r in table.collect()) == want
    assert sorted((r.n, r._id) for r in refused.collect()) == conflicts


def test_an_action_is_carried_as_first_or_as_last_row_only(spark):
    actions = spark.createDataFrame([(0, None, 1, "a"), (1, "create", 1, "b"), (2, "index", None, "c"), (3, "create", None, "d")], "n long, action string, _id long, text string")
    table, refused = docstore.apply_actions(spark.createDataFrame([(None, "old")], "_id long, text string"), actions, ["n"])
    assert sorted(map(tuple, table.collect()), key=str) == [(1, "a"), (None, "c"), (None, "old")]
    assert [r.n for r in refused.collect()] == [1]
    assert re.search(r"min_by\(struct\(text[^()]*\), CASE WHEN NOT", table._jdf.queryExecution().optimizedPlan().toString())


def test_records_keep_the_latest_write_and_expire_whole(spark, scratch):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    rows = [(1, at(0), 1, "a", 1.0), (2, at(12), 1, "b", None), (3, at(12), 1, "b", 5.0), (3, at(12), 1, "b", None), (3, at(12), 1, "b", 5.0),
            (4, at(0), 2, "a", 1.0), (5, at(1), 3, "a", 2.0), (6, at(23), None, "a", 1.0), (7, at(23), 1, None, 1.0), (8, None, 2, "a", 1.0)]
    spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string, value double").write.parquet(f"{scratch}/events.parquet")
    got = {r.user_id: ([tuple(f) for f in r.fields], r.expires_at) for r in keyed.live_user_records(spark, scratch).collect()}
    assert got == {1: ([("a", 1.0), ("b", 5.0)], dt.datetime(2025, 1, 2)), 3: ([("a", 2.0)], at(13))}


def test_a_changed_total_fails_the_transfers(spark, scratch):
    twice = spark.createDataFrame([("a", 5), ("a", 5), ("b", 0)], "member string, balance long")
    with pytest.raises(RuntimeError, match="changed the total"):
        keyed.transfer_job(twice, spark.createDataFrame([("a", "b", 1)], "src string, dst string, amount long"), scratch)
