import json
import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import changes
from contrail.plans import docstore, keyed, rules
from contrail.sources.storage import export_table, restore_table


def test_insert_with_defaults_and_new_ids(spark):
    target = spark.createDataFrame([(1, "a", 0), (5, "b", 2)], "id long, name string, points int")
    rows = spark.createDataFrame([("c",), ("d",)], "name string")
    filled = changes.insert_rows(target, rows.withColumn("id", F.lit(None).cast("long")), {"points": F.lit(10)})
    assert sorted(r.points for r in filled.collect()) == [0, 2, 10, 10]
    numbered = changes.assign_ids(target, rows, [F.col("name")])
    assert sorted((r.name, r.id) for r in numbered.collect()) == [("c", 6), ("d", 7)]


def test_resolve_keys_fails_on_ambiguity(spark):
    dim = spark.createDataFrame([(1, "x@t"), (2, "y@t"), (3, "y@t")], "id long, email string")
    rows = spark.createDataFrame([("x@t",), ("z@t",)], "email string")
    got = dict((r.email, r.client_id) for r in changes.resolve_keys(rows, dim, "email", "id", "client_id").collect())
    assert got == {"x@t": 1, "z@t": None}
    with pytest.raises(Exception):
        changes.resolve_keys(spark.createDataFrame([("y@t",)], "email string"), dim, "email", "id").collect()


def test_schema_evolution(spark):
    df = spark.createDataFrame([(1, "10"), (2, None)], "id long, code string")
    out = changes.evolve_schema(df, add={"flag": F.lit(False)}, retype={"code": "int"}, drop=["flag"])
    assert out.schema.simpleString() == "struct<id:bigint,code:int>"
    with pytest.raises(Exception):
        changes.evolve_schema(df, require=["code"]).collect()


def test_flight_time_rule_and_cancel_cost(spark):
    ts = F.lit("2025-01-01T10:00:00Z").cast("timestamp")
    flights = spark.range(3).select("id", ts.alias("departure_time"),
                                    F.timestamp_micros(F.unix_micros(ts) + (F.col("id") - 1) * 3600_000_000).alias("arrival_time"))
    ok, bad = rules.check_flight_times(flights)
    assert [r.id for r in ok.collect()] == [2] and sorted(r.id for r in bad.collect()) == [0, 1]
    old = spark.createDataFrame([(1, 1, 500), (2, 4, 700)], "id long, status_id int, total_cost int")
    new = spark.createDataFrame([(1, 4, 500), (2, 4, 700)], "id long, status_id int, total_cost int")
    assert sorted(tuple(r) for r in rules.zero_cost_on_cancel(old, new).collect()) == [(1, 4, 0), (2, 4, 700)]


def test_document_operations(spark):
    docs = spark.createDataFrame([(1, "paid", 10.0, None), (2, "paid", 20.0, 3), (3, "new", 5.0, 1)],
                                 "_id long, status string, total double, visits int")
    assert [r._id for r in docs_find(docs)] == [1, 2]
    one = docstore.doc_update_one(docs, F.col("status") == "paid", {"status": F.lit("shipped")})
    assert sorted((r._id, r.status) for r in one.collect()) == [(1, "shipped"), (2, "paid"), (3, "new")]
    inc = docstore.doc_increment(docs, F.col("status") == "paid", "visits", 1)
    assert sorted((r._id, r.visits) for r in inc.collect()) == [(1, 1), (2, 4), (3, 1)]
    batch = spark.createDataFrame([(2, "void", 0.0, None), (4, "new", 1.0, None)], docs.schema)
    created, conflicts = docstore.doc_put(docs, batch, create_only=True)
    assert created.count() == 4 and [r._id for r in conflicts.collect()] == [2]
    replaced, _ = docstore.doc_put(docs, batch)
    assert dict((r._id, r.status) for r in replaced.collect())[2] == "void"
    assert docstore.search_range(docs, "total", 5, 10).count() == 2
    assert docstore.search_term(docs, "status", "new").count() == 1


def docs_find(docs):
    return docstore.doc_find(docs, F.col("status") == "paid", include=["_id"]).orderBy("_id").collect()


def test_graph_links_and_keyed_records(spark):
    v = spark.createDataFrame([(1, "ann"), (2, "bob")], "vertex_id long, name string")
    pairs = spark.createDataFrame([("ann", "bob", 2020)], "src_value string, dst_value string, since int")
    e = docstore.graph_link(v, pairs, "name", "FRIEND", ["since"]).collect()
    assert [(r.src, r.dst, r.edge_type, r.since) for r in e] == [(1, 2, "FRIEND", 2020)]
    entries = spark.createDataFrame([("u1", "name", "A", 1), ("u1", "name", "B", 2), ("u1", "city", "X", 1)],
                                    "key string, field string, value string, seq long")
    assert keyed.kv_records(entries).first().record == {"name": "B", "city": "X"}
    bal = spark.createDataFrame([("a", 10), ("b", 5)], "member string, balance int")
    moves = spark.createDataFrame([("a", "b", 3), ("b", "c", 1)], "src string, dst string, amount int")
    after, refused = keyed.kv_transfer(bal, moves)
    assert dict(tuple(r) for r in after.collect()) == {"a": 7, "b": 8} and [tuple(r) for r in refused.collect()] == [("b", "c", 1)]


def test_update_by_subquery_and_numbered_rows(spark, sf):
    from contrail.sources.generate import numbered_text_rows
    flight, ticket = spark.read.parquet(f"{sf}/flight.parquet"), spark.read.parquet(f"{sf}/ticket.parquet")
    out = rules.mark_ticketless_delayed(flight, ticket)
    assert out.count() == flight.count()
    ticketless = flight.join(ticket.select(F.col("flight_id").alias("id")), "id", "left_anti").select("id")
    assert out.join(ticketless, "id").where("status_id <> 2").count() == 0
    rows = numbered_text_rows(spark, 3, {"email": "testclient%d@example.com"}).collect()
    assert [r.email for r in rows] == ["testclient1@example.com", "testclient2@example.com", "testclient3@example.com"]


def test_schema_only_export_restores_an_empty_table(spark, sf, scratch):
    booking = spark.read.parquet(f"{sf}/booking.parquet")
    export_table(booking, f"{scratch}/empty", schema_only=True)
    back = restore_table(spark, f"{scratch}/empty")
    assert back.schema == booking.schema and back.count() == 0
