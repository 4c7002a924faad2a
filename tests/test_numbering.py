import random
from collections import defaultdict

from pyspark.sql import functions as F

from contrail.operators.numbering import numbered


def test_numbers_follow_the_order_without_gaps(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(50)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(7)
    order = lambda r: (r[1] is not None, r[1] or 0, r[2])
    got = {r.i: r.n for r in numbered(df, ["v", "i"], number="n").collect()}
    assert got == {r[2]: n for n, r in enumerate(sorted(rows, key=order), 1)}
    groups = defaultdict(list)
    for r in sorted(rows, key=order):
        groups[r[0]].append(r[2])
    got = {r.i: r.seq for r in numbered(df, ["v", "i"], ["k"]).collect()}
    assert got == {i: n for ids in groups.values() for n, i in enumerate(ids, 1)}


def test_equal_rows_and_no_rows(spark):
    same = spark.createDataFrame([(1,)] * 100, "v int").repartition(5)
    numbers = numbered(same, ["v"])
    assert sorted(r.seq for r in numbers.collect()) == list(range(1, 101))
    assert numbered(same.limit(0), ["v"]).count() == 0


def test_no_window_over_the_rows(spark):
    plan = numbered(spark.range(1000), ["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Aggregate" in plan.split("Window")[1]


def test_rows_stay_in_place_to_be_numbered(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        rows = numbered(spark.range(50_000).select("id", F.hash("id").alias("mixed")), ["mixed", "id"])
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert [r.seq for r in rows.orderBy("mixed", "id").collect()] == list(range(1, 50_001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
