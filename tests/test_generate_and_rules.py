from pyspark.sql import functions as F

from contrail.plans import rules
from contrail.sources import generate


def test_web_log_generator_follows_its_cycles(spark):
    n = 50_000
    df = generate.web_logs(spark, n)
    counts = {r.status_code: r["count"] for r in df.groupBy("status_code").count().collect()}
    expected = {}
    for k in range(n):
        code = generate.WEB_STATUS_CYCLE[k % 7]
        expected[code] = expected.get(code, 0) + 1
    assert counts == expected
    assert df.select(F.min("response_size"), F.max("response_size")).first()[0] >= 0
    again = generate.web_logs(spark.newSession(), n).repartition(3)
    assert sorted(df.collect()) == sorted(again.collect())


def test_sales_generator_ranges(spark):
    df = generate.sales(spark, 10_000)
    r = df.agg(F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"), F.count_distinct("category")).first()
    assert 1 <= r[0] and r[1] <= 10 and 0 <= r[2] and r[3] <= 100 and r[4] == 4
    first = df.orderBy("sale_date").first()
    assert first.product_id == 0 and first.category == "Electronics" and first.customer_id == 0


def test_daily_revenue_row_exists_on_empty_day(spark, sf):
    booking = spark.read.parquet(f"{sf}/booking.parquet")
    row = rules.revenue_of_day(booking, "1990-01-01").collect()
    assert len(row) == 1 and row[0].total_amount == 0 and row[0].bookings_count == 0


def test_daily_revenue_rerun_replaces_its_date(spark, sf, scratch):
    booking = spark.read.parquet(f"{sf}/booking.parquet")
    path = f"{scratch}/daily_revenue"
    for _ in range(2):
        rules.append_daily_revenue(spark, rules.revenue_of_day(booking, "2025-07-01"), path)
    rules.append_daily_revenue(spark, rules.revenue_of_day(booking, "2025-07-02"), path)
    assert spark.read.parquet(path).count() == 2


def test_audit_rows_written_even_when_nothing_matches(spark, sf, scratch):
    client = spark.read.parquet(f"{sf}/client.parquet")
    rules.write_update_job(client, scratch, "2026-01-01T00:00:00Z", domain="@no-such-domain.invalid")
    audit = spark.read.parquet(f"{scratch}/audit_log").collect()
    assert len(audit) == 1 and audit[0].affected_rows == 0


def test_password_updates_split(spark):
    # made-up credentials for the test
    client = spark.createDataFrame([(1, "h1"), (2, "h2")], "id bigint, password_hash string")
    updates = spark.createDataFrame([(1, "h1"), (2, "new"), (3, "x")], "id bigint, password_hash string")
    ok, rejected = rules.split_password_updates(client, updates)
    assert [tuple(r) for r in ok.collect()] == [(2, "new")]
    assert sorted(r.reason for r in rejected.collect()) == ["password reused", "unknown client"]


def test_surname_changes(spark):
    old = spark.createDataFrame([(1, "Ivanova"), (2, "Smith")], "id bigint, last_name string")
    new = spark.createDataFrame([(1, "Petrova"), (2, "Smith")], "id bigint, last_name string")
    assert [tuple(r) for r in rules.surname_changes(old, new).collect()] == [(1, "Ivanova", "Petrova")]


def test_stand_in_generators_meet_their_targets(spark, sf):
    from contrail.plans import generators as g
    c = g.stand_in_clients(spark, 20_000)
    stats = c.agg(F.count_distinct("email"), F.avg(F.col("home_address_coords").isNull().cast("int")),
                  F.avg(F.col("notes").isNull().cast("int"))).first()
    assert stats[0] == 20_000 and abs(stats[1] - 0.15) < 0.02 and abs(stats[2] - 0.10) < 0.02
    p = g.stand_in_passengers(spark, 20_000)
    assert p.select("passport_series", "passport_number").distinct().count() == 20_000
    assert abs(p.where("profile_data IS NULL").count() / 20_000 - 0.2) < 0.02
    f = g.stand_in_flights(spark, 5_000).where("flight_tags IS NOT NULL")
    sizes = {r[0] for r in f.select(F.size("flight_tags")).distinct().collect()}
    assert sizes <= {1, 2, 3} and f.where(F.size(F.array_distinct("flight_tags")) != F.size("flight_tags")).count() == 0


def test_booking_clients_follow_the_power_law(spark, sf):
    import math
    from contrail.plans import generators as g
    clients = spark.range(1, 2001).withColumnRenamed("id", "id")
    b = g.stand_in_bookings(spark, clients, 40_000)
    counts = {r.client_id: r["count"] for r in b.groupBy("client_id").count().collect()}
    zeta = sum(r ** -1.5 for r in range(1, 2001))
    for rank in (1, 2, 3, 10):
        expected = 40_000 * rank ** -1.5 / zeta
        assert abs(counts.get(rank, 0) - expected) < 5 * math.sqrt(expected) + 10
    assert b.count() == 40_000
    assert sorted(b.collect()) == sorted(g.stand_in_bookings(spark, clients.repartition(7), 40_000).collect())


def test_the_bookings_of_the_first_client_are_no_single_task(spark):
    from pyspark.sql import functions as F
    from contrail.plans import generators as g
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = g.stand_in_bookings(spark, spark.range(1, 2001), 40_000).select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sum(r["count"] for r in rows) == 40_000 and max(r["count"] for r in rows) < 12_000
