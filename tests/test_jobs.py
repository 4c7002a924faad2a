from pyspark.sql import functions as F

from contrail.plans import jobs


def test_flight_and_airline_loads_write_new_versions(spark, sf, scratch):
    first = jobs.load_flight_table(spark, sf, f"{scratch}/run1")
    assert first["flights"] >= spark.read.parquet(f"{sf}/flight.parquet").count()
    a1 = jobs.load_airline_table(spark, sf, None, f"{scratch}/a1")
    a2 = jobs.load_airline_table(spark, sf, f"{scratch}/a1/airline", f"{scratch}/a2")
    assert a1["airlines"] == a2["airlines"] and a1["rejected_files"] > 0
    assert sorted(spark.read.parquet(f"{scratch}/a1/airline").collect()) == sorted(
        spark.read.parquet(f"{scratch}/a2/airline").collect())


def test_rule_quarantine_splits_every_table(spark, sf, scratch):
    counts = jobs.quarantine_rule_breakers(spark, sf, scratch)
    for table, bad in counts.items():
        total = spark.read.parquet(f"{sf}/{table}.parquet").count()
        good = spark.read.parquet(f"{scratch}/{table}/passing").count()
        assert good + bad == total


def test_periodic_jobs_log_one_audit_row_each_run(spark, sf, scratch):
    jobs.expire_unpaid_job(spark, sf, scratch)
    jobs.expire_unpaid_job(spark, sf, scratch, as_of="1990-01-01T00:00:00Z")
    audit = spark.read.parquet(f"{scratch}/audit_log").orderBy("affected_rows").collect()
    assert len(audit) == 2 and audit[0].affected_rows == 0
    jobs.delete_bookings_job(spark, sf, f"{scratch}/del")
    left = spark.read.parquet(f"{scratch}/del/booking")
    assert left.where((F.col("client_id").isin(1, 2, 3)) & (F.col("booking_date") < F.lit("2025-07-01T00:00:00Z").cast("timestamp"))).count() == 0


def test_task_jobs_claim_at_most_n(spark, sf, scratch):
    out = jobs.task_table_jobs(spark, sf, scratch, n=25)
    assert out["claimed"] <= 25 and out["tasks"] == spark.read.parquet(f"{sf}/booking.parquet").count()


def test_fare_reset_and_test_clients(spark, sf, scratch):
    out = jobs.fare_reset_job(spark, sf, scratch)
    assert out["fares"] == spark.read.parquet(f"{sf}/fare.parquet").count()
    clients = jobs.append_test_clients(spark, sf, scratch, n=10)
    assert clients["clients"] == spark.read.parquet(f"{sf}/client.parquet").count() + 10
