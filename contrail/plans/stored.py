"""The jobs that change or build tables, run with their write steps.

Each function writes what its job produces to a new folder under the shared folder and
returns the rows read back from there. The transforms themselves are in the modules that
are named here; call those to compute rows without storing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.changes import assign_ids
from ..session import materialise, work_path
from ..sources.storage import write_sorted
from ..sources.tables import read_table
from . import integrity, jobs, pipelines, rules, sales, tasks, warehouse


def admit_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Booking admission; accepted and rejected rows are stored apart."""
    out = work_path(spark, "admit_bookings")
    rules.write_admitted(rules.admit_bookings(spark, base), out)
    return spark.read.parquet(f"{out}/accepted", f"{out}/rejected")


def append_passenger_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Accepted passengers and their tickets are stored together, failed groups are reported."""
    out = work_path(spark, "append_passenger_tickets")
    groups = materialise(integrity.append_passenger_tickets(spark, base), "ticket_groups")
    passenger, ticket = read_table(spark, base, "passenger"), read_table(spark, base, "ticket")
    results = integrity.append_groups(passenger.limit(0), ticket.limit(0), passenger, ticket, groups)
    for name, rows in zip(("passenger", "ticket", "failed"), results):
        rows.write.parquet(f"{out}/{name}")
    return groups


def archive_unticketed_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Passengers without tickets move to the archive, with an audit row."""
    out = work_path(spark, "archive_unticketed_passengers")
    rules.write_archive_job(spark, base, out)
    return spark.read.parquet(f"{out}/passenger_archive")


def close_departed_flights(spark: SparkSession, base: str) -> DataFrame:
    """The flight table after departed flights were moved on."""
    out = work_path(spark, "close_departed_flights")
    jobs.close_departed_job(spark, base, out)
    return spark.read.parquet(f"{out}/flight").select("id", "status_id")


def fare_price_reset_log(spark: SparkSession, base: str) -> DataFrame:
    """The log rows of a price reset, stored with the new fare table."""
    out = work_path(spark, "fare_price_reset")
    jobs.fare_reset_job(spark, base, out)
    return spark.read.parquet(f"{out}/price_change_log")


def expire_unpaid_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The booking table after unpaid bookings expired, with an audit row."""
    out = work_path(spark, "expire_unpaid_bookings")
    jobs.expire_unpaid_job(spark, base, out)
    return spark.read.parquet(f"{out}/booking").select(rules.expire_unpaid_bookings(spark, base).columns)


def delete_client_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The removed bookings, stored beside the table without them."""
    out = work_path(spark, "delete_client_bookings")
    jobs.delete_bookings_job(spark, base, out)
    return spark.read.parquet(f"{out}/removed").select("id", "client_id")


def daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The day's row in the revenue table."""
    out, row = work_path(spark, "daily_revenue"), rules.daily_revenue(spark, base)
    rules.append_daily_revenue(spark, row, out)
    return spark.read.schema(row.schema).parquet(out).select(row.columns)


def loyalty_bonus(spark: SparkSession, base: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Points in the stored client table after the bonus."""
    out = work_path(spark, "loyalty_bonus")
    rules.write_update_job(read_table(spark, base, "client"), out, as_of)
    return spark.read.parquet(f"{out}/client").select("id", "loyalty_points")


def generate_test_clients(spark: SparkSession, base: str) -> DataFrame:
    """The test clients that the stored client table gained."""
    out, new = work_path(spark, "generate_test_clients"), rules.generate_test_clients(spark, base)
    jobs.append_test_clients(spark, base, out)
    last = read_table(spark, base, "client").select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return spark.read.parquet(f"{out}/client").where(F.col("id") > last).select(new.columns)


def check_row_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every broken rule of the rows in quarantine; the other rows are stored apart."""
    out, found = work_path(spark, "check_row_rules"), None
    for table in jobs.quarantine_rule_breakers(spark, base, out):
        rows = spark.read.parquet(f"{out}/{table}/quarantine").select(
            F.lit(table).alias("table_name"), F.col("id").cast("long").alias("row_id"), F.explode("broken_rules").alias("rule"))
        found = rows if found is None else found.unionByName(rows)
    return found


def ingest_airlines(spark: SparkSession, base: str) -> DataFrame:
    """The stored airline table; rejected files are stored with their reason."""
    out = work_path(spark, "ingest_airlines")
    jobs.load_airline_table(spark, base, None, out)
    return spark.read.parquet(f"{out}/airline")


def ingest_flights(spark: SparkSession, base: str) -> DataFrame:
    """The stored flight table; rejected files are stored with their reason."""
    out = work_path(spark, "ingest_flights")
    jobs.load_flight_table(spark, base, out)
    return spark.read.parquet(f"{out}/flight")


def upsert_flights(spark: SparkSession, base: str) -> DataFrame:
    """Times and status in the stored flight table after the upsert."""
    out = work_path(spark, "upsert_flights")
    jobs.upsert_flight_table(spark, base, out)
    return spark.read.parquet(f"{out}/flight").select("id", "departure_time", "arrival_time", "status_id")


def default_fares(spark: SparkSession, base: str) -> DataFrame:
    """The fares that the stored fare table gained, without their new ids."""
    out, fare, new = work_path(spark, "default_fares"), read_table(spark, base, "fare"), pipelines.default_fares(spark, base)
    new = materialise(new, "new_fares")
    fare.unionByName(assign_ids(fare, new, [F.col("flight_id"), F.col("fare_class_id")])).write.parquet(f"{out}/fare")
    last = fare.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return spark.read.parquet(f"{out}/fare").where(F.col("id") > last).select(new.columns)


def mirror_flights(spark: SparkSession, base: str) -> DataFrame:
    """The analytical copy of flight, stored by departure."""
    out = work_path(spark, "mirror_flights")
    write_sorted(pipelines.mirror_flights(spark, base), out, ["departure_time"])
    return spark.read.parquet(out)


def mirror_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The analytical copy of booking, stored by date."""
    out = work_path(spark, "mirror_bookings")
    write_sorted(pipelines.mirror_bookings(spark, base), out, ["booking_date"])
    return spark.read.parquet(out)


def daily_flight_stats(spark: SparkSession, base: str) -> DataFrame:
    """The stored daily flight mart."""
    out = work_path(spark, "daily_flight_stats")
    pipelines.write_daily_mart(pipelines.daily_flight_stats(spark, base), out)
    return spark.read.parquet(out)


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of flight and booking against copies that were just stored."""
    out = work_path(spark, "reconcile_counts")
    pipelines.write_mirrors(spark, base, f"{out}/copies")
    pipelines.write_daily_mart(pipelines.daily_flight_stats(spark, base), f"{out}/mart")
    return pipelines.reconcile_stored(spark, base, f"{out}/copies", f"{out}/mart")


def dim_channel(spark: SparkSession, base: str) -> DataFrame:
    """The stored channel dimension, beside a report of booking channels that it lacks."""
    out, dim = work_path(spark, "dim_channel"), warehouse.dim_channel(spark, base)
    dim.write.parquet(f"{out}/dim_channel")
    warehouse.unknown_channels(read_table(spark, base, "booking"), dim).write.parquet(f"{out}/unknown_channels")
    return spark.read.parquet(f"{out}/dim_channel")


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """The stored date dimension, beside a report of booking days outside its range."""
    out, dim = work_path(spark, "dim_date"), warehouse.dim_date(spark, base)
    dim.write.parquet(f"{out}/dim_date")
    warehouse.booking_days_outside(read_table(spark, base, "booking"), dim).write.parquet(f"{out}/days_outside")
    return spark.read.parquet(f"{out}/dim_date")


def fact_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The stored fact table after its first load."""
    out = f"{work_path(spark, 'fact_bookings')}/fact"
    warehouse.append_facts(spark, out, read_table(spark, base, "booking"), warehouse.dim_channel(spark, base))
    return spark.read.schema(warehouse.FACT_SCHEMA).parquet(out)


def generate_web_logs(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic requests, stored by time."""
    out = work_path(spark, "generate_web_logs")
    sales.write_generated(sales.generate_web_logs(spark, base), out, "log_time")
    return spark.read.parquet(out)


def generate_sales(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic sales, stored by date."""
    out = work_path(spark, "generate_sales")
    sales.write_generated(sales.generate_sales(spark, base), out, "sale_date")
    return spark.read.parquet(out)


def tasks_from_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The stored initial task table."""
    return materialise(tasks.tasks_from_bookings(spark, base), "tasks_from_bookings")


def task_final_state(spark: SparkSession, base: str) -> DataFrame:
    """The stored task table after all outcomes."""
    return materialise(tasks.task_final_state(spark, base), "task_final_state")


def tasks_claim(spark: SparkSession, base: str, as_of: str = "2025-12-31T00:00:00Z", n: int = 100, worker: str = "worker-9") -> DataFrame:
    """The claimed tasks; the task table is stored with them marked as running."""
    claimed, table = tasks.claim(task_final_state(spark, base), as_of, n, worker)
    claimed = materialise(claimed, "claimed_tasks")
    materialise(table, "tasks_after_claim")
    return claimed
