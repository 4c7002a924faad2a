"""Jobs with their write steps. Each job reads the current tables under ``base``,
writes its results to new folders under ``out`` (never over a table it reads) and
returns small counts for the caller's log. Audit rows are appended even when a change
touched nothing."""

from __future__ import annotations

from pyspark.sql import SparkSession, functions as F

from ..functions.columns import instant
from ..operators.changes import audit_row
from ..operators.quality import split_by_rules
from ..sources.tables import read_table
from . import integrity, pipelines, rules, tasks


def _count(path: str, spark: SparkSession) -> int:
    return spark.read.parquet(path).count()


def load_flight_table(spark: SparkSession, base: str, out: str) -> dict:
    """Load the feed into a new flight table version; rejected files are quarantined
    with their reason."""
    table, classified = pipelines.load_flights(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"),
                                               read_table(spark, base, "aircraft"))
    table.write.mode("overwrite").parquet(f"{out}/flight")
    pipelines.rejected_flight_files(classified).write.mode("overwrite").parquet(f"{out}/rejected_files")
    return {"flights": _count(f"{out}/flight", spark), "rejected_files": _count(f"{out}/rejected_files", spark)}


def load_airline_table(spark: SparkSession, base: str, target_path: str | None, out: str) -> dict:
    """Upsert airline lines into the airline table at ``target_path`` (empty when None)."""
    target = (spark.read.schema(pipelines.AIRLINE_SCHEMA).parquet(target_path) if target_path
              else spark.createDataFrame([], pipelines.AIRLINE_SCHEMA))
    table, rejected = pipelines.load_airlines(target, read_table(spark, base, "airline"))
    table.write.mode("overwrite").parquet(f"{out}/airline")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_files")
    return {"airlines": _count(f"{out}/airline", spark), "rejected_files": _count(f"{out}/rejected_files", spark)}


def upsert_flight_table(spark: SparkSession, base: str, out: str) -> dict:
    merged = pipelines.upsert_flight_records(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"))
    merged.write.mode("overwrite").parquet(f"{out}/flight")
    return {"flights": _count(f"{out}/flight", spark)}


def quarantine_rule_breakers(spark: SparkSession, base: str, out: str) -> dict:
    """Per table, rows passing every row rule and rows breaking one (with the rule
    names) go to separate folders."""
    counts = {}
    for table, table_rules in integrity.row_rules().items():
        passing, failing = split_by_rules(read_table(spark, base, table), table_rules)
        passing.write.mode("overwrite").parquet(f"{out}/{table}/passing")
        failing.write.mode("overwrite").parquet(f"{out}/{table}/quarantine")
        counts[table] = _count(f"{out}/{table}/quarantine", spark)
    return counts


def expire_unpaid_job(spark: SparkSession, base: str, out: str, as_of: str = "2025-12-31T00:00:00Z") -> dict:
    new, changed = rules.expire_unpaid(read_table(spark, base, "booking"), as_of)
    new.write.mode("overwrite").parquet(f"{out}/booking")
    audit_row(changed, "UPDATE", "booking", "expire_unpaid_bookings", instant(as_of)).write.mode("append").parquet(
        f"{out}/audit_log")
    return {"bookings": _count(f"{out}/booking", spark)}


def delete_bookings_job(spark: SparkSession, base: str, out: str, clients=(1, 2, 3),
                        before: str = "2025-07-01T00:00:00Z", as_of: str = "2026-01-01T00:00:00Z") -> dict:
    remaining, removed = rules.delete_bookings_of(read_table(spark, base, "booking"), list(clients), before)
    remaining.write.mode("overwrite").parquet(f"{out}/booking")
    removed.write.mode("overwrite").parquet(f"{out}/removed")
    audit_row(removed, "DELETE", "booking", "delete_client_bookings", instant(as_of)).write.mode("append").parquet(
        f"{out}/audit_log")
    return {"bookings": _count(f"{out}/booking", spark)}


def close_departed_job(spark: SparkSession, base: str, out: str, as_of: str = "2025-09-01T00:00:00Z") -> dict:
    rules.close_departed(read_table(spark, base, "flight"), as_of).write.mode("overwrite").parquet(f"{out}/flight")
    return {"flights": _count(f"{out}/flight", spark)}


def fare_reset_job(spark: SparkSession, base: str, out: str, as_of: str = "2026-01-01T00:00:00Z") -> dict:
    new, log = rules.price_reset(read_table(spark, base, "fare"), as_of)
    new.write.mode("overwrite").parquet(f"{out}/fare")
    log.write.mode("append").parquet(f"{out}/price_change_log")
    return {"fares": _count(f"{out}/fare", spark), "log_rows": _count(f"{out}/price_change_log", spark)}


def append_test_clients(spark: SparkSession, base: str, out: str, n: int = 1000) -> dict:
    """Write the client table with ``n`` numbered test clients appended."""
    client = read_table(spark, base, "client")
    new = rules.numbered_clients(spark, client, n)
    client.unionByName(new, allowMissingColumns=True).write.mode("overwrite").parquet(f"{out}/client")
    return {"clients": _count(f"{out}/client", spark)}


def task_table_jobs(spark: SparkSession, base: str, out: str, as_of: str = "2025-12-31T00:00:00Z",
                    n: int = 100, worker: str = "worker-9") -> dict:
    """Write the initial task table, the table after all outcomes, and the table with
    the next due tasks claimed by ``worker``."""
    start = tasks.tasks_for(read_table(spark, base, "booking"))
    start.write.mode("overwrite").parquet(f"{out}/task_initial")
    final = tasks.apply_outcomes(start, read_table(spark, base, "task_outcome"))
    final.write.mode("overwrite").parquet(f"{out}/task_final")
    stored = spark.read.parquet(f"{out}/task_final")
    _, claimed = tasks.claim(stored, as_of, n, worker)
    claimed.write.mode("overwrite").parquet(f"{out}/task_claimed")
    running = spark.read.parquet(f"{out}/task_claimed").where(F.col("status") == tasks.RUNNING).count()
    return {"tasks": stored.count(), "claimed": running}
