"""Password updates sent in by clients. An update may not repeat the hash in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.sequences import hour_bucket, lags_within
from ..session import materialise, work_path
from ..sources.tables import read_table
from .rules import split_password_updates


def delivered_updates(spark: SparkSession, base: str) -> DataFrame:
    """The updates; one that was delivered several times counts once."""
    return read_table(spark, base, "password_update").dropDuplicates(["update_id"])


def reject_reused_password(spark: SparkSession, base: str) -> DataFrame:
    """Every update by itself, compared with the hash stored for its client: whether it is
    accepted, and the reason if not."""
    updates = delivered_updates(spark, base).withColumnRenamed("client_id", "id")
    accepted, rejected = split_password_updates(read_table(spark, base, "client"), updates)
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "update_id", F.col("id").alias("client_id"), F.col("reason").isNull().alias("accepted"), "reason")


REJECT_REUSED_PASSWORD_SQL = """
SELECT update_id, client_id, c.id IS NOT NULL AND u.password_hash <> c.password_hash AS accepted,
       CASE WHEN c.id IS NULL THEN 'unknown client' WHEN u.password_hash = c.password_hash THEN 'password reused' END AS reason
FROM (SELECT DISTINCT * FROM password_update) u LEFT JOIN client c ON c.id = client_id
"""


def judged_in_order(client: DataFrame, updates: DataFrame) -> DataFrame:
    """The updates with a ``reason`` if they are rejected, each compared with the hash in
    force when it was submitted.

    After any update, accepted or not, the hash in force is the one it named. So an update
    only has to differ from the one before it, or from the stored hash if it is the first.
    """
    told = lags_within(updates, ["client_id"], [F.col("submitted_at"), F.col("update_id")], hour_bucket("submitted_at"), "password_hash", 1)
    told = told.join(client.select(F.col("id").alias("client_id"), F.col("password_hash").alias("stored_hash")), "client_id", "left")
    reason = (F.when(F.col("stored_hash").isNull(), "unknown client")
              .when(F.col("password_hash") == F.coalesce("lag_1", "stored_hash"), "password reused"))
    return told.select(*updates.columns, reason.alias("reason"))


def clients_after_updates(client: DataFrame, judged: DataFrame) -> DataFrame:
    """The client table with the last hash of each client, its numbers of ``accepted`` and
    ``rejected`` updates, and when the last accepted one was submitted (``changed_at``)."""
    fine = F.col("reason").isNull()
    totals = judged.groupBy(F.col("client_id").alias("id")).agg(
        F.max_by("password_hash", F.struct("submitted_at", "update_id")).alias("last_hash"), F.count_if(fine).alias("accepted"),
        F.count_if(~fine).alias("rejected"), F.max(F.when(fine, F.col("submitted_at"))).alias("changed_at"))
    return client.join(totals, "id", "left").withColumns({
        "password_hash": F.coalesce("last_hash", "password_hash"), "accepted": F.coalesce("accepted", F.lit(0)),
        "rejected": F.coalesce("rejected", F.lit(0))}).drop("last_hash")


def client_password_updates(spark: SparkSession, base: str) -> DataFrame:
    """Apply the updates in the order in which they were submitted. The new client table and
    the rejected updates are stored apart."""
    out, client = work_path(spark, "client_password_updates"), read_table(spark, base, "client")
    judged = materialise(judged_in_order(client, delivered_updates(spark, base)), "judged_password_updates")
    judged.where(F.col("reason").isNotNull()).write.parquet(f"{out}/rejected")
    clients_after_updates(client, judged).write.parquet(f"{out}/client")
    return spark.read.parquet(f"{out}/client").select("id", "password_hash", "accepted", "rejected", "changed_at")


CLIENT_PASSWORD_UPDATES_SQL = """
WITH j AS (
  SELECT u.*, u.password_hash = coalesce(lag(u.password_hash) OVER (PARTITION BY client_id ORDER BY submitted_at, update_id),
                                         c.password_hash) AS reused
  FROM (SELECT DISTINCT * FROM password_update) u JOIN client c ON c.id = client_id)
SELECT c.id, coalesce(arg_max(j.password_hash, {'s': submitted_at, 'u': update_id}), c.password_hash) AS password_hash,
       coalesce(count_if(NOT reused), 0) AS accepted, coalesce(count_if(reused), 0) AS rejected, max(submitted_at) FILTER (WHERE NOT reused) AS changed_at
FROM client c LEFT JOIN j ON client_id = c.id GROUP BY c.id, c.password_hash
"""
