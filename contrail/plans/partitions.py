"""Bookings stored by range, list or hash label, and key-range shards read as one
table. Reads filter on the stored label, so only the matching folder is scanned
(``PartitionFilters`` in the plan); a shard union drops every branch whose range
contradicts the filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import utc_date
from ..session import work_path
from ..sources.storage import hash_bucket, list_label, read_partitioned, union_shards, write_partitioned
from ..sources.tables import read_table

BOOKING_DDL = ("id bigint, client_id bigint, booking_date timestamp, total_cost int, status_id int, "
               "discount_code string, channel string, insurance_amount decimal(10,2)")

# Status groups stored in their own folders.
STATUS_GROUPS = {"open": [1], "done": [2], "closed": [3, 4]}


def month_label(ts: str, start: str = "2025-01-01", end: str = "2026-01-01") -> F.Column:
    """'YYYY-MM' of the UTC month when ``ts`` is in [start, end), else 'default'."""
    c = F.col(ts)
    inside = (c >= F.lit(start + "T00:00:00Z").cast("timestamp")) & (c < F.lit(end + "T00:00:00Z").cast("timestamp"))
    return F.when(inside, F.date_format(utc_date(ts), "yyyy-MM")).otherwise(F.lit("default"))


def store_by_month(booking: DataFrame, path: str) -> None:
    write_partitioned(booking.withColumn("label", month_label("booking_date")), path, "label")


def read_month(spark: SparkSession, path: str, month: str) -> DataFrame:
    return read_partitioned(spark, path, BOOKING_DDL + ", label string").where(F.col("label") == month)


def partition_bookings_by_month(spark: SparkSession, base: str, month: str = "2025-06") -> DataFrame:
    """Store bookings by month label and read back one month from its folder."""
    path = work_path(spark, "bookings_by_month")
    store_by_month(read_table(spark, base, "booking"), path)
    return read_month(spark, path, month)


def partition_bookings_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Store bookings by status group and read every booking back with its label."""
    path = work_path(spark, "bookings_by_status")
    b = read_table(spark, base, "booking").withColumn("label", list_label("status_id", STATUS_GROUPS))
    write_partitioned(b, path, "label")
    return read_partitioned(spark, path, BOOKING_DDL + ", label string").select("id", "status_id", "label")


def read_status_group(spark: SparkSession, path: str, label: str) -> DataFrame:
    return read_partitioned(spark, path, BOOKING_DDL + ", label string").where(F.col("label") == label)


def store_by_hash(booking: DataFrame, path: str, buckets: int = 4) -> None:
    write_partitioned(booking.withColumn("bucket", hash_bucket("client_id", buckets)), path, "bucket")


def partition_bookings_by_hash(spark: SparkSession, base: str, buckets: int = 4) -> DataFrame:
    """Store bookings in ``buckets`` folders by a hash of the client id; every booking is
    read back with its bucket."""
    path = work_path(spark, "bookings_by_hash")
    store_by_hash(read_table(spark, base, "booking"), path, buckets)
    return read_partitioned(spark, path, BOOKING_DDL + ", bucket int").select("id", "client_id", "bucket")


def client_from_buckets(spark: SparkSession, path: str, client_id: int, buckets: int = 4) -> DataFrame:
    """One client's bookings, read from the single bucket folder its id hashes to."""
    t = read_partitioned(spark, path, BOOKING_DDL + ", bucket int")
    return t.where((F.col("bucket") == hash_bucket(F.lit(client_id).cast("bigint"), buckets))
                   & (F.col("client_id") == client_id))


def client_hash_lookup(spark: SparkSession, base: str, client_id: int = 1) -> DataFrame:
    """One client's bookings, found in the only hash bucket that can hold them."""
    path = work_path(spark, "bookings_by_hash")
    store_by_hash(read_table(spark, base, "booking"), path)
    return client_from_buckets(spark, path, client_id).select("id", "client_id", "booking_date", "total_cost", "status_id")


SHARD_SPLIT = 5_000_000_000


def store_shards(booking: DataFrame, path: str, split: int = SHARD_SPLIT) -> list[tuple[str, F.Column]]:
    """Write bookings into two client-id range shards; returns (path, range) pairs."""
    shards = [(f"{path}/shard_a", F.col("client_id") < split), (f"{path}/shard_b", F.col("client_id") >= split)]
    for p, where in shards:
        booking.where(where).write.mode("overwrite").parquet(p)
    return shards


def sharded_bookings_view(spark: SparkSession, base: str, client_id: int = 1) -> DataFrame:
    """The union of the shards filtered to one client; the other shard is not read."""
    shards = store_shards(read_table(spark, base, "booking"), work_path(spark, "booking_shards"))
    view = union_shards(spark, shards, BOOKING_DDL)
    return view.where(F.col("client_id") == client_id).select("id", "client_id", "booking_date", "total_cost", "status_id")


PARTITION_BOOKINGS_BY_MONTH_SQL = """
SELECT *, strftime(booking_date, '%Y-%m') AS label FROM booking
WHERE booking_date >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND booking_date < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""
PARTITION_BOOKINGS_BY_STATUS_SQL = """
SELECT id, status_id, CASE WHEN status_id = 1 THEN 'open' WHEN status_id = 2 THEN 'done'
                           WHEN status_id IN (3, 4) THEN 'closed' ELSE 'default' END AS label FROM booking
"""
SHARDED_BOOKINGS_VIEW_SQL = "SELECT id, client_id, booking_date, total_cost, status_id FROM booking WHERE client_id = 1"
CLIENT_HASH_LOOKUP_SQL = SHARDED_BOOKINGS_VIEW_SQL

QUERIES = ["partition_bookings_by_month", "partition_bookings_by_status", "partition_bookings_by_hash",
           "sharded_bookings_view"]
