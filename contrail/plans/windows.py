"""Window reports. Per-client windows over bookings go through the bucketed operators
in ``operators.sequences`` because one client may hold a large share of all bookings;
windows over keys bounded by the schema (fares of one flight, aircraft of one airline)
use plain windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.columns import MICROS_PER_DAY, bucket_of, half_up_ratio, utc_date
from ..operators.sequences import (global_sequence, hour_bucket, join_null_safe, lags_within, running_sum_within,
                                   sequence_within, shifted)
from ..sources.tables import read_table


def client_running_spend(spark: SparkSession, base: str) -> DataFrame:
    """Running spend per client in booking-date order; equal instants share a total."""
    b = read_table(spark, base, "booking").select("id", "client_id", "booking_date", "total_cost")
    out = running_sum_within(b, ["client_id"], "booking_date", "total_cost", hour_bucket("booking_date"))
    return out.select("id", "client_id", "booking_date", "running_total")


CLIENT_RUNNING_SPEND_SQL = """
SELECT id, client_id, booking_date, CAST(sum(total_cost) OVER (PARTITION BY client_id ORDER BY booking_date) AS BIGINT)
  AS running_total FROM booking
"""


def client_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Each booking with its client's total for the same UTC day. Only hourly sums meet by
    day; the bookings join them by hour, so a busy client's day is spread over many tasks."""
    b = read_table(spark, base, "booking").select("id", "client_id", "total_cost", utc_date("booking_date").alias("day"),
                                                  hour_bucket("booking_date").alias("hour"))
    hours = b.groupBy("client_id", "day", "hour").agg(F.sum("total_cost").alias("cost"))
    total = F.sum("cost").over(Window.partitionBy("client_id", "day")).cast("long")
    return b.join(hours.select("client_id", "hour", total.alias("day_total")), ["client_id", "hour"]).select("id", "client_id", "day_total")


CLIENT_DAILY_SPEND_SQL = """
SELECT id, client_id, CAST(sum(total_cost) OVER (PARTITION BY client_id, CAST(booking_date AS DATE)) AS BIGINT) AS day_total
FROM booking
"""


def booking_moving_avg(spark: SparkSession, base: str) -> DataFrame:
    """Per client, the mean cost of each booking and the two before it (date, then id),
    half up to 2 places."""
    b = read_table(spark, base, "booking").select("id", "client_id", "booking_date", "total_cost")
    out = lags_within(b, ["client_id"], [F.col("booking_date"), F.col("id")], hour_bucket("booking_date"),
                      "total_cost", 2)
    window = [F.col("total_cost"), F.col("lag_1"), F.col("lag_2")]
    total = sum((F.coalesce(c.cast("long"), F.lit(0)) for c in window[1:]), window[0].cast("long"))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in window[1:]), F.when(window[0].isNotNull(), 1).otherwise(0))
    return out.select("id", "client_id", half_up_ratio(total, count).alias("moving_avg"))


BOOKING_MOVING_AVG_SQL = """
SELECT id, client_id, CAST(CAST((200 * s + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS moving_avg FROM (
  SELECT id, client_id,
         sum(total_cost) OVER w AS s, count(total_cost) OVER w AS n FROM booking
  WINDOW w AS (PARTITION BY client_id ORDER BY booking_date, id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
"""


def client_booking_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Each booking with the client's previous booking cost (0 for the first) and first
    booking cost. The first cost is a per-client ``min_by`` aggregate."""
    b = read_table(spark, base, "booking").select("id", "client_id", "booking_date", "total_cost")
    prev = lags_within(b, ["client_id"], [F.col("booking_date"), F.col("id")], hour_bucket("booking_date"),
                       "total_cost", 1)
    first = b.groupBy("client_id").agg(F.min_by("total_cost", F.struct("booking_date", "id")).alias("first_cost"))
    return (join_null_safe(prev, first, ["client_id"])
            .select("id", "client_id", F.coalesce("lag_1", F.lit(0)).alias("prev_cost"), "first_cost"))


CLIENT_BOOKING_SEQUENCE_SQL = """
SELECT id, client_id, lag(total_cost, 1, 0) OVER w AS prev_cost, first_value(total_cost) OVER w AS first_cost
FROM booking WINDOW w AS (PARTITION BY client_id ORDER BY booking_date, id)
"""


def passenger_birth_order(spark: SparkSession, base: str) -> DataFrame:
    """All passengers numbered 1..n by birth date, then id. A window without a partition
    key would run in one task; here rows are numbered per (birth date, id block), blocks
    per birth date, and only one row per distinct birth date meets in a single window."""
    p = read_table(spark, base, "passenger").select("id", "birthdate")
    return global_sequence(p, [F.col("birthdate"), F.col("id")], F.col("birthdate"),
                           F.floor(F.col("id") / F.lit(1 << 16))).select("id", "birthdate", "seq")


PASSENGER_BIRTH_ORDER_SQL = "SELECT id, birthdate, row_number() OVER (ORDER BY birthdate, id) AS seq FROM passenger"


def next_departure(spark: SparkSession, base: str) -> DataFrame:
    """For each flight, the next departure of the same flight number (NULL for the last)."""
    f = read_table(spark, base, "flight").select("id", "flight_number", "departure_time")
    seq = sequence_within(f, ["flight_number"], [F.col("departure_time"), F.col("id")],
                          bucket_of("departure_time", MICROS_PER_DAY))
    nxt = shifted(seq, ["flight_number"], ["departure_time"], -1, prefix="next")
    return nxt.select("id", "flight_number", F.col("next_departure_time").alias("next_departure"))


NEXT_DEPARTURE_SQL = """
SELECT id, flight_number, lead(departure_time) OVER (PARTITION BY flight_number ORDER BY departure_time, id) AS next_departure
FROM flight
"""


def fare_rank_per_flight(spark: SparkSession, base: str) -> DataFrame:
    """Rank of each fare by price within its flight, dearest first, with gaps."""
    w = Window.partitionBy("flight_id").orderBy(F.col("price").desc())
    return read_table(spark, base, "fare").select("id", "flight_id", "price", F.rank().over(w).alias("price_rank"))


FARE_RANK_PER_FLIGHT_SQL = """
SELECT id, flight_id, price, CAST(rank() OVER (PARTITION BY flight_id ORDER BY price DESC) AS INTEGER) AS price_rank FROM fare
"""


def aircraft_capacity_rank(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of aircraft by capacity within their airline, largest first."""
    w = Window.partitionBy("airline_iata_code").orderBy(F.col("capacity").desc())
    return read_table(spark, base, "aircraft").select("id", "airline_iata_code", "capacity",
                                                      F.dense_rank().over(w).alias("capacity_rank"))


AIRCRAFT_CAPACITY_RANK_SQL = """
SELECT id, airline_iata_code, capacity,
       CAST(dense_rank() OVER (PARTITION BY airline_iata_code ORDER BY capacity DESC) AS INTEGER) AS capacity_rank FROM aircraft
"""


def fare_neighbour_avg(spark: SparkSession, base: str, delta: int = 5000) -> DataFrame:
    """Each fare with the mean price of its flight's fares priced within ``delta``."""
    w = Window.partitionBy("flight_id").orderBy("price").rangeBetween(-delta, delta)
    f = read_table(spark, base, "fare")
    return f.select("id", "flight_id", "price",
                    half_up_ratio(F.sum("price").over(w), F.count("price").over(w)).alias("near_avg"))


FARE_NEIGHBOUR_AVG_SQL = """
SELECT id, flight_id, price, CAST(CAST((200 * s + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS near_avg FROM (
  SELECT id, flight_id, price, sum(price) OVER w AS s, count(price) OVER w AS n FROM fare
  WINDOW w AS (PARTITION BY flight_id ORDER BY price RANGE BETWEEN 5000 PRECEDING AND 5000 FOLLOWING))
"""


def flight_dearest_fare(spark: SparkSession, base: str) -> DataFrame:
    """Each fare with the highest price of its flight (the whole flight, not a frame)."""
    w = Window.partitionBy("flight_id")
    return read_table(spark, base, "fare").select("id", "flight_id", F.max("price").over(w).alias("max_price"))


FLIGHT_DEAREST_FARE_SQL = "SELECT id, flight_id, max(price) OVER (PARTITION BY flight_id) AS max_price FROM fare"


# Queries this module provides, by name.
QUERIES = [
    "client_running_spend",
    "client_daily_spend",
    "booking_moving_avg",
    "client_booking_sequence",
    "passenger_birth_order",
    "next_departure",
    "fare_rank_per_flight",
    "aircraft_capacity_rank",
    "fare_neighbour_avg",
    "flight_dearest_fare",
]
