"""Grouped reports over bookings, fares and flights: summaries, subtotals and the
set-based forms of the scalar and table functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import mean_half_up, percent_half_up, utc_date
from ..sources.tables import literal_table, read_table

# Fare classes and their descriptions.
FARE_CLASSES = [(1, "Economy"), (2, "Business"), (3, "First")]


def booking_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per status in one pass: count, total, mean (half up), cost and date extremes."""
    return (read_table(spark, base, "booking").groupBy("status_id")
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_cost").cast("long").alias("revenue"),
                 mean_half_up("total_cost").alias("avg_cost"), F.min("total_cost").alias("min_cost"),
                 F.max("total_cost").alias("max_cost"), F.min("booking_date").alias("first_date"),
                 F.max("booking_date").alias("last_date")))


BOOKING_STATUS_SUMMARY_SQL = """
SELECT status_id, count(*) AS bookings, CAST(sum(total_cost) AS BIGINT) AS revenue,
       CAST(CAST((200 * sum(total_cost) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_cost,
       min(total_cost) AS min_cost, max(total_cost) AS max_cost, min(booking_date) AS first_date, max(booking_date) AS last_date
FROM booking GROUP BY status_id
"""


def booking_revenue_cube(spark: SparkSession, base: str) -> DataFrame:
    """Count and revenue for every combination of channel and status, each alone, and
    the grand total; flags tell a subtotal from a real NULL channel."""
    return (read_table(spark, base, "booking").cube("channel", "status_id")
            .agg(F.grouping("channel").cast("boolean").alias("is_total_channel"),
                 F.grouping("status_id").cast("boolean").alias("is_total_status"),
                 F.count(F.lit(1)).alias("bookings"), F.sum("total_cost").cast("long").alias("revenue"))
            .select("channel", "status_id", "is_total_channel", "is_total_status", "bookings", "revenue"))


BOOKING_REVENUE_CUBE_SQL = """
SELECT channel, status_id, grouping(channel) = 1 AS is_total_channel, grouping(status_id) = 1 AS is_total_status,
       count(*) AS bookings, CAST(sum(total_cost) AS BIGINT) AS revenue
FROM booking GROUP BY CUBE (channel, status_id)
"""


def booking_status_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by UTC month and status with month subtotals and a grand total. Spark's
    rollup yields nothing on empty input, so the grand total comes from a global
    aggregate, which always has one row."""
    b = read_table(spark, base, "booking").withColumn("month", F.date_format(utc_date("booking_date"), "yyyy-MM"))
    parts = (b.rollup("month", "status_id")
             .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("bookings"),
                  F.sum("total_cost").cast("long").alias("revenue"))
             .where(F.col("_g") < 3)
             .select("month", "status_id", (2 - F.col("_g")).cast("int").alias("level"), "bookings", "revenue"))
    total = b.agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_cost").cast("long").alias("revenue")).select(
        F.lit(None).cast("string").alias("month"), F.lit(None).cast("int").alias("status_id"),
        F.lit(0).alias("level"), "bookings", "revenue")
    return parts.unionByName(total)


BOOKING_STATUS_ROLLUP_SQL = """
SELECT strftime(booking_date, '%Y-%m') AS month, status_id,
       CAST(2 - grouping(strftime(booking_date, '%Y-%m')) - grouping(status_id) AS INTEGER) AS level,
       count(*) AS bookings, CAST(sum(total_cost) AS BIGINT) AS revenue
FROM booking GROUP BY ROLLUP (strftime(booking_date, '%Y-%m'), status_id)
"""


def table_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row: client count, highest booking cost and smallest aircraft capacity, as one
    aggregate over the three projected tables (no join)."""
    clients = read_table(spark, base, "client").select(F.lit(1).alias("c"))
    costs = read_table(spark, base, "booking").select(F.col("total_cost").alias("cost"))
    caps = read_table(spark, base, "aircraft").select(F.col("capacity").alias("cap"))
    allrows = clients.unionByName(costs, allowMissingColumns=True).unionByName(caps, allowMissingColumns=True)
    return allrows.agg(F.count("c").alias("clients"), F.max("cost").alias("max_cost"), F.min("cap").alias("min_capacity"))


TABLE_STATS_SQL = """
SELECT (SELECT count(*) FROM client) AS clients, (SELECT max(total_cost) FROM booking) AS max_cost,
       (SELECT min(capacity) FROM aircraft) AS min_capacity
"""


def cost_level(spark: SparkSession, base: str, threshold: int = 10000) -> DataFrame:
    """Mean booking cost and whether it is above ``threshold`` ('high') or not."""
    return (read_table(spark, base, "booking").agg(F.avg("total_cost").alias("avg_cost"))
            .withColumn("level", F.when(F.col("avg_cost") > threshold, "high").otherwise("acceptable")))


COST_LEVEL_SQL = """
SELECT avg(total_cost) AS avg_cost, CASE WHEN avg(total_cost) > 10000 THEN 'high' ELSE 'acceptable' END AS level FROM booking
"""


def fare_class_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per fare class: fares and mean price (half up); an empty class gives 0 and NULL."""
    classes = literal_table(spark, FARE_CLASSES, "fare_class_id int, description string")
    per_class = (read_table(spark, base, "fare").groupBy("fare_class_id")
                 .agg(F.count(F.lit(1)).alias("fares"), mean_half_up("price").alias("avg_price")))
    return (classes.join(per_class, "fare_class_id", "left")
            .select("fare_class_id", "description", F.coalesce("fares", F.lit(0)).alias("fares"), "avg_price"))


FARE_CLASS_STATS_SQL = """
SELECT c.fare_class_id, c.description, count(f.id) AS fares,
       CAST(CAST((200 * sum(f.price) + count(f.price)) // (2 * count(f.price)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_price
FROM (VALUES (1, 'Economy'), (2, 'Business'), (3, 'First')) c(fare_class_id, description)
LEFT JOIN fare f ON f.fare_class_id = c.fare_class_id GROUP BY c.fare_class_id, c.description
"""


def delayed_flights_by_arrival_day(spark: SparkSession, base: str, delayed: int = 2) -> DataFrame:
    """Delayed flights per UTC arrival date."""
    return (read_table(spark, base, "flight").where(F.col("status_id") == delayed)
            .groupBy(utc_date("arrival_time").alias("arrival_date")).agg(F.count(F.lit(1)).alias("delayed")))


DELAYED_FLIGHTS_BY_ARRIVAL_DAY_SQL = """
SELECT CAST(arrival_time AS DATE) AS arrival_date, count(*) AS delayed FROM flight WHERE status_id = 2 GROUP BY 1
"""


def passenger_spend(spark: SparkSession, base: str) -> DataFrame:
    """Sum of fare prices over each passenger's tickets, 0 without tickets."""
    t = read_table(spark, base, "ticket").select("passenger_id", "fare_id")
    f = read_table(spark, base, "fare").select(F.col("id").alias("fare_id"), "price")
    spend = t.join(f, "fare_id").groupBy("passenger_id").agg(F.sum("price").cast("long").alias("spend"))
    p = read_table(spark, base, "passenger").select(F.col("id").alias("passenger_id"))
    return p.join(spend, "passenger_id", "left").select("passenger_id", F.coalesce("spend", F.lit(0)).alias("spend"))


PASSENGER_SPEND_SQL = """
SELECT p.id AS passenger_id, CAST(coalesce(s.spend, 0) AS BIGINT) AS spend FROM passenger p
LEFT JOIN (SELECT t.passenger_id, sum(f.price) AS spend FROM ticket t JOIN fare f ON t.fare_id = f.id GROUP BY 1) s
ON s.passenger_id = p.id
"""


def flight_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Tickets over aircraft capacity per flight, as a percentage (half up, 2 places).
    Zero capacity gives 0 and a flag; a missing aircraft gives NULL."""
    sold = read_table(spark, base, "ticket").groupBy("flight_id").agg(F.count(F.lit(1)).alias("passengers"))
    flights = read_table(spark, base, "flight").select(F.col("id").alias("flight_id"), "aircraft_id")
    aircraft = read_table(spark, base, "aircraft").select(F.col("id").alias("aircraft_id"), "capacity")
    rows = (flights.join(sold, "flight_id", "left").join(aircraft, "aircraft_id", "left")
            .withColumn("passengers", F.coalesce("passengers", F.lit(0)).cast("long")))
    rate = (F.when(F.col("capacity").isNull(), F.lit(None).cast("decimal(10,2)"))
            .when(F.col("capacity") == 0, F.lit(0).cast("decimal(10,2)"))
            .otherwise(percent_half_up("passengers", "capacity")))
    return rows.select("flight_id", "passengers", "capacity", rate.alias("rate"),
                       F.coalesce(F.col("capacity") == 0, F.lit(False)).alias("zero_capacity"))


FLIGHT_OCCUPANCY_SQL = """
WITH s AS (SELECT flight_id, count(*) AS n FROM ticket GROUP BY flight_id)
SELECT f.id AS flight_id, coalesce(s.n, 0) AS passengers, a.capacity,
       CASE WHEN a.capacity IS NULL THEN NULL WHEN a.capacity = 0 THEN CAST(0 AS DECIMAL(10,2))
            ELSE CAST(CAST((20000 * coalesce(s.n, 0) + a.capacity) // (2 * a.capacity) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS rate,
       coalesce(a.capacity = 0, false) AS zero_capacity
FROM flight f LEFT JOIN s ON s.flight_id = f.id LEFT JOIN aircraft a ON f.aircraft_id = a.id
"""


def order_status_revenue(spark: SparkSession, base: str, over: float = 1000.0) -> DataFrame:
    """Orders over a total, then order count and revenue per status (match, then group)."""
    return (read_table(spark, base, "orders").where(F.col("o_totalprice") > over)
            .groupBy(F.col("o_orderstatus").alias("status"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue")))


ORDER_STATUS_REVENUE_SQL = """
SELECT o_orderstatus AS status, count(*) AS orders, sum(o_totalprice) AS revenue FROM orders
WHERE o_totalprice > 1000 GROUP BY o_orderstatus
"""


# Queries this module provides, by name.
QUERIES = [
    "booking_status_summary",
    "booking_revenue_cube",
    "booking_status_rollup",
    "table_stats",
    "cost_level",
    "fare_class_stats",
    "delayed_flights_by_arrival_day",
    "passenger_spend",
    "flight_occupancy",
    "order_status_revenue",
]
