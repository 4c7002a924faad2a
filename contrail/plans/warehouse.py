"""Star schema over bookings: date and channel dimensions, an insert-only booking fact,
and the three reports built on them.

Dimensions are small and bounded by their definition (a parameter list of channels, a
six-year calendar), so they are broadcast explicitly; the fact table is never shuffled
for a dimension join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.columns import date_key, day_name, mean_half_up, percent_half_up, utc_date
from ..session import materialise, path_exists
from ..sources.tables import literal_table, read_table

# Sales channels in the order their surrogate keys are assigned (1..4).
CHANNELS = ["WEB", "APP", "PARTNER", "OFFLINE"]

DIM_CHANNEL_SCHEMA = "channel_id int, channel_name string"
FACT_SCHEMA = "booking_id bigint, date_id int, channel_id int, total_cost int"


def build_dim_channel(spark: SparkSession, existing: DataFrame | None = None,
                      names: list[str] = CHANNELS) -> DataFrame:
    """Add the listed channel names missing from ``existing``, with keys following the
    current largest key in list order. Existing keys never change."""
    if existing is None:
        return literal_table(spark, [(i + 1, n) for i, n in enumerate(names)], DIM_CHANNEL_SCHEMA)
    wanted = literal_table(spark, list(enumerate(names)), "pos int, channel_name string")
    missing = wanted.join(existing.select("channel_name"), "channel_name", "left_anti")
    top = existing.select(F.coalesce(F.max("channel_id"), F.lit(0)).alias("m")).scalar()
    added = missing.select(
        (top + F.row_number().over(Window.orderBy("pos"))).cast("int").alias("channel_id"), "channel_name")
    return existing.unionByName(added)


def unknown_channels(booking: DataFrame, dim: DataFrame) -> DataFrame:
    """Non-NULL booking channels with no dimension row (exact text), with their counts."""
    return (booking.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.count(F.lit(1)).alias("bookings"))
            .join(F.broadcast(dim.select(F.col("channel_name").alias("channel"))), "channel", "left_anti"))


def build_dim_date(spark: SparkSession, as_of: str = "2026-01-01", years_back: int = 5,
                   years_ahead: int = 1) -> DataFrame:
    """Every calendar day from ``as_of`` minus ``years_back`` years to plus ``years_ahead``
    years, both included, with its YYYYMMDD key and padded weekday name."""
    day = F.lit(as_of).cast("date")
    days = spark.range(1).select(F.explode(F.sequence(F.add_months(day, -12 * years_back),
                                                      F.add_months(day, 12 * years_ahead))).alias("full_date"))
    return days.select(date_key("full_date").alias("date_id"), "full_date", day_name("full_date").alias("day_name"))


def booking_days_outside(booking: DataFrame, dim_date: DataFrame) -> DataFrame:
    """UTC booking days not covered by the date dimension."""
    days = booking.select(utc_date("booking_date").alias("full_date")).distinct()
    return days.join(F.broadcast(dim_date.select("full_date")), "full_date", "left_anti")


def facts_from_bookings(booking: DataFrame, dim_channel: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Facts for bookings whose channel names a dimension row exactly; bookings already
    in ``existing`` are left out, so a reload adds nothing and refreshes nothing."""
    facts = (booking.where(F.col("channel").isNotNull())
             .join(F.broadcast(dim_channel), F.col("channel") == F.col("channel_name"))
             .select(F.col("id").alias("booking_id"), date_key(utc_date("booking_date")).alias("date_id"),
                     F.col("channel_id").cast("int"), "total_cost"))
    if existing is not None:
        facts = facts.join(existing.select("booking_id"), "booking_id", "left_anti")
    return facts


def append_facts(spark: SparkSession, fact_path: str, booking: DataFrame, dim_channel: DataFrame) -> int:
    """Append the new facts to the Parquet fact table at ``fact_path``; returns how many.

    The new rows are written to a staging folder in the shared folder first, because the
    anti-join reads the very table being appended to."""
    if path_exists(spark, fact_path):
        existing = spark.read.schema(FACT_SCHEMA).parquet(fact_path)
    else:
        existing = spark.createDataFrame([], FACT_SCHEMA)
    staged_df = materialise(facts_from_bookings(booking, dim_channel, existing), "fact_bookings_staging")
    count = staged_df.count()
    staged_df.write.mode("append").parquet(fact_path)
    return count


def channel_revenue_report(fact: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Bookings, revenue and share of all facts per channel (share of bookings, not revenue)."""
    per_channel = (fact.join(F.broadcast(dim_channel), "channel_id")
                   .groupBy("channel_name")
                   .agg(F.count(F.lit(1)).alias("bookings_count"), F.sum("total_cost").cast("long").alias("total_revenue")))
    everything = Window.partitionBy()
    return per_channel.select("channel_name", "bookings_count", "total_revenue",
                              percent_half_up("bookings_count", F.sum("bookings_count").over(everything))
                              .alias("pct_of_total"))


def daily_booking_trend_report(fact: DataFrame, dim_date: DataFrame, as_of: str, days: int) -> DataFrame:
    """Facts and revenue per day from ``as_of`` minus ``days`` onward (no upper bound)."""
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    recent_days = dim_date.where(F.col("full_date") >= since)
    return (fact.join(F.broadcast(recent_days), "date_id")
            .groupBy("full_date", "day_name")
            .agg(F.count(F.lit(1)).alias("bookings_count"), F.sum("total_cost").cast("long").alias("total_revenue")))


def weekday_channel_average_report(fact: DataFrame, dim_date: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Facts and mean cost (half up, 2 places) per padded weekday name and channel."""
    return (fact.join(F.broadcast(dim_date), "date_id").join(F.broadcast(dim_channel), "channel_id")
            .groupBy("day_name", "channel_name")
            .agg(F.count(F.lit(1)).alias("bookings_count"), mean_half_up("total_cost").alias("avg_cost")))


# Queries over the operational tables ------------------------------------------------

def dim_channel(spark: SparkSession, base: str) -> DataFrame:
    """The channel dimension built from empty (1 WEB, 2 APP, 3 PARTNER, 4 OFFLINE)."""
    return build_dim_channel(spark)


def dim_date(spark: SparkSession, base: str, as_of: str = "2026-01-01") -> DataFrame:
    """The date dimension around ``as_of``."""
    return build_dim_date(spark, as_of)


def fact_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The booking fact table loaded from empty."""
    return facts_from_bookings(read_table(spark, base, "booking"), build_dim_channel(spark))


def channel_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Which sales channel earns most: bookings, revenue and booking share per channel."""
    dim = build_dim_channel(spark)
    return channel_revenue_report(facts_from_bookings(read_table(spark, base, "booking"), dim), dim)


def daily_booking_trend(spark: SparkSession, base: str, as_of: str = "2026-01-01", days: int = 30) -> DataFrame:
    """Facts and revenue per day over the star schema from 30 days before ``as_of`` on."""
    import datetime as dt
    dim = build_dim_channel(spark)
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    # Facts of earlier days can never qualify; this bound on the booking instant says
    # so in a form the Parquet scan can use.
    booking = read_table(spark, base, "booking").where(
        F.col("booking_date") >= F.lit(f"{cutoff}T00:00:00Z").cast("timestamp"))
    fact = facts_from_bookings(booking, dim)
    return daily_booking_trend_report(fact, build_dim_date(spark, as_of), as_of, days)


def weekday_channel_average(spark: SparkSession, base: str, as_of: str = "2026-01-01") -> DataFrame:
    """Facts and mean booking cost per padded weekday name and channel over the star schema."""
    dim = build_dim_channel(spark)
    fact = facts_from_bookings(read_table(spark, base, "booking"), dim)
    return weekday_channel_average_report(fact, build_dim_date(spark, as_of), dim)


# SQL (DuckDB) stating the reports' results, compared with the jobs by the tests ------------

_DIM_CHANNEL_SQL = "(VALUES (1, 'WEB'), (2, 'APP'), (3, 'PARTNER'), (4, 'OFFLINE')) AS d(channel_id, channel_name)"

DIM_CHANNEL_SQL = f"SELECT CAST(channel_id AS INTEGER) AS channel_id, channel_name FROM {_DIM_CHANNEL_SQL}"

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
       rpad(dayname(d), 9, ' ') AS day_name
FROM range(DATE '2021-01-01', DATE '2027-01-01' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
"""

FACT_BOOKINGS_SQL = f"""
SELECT b.id AS booking_id, CAST(strftime(CAST(b.booking_date AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
       CAST(d.channel_id AS INTEGER) AS channel_id, b.total_cost
FROM booking b JOIN {_DIM_CHANNEL_SQL} ON b.channel = d.channel_name
"""

CHANNEL_REVENUE_SQL = f"""
WITH g AS (
  SELECT d.channel_name, count(*) AS bookings_count, CAST(sum(b.total_cost) AS BIGINT) AS total_revenue
  FROM booking b JOIN {_DIM_CHANNEL_SQL} ON b.channel = d.channel_name
  GROUP BY d.channel_name)
SELECT channel_name, bookings_count, total_revenue,
       CAST(CAST((20000 * bookings_count + sum(bookings_count) OVER ())
                 // (2 * sum(bookings_count) OVER ()) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS pct_of_total
FROM g
"""

DAILY_BOOKING_TREND_SQL = f"""
SELECT CAST(b.booking_date AS DATE) AS full_date, rpad(dayname(CAST(b.booking_date AS DATE)), 9, ' ') AS day_name,
       count(*) AS bookings_count, CAST(sum(b.total_cost) AS BIGINT) AS total_revenue
FROM booking b JOIN {_DIM_CHANNEL_SQL} ON b.channel = d.channel_name
WHERE CAST(b.booking_date AS DATE) >= DATE '2026-01-01' - INTERVAL 30 DAY
  AND CAST(b.booking_date AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2027-01-01'
GROUP BY 1, 2
"""

WEEKDAY_CHANNEL_AVERAGE_SQL = f"""
SELECT rpad(dayname(CAST(b.booking_date AS DATE)), 9, ' ') AS day_name, d.channel_name,
       count(*) AS bookings_count,
       CAST(CAST((200 * sum(b.total_cost) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_cost
FROM booking b JOIN {_DIM_CHANNEL_SQL} ON b.channel = d.channel_name
WHERE CAST(b.booking_date AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2027-01-01'
GROUP BY 1, 2
"""


# Queries this module provides, by name.
QUERIES = [
    "dim_channel",
    "dim_date",
    "fact_bookings",
    "channel_revenue",
    "daily_booking_trend",
    "weekday_channel_average",
]
