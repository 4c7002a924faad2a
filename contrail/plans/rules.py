"""Business rules and periodic jobs as batch transforms. Each job takes an explicit
as-of instant instead of reading the clock; statuses and limits are parameters.

Write steps (new table versions, audit rows, logs) are separate functions taking
output paths, so the computations stay side-effect free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import MICROS_PER_HOUR, MICROS_PER_MINUTE, instant, utc_date
from ..operators.changes import audit_row, delete_where, update_where
from ..session import materialise
from ..sources.tables import read_table
from .pipelines import class_default_price

# Booking statuses.
PROCESSING, SUCCESS, FAILED, CANCELLED = 1, 2, 3, 4
# Flight statuses.
ON_TIME, DELAYED, LANDED, FLIGHT_CANCELLED = 1, 2, 3, 4


def admit(rows: DataFrame, default_status: int = PROCESSING) -> DataFrame:
    """A missing status becomes ``default_status``; a non-positive cost is rejected."""
    ok = F.coalesce(F.col("total_cost") > 0, F.lit(False))
    return rows.select("id", F.coalesce("status_id", F.lit(default_status)).alias("status_id"), "total_cost",
                       ok.alias("accepted"), F.when(~ok, F.lit("non-positive cost")).alias("reason"))


def admit_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Admission of the booking table read as an incoming batch."""
    return admit(read_table(spark, base, "booking"))


def write_admitted(admitted: DataFrame, out: str) -> None:
    """Accepted and rejected rows go to separate outputs."""
    admitted.where("accepted").write.mode("overwrite").parquet(f"{out}/accepted")
    admitted.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejected")


ADMIT_BOOKINGS_SQL = """
SELECT id, coalesce(status_id, 1) AS status_id, total_cost, coalesce(total_cost > 0, false) AS accepted,
       CASE WHEN coalesce(total_cost > 0, false) THEN NULL ELSE 'non-positive cost' END AS reason FROM booking
"""


def price_reset(fare: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Reset every fare to its class default. Returns (new fare table, change log with
    old and new price and direction, one row per real change)."""
    new = fare.withColumn("price", class_default_price("fare_class_id"))
    old = fare.select(F.col("id").alias("fare_id"), F.col("price").alias("old_price"), "fare_class_id")
    log = (old.withColumn("new_price", class_default_price("fare_class_id"))
           .where(F.col("new_price") != F.col("old_price"))
           .select("fare_id", "old_price", "new_price",
                   F.when(F.col("new_price") > F.col("old_price"), "Price increase").otherwise("Price decrease")
                   .alias("change_type"), instant(as_of).alias("change_date")))
    return new, log


def fare_price_reset_log(spark: SparkSession, base: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """The price change log of resetting every fare to its class default."""
    return price_reset(read_table(spark, base, "fare"), as_of)[1]


FARE_PRICE_RESET_LOG_SQL = """
SELECT fare_id, old_price, new_price, CASE WHEN new_price > old_price THEN 'Price increase' ELSE 'Price decrease' END AS change_type,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS change_date FROM (
  SELECT id AS fare_id, price AS old_price,
         CASE fare_class_id WHEN 1 THEN 10000 WHEN 2 THEN 25000 WHEN 3 THEN 50000 ELSE 15000 END AS new_price FROM fare)
WHERE new_price <> old_price
"""


def expire_unpaid(booking: DataFrame, as_of: str, hours: int = 24) -> tuple[DataFrame, DataFrame]:
    """Cancel bookings still Processing more than ``hours`` before ``as_of``; the move
    into Cancelled zeroes the cost. Returns (new table, changed rows)."""
    limit = F.timestamp_micros(F.unix_micros(instant(as_of)) - F.lit(hours * MICROS_PER_HOUR))
    hit = (F.col("status_id") == PROCESSING) & (F.col("booking_date") < limit)
    changed = booking.where(hit)
    return update_where(booking, hit, {"total_cost": F.lit(0), "status_id": F.lit(CANCELLED)}), changed


def expire_unpaid_bookings(spark: SparkSession, base: str, as_of: str = "2025-12-31T00:00:00Z") -> DataFrame:
    """The booking table after cancelling bookings left unpaid past the limit."""
    b = read_table(spark, base, "booking").select("id", "client_id", "booking_date", "total_cost", "status_id")
    return expire_unpaid(b, as_of)[0]


EXPIRE_UNPAID_BOOKINGS_SQL = """
SELECT id, client_id, booking_date,
       CASE WHEN status_id = 1 AND booking_date < TIMESTAMPTZ '2025-12-30 00:00:00+00' THEN 0 ELSE total_cost END AS total_cost,
       CASE WHEN status_id = 1 AND booking_date < TIMESTAMPTZ '2025-12-30 00:00:00+00' THEN 4 ELSE status_id END AS status_id
FROM booking
"""


def revenue_of_day(booking: DataFrame, as_of: str) -> DataFrame:
    """Revenue and count of successful bookings on the UTC day before ``as_of``; one row
    even when there were none."""
    import datetime as dt
    report_day = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    day = F.lit(report_day.isoformat()).cast("date")
    # The instant bounds say the same as the UTC-date test, but can reach the scan.
    start, end = instant(f"{report_day}T00:00:00Z"), instant(f"{report_day + dt.timedelta(days=1)}T00:00:00Z")
    hits = booking.where((F.col("status_id") == SUCCESS) & (F.col("booking_date") >= start)
                         & (F.col("booking_date") < end) & (utc_date("booking_date") == day))
    return hits.agg(F.coalesce(F.sum("total_cost"), F.lit(0)).cast("long").alias("total_amount"),
                    F.count(F.lit(1)).alias("bookings_count")).select(
        day.alias("report_date"), "total_amount", "bookings_count")


def daily_revenue(spark: SparkSession, base: str, as_of: str = "2025-07-01") -> DataFrame:
    """Yesterday's successful revenue and booking count as of ``as_of`` (a date)."""
    return revenue_of_day(read_table(spark, base, "booking"), as_of)


def append_daily_revenue(spark: SparkSession, row: DataFrame, path: str) -> None:
    """Add the day's row to the revenue table; a rerun for the same date replaces it.
    The table is partitioned by report date and only that date's folder is rewritten."""
    row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(path)


DAILY_REVENUE_SQL = """
SELECT DATE '2025-06-30' AS report_date, CAST(coalesce(sum(total_cost), 0) AS BIGINT) AS total_amount, count(*) AS bookings_count
FROM booking WHERE status_id = 2 AND CAST(booking_date AS DATE) = DATE '2025-06-30'
"""


def close_departed(flight: DataFrame, as_of: str, minutes: int = 15,
                   scheduled: int = ON_TIME, departed: int = LANDED) -> DataFrame:
    """Scheduled flights more than ``minutes`` past departure move to ``departed``."""
    limit = F.timestamp_micros(F.unix_micros(instant(as_of)) - F.lit(minutes * MICROS_PER_MINUTE))
    return update_where(flight, (F.col("status_id") == scheduled) & (F.col("departure_time") < limit),
                        {"status_id": F.lit(departed)})


def close_departed_flights(spark: SparkSession, base: str, as_of: str = "2025-09-01T00:00:00Z") -> DataFrame:
    """Flight statuses after moving departed scheduled flights on."""
    return close_departed(read_table(spark, base, "flight"), as_of).select("id", "status_id")


CLOSE_DEPARTED_FLIGHTS_SQL = """
SELECT id, CASE WHEN status_id = 1 AND departure_time < TIMESTAMPTZ '2025-08-31 23:45:00+00' THEN 3 ELSE status_id END AS status_id
FROM flight
"""


def sale_events(tickets: DataFrame) -> DataFrame:
    """One sale message per ticket naming ticket, passenger, fare and flight."""
    return tickets.select(F.col("id").alias("ticket_id"), "passenger_id", "fare_id", "flight_id",
                          F.format_string("Ticket %d sold to passenger %d on fare %d of flight %d",
                                          "id", "passenger_id", "fare_id", "flight_id").alias("message"))


def ticket_sale_events(spark: SparkSession, base: str) -> DataFrame:
    """One sale message per ticket."""
    return sale_events(read_table(spark, base, "ticket"))


TICKET_SALE_EVENTS_SQL = """
SELECT id AS ticket_id, passenger_id, fare_id, flight_id,
       printf('Ticket %d sold to passenger %d on fare %d of flight %d', id, passenger_id, fare_id, flight_id) AS message
FROM ticket
"""

ARCHIVE_COLUMNS = ["id", "first_name", "last_name", "birthdate", "passport_series", "passport_number"]


def archive_unticketed(passenger: DataFrame, ticket: DataFrame, as_of: str, reason: str = "no tickets"
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove passengers holding no ticket. Returns (remaining passengers, archive rows,
    one audit row for the delete)."""
    holders = ticket.select(F.col("passenger_id").alias("id")).where(F.col("id").isNotNull())
    remaining = passenger.join(holders, "id", "left_semi")
    removed = passenger.join(holders, "id", "left_anti")
    archive = removed.select(*ARCHIVE_COLUMNS, instant(as_of).alias("archived_at"), F.lit(reason).alias("archive_reason"))
    return remaining, archive, audit_row(removed, "DELETE", "passenger", "archive_unticketed", instant(as_of))


def archive_unticketed_passengers(spark: SparkSession, base: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive rows of the passengers removed for holding no ticket."""
    return archive_unticketed(read_table(spark, base, "passenger"), read_table(spark, base, "ticket"), as_of)[1]


ARCHIVE_UNTICKETED_PASSENGERS_SQL = """
SELECT id, first_name, last_name, birthdate, passport_series, passport_number,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS archived_at, 'no tickets' AS archive_reason
FROM passenger p WHERE NOT EXISTS (SELECT 1 FROM ticket t WHERE t.passenger_id = p.id)
"""


def write_archive_job(spark: SparkSession, base: str, out: str, as_of: str = "2026-01-01T00:00:00Z") -> None:
    """Write the remaining passengers and append archive and audit rows."""
    remaining, archive, audit = archive_unticketed(read_table(spark, base, "passenger"),
                                                   read_table(spark, base, "ticket"), as_of)
    remaining.write.mode("overwrite").parquet(f"{out}/passenger")
    archive.write.mode("append").parquet(f"{out}/passenger_archive")
    audit.write.mode("append").parquet(f"{out}/audit_log")


def loyalty_update(client: DataFrame, domain: str = "@mailbox.test", bonus: int = 50) -> DataFrame:
    """Add ``bonus`` points to clients whose e-mail contains ``domain`` (case-sensitive)."""
    return update_where(client, F.col("email").contains(domain), {"loyalty_points": F.col("loyalty_points") + bonus})


def loyalty_bonus(spark: SparkSession, base: str) -> DataFrame:
    """Loyalty points after the e-mail-domain bonus."""
    return loyalty_update(read_table(spark, base, "client")).select("id", "loyalty_points")


LOYALTY_BONUS_SQL = """
SELECT id, CASE WHEN contains(email, '@mailbox.test') THEN loyalty_points + 50 ELSE loyalty_points END AS loyalty_points
FROM client
"""


def write_update_job(client: DataFrame, out: str, as_of: str, domain: str = "@mailbox.test") -> None:
    """Write the updated client table and append one audit row for the update."""
    loyalty_update(client, domain).write.mode("overwrite").parquet(f"{out}/client")
    matched = client.where(F.col("email").contains(domain))
    audit_row(matched, "UPDATE", "client", "loyalty_bonus", instant(as_of)).write.mode("append").parquet(f"{out}/audit_log")


def delete_bookings_of(booking: DataFrame, clients: list[int], before: str) -> tuple[DataFrame, DataFrame]:
    """Split bookings into (remaining, removed) for listed clients before ``before``."""
    return delete_where(booking, F.col("client_id").isin(*clients) & (F.col("booking_date") < instant(before)))


def delete_client_bookings(spark: SparkSession, base: str, clients: list[int] = (1, 2, 3),
                           before: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Bookings removed for the listed clients before the cut-off."""
    return delete_bookings_of(read_table(spark, base, "booking"), list(clients), before)[1].select("id", "client_id")


DELETE_CLIENT_BOOKINGS_SQL = """
SELECT id, client_id FROM booking WHERE client_id IN (1, 2, 3) AND booking_date < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def numbered_clients(spark: SparkSession, client: DataFrame, n: int = 1000) -> DataFrame:
    """``n`` numbered test clients whose ids follow the current largest id."""
    top = client.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    i = F.col("id")
    return spark.range(1, n + 1).select(
        (top + i).alias("id"), F.concat(F.lit("TestFirstName"), i.cast("string")).alias("first_name"),
        F.concat(F.lit("TestLastName"), i.cast("string")).alias("last_name"),
        F.concat(F.lit("testclient"), i.cast("string"), F.lit("@example.com")).alias("email"),
        F.concat(F.lit("hash"), i.cast("string")).alias("password_hash"))


def generate_test_clients(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """``n`` numbered test clients following the largest client id."""
    return numbered_clients(spark, read_table(spark, base, "client"), n)


GENERATE_TEST_CLIENTS_SQL = """
SELECT (SELECT max(id) FROM client) + i AS id, 'TestFirstName' || i AS first_name, 'TestLastName' || i AS last_name,
       'testclient' || i || '@example.com' AS email, 'hash' || i AS password_hash FROM range(1, 1001) t(i)
"""


def surname_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new surname of each client whose last name differs between snapshots."""
    o = old.select("id", F.col("last_name").alias("old_last_name"))
    n = new.select("id", F.col("last_name").alias("new_last_name"))
    return (o.join(n, "id").where(~F.col("old_last_name").eqNullSafe(F.col("new_last_name")))
            .select(F.col("id").alias("client_id"), "old_last_name", "new_last_name"))


def split_password_updates(client: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split password updates (id, password_hash and any other columns) into accepted ones
    and rejected ones, with a reason, whose hash equals the stored hash. Updates for unknown
    clients are rejected too."""
    stored = client.select("id", F.col("password_hash").alias("stored_hash"))
    joined = updates.join(stored, "id", "left")
    reuse = F.col("password_hash") == F.col("stored_hash")
    reason = F.when(F.col("stored_hash").isNull(), "unknown client").when(reuse, "password reused")
    tagged = joined.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).select(updates.columns),
            tagged.where(F.col("reason").isNotNull()).select(*updates.columns, "reason"))


QUERIES = [
    "admit_bookings", "fare_price_reset_log", "expire_unpaid_bookings", "daily_revenue", "close_departed_flights",
    "ticket_sale_events", "archive_unticketed_passengers", "loyalty_bonus", "delete_client_bookings",
    "generate_test_clients",
]


def check_flight_times(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split incoming flights into (accepted, rejected with a reason): arrival must be
    after departure."""
    bad = F.coalesce(F.col("arrival_time") <= F.col("departure_time"), F.lit(False))
    return rows.where(~bad), rows.where(bad).withColumn("reason", F.lit("arrival not after departure"))


def zero_cost_on_cancel(old: DataFrame, new: DataFrame, cancelled: int = CANCELLED) -> DataFrame:
    """New booking rows, with the cost set to 0 only where the status moves into
    ``cancelled`` (rows already cancelled keep their cost)."""
    before = old.select("id", F.col("status_id").alias("_old_status"))
    moved = (F.col("status_id") == cancelled) & ~F.coalesce(F.col("_old_status") == cancelled, F.lit(False))
    return (new.join(before, "id", "left")
            .withColumn("total_cost", F.when(moved, F.lit(0)).otherwise(F.col("total_cost"))).drop("_old_status"))


def mark_ticketless_delayed(flight: DataFrame, ticket: DataFrame, delayed: int = DELAYED) -> DataFrame:
    """Flights with no ticket sold get the delayed status (update by subquery)."""
    from ..operators.changes import update_by_subquery
    sold = ticket.select(F.col("flight_id").alias("id"))
    return update_by_subquery(flight, sold, ["id"], {"status_id": F.lit(delayed)}, matched=False)


def delay_unsold_flights(spark: SparkSession, base: str) -> DataFrame:
    """Status of every flight once those without a sold ticket are delayed. The whole new
    flight table is stored."""
    flight = mark_ticketless_delayed(read_table(spark, base, "flight"), read_table(spark, base, "ticket"))
    return materialise(flight, "delay_unsold_flights").select("id", "status_id")


DELAY_UNSOLD_FLIGHTS_SQL = """
SELECT id, CASE WHEN id IN (SELECT flight_id FROM ticket) THEN status_id ELSE 2 END AS status_id FROM flight
"""


def flight_number_pattern(spark: SparkSession, base: str, pattern: str = "AU1__") -> DataFrame:
    """Flights whose number matches a case-sensitive LIKE pattern (``_`` one character,
    ``%`` any run)."""
    return read_table(spark, base, "flight").where(F.col("flight_number").like(pattern)).select(
        "id", "flight_number", "departure_time")


FLIGHT_NUMBER_PATTERN_SQL = "SELECT id, flight_number, departure_time FROM flight WHERE flight_number LIKE 'AU1__'"

QUERIES.append("flight_number_pattern")
