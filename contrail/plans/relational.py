"""Joins, subqueries, quantified comparisons and set operations over bookings,
passengers, flights and fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.quantified import ge_all, gt_any, summarise
from ..sources.tables import read_table


def _t(spark, base, name):
    return read_table(spark, base, name)


def skewed_client_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Every booking with its client's e-mail and surname; one client holds a large share
    of bookings, which adaptive execution splits over several tasks."""
    booking = _t(spark, base, "booking").select(F.col("id").alias("booking_id"), "client_id", "total_cost")
    client = _t(spark, base, "client").select("id", "email", "last_name")
    joined = booking.join(client, booking.client_id == client.id)
    return joined.select("booking_id", "client_id", "email", "last_name", "total_cost")


SKEWED_CLIENT_BOOKINGS_SQL = """
SELECT b.id AS booking_id, b.client_id, c.email, c.last_name, b.total_cost
FROM booking b JOIN client c ON b.client_id = c.id
"""


def ticket_itinerary(spark: SparkSession, base: str) -> DataFrame:
    """Ticket with passenger, booking, flight, fare class and price, aircraft and airline."""
    t = _t(spark, base, "ticket").select(F.col("id").alias("ticket_id"), "passenger_id", "booking_id", "fare_id", "flight_id")
    p = _t(spark, base, "passenger").select(F.col("id").alias("passenger_id"), F.col("last_name").alias("passenger_last_name"))
    b = _t(spark, base, "booking").select(F.col("id").alias("booking_id"), "client_id")
    f = _t(spark, base, "fare").select(F.col("id").alias("fare_id"), "fare_class_id", "price")
    fl = _t(spark, base, "flight").select(F.col("id").alias("flight_id"), "flight_number", "departure_time", "aircraft_id")
    a = _t(spark, base, "aircraft").select(F.col("id").alias("aircraft_id"), "model", F.col("airline_iata_code").alias("airline_iata"))
    flights = fl.join(a, "aircraft_id", "left")
    out = t.join(p, "passenger_id").join(b, "booking_id").join(f, "fare_id").join(flights, "flight_id")
    return out.select("ticket_id", "passenger_last_name", "booking_id", "client_id", "flight_number",
                      "departure_time", "fare_class_id", "price", "model", "airline_iata")


TICKET_ITINERARY_SQL = """
SELECT t.id AS ticket_id, p.last_name AS passenger_last_name, t.booking_id, b.client_id, fl.flight_number,
       fl.departure_time, f.fare_class_id, f.price, a.model, a.airline_iata_code AS airline_iata
FROM ticket t JOIN passenger p ON t.passenger_id = p.id JOIN booking b ON t.booking_id = b.id
JOIN fare f ON t.fare_id = f.id JOIN flight fl ON t.flight_id = fl.id LEFT JOIN aircraft a ON fl.aircraft_id = a.id
"""


def client_booking_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bookings and spend of every client, 0 for clients without bookings. Bookings are
    aggregated per client before the join, so the hot client is one partial-aggregate row."""
    per_client = (_t(spark, base, "booking").groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("booking_count"), F.sum("total_cost").cast("long").alias("total_spent")))
    clients = _t(spark, base, "client").select(F.col("id").alias("client_id"))
    return (clients.join(per_client, "client_id", "left")
            .select("client_id", F.coalesce("booking_count", F.lit(0)).cast("long").alias("booking_count"),
                    F.coalesce("total_spent", F.lit(0)).cast("long").alias("total_spent")))


CLIENT_BOOKING_COUNTS_SQL = """
SELECT c.id AS client_id, count(b.id) AS booking_count, CAST(coalesce(sum(b.total_cost), 0) AS BIGINT) AS total_spent
FROM client c LEFT JOIN booking b ON b.client_id = c.id GROUP BY c.id
"""


def repeat_client_totals(spark: SparkSession, base: str) -> DataFrame:
    """Clients with at least two bookings: count, total, mean (half up) and latest date."""
    from ..functions.columns import mean_half_up
    per_client = (_t(spark, base, "booking").groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("booking_count"), F.sum("total_cost").cast("long").alias("total_spent"),
                       mean_half_up("total_cost").alias("avg_cost"), F.max("booking_date").alias("last_booking"))
                  .where(F.col("booking_count") >= 2))
    clients = _t(spark, base, "client").select(F.col("id").alias("client_id"))
    return per_client.join(clients, "client_id", "left_semi")


REPEAT_CLIENT_TOTALS_SQL = """
SELECT b.client_id, count(*) AS booking_count, CAST(sum(b.total_cost) AS BIGINT) AS total_spent,
       CAST(CAST((200 * sum(b.total_cost) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_cost,
       max(b.booking_date) AS last_booking
FROM booking b WHERE b.client_id IN (SELECT id FROM client)
GROUP BY b.client_id HAVING count(*) >= 2
"""


def flight_ticket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tickets per flight, 0 for flights with none."""
    counts = _t(spark, base, "ticket").groupBy("flight_id").agg(F.count(F.lit(1)).alias("tickets"))
    flights = _t(spark, base, "flight").select(F.col("id").alias("flight_id"))
    return flights.join(counts, "flight_id", "left").select("flight_id", F.coalesce("tickets", F.lit(0)).alias("tickets"))


FLIGHT_TICKET_COUNTS_SQL = """
SELECT f.id AS flight_id, count(t.id) AS tickets FROM flight f LEFT JOIN ticket t ON t.flight_id = f.id GROUP BY f.id
"""


def clients_above_average_spend(spark: SparkSession, base: str) -> DataFrame:
    """Clients whose total spend exceeds the mean total of clients with bookings. The
    comparison is exact: total * clients > sum of totals."""
    per_client = _t(spark, base, "booking").groupBy("client_id").agg(F.sum("total_cost").cast("long").alias("total_spent"))
    stats = per_client.agg(F.struct(F.count(F.lit(1)).alias("n"),
                                    F.sum("total_spent").cast("decimal(38,0)").alias("s"))).scalar()
    return per_client.where(F.col("total_spent").cast("decimal(38,0)") * stats["n"] > stats["s"])


CLIENTS_ABOVE_AVERAGE_SPEND_SQL = """
WITH t AS (SELECT client_id, CAST(sum(total_cost) AS BIGINT) AS total_spent FROM booking GROUP BY client_id)
SELECT client_id, total_spent FROM t WHERE total_spent * (SELECT count(*) FROM t) > (SELECT sum(total_spent) FROM t)
"""


def fares_above_all_economy(spark: SparkSession, base: str) -> DataFrame:
    """Business and First fares at least as dear as every Economy fare of their flight
    (``price >= ALL``), with the empty-set and NULL rules of SQL."""
    fare = _t(spark, base, "fare")
    economy = fare.where(F.col("fare_class_id") == 1).groupBy("flight_id").agg(*summarise(F.col("price")))
    upper = fare.where(F.col("fare_class_id").isin(2, 3))
    return (upper.join(economy, "flight_id", "left")
            .select(F.col("id").alias("fare_id"), "flight_id", "price", ge_all(F.col("price")).alias("ge_all")))


FARES_ABOVE_ALL_ECONOMY_SQL = """
SELECT f.id AS fare_id, f.flight_id, f.price,
       f.price >= ALL (SELECT e.price FROM fare e WHERE e.flight_id = f.flight_id AND e.fare_class_id = 1) AS ge_all
FROM fare f WHERE f.fare_class_id IN (2, 3)
"""


def bookings_above_any_hot_client(spark: SparkSession, base: str, hot_client: int = 1) -> DataFrame:
    """Bookings of other clients costlier than some booking of ``hot_client`` (``> ANY``)."""
    booking = _t(spark, base, "booking")
    s = booking.where(F.col("client_id") == hot_client).agg(F.struct(*summarise(F.col("total_cost")))).scalar()
    others = booking.where(F.col("client_id") != hot_client).withColumns(
        {c: s[c] for c in ("s_rows", "s_nonnull", "s_min", "s_max")})
    return others.select("id", "total_cost", gt_any(F.col("total_cost")).alias("gt_any"))


BOOKINGS_ABOVE_ANY_HOT_CLIENT_SQL = """
SELECT id, total_cost, total_cost > ANY (SELECT total_cost FROM booking WHERE client_id = 1) AS gt_any
FROM booking WHERE client_id <> 1
"""


def flights_without_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Flights with no ticket (``NOT EXISTS``)."""
    flights = _t(spark, base, "flight").select("id", "flight_number", "departure_time")
    tickets = _t(spark, base, "ticket").select(F.col("flight_id").alias("id"))
    return flights.join(tickets, "id", "left_anti")


FLIGHTS_WITHOUT_TICKETS_SQL = """
SELECT id, flight_number, departure_time FROM flight f WHERE NOT EXISTS (SELECT 1 FROM ticket t WHERE t.flight_id = f.id)
"""


def passengers_without_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Passengers whose id is ``NOT IN`` the ticket passenger ids. As in SQL, one NULL
    among the ids empties the result; a NULL passenger id never qualifies unless there
    are no tickets at all. Planned as an anti-join plus a scalar NULL check rather than
    the null-aware broadcast anti-join, so the ticket side is never broadcast."""
    passengers = _t(spark, base, "passenger").select("id", "last_name")
    ids = _t(spark, base, "ticket").select(F.col("passenger_id").alias("id"))
    stats = ids.agg(F.struct(F.count(F.lit(1)).alias("rows"), F.count("id").alias("nonnull"))).scalar()
    rows, nonnull = stats["rows"], stats["nonnull"]
    kept = passengers.join(ids.where(F.col("id").isNotNull()), "id", "left_anti")
    return kept.where((rows == 0) | ((nonnull == rows) & F.col("id").isNotNull()))


PASSENGERS_WITHOUT_TICKETS_SQL = """
SELECT id, last_name FROM passenger WHERE id NOT IN (SELECT passenger_id FROM ticket)
"""


def flights_on_cancelled_routes(spark: SparkSession, base: str, cancelled: int = 4) -> DataFrame:
    """Flights whose (flight number, aircraft) pair also occurs on a cancelled flight
    (tuple ``IN``); a semi-join never repeats a flight."""
    flight = _t(spark, base, "flight")
    pairs = flight.where(F.col("status_id") == cancelled).select("flight_number", "aircraft_id")
    return (flight.join(pairs, ["flight_number", "aircraft_id"], "left_semi")
            .select("id", "flight_number", "aircraft_id", "status_id"))


FLIGHTS_ON_CANCELLED_ROUTES_SQL = """
SELECT id, flight_number, aircraft_id, status_id FROM flight
WHERE (flight_number, aircraft_id) IN (SELECT flight_number, aircraft_id FROM flight WHERE status_id = 4)
"""


def _names(spark, base, table):
    return _t(spark, base, table).select("first_name", "last_name")


def person_names_union(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (first, last) name pairs of clients and passengers together."""
    return _names(spark, base, "client").union(_names(spark, base, "passenger")).distinct()


def shared_person_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct name pairs found among both clients and passengers."""
    return _names(spark, base, "client").intersect(_names(spark, base, "passenger"))


def client_only_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct client name pairs that no passenger has (set difference, not EXCEPT ALL)."""
    return _names(spark, base, "client").subtract(_names(spark, base, "passenger"))


PERSON_NAMES_UNION_SQL = "SELECT first_name, last_name FROM client UNION SELECT first_name, last_name FROM passenger"
SHARED_PERSON_NAMES_SQL = "SELECT first_name, last_name FROM client INTERSECT SELECT first_name, last_name FROM passenger"
CLIENT_ONLY_NAMES_SQL = "SELECT first_name, last_name FROM client EXCEPT SELECT first_name, last_name FROM passenger"


def booking_passenger_names(spark: SparkSession, base: str) -> DataFrame:
    """Per booking with tickets, its passengers' surnames in order (code points, then
    ticket id), repeats kept, joined with ', '."""
    t = _t(spark, base, "ticket").select(F.col("id").alias("ticket_id"), "booking_id", "passenger_id")
    p = _t(spark, base, "passenger").select(F.col("id").alias("passenger_id"), "last_name")
    rows = t.join(p, "passenger_id")
    ordered = F.array_sort(F.collect_list(F.struct("last_name", "ticket_id")))
    return rows.groupBy("booking_id").agg(F.array_join(F.transform(ordered, lambda x: x["last_name"]), ", ").alias("names"))


BOOKING_PASSENGER_NAMES_SQL = """
SELECT t.booking_id, string_agg(p.last_name, ', ' ORDER BY p.last_name COLLATE C, t.id) AS names
FROM ticket t JOIN passenger p ON t.passenger_id = p.id GROUP BY t.booking_id
"""


# Queries this module provides, by name.
QUERIES = [
    "skewed_client_bookings",
    "ticket_itinerary",
    "client_booking_counts",
    "repeat_client_totals",
    "flight_ticket_counts",
    "clients_above_average_spend",
    "fares_above_all_economy",
    "bookings_above_any_hot_client",
    "flights_without_tickets",
    "passengers_without_tickets",
    "flights_on_cancelled_routes",
    "person_names_union",
    "shared_person_names",
    "client_only_names",
    "booking_passenger_names",
]


def airline_fleet_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Aircraft per loaded airline, keeping airlines without aircraft (a right join of
    the fleet onto the airline table built by the airline load)."""
    from .pipelines import ingest_airlines
    airlines = ingest_airlines(spark, base)
    fleet = read_table(spark, base, "aircraft").groupBy(F.col("airline_iata_code").alias("iata_code")).agg(
        F.count(F.lit(1)).alias("aircraft"), F.sum("capacity").cast("long").alias("seats"))
    return (fleet.join(airlines, "iata_code", "right")
            .select("iata_code", "name", F.coalesce("aircraft", F.lit(0)).alias("aircraft"),
                    F.coalesce("seats", F.lit(0)).cast("long").alias("seats")))


AIRLINE_FLEET_SIZES_SQL = r"""
WITH c AS (
  SELECT source_file, line_no, upper(regexp_replace(iata_code, '^\s+|\s+$', '', 'g')) AS iata_code,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM airline),
bad AS (SELECT DISTINCT source_file FROM c
        WHERE iata_code IS NULL OR length(iata_code) NOT BETWEEN 2 AND 3 OR name IS NULL OR name = ''),
al AS (SELECT iata_code, arg_max(name, {'f': source_file, 'l': line_no}) AS name
       FROM c WHERE source_file NOT IN (SELECT source_file FROM bad) GROUP BY iata_code),
fl AS (SELECT airline_iata_code AS iata_code, count(*) AS aircraft, sum(capacity) AS seats FROM aircraft GROUP BY 1)
SELECT al.iata_code, al.name, coalesce(fl.aircraft, 0) AS aircraft, CAST(coalesce(fl.seats, 0) AS BIGINT) AS seats
FROM al LEFT JOIN fl USING (iata_code)
"""

QUERIES.append("airline_fleet_sizes")
