"""Stand-in tables shaped like client, passenger, flight and booking, as many rows as
the stored table has. Every draw is a hash of (seed, row, field), so output is the
same whatever the partitioning, and a lost task recomputes identical rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR
from ..operators.numbering import numbered
from ..operators.spread import spread, tasks_for_rows
from ..session import materialise
from ..sources.generate import draw, numbered_rows, pick, unit_draw
from ..sources.tables import read_table

# Name parts for stand-in people.
FIRST_NAMES = ["Anna", "Boris", "Clara", "Daniel", "Elena", "Fedor", "Galina", "Hugo", "Irina", "Jonas",
               "Kira", "Leon", "Maria", "Nikolai", "Olga", "Pavel", "Quinn", "Rosa", "Sergei", "Tatiana"]
LAST_NAMES = ["Ivanov", "Smith", "Petrova", "Muller", "Sokolov", "Garcia", "Kuznetsova", "Brown", "Popov",
              "Martin", "Volkova", "Novak", "Lebedev", "Rossi", "Morozova", "Kim", "Orlov", "Silva"]
EMAIL_DOMAINS = ["mailbox.test", "post.test", "inbox.test", "example.test"]
MEALS = ["standard", "vegetarian", "vegan", "kosher", "halal"]
SEATS = ["window", "aisle", "middle"]
# Flight tags, and the two-letter prefixes of stand-in flight numbers.
TAGS = ["wifi", "meal", "power", "lounge", "priority", "extra_legroom"]
PREFIXES = ["AU", "BX", "CW", "DN", "EQ", "FK", "GR", "HJ", "IZ", "JP", "KS", "LU"]
CHANNELS = ["WEB", "APP", "PARTNER", "OFFLINE"]


def _rows_of(spark, base, table) -> int:
    return read_table(spark, base, table).count()


def _chance(seed, k, field, percent) -> Column:
    return draw(seed, k, field, 100) < percent


def stand_in_clients(spark: SparkSession, n: int, seed: int = 1, as_of: str = "2026-01-01") -> DataFrame:
    """Unique e-mails, sparse loyalty points, 15% missing locations, 10% missing notes."""
    k = F.col("k")
    first = pick(FIRST_NAMES, draw(seed, k, 1, len(FIRST_NAMES)))
    last = pick(LAST_NAMES, draw(seed, k, 2, len(LAST_NAMES)))
    points = (F.when(_chance(seed, k, 3, 2), F.lit(None).cast("int"))
              .when(_chance(seed, k, 4, 80), F.lit(0)).otherwise((draw(seed, k, 5, 9999) + 1).cast("int")))
    coords = F.when(~_chance(seed, k, 6, 15), F.struct((unit_draw(seed, k, 7) * 180 - 90).alias("x"),
                                                       (unit_draw(seed, k, 8) * 360 - 180).alias("y")))
    return numbered_rows(spark, n).select(
        (k + 1).alias("id"), first.alias("first_name"), last.alias("last_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("."), (k + 1).cast("string"), F.lit("@"),
                 pick(EMAIL_DOMAINS, draw(seed, k, 9, len(EMAIL_DOMAINS)))).alias("email"),
        F.sha2(F.concat(F.lit(str(seed)), k.cast("string")), 256).alias("password_hash"),
        F.when(~_chance(seed, k, 10, 5), F.format_string("+7%010d", draw(seed, k, 11, 10_000_000_000))).alias("phone_number"),
        F.date_sub(F.lit(as_of).cast("date"), draw(seed, k, 12, 3650).cast("int")).alias("registration_date"),
        points.alias("loyalty_points"), coords.alias("home_address_coords"),
        F.when(~_chance(seed, k, 13, 10), F.concat(F.lit("note "), k.cast("string"))).alias("notes"))


def stand_in_passengers(spark: SparkSession, n: int, seed: int = 2) -> DataFrame:
    """Unique zero-padded passports (a bijection of the row number) and JSON seat and
    meal preferences, missing for 20%."""
    k = F.col("k")
    passport = F.pmod(k.cast("decimal(20,0)") * F.lit(7_919_000_003) + F.lit(12345), F.lit(10_000_000_000)).cast("long")
    seat_key = F.when(_chance(seed, k, 3, 50), F.lit("seat")).otherwise(F.lit("seat_preference"))
    profile = F.to_json(F.create_map(F.lit("meal"), pick(MEALS, draw(seed, k, 4, len(MEALS))),
                                     seat_key, pick(SEATS, draw(seed, k, 5, len(SEATS)))))
    with_flag = F.regexp_replace(profile, r"\}$", F.concat(F.lit(', "newsletter": '),
                                                           F.when(_chance(seed, k, 6, 50), "true").otherwise("false"), F.lit("}")))
    return numbered_rows(spark, n).select(
        (k + 1).alias("id"), pick(FIRST_NAMES, draw(seed, k, 1, len(FIRST_NAMES))).alias("first_name"),
        pick(LAST_NAMES, draw(seed, k, 2, len(LAST_NAMES))).alias("last_name"),
        F.date_sub(F.lit("2010-01-01").cast("date"), draw(seed, k, 7, 25000).cast("int")).alias("birthdate"),
        F.lpad((passport / F.lit(1_000_000)).cast("long").cast("string"), 4, "0").alias("passport_series"),
        F.lpad(F.pmod(passport, F.lit(1_000_000)).cast("string"), 6, "0").alias("passport_number"),
        F.when(~_chance(seed, k, 8, 20), with_flag).alias("profile_data"),
        pick(["M", "F"], draw(seed, k, 9, 2)).alias("gender"), (draw(seed, k, 10, 2) == 1).alias("has_children"))


def stand_in_flights(spark: SparkSession, n: int, aircraft: int = 40, seed: int = 3,
                     start: str = "2024-12-01T00:00:00Z") -> DataFrame:
    """Hourly two-hour flights with one to three distinct tags (5% NULL) and a sales
    window [departure - 90 days, departure - 1 hour)."""
    k = F.col("k")
    dep = F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + k * F.lit(MICROS_PER_HOUR))
    shuffled = F.transform(F.array_sort(F.transform(F.array(*[F.lit(t) for t in TAGS]), lambda t: F.struct(
        F.xxhash64(F.lit(seed), k, t).alias("h"), t.alias("t")))), lambda x: x["t"])
    tags = F.when(~_chance(seed, k, 1, 5), F.slice(shuffled, 1, (draw(seed, k, 2, 3) + 1).cast("int")))
    window = F.struct(F.timestamp_micros(F.unix_micros(dep) - F.lit(90 * MICROS_PER_DAY)).alias("lower"),
                      F.timestamp_micros(F.unix_micros(dep) - F.lit(MICROS_PER_HOUR)).alias("upper"),
                      F.lit(True).alias("lower_inc"), F.lit(False).alias("upper_inc"))
    return numbered_rows(spark, n).select(
        (k + 1).alias("id"),
        F.concat(pick(PREFIXES, draw(seed, k, 3, len(PREFIXES))), (draw(seed, k, 4, 900) + 100).cast("string")).alias("flight_number"),
        (draw(seed, k, 5, aircraft) + 1).alias("aircraft_id"), dep.alias("departure_time"),
        F.timestamp_micros(F.unix_micros(dep) + F.lit(2 * MICROS_PER_HOUR)).alias("arrival_time"),
        (draw(seed, k, 6, 4) + 1).cast("int").alias("status_id"), tags.alias("flight_tags"), window.alias("booking_window"))


def zipf_rank(u: Column, clients: int, s: float = 1.5, head: int = 64) -> Column:
    """Inverse CDF of a Zipf law over ranks 1..clients as a Column: the first ``head``
    ranks use their exact probabilities, the tail a continuous power law."""
    h = min(head, clients)
    weights = [r ** -s for r in range(1, h + 1)]
    if clients > h:
        tail_mass = (((h + 0.5) ** (1 - s)) - ((clients + 0.5) ** (1 - s))) / (s - 1)
    else:
        tail_mass = 0.0
    total = sum(weights) + tail_mass
    expr, acc = None, 0.0
    for r, w in enumerate(weights, start=1):
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(r)) if expr is None else expr.when(cond, F.lit(r))
    if clients <= h:
        return expr.otherwise(F.lit(h)).cast("long")
    # Tail: invert the continuous mass between h + 0.5 and x + 0.5.
    v = (u - F.lit(acc)) * F.lit(total)
    x = F.pow(F.lit((h + 0.5) ** (1 - s)) - v * F.lit(s - 1), F.lit(1 / (1 - s))) - F.lit(0.5)
    tail = F.least(F.greatest(F.round(x), F.lit(h + 1)), F.lit(clients))
    return expr.otherwise(tail).cast("long")


def stand_in_bookings(spark: SparkSession, clients: DataFrame, n: int, s: float = 1.5, seed: int = 4) -> DataFrame:
    """Bookings whose client follows a Zipf law with exponent ``s`` over all clients,
    ranked by id.

    Rank 1 alone takes about a third of the bookings. So the first ranks are looked up in a
    broadcast table, and only the numbers of the other bookings meet their clients in a
    shuffle. All other columns follow from a booking's number after that."""
    m, k, few = clients.count(), F.col("k"), F.col("rank") <= 64
    ranked = numbered(clients.select(F.col("id").alias("client_id")), ["client_id"], number="rank", ranges=tasks_for_rows(clients, m))
    drawn = numbered_rows(spark, n).withColumn("u", unit_draw(seed, k, 1)).select("k", zipf_rank(F.col("u"), m, s).alias("rank"))
    drawn = materialise(drawn, "drawn_ranks")
    rest = spread(drawn.where(~few), n, "rank").join(spread(ranked.where(~few), n, "rank"), "rank")
    rows = drawn.where(few).join(F.broadcast(ranked.where(few)), "rank").unionByName(rest)
    return rows.select(
        (k + 1).alias("id"), "client_id",
        F.timestamp_micros(F.unix_micros(F.lit("2025-01-01T00:00:00Z").cast("timestamp"))
                           + draw(seed, k, 2, 365 * MICROS_PER_DAY)).alias("booking_date"),
        (draw(seed, k, 3, 50000) + 5000).cast("int").alias("total_cost"),
        (draw(seed, k, 4, 4) + 1).cast("int").alias("status_id"),
        F.when(_chance(seed, k, 5, 10), F.concat(F.lit("Promo"), draw(seed, k, 6, 100).cast("string"), F.lit(" "))).alias("discount_code"),
        F.when(~_chance(seed, k, 7, 3), pick(CHANNELS, draw(seed, k, 8, 4))).alias("channel"),
        F.when(_chance(seed, k, 9, 20), F.lit(500).cast("decimal(10,2)")).alias("insurance_amount"))


def generate_clients(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in clients, as many as client has."""
    return stand_in_clients(spark, _rows_of(spark, base, "client"))


def generate_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in passengers, as many as passenger has."""
    return stand_in_passengers(spark, _rows_of(spark, base, "passenger"))


def generate_flights(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in flights, as many as flight has."""
    return stand_in_flights(spark, _rows_of(spark, base, "flight"))


def generate_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in bookings over the stored clients, as many as booking has."""
    client = read_table(spark, base, "client")
    return stand_in_bookings(spark, client, _rows_of(spark, base, "booking"))


QUERIES = ["generate_clients", "generate_passengers", "generate_flights", "generate_bookings"]
