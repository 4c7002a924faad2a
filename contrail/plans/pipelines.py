"""File ingestion into the operational tables, analytical copies, the daily flight mart
and its quality check.

Loads validate each feed file as a whole (one bad line rejects its file), then merge
by key with explicit ordering columns: (source_file, line_no) for airline lines and
(source_file, record_no) for flight records. Only counts and rejected-file reports are
small enough to look at on the driver; everything else stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import micros_text, strip_white, utc_date, whole_second
from ..operators.changes import upsert_rows
from ..sources.feeds import as_flight_rows, parse_flight_records
from ..sources.storage import write_sorted
from ..sources.tables import read_table

AIRLINE_SCHEMA = "iata_code string, name string"


# Airlines --------------------------------------------------------------------------

def clean_airline_lines(lines: DataFrame) -> DataFrame:
    """Codes stripped of outer white space (spaces, tabs) and upper-cased; names stripped."""
    return lines.select("source_file", "line_no", F.upper(strip_white("iata_code")).alias("iata_code"),
                        strip_white("name").alias("name"))


def airline_line_problem():
    code, name = F.col("iata_code"), F.col("name")
    return (F.when(code.isNull(), "missing code")
            .when(~F.length(code).between(2, 3), "code must have 2 or 3 characters")
            .when(name.isNull() | (name == ""), "missing name"))


def validate_airline_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of valid files, rejected files with their first failing line and reason)."""
    checked = clean_airline_lines(lines).withColumn("problem", airline_line_problem())
    per_file = checked.groupBy("source_file").agg(
        F.min_by(F.struct("line_no", "problem"), F.when(F.col("problem").isNotNull(), F.col("line_no"))).alias("first"),
        F.count_if(F.col("problem").isNotNull()).alias("bad_lines"))
    rejected = per_file.where(F.col("bad_lines") > 0).select(
        "source_file", F.col("first.line_no").alias("line_no"), F.col("first.problem").alias("reason"), "bad_lines")
    valid = checked.join(rejected.select("source_file"), "source_file", "left_anti").drop("problem")
    return valid, rejected


def load_airlines(target: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert names by code from valid files, the latest (file name, line) winning.
    Returns (next airline table, rejected files). Loading the same files again gives
    the same table."""
    valid, rejected = validate_airline_files(lines)
    return upsert_rows(target, valid, ["iata_code"], ["name"], ["source_file", "line_no"]), rejected


def ingest_airlines(spark: SparkSession, base: str) -> DataFrame:
    """Airline lines loaded into an empty airline table."""
    empty = spark.createDataFrame([], AIRLINE_SCHEMA)
    table, _ = load_airlines(empty, read_table(spark, base, "airline"))
    return table


def airline_files_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Airline files the load rejects, with their first failing line, its reason and
    the number of failing lines."""
    return validate_airline_files(read_table(spark, base, "airline"))[1]


_AIRLINE_LINES_CTE = r"""
c AS (
  SELECT source_file, line_no, upper(regexp_replace(iata_code, '^\s+|\s+$', '', 'g')) AS iata_code,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM airline),
pr AS (SELECT *, CASE WHEN iata_code IS NULL THEN 'missing code'
                      WHEN length(iata_code) NOT BETWEEN 2 AND 3 THEN 'code must have 2 or 3 characters'
                      WHEN name IS NULL OR name = '' THEN 'missing name' END AS problem FROM c)
"""

AIRLINE_FILES_REJECTED_SQL = f"""WITH {_AIRLINE_LINES_CTE}
SELECT source_file, min(line_no) FILTER (WHERE problem IS NOT NULL) AS line_no,
       arg_min(problem, CASE WHEN problem IS NOT NULL THEN line_no END) AS reason,
       count_if(problem IS NOT NULL) AS bad_lines
FROM pr GROUP BY source_file HAVING count_if(problem IS NOT NULL) > 0
"""

INGEST_AIRLINES_SQL = r"""
WITH c AS (
  SELECT source_file, line_no, upper(regexp_replace(iata_code, '^\s+|\s+$', '', 'g')) AS iata_code,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM airline),
bad AS (SELECT DISTINCT source_file FROM c
        WHERE iata_code IS NULL OR length(iata_code) NOT BETWEEN 2 AND 3 OR name IS NULL OR name = '')
SELECT iata_code, arg_max(name, {'f': source_file, 'l': line_no}) AS name
FROM c WHERE source_file NOT IN (SELECT source_file FROM bad) GROUP BY iata_code
"""


# Flights ---------------------------------------------------------------------------

def flight_record_valid():
    return (F.col("flight_number").isNotNull() & (F.col("flight_number") != "")
            & F.col("aircraft_id").isNotNull() & (F.col("aircraft_id") != 0) & F.col("status_id").isNotNull()
            & F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull()
            & (F.col("departure_time") < F.col("arrival_time")))


def _record_problem():
    return (F.when(F.col("flight_number").isNull() | (F.col("flight_number") == ""), "missing flight number")
            .when(F.col("aircraft_id").isNull() | (F.col("aircraft_id") == 0), "missing aircraft")
            .when(F.col("status_id").isNull(), "missing status")
            .when(F.col("departure_time").isNull() | F.col("arrival_time").isNull(), "unparseable time")
            .when(F.col("departure_time") >= F.col("arrival_time"), "arrival not after departure"))


def classify_flight_records(flight: DataFrame, feed: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Every feed record with its file's acceptance and its outcome: 'rejected' (file
    failed), 'skipped' (unknown aircraft), 'present' (id already in flight, or inserted
    by an earlier record) or 'inserted'."""
    recs = parse_flight_records(feed).withColumn("problem", _record_problem())
    files = recs.groupBy("source_file").agg(
        F.count_if(F.col("problem").isNotNull()).alias("_bad"),
        F.min_by("problem", F.when(F.col("problem").isNotNull(), F.col("record_no"))).alias("file_problem"))
    recs = recs.join(files, "source_file").withColumn("accepted", F.col("_bad") == 0).drop("_bad")
    known = aircraft.select(F.col("id").alias("aircraft_id")).distinct().withColumn("_known", F.lit(True))
    recs = recs.join(known, "aircraft_id", "left")
    candidate = F.col("accepted") & F.col("_known").isNotNull() & F.col("id").isNotNull()
    firsts = (recs.where(candidate).groupBy("id")
              .agg(F.min(F.struct("source_file", "record_no")).alias("_first")))
    existing = flight.select("id").distinct().withColumn("_existing", F.lit(True))
    recs = recs.join(firsts, "id", "left").join(existing, "id", "left")
    outcome = (F.when(~F.col("accepted"), "rejected")
               .when(F.col("_known").isNull() | F.col("id").isNull(), "skipped")
               .when(F.col("_existing").isNotNull(), "present")
               .when(F.struct("source_file", "record_no") == F.col("_first"), "inserted")
               .otherwise("present"))
    return recs.withColumn("outcome", outcome).drop("_known", "_first", "_existing")


def load_flights(flight: DataFrame, feed: DataFrame, aircraft: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert new flights from valid feed files. Returns (next flight table, classified
    records). Known ids are left as they are; a rerun inserts nothing."""
    classified = classify_flight_records(flight, feed, aircraft)
    inserted = as_flight_rows(classified.where(F.col("outcome") == "inserted"))
    return flight.select(*inserted.columns).unionByName(inserted), classified


def ingest_flights(spark: SparkSession, base: str) -> DataFrame:
    """The flight table after loading every feed file once."""
    table, _ = load_flights(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"),
                            read_table(spark, base, "aircraft"))
    return table


_RANGE = r'^\s*([\[(])\s*"?([^",]*?)"?\s*,\s*"?([^",]*?)"?\s*([\])])\s*$'

INGEST_FLIGHTS_SQL = f"""
WITH r AS (
  SELECT source_file, record_no, id, flight_number, aircraft_id, TRY_CAST(departure_time AS TIMESTAMPTZ) AS dep,
         TRY_CAST(arrival_time AS TIMESTAMPTZ) AS arr, status_id, flight_tags, booking_window,
         TRY_CAST(actual_departure AS TIMESTAMPTZ) AS act FROM flight_feed),
bad AS (SELECT DISTINCT source_file FROM r
        WHERE flight_number IS NULL OR flight_number = '' OR aircraft_id IS NULL OR aircraft_id = 0
           OR status_id IS NULL OR dep IS NULL OR arr IS NULL OR dep >= arr),
c AS (SELECT * FROM r WHERE source_file NOT IN (SELECT source_file FROM bad)
        AND aircraft_id IN (SELECT id FROM aircraft) AND id IS NOT NULL),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, record_no) AS rn FROM c)
           WHERE rn = 1 AND id NOT IN (SELECT id FROM flight))
SELECT id, flight_number, aircraft_id, departure_time, arrival_time, status_id, flight_tags, booking_window,
       actual_departure FROM flight
UNION ALL
SELECT id, flight_number, aircraft_id, dep, arr, status_id, coalesce(flight_tags, []),
       CASE WHEN booking_window IS NULL THEN NULL ELSE {{
         'lower': TRY_CAST(nullif(regexp_extract(booking_window, '{_RANGE}', 2), '') AS TIMESTAMPTZ),
         'upper': TRY_CAST(nullif(regexp_extract(booking_window, '{_RANGE}', 3), '') AS TIMESTAMPTZ),
         'lower_inc': regexp_extract(booking_window, '{_RANGE}', 1) = '[',
         'upper_inc': regexp_extract(booking_window, '{_RANGE}', 4) = ']'}} END,
       act FROM firsts
"""


_FEED_CLASSES_CTE = """
r AS (
  SELECT source_file, record_no, id, flight_number, aircraft_id, TRY_CAST(departure_time AS TIMESTAMPTZ) AS dep,
         TRY_CAST(arrival_time AS TIMESTAMPTZ) AS arr, status_id FROM flight_feed),
p AS (SELECT *, CASE WHEN flight_number IS NULL OR flight_number = '' THEN 'missing flight number'
                     WHEN aircraft_id IS NULL OR aircraft_id = 0 THEN 'missing aircraft'
                     WHEN status_id IS NULL THEN 'missing status'
                     WHEN dep IS NULL OR arr IS NULL THEN 'unparseable time'
                     WHEN dep >= arr THEN 'arrival not after departure' END AS problem FROM r),
files AS (SELECT source_file, count_if(problem IS NOT NULL) = 0 AS accepted,
                 arg_min(problem, CASE WHEN problem IS NOT NULL THEN record_no END) AS reason FROM p GROUP BY source_file),
k AS (SELECT p.*, f.accepted, p.aircraft_id IN (SELECT id FROM aircraft) AS known FROM p JOIN files f USING (source_file)),
firsts AS (SELECT id, min((source_file, record_no)) AS first FROM k WHERE accepted AND known AND id IS NOT NULL GROUP BY id),
cls AS (SELECT k.*, CASE WHEN NOT accepted THEN 'rejected'
                         WHEN NOT known OR k.id IS NULL THEN 'skipped'
                         WHEN k.id IN (SELECT id FROM flight) THEN 'present'
                         WHEN (k.source_file, k.record_no) = f.first THEN 'inserted'
                         ELSE 'present' END AS outcome
        FROM k LEFT JOIN firsts f ON f.id = k.id)
"""

FLIGHT_INGEST_REPORT_SQL = f"""WITH {_FEED_CLASSES_CTE}
SELECT source_file, bool_and(accepted) AS accepted, count(*) AS records, count_if(outcome = 'inserted') AS inserted,
       count_if(outcome = 'present') AS already_present, count_if(outcome = 'skipped') AS skipped
FROM cls GROUP BY source_file
"""

FLIGHT_FILES_REJECTED_SQL = f"""WITH {_FEED_CLASSES_CTE}
SELECT f.source_file, f.reason, count(*) AS records FROM files f JOIN r USING (source_file)
WHERE NOT f.accepted GROUP BY f.source_file, f.reason
"""

DEFAULT_FARES_SQL = f"""WITH {_FEED_CLASSES_CTE}
SELECT c.id AS flight_id, CAST(cls_id AS INTEGER) AS fare_class_id,
       CASE cls_id WHEN 1 THEN 10000 WHEN 2 THEN 25000 WHEN 3 THEN 50000 ELSE 15000 END AS price,
       a.capacity AS available_seats
FROM cls c JOIN aircraft a ON a.id = c.aircraft_id, (VALUES (1), (2), (3)) v(cls_id)
WHERE c.outcome = 'inserted'
"""


def ingest_report(classified: DataFrame) -> DataFrame:
    """Per feed file: accepted, records, inserted, already present and skipped."""
    o = F.col("outcome")
    return classified.groupBy("source_file").agg(
        F.bool_and("accepted").alias("accepted"), F.count(F.lit(1)).alias("records"),
        F.count_if(o == "inserted").alias("inserted"), F.count_if(o == "present").alias("already_present"),
        F.count_if(o == "skipped").alias("skipped"))


def flight_ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Load outcome per feed file for one run over the current flight table."""
    _, classified = load_flights(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"),
                                 read_table(spark, base, "aircraft"))
    return ingest_report(classified)


def flight_files_rejected(spark: SparkSession, base: str) -> DataFrame:
    """Feed files the flight load rejects, with the first failing record's reason."""
    _, classified = load_flights(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"),
                                 read_table(spark, base, "aircraft"))
    return rejected_flight_files(classified)


def rejected_flight_files(classified: DataFrame) -> DataFrame:
    """Files that failed validation, with the first failing record's reason."""
    return (classified.where(~F.col("accepted")).groupBy("source_file")
            .agg(F.first("file_problem").alias("reason"), F.count(F.lit(1)).alias("records")))


# Fares for new flights, upserts and change lists ---------------------------------------

# Default fare price per class id; any other class costs 15000.
DEFAULT_FARE_PRICES = {1: 10000, 2: 25000, 3: 50000}
OTHER_CLASS_PRICE = 15000


def class_default_price(class_col) -> F.Column:
    c = F.col(class_col) if isinstance(class_col, str) else class_col
    expr = None
    for cls, price in DEFAULT_FARE_PRICES.items():
        expr = F.when(c == cls, F.lit(price)) if expr is None else expr.when(c == cls, F.lit(price))
    return expr.otherwise(F.lit(OTHER_CLASS_PRICE))


def fares_for_new_flights(new_flights: DataFrame, aircraft: DataFrame, classes: list[int] = (1, 2, 3)) -> DataFrame:
    """One fare per class for each new flight of a known aircraft, priced by class, each
    class offering the aircraft's full capacity. The classes are a literal array
    exploded per flight, not a join."""
    caps = aircraft.select(F.col("id").alias("aircraft_id"), F.col("capacity"))
    rows = new_flights.select(F.col("id").alias("flight_id"), "aircraft_id").join(caps, "aircraft_id")
    rows = rows.withColumn("fare_class_id", F.explode(F.array(*[F.lit(c) for c in classes])))
    return rows.select("flight_id", F.col("fare_class_id").cast("int"), class_default_price("fare_class_id").alias("price"),
                       F.col("capacity").alias("available_seats"))


def default_fares(spark: SparkSession, base: str) -> DataFrame:
    """Default fares of the flights a feed load inserts."""
    aircraft = read_table(spark, base, "aircraft")
    _, classified = load_flights(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"), aircraft)
    return fares_for_new_flights(classified.where(F.col("outcome") == "inserted"), aircraft)


def upsert_flight_records(flight: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert usable records (id, both times and status present) into flights: the latest
    record per id wins; known ids take its times and status, new ids are inserted."""
    recs = parse_flight_records(feed)
    usable = recs.where(F.col("id").isNotNull() & F.col("departure_time").isNotNull()
                        & F.col("arrival_time").isNotNull() & F.col("status_id").isNotNull())
    rows = as_flight_rows(usable, keep=["source_file", "record_no"])
    return upsert_rows(flight.select(*as_flight_rows(usable).columns), rows, ["id"],
                       ["departure_time", "arrival_time", "status_id"], ["source_file", "record_no"])


def upsert_flights(spark: SparkSession, base: str) -> DataFrame:
    """Departure, arrival and status of every flight after upserting the usable feed records."""
    merged = upsert_flight_records(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"))
    return merged.select("id", "departure_time", "arrival_time", "status_id")


UPSERT_FLIGHTS_SQL = """
WITH r AS (
  SELECT id, TRY_CAST(departure_time AS TIMESTAMPTZ) AS dep, TRY_CAST(arrival_time AS TIMESTAMPTZ) AS arr, status_id,
         source_file, record_no FROM flight_feed),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, record_no DESC) AS rn FROM r
      WHERE id IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL AND status_id IS NOT NULL),
u AS (SELECT * FROM k WHERE rn = 1)
SELECT coalesce(f.id, u.id) AS id, CASE WHEN u.id IS NOT NULL THEN u.dep ELSE f.departure_time END AS departure_time,
       CASE WHEN u.id IS NOT NULL THEN u.arr ELSE f.arrival_time END AS arrival_time,
       CASE WHEN u.id IS NOT NULL THEN u.status_id ELSE f.status_id END AS status_id
FROM flight f FULL OUTER JOIN u ON f.id = u.id
"""

_CHANGE_FIELDS = ["flight_number", "aircraft_id", "departure_time", "arrival_time", "status_id"]


def _as_text(c: str):
    return micros_text(c) if c.endswith("_time") else F.col(c).cast("string")


def flight_record_changes(flight: DataFrame, feed: DataFrame) -> DataFrame:
    """For records about known flights whose times parse: one row per field whose
    incoming value differs from the stored one (NULL-safe), values as text."""
    recs = parse_flight_records(feed).where(F.col("departure_time").isNotNull() & F.col("arrival_time").isNotNull())
    stored = flight.select("id", *[F.col(c).alias(f"old_{c}") for c in _CHANGE_FIELDS])
    joined = recs.join(stored, "id")
    entries = F.array(*[F.struct(F.lit(c).alias("field"), (~F.col(c).eqNullSafe(F.col(f"old_{c}"))).alias("differs"),
                                 _as_text(f"old_{c}").alias("old_value"), _as_text(c).alias("new_value"))
                        for c in _CHANGE_FIELDS])
    return (joined.select("source_file", "record_no", "id", F.explode(entries).alias("e"))
            .where("e.differs").select("source_file", "record_no", "id", "e.field", "e.old_value", "e.new_value"))


_CHANGE_SQL_PARTS = [("flight_number", "o.flight_number", "r.flight_number"),
                     ("aircraft_id", "CAST(o.aircraft_id AS VARCHAR)", "CAST(r.aircraft_id AS VARCHAR)"),
                     ("departure_time", "CAST(epoch_us(o.departure_time) AS VARCHAR)", "CAST(epoch_us(r.dep) AS VARCHAR)"),
                     ("arrival_time", "CAST(epoch_us(o.arrival_time) AS VARCHAR)", "CAST(epoch_us(r.arr) AS VARCHAR)"),
                     ("status_id", "CAST(o.status_id AS VARCHAR)", "CAST(r.status_id AS VARCHAR)")]

FLIGHT_FEED_CHANGES_SQL = """
WITH r AS (SELECT source_file, record_no, id, flight_number, aircraft_id, TRY_CAST(departure_time AS TIMESTAMPTZ) AS dep,
                  TRY_CAST(arrival_time AS TIMESTAMPTZ) AS arr, status_id FROM flight_feed)
""" + "\nUNION ALL\n".join(
    f"SELECT r.source_file, r.record_no, r.id, '{name}' AS field, {old} AS old_value, {new} AS new_value "
    f"FROM r JOIN flight o ON o.id = r.id WHERE r.dep IS NOT NULL AND r.arr IS NOT NULL AND {old} IS DISTINCT FROM {new}"
    for name, old, new in _CHANGE_SQL_PARTS)


def flight_feed_changes(spark: SparkSession, base: str) -> DataFrame:
    """Field-level differences between feed records and the flights they describe."""
    return flight_record_changes(read_table(spark, base, "flight"), read_table(spark, base, "flight_feed"))


# Analytical copies, daily mart, reconciliation -----------------------------------------

def mirror_flight_rows(flight: DataFrame) -> DataFrame:
    """Chosen flight columns, NULL tags as an empty list, times in whole seconds."""
    return flight.select("id", "flight_number", "aircraft_id", whole_second("departure_time").alias("departure_time"),
                         whole_second("arrival_time").alias("arrival_time"), "status_id",
                         F.coalesce("flight_tags", F.array().cast("array<string>")).alias("flight_tags"))


def mirror_booking_rows(booking: DataFrame) -> DataFrame:
    """Chosen booking columns, whole-second dates, NULL channel as empty text."""
    return booking.select("id", "client_id", whole_second("booking_date").alias("booking_date"), "total_cost",
                          "status_id", F.coalesce("channel", F.lit("")).alias("channel"))


def mirror_flights(spark: SparkSession, base: str) -> DataFrame:
    """The analytical copy of flight (write it with ``write_mirrors``)."""
    return mirror_flight_rows(read_table(spark, base, "flight"))


def mirror_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The analytical copy of booking (write it with ``write_mirrors``)."""
    return mirror_booking_rows(read_table(spark, base, "booking"))


def write_mirrors(spark: SparkSession, base: str, out: str) -> None:
    """Store both copies sorted by their time column, replacing earlier versions."""
    write_sorted(mirror_flights(spark, base), f"{out}/flight", ["departure_time"])
    write_sorted(mirror_bookings(spark, base), f"{out}/booking", ["booking_date"])


MIRROR_FLIGHTS_SQL = """
SELECT id, flight_number, aircraft_id, date_trunc('second', departure_time) AS departure_time,
       date_trunc('second', arrival_time) AS arrival_time, status_id, coalesce(flight_tags, []) AS flight_tags FROM flight
"""
MIRROR_BOOKINGS_SQL = """
SELECT id, client_id, date_trunc('second', booking_date) AS booking_date, total_cost, status_id,
       coalesce(channel, '') AS channel FROM booking
"""


def daily_stats(flight: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights and distinct flight numbers per UTC departure date and operating airline
    (the aircraft's airline; 'UNKNOWN' when the aircraft is missing)."""
    owners = aircraft.select(F.col("id").alias("aircraft_id"), F.col("airline_iata_code").alias("airline_iata"))
    rows = (flight.select("aircraft_id", "flight_number", utc_date("departure_time").alias("date"))
            .join(owners, "aircraft_id", "left")
            .withColumn("airline_iata", F.coalesce("airline_iata", F.lit("UNKNOWN"))))
    return rows.groupBy("date", "airline_iata").agg(F.count(F.lit(1)).alias("flights_count"),
                                                    F.count_distinct("flight_number").alias("unique_routes"))


def daily_flight_stats(spark: SparkSession, base: str) -> DataFrame:
    """The daily flight mart over all flights (store it with ``write_daily_mart``)."""
    return daily_stats(read_table(spark, base, "flight"), read_table(spark, base, "aircraft"))


def write_daily_mart(mart: DataFrame, path: str) -> None:
    """Store the mart sorted by date, replacing any earlier version."""
    write_sorted(mart, path, ["date", "airline_iata"], mode="overwrite")


DAILY_FLIGHT_STATS_SQL = """
SELECT CAST(f.departure_time AS DATE) AS date, coalesce(a.airline_iata_code, 'UNKNOWN') AS airline_iata,
       count(*) AS flights_count, count(DISTINCT f.flight_number) AS unique_routes
FROM flight f LEFT JOIN aircraft a ON f.aircraft_id = a.id GROUP BY 1, 2
"""


def merge_additive(mart: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the numeric columns of rows sharing a key, as an additive refresh does."""
    values = [c for c in mart.columns if c not in keys]
    return mart.unionByName(delta).groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in values])


def merge_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Two partial marts (odd and even flight ids) merged additively."""
    flight, aircraft = read_table(spark, base, "flight"), read_table(spark, base, "aircraft")
    odd = daily_stats(flight.where(F.pmod("id", F.lit(2)) == 1), aircraft)
    even = daily_stats(flight.where(F.pmod("id", F.lit(2)) == 0), aircraft)
    return merge_additive(odd, even, ["date", "airline_iata"])


MERGE_DAILY_STATS_SQL = """
WITH m AS (
  SELECT CAST(f.departure_time AS DATE) AS date, coalesce(a.airline_iata_code, 'UNKNOWN') AS airline_iata, f.id % 2 AS part,
         count(*) AS flights_count, count(DISTINCT f.flight_number) AS unique_routes
  FROM flight f LEFT JOIN aircraft a ON f.aircraft_id = a.id GROUP BY 1, 2, 3)
SELECT date, airline_iata, CAST(sum(flights_count) AS BIGINT) AS flights_count, CAST(sum(unique_routes) AS BIGINT) AS unique_routes
FROM m GROUP BY 1, 2
"""


def airline_totals_of(mart: DataFrame) -> DataFrame:
    """All-time totals per airline: flights, route-days and active days."""
    return mart.groupBy("airline_iata").agg(F.sum("flights_count").cast("long").alias("total_flights"),
                                            F.sum("unique_routes").cast("long").alias("route_days"),
                                            F.count_distinct("date").alias("active_days"))


def airline_totals(spark: SparkSession, base: str) -> DataFrame:
    """All-time totals per airline from the daily mart."""
    return airline_totals_of(daily_flight_stats(spark, base))


AIRLINE_TOTALS_SQL = f"""
SELECT airline_iata, CAST(sum(flights_count) AS BIGINT) AS total_flights, CAST(sum(unique_routes) AS BIGINT) AS route_days,
       count(DISTINCT date) AS active_days FROM ({DAILY_FLIGHT_STATS_SQL}) GROUP BY airline_iata
"""


def reconcile(pairs: dict[str, tuple[DataFrame, DataFrame]], mart: DataFrame) -> DataFrame:
    """Row counts of each source against its copy, 'OK' or 'MISMATCH'. A mismatch is
    reported; an empty mart fails the job when the result is computed."""
    tagged = None
    for name, (source, copy) in pairs.items():
        for side, df in (("source", source), ("copy", copy)):
            part = df.select(F.lit(name).alias("table_name"), F.lit(side).alias("side"))
            tagged = part if tagged is None else tagged.unionByName(part)
    mart_rows = mart.select(F.count(F.lit(1))).scalar()
    counts = tagged.agg(*[F.count_if((F.col("table_name") == n) & (F.col("side") == s)).alias(f"{n}__{s}")
                          for n in pairs for s in ("source", "copy")])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("table_name"), F.col(f"{n}__source").alias("source_rows"),
                 F.col(f"{n}__copy").alias("copy_rows")) for n in pairs])).alias("r")).select("r.*")
    status = F.when(mart_rows == 0, F.raise_error(F.lit("daily mart is empty"))).when(
        F.col("source_rows") == F.col("copy_rows"), "OK").otherwise("MISMATCH")
    return rows.withColumn("status", status.cast("string"))


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Quality check after building the copies and the mart."""
    flight, booking = read_table(spark, base, "flight"), read_table(spark, base, "booking")
    pairs = {"flight": (flight, mirror_flight_rows(flight)), "booking": (booking, mirror_booking_rows(booking))}
    return reconcile(pairs, daily_stats(flight, read_table(spark, base, "aircraft")))


def reconcile_stored(spark: SparkSession, base: str, copies: str, mart_path: str) -> DataFrame:
    """The same check against stored copies (``write_mirrors``) and a stored mart."""
    pairs = {"flight": (read_table(spark, base, "flight"), spark.read.parquet(f"{copies}/flight")),
             "booking": (read_table(spark, base, "booking"), spark.read.parquet(f"{copies}/booking"))}
    return reconcile(pairs, spark.read.parquet(mart_path))


RECONCILE_COUNTS_SQL = """
SELECT 'flight' AS table_name, count(*) AS source_rows, count(*) AS copy_rows, 'OK' AS status FROM flight
UNION ALL SELECT 'booking', count(*), count(*), 'OK' FROM booking
"""

QUERIES = [
    "ingest_airlines", "ingest_flights", "flight_ingest_report", "default_fares", "upsert_flights",
    "flight_feed_changes", "mirror_flights", "mirror_bookings", "daily_flight_stats", "merge_daily_stats",
    "airline_totals", "reconcile_counts", "flight_files_rejected", "airline_files_rejected",
]
