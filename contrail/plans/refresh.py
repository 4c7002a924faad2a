"""The whole load from feed files to the daily mart, published as one version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.feeds import read_airlines_csv, read_flights_json
from ..sources.storage import write_sorted
from ..sources.versions import new_version, publish, published_tables
from . import pipelines


def refresh_warehouse(spark: SparkSession, airline_files: str, flight_files: str, flight: DataFrame, aircraft: DataFrame,
                      booking: DataFrame, root: str) -> int:
    """Load the feed files and publish all tables under ``root``; returns the version.

    Airlines start empty and flights from ``flight``; later runs continue from the tables
    that are published, so the same files change nothing. A file with a bad line or record
    is rejected whole and listed in ``rejected_airline_files`` or ``rejected_flight_files``.

    Published with the loaded ``airline`` and ``flight`` are the analytical copies
    (``copy_airline``, ``copy_flight``, ``copy_booking``), the daily mart (``daily_stats``)
    and ``count_check``, which compares the copies with their sources. An empty mart fails
    the run, and the version before stays current.
    """
    current, version = published_tables(spark, root), new_version(root)
    stored: dict[str, str] = {}

    def store(name: str, rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
        stored[name] = f"{version}/{name}"
        if keys:
            write_sorted(rows, stored[name], keys)
        else:
            rows.write.parquet(stored[name])
        return spark.read.schema(rows.schema).parquet(stored[name])

    airline = spark.read.parquet(current["airline"]) if "airline" in current else spark.createDataFrame([], pipelines.AIRLINE_SCHEMA)
    flight = spark.read.parquet(current["flight"]) if "flight" in current else flight
    airline, bad_airlines = pipelines.load_airlines(airline, read_airlines_csv(spark, airline_files))
    flight, records = pipelines.load_flights(flight, read_flights_json(spark, flight_files), aircraft)
    airline, flight = store("airline", airline), store("flight", flight)
    store("rejected_airline_files", bad_airlines)
    store("rejected_flight_files", pipelines.rejected_flight_files(records))

    copies = {"airline": (airline, store("copy_airline", airline.select("iata_code", "name"), ["iata_code"])),
              "flight": (flight, store("copy_flight", pipelines.mirror_flight_rows(flight), ["departure_time"])),
              "booking": (booking, store("copy_booking", pipelines.mirror_booking_rows(booking), ["booking_date"]))}
    mart = store("daily_stats", pipelines.daily_stats(flight, aircraft), ["date", "airline_iata"])
    store("count_check", pipelines.reconcile(copies, mart))
    return publish(spark, root, stored)
