"""Relational-database extract and batched load over JDBC.

The extract splits a numeric key range into parallel reads; its bounds come from one
small ``min``/``max`` query so that every read gets a balanced slice. The load writes
in batches of ``batch`` rows per statement round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    row = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=properties)
           .first())
    return int(row["LO"] if "LO" in row else row["lo"] or 0), int(row["HI"] if "HI" in row else row["hi"] or 0)


def read_table_jdbc(spark: SparkSession, url: str, table: str, cols: list[str], split: str,
                    partitions: int, properties: dict) -> DataFrame:
    """Chosen columns of ``table``, read in ``partitions`` parallel slices of ``split``."""
    lo, hi = key_bounds(spark, url, table, split, properties)
    query = f"(SELECT {', '.join(cols)} FROM {table}) t"
    return spark.read.jdbc(url, query, column=split, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=properties)


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch: int = 5000,
                     mode: str = "append") -> None:
    """Insert ``df`` into ``table`` in statement batches of ``batch`` rows. Nested
    columns (arrays, structs, maps) are sent as JSON text."""
    nested = [f.name for f in df.schema.fields if f.dataType.typeName() in ("array", "struct", "map")]
    flat = df.withColumns({c: F.to_json(c) for c in nested})
    flat.write.option("batchsize", batch).jdbc(url, table, mode=mode, properties=properties)


# Columns extracted from each source table by the analytical copy.
EXTRACTS = {
    "airline": ["iata_code", "name"],
    "flight": ["id", "flight_number", "aircraft_id", "departure_time", "arrival_time", "status_id", "flight_tags"],
    "booking": ["id", "client_id", "booking_date", "total_cost", "status_id", "channel"],
}
