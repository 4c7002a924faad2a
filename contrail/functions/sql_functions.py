"""The scalar functions of the booking schema as SQL functions with SQL bodies, so
``spark.sql`` queries can call them and they run as ordinary expressions (no Python)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, return type, body)
FUNCTIONS = {
    "price_category": ("cost INT", "STRING",
                       "CASE WHEN cost <= 10000 THEN 'low' WHEN cost <= 30000 THEN 'medium' ELSE 'high' END"),
    "occupancy_rate": ("passengers BIGINT, capacity INT", "DECIMAL(10,2)",
                       "CASE WHEN capacity IS NULL OR passengers IS NULL THEN NULL WHEN capacity = 0 THEN 0 "
                       "ELSE CAST(CAST((20000 * passengers + capacity) div (2 * capacity) AS DECIMAL(20,0)) * 0.01 "
                       "AS DECIMAL(10,2)) END"),
    "class_default_price": ("fare_class_id INT", "INT",
                            "CASE fare_class_id WHEN 1 THEN 10000 WHEN 2 THEN 25000 WHEN 3 THEN 50000 ELSE 15000 END"),
    "utc_day_key": ("ts TIMESTAMP", "INT",
                    "CAST(date_format(date_from_unix_date(CAST(floor(unix_micros(ts) / 86400000000) AS INT)), 'yyyyMMdd') AS INT)"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the functions as temporary SQL functions of the session."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
