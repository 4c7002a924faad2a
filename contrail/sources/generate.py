"""Synthetic tables generated with ``spark.range``.

Random draws are hashes of (seed, row number, field), so output does not depend on
the number of partitions or on which executor computes a row, and a lost task
recomputes exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROWS_PER_PARTITION = 2_000_000


def draw(seed: int, k: Column, field: int, modulus: int) -> Column:
    """A deterministic pseudo-random integer in [0, modulus) for row ``k``."""
    return F.pmod(F.xxhash64(F.lit(seed), k, F.lit(field)), F.lit(modulus))


def unit_draw(seed: int, k: Column, field: int) -> Column:
    """A deterministic pseudo-random double in [0, 1)."""
    return draw(seed, k, field, 1 << 53) / F.lit(float(1 << 53))


def numbered_rows(spark: SparkSession, n, start: int = 0) -> DataFrame:
    """Rows k = start..start+n-1 in column ``k``, split into evenly sized partitions."""
    n = int(n)
    parts = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    return spark.range(start, start + n, numPartitions=max(1, min(parts, max(n, 1)))).withColumnRenamed("id", "k")


def pick(values: list, index: Column) -> Column:
    """The element of a literal list at a 0-based index."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


# Cycling values of the synthetic request log: addresses, URLs and status codes.
WEB_URLS = ["/home", "/api/users", "/api/orders", "/admin", "/products"]
WEB_STATUS_CYCLE = [200, 200, 200, 404, 500, 301, 200]
WEB_ADDRESS_PREFIX = "192.168.0."
WEB_ADDRESSES = 50


def web_logs(spark: SparkSession, n, seed: int = 7, start: str = "2024-03-01T00:00:00Z") -> DataFrame:
    """One request a second from ``start`` with cycling address, URL and status code and
    a random response size in [0, 999999]."""
    k = F.col("k")
    return numbered_rows(spark, n).select(
        F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + k * 1_000_000).alias("log_time"),
        F.concat(F.lit(WEB_ADDRESS_PREFIX), F.pmod(k, F.lit(WEB_ADDRESSES)).cast("string")).alias("ip"),
        pick(WEB_URLS, F.pmod(k, F.lit(len(WEB_URLS)))).alias("url"),
        pick(WEB_STATUS_CYCLE, F.pmod(k, F.lit(len(WEB_STATUS_CYCLE)))).cast("int").alias("status_code"),
        draw(seed, k, 1, 1_000_000).alias("response_size"))


# Sale categories, cycled by row.
SALE_CATEGORIES = ["Electronics", "Clothing", "Food", "Books"]


def sales(spark: SparkSession, n, seed: int = 11, start: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """One sale a minute from ``start`` with cycling product (1000), category and
    customer (50000), quantity 1..10 and price 0.00..100.00."""
    k = F.col("k")
    return numbered_rows(spark, n).select(
        F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + k * 60_000_000).alias("sale_date"),
        F.pmod(k, F.lit(1000)).alias("product_id"),
        pick(SALE_CATEGORIES, F.pmod(k, F.lit(len(SALE_CATEGORIES)))).alias("category"),
        (draw(seed, k, 1, 10) + 1).alias("quantity"),
        (draw(seed, k, 2, 10001) / F.lit(100.0)).alias("price"),
        F.pmod(k, F.lit(50000)).alias("customer_id"))


def numbered_text_rows(spark: SparkSession, n: int, templates: dict[str, str], start: int = 1) -> DataFrame:
    """Rows i = start..start+n-1 whose text columns embed the number through
    ``format_string`` templates, e.g. ``{"email": "testclient%d@example.com"}``."""
    i = F.col("k")
    return numbered_rows(spark, n, start).select(i.alias("i"), *[F.format_string(t, i).alias(c) for c, t in templates.items()])
