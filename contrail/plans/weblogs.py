"""Web request log reports. One address may send a large share of requests; every
report is a partial-then-final aggregation, so a hot key is combined map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import percent_half_up, utc_hour
from ..operators.ranking import top_k
from ..sources.tables import read_table


def top_ips(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest client addresses, ties by address."""
    counts = read_table(spark, base, "web_log").groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    return top_k(counts, [F.col("requests").desc(), F.col("ip")], k).select("rank_no", "ip", "requests")


TOP_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip COLLATE C) AS INTEGER) AS rank_no, ip, requests
FROM (SELECT ip, count(*) AS requests FROM web_log GROUP BY ip) ORDER BY requests DESC, ip COLLATE C LIMIT 10
"""

# Status classes reported, with their code ranges (inclusive).
STATUS_CLASSES = [("2xx", 200, 299), ("4xx", 400, 499), ("5xx", 500, 599)]


def status_class_rates(spark: SparkSession, base: str) -> DataFrame:
    """Counts and shares of 2xx, 4xx and 5xx among all requests, from one aggregate."""
    code = F.col("status_code")
    counts = read_table(spark, base, "web_log").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(code.between(lo, hi)).alias(name) for name, lo, hi in STATUS_CLASSES])
    rows = counts.select("total", F.explode(F.array(*[
        F.struct(F.lit(name).alias("status_class"), F.col(name).alias("requests")) for name, _, _ in STATUS_CLASSES
    ])).alias("r"))
    return rows.select("r.status_class", "r.requests",
                       percent_half_up("r.requests", "total", 2, 5).alias("pct"))


STATUS_CLASS_RATES_SQL = """
WITH c AS (SELECT count(*) AS total, count_if(status_code BETWEEN 200 AND 299) AS c2,
                  count_if(status_code BETWEEN 400 AND 499) AS c4, count_if(status_code BETWEEN 500 AND 599) AS c5 FROM web_log)
SELECT status_class, requests, CAST(CAST((20000 * requests + total) // (2 * total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS pct
FROM (SELECT '2xx' AS status_class, c2 AS requests, total FROM c UNION ALL SELECT '4xx', c4, total FROM c
      UNION ALL SELECT '5xx', c5, total FROM c)
"""


def top_url(spark: SparkSession, base: str) -> DataFrame:
    """The most requested URL (ties: smallest) with its mean non-NULL response size."""
    per_url = read_table(spark, base, "web_log").groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("response_size").alias("avg_size"))
    return per_url.orderBy(F.col("requests").desc(), F.col("url")).limit(1)


TOP_URL_SQL = """
SELECT url, count(*) AS requests, avg(response_size) AS avg_size FROM web_log GROUP BY url
ORDER BY requests DESC, url COLLATE C LIMIT 1
"""


def peak_error_hour(spark: SparkSession, base: str, status: int = 500) -> DataFrame:
    """The UTC clock hour with the most responses of ``status`` (ties: earliest)."""
    errors = (read_table(spark, base, "web_log").where(F.col("status_code") == status)
              .groupBy(utc_hour("log_time").alias("hour")).agg(F.count(F.lit(1)).alias("errors")))
    return errors.orderBy(F.col("errors").desc(), F.col("hour")).limit(1)


PEAK_ERROR_HOUR_SQL = """
SELECT date_trunc('hour', log_time) AS hour, count(*) AS errors FROM web_log WHERE status_code = 500
GROUP BY 1 ORDER BY errors DESC, hour LIMIT 1
"""

QUERIES = ["top_ips", "status_class_rates", "top_url", "peak_error_hour"]
