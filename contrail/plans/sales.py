"""Synthetic request logs and sales sized from the stored tables, and the recent
sales-by-category report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.generate import sales, web_logs
from ..sources.tables import read_table


def _rows_of(spark, base, table) -> int:
    return read_table(spark, base, table).count()


def generate_web_logs(spark: SparkSession, base: str) -> DataFrame:
    """As many synthetic requests as web_log has rows."""
    return web_logs(spark, _rows_of(spark, base, "web_log"))


def generate_sales(spark: SparkSession, base: str) -> DataFrame:
    """As many synthetic sales as lineitem has rows."""
    return sales(spark, _rows_of(spark, base, "lineitem"))


def write_generated(df: DataFrame, path: str, key: str) -> None:
    """Store generated rows sorted by ``key``. Generated rows come out of ``spark.range``
    already ordered by their row number (and so by time) across partitions, so a sort
    within each partition is all that is needed."""
    df.sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def sales_by_category(sales_rows: DataFrame, since) -> DataFrame:
    """Per category from ``since`` on: count, revenue (quantity x price), mean price."""
    return (sales_rows.where(F.col("sale_date") >= since).groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_sales"), F.sum(F.col("quantity") * F.col("price")).alias("total_revenue"),
                 F.avg("price").alias("avg_price")))


def category_sales(spark: SparkSession, base: str, since: str = "2001-07-01") -> DataFrame:
    """Recent sales per part type, sales being line items priced at the part's retail price."""
    items = (read_table(spark, base, "lineitem")
             .where(F.col("l_shipdate") >= F.lit(since).cast("timestamp_ntz"))
             .select("l_partkey", F.col("l_quantity").alias("quantity"), F.col("l_shipdate").alias("sale_date")))
    parts = read_table(spark, base, "part").select(F.col("p_partkey").alias("l_partkey"),
                                                   F.col("p_type").alias("category"), F.col("p_retailprice").alias("price"))
    return sales_by_category(items.join(parts, "l_partkey"), F.lit(since).cast("timestamp_ntz"))


CATEGORY_SALES_SQL = """
SELECT p.p_type AS category, count(*) AS total_sales, sum(l.l_quantity * p.p_retailprice) AS total_revenue,
       avg(p.p_retailprice) AS avg_price
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey WHERE l.l_shipdate >= TIMESTAMP '2001-07-01' GROUP BY p.p_type
"""

QUERIES = ["generate_web_logs", "generate_sales", "category_sales"]
