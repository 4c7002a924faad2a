"""Documents with embedded arrays, and text chunking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import strip_white
from ..session import materialise
from ..sources.tables import read_table
from .docstore import doc_increment, doc_update_one

ITEM_TYPE = "array<struct<line_number:int,part_key:bigint,quantity:double,extended_price:double>>"


def nest(parents: DataFrame, children: DataFrame, key: str, items: list, item_col: str = "items") -> DataFrame:
    """Embed each parent's children as a sorted array of structs; a parent without
    children gets an empty array, children of unknown parents are dropped."""
    arrays = children.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*items))).alias(item_col))
    empty = F.array().cast(ITEM_TYPE)
    return parents.join(arrays, key, "left").withColumn(item_col, F.coalesce(item_col, empty))


def order_documents(spark: SparkSession, base: str) -> DataFrame:
    """One nested document per order with its line items."""
    orders = read_table(spark, base, "orders").select(
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("cust_key"),
        F.col("o_orderstatus").alias("status"), F.col("o_totalprice").alias("total"))
    lines = read_table(spark, base, "lineitem").select(
        F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"),
        F.col("l_partkey").alias("part_key"), F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"))
    return nest(orders, lines, "order_key", ["line_number", "part_key", "quantity", "extended_price"])


ORDER_DOCUMENTS_SQL = """
SELECT o.o_orderkey AS order_key, o.o_custkey AS cust_key, o.o_orderstatus AS status, o.o_totalprice AS total,
       coalesce(i.items, []) AS items
FROM orders o LEFT JOIN (
  SELECT l_orderkey, list({'line_number': l_linenumber, 'part_key': l_partkey, 'quantity': l_quantity,
                           'extended_price': l_extendedprice}
                          ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST,
                                   l_extendedprice NULLS FIRST) AS items
  FROM lineitem GROUP BY l_orderkey) i ON i.l_orderkey = o.o_orderkey
"""


def update_order_documents(spark: SparkSession, base: str, extra: float = 10.0) -> DataFrame:
    """The stored order documents after two updates: of those with status P the one with the
    lowest key is shipped, and every document with status O gets ``extra`` on its total."""
    docs = materialise(order_documents(spark, base), "order_documents")
    docs = doc_update_one(docs, F.col("status") == "P", {"status": F.lit("shipped")}, "order_key")
    return materialise(doc_increment(docs, F.col("status") == "O", "total", extra), "updated_order_documents")


UPDATE_ORDER_DOCUMENTS_SQL = f"""
WITH d AS ({ORDER_DOCUMENTS_SQL}),
shipped AS (SELECT min(order_key) AS k FROM d WHERE status = 'P')
SELECT order_key, cust_key, CASE WHEN order_key = k THEN 'shipped' ELSE status END AS status,
       CASE WHEN status = 'O' THEN coalesce(total, 0) + 10 ELSE total END AS total, items
FROM d, shipped
"""


def chunks(docs: DataFrame, sep: str = ";", text_col: str = "text", id_col: str = "doc_id",
           source_col: str = "source") -> DataFrame:
    """Split whole texts at ``sep``; pieces are trimmed of Unicode white space, empty ones
    dropped, and numbered by position among all pieces."""
    import re
    pieces = docs.select(id_col, source_col, F.posexplode(F.split(F.col(text_col), re.escape(sep), -1)).alias("pos", "raw"))
    return (pieces.select(id_col, F.col("pos").cast("int").alias("chunk_no"), strip_white("raw").alias("chunk"), source_col)
            .where(F.col("chunk") != ""))


def text_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Documents split into trimmed, non-empty chunks at semicolons."""
    return chunks(read_table(spark, base, "documents"))


# Unicode White_Space: the ASCII controls tab to carriage return, NEL, and every space
# and line or paragraph separator.
_WHITE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

TEXT_CHUNKS_SQL = f"""
SELECT doc_id, chunk_no, chunk, source FROM (
  SELECT doc_id, source, CAST(i - 1 AS INTEGER) AS chunk_no,
         regexp_replace(parts[i], '^{_WHITE}+|{_WHITE}+$', '', 'g') AS chunk
  FROM (SELECT doc_id, source, parts, generate_subscripts(parts, 1) AS i
        FROM (SELECT doc_id, source, string_split(text, ';') AS parts FROM documents WHERE text IS NOT NULL)))
WHERE chunk <> ''
"""

QUERIES = ["order_documents", "text_chunks"]
