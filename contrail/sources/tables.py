"""Access to the operational tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_in_table_order(spark: SparkSession, base_dir: str, name: str, order_col: str = "_row_order") -> DataFrame:
    """Read a table with a column giving each row's position in storage order.

    The position is (file path, row index within the file), packed as a struct so it
    sorts in delivery order. It is stable under re-execution, unlike
    ``monotonically_increasing_id``.
    """
    df = read_table(spark, base_dir, name)
    return df.withColumn(order_col, F.struct(F.col("_metadata.file_path").alias("file"),
                                             F.col("_metadata.row_index").alias("row")))


def literal_table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small table of literal rows planned inside the JVM (no Python-side scan), for
    dimensions whose rows are fixed by the code."""
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(ddl)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows]
    if not structs:
        return spark.createDataFrame([], schema)
    return spark.range(1).select(F.inline(F.array(*structs)))
