"""Gapless numbers in a given order, without any task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ..session import work_path


def numbered(rows: DataFrame, order: Sequence, within: Sequence[str] = (), number: str = "seq", ranges: int | None = None) -> DataFrame:
    """``rows`` with ``number``: 1, 2, 3 and so on in ``order``, without gaps, for the whole
    table or for each combination of the ``within`` columns (NULL is a value of its own).

    The rows are split by ranges of the order and stored sorted, one file for each range.
    A row's number is then its place in the file plus the rows of the ranges before, and
    only those counts, one for each range and group, meet in a window. Rows that are equal
    in ``order`` keep the places they were stored in, so a second read numbers them alike.
    Without groups there is one count a range, however many rows it has, so the counts are
    sent to the rows and the rows aren't shuffled again.
    The number of ``ranges`` is left to Spark unless given.
    """
    spark, path = rows.sparkSession, work_path(rows.sparkSession, "numbered")
    keys = [*[F.col(c) for c in within], *[F.col(c) if isinstance(c, str) else c for c in order]]
    ranged = rows.repartitionByRange(*([ranges] if ranges else []), *keys).withColumn("_numbered_range", F.spark_partition_id())
    ranged.sortWithinPartitions(*keys).write.parquet(path)
    placed = spark.read.schema(ranged.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_numbered_file"), F.col("_metadata.row_index").alias("_numbered_place"))
    group = F.struct(F.lit(0), *within)
    parts = placed.groupBy("_numbered_range", "_numbered_file", group.alias("_numbered_group")).agg(F.min("_numbered_place").alias("_numbered_first"), F.count("*").alias("_numbered_rows"))
    before = Window.partitionBy("_numbered_group").orderBy("_numbered_range", "_numbered_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_numbered_range", "_numbered_file", "_numbered_group", (F.coalesce(F.sum("_numbered_rows").over(before), F.lit(0)) - F.col("_numbered_first") + 1).alias("_numbered_start"))
    if not within:
        starts = F.broadcast(starts)
    return (placed.withColumn("_numbered_group", group).join(starts, ["_numbered_range", "_numbered_file", "_numbered_group"])
            .withColumn(number, F.col("_numbered_place") + F.col("_numbered_start")).select(*rows.columns, number))
