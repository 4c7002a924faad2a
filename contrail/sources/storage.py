"""Columnar storage layouts: sorted tables, range/list/hash partitions, key-range
shards, and a portable export with its schema."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType


#: Stored bytes that one file should hold, about.
FILE_BYTES = 512 << 20


def write_sorted(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite",
                 partitions: int | None = None) -> None:
    """Write ``df`` as Parquet ordered by ``keys``: range-partitioned on the keys and
    sorted within each file, so file statistics let later filters on the keys skip
    files. ``overwrite`` replaces the table in full; ``append`` adds files.

    The shuffle gets a partition for every ``FILE_BYTES`` of the input at least. Adaptive
    execution joins those that turn out small, so a small result of a large input has few
    files and a large one none that are too large to sort."""
    spark, setting = df.sparkSession, "spark.sql.shuffle.partitions"
    if partitions:
        ranged = df.repartitionByRange(partitions, *keys)
    else:
        ranged = df.repartitionByRange(*keys)
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    expected = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), min(expected // FILE_BYTES, 200_000)))
    try:
        ranged.sortWithinPartitions(*keys).write.mode(mode).parquet(path)
    finally:
        spark.conf.set(setting, before)


def range_label(col: str, bounds: list[str], labels: list[str], default: str = "default"):
    """Label of the half-open range [bounds[i], bounds[i+1]) holding ``col``, else default."""
    c = F.col(col)
    expr = None
    for lo, hi, label in zip(bounds[:-1], bounds[1:], labels):
        cond = (c >= F.lit(lo).cast("timestamp")) & (c < F.lit(hi).cast("timestamp"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def list_label(col: str, groups: dict[str, list], default: str = "default"):
    """Label of the value list holding ``col``, else default."""
    c = F.col(col)
    expr = None
    for label, values in groups.items():
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def hash_bucket(col, n: int):
    """Bucket 0..n-1 from a 64-bit hash of the value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(n)).cast("int")


def write_partitioned(df: DataFrame, path: str, label_col: str, mode: str = "overwrite") -> None:
    """One folder per label value (``label=value``) so that a filter on the label reads
    only its folder. Rows of a label come together first, so it has few files; adaptive
    execution spreads a large label over several tasks."""
    df.hint("rebalance", label_col).write.mode(mode).partitionBy(label_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a partitioned table with an explicit schema, so label text is never
    re-typed by inference."""
    return spark.read.schema(schema).parquet(path)


def union_shards(spark: SparkSession, shards: list[tuple[str, object]], schema: StructType | str) -> DataFrame:
    """Present key-range shards as one table. Each shard is read with the filter that
    defines its range, so a key filter on the union contradicts every other branch and
    Catalyst drops those branches without reading them."""
    out = None
    for path, where in shards:
        part = spark.read.schema(schema).parquet(path).where(where)
        out = part if out is None else out.unionByName(part)
    return out


# What stands for a backslash and for the characters that separate values and lines. Every
# backslash in a file begins one of these marks or the NULL mark, so each value has one
# reading. PostgreSQL's COPY reads the same marks.
_MARKS = [("\\", "\\x5C"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]
_NULL = "\\N"
_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
_JSON = {"ignoreNullFields": "false", "timestampFormat": _INSTANT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
         "maxStringLen": str(2**31 - 1)}


def _as_text(field: StructField) -> Column:
    col, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
    if kind in ("array", "struct", "map"):
        text = F.to_json(col, _JSON)
    elif kind == "timestamp":
        text = F.date_format(col, _INSTANT)
    elif kind == "binary":
        text = F.hex(col)
    else:
        text = col.cast("string")
    for char, mark in _MARKS:
        text = F.replace(text, F.lit(char), F.lit(mark))
    return F.coalesce(text, F.lit(_NULL))


def _from_text(text: Column, field: StructField) -> Column:
    value = F.when(text != _NULL, text)
    for char, mark in reversed(_MARKS):
        value = F.replace(value, F.lit(mark), F.lit(char))
    if field.dataType.typeName() in ("array", "struct", "map"):
        return F.from_json(value, field.dataType, {**_JSON, "mode": "FAILFAST"})
    return F.unhex(value) if field.dataType.typeName() == "binary" else value.cast(field.dataType)


def export_schema(df: DataFrame, path: str) -> None:
    """Write the schema of ``df`` as JSON, without any row."""
    df.sparkSession.range(1).select(F.lit(df.schema.json()).alias("value")).write.text(f"{path}/_schema")


def export_table(df: DataFrame, path: str, schema_only: bool = False) -> None:
    """Export a table as tab-separated text, one line for each row, with its schema beside it.

    ``restore_table`` gives back the same values: NULL, empty text and text that looks like
    the NULL mark differ, and so do a NULL struct and a struct of NULLs. Tabs, line breaks,
    backslashes and outer white space are kept, as are all digits of a number."""
    export_schema(df, path)
    rows = df.limit(0) if schema_only else df
    rows.select(F.concat_ws("\t", *[_as_text(f) for f in df.schema]).alias("value")).write.option("lineSep", "\n").text(f"{path}/data")


def restore_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``export_table`` wrote to ``path``, from its files alone."""
    schema = StructType.fromJson(json.loads(spark.read.text(f"{path}/_schema").first()[0]))
    values = spark.read.option("lineSep", "\n").text(f"{path}/data").select(F.split("value", "\t", -1).alias("v"))
    return values.select(*[_from_text(F.col("v")[i], f).alias(f.name) for i, f in enumerate(schema)])
