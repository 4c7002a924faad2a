"""Line-protocol sensor text: ``measurement[,tag=value]* field=number[ nanoseconds]``."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# measurement, tag list, field name, decimal value, optional nanosecond stamp
LINE_PATTERN = r"^([^,\s=]+)((?:,[^,=\s]+=[^,=\s]+)*) ([^,=\s]+)=([-+]?(?:\d+(?:\.\d*)?|\.\d+))(?: (\d+))?(?![\s\S])"

POINT_COLUMNS = ["measurement", "tags", "field", "value", "ts"]


def _group(i):
    return F.regexp_extract("line", LINE_PATTERN, i)


def sorted_tag_text(tag_list):
    """',k=v,k=v' as 'k=v,k=v' sorted by key."""
    pairs = F.filter(F.split(tag_list, ","), lambda x: x != "")
    keyed = F.transform(pairs, lambda x: F.struct(F.split(x, "=").getItem(0).alias("k"), x.alias("kv")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda x: x["kv"]), ",")


def split_lines(lines: DataFrame, order_col: str = "_row_order") -> tuple[DataFrame, DataFrame]:
    """(parsed rows with ``order_col``, malformed lines with their raw text).

    Timestamps are the nanosecond stamp truncated to microseconds, or the time the line
    was received when the stamp is absent."""
    # A stamp beyond 64 bits is as malformed as one that is no number.
    ok = F.col("line").rlike(LINE_PATTERN) & ((_group(5) == "") | _group(5).try_cast("long").isNotNull())
    good = lines.where(ok)
    stamp = _group(5)
    micros = (stamp.try_cast("decimal(20,0)") / F.lit(1000)).cast("long")
    parsed = good.select(
        _group(1).alias("measurement"), sorted_tag_text(_group(2)).alias("tags"), _group(3).alias("field"),
        _group(4).cast("double").alias("value"),
        F.when(stamp != "", F.timestamp_micros(micros)).otherwise(F.col("received_at")).alias("ts"), order_col)
    rejected = lines.where(~ok | F.col("line").isNull()).select("received_at", "line")
    return parsed, rejected


def to_points(parsed: DataFrame, order_col: str = "_row_order") -> DataFrame:
    """One point per (series, ts): the row latest in ``order_col`` wins."""
    return (parsed.groupBy("measurement", "tags", "field", "ts")
            .agg(F.max_by("value", F.col(order_col)).alias("value"))
            .select(*POINT_COLUMNS))
