"""Sensor time series: parsing, per-series extremes and means, thresholds, recent
readings and tumbling-window means. A series is (measurement, sorted tag set, field)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import MICROS_PER_MINUTE, floor_micros, instant
from ..sources.sensors import split_lines, to_points
from ..sources.tables import read_in_table_order

SERIES = ["measurement", "tags", "field"]


def sensor_points(spark: SparkSession, base: str, measurements: list[str] | None = None,
                  contains: str | None = None) -> DataFrame:
    """Parsed points; with ``measurements`` (and ``contains``) only lines that can hold
    them are parsed. Those tests run on the raw text, so the Parquet scan applies them,
    and every copy of a point belongs to the same series and passes or fails together."""
    lines = read_in_table_order(spark, base, "sensor_line")
    if measurements:
        cond = None
        for m in measurements:
            c = F.col("line").startswith(m + ",") | F.col("line").startswith(m + " ")
            cond = c if cond is None else cond | c
        lines = lines.where(cond)
    if contains:
        lines = lines.where(F.col("line").contains(contains))
    parsed, _ = split_lines(lines)
    return to_points(parsed)


def parse_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed lines as points; repeats of a (series, time) collapse to the latest."""
    return sensor_points(spark, base)


def malformed_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine: lines that do not parse, with their raw text."""
    return split_lines(read_in_table_order(spark, base, "sensor_line"))[1]


# The line pattern for RE2, with Java's \\s spelled out (RE2's \\s lacks the vertical tab).
_LINE_RE2 = (r"^([^,\t\n\x0B\f\r =]+)((?:,[^,=\t\n\x0B\f\r ]+=[^,=\t\n\x0B\f\r ]+)*) "
             r"([^,=\t\n\x0B\f\r ]+)=([-+]?(?:\d+(?:\.\d*)?|\.\d+))(?: (\d+))?$")

MALFORMED_SENSOR_LINES_SQL = f"""
SELECT received_at, line FROM sensor_line WHERE line IS NULL OR NOT regexp_full_match(line, '{_LINE_RE2}')
"""


def series_max_of(points: DataFrame) -> DataFrame:
    """Per series, the point with the largest value (ties: earliest time)."""
    pick = F.max_by(F.struct("value", "ts"), F.struct(F.col("value"), -F.unix_micros("ts")))
    return points.groupBy(*SERIES).agg(pick.alias("p")).select(*SERIES, "p.value", "p.ts")


def series_max(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the point with the largest value (earliest on ties)."""
    return series_max_of(sensor_points(spark, base))


def series_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean value and point count per series."""
    return sensor_points(spark, base).groupBy(*SERIES).agg(F.avg("value").alias("mean_value"),
                                                           F.count(F.lit(1)).alias("points"))


def series_threshold(spark: SparkSession, base: str, current_above: float = 100.0,
                     pressure_below: float = 2.5) -> DataFrame:
    """Motor currents above a limit and pipe pressures below one."""
    m, v = F.col("measurement"), F.col("value")
    return sensor_points(spark, base, ["current", "pressure"]).where(((m == "current") & (v > current_above))
                                            | ((m == "pressure") & (v < pressure_below)))


def series_recent(spark: SparkSession, base: str, as_of: str = "2025-07-08T12:00:00Z", minutes: int = 30,
                  measurement: str = "current", tag: str = "motor_id=M-1001") -> DataFrame:
    """Readings of one sensor in [as_of - minutes, as_of)."""
    end = instant(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(minutes * MICROS_PER_MINUTE))
    p = sensor_points(spark, base, [measurement], tag)
    return p.where((F.col("measurement") == measurement) & F.array_contains(F.split("tags", ","), tag)
                   & (F.col("ts") >= start) & (F.col("ts") < end))


def window_means(points: DataFrame, every_minutes: int = 15, clip_to=None) -> DataFrame:
    """Mean per series and epoch-aligned tumbling window, stamped with the window end
    (clipped to ``clip_to`` when given); empty windows give no row."""
    width = every_minutes * MICROS_PER_MINUTE
    start = floor_micros("ts", width)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(width))
    stamp = F.least(end, clip_to) if clip_to is not None else end
    return points.groupBy(*SERIES, stamp.alias("ts")).agg(F.avg("value").alias("mean_value"))


def series_window_mean(spark: SparkSession, base: str, start: str = "2025-07-01T00:00:00Z",
                       end: str = "2025-07-15T00:00:00Z", every_minutes: int = 15) -> DataFrame:
    """Per-series 15-minute window means in a range, stamped with the clipped window end."""
    p = sensor_points(spark, base).where((F.col("ts") >= instant(start)) & (F.col("ts") < instant(end)))
    return window_means(p, every_minutes, instant(end))


QUERIES = ["malformed_sensor_lines", "parse_sensor_lines", "series_max", "series_mean", "series_threshold", "series_recent", "series_window_mean"]
