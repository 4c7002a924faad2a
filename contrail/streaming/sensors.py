"""Continuous 15-minute window means over arriving sensor lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..plans.timeseries import SERIES
from ..session import work_path
from ..sources.sensors import split_lines, to_points
from .common import read_batches, run_to_end, stream_table, write_batch

WINDOW_ROW = "measurement string, tags string, field string, ts timestamp, mean_value double"


def window_stream(lines: DataFrame, ends: DataFrame, every: str = "15 minutes", lateness: str = "6 hours") -> DataFrame:
    """Parsed points (of several with the same series and time the last one counts),
    averaged per series and tumbling window stamped with its end. Points that are more than
    ``lateness`` older than the latest time seen are dropped by Spark.

    A row of ``ends`` has a time after all points and so makes every window final."""
    parsed, _ = split_lines(lines)
    rows = parsed.unionByName(ends, allowMissingColumns=True)
    # Spark also drops what is exactly as old as the limit, hence the extra millisecond.
    points = to_points(rows.withWatermark("ts", f"{lateness} 1 millisecond"))
    return (points.groupBy(*SERIES, F.window("ts", every).alias("w"))
            .agg(F.avg("value").alias("mean_value"))
            .select(*SERIES, F.col("w.end").alias("ts"), "mean_value"))


def start_window_means(lines: DataFrame, sink: str, checkpoint: str, every: str = "15 minutes",
                       lateness: str = "6 hours"):
    """Write every window once, when it is final, to the folder of the batch that closed it.
    The next start with the same ``checkpoint`` goes on with the windows still open."""
    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
    spark, ends = lines.sparkSession, _ends(checkpoint)
    spark.createDataFrame([], "ts timestamp").write.mode("ignore").parquet(ends)
    windows = window_stream(lines, spark.readStream.schema("ts timestamp").parquet(ends), every, lateness)
    return (windows.writeStream.outputMode("append").foreachBatch(save)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _ends(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}_ends"


def finish_window_means(lines: DataFrame, sink: str, checkpoint: str, every: str = "15 minutes",
                        lateness: str = "6 hours") -> None:
    """Read what is left of ``lines``, then close all windows. Later lines are dropped."""
    run_to_end(start_window_means(lines, sink, checkpoint, every, lateness))
    last = lines.sparkSession.range(1).select(F.lit("9999-01-01T00:00:00Z").cast("timestamp").alias("ts"))
    last.write.mode("append").parquet(_ends(checkpoint))
    run_to_end(start_window_means(lines, sink, checkpoint, every, lateness))


def final_windows(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, WINDOW_ROW).drop("batch_id")


def stream_window_mean(spark: SparkSession, base: str) -> DataFrame:
    """The window means of the sensor-line stream, each written once when it was final."""
    root = work_path(spark, "stream_window_mean")
    finish_window_means(stream_table(spark, base, "sensor_line"), f"{root}/windows", f"{root}/ck")
    return final_windows(spark, f"{root}/windows")
