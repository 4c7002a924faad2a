"""Flight ingestion over a stream of feed files, with the same rules as the batch load.

Each micro-batch is checked by itself and stores the records that may be loaded, and the
files it rejects. Reading the flight table settles the rest: a rejected file loads nothing,
even if another part of it arrived in another batch, and the first record of an id wins. So
a batch costs the same however many came before, and the result does not depend on how the
feed was cut into batches or in which order they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..plans.pipelines import INGEST_FLIGHTS_SQL, classify_flight_records, rejected_flight_files
from ..session import work_path
from ..sources.feeds import FLIGHT_RECORDS_JSON, FLIGHT_SCHEMA, as_flight_rows
from ..sources.tables import read_table
from .common import read_batches, run_to_end, stream_table, write_batch


def stream_feed_files(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Flight JSON array files arriving in ``folder`` as raw feed records, each file
    read whole and parsed with the explicit record schema."""
    files = (spark.readStream.option("wholetext", True).option("maxFilesPerTrigger", files_per_trigger)
             .text(folder))
    records = files.select(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("source_file"),
                           F.posexplode(F.from_json("value", FLIGHT_RECORDS_JSON)).alias("record_no", "r"))
    return records.select("source_file", F.col("record_no").cast("int"), "r.*")


def start_feed_load(spark: SparkSession, records: DataFrame, flight: DataFrame, aircraft: DataFrame,
                    out: str, checkpoint: str):
    """Check arriving feed records batch by batch. Records of valid files for known aircraft
    go to ``out/loaded/batch_id=N`` and rejected files with their reason to
    ``out/rejected/batch_id=N``; a replayed batch overwrites its own folders."""
    def load(batch: DataFrame, batch_id: int) -> None:
        classified = classify_flight_records(flight.limit(0), batch.drop("_row_order"), aircraft).persist()
        loaded = classified.where(F.col("outcome").isin("inserted", "present"))
        write_batch(as_flight_rows(loaded, ["source_file", "record_no"]), f"{out}/loaded", batch_id)
        write_batch(rejected_flight_files(classified), f"{out}/rejected", batch_id)
        classified.unpersist()
    return (records.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def loaded_flights(spark: SparkSession, flight: DataFrame, out: str) -> DataFrame:
    """The flight table with the new flights of all batches so far."""
    rejected = read_batches(spark, f"{out}/rejected", "source_file string").select("source_file")
    loaded = read_batches(spark, f"{out}/loaded", f"source_file string, record_no int, {FLIGHT_SCHEMA}")
    first = F.min_by(F.struct(*flight.columns), F.struct("source_file", "record_no")).alias("row")
    new = loaded.join(rejected, "source_file", "left_anti").groupBy("id").agg(first).select("row.*")
    return flight.unionByName(new.join(flight.select("id"), "id", "left_anti"))


def stream_flight_feed(spark: SparkSession, base: str) -> DataFrame:
    """The flight table after the feed stream loaded every file."""
    root = work_path(spark, "stream_flight_feed")
    flight = read_table(spark, base, "flight")
    run_to_end(start_feed_load(spark, stream_table(spark, base, "flight_feed"), flight,
                               read_table(spark, base, "aircraft"), root, f"{root}/ck"))
    return loaded_flights(spark, flight, root)


# The stream must end where one batch load of every file ends.
STREAM_FLIGHT_FEED_SQL = INGEST_FLIGHTS_SQL
