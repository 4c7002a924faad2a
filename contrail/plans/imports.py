"""Bookings from a file that names clients by e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..operators.changes import assign_ids
from ..session import materialise

#: Columns of a stored booking that a later record for the same client and date replaces.
REPLACED = ["total_cost", "channel", "insurance_amount"]


def find_clients(records: DataFrame, client: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records with ``client_id``, rejected records with ``reason``). The e-mail must be
    exactly that of one client. The records are stored with what was found, so that the two
    results share one look-up."""
    owners = client.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("id").alias("client_id"), F.count("*").alias("owners"))
    found = records.join(owners, "email", "left").withColumn("reason", (
        F.when(F.col("email").isNull(), "no e-mail").when(F.col("owners").isNull(), "unknown e-mail")
        .when(F.col("owners") > 1, "e-mail of several clients").when(F.col("booking_date").isNull(), "no booking date")))
    found = materialise(found, "found_clients")
    return (found.where(F.col("reason").isNull()).drop("reason", "owners", "email"),
            found.where(F.col("reason").isNotNull()).drop("client_id", "owners"))


def import_records(booking: DataFrame, records: DataFrame, client: DataFrame, order_col: str = "record_no") -> tuple[DataFrame, DataFrame]:
    """(next booking table, rejected records) after ``records``, one after the other.

    A record for a client and booking date that are stored already replaces the columns in
    ``REPLACED``, NULLs included; any other is inserted and gets the next id. So the first
    record of a client and date decides where the booking stands and what it keeps, and
    the last one what was replaced. Both come from one aggregate, and no client's records
    meet in one task. The same file again adds no row.
    """
    accepted, rejected = find_clients(records, client)
    key = ["client_id", "booking_date"]
    kept = [c for c in booking.columns if c not in ("id", *key, *REPLACED)]
    merged = accepted.groupBy(*key).agg(F.min(order_col).alias("_place"), F.min_by(F.struct(*kept), order_col).alias("_first"),
                                        F.max_by(F.struct(*REPLACED), order_col).alias("_last"))
    known = booking.join(merged.select(*key, "_last"), key, "left")
    known = known.withColumns({c: F.when(F.col("_last").isNotNull(), F.col("_last")[c]).otherwise(F.col(c)) for c in REPLACED})
    new = merged.join(booking.select(*key).distinct(), key, "left_anti")
    new = new.select("_place", *key, "_first.*", "_last.*")
    return known.select(booking.columns).unionByName(assign_ids(booking, new, ["_place"]).select(booking.columns)), rejected
