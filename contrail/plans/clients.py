"""The client table kept whole: backup and restore, and the move to a wider layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.changes import evolve_schema
from ..session import work_path
from ..sources.storage import export_schema, export_table, restore_table
from ..sources.tables import read_table

#: The first layout of the client table.
OLD_LAYOUT = ["id", "first_name", "last_name", "email", "password_hash"]


def restore_clients(spark: SparkSession, base: str) -> DataFrame:
    """The client table, restored from a backup that was just made: its schema alone, then
    its rows as tab-separated text."""
    client, out = read_table(spark, base, "client"), work_path(spark, "restore_clients")
    export_schema(client, f"{out}/schema")
    export_table(client, f"{out}/table")
    restore_table(spark, f"{out}/table").write.parquet(f"{out}/restored")
    return spark.read.parquet(f"{out}/restored")


RESTORE_CLIENTS_SQL = "SELECT * FROM client"


def upgrade_clients(old: DataFrame, new: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Rows of the old and of the new layout as one table of the new layout.

    Clients of the old layout count as registered on ``as_of`` and have no points yet; what
    else the old layout lacks is NULL. Values of the new layout stay, NULLs included."""
    defaults = {"registration_date": F.lit(as_of), "loyalty_points": F.lit(0)}
    lacking = [f for f in new.schema if f.name not in old.columns]
    added = {f.name: defaults.get(f.name, F.lit(None)).cast(f.dataType) for f in lacking}
    return evolve_schema(old, add=added).select(new.columns).unionByName(new)
