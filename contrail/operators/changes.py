"""Table changes as batch transforms: the current table and a batch go in, the next
table comes out. Nothing is updated in place; callers write the result to a new path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from .numbering import numbered


def first_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order``, chosen with a partial aggregate
    (``min_by`` / ``max_by``) so hot keys are combined map-side."""
    key, order = list(key), list(order)
    rest = [c for c in rows.columns if c not in key]
    pick = F.max_by if last else F.min_by
    chosen = rows.groupBy(*key).agg(pick(F.struct(*rest), F.struct(*order)).alias("_row"))
    return chosen.select(*key, "_row.*").select(*rows.columns)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str] | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Insert rows whose key is not in ``target``; within the batch the first by ``order``
    wins. Returns (next table, inserted rows)."""
    key = list(key)
    batch = first_per_key(rows, key, order) if order else rows.dropDuplicates(key)
    batch = batch.select(*target.columns)
    new = batch.join(target.select(*key), key, "left_anti")
    return target.unionByName(new), new


def upsert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str], update_cols: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """Insert new keys; on a match overwrite only ``update_cols`` (NULLs included). The last
    row of a key in ``order`` wins. A match flag, not ``coalesce``, decides the values."""
    key = list(key)
    latest = first_per_key(rows.select(*target.columns, *[c for c in order if c not in target.columns]),
                           key, order, last=True)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = latest.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, key, "full_outer")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` holds; a NULL predicate leaves the row as it is.
    Every assignment reads the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Split into (remaining, removed); rows with a NULL predicate stay. The removed
    side filters on the bare predicate (``where`` already drops NULL outcomes), so the
    filter reaches the Parquet scan."""
    return df.where(~F.coalesce(predicate, F.lit(False))), df.where(predicate)


def audit_row(affected: DataFrame, operation: str, table: str, actor: str, at: Column) -> DataFrame:
    """One audit row for a statement: operation, table, actor, time and affected-row
    count. A global aggregate always yields one row, so an empty change is still logged."""
    return affected.agg(F.count(F.lit(1)).alias("affected_rows")).select(
        F.lit(operation).alias("operation"), F.lit(table).alias("table_name"),
        F.lit(actor).alias("actor"), at.alias("logged_at"), "affected_rows")


def insert_rows(target: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append ``rows``; target columns they omit take ``defaults`` (else NULL)."""
    defaults = defaults or {}
    fill = {c: defaults.get(c, F.lit(None)).cast(target.schema[c].dataType)
            for c in target.columns if c not in rows.columns}
    return target.unionByName(rows.withColumns(fill).select(*target.columns))


def assign_ids(target: DataFrame, rows: DataFrame, order: list, id_col: str = "id") -> DataFrame:
    """Give new rows the ids after the current largest one, without gaps, in ``order``. The
    rows are stored in order first (see ``numbered``), so no task sees all of them."""
    top = target.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    placed = numbered(rows, order, number="_n")
    return placed.withColumn(id_col, top + F.col("_n")).drop("_n")


def resolve_keys(rows: DataFrame, dim: DataFrame, natural_key: str, key_col: str,
                 out_col: str | None = None) -> DataFrame:
    """Look up a surrogate key by a natural key (e-mail, passport, status name). An
    ambiguous natural key (two dimension rows) fails the job when computed."""
    out_col = out_col or key_col
    lookup = dim.groupBy(natural_key).agg(F.count(F.lit(1)).alias("_n"), F.min(key_col).alias("_key"))
    joined = rows.join(lookup, natural_key, "left")
    value = F.when(F.col("_n") > 1, F.raise_error(
        F.concat(F.lit(f"ambiguous {natural_key}: "), F.col(natural_key).cast("string")))).otherwise(F.col("_key"))
    return joined.withColumn(out_col, value.cast(dim.schema[key_col].dataType)).drop("_n", "_key")


def evolve_schema(df: DataFrame, add: dict[str, Column] | None = None, retype: dict[str, str] | None = None,
                  require: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Schema change as a transform: add columns with defaults, change types, require
    non-NULL values (a NULL fails the job when computed) and drop columns."""
    out = df.withColumns(add or {})
    for c, t in (retype or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    for c in require or []:
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}")))
                             .otherwise(F.col(c)).cast(out.schema[c].dataType))
    return out.drop(*(drop or []))


def update_by_subquery(df: DataFrame, other: DataFrame, on: list[str], assignments: dict[str, Column],
                       matched: bool = True) -> DataFrame:
    """``UPDATE ... WHERE key [NOT] IN (subquery)``: set columns on rows whose key occurs
    (or, with ``matched=False``, does not occur) in ``other``. ``other`` is reduced to
    its distinct keys first, so the update never multiplies rows."""
    keys = other.select(*on).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(keys, on, "left")
    hit = F.col("_hit").isNotNull() if matched else F.col("_hit").isNull()
    return update_where(joined, hit, assignments).drop("_hit").select(*df.columns)
