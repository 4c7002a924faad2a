"""Document-store operations as DataFrame transforms: find with projection, update the
first match, increment, create-only and replacing writes, exact and range terms, and
typed graph links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def doc_find(docs: DataFrame, predicate: Column, include: list[str] | None = None,
             exclude: list[str] | None = None) -> DataFrame:
    """Matching documents with only ``include`` fields, or without ``exclude`` fields."""
    out = docs.where(predicate)
    if include:
        out = out.select(*include)
    return out.drop(*(exclude or []))


def doc_update_one(docs: DataFrame, predicate: Column, assignments: dict[str, Column], id_col: str = "_id") -> DataFrame:
    """Set fields on the first matching document (lowest id) only."""
    first = docs.where(predicate).select(F.min(id_col)).scalar()
    hit = F.coalesce(predicate & (F.col(id_col) == first), F.lit(False))
    return docs.withColumns({c: F.when(hit, v).otherwise(F.col(c) if c in docs.columns else F.lit(None))
                             for c, v in assignments.items()})


def doc_increment(docs: DataFrame, predicate: Column, field: str, by) -> DataFrame:
    """Increment ``field`` on every match; a missing value starts at 0."""
    current = F.col(field) if field in docs.columns else F.lit(None)
    return docs.withColumn(field, F.when(F.coalesce(predicate, F.lit(False)), F.coalesce(current, F.lit(0)) + by)
                           .otherwise(current))


def apply_actions(docs: DataFrame, actions: DataFrame, order: list[str], id_col: str = "_id") -> tuple[DataFrame, DataFrame]:
    """(documents, conflicts) after create and index ``actions``, applied in ``order``.

    ``actions`` has the columns of ``docs``, ``action`` and those of ``order``, which must
    tell the actions of one id apart. An index action inserts a document or replaces it
    whole. A create action inserts a new id; if the id is taken, by a stored document or an
    earlier action, it changes nothing and is returned as a conflict. Aggregates find the
    first action and the last index action of each id, so no id's actions are gathered. The
    first action's document counts only where no index action follows, so it is sought among
    the others, and no document is carried along twice.
    """
    place, row = F.struct(*order), F.struct(*[c for c in docs.columns if c != id_col])
    indexed = F.col("action").eqNullSafe("index")
    net = actions.groupBy(id_col).agg(F.min(place).alias("_first"), F.max(F.when(indexed, 1)).alias("_indexed"),
                                      F.max_by(row, F.when(indexed, place)).alias("_last_row"), F.min_by(row, F.when(~indexed, place)).alias("_first_row"))
    stored = docs.select(id_col, row.alias("_stored_row"), F.lit(True).alias("_stored"))
    merged = stored.join(net, id_col, "full_outer").select(id_col, (
        F.when(F.col("_indexed") == 1, F.col("_last_row")).when(F.col("_stored"), F.col("_stored_row")).otherwise(F.col("_first_row"))).alias("_row"))
    creates = actions.where("action = 'create'").join(net.select(id_col, "_first"), id_col).join(stored.select(id_col, "_stored"), id_col, "left")
    conflicts = creates.where(F.col("_stored").isNotNull() | (place > F.col("_first"))).select(actions.columns)
    return merged.select(id_col, "_row.*").select(docs.columns), conflicts


def doc_put(docs: DataFrame, batch: DataFrame, id_col: str = "_id", create_only: bool = False,
            order: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write a batch of documents by id, all as create or all as index actions. Returns
    (documents, conflicts); see ``apply_actions``. Without ``order``, each id must occur
    only once in the batch."""
    actions = batch.withColumn("action", F.lit("create" if create_only else "index"))
    table, conflicts = apply_actions(docs, actions, order or [id_col], id_col)
    return table, conflicts.drop("action")


def search_term(docs: DataFrame, field: str, value) -> DataFrame:
    """Exact, unanalysed match of a keyword field."""
    return docs.where(F.col(field) == F.lit(value))


def search_range(docs: DataFrame, field: str, gte=None, lte=None) -> DataFrame:
    """Inclusive numeric range; an open side is unbounded."""
    cond = F.lit(True)
    if gte is not None:
        cond = cond & (F.col(field) >= gte)
    if lte is not None:
        cond = cond & (F.col(field) <= lte)
    return docs.where(cond)


def graph_link(vertices: DataFrame, pairs: DataFrame, match_prop: str, edge_type: str,
               properties: list[str] = ()) -> DataFrame:
    """Typed edges between vertices found by a property: ``pairs`` holds (src_value,
    dst_value, properties...); both ends resolve through joins to vertex ids."""
    ids = vertices.select(F.col(match_prop).alias("_v"), F.col("vertex_id"))
    src = pairs.join(ids.withColumnRenamed("_v", "src_value").withColumnRenamed("vertex_id", "src"), "src_value")
    both = src.join(ids.withColumnRenamed("_v", "dst_value").withColumnRenamed("vertex_id", "dst"), "dst_value")
    return both.select("src", "dst", F.lit(edge_type).alias("edge_type"), *properties)
