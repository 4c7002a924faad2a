"""Connected components of a link table, as repeated joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from contrail.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node named in ``links`` (columns ``a``, ``b``); ``root`` is the
    smallest node of its component.

    Each round hangs every node's larger neighbours on its smallest one, then every node's
    smaller neighbours on the least of them, until only stars are left. That takes a number
    of rounds logarithmic in the component's size, even for long chains. Each round is
    stored, so that a lost executor costs one round at most.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        edges = stored(smaller.where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
