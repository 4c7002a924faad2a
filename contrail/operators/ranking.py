"""Top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows by ``order`` (which should end in a unique column), numbered
    1..k. Spark plans ``orderBy().limit()`` as a distributed take-ordered: each task keeps
    its own k best and only those reach the final merge."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
