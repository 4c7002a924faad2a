"""SQL's quantified comparisons ``x op ALL (S)`` and ``x op ANY (S)``.

Each set S is summarised as (rows, non-NULL rows, min, max); the truth value then
follows SQL's three-valued rules, including the empty set and NULL members.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def summarise(value: Column, prefix: str = "s") -> list[Column]:
    """Aggregates that summarise a set for ``ge_all`` / ``gt_any`` and friends."""
    return [F.count(F.lit(1)).alias(f"{prefix}_rows"), F.count(value).alias(f"{prefix}_nonnull"),
            F.min(value).alias(f"{prefix}_min"), F.max(value).alias(f"{prefix}_max")]


def _parts(prefix):
    return (F.coalesce(F.col(f"{prefix}_rows"), F.lit(0)), F.coalesce(F.col(f"{prefix}_nonnull"), F.lit(0)),
            F.col(f"{prefix}_min"), F.col(f"{prefix}_max"))


def ge_all(x: Column, prefix: str = "s") -> Column:
    """``x >= ALL (S)``: true on empty S; false if x < max; NULL if x or a member is NULL; else true."""
    rows, nonnull, _, mx = _parts(prefix)
    return (F.when(rows == 0, F.lit(True))
            .when(x.isNull(), F.lit(None).cast("boolean"))
            .when((nonnull > 0) & (x < mx), F.lit(False))
            .when(nonnull < rows, F.lit(None).cast("boolean"))
            .otherwise(F.lit(True)))


def le_all(x: Column, prefix: str = "s") -> Column:
    """``x <= ALL (S)``."""
    rows, nonnull, mn, _ = _parts(prefix)
    return (F.when(rows == 0, F.lit(True))
            .when(x.isNull(), F.lit(None).cast("boolean"))
            .when((nonnull > 0) & (x > mn), F.lit(False))
            .when(nonnull < rows, F.lit(None).cast("boolean"))
            .otherwise(F.lit(True)))


def gt_any(x: Column, prefix: str = "s") -> Column:
    """``x > ANY (S)``: false on empty S; true if x > min; NULL if x or a member is NULL; else false."""
    rows, nonnull, mn, _ = _parts(prefix)
    return (F.when(rows == 0, F.lit(False))
            .when(x.isNull(), F.lit(None).cast("boolean"))
            .when((nonnull > 0) & (x > mn), F.lit(True))
            .when(nonnull < rows, F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))


def lt_any(x: Column, prefix: str = "s") -> Column:
    """``x < ANY (S)``."""
    rows, nonnull, _, mx = _parts(prefix)
    return (F.when(rows == 0, F.lit(False))
            .when(x.isNull(), F.lit(None).cast("boolean"))
            .when((nonnull > 0) & (x < mx), F.lit(True))
            .when(nonnull < rows, F.lit(None).cast("boolean"))
            .otherwise(F.lit(False)))
