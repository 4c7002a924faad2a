"""Ordered computations within a key that stay balanced when one key is hot.

A window partitioned by the key alone puts a whole key into one task, and adaptive
execution does not split windows. These operators cut each key into ordered buckets
(by default one per hour of an instant column), run the window inside each
(key, bucket) and add per-bucket offsets computed on the small bucket-level
aggregate. Row-to-row lookups (previous row, next row, the rows before) become
equi-joins on (key, position), which spread evenly whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.columns import MICROS_PER_HOUR, bucket_of, epoch_micros_ntz


def hour_bucket(ts: str) -> Column:
    """Hour index of an instant (``timestamp``), a bucket that follows time order."""
    return bucket_of(ts, MICROS_PER_HOUR)


def hour_bucket_ntz(ts: str) -> Column:
    """Hour index of a zone-free ``timestamp_ntz``, independent of the session zone."""
    m = epoch_micros_ntz(ts)
    return ((m - F.pmod(m, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")


def _cols(names):
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _with_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_key``, the key columns wrapped in a struct. A struct is never NULL and its
    NULL fields compare equal, so a plain equi-join on ``_key`` matches NULL keys and
    can reuse a partitioning on ``_key`` instead of shuffling the rows again. Buckets
    are wrapped the same way, since a NULL order value gives a NULL bucket."""
    return df.withColumn("_key", F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0))


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL, keeping one copy of the key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column,
                    seq_col: str = "seq") -> DataFrame:
    """Add ``seq_col``: the 1-based position of each row within its ``keys`` group.

    ``order`` must be a total order (end it with a unique column) and ``bucket`` must
    be non-decreasing along ``order`` inside a key (for instance the hour of the
    leading timestamp). ``keys`` may be empty for one global numbering.
    """
    b = _with_key(df, list(keys)).withColumn("_bucket", F.struct(bucket.alias("b")))
    local_w = Window.partitionBy("_key", "_bucket").orderBy(*_cols(order))
    b = b.withColumn("_local", F.row_number().over(local_w))
    sizes = b.groupBy("_key", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    return (b.join(offsets, ["_key", "_bucket"])
            .withColumn(seq_col, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_key", "_bucket", "_local", "_offset"))


def running_sum_within(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                       bucket: Column, out_col: str = "running_total") -> DataFrame:
    """Running sum of ``value`` in ``order_col`` order per key; rows with equal
    ``order_col`` are peers and share one total (SQL's default RANGE frame).

    ``bucket`` must be a function of ``order_col`` alone so that peers share a bucket.
    """
    b = _with_key(df, list(keys)).withColumn("_bucket", F.struct(bucket.alias("b")))
    local_w = (Window.partitionBy("_key", "_bucket").orderBy(order_col)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_local", F.sum(value).over(local_w))
    totals = b.groupBy("_key", "_bucket").agg(F.sum(value).alias("_t"))
    prior = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(prior), F.lit(0))).drop("_t")
    return (b.join(offsets, ["_key", "_bucket"])
            .withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_key", "_bucket", "_local", "_offset"))


def shifted(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], steps: int,
            seq_col: str = "seq", prefix: str = "prev") -> DataFrame:
    """Attach the values of the row ``steps`` positions earlier in the same key
    (a later row when ``steps`` is negative) as ``{prefix}_{col}``; NULL when absent."""
    keyed = _with_key(df, list(keys))
    other = keyed.select("_key", (F.col(seq_col) + F.lit(steps)).alias(seq_col),
                         *[F.col(c).alias(f"{prefix}_{c}") for c in value_cols])
    return keyed.join(other, ["_key", seq_col], "left").drop("_key")


def trailing_mean(df: DataFrame, keys: Sequence[str], value: str, rows: int,
                  seq_col: str = "seq", out_col: str = "moving_avg") -> DataFrame:
    """Mean of ``value`` over this row and up to ``rows - 1`` rows before it, as a
    (sum, count) pair; each row contributes to itself and the next ``rows - 1``."""
    keyed = _with_key(df, list(keys))
    spread = (keyed.select("_key", seq_col, value)
              .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
              .withColumn("_target", F.col(seq_col) + F.col("_k")))
    sums = (spread.groupBy("_key", F.col("_target").alias(seq_col))
            .agg(F.sum(value).alias(f"{out_col}_sum"), F.count(value).alias(f"{out_col}_n")))
    return keyed.join(sums, ["_key", seq_col], "left").drop("_key")


def global_sequence(df: DataFrame, order: Sequence, coarse: Column, fine: Column, seq_col: str = "seq") -> DataFrame:
    """1..n over the whole frame in ``order`` without any window over all rows.

    ``coarse`` (for instance a date) must be non-decreasing along ``order`` and have few
    distinct values; ``fine`` splits each coarse group into ordered blocks. Rows are
    numbered within (coarse, fine), blocks within their coarse group, and only the
    per-coarse-value totals (one row per distinct value) meet in a single window."""
    b = df.withColumn("_coarse", F.struct(coarse.alias("c")))
    within = sequence_within(b, ["_coarse"], order, fine, "_in_group")
    totals = b.groupBy("_coarse").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_group_offset", F.coalesce(F.sum("_n").over(prior), F.lit(0))).drop("_n")
    return (within.join(offsets, ["_coarse"])
            .withColumn(seq_col, (F.col("_in_group") + F.col("_group_offset")).cast("long"))
            .drop("_coarse", "_in_group", "_group_offset"))


def lags_within(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column, value: str,
                lags: int, prefix: str = "lag") -> DataFrame:
    """Add ``{prefix}_1`` .. ``{prefix}_{lags}``: the ``value`` of the rows 1..lags
    before each row in ``order`` within its key (NULL where there is none).

    Lags come from the window inside each (key, bucket); a row near the start of its
    bucket reads the carry, the last ``lags`` values of the preceding buckets, taken
    from the small bucket-level frame. Only one shuffle moves the rows themselves."""
    b = _with_key(df, list(keys)).withColumn("_bucket", F.struct(bucket.alias("b")))
    w = Window.partitionBy("_key", "_bucket").orderBy(*_cols(order))
    b = b.withColumns({"_local": F.row_number().over(w),
                       "_size": F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing)),
                       **{f"_in_{i}": F.lag(value, i).over(w) for i in range(1, lags + 1)}})
    tails = (b.where(F.col("_local") > F.col("_size") - lags).groupBy("_key", "_bucket")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("_local", value))), lambda x: x[value]).alias("_tail")))
    by_bucket = Window.partitionBy("_key").orderBy("_bucket")
    earlier = [F.coalesce(F.lag("_tail", i).over(by_bucket), F.array().cast(tails.schema["_tail"].dataType))
               for i in range(lags, 0, -1)]
    carry = tails.select("_key", "_bucket", F.concat(*earlier).alias("_carry"))
    out = b.join(carry, ["_key", "_bucket"])
    for i in range(1, lags + 1):
        back = F.size("_carry") - (F.lit(i) - F.col("_local"))
        from_carry = F.when(back >= 1, F.element_at("_carry", back.cast("int")))
        out = out.withColumn(f"{prefix}_{i}", F.when(F.col("_local") > i, F.col(f"_in_{i}")).otherwise(from_carry))
    return out.drop("_key", "_bucket", "_local", "_size", "_carry", *[f"_in_{i}" for i in range(1, lags + 1)])
