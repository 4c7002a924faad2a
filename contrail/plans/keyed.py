"""Keyed-record patterns over the event log: latest write per compound key, a
leaderboard, bounded list heads, records folded from fields, expiry and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.ranking import top_k
from ..operators.sequences import hour_bucket_ntz, join_null_safe, sequence_within
from ..sources.tables import read_table


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key (a wide row's latest write)."""
    pick = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def wide_row_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest (ts, then event id) write per (user, event type), in clustering order. A
    repeated event id at the same instant resolves to the larger value."""
    e = read_table(spark, base, "events")
    return latest_per_key(e, ["user_id", "event_type"], ["ts", "event_id", "value"], ["ts", "value"]).sortWithinPartitions(
        "user_id", "event_type")


WIDE_ROW_LATEST_SQL = """
SELECT user_id, event_type, max(ts) AS ts,
       arg_max_null(value, (coalesce(ts, TIMESTAMP '0001-01-01'), event_id, value)) AS value
FROM events GROUP BY user_id, event_type
"""


def kv_leaderboard(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top ``k`` users by total event value; users without values score NULL, last."""
    scores = read_table(spark, base, "events").groupBy("user_id").agg(F.sum("value").alias("score"))
    return top_k(scores, [F.col("score").desc_nulls_last(), F.col("user_id")], k).select("rank_no", "user_id", "score")


KV_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, user_id) AS INTEGER) AS rank_no, user_id, score
FROM (SELECT user_id, sum(value) AS score FROM events GROUP BY user_id) ORDER BY score DESC NULLS LAST, user_id LIMIT 3
"""


def take_oldest(items: DataFrame, key: str, order: list[str], item: str, n: int, bucket) -> DataFrame:
    """Per list, the first ``n`` items in order and the count of the rest. Positions
    come from the bucketed sequence, so only the ``n`` heads are ever collected."""
    seq = sequence_within(items.select(key, item, *[c for c in order if c != item]), [key],
                          [F.col(c) for c in order], bucket)
    heads = (seq.where(F.col("seq") <= n).groupBy(key)
             .agg(F.array_sort(F.collect_list(F.struct("seq", item))).alias("_h")))
    sizes = items.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (join_null_safe(sizes, heads, [key]).select(key, F.transform("_h", lambda x: x[item]).alias("taken"),
                                          F.greatest(F.col("_n") - n, F.lit(0)).alias("rest")))


def kv_take_oldest(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per user's event list ordered by (ts, event id): the ``n`` oldest ids and the rest."""
    e = read_table(spark, base, "events")
    return take_oldest(e, "user_id", ["ts", "event_id"], "event_id", n, hour_bucket_ntz("ts"))


KV_TAKE_OLDEST_SQL = """
SELECT user_id, list(event_id ORDER BY ts NULLS FIRST, event_id) FILTER (WHERE rn <= 3) AS taken, CAST(greatest(count(*) - 3, 0) AS BIGINT) AS rest
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id) AS rn FROM events)
GROUP BY user_id
"""


def kv_records(entries: DataFrame, key: str = "key", field: str = "field", value: str = "value",
               order: str = "seq") -> DataFrame:
    """Fold (key, field, value) writes into one map per key; the last write of a field wins."""
    latest = latest_per_key(entries, [key, field], [order], [value])
    return latest.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(field, value))).alias("record"))


def kv_expire(records: DataFrame, as_of, expires_col: str = "expires_at") -> DataFrame:
    """Drop records expired at ``as_of``; records without an expiry stay."""
    return records.where(F.col(expires_col).isNull() | (F.col(expires_col) > as_of))


def live_user_records(spark: SparkSession, base: str, hours: int = 12) -> DataFrame:
    """One record of fields per user from the event log, without the expired ones.

    An event writes its value to the field named by its type; the latest write stands. A
    record expires as a whole ``hours`` after its latest write, judged at the latest event
    of all. Events without a user, type or time write nothing."""
    writes = read_table(spark, base, "events").where("user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL")
    latest = latest_per_key(writes, ["user_id", "event_type"], ["ts", "event_id", "value"], ["ts", "value"])
    records = latest.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("event_type").alias("field"), "value"))).alias("fields"),
        (F.max("ts") + F.make_dt_interval(hours=F.lit(hours))).alias("expires_at"))
    return kv_expire(records, writes.select(F.max("ts")).scalar())


LIVE_USER_RECORDS_SQL = """
WITH w AS (SELECT * FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL),
latest AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC, event_id DESC, value DESC NULLS LAST) = 1)
SELECT user_id, list({'field': event_type, 'value': value} ORDER BY event_type) AS fields, max(ts) + INTERVAL 12 HOUR AS expires_at
FROM latest GROUP BY user_id HAVING max(ts) + INTERVAL 12 HOUR > (SELECT max(ts) FROM w)
"""


def kv_transfer(balances: DataFrame, transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next balances, refused transfers) after (src, dst, amount) ``transfers``.

    ``balances`` holds one row (member, balance) for each member; a NULL balance is 0, and
    one may fall below zero. A transfer whose source or target is no member moves nothing
    and is returned as refused. Transfers are summed for each pair of members first, so a
    member with very many of them is no burden to the joins."""
    pairs = transfers.groupBy("src", "dst").agg(F.sum("amount").alias("amount"))
    known = balances.select("member", F.lit(True).alias("known"))
    for end in ("src", "dst"):
        pairs = pairs.join(known.select(F.col("member").alias(end), F.col("known").alias(f"{end}_known")), end, "left")
    possible = F.col("src_known").isNotNull() & F.col("dst_known").isNotNull()
    moves = pairs.where(possible).select(F.inline(F.array(F.struct(F.col("src").alias("member"), (-F.col("amount")).alias("delta")),
                                                          F.struct(F.col("dst").alias("member"), F.col("amount").alias("delta")))))
    net = moves.groupBy("member").agg(F.sum("delta").alias("delta"))
    after = balances.join(net, "member", "left").select("member", (F.coalesce("balance", F.lit(0)) + F.coalesce("delta", F.lit(0))).alias("balance"))
    t, p = transfers.alias("t"), pairs.where(~possible).select("src", "dst").alias("p")
    return after, t.join(p, F.col("t.src").eqNullSafe(F.col("p.src")) & F.col("t.dst").eqNullSafe(F.col("p.dst")), "left_semi")


def transfer_job(balances: DataFrame, transfers: DataFrame, out: str) -> DataFrame:
    """Store the balances after ``transfers`` in ``out/balances`` and the refused transfers
    in ``out/refused``; returns the stored balances. A changed total fails the job."""
    spark, (after, refused) = balances.sparkSession, kv_transfer(balances, transfers)
    after.write.parquet(f"{out}/balances")
    refused.write.parquet(f"{out}/refused")
    stored = spark.read.parquet(f"{out}/balances")
    total = F.coalesce(F.sum(F.col("balance").cast("decimal(38,2)")), F.lit(0)).alias("total")
    before, now = balances.select(total).first().total, stored.select(total).first().total
    if before != now:
        raise RuntimeError(f"transfers changed the total from {before} to {now}; {out} must not be used")
    return stored


QUERIES = ["wide_row_latest", "kv_leaderboard", "kv_take_oldest", "live_user_records"]
