"""Ticket-issuing tasks, one per booking, and the queue's state under worker outcomes.

Outcomes are input data: the job computes the task states they lead to. Success
completes a task; a failure adds an attempt and makes the task Ready again after 5,
then 10 minutes; the third failure fails it. Outcomes after a task finished, for
unknown tasks, or delivered twice (same outcome id) change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import MICROS_PER_MINUTE, instant, seconds_between
from ..operators.ranking import top_k
from ..operators.sequences import hour_bucket, sequence_within
from ..sources.tables import read_table

READY, RUNNING, COMPLETED, FAILED = "Ready", "Running", "Completed", "Failed"
MAX_ATTEMPTS = 3
BACKOFF_MINUTES = 5
PAYLOAD = '{"action": "ISSUE_TICKET"}'


def tasks_for(bookings: DataFrame) -> DataFrame:
    """One Ready task per booking; ids divisible by 5 get priority 10, others 1."""
    t = F.col("booking_date")
    return bookings.select(F.col("id").alias("task_id"), F.lit(READY).alias("status"),
                           F.when(F.pmod("id", F.lit(5)) == 0, 10).otherwise(1).alias("priority"),
                           F.lit(0).alias("attempts"), t.alias("created_at"), t.alias("scheduled_at"),
                           t.alias("updated_at"), F.lit(PAYLOAD).alias("payload"))


def tasks_from_bookings(spark: SparkSession, base: str) -> DataFrame:
    """The initial task table: one Ready task per booking."""
    return tasks_for(read_table(spark, base, "booking"))


TASKS_FROM_BOOKINGS_SQL = """
SELECT id AS task_id, 'Ready' AS status, CASE WHEN id % 5 = 0 THEN 10 ELSE 1 END AS priority, 0 AS attempts,
       booking_date AS created_at, booking_date AS scheduled_at, booking_date AS updated_at,
       '{"action": "ISSUE_TICKET"}' AS payload FROM booking
"""


def backoff(attempts) -> F.Column:
    """Minutes until a retry after ``attempts`` failures: 5, 10, 20, ..."""
    return F.lit(BACKOFF_MINUTES) * F.pow(F.lit(2), attempts - 1)


def apply_outcomes(tasks: DataFrame, outcomes: DataFrame, order: F.Column | None = None,
                   bucket: F.Column | None = None) -> DataFrame:
    """Task states after applying outcomes per task in ``order`` (by default
    (reported_at, outcome_id)), starting from each task's current state.

    A task's history ends at its first success or its failure that makes three attempts,
    whichever comes first; later outcomes, and all outcomes of tasks already finished,
    are ignored. Only failures need numbering (attempts so far plus their position),
    which the bucketed sequence operator does without putting a task flooded with
    reports into one window partition; the rest are aggregates."""
    order = F.struct("reported_at", "outcome_id") if order is None else order
    bucket = hour_bucket("reported_at") if bucket is None else bucket
    active = tasks.where(~F.col("status").isin(COMPLETED, FAILED)).select("task_id", F.col("attempts").alias("_before"))
    # Copies of an outcome share its task, so removing them after the join on task_id
    # reuses that join's partitioning instead of shuffling by outcome id.
    o = (outcomes.join(active, "task_id").dropDuplicates(["task_id", "outcome_id"])
         .select("task_id", "outcome_id", "reported_at", "succeeded", "_before", order.alias("key"), bucket.alias("_b")))
    fails = sequence_within(o.where(~F.col("succeeded")), ["task_id"], [F.col("key")], F.col("_b"), "_n")
    fails = fails.withColumn("failures", F.col("_n") + F.col("_before")).drop("_n")
    events = fails.unionByName(o.where(F.col("succeeded")).withColumn("failures", F.lit(None).cast("long")))
    ends = (fails.where(F.col("failures") == MAX_ATTEMPTS).select("task_id", "key")
            .unionByName(o.where(F.col("succeeded")).select("task_id", "key"))
            .groupBy("task_id").agg(F.min("key").alias("end_key")))
    applied = (events.join(ends, "task_id", "left")
               .where(F.col("end_key").isNull() | (F.col("key") <= F.col("end_key"))))
    retry = (~F.col("succeeded")) & (F.col("failures") < MAX_ATTEMPTS)
    state = applied.groupBy("task_id").agg(
        F.max_by(F.struct("succeeded", "reported_at"), F.col("key")).alias("last"),
        F.max("failures").alias("failures"),
        F.max_by(F.struct("reported_at", "failures"), F.when(retry, F.col("key"))).alias("retry"))
    joined = tasks.join(state, "task_id", "left")
    last, again = F.col("last"), F.col("retry")
    attempts = F.coalesce(F.col("failures"), F.col("attempts"))
    status = (F.when(last.isNull(), F.col("status"))
              .when(last["succeeded"], F.lit(COMPLETED))
              .when(attempts >= MAX_ATTEMPTS, F.lit(FAILED))
              .otherwise(F.lit(READY)))
    due = F.when(again.isNotNull(), F.timestamp_micros(
        F.unix_micros(again["reported_at"]) + (backoff(again["failures"]) * MICROS_PER_MINUTE).cast("long")))
    extra = [c for c in tasks.columns if c not in ("task_id", "status", "attempts", "scheduled_at", "updated_at")]
    cols = ["task_id", status.alias("status"), *extra, attempts.cast("int").alias("attempts"),
            F.coalesce(due, F.col("scheduled_at")).alias("scheduled_at"),
            F.coalesce(last["reported_at"], F.col("updated_at")).alias("updated_at")]
    return joined.select(*cols)


def task_final_state(spark: SparkSession, base: str) -> DataFrame:
    """Every task's state after applying all worker outcomes."""
    start = tasks_for(read_table(spark, base, "booking")).drop("payload")
    return apply_outcomes(start, read_table(spark, base, "task_outcome")).select(
        "task_id", "status", "priority", "attempts", "created_at", "scheduled_at", "updated_at")


def claim(tasks: DataFrame, as_of: str, n: int, worker: str) -> tuple[DataFrame, DataFrame]:
    """Claim the first ``n`` due Ready tasks (priority desc, due time, id). Returns
    (claimed tasks with rank, task table with them marked Running)."""
    now = instant(as_of)
    due = tasks.where((F.col("status") == READY) & (F.col("scheduled_at") <= now))
    picked = top_k(due, [F.col("priority").desc(), F.col("scheduled_at"), F.col("task_id")], n).select(
        "rank_no", "task_id", "priority", "scheduled_at", F.lit(worker).alias("worker_id"))
    marks = picked.select("task_id", F.lit(True).alias("_claimed"))
    table = (tasks.join(F.broadcast(marks), "task_id", "left")
             .withColumn("status", F.when(F.col("_claimed"), F.lit(RUNNING)).otherwise(F.col("status")))
             .withColumn("updated_at", F.when(F.col("_claimed"), now).otherwise(F.col("updated_at")))
             .withColumn("worker_id", F.when(F.col("_claimed"), F.lit(worker)))
             .drop("_claimed"))
    return picked, table


def tasks_claim(spark: SparkSession, base: str, as_of: str = "2025-12-31T00:00:00Z", n: int = 100,
                worker: str = "worker-9") -> DataFrame:
    """The next due Ready tasks claimed by a worker, ranked."""
    return claim(task_final_state(spark, base), as_of, n, worker)[0]


def tasks_lag(spark: SparkSession, base: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Creation time and age in seconds of the oldest Ready task."""
    oldest = (task_final_state(spark, base).where(F.col("status") == READY)
              .agg(F.min("created_at").alias("oldest_created_at")))
    return oldest.select("oldest_created_at", seconds_between(instant(as_of), "oldest_created_at").alias("lag_seconds"))


def tasks_throughput(spark: SparkSession, base: str, as_of: str = "2025-06-01T12:00:00Z", seconds: int = 1) -> DataFrame:
    """Tasks finished (Completed or Failed) with updated_at in (as_of - seconds, as_of]."""
    end = instant(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(seconds * 1_000_000))
    t = task_final_state(spark, base)
    return t.agg(F.count_if(F.col("status").isin(COMPLETED, FAILED) & (F.col("updated_at") > start)
                            & (F.col("updated_at") <= end)).alias("finished"))


def tasks_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per priority: completed tasks and mean seconds from creation to completion."""
    done = task_final_state(spark, base).where(F.col("status") == COMPLETED)
    return done.groupBy("priority").agg(F.count(F.lit(1)).alias("completed"),
                                        F.avg(seconds_between("updated_at", "created_at")).alias("avg_seconds"))


QUERIES = ["tasks_from_bookings", "task_final_state", "tasks_claim", "tasks_lag", "tasks_throughput", "tasks_latency"]


_TASK_FINAL_STATE_CTE = """
t AS (SELECT id AS task_id, CASE WHEN id % 5 = 0 THEN 10 ELSE 1 END AS priority, booking_date AS created_at FROM booking),
o AS (SELECT DISTINCT outcome_id, task_id, reported_at, succeeded FROM task_outcome WHERE task_id IN (SELECT task_id FROM t)),
f AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY reported_at, outcome_id) AS n FROM o WHERE NOT succeeded),
e AS (SELECT task_id, outcome_id, reported_at, succeeded, n AS failures FROM f
      UNION ALL SELECT task_id, outcome_id, reported_at, succeeded, NULL FROM o WHERE succeeded),
ends AS (SELECT task_id, min((reported_at, outcome_id)) AS end_key FROM (
           SELECT task_id, reported_at, outcome_id FROM f WHERE n = 3
           UNION ALL SELECT task_id, reported_at, outcome_id FROM o WHERE succeeded) GROUP BY task_id),
a AS (SELECT e.* FROM e LEFT JOIN ends USING (task_id) WHERE end_key IS NULL OR (e.reported_at, e.outcome_id) <= end_key),
s AS (SELECT task_id, arg_max(succeeded, (reported_at, outcome_id)) AS last_ok, max(reported_at) AS last_at,
             max(failures) AS failures,
             arg_max(reported_at, CASE WHEN NOT succeeded AND failures < 3 THEN (reported_at, outcome_id) END) AS retry_at,
             arg_max(failures, CASE WHEN NOT succeeded AND failures < 3 THEN (reported_at, outcome_id) END) AS retry_n
      FROM a GROUP BY task_id),
final AS (
  SELECT t.task_id,
         CASE WHEN s.task_id IS NULL THEN 'Ready' WHEN s.last_ok THEN 'Completed' WHEN s.failures >= 3 THEN 'Failed'
              ELSE 'Ready' END AS status,
         t.priority, CAST(coalesce(s.failures, 0) AS INTEGER) AS attempts, t.created_at,
         coalesce(s.retry_at + to_minutes(CAST(5 * pow(2, s.retry_n - 1) AS BIGINT)), t.created_at) AS scheduled_at,
         coalesce(s.last_at, t.created_at) AS updated_at
  FROM t LEFT JOIN s USING (task_id))
"""

TASK_FINAL_STATE_SQL = f"WITH {_TASK_FINAL_STATE_CTE} SELECT * FROM final"

TASKS_CLAIM_SQL = f"""WITH {_TASK_FINAL_STATE_CTE}
SELECT CAST(row_number() OVER (ORDER BY priority DESC, scheduled_at, task_id) AS INTEGER) AS rank_no, task_id, priority,
       scheduled_at, 'worker-9' AS worker_id
FROM final WHERE status = 'Ready' AND scheduled_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
ORDER BY priority DESC, scheduled_at, task_id LIMIT 100
"""

TASKS_LAG_SQL = f"""WITH {_TASK_FINAL_STATE_CTE}
SELECT min(created_at) AS oldest_created_at,
       (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(min(created_at))) / 1e6 AS lag_seconds
FROM final WHERE status = 'Ready'
"""

TASKS_THROUGHPUT_SQL = f"""WITH {_TASK_FINAL_STATE_CTE}
SELECT count(*) AS finished FROM final WHERE status IN ('Completed', 'Failed')
  AND updated_at > TIMESTAMPTZ '2025-06-01 11:59:59+00' AND updated_at <= TIMESTAMPTZ '2025-06-01 12:00:00+00'
"""

TASKS_LATENCY_SQL = f"""WITH {_TASK_FINAL_STATE_CTE}
SELECT priority, count(*) AS completed, avg((epoch_us(updated_at) - epoch_us(created_at)) / 1e6) AS avg_seconds
FROM final WHERE status = 'Completed' GROUP BY priority
"""
