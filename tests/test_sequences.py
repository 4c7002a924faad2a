"""The bucketed ordered operators against plain windows on rows with a hot key, tied
timestamps, NULL keys and one-row groups."""

import random

from pyspark.sql import Window, functions as F

from contrail.operators.quantified import ge_all, gt_any, summarise
from contrail.operators.sequences import (global_sequence, running_sum_within, sequence_within, shifted,
                                          trailing_mean)


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.choice([None, 2, 3, 4, 5, 6, 7])
        out.append((i, key, rnd.randrange(0, 50), rnd.randrange(-100, 1000)))
    out.append((n, 99, 7, 1))
    return out


def _frame(spark):
    return spark.createDataFrame(_rows(), "id long, k long, t long, v long")


def test_positions_and_neighbours_match_windows(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: (r.seq, r.prev, r.nxt, r.avg3) for r in df.select(
        "id", F.row_number().over(w).alias("seq"), F.lag("v").over(w).alias("prev"), F.lead("v").over(w).alias("nxt"),
        F.avg("v").over(w.rowsBetween(-2, 0)).alias("avg3")).collect()}
    for width in (1, 7, 1000):
        seq = sequence_within(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / F.lit(width)))
        out = trailing_mean(shifted(shifted(seq, ["k"], ["v"], 1), ["k"], ["v"], -1, prefix="next"), ["k"], "v", 3)
        got = {r.id: (r.seq, r.prev_v, r.next_v, r.moving_avg_sum / r.moving_avg_n) for r in out.collect()}
        assert got.keys() == want.keys()
        for i, (s, p, n, a) in want.items():
            g = got[i]
            assert (g[0], g[1], g[2]) == (s, p, n) and abs(g[3] - a) < 1e-9


def test_running_sum_shares_totals_between_peers(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = {r.id: r.s for r in df.select("id", F.sum("v").over(w).alias("s")).collect()}
    got = {r.id: r.running_total for r in running_sum_within(df, ["k"], "t", "v", F.floor(F.col("t") / 5)).collect()}
    assert got == want


def test_global_sequence_numbers_every_row_once(spark):
    df = _frame(spark)
    want = {r.id: r.seq for r in df.select("id", F.row_number().over(Window.orderBy("t", "id")).alias("seq")).collect()}
    got = {r.id: r.seq for r in global_sequence(df, [F.col("t"), F.col("id")], F.col("t"),
                                                 F.floor(F.col("id") / 64)).collect()}
    assert got == want


def test_quantified_rules_follow_sql(spark):
    # Each case: x, members of S, expected (x >= ALL S, x > ANY S)
    cases = [(5, [], True, False), (5, [1, 9], False, True), (5, [1, None], None, True), (5, [7, None], False, None),
             (None, [1], None, None), (None, [], True, False), (5, [5], True, False), (5, [None], None, None)]
    rows = [(i, m) for i, (_, s, _, _) in enumerate(cases) for m in s]
    members = spark.createDataFrame(rows, "case long, m long")
    summary = members.groupBy("case").agg(*summarise(F.col("m")))
    xs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "case long, x long")
    got = {r.case: (r.ge, r.gt) for r in xs.join(summary, "case", "left").select(
        "case", ge_all(F.col("x")).alias("ge"), gt_any(F.col("x")).alias("gt")).collect()}
    assert got == {i: (c[2], c[3]) for i, c in enumerate(cases)}


def test_lags_within_match_window_lags(spark):
    df = _frame(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: (r.l1, r.l2, r.l3) for r in df.select("id", F.lag("v", 1).over(w).alias("l1"),
                                                         F.lag("v", 2).over(w).alias("l2"),
                                                         F.lag("v", 3).over(w).alias("l3")).collect()}
    for width in (1, 3, 1000):
        from contrail.operators.sequences import lags_within
        out = lags_within(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / F.lit(width)), "v", 3)
        got = {r.id: (r.lag_1, r.lag_2, r.lag_3) for r in out.collect()}
        assert got == want
