import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm.interpolation import STEPS, learn_weights, score_texts

SCHEMA = "doc_id long, text string, train boolean, score string"


def tokens(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split() + [None]


def base(rows):
    seen = Counter(t for _, text, train, _ in rows if train for t in tokens(text))
    n, v = sum(seen.values()), len(seen)
    return n, {(i, text): (len(tokens(text)), sum(seen[t] > 0 for t in tokens(text)), sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in tokens(text)))
               for i, text, _, _ in rows}


def check(spark, rows, **sizes):
    total, want = base(rows)
    got = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("train"), **sizes).collect()
    found = sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got), key=repr)
    assert found == sorted(((i, *want[i, t][:2], round(want[i, t][2], 6)) for i, t, _, _ in rows), key=repr)
    assert {r.train_tokens for r in got} <= {total} and all(math.isfinite(r.score) and r.score <= 0 for r in got)
    return got


def test_counts_are_exact_and_held_out_texts_are_likelier(spark):
    rng = random.Random(6)
    follow = {w: rng.sample(range(200), 4) for w in range(200)}
    rows = []
    for i in range(300):
        w, text = rng.randrange(200), []
        for _ in range(rng.randint(0, 120)):
            text.append(f"W{w}")
            w = rng.choice(follow[w]) if rng.random() < 0.9 else rng.randrange(200)
        rows.append((i, " ".join(text), i % 7 != 2, "x"))
    got = check(spark, rows, chunk_bytes=3000, bucket_bytes=9000)
    held = [r for r in got if not r.train]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    whole = {r.doc_id: r.score for r in check(spark, rows)}
    assert all(r.score == pytest.approx(whole[r.doc_id]) for r in got)


def test_weights_follow_the_better_estimate():
    sure, never = 0, STEPS  # estimates of 1 and of 0
    cell = lambda context, pair, word: (context * (STEPS + 1) + pair) * (STEPS + 1) + word
    cells = np.array([cell(3, sure, 20), cell(9, never, 4), cell(12, never, never)])
    weights = learn_weights(cells, np.array([500, 500, 500]), distinct=1000)
    assert np.allclose(weights.sum(axis=1), 1)
    assert [int(weights[c].argmax()) for c in (3, 9, 12)] == [0, 1, 2]


def test_odd_rows(spark):
    rows = [(1, "a b", True, ""), (1, "a b", True, ""), (None, "a", True, ""), (2, None, True, ""), (3, "", False, ""), (4, "é " * 50000, None, ""), (None, None, None, "")]
    check(spark, rows, chunk_bytes=10)
    check(spark, [(1, "a", False, ""), (2, None, False, "")])


def test_no_rows(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.col("train")).count() == 0
