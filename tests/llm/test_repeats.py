import random

from contrail.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, chunk string, bucket int"


def expected(rows, n):
    """Every window compared with every document of a smaller id."""
    words = [(i, (t or "").split()) for i, t in rows]
    first = {}
    for i, ws in words:
        for p in range(len(ws) - n + 1):
            key = tuple(ws[p:p + n])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, ws in words:
        gone = set()
        for p in range(len(ws) - n + 1):
            if i is not None and first[tuple(ws[p:p + n])] < i:
                gone.update(range(p, p + n))
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out, key=repr)


def check(spark, rows, n=13, **sizes):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = remove_repeats(df, n, **sizes).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got), key=repr) == expected(rows, n)
    for r in got:
        assert sum(p.end - p.start for p in r.passages) == r.n_removed
    return got


def test_passages_shared_at_any_offset(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    shared = [[word() for _ in range(size)] for size in (12, 13, 14, 20, 60)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += [word() for _ in range(rng.randint(0, 15))]
            part = rng.choice(shared)
            text += part[rng.randint(0, 3):]
        rows.append((i, " ".join(text)))
    rng.shuffle(rows)
    got = check(spark, rows, chunk_bytes=1000, bucket_bytes=3000)
    assert any(r.n_removed for r in got)
    check(spark, rows, 4, chunk_bytes=700, bucket_bytes=900)
    check(spark, rows)


def test_odd_rows(spark):
    passage = " ".join(f"w{k}" for k in range(40))
    rows = [(1, passage), (1, passage), (None, passage), (3, passage + "\n\ttail"), (4, None), (5, ""), (6, " \n"),
            (7, "a " * 50), (8, "a " * 30000), (None, None), (-2, "w3 " + passage)]
    check(spark, rows, chunk_bytes=200)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
