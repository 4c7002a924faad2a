import random
import re

from contrail.llm.leaks import find_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, leak string", "item_id long, text string"


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, n):
    out = []
    for i, text in docs:
        ws, hit, names = words(text), set(), set()
        for item, passage in items:
            ps = words(passage)
            size = min(n, len(ps))
            for a in range(len(ps) - size + 1 if size else 0):
                for b in range(len(ws) - size + 1):
                    if ws[b:b + size] == ps[a:a + size]:
                        hit.update(range(b, b + size))
                        names |= {str(item)} - {"None"}
        out.append((i, len(ws), len(hit), sorted(names)))
    return sorted(out, key=repr)


def check(spark, docs, items, n=10, **more):
    found = find_leaks(spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS), spark.createDataFrame(items, ITEMS), n, **more).collect()
    assert sorted(((r.doc_id, r.leak.n_words, r.leak.n_hit, r.leak["items"]) for r in found), key=repr) == expected(docs, items, n)
    return found


def test_windows_at_any_place(spark):
    rng = random.Random(1)
    some = lambda k: [rng.choice(["Alpha", "béta", "g4mma", "delta", "É", "x"]) + str(rng.randint(0, 9)) for _ in range(k)]
    passages = [some(rng.choice((1, 4, 9, 10, 11, 30))) for _ in range(25)]
    items = [(k, rng.choice((" ", ", ", "-")).join(p)) for k, p in enumerate(passages)]
    docs = []
    for i in range(80):
        text = some(rng.randint(0, 30))
        for _ in range(rng.randint(0, 2)):
            text += rng.choice(passages)[rng.randint(0, 2):] + some(3)
        docs.append((i, " ".join(text).upper() if i % 3 else "; ".join(text)))
    found = check(spark, docs, items)
    assert any(r.leak.n_hit for r in found) and not all(r.leak.n_hit for r in found)
    check(spark, docs, items, 3, block_bytes=300)


def test_odd_rows(spark):
    items = [(1, "one two three"), (1, "one two three"), (None, "four five"), (2, None), (3, ""), (4, "!!"), (5, "Ünï")]
    docs = [(1, "One, two: three. Four five"), (1, "One, two: three. Four five"), (None, "ünï ÜNÏ Ünï"), (2, None), (3, ""), (4, "one two " * 20000)]
    found = check(spark, docs, items)
    assert {r.leak.kept_text for r in found if r.doc_id == 1} == {""}


def test_text_around_a_leak_is_kept(spark):
    docs, items = [(1, "Before it. The ANSWER, is forty-two! After.")], [(1, "the answer is forty two")]
    assert check(spark, docs, items)[0].leak.kept_text == "Before it. ! After."


def test_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert find_leaks(none, spark.createDataFrame([(1, "a")], ITEMS)).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([], ITEMS)).first().leak.n_hit == 0
