import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.simhash import _keyed, _near_links, drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, a int"


def fingerprint(text, n=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(rows, bits):
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    return sorted(((i, p, least.get(g)) for (i, _), p, g in zip(rows, prints, group)), key=repr)


def sample():
    rng = random.Random(2)
    base = [[rng.choice("ab cd Ef gh ij kl mn op".split()) + str(rng.randint(0, 99)) for _ in range(150)] for _ in range(6)]
    rows = []
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 50))
        rows.append((i * 3, " ".join(words)))
    rows += [(1, None), (4, ""), (2, " \n"), (None, "x"), (None, None), (7, "X"), (7, "x"), (8, "One two"), (9, "é É"), (10, "a b c " * 4000)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("bits, crowded", [(3, 20000), (3, 5), (2, 3), (1, 20000), (5, 20000)])
def test_groups_equal_all_pairs(spark, bits, crowded):
    rows = sample()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = near_duplicates(df, max_bits=bits, crowded=crowded, group_rows=100).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=repr) == expected(rows, bits)


def test_links_among_prints_that_share_a_segment(spark):
    rng = random.Random(6)
    prints = {0x1234 << 48 | rng.getrandbits(48) for _ in range(1500)}
    for p in rng.sample(sorted(prints), 500):
        for b in rng.sample(range(64), rng.randint(1, 4)):
            p ^= 1 << b
        prints.add(p)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    keyed = _keyed(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3)
    links = keyed.withColumn("slot", F.lit(0)).groupBy("slot").applyInArrow(_near_links(3), "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 3]
    want = {r.node: r.root for r in components(spark.createDataFrame([(a - (a >> 63 << 64), b - (b >> 63 << 64)) for a, b in near], "a long, b long")).collect()}
    assert len(near) > 300 and got == want
    assert keyed.count() < 40 * len(prints) and keyed.groupBy("ring", "key").count().agg(F.max("count")).first()[0] < 20


def test_one_row_of_each_group_stays(spark):
    rows = sample() + [(7, "quite another text under the same id"), (None, "x y z"), (None, "x y z")]
    kept = drop_near_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "a"]
    prints, groups = [fingerprint(t) for _, t in rows], []
    for i, p in enumerate(prints):
        near = [g for g in groups if any((p ^ prints[k]).bit_count() <= 3 for k in g)]
        groups = [g for g in groups if g not in near] + [[i] + [k for g in near for k in g]]
    want = [min((i is None, i or 0) for i, _ in (rows[k] for k in g)) for g in groups]
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted(want)


def test_texts_are_shuffled_once_to_drop_copies(spark, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        drop_near_duplicates(spark.createDataFrame([(i, t, "x", 1) for i, t in sample()[:30]], SCHEMA)).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("row#" in x for x in shuffled) == 1 and "first(row#" not in plan


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(50)] + [(-5, 1020), (3000, 3000), (5001, 5000)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(201)} | {i: -5 for i in [-5, *range(1000, 1050)]} | {5000: 5000, 5001: 5000}
    assert got == want
