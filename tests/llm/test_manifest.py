import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from contrail.llm.manifest import dataset_manifest, folded, row_digest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()
SCHEMA = "id long, lang string, text string, leaf int, proof string, tags map<string,int>"


def documents():
    rng = random.Random(6)
    rows = [(i, rng.choice(["en"] * 6 + ["de", "fr", None, ""]), "x" * rng.randint(0, 9)) for i in range(300)]
    rows += [(1000, "one", None), (None, "en", "no id"), (None, None, None), (5, "en", "twice"), (5, "en", "twice"), (6, "é", "y" * 100000)]
    rng.shuffle(rows)
    return [(i, lang, text, 1, "old", None) for i, lang, text in rows]


def climb(nodes, fanout):
    """(root, one list of (before, after) for each node)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % fanout
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fanout])))
        at = [i // fanout for i in at]
        nodes = [H(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def value(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def expected(rows, fanout):
    branches = {}
    for i, lang, text, *_ in rows:
        branches.setdefault(lang, []).append((i is not None, i or 0, H(value(i), value(lang), value(text)), i))
    langs = sorted(branches, key=lambda x: (x is not None, (x or "").encode()))
    grown = [climb([leaf for _, _, leaf, _ in sorted(branches[x], key=lambda r: r[:3])], fanout) for x in langs]
    root, above = climb([top for top, _ in grown], fanout)
    return sorted([(repr(r[3]), r[2], top, root, path + up) for x, (top, paths), up in zip(langs, grown, above)
                   for r, path in zip(sorted(branches[x], key=lambda r: r[:3]), paths)])


@pytest.mark.parametrize("fanout, levels", [(2, 2), (2, 10), (3, 1)])
def test_manifest_equals_a_tree_built_in_one_place(spark, fanout, levels):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = dataset_manifest(df, row_digest(F.col("id"), F.col("lang"), F.col("text")), "lang", "id", fanout, levels)
    assert found.columns == ["id", "lang", "text", "tags", "leaf", "subroot", "root", "proof"]
    got = found.withColumn("again", folded(F.col("leaf"), F.col("proof"))).withColumn("other", folded(F.lit("f" * 64), F.col("proof"))).collect()
    assert sorted((repr(r.id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == expected(rows, fanout)
    assert all(r.again == r.root != r.other for r in got)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "en", "a", 1, "", None)], SCHEMA)
    [row] = dataset_manifest(one, row_digest(F.col("text")), "lang", "id").collect()
    assert row.leaf == row.subroot == row.root == H("1:a") and row.proof == []
    assert dataset_manifest(one.limit(0), row_digest(F.col("text")), "lang", "id").count() == 0
