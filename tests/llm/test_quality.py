import random
import re
from collections import Counter

import numpy as np

from contrail.llm import ranking
from contrail.llm.common import word_hashes
from contrail.llm.quality_rules import docs_with_rules, features
from contrail.llm.ranking import CUT, SIZE, docs_with_quality, train_ranking

DOCS, LABELS = "doc_id long, text string, rules string, quality_score int", "doc_id long, quality int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def corpus(n, seed):
    """Made-up prose, half of it spoilt in one of four ways."""
    rng, rows, labels = random.Random(seed), [], []
    for i in range(n):
        words = ["".join(rng.choices("aeiouélmnrst", k=rng.randint(1, 9))) for _ in range(rng.randint(25, 120))]
        bad = rng.random() < 0.4
        if bad:
            how = rng.randrange(4)
            words = [[w + "&&&", w.upper() + "!!", "| " + w, f"{w} {w} {w} {w}"][how] for w in words]
        rows.append((i, rng.choice(" \n").join(words), "x", 1))
        labels.append((i, int(not bad)))
    return rows, labels


ODD = [(None, "a b", "", 0), (-1, None, "", 0), (-2, "", "", 0), (-3, " \n\n", "", 0), (-4, "é|ü " * 30000, "", 0), (-5, "same line\nsame line\n\nother", "", 0), (-5, "x " * 19 + "|", "", 0)]


def test_counts_and_learned_verdicts(spark):
    rows, labels = corpus(900, 1)
    got = docs_with_rules(spark.createDataFrame(rows + ODD, DOCS), spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (5, None), (10**9, 1)], LABELS)).collect()
    assert len(got) == len(rows) + len(ODD)
    for r in got:
        c = counts(r.text)
        assert tuple(r.rules)[:5] == c and r.rules.base_failed == (c[0] < 20 or 100 * c[4] > 30 * c[0])
        assert 0 <= r.rules.probability <= 1 and r.rules.kept == (not r.rules.base_failed and r.rules.probability >= 0.5)
    truth = dict(labels)
    unseen = [r for r in got if r.doc_id in truth and r.doc_id % 3 == 0 and not r.rules.base_failed]
    assert sum(r.rules.kept == bool(truth[r.doc_id]) for r in unseen) > 0.95 * len(unseen)


def test_ranking_separates_unseen_documents(spark):
    rows, labels = corpus(900, 2)
    got = docs_with_quality(spark.createDataFrame(rows + ODD, DOCS), spark.createDataFrame(labels, LABELS), "id % 3 > 0").collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.quality_score <= 1 for r in got)
    truth = dict(labels)
    unseen = [r for r in got if r.doc_id in truth and r.doc_id % 3 == 0]
    assert sum((r.quality_score >= CUT) == bool(truth[r.doc_id]) for r in unseen) > 0.93 * len(unseen)


def test_every_pair_counts_and_blocks_agree(spark):
    rng = np.random.default_rng(3)
    features, labels = rng.random((90, SIZE)), np.arange(90) % 3 % 2
    (once, cut), (twice, cut2) = train_ranking(features, labels), train_ranking(np.repeat(features, 2, axis=0), np.repeat(labels, 2))
    assert np.allclose(once, twice) and np.isclose(cut, cut2)
    rows, marks = corpus(900, 4)
    truth, got = dict(marks), docs_with_quality(spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, LABELS), "id % 3 > 0", block=100).collect()
    unseen = [r for r in got if r.doc_id % 3 == 0]
    assert sum((r.quality_score >= CUT) == bool(truth[r.doc_id]) for r in unseen) > 0.93 * len(unseen)


def test_texts_are_not_shuffled_to_meet_their_labels(spark, monkeypatch, capsys):
    rows, labels = corpus(50, 6)
    samples, threshold = [], "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(ranking, "learn_ranking", lambda sample, block: samples.append(sample) or (np.zeros(SIZE), 0.0))
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        docs_with_quality(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
        samples[0].explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(shuffled) >= 2 and not any("text#" in x for x in shuffled)


def test_without_labels_or_rows(spark):
    docs, none = spark.createDataFrame([(1, "these are the words of a short text that says nothing at all but has more than twenty of them in a row", "", 0)], DOCS), spark.createDataFrame([], LABELS)
    assert docs_with_rules(docs, none).first().rules.kept
    assert docs_with_quality(docs, none).first().quality_score >= CUT
    empty = spark.createDataFrame([], DOCS)
    assert docs_with_rules(empty, none).count() == docs_with_quality(empty, none).count() == 0


def test_the_same_rows_give_the_same_scores_however_they_are_stored(spark, scratch):
    rows, labels = corpus(400, 5)
    docs = spark.createDataFrame(rows + rows[:3] + [(7, "another text under the same id", "x", 1)], DOCS)
    labels, found = spark.createDataFrame(labels, LABELS), []
    for files in (1, 7):
        docs.repartition(files, "text").write.parquet(f"{scratch}/{files}")
        stored = spark.read.parquet(f"{scratch}/{files}")
        ranked = docs_with_quality(stored, labels).select("doc_id", "text", "quality_score").collect()
        judged = docs_with_rules(stored, labels).select("doc_id", "text", "rules.probability").collect()
        found.append((sorted(map(tuple, ranked)), sorted(map(tuple, judged))))
    assert found[0] == found[1]


def test_word_pairs_are_ordered_and_runs_are_of_characters():
    bins = lambda text: features(text.encode(), word_hashes(text.encode().split()))
    assert bins("a b")[1] != bins("b a")[1] and bins("a a")[1] == bins("b b")[1] == 0
    assert len(bins("Привет")[2]) == 4 and len(bins("你好吗")[2]) == 1 and len(bins("你好")[2]) == 0
