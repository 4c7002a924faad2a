import random
import re
from collections import Counter, defaultdict

import pytest

from contrail.llm.mixing import cyclic_weights, mix_documents, scheduled_slots, sized_documents, source_targets

SCHEMA = "doc_id long, source string, text string, size int, turn string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents():
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", "Z", "", None]), " ".join(str(rng.randint(0, 99)) for _ in range(rng.randint(0, 80)))) for i in range(400)]
    rows += [(401, "long", "w \n\x1c x y " * 20000), (402, "tiny", "one two"), (403, "empty", None), (404, "empty", " \t"), (405, "tiny2", "x")]
    rows += [(None, "a", "no id"), (None, "a", "no id"), (7, "b", "same row"), (7, "b", "same row")]
    return [(i, s, t, 1, "x") for i, s, t in rows]


def shared_out(sizes, weights, most=3):
    """Share by weight, cut what is above the limit, share that again."""
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-6:
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        unit = left / sum(weights[s] for s in open_)
        for s in open_:
            target[s] += weights[s] * unit
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in sizes)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    sized = sized_documents(spark.createDataFrame(documents(), SCHEMA), keep_text=True)
    targets = source_targets(sized, cyclic_weights(sized))
    return sized, targets, mix_documents(sized, targets, block_words=64).collect()


def test_targets_are_shared_out_by_weight(mixed):
    sizes = defaultdict(int)
    for _, source, text, *_ in documents():
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = shared_out(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert {r.source: r.target for r in mixed[1].collect()} == pytest.approx(want)
    assert {r.source: r.source_size for r in mixed[1].collect()} == sizes


def test_pieces_are_the_documents_words_as_often_as_the_target_asks(mixed):
    _, targets, pieces = mixed
    texts = defaultdict(set)
    for i, _, text, *_ in documents():
        texts[i].add(tuple(words(text)))
    taken, times = Counter(), Counter()
    for p in pieces:
        assert any(" ".join(t[p.first_word:p.first_word + p.n_words]) == p.text for t in texts[p.id]) and p.n_words > 0
        taken[p.source] += p.n_words
        times.update((p.id, w) for w in range(p.first_word, p.first_word + p.n_words))
    assert all(taken[r.source] == round(r.target) for r in targets.collect())
    copies = Counter(i for i, *_ in documents())
    assert all(n <= 3 * copies[i] for (i, _), n in times.items())


def test_every_stretch_of_the_schedule_keeps_the_shares(spark, mixed):
    _, targets, pieces = mixed
    target = {r.source: r.target for r in targets.collect()}
    slots = scheduled_slots(spark, targets, 64).collect()
    total, scheduled = sum(target.values()), -int(-sum(target.values()) // 64)
    assert sorted({r.slot for r in slots if r.slot < scheduled}) == list(range(scheduled))
    # The mirrored digits of the slot number, worked out one by one.
    mirrored = lambda k: sum((k >> b & 1) / 2 ** (b + 1) for b in range(48))
    edges, at = {}, 0.0
    for s in sorted((s for s in target if target[s] > 0), key=lambda s: (s is None, (s or "").encode())):
        edges[s] = (at / total, (at + target[s]) / total)
        at += target[s]
    assert all(edges[r.source][0] - 1e-9 <= mirrored(r.slot) <= edges[r.source][1] + 1e-9 for r in slots if r.slot < scheduled)
    for first in (0, 100, 321):
        count = Counter(r.source for r in slots if first <= r.slot < first + 128)
        assert all(abs(count[s] - 128 * target[s] / total) <= 8 for s in target)
    assert {r.source for r in slots} == edges.keys()
    used = defaultdict(int)
    for p in pieces:
        used[p.source, p.slot] += p.n_words
    full = Counter(n for (s, k), n in used.items() if s == "long")
    assert len(full) <= 2  # equal blocks, the last may be shorter


def test_same_rows_in_any_order_give_the_same_mix(spark, mixed):
    rows = documents()
    random.Random(1).shuffle(rows)
    sized = sized_documents(spark.createDataFrame(rows, SCHEMA).repartition(7), keep_text=True)
    again = mix_documents(sized, source_targets(sized, cyclic_weights(sized)), block_words=64).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, mixed[2]))


def test_no_words(spark):
    for rows in ([], [(1, "a", None, 1, "x")]):
        sized = sized_documents(spark.createDataFrame(rows, SCHEMA))
        targets = source_targets(sized, cyclic_weights(sized))
        assert mix_documents(sized, targets).count() == 0 and [r.target for r in targets.collect()] == [0.0] * len(rows)
