import itertools
import random

import numpy as np

from contrail.llm.language import _words, best_path, docs_with_language

SCHEMA = "doc_id long, text string, lang string, language int"
# Made-up languages: two in Latin letters, one in Greek ones.
SOUNDS = {"aa": "ba lo mi tu ne", "bb": "sch ung ätz eit orf", "gg": "αλ βη γω δι πο"}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang].split(), k=rng.randint(1, 4))).capitalize() for _ in range(n))


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(3)
    lengths = np.array([0, 5, 1, 4, 0, 6, 5])
    starts = np.cumsum(lengths) - lengths
    scores = rng.normal(size=(lengths.sum(), 3))
    got = best_path(scores, starts, lengths, 1.2)
    for a, n in zip(starts, lengths):
        worth = lambda p: sum(scores[a + k, x] for k, x in enumerate(p)) - 1.2 * sum(x != y for x, y in zip(p, p[1:]))
        best = max(itertools.product(range(3), repeat=int(n)), key=worth)
        assert tuple(got[a:a + n]) == best


def test_languages_and_parts_of_unseen_texts(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, lang, rng.randint(3, 60)), lang, 0) for i in range(300) for lang in [rng.choice(list(SOUNDS))]]
    odd = [(None, None, "aa", 0), (-1, "", None, 0), (-2, "12 !? \n", "bb", 0), (-3, None, None, 0), (-4, "Baba lomi " * 30000, None, 0), (-5, "日本語", None, 0)]
    mixed = [(1000, prose(rng, "aa", 20) + " / " + prose(rng, "bb", 12) + ". " + prose(rng, "gg", 6), None, 0)]
    train = spark.createDataFrame(rows[:200] + odd, SCHEMA)
    got = {r.doc_id: r for r in docs_with_language(spark.createDataFrame(rows[200:] + odd + mixed, SCHEMA), train).collect()}
    assert all(got[i].language.lang == lang and 0 < got[i].language.score <= 1 for i, _, lang, _ in rows[200:])
    assert [got[i].language.lang for i in (None, -1, -2, -3, -4)] == ["und"] * 4 + ["aa"] and got[-5].language.lang in SOUNDS
    spans, text = got[1000].language.spans, mixed[0][1]
    assert [s.lang for s in spans] == ["aa", "bb", "gg"] and spans[0].start == 0 and text[spans[0].end:spans[1].start] == " / "
    assert spans[2].end == len(text)


def test_without_training_or_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert docs_with_language(spark.createDataFrame([(1, "a", None, 0)], SCHEMA), none).first().language.lang == "und"
    assert docs_with_language(none, none).count() == 0


def test_marks_continue_words_but_make_none():
    texts = ["हिन्दी में लिखा है", "cafe\u0301 au", "\u0301 ❤\ufe0f 12", ""]
    bins, words, starts, _ = _words([t.encode() for t in texts])
    text = " ".join(texts)
    assert [text[a:b] for a, b in words] == texts[0].split() + texts[1].split()
    assert len(bins) == sum(b - a for a, b in words)
