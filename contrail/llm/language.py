"""Language identification by word, with labels for the parts of mixed texts.

Every run of letters, with the marks that combine with them, is a word. Its script leaves the languages that are written in it; each
of them scores the word by how likely its letter triples are. The Viterbi algorithm then
labels the words of a text so that the scores, less a penalty for each change of language,
add up to the most.
"""

import functools
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.common import batch_function, runs
from contrail.sources.tables import read_table

BINS = 1 << 16
#: Starts of the blocks of letters that tell scripts apart; a block reaches to the next one.
SCRIPTS = {0x0: "Latin", 0x370: "Greek", 0x400: "Cyrillic", 0x530: "Armenian", 0x590: "Hebrew", 0x600: "Arabic", 0x900: "Devanagari", 0x980: "other Indic",
           0xE00: "Thai", 0xE80: "other", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other",
           0x3040: "Kana", 0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "other", 0x20000: "Han"}
_NAMES = sorted(set(SCRIPTS.values()))


# Added to the code point of a combining mark, such as a vowel sign.
_MARK = 1 << 24


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, the mark that it is, or 0 if neither."""
    def letter(c):
        if (x := chr(c)).isalpha():
            return ord(x.lower()) if len(x.lower()) == 1 else c
        return c + _MARK if unicodedata.category(x)[0] == "M" else 0
    return np.fromiter(map(letter, range(sys.maxunicode + 1)), np.uint32, sys.maxunicode + 1)


def _script(letters: np.ndarray) -> np.ndarray:
    blocks = np.array([_NAMES.index(x) for x in SCRIPTS.values()])
    return blocks[np.searchsorted(np.array(list(SCRIPTS)), letters, side="right") - 1]


def _words(texts: list[bytes | None]):
    """Bins of all letters' triples, (start, end) of the words among the characters, and
    where each text begins. Texts are set apart by one character that is no letter. Marks
    continue a word but do not make one."""
    codes = [np.frombuffer((t or b"").decode().encode("utf-32-le") + b" \0\0\0", np.uint32) for t in texts]
    starts = np.cumsum([0] + [len(c) for c in codes])
    chars = np.concatenate([np.zeros(1, np.uint32), _letters()[np.concatenate(codes)]]) if codes else np.zeros(1, np.uint32)
    words = np.array(runs(chars > 0), np.int64).reshape(-1, 2)
    letters = np.cumsum((chars > 0) & (chars < _MARK))
    real = letters[words[:, 1] - 1] > letters[words[:, 0] - 1]
    at = np.flatnonzero(chars)[np.repeat(real, words[:, 1] - words[:, 0])]
    words, chars = words[real], chars % _MARK
    bins = (chars[at - 1] * np.uint32(0x9E3779B1) ^ chars[at] * np.uint32(0x85EBCA77) ^ chars[at + 1] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return bins, words - 1, starts, _script(chars[words[:, 0]])


def _counted(batches):
    """How often each language has each letter triple, and words in each script."""
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            found = np.zeros(BINS + len(_NAMES), np.int64)
            for at in range(0, len(texts), 256):
                bins, _, _, scripts = _words(texts.slice(at, 256).to_pylist())
                found[:BINS] += np.bincount(bins, minlength=BINS)
                found[BINS:] += np.bincount(scripts, minlength=len(_NAMES))
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])], ["lang", "bin", "times"])


def best_path(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word. All texts advance together, one word at a time."""
    path, order = np.zeros(len(scores), np.int64), np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0) + 1))  # texts with more than t words
    if not alive[0]:
        return path
    total, steps, last = scores[starts[:alive[0]]], [], np.zeros(len(starts), np.int64)
    for t in range(1, len(alive)):
        best = total.argmax(axis=1)
        last[alive[t]:alive[t - 1]] = best[alive[t]:]
        total, best = total[:alive[t]], best[:alive[t]]
        if alive[t]:
            changed = total[np.arange(alive[t]), best][:, None] - penalty
            steps.append((changed > total, best))
            total = np.maximum(total, changed) + scores[starts[:alive[t]] + t]
    state = last
    for t in range(len(alive) - 2, -1, -1):
        n = alive[t]
        path[starts[:n] + t] = state[:n]
        if t:
            moved, best = steps[t - 1]
            state[:n] = np.where(moved[np.arange(n), state[:n]], best, state[:n])
    return path


def _labelled(langs: list[str], triples: np.ndarray, written: np.ndarray, penalty: float):
    def label(texts):
        bins, words, starts, scripts = _words(texts)
        if not langs or not len(words):
            return [{"lang": "und", "score": 0.0, "spans": []} for _ in texts]
        sizes = words[:, 1] - words[:, 0]
        scores = np.add.reduceat(triples[bins], np.cumsum(sizes) - sizes, axis=0) + np.where(written[scripts], 0, -1e4)
        first = np.searchsorted(words[:, 0], starts)
        path = best_path(scores.astype(np.float64), first[:-1], np.diff(first), penalty)
        out = []
        for text, (a, b) in enumerate(zip(first, first[1:])):
            if a == b:
                out.append({"lang": "und", "score": 0.0, "spans": []})
                continue
            letters = np.bincount(path[a:b], sizes[a:b], len(langs))
            edges = np.flatnonzero(np.diff(path[a:b], prepend=-1, append=-1)) + a
            out.append({"lang": langs[letters.argmax()], "score": float(letters.max() / letters.sum()),
                        "spans": [{"start": words[x, 0] - starts[text], "end": words[y - 1, 1] - starts[text], "lang": langs[path[x]]} for x, y in zip(edges, edges[1:])]})
        return out
    return label


def docs_with_language(docs: DataFrame, training: DataFrame, penalty: float = 20.0, text_col: str = "text", lang_col: str = "lang",
                       found_col: str = "language") -> DataFrame:
    """The rows of ``docs`` with a struct column ``found_col`` (which replaces one of that name):

    ``spans`` (start, end in code points, and language), ``lang`` (the language with the most
    letters) and ``score`` (its share of the letters). A text that is NULL or has no letter is
    ``und`` with score 0.

    The languages are the values of ``lang_col`` in ``training``; all of its rows with a
    language are counted. ``penalty`` is what a change of language costs, in natural
    logarithms of probability. Repeated rows count as often as they occur. The model that is sent to the tasks has one fixed-size table
    for each language.
    """
    rows = training.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text"))
    seen = rows.mapInArrow(_counted, "lang string, bin long, times long").groupBy("lang", "bin").agg(F.sum("times").alias("times")).toPandas()
    langs = sorted(seen["lang"].unique())
    counts = np.zeros((BINS + len(_NAMES), len(langs)))
    counts[seen["bin"].to_numpy(np.int64), np.searchsorted(langs, seen["lang"]) if langs else []] = seen["times"]
    triples, words = counts[:BINS] + 0.1, counts[BINS:]
    # A script belongs to a language if one in a hundred of its words uses it; a script that no language has rules none out.
    written = words >= 0.01 * np.maximum(words.sum(axis=0), 1)
    written |= ~written.any(axis=1, keepdims=True)
    model = docs.sparkSession.sparkContext.broadcast((langs, np.log(triples / triples.sum(axis=0)).astype(np.float32), written))
    label = batch_function(lambda: _labelled(*model.value, penalty), "struct<lang:string, score:double, spans:array<struct<start:long,end:long,lang:string>>>")
    return docs.withColumn(found_col, label(F.col(text_col).cast("binary")))


def held_out(doc_id: str) -> Column:
    """One document in five, by a checksum of the id, is never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its language, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    found = docs_with_language(docs.select("doc_id", "text"), docs.where(~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
