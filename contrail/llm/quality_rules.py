"""Quality rules: counts that mark broken text, and a trained judgement of the rest.

The judgement is a logistic regression on hashed word and character n-grams: single words,
pairs of neighbouring words, and runs of three bytes. Its output is calibrated to a
probability on rows that the training did not see, and compared with a fixed threshold.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.common import covered, in_order, labelled_texts, split_words, text_function, window_hashes, word_hashes
from contrail.sources.tables import read_table

# Each kind of n-gram has its own range of features.
BINS = 1 << 15
KINDS = 3

_SPACES = b" \t\n\v\f\r"
_INSIDE = bytes(range(0x80, 0xC0))  # bytes within a UTF-8 character
_SYMBOLS = b"#*$%&|<>"


def text_counts(text: bytes | None, words: list[bytes], hashes: np.ndarray) -> dict:
    """The counts behind the rules; ``docs_with_rules`` says what they are."""
    text = text or b""
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(hashes, 8)
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[at] > 1) if len(windows) else np.zeros(0, np.int64)
    return {"n_words": len(words), "word_chars": len(text.translate(None, _SPACES + _INSIDE)), "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": int(covered(again, 8, len(words)).sum()) if len(again) else 0}


def features(text: bytes | None, hashes: np.ndarray) -> list[np.ndarray]:
    """The bins of a text's words, word pairs and runs of three characters.

    Pairs are ordered. A word that follows itself always falls into the first bin,
    whichever word it is.
    """
    chars = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    triples = (chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1] * np.uint32(0x85EBCA77) ^ chars[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(17) if len(chars) > 2 else chars[:0]
    mask, before, after = np.uint64(BINS - 1), hashes[:-1], hashes[1:]
    pairs = np.where(before == after, np.uint64(0), after ^ before >> np.uint64(BINS.bit_length() - 1))
    return [(hashes & mask).astype(np.int64), (pairs & mask).astype(np.int64), triples.astype(np.int64)]


def _vector(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; the n-grams of a kind share a length of one."""
    numbers, values = [], []
    for kind, bins in enumerate(features(text, word_hashes(split_words(text)))):
        found, times = np.unique(bins, return_counts=True)
        numbers.append((found + kind * BINS).astype(np.int32))
        values.append((times / max(len(bins), 1)).astype(np.float32))
    return np.concatenate(numbers), np.concatenate(values)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrated(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton's method."""
    goal = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    x, at = np.stack([scores, np.ones(len(scores))], axis=1), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ at)
        at += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - p) - 1e-3 * at)
    return float(at[0]), float(at[1])


def train_quality(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 12, seed: int = 0) -> tuple[np.ndarray, float, float]:
    """(weights, slope, offset) from (feature numbers, values, label) rows.

    Every fourth row calibrates the rest. Without rows of both labels nothing can be
    learned, and every text gets probability 1.
    """
    weights, sums = np.zeros(KINDS * BINS), np.full(KINDS * BINS, 1e-6)
    if len({label for *_, label in rows}) < 2:
        return weights, 0.0, 30.0
    order = np.random.default_rng(seed).permutation(len(rows))
    held, used = order[::4], order[np.arange(len(order)) % 4 > 0]
    bias = 0.0
    for _ in range(passes):
        for at in range(0, len(used), 32):
            batch = [rows[i] for i in used[at:at + 32]]
            numbers, values = np.concatenate([r[0] for r in batch]), np.concatenate([r[1] for r in batch])
            row = np.repeat(np.arange(len(batch)), [len(r[0]) for r in batch])
            error = np.array([r[2] for r in batch]) - _sigmoid(np.bincount(row, weights[numbers] * values, len(batch)) + bias)
            slopes = np.bincount(numbers, error[row] * values, len(weights)) / len(batch)
            touched = np.flatnonzero(slopes)
            sums[touched] += slopes[touched] ** 2
            weights[touched] += 0.5 * slopes[touched] / np.sqrt(sums[touched])
            bias += 0.1 * error.mean()
    if len({rows[i][2] for i in held}) < 2:
        held = order
    scores = np.array([weights[rows[i][0]] @ rows[i][1] for i in held])
    return weights, *_calibrated(scores, np.array([rows[i][2] for i in held]))


_RESULT = ("struct<n_words:long, word_chars:long, n_symbols:long, n_dup_lines:long, n_repeat_words:long, "
           "base_failed:boolean, probability:double, kept:boolean>")


def docs_with_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, min_words: int = 20, max_repeat_percent: int = 30,
                    max_training_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` with a struct column ``rules`` (which replaces one of that name):

    ``n_words`` (between ASCII white space), ``word_chars`` (their code points),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in 8-word windows that the text holds more than once),
    ``base_failed`` (too few words or too many repeated ones), ``probability`` of good
    quality, and ``kept``: not failed and at least ``threshold`` likely to be good.

    The model learns from ``labels`` (1 is good), of which at most ``max_training_rows``
    rows are used. NULL and empty texts have no words and so fail. Repeated rows stay, with
    equal verdicts. The same rows give the same verdicts, however they are stored.
    """
    learn = text_function(lambda: lambda text: dict(zip(("numbers", "values"), _vector(text))), "struct<numbers:array<int>, values:array<float>>")
    sample = labelled_texts(docs, labels, label_col, max_training_rows, id_col, text_col).select("id", "digest", learn("text").alias("v"), "label")
    table = in_order(sample.select("id", "digest", "v.numbers", "v.values", "label"))
    model = docs.sparkSession.sparkContext.broadcast(train_quality(list(zip(
        *[[x.values.to_numpy() for x in table.column(c)] for c in ("numbers", "values")], table.column("label").to_pylist()))))

    def make():
        weights, slope, offset = model.value
        parts = weights.reshape(KINDS, BINS)

        def judge(text):
            words = split_words(text)
            hashes = word_hashes(words)
            out = text_counts(text, words, hashes)
            out["base_failed"] = out["n_words"] < min_words or 100 * out["n_repeat_words"] > max_repeat_percent * out["n_words"]
            score = sum(float(w[bins].mean()) for w, bins in zip(parts, features(text, hashes)) if len(bins))
            out["probability"] = float(_sigmoid(slope * score + offset))
            out["kept"] = not out["base_failed"] and out["probability"] >= threshold
            return out
        return judge

    return docs.withColumn("rules", text_function(make, _RESULT)(F.col(text_col).cast("binary")))


def documents_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its rule counts, the model's probability and the verdict."""
    found = docs_with_rules(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "labels"))
    return found.select("doc_id", "rules.*")
