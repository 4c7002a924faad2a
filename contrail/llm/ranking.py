"""Quality classifier: documents ranked by pairwise preferences.

In the Bradley-Terry model the chance that one document is preferred to another is the
logistic function of the difference of their scores. The score is linear in the text's
features, so it is learned from pairs (a good document, a poor one) by logistic loss on the
difference of their features. The cut between good and poor is the quantile of the scores
that matches the share of poor documents.

All labelled documents teach. They are dealt into blocks by a hash, each block learns from all
of its pairs in a task of its own, and the ranking is the mean of what the blocks learned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.common import labelled_texts, split_words, text_function
from contrail.sources.tables import read_table

#: Features: the share of each byte value, the share of words that repeat the one before,
#: the share of distinct words, bytes per word and the logarithm of the number of words.
SIZE = 260
#: The score at the cut between poor and good documents.
CUT = 0.7


def text_features(text: bytes | None) -> np.ndarray:
    out = np.zeros(SIZE)
    words = split_words(text)
    if words:
        n = len(words)
        out[:256] = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text))
        out[256:] = sum(map(bytes.__eq__, words, words[1:])) / n, len(set(words)) / n, min(len(text) / n, 50) / 10, np.log1p(n) / 10
    return out


def train_ranking(features: np.ndarray, labels: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float] | None:
    """(weights, offset) so that ``sigmoid(features @ weights + offset)`` is ``CUT`` at the cut.

    Every good document is compared with every poor one. Without documents of both labels
    there is nothing to compare, and the result is None.
    """
    scale = features.std(axis=0) + 0.01 if len(features) else 1
    good, poor = features[labels == 1] / scale, features[labels == 0] / scale
    if not len(good) or not len(poor):
        return None
    weights, speed = np.zeros(SIZE), np.zeros(SIZE)
    for _ in range(rounds):
        high, low = good @ weights, poor @ weights
        middle = (high.mean() + low.mean()) / 2
        # The chance that the poor one is preferred, 1 / (1 + e^(high - low)), for each pair.
        lost = 1 / (1 + np.outer(np.exp(np.clip(high - middle, -300, 300)), np.exp(np.clip(middle - low, -300, 300))))
        speed = 0.9 * speed + (lost.sum(axis=1) @ good - lost.sum(axis=0) @ poor) / lost.size - 1e-3 * weights
        weights += 0.05 * speed
    weights /= scale
    scores = np.sort(features @ weights)
    k = min(len(poor), len(scores) - 1)
    return weights, float(np.log(CUT / (1 - CUT)) - (scores[k - 1] + scores[k]) / 2)


def learn_ranking(sample: DataFrame, block: int = 2000) -> tuple[np.ndarray, float]:
    """(weights, offset) of ``train_ranking`` from all rows of ``sample`` (id, digest, features v, label),
    in blocks of about ``block`` rows. Blocks are larger where one label is so rare that
    they would have fewer than 20 of it. Without both labels every text is good."""
    sizes = {r.label: r["count"] for r in sample.where("label IN (0, 1)").groupBy("label").count().collect()}
    blocks = max(1, min(sum(sizes.values()) // block, min(sizes.get(0, 0), sizes.get(1, 0)) // 20))
    dealt = sample.select("id", "digest", "label", "v", F.pmod(F.xxhash64("id", "digest"), F.lit(blocks)).alias("block"))

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("digest", "ascending")])
        values = rows.column("v").combine_chunks().flatten().to_numpy().reshape(-1, SIZE)
        found = train_ranking(values, rows.column("label").to_numpy())
        learned = [] if found is None else [{"block": rows.column("block")[0].as_py(), "weights": found[0].tolist(), "cut": found[1]}]
        return pa.Table.from_pylist(learned, pa.schema({"block": pa.int64(), "weights": pa.list_(pa.float64()), "cut": pa.float64()}))

    learned = sorted(dealt.groupBy("block").applyInArrow(learn, "block long, weights array<double>, cut double").collect())
    if not learned:
        return np.zeros(SIZE), 30.0
    return np.mean([r.weights for r in learned], axis=0), float(np.mean([r.cut for r in learned]))


def docs_with_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, block: int = 2000,
                      id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", score_col: str = "quality_score") -> DataFrame:
    """The rows of ``docs`` with a score from 0 to 1 in ``score_col`` (which replaces a column
    of that name); documents at or above ``CUT`` count as good.

    Only the text goes into the score. The ranking learns from all ``labels`` (1 is good) whose
    ``id`` satisfies ``usable``, in blocks of about ``block``. NULL and empty
    texts have all features zero and are scored like any other. Repeated rows stay, with equal
    scores. The same rows give the same scores, however they are stored.
    """
    features = text_function(lambda: text_features, "array<double>")
    weights, offset = learn_ranking(labelled_texts(docs, labels, label_col, None, id_col, text_col, usable, features), block)
    make = lambda: lambda text: float(1 / (1 + np.exp(-np.clip(text_features(text) @ weights + offset, -30, 30))))
    return docs.withColumn(score_col, text_function(make, "double")(F.col(text_col).cast("binary")))


def held_out(doc_id: str | Column) -> Column:
    """One document in four, by a checksum of the id, never teaches the ranking."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality score and the class that follows from it."""
    docs, labels = read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "labels")
    found = docs_with_quality(docs, labels, ~held_out("id"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= CUT).cast("int").alias("predicted"))
