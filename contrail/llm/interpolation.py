"""Language-model scores by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair follows
its first word, how often the word occurs at all, and an equal share for every word:

    p(w | h) = a * c(h w) / c(h)  +  b * c(w) / N  +  c / (V + 1)

The weights a, b, c depend on how frequent h is (one set for each power of two). They are
learned by expectation-maximisation on deleted counts: each training word is predicted
from all the others, as if it alone were held out.

Documents are handled in chunks. A chunk sends the hashes of its distinct words and pairs,
packed by bucket as differences between neighbours; the totals come back in the same order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.common import packed, pieces, split_words, stored, text_bytes, unpacked, window_hashes, word_hashes
from contrail.sources.tables import read_table

# Hash of the end of a text, which also stands before its first word.
_END = np.uint64(0x5851F42D4C957F2D)
#: Contexts by frequency, and steps (halves of a power of two) in which the learning rounds estimates.
CONTEXTS, STEPS = 40, 128


class _Chunk:
    """The tokens of a chunk's documents, end to end, and its distinct words and pairs."""

    def __init__(self, table: pa.Table):
        self.ids, self.train = table.column("id"), np.array(table.column("train").to_pylist(), bool)
        words, lengths = [], []
        for text in table.column("text").to_pylist():
            found = split_words(text.lower() if text else text)
            words += found
            lengths.append(len(found) + 1)
        self.lengths = np.array(lengths, np.int64)
        ends = np.cumsum(self.lengths) - 1
        self.tokens = np.full(int(self.lengths.sum()), _END)
        inside = np.ones(len(self.tokens), bool)
        inside[ends] = False
        self.tokens[inside] = word_hashes(words)
        del words
        self.starts = ends - self.lengths + 1
        pairs = window_hashes(np.concatenate(([_END], self.tokens)), 2)
        self.in_training = np.repeat(self.train, self.lengths)
        self.words, self.word_at = np.unique(self.tokens, return_inverse=True)
        self.pairs, self.pair_at = np.unique(pairs, return_inverse=True)

    def counts(self, at: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(at[self.in_training], minlength=size).astype(np.int64)


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Sorted hashes are cut into equal ranges, one for each bucket."""
    limits = [(b << 64) // buckets for b in range(1, buckets)]
    return np.concatenate(([0], np.searchsorted(keys, np.array(limits, np.uint64)), [len(keys)]))


_ASKED = "bucket int, chunk long, words binary, word_counts binary, pairs binary, pair_counts binary"
_TOLD = "chunk long, bucket int, words binary, pairs binary, distinct long, total long"


def _ask(buckets: int):
    def ask(key, table):
        chunk = _Chunk(table)
        columns = []
        for keys, at in ((chunk.words, chunk.word_at), (chunk.pairs, chunk.pair_at)):
            counts, edges = chunk.counts(at, len(keys)), _bucket_edges(keys, buckets)
            columns += [[packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(edges, edges[1:])], [packed(counts[a:b]) for a, b in zip(edges, edges[1:])]]
        return pa.table([pa.array(range(buckets), pa.int32()), pa.array([key[0].as_py()] * buckets, pa.int64())] +
                        [pa.array(c, pa.binary()) for c in columns], names=["bucket", "chunk", "words", "word_counts", "pairs", "pair_counts"])
    return ask


def _tell(table: pa.Table) -> pa.Table:
    """Totals over all chunks, for each chunk in the order in which it asked. One row also
    carries the bucket's number of distinct training words and their occurrences."""
    answers, sums = [], (0, 0)
    for name, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
        asked = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in table.column(name).to_pylist()]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, np.concatenate([unpacked(x, np.int64) for x in table.column(counts).to_pylist()]))
        if name == "words":
            sums = int((total > 0).sum()), int(total.sum())
        edges = np.cumsum([0] + [len(x) for x in asked])
        told = total[at]
        answers.append(pa.array([packed(told[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()))
    rest = [0] * (len(table) - 1)
    return pa.table([table.column("chunk"), table.column("bucket"), *answers, pa.array([sums[0]] + rest, pa.int64()), pa.array([sums[1]] + rest, pa.int64())],
                    names=["chunk", "bucket", "words", "pairs", "distinct", "total"])


def _totals(chunk: _Chunk, told: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """c(w), c(h) and c(h w) of every token."""
    told = told.sort_by("bucket")
    words, pairs = (np.concatenate([unpacked(x, np.int64) for x in told.column(c).to_pylist()]) for c in ("words", "pairs"))
    word = words[chunk.word_at]
    before = np.roll(word, 1)
    before[chunk.starts] = words[np.searchsorted(chunk.words, _END)]
    return word, before, pairs[chunk.pair_at]


def _context(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(before.astype(float))[1], CONTEXTS - 1)


def _deleted(total: int):
    """How many training words have which context and which deleted estimates (rounded)."""
    def rounded(share):
        step = np.ones(len(share), np.int64) * STEPS
        step[share > 0] = np.minimum(np.round(-2 * np.log2(share[share > 0])), STEPS - 1)
        return step

    def count(docs, told):
        chunk = _Chunk(docs)
        word, before, pair = (x[chunk.in_training] for x in _totals(chunk, told))
        cell = (_context(before - 1) * (STEPS + 1) + rounded((pair - 1) / np.maximum(before - 1, 1))) * (STEPS + 1) + rounded((word - 1) / max(total - 1, 1))
        cells, times = np.unique(cell, return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int64()), "times": pa.array(times, pa.int64())})
    return count


def learn_weights(cells: np.ndarray, times: np.ndarray, distinct: int, rounds: int = 50) -> np.ndarray:
    """Weights of (pair, word, equal share) for each class of context, by expectation-maximisation."""
    share = lambda step: np.where(step == STEPS, 0.0, 2.0 ** (-step / 2))
    estimates = np.stack([share(cells // (STEPS + 1) % (STEPS + 1)), share(cells % (STEPS + 1)), np.full(len(cells), 1 / (distinct + 1))], axis=1)
    context = cells // (STEPS + 1) ** 2
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[context] * estimates
        part *= (times / part.sum(axis=1))[:, None]
        seen = np.stack([np.bincount(context, part[:, k], CONTEXTS) for k in range(3)], axis=1) + 0.01
        weights = seen / seen.sum(axis=1, keepdims=True)
    return weights


def _score(weights: np.ndarray, total: int, distinct: int):
    def score(docs, told):
        chunk = _Chunk(docs)
        word, before, pair = _totals(chunk, told)
        w = weights[_context(before)]
        mixed = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(total, 1) + w[:, 2] / (distinct + 1)
        plain = np.log10((word + 1) / (total + distinct + 1))
        add = lambda x: np.add.reduceat(x, chunk.starts)
        return pa.table([chunk.ids, pa.array(chunk.train), pa.array(chunk.lengths), pa.array(add((word > 0).astype(np.int64))), pa.array(add(plain)), pa.array(add(np.log10(mixed)))],
                        names=["id", "train", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                chunk_bytes: int = 4 << 20, bucket_bytes: int = 12 << 20) -> DataFrame:
    """Score every row's text by a model of the rows for which ``train`` is true.

    Returns the id, ``train``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (single words, one added to each count) and ``score``;
    both scores are log10 probabilities of the whole text.

    Words lie between ASCII white space, ASCII letters count in lower case, and the end of
    each text is one more token. NULL is an empty text. A NULL ``train`` is false. Without
    training rows every word has the same probability. Each input row gives one row; other
    columns are ignored. Words are told apart by 64-bit hashes.

    ``chunk_bytes`` and ``bucket_bytes`` bound the text one Python task handles at a time
    (a single longer document is a chunk of its own).
    """
    size = text_bytes(docs, text_col)
    chunks, buckets = pieces(size, chunk_bytes), pieces(size, bucket_bytes)
    parts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col).cast("binary").alias("text"))
    parts = parts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("long"))
    asked = parts.groupBy("chunk").applyInArrow(_ask(buckets), _ASKED)
    told = stored(asked.groupBy("bucket").applyInArrow(_tell, _TOLD), "ngram_counts")
    distinct, total = (x or 0 for x in told.agg(F.sum("distinct"), F.sum("total")).first())
    both = parts.groupBy("chunk").cogroup(told.select("chunk", "bucket", "words", "pairs").groupBy("chunk"))
    # There are at most CONTEXTS * (STEPS + 1) ** 2 cells, however many documents.
    cells = stored(both.applyInArrow(_deleted(total), "cell long, times long").groupBy("cell").agg(F.sum("times")), "deleted_counts").toPandas().to_numpy(np.int64)
    weights = learn_weights(cells[:, 0], cells[:, 1], distinct)
    scored = both.applyInArrow(_score(weights, total, distinct), "id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language-model score; one in seven, by a checksum of the id, is held
    out of the training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    found = score_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
