"""Substring deduplication: find and remove passages that an earlier document holds.

A passage counts when at least ``min_words`` consecutive words repeat. Each document is
cut into blocks of ``(min_words + 1) // 2`` words that do not overlap; any repeated
passage holds one whole block of the earlier document, wherever it begins. The blocks
are the index, every rolling window of the same length probes it, and the hits are
extended to the full passage.

Documents are handled in chunks. A chunk sends packed arrays of window hashes, sorted by
bucket, so that a window costs four bytes in the shuffle instead of a row. What comes
back is again a set of hashes, so nothing depends on the order of rows in a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.common import covered, pieces, runs, split_words, stored, text_bytes, window_hashes, word_hashes
from contrail.sources.tables import read_table

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


class _Chunk:
    """The words of a chunk's documents, end to end."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("id").to_pylist()
        self.words, self.lengths = [], []
        for text in table.column("text").to_pylist():
            words = split_words(text)
            self.words += words
            self.lengths.append(len(words))
        lengths = np.array(self.lengths, np.int64)
        self.starts = np.cumsum(lengths) - lengths
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        self.hashes = word_hashes(self.words)
        self.known = np.array([i is not None for i in self.ids], bool)
        self.id_values = np.array([i or 0 for i in self.ids], np.int64)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash) of the windows that lie in one document with an id."""
        at = np.arange(max(0, len(self.hashes) - n + 1))
        inside = (self.doc[at] == self.doc[at + n - 1]) & self.known[self.doc[at]]
        return at[inside], window_hashes(self.hashes, n)[inside]


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in the upper half, 32 bits of the hash in the lower."""
    return ((hashes >> _HALF) % np.uint64(buckets)) << _HALF | hashes & _LOW


def _bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    return np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << _HALF)


def _numbers(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _probes(block: int, buckets: int):
    """Per bucket, the hashes of all rolling windows and of the aligned blocks."""
    schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("windows", pa.binary()), ("blocks", pa.binary())])

    def ask(key, table):
        chunk = _Chunk(table)
        at, hashes = chunk.windows(block)
        keys = _keys(hashes, buckets)
        aligned = np.unique(keys[(at - chunk.starts[chunk.doc[at]]) % block == 0])
        keys = np.unique(keys)
        a, b = _bounds(keys, buckets), _bounds(aligned, buckets)
        low, low_aligned = keys.astype(np.uint32), aligned.astype(np.uint32)
        full = [i for i in range(buckets) if a[i] < a[i + 1]]
        return pa.table([full, [key[0].as_py()] * len(full), [low[a[i]:a[i + 1]].tobytes() for i in full],
                         [low_aligned[b[i]:b[i + 1]].tobytes() for i in full]], schema=schema)
    return ask


def _hits(table: pa.Table) -> pa.Table:
    """Of each chunk's windows, those that equal an indexed block and occur in another chunk too."""
    windows = _numbers(table.column("windows"), np.uint32)
    seen, times = np.unique(np.concatenate(windows), return_counts=True)
    live = np.intersect1d(seen[times > 1], np.concatenate(_numbers(table.column("blocks"), np.uint32)))
    found = [w[np.isin(w, live, assume_unique=True)].tobytes() for w in windows]
    out = pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "hits": pa.array(found, pa.binary())})
    return out.filter(pa.array([bool(x) for x in found], pa.bool_()))


def _extensions(min_words: int, block: int, buckets: int):
    """Every window of ``min_words`` words around a hit, with the chunk's smallest id for it."""
    schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("windows", pa.binary()), ("ids", pa.binary())])

    def ask(key, docs, answers):
        chunk = _Chunk(docs)
        live = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [
            hits.astype(np.uint64) | np.uint64(bucket) << _HALF
            for bucket, hits in zip(answers.column("bucket").to_pylist(), _numbers(answers.column("hits"), np.uint32))]))
        at, hashes = chunk.windows(block)
        hit = np.zeros(len(chunk.hashes) + 1, np.int64)
        hit[at + 1] = np.isin(_keys(hashes, buckets), live)
        hits_before = np.cumsum(hit)
        at, hashes = chunk.windows(min_words)
        near = hits_before[at + min_words - block + 1] > hits_before[at]
        hashes, ids = _smallest(hashes[near], chunk.id_values[chunk.doc[at[near]]])
        where = hashes % np.uint64(buckets)
        order = np.argsort(where, kind="stable")
        hashes, ids = hashes[order], ids[order]
        a = np.searchsorted(where[order], np.arange(buckets + 1, dtype=np.uint64))
        full = [i for i in range(buckets) if a[i] < a[i + 1]]
        return pa.table([full, [key[0].as_py()] * len(full), [hashes[a[i]:a[i + 1]].tobytes() for i in full],
                         [ids[a[i]:a[i + 1]].tobytes() for i in full]], schema=schema)
    return ask


def _smallest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, sorted, with its smallest id."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    first = np.concatenate(([True], hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, bool)
    return hashes[first], ids[first]


def _earlier(table: pa.Table) -> pa.Table:
    """For each chunk, the windows that a smaller id of another chunk holds, with that id."""
    windows, ids = _numbers(table.column("windows"), np.uint64), _numbers(table.column("ids"), np.int64)
    hashes, smallest = _smallest(np.concatenate(windows), np.concatenate(ids))
    out = []
    for chunk, w, own in zip(table.column("chunk").to_pylist(), windows, ids):
        least = smallest[np.searchsorted(hashes, w)]
        if (less := least < own).any():
            out.append((chunk, w[less].tobytes(), least[less].tobytes()))
    return pa.table([[x[i] for x in out] for i in range(3)],
                    schema=pa.schema([("chunk", pa.int64()), ("windows", pa.binary()), ("ids", pa.binary())]))


def _removed(min_words: int):
    """Mark the windows that a smaller id holds and join them to maximal passages."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("passages", pa.list_(span)), ("kept_text", pa.binary())])

    def answer(docs, answers):
        chunk = _Chunk(docs)
        at, hashes = chunk.windows(min_words)
        own = chunk.id_values[chunk.doc[at]]
        far = [np.concatenate([np.zeros(0, k)] + _numbers(answers.column(c), k)) for c, k in (("windows", np.uint64), ("ids", np.int64))]
        known, smallest = _smallest(np.concatenate((hashes, far[0])), np.concatenate((own, far[1])))
        repeated = at[smallest[np.searchsorted(known, hashes)] < own] if len(at) else at
        gone = covered(repeated, min_words, len(chunk.hashes))
        rows = []
        for i, start, size in zip(chunk.ids, chunk.starts.tolist(), chunk.lengths):
            out, words = gone[start:start + size], chunk.words[start:start + size]
            spans = runs(out) if out.any() else []
            if spans:
                words = [w for w, x in zip(words, out.tolist()) if not x]
            rows.append((i, size, size - len(words), [{"start": a, "end": b} for a, b in spans], b" ".join(words)))
        return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
    return answer


def remove_repeats(docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text",
                   chunk_bytes: int = 4 << 20, bucket_bytes: int = 12 << 20) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, the removed ``passages`` (word ranges) and
    ``kept_text``, the other words joined by one space.

    A word goes if some window of ``min_words`` words around it also starts in a document
    with a smaller id. Words lie between ASCII white space. NULL and empty texts have no
    words. A document without an id loses nothing and counts as nobody's source. Rows with
    the same id never remove each other's text; each input row gives one output row. Other
    columns are ignored. Windows are compared by 64-bit hashes.

    ``chunk_bytes`` and ``bucket_bytes`` bound the text one Python task handles at a time
    (a single longer document is a chunk of its own); raise both on large executors.
    """
    block = (min_words + 1) // 2
    total = text_bytes(docs, text_col)
    chunks, buckets = pieces(total, chunk_bytes), pieces(total, bucket_bytes)
    parts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    parts = parts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("long"))
    probes = parts.groupBy("chunk").applyInArrow(
        _probes(block, buckets), "bucket int, chunk long, windows binary, blocks binary")
    hits = stored(probes.groupBy("bucket").applyInArrow(_hits, "chunk long, bucket int, hits binary"), "repeat_hits")
    windows = parts.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(
        _extensions(min_words, block, buckets), "bucket int, chunk long, windows binary, ids binary")
    earlier = stored(windows.groupBy("bucket").applyInArrow(_earlier, "chunk long, windows binary, ids binary"), "repeat_windows")
    found = parts.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(
        _removed(min_words), "id long, n_words long, n_removed long, passages array<struct<start:long,end:long>>, kept_text binary")
    return found.select(F.col("id").alias(id_col), "n_words", "n_removed", "passages", F.col("kept_text").cast("string").alias("kept_text"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier document
    holds: word counts and the SHA-256 of the text that is left."""
    found = remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "passages")
