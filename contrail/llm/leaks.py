"""Benchmark decontamination: find and remove benchmark passages in training documents.

The benchmark's word windows are hashed into a set that is sent to every task. Each task
looks up the rolling windows of its documents and compares the words of each hit, so a
hash collision marks nothing.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.common import covered, pieces, runs, text_bytes, text_function, window_hashes, word_hashes
from contrail.sources.tables import read_table

# Words are runs of digits, ASCII letters in lower case and non-ASCII characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_CLEAN = bytes(b if _WORD.fullmatch(bytes([b])) else 32 for b in bytes(range(256)).lower())

_FOUND = ("struct<n_words:long, n_hit:long, spans:array<struct<start:long,end:long>>, "
          "items:array<string>, kept_text:string>")


def _words(text: bytes | None) -> list[bytes]:
    return text.translate(_CLEAN).split() if text else []


class _Windows:
    """The windows of one block of the benchmark, by length and hash."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], size: int):
        owners: dict[int, dict[tuple, set]] = {}
        for item, text in items:
            words = _words(text)
            n = min(size, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                owners.setdefault(n, {}).setdefault(tuple(words[i:i + n]), set()).add(item)
        self.by_length = {}
        for n, found in owners.items():
            hashes = window_hashes(word_hashes([w for window in found for w in window]), n)[::n]
            self.by_length[n] = np.sort(hashes), found

    def find(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words a window covers, and the items whose windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        for n, (known, found) in self.by_length.items():
            windows = window_hashes(hashes, n)
            if not len(windows):
                continue
            at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            same = [(i, owners) for i in np.flatnonzero(known[at] == windows).tolist() if (owners := found.get(tuple(words[i:i + n])))]
            if same:
                hit |= covered(np.array([i for i, _ in same]), n, len(words))
                items.update(*{id(owners): owners for _, owners in same}.values())
        return hit, items


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text.lower())]
    out, at = [], 0
    for start, end in spans:
        out.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join(out) + text[at:]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """The rows of ``docs`` with a struct column ``leak`` (which replaces one of that name):

    ``n_words``, ``n_hit`` (words inside an occurrence of a benchmark window), ``spans``
    (the hit word ranges), ``items`` (ids, as text, of the benchmark items with occurring
    windows, sorted) and ``kept_text`` (the text without the hit spans).

    A window is ``window`` consecutive words of an item; a shorter item is one window. NULL
    and empty texts have no words and no windows. An item without an id marks words but is
    not listed; repeated items count once.

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` of text, so a
    larger one takes more passes, not more memory.
    """
    spark, blocks = docs.sparkSession, pieces(text_bytes(benchmark, item_text_col), block_bytes)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    sent = [spark.sparkContext.broadcast(_Windows([tuple(r) for r in items.where(
        F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).distinct().collect()], window)) for k in range(blocks)]

    def make():
        def scan(text):
            words = _words(text)
            hashes = word_hashes(words)
            hit, found = np.zeros(len(words), bool), set()
            for block in sent:
                more, names = block.value.find(words, hashes)
                hit |= more
                found |= names
            spans = runs(hit) if hit.any() else []
            return {"n_words": len(words), "n_hit": int(hit.sum()), "spans": [{"start": a, "end": b} for a, b in spans],
                    "items": sorted(found - {None}), "kept_text": _without(text, spans).decode() if spans else text and text.decode()}
        return scan

    return docs.withColumn("leak", text_function(make, _FOUND)(F.col(text_col).cast("binary")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words that occur in the benchmark, and the
    benchmark items they come from."""
    found = find_leaks(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "leak.items"), 256).alias("items_sha256"), (F.col("leak.n_hit") > 0).alias("contaminated"))
