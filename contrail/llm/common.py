"""Helpers shared by the text operators: word hashes in numpy and stored steps."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from contrail.session import materialise

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. The shuffle files of the write
    go as soon as it ends, so the steps of a long job do not add up on disk, and a lost
    executor costs no earlier step."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return materialise(df, job)
    finally:
        conf.set(_CLEANUP, before)


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of text in the table; sizes the chunks and buckets of a job."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def pieces(total: int, size: int) -> int:
    """How many parts of about ``size`` make up ``total``, at least one."""
    return max(1, math.ceil(total / size))


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return); NULL has none."""
    return text.split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` consecutive word hashes."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    factor = 0x9E3779B97F4A7C15
    for k in range(n):
        out += hashes[k:k + size] * np.uint64(factor)
        factor = (factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte place, so that places that are all zero cost next to nothing
    once a shuffle or a file compresses them."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a run of ``n`` that begins at one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + n, size), -1)
    return np.cumsum(edges[:size]) > 0


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """[start, end) of every unbroken run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def batch_function(make, returns: str, rows: int = 256):
    """A function of one column that runs in Python on Arrow batches.

    ``make`` is called once per task and gives a function from a list of up to ``rows``
    values (bytes for a binary column, None for NULL) to the list of their results, of the
    type ``returns`` names.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        many = make()
        for batch in batches:
            parts = [pa.array(many(batch.slice(at, rows).to_pylist()), arrow_type) for at in range(0, len(batch), rows)]
            yield pa.concat_arrays(parts or [pa.array([], arrow_type)])

    return F.arrow_udf(run, returns)


def text_function(make, returns: str):
    """As ``batch_function``, for a function of a single value."""
    def each():
        one = make()
        return lambda values: [one(x) for x in values]
    return batch_function(each, returns)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int | None, id_col: str = "doc_id",
                   text_col: str = "text", usable: Column | None = None, features=None) -> DataFrame:
    """(id, digest, text, label) of all labelled documents, or of up to ``max_rows`` chosen by a
    hash of the id. ``id`` and ``digest``, a hash of the text, put the rows in an order that does not
    depend on how the tables are stored: see ``in_order``.

    With ``features``, a function of the text column, its result ``v`` stands in place of the text. It
    is computed before documents meet their labels, so that the join shuffles no texts.

    Only ids that ``usable`` (a condition on ``id``) admits are taken. Rows without an id or
    a label are left out; an id with several labels has their mean, rounded.
    """
    named = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    if usable is not None:
        named = named.where(usable)
    chosen = named.groupBy("id").agg(F.round(F.avg("label")).cast("int").alias("label"))
    if max_rows is not None:
        chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    taken = texts.select("id", F.xxhash64("text").alias("digest"), features("text").alias("v") if features else "text")
    return taken.join(chosen, "id")


def in_order(sample: DataFrame) -> pa.Table:
    """The rows of a sample with ``id`` and ``digest``, fetched and put in their order."""
    return sample.toArrow().sort_by([("id", "ascending"), ("digest", "ascending")])
