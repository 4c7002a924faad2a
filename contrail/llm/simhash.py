"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Candidates follow the pigeonring principle. Cut the fingerprint into ``max_bits + 1``
segments in a ring. If two fingerprints differ in at most ``max_bits`` bits, some segment
begins a chain in which the first k segments together differ in at most
k * max_bits / (max_bits + 1) bits, for every k. So the first segment is equal, and the
first two together differ in at most one bit. Both are the key of a bucket: a fingerprint is
at home under its own two segments, and also visits the keys with one bit of the second
segment cleared. The longer chains prune pairs before the full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from contrail.llm.common import pieces, split_words, stored, text_function
from contrail.llm.components import components
from contrail.sources.tables import read_table

#: Fingerprints under one key that are compared directly. Only a dense cloud of near copies
#: has more in two segments; its members link through shared neighbours (see ``_crowded_links``).
CROWDED = 20000


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = split_words(text.lower() if text else text)
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0] + ends[:-1]
    hashes = [xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at:at + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as (``row``, a struct of its columns; ``id``; ``fingerprint``, a
    signed 64-bit integer).

    A bit is 1 if it is set in more than half of the hashes of the text's word shingles,
    repeats included. ASCII letters count in lower case. A text of fewer words is one
    shingle; without words the fingerprint is 0.
    """
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    of = text_function(lambda: lambda text: signed(_fingerprint(text, shingle)), "long")
    return docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("id"), of(F.col(text_col).cast("binary")).alias("fingerprint"))


def _masks(max_bits: int) -> list[int]:
    """One mask for each segment of the fingerprint."""
    edges = [round(k * 64 / (max_bits + 1)) for k in range(max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


class _Groups:
    """Which positions are linked so far; ``add`` says whether a link is new."""

    def __init__(self, size: int):
        self.root = list(range(size))

    def find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = x = self.root[self.root[x]]
        return x

    def add(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.root[max(a, b)] = min(a, b)
        return a != b

    def labels(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.root))], np.int64)


def _keyed(prints: DataFrame, max_bits: int) -> DataFrame:
    """(ring, key, visits, fingerprint): every bucket that a fingerprint is in, about 32 and one
    for each segment."""
    signed, masks = lambda n: n - (1 << 64) if n >> 63 else n, _masks(max_bits)
    spots = []
    for ring, first in enumerate(masks):
        second = masks[(ring + 1) % len(masks)]
        spots += [(ring, signed(first | second), signed(bit)) for bit in [0, *(1 << b for b in range(64) if second >> b & 1)]]
    table = F.array(*[F.struct(F.lit(r).alias("ring"), F.lit(m).cast("long").alias("mask"), F.lit(b).cast("long").alias("bit")) for r, m, b in spots])
    bit = F.col("fingerprint").bitwiseAND(F.col("bit"))
    return prints.select("fingerprint", F.inline(table)).where((F.col("bit") == 0) | (bit != 0)).select(
        "ring", F.col("fingerprint").bitwiseAND(F.col("mask")).bitwiseXOR(bit).alias("key"), (F.col("bit") != 0).alias("visits"), "fingerprint")


def _near_links(max_bits: int):
    """Links among the fingerprints of a few buckets, without those that add no connection."""
    masks = _masks(max_bits)

    def link(table: pa.Table) -> pa.Table:
        ring, key, prints = (table.column(c).to_numpy() for c in ("ring", "key", "fingerprint"))
        visits = table.column("visits").to_numpy()
        order = np.lexsort((prints, visits, key, ring))
        ring, key, prints, visits = ring[order], key[order], prints[order].view(np.uint64), visits[order]
        groups, labels, out = _Groups(len(ring)), np.arange(len(ring)), []
        # Those at home come first in their bucket and meet all that follow.
        at, step = np.flatnonzero(~visits), 0
        while True:
            step += 1
            at = at[at + step < len(ring)]
            at = at[(key[at] == key[at + step]) & (ring[at] == ring[at + step])]
            if not len(at):
                break
            apart = at[labels[at] != labels[at + step]]
            differ = prints[apart] ^ prints[apart + step]
            keep = np.ones(len(apart), bool)
            chain = np.zeros(len(apart), np.int64)
            for k in range(1, max_bits + 1):
                chain += np.bitwise_count(differ & np.array(masks, np.uint64)[(ring[apart] + k) % (max_bits + 1)])
                keep &= chain * (max_bits + 1) <= (k + 1) * max_bits
            apart = apart[keep]
            apart = apart[np.bitwise_count(prints[apart] ^ prints[apart + step]) <= max_bits]
            new = [i for i in apart.tolist() if groups.add(i, i + step)]
            if new:
                out += [(i, i + step) for i in new]
                labels = groups.labels()
        a, b = (np.array([p[i] for p in out], np.int64) for i in (0, 1))
        return pa.table({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})
    return link


def _crowded_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints whose bucket is too large for direct comparison.

    Two fingerprints within d bits have a common neighbour within d // 2 bits of one and
    d - d // 2 of the other. Every fingerprint names its neighbours; those that name the
    same one are linked through a member that is close to it. The rows grow with the
    number of fingerprints, not with its square.
    """
    close, far = max_bits // 2, max_bits - max_bits // 2

    def around(batches):
        flips = [(0, 0)]
        for _ in range(far):
            flips = sorted({(f ^ 1 << b, (f ^ 1 << b).bit_count()) for f, _ in flips for b in range(64)} | set(flips))
        masks, bits = np.array([f for f, _ in flips], np.uint64), np.array([n for _, n in flips])
        for batch in batches:
            for value in batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64):
                yield pa.RecordBatch.from_arrays([pa.array((masks ^ value).view(np.int64)), pa.array(bits <= close),
                                                  pa.array(np.full(len(masks), value.view(np.int64)))], ["spot", "near", "a"])

    named = prints.select("fingerprint").distinct().mapInArrow(around, "spot long, near boolean, a long")
    hubs = named.where("near").groupBy("spot").agg(F.min("a").alias("b"))
    return named.join(hubs, "spot").where("a <> b").select("a", "b").distinct()


def _groups_of(rows: DataFrame, max_bits: int, crowded: int, group_rows: int) -> DataFrame:
    """(fingerprint, least, root) of every distinct fingerprint in ``rows``: the smallest ``id``
    that has it, of whatever type, and a number that all linked fingerprints share."""
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct_fingerprints")
    keyed = _keyed(prints, max_bits)
    slots = pieces(prints.count() * (max_bits + 33), group_rows)
    crowds = stored(keyed.groupBy("ring", "key").count().where(F.col("count") > crowded).drop("count"), "crowded_keys")
    slotted = keyed.join(crowds, ["ring", "key"], "left_anti").withColumn("slot", F.pmod(F.xxhash64("ring", "key"), F.lit(slots)))
    links = slotted.groupBy("slot").applyInArrow(_near_links(max_bits), "a long, b long")
    links = links.union(_crowded_links(keyed.join(crowds, ["ring", "key"], "left_semi"), max_bits))
    roots = components(links)
    return prints.join(roots, prints.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text",
                    crowded: int = CROWDED, group_rows: int = 100_000) -> DataFrame:
    """(id, fingerprint, component_id) of every row: documents whose fingerprints differ in
    at most ``max_bits`` bits (at least 1) are linked, and ``component_id`` is the smallest
    id that links reach, the document's own included.

    Texts without words share fingerprint 0 and are linked like any other. A row without an
    id is linked too, but never names a component unless all of its members lack ids; then
    ``component_id`` is NULL. Repeated rows stay. Other columns are ignored.

    Equal fingerprints meet once, whatever the number of their documents, and the rest is
    links between different fingerprints; a large group of copies makes no pairs.
    """
    rows = stored(fingerprints(docs.select(id_col, text_col), shingle, id_col, text_col).drop("row"), "fingerprints")
    groups = _groups_of(rows, max_bits, crowded, group_rows)
    named = groups.join(groups.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text",
                         crowded: int = CROWDED, group_rows: int = 100_000) -> DataFrame:
    """The rows of ``docs``, one for each group of near duplicates: that with the smallest id.
    Rows without an id stay only if no member of their group has one."""
    rows = stored(fingerprints(docs, shingle, id_col, text_col).withColumn("spot", F.monotonically_increasing_id()), "fingerprints")
    # Rows are chosen by their spot, so that texts are shuffled once, to meet the choice.
    rank = F.struct(F.col("id").isNull().alias("nameless"), "id", "fingerprint", "spot").alias("id")
    groups = _groups_of(rows.select(rank, "fingerprint"), max_bits, crowded, group_rows)
    first = groups.groupBy("root").agg(F.min("least").alias("first")).select("first.spot")
    return rows.join(first, "spot").select("row.*")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and near-duplicate group."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
