"""Align the tokens of two tokenizers over the same text, and count over all documents
which ids stand for the same bytes.

Both token lists cover the text's bytes. Interval coalescing finds the shortest stretches
that both lists cut out alike: sort all tokens by their start, keep the running maximum of
their ends, and break where a start reaches it. Within such a group every token of the one
side is linked with every token of the other.

The counts of linked id pairs grow with the corpus, so they are never sent whole to a task.
Documents are bundled, a bundle asks for the pairs that occur in it, and it gets theirs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contrail.llm.common import stored
from contrail.llm.tokens import PATTERN
from contrail.sources.tables import read_table

# Neither tokenizer joins a space with what comes before it, unless that is white space too.
_WORDS = re.compile(r" (?<=\S )(?=\S)")
# Characters of words, and 16 for each word, that a task remembers with their ids.
_MEMORY = 16_000_000
# Bytes of text that are aligned at once; a longer document goes alone.
_AT_ONCE = 1 << 20
# Linked pairs, repeats across documents included, that one bundle holds at most.
_BUNDLE = 1 << 20

_RESULT = "n_a long, n_b long, n_groups long, n_links long, pairs array<long>, times array<int>, groups "
_GROUPS = "array<struct<a:array<int>,b:array<int>>>"


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable Latin-1
    characters stand for themselves, the others follow from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenizerPair:
    """A byte-level BPE (JSON file) and a sentencepiece model, side by side."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        model, letters = json.loads(byte_level)["model"], _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if letters.keys() >= set(token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary do not follow its merges")
        self.a = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.length_a, self.length_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        numbers = [str(i).encode() for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.written = [n + mark for mark in (b",", b"|", b";", b"") for n in numbers]
        self.written_length = np.array(list(map(len, self.written)), np.int64)
        self.by_word = not any(b" " in x.lstrip(b" ") for x in self.bytes_b)
        self._forget()

    def _forget(self) -> None:
        """Words seen lately, with the place of their ids: ``ids[side][first[side][word]:][:many[side][word]]``."""
        none = np.zeros(0, np.int64)
        self.seen, self.room, self.many, self.ids = {}, _MEMORY, [none, none], [none.astype(np.int32)] * 2

    def _encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side the ids of all words, one after the other, and how many each word has:
        none where a side does not give back its bytes. Words are encoded in one go, with a
        space before each, and halved where that does not work."""
        text = " ".join(words)
        whole = f" {text}".encode()
        if len(words) == 1 or not any(w[:1].isspace() or w[-1:].isspace() or not w for w in words):
            few = [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)]
            pieces = chain.from_iterable(self.b.encode(few, num_threads=1))
            found = [np.array(x, np.int32) for x in (self.a.encode_ordinary(f" {text}"), list(pieces))]
            if all(b"".join(map(names.__getitem__, x.tolist())) == whole for names, x in zip((self.bytes_a, self.bytes_b), found)):
                ends = np.cumsum([len(w.encode()) + 1 for w in words])
                cuts = [np.searchsorted(np.cumsum(length[x]), ends, "right") for length, x in zip((self.length_a, self.length_b), found)]
                return [(x, np.diff(c, prepend=0)) for x, c in zip(found, cuts)]
            if len(words) == 1:
                return [(np.zeros(0, np.int32), np.zeros(1, np.int64))] * 2
        half = len(words) // 2
        return [tuple(map(np.concatenate, zip(x, y))) for x, y in zip(self._encode(words[:half]), self._encode(words[half:]))]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side the ids of all texts, one after the other, and how many each text has.
        A space goes before each text. An empty text has no ids, nor has one where the
        tokens of a side are not its bytes."""
        parts = [_WORDS.split(t) if self.by_word else [t] for t in texts]
        words = [w for p in parts for w in p]
        if new := list(set(words).difference(self.seen)):
            # Words with white space at an end go alone, and so do not halve the others.
            new.sort(key=lambda w: w[:1].isspace() or w[-1:].isspace() or not w)
            self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
            for side, (ids, many) in enumerate(self._encode(new)):
                self.ids[side], self.many[side] = np.concatenate((self.ids[side], ids)), np.concatenate((self.many[side], many))
        at = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        text_of = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        lost = np.array([not t for t in texts])
        lost[text_of[self.many[0][at] == 0]] = True
        at, text_of = at[~lost[text_of]], text_of[~lost[text_of]]
        out = []
        for ids, many in zip(self.ids, self.many):
            first, each = (np.cumsum(many) - many)[at], many[at]
            place = np.arange(each.sum()) + np.repeat(first - np.cumsum(each) + each, each)
            out.append((ids[place], np.bincount(text_of, each, len(texts)).astype(np.int64)))
        self.room -= sum(map(len, new)) + 16 * len(new)
        if self.room < 0:
            self._forget()
        return out


def coalesced(length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every token of both sides, given their lengths in bytes."""
    ends = np.concatenate((np.cumsum(length_a), np.cumsum(length_b)))
    starts = ends - np.concatenate((length_a, length_b))
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate(([False], starts[order][1:] >= reach[:-1]))[:len(order)])
    return group[:len(length_a)], group[len(length_a):]


def _counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys with the sum of their times (1 each if none are given)."""
    if times is None:
        return np.unique(keys, return_counts=True)
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, times, len(distinct)).astype(np.int64)


def _linked(group_a, a, group_b, b, size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of all links; pair is a * size_b + b. Ids that repeat within a
    group are counted first, so a long group without common cuts stays small."""
    tokens = len(a) + len(b)
    width = int(max(a.max(initial=0), b.max(initial=0))) + 1
    many = np.bincount(group_b, minlength=int(group_a[-1]) + 1 if tokens else 0)
    times_a = times_b = None
    if many[group_a].sum() > 4 * tokens:
        (key_a, times_a), (key_b, times_b) = _counted(group_a * width + a), _counted(group_b * width + b)
        (group_a, a), (group_b, b) = np.divmod(key_a, width), np.divmod(key_b, width)
        many = np.bincount(group_b, minlength=len(many))
    repeat = many[group_a]
    left = np.repeat(np.arange(len(a)), repeat)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat((np.cumsum(many) - many)[group_a], repeat)
    times = None if times_a is None else times_a[left] * times_b[right]
    return group_a[left], a[left].astype(np.int64) * size_b + b[right], times


def _lists(values: np.ndarray, sizes: np.ndarray, kind) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, kind) if isinstance(values, np.ndarray) else values)


def _written(pair: TokenizerPair, a, group_a, b, group_b, text_of, texts: int) -> pa.Array:
    """The groups of every text in one string, as 1,2|3;4|5."""
    last = lambda group: np.append(group[1:] != group[:-1], [True] * bool(len(group)))
    ends = np.append(text_of[1:] != text_of[:-1], [True] * bool(len(text_of)))
    size = len(pair.written) // 4
    codes = np.empty(len(a) + len(b), np.int64)
    many_a, many_b = (np.bincount(g, minlength=len(text_of)) for g in (group_a, group_b))
    codes[np.arange(len(a)) + (np.cumsum(many_b) - many_b)[group_a]] = a + size * last(group_a)
    codes[np.arange(len(b)) + np.cumsum(many_a)[group_b]] = b + size * np.where(last(group_b), 2 + ends[group_b], 0)
    owner = np.repeat(text_of, many_a + many_b)
    lengths = np.bincount(owner, pair.written_length[codes], texts).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    text = b"".join(map(pair.written.__getitem__, codes.tolist()))
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(text))


def _aligned(pair: TokenizerPair, texts: list[str], as_text: bool) -> list[pa.Array]:
    """The columns of the result for a few texts."""
    (a, n_a), (b, n_b) = pair.encode(texts)
    size_b, many = len(pair.bytes_b), len(texts)
    group_a, group_b = coalesced(pair.length_a[a], pair.length_b[b])
    groups = int(group_a[-1]) + 1 if len(a) else 0
    text_of = np.zeros(groups, np.int64)
    text_of[group_a] = np.repeat(np.arange(many), n_a)
    in_group, linked, times = _linked(group_a, a, group_b, b, size_b)
    space = len(pair.bytes_a) * size_b
    keys, times = _counted(text_of[in_group] * space + linked, times)
    owner, linked = np.divmod(keys, space)
    links = np.bincount(owner, times, many).astype(np.int64)
    per_text = np.bincount(owner, minlength=many)
    per_group = np.bincount(text_of, minlength=many)
    if as_text:
        shown = _written(pair, a, group_a, b, group_b, text_of, many)
    else:
        lists = [_lists(x, np.bincount(g, minlength=groups), pa.int32()) for x, g in ((a, group_a), (b, group_b))]
        shown = _lists(pa.StructArray.from_arrays(lists, ["a", "b"]), per_group, None)
    return [pa.array(n_a), pa.array(n_b), pa.array(per_group), pa.array(links), _lists(linked, per_text, pa.int64()),
            _lists(times.astype(np.int32), per_text, pa.int32()), shown]


def _file(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def align_texts(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
                as_text: bool = False) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, pairs, times, groups) of every row of ``docs``.

    ``groups`` has the ids of both tokenizers, cut where both end a token; with ``as_text``
    they are one string, such as 1,2|3;4|5 for two groups. ``pairs`` are the
    distinct linked ids as a * (size of the second vocabulary) + b, and ``times`` says how
    often each is linked. A space goes before every text, as the second tokenizer adds one.
    NULL and empty texts, and texts that a tokenizer changes, have no tokens. Strings of
    special tokens are ordinary text. Repeated rows stay, other columns are ignored.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((_file(spark, byte_level_path), _file(spark, pieces_path)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL(_RESULT + ("string" if as_text else _GROUPS))])
    arrow = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pair = TokenizerPair(*files.value)
        for batch in batches:
            sizes = np.cumsum(np.diff(np.frombuffer(batch.column(1).buffers()[1], np.int32)[batch.column(1).offset:][:len(batch) + 1])) if len(batch) else []
            at = 0
            while at < len(batch):
                before = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, before + _AT_ONCE, "right")))
                part = batch.slice(at, end - at)
                columns = _aligned(pair, [t or "" for t in part.column(1).to_pylist()], as_text)
                yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip([part.column(0), *columns], arrow)], schema=arrow)
                at = end

    return rows.mapInArrow(align, schema)


def link_documents(aligned: DataFrame) -> DataFrame:
    """(pair, docs) of every linked id pair: the number of rows that have it."""
    return aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))


def weigh_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """The rows of ``aligned`` (a stored table) without ``pairs`` and ``times``, but with
    ``n_best``, the links whose pair is the most frequent one of its first id, ties included,
    and ``count_sum``, the sum over all links of the documents that have the pair.

    Rows are bundled by size and place in their file.
    """
    power = F.floor(F.log2(F.greatest(F.size("pairs"), F.lit(1)))).cast("int")
    rows_each = F.greatest(F.lit(1), F.lit(_BUNDLE) / F.pow(F.lit(2.0), power + 1))
    bundle = F.xxhash64(F.col("_metadata.file_path"), power, F.floor(F.col("_metadata.row_index") / rows_each))
    bundled = aligned.withColumn("bundle", bundle)
    asked = stored(bundled.select("bundle", F.explode("pairs").alias("pair")).groupBy("bundle", "pair").agg(F.count("*").alias("docs")), "bundle_pairs")
    totals = asked.groupBy("pair").agg(F.sum("docs").alias("docs"))
    best = totals.groupBy(F.floor(F.col("pair") / size_b).alias("a")).agg(F.max("docs").alias("most"))
    totals = totals.withColumn("a", F.floor(F.col("pair") / size_b)).join(best, "a").select("pair", F.col("docs").alias("count"), (F.col("docs") == F.col("most")).alias("best"))
    answers = asked.select("bundle", "pair").join(totals, "pair").select("bundle", "pair", "count", "best")
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times")]
    schema = StructType([*kept, *StructType.fromDDL("n_best long, count_sum long")])
    arrow = to_arrow_schema(schema)

    def weigh(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, known = rows.combine_chunks(), known.sort_by("pair")
        pair, count, best = (known.column(c).to_numpy() for c in ("pair", "count", "best"))
        sizes = np.concatenate(([0], np.cumsum(rows.column("pairs").combine_chunks().value_lengths().to_numpy())))
        flat = lambda name: rows.column(name).combine_chunks().flatten().to_numpy()
        at, times = np.searchsorted(pair, flat("pairs")), flat("times").astype(np.int64)
        sums = [np.concatenate(([0], np.cumsum(x)))[sizes] for x in (times * best[at].astype(np.int64), times * count[at])]
        columns = [*(rows.column(f.name) for f in kept), *(pa.chunked_array([np.diff(x)]) for x in sums)]
        return pa.table([x.cast(f.type) for x, f in zip(columns, arrow)], schema=arrow)

    return bundled.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(weigh, schema)


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with the numbers of its tokens, groups and links, the weight of its links
    over all documents, and a digest of its groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    found = align_texts(read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), pieces, as_text=True)
    found = found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
                         F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "pairs", "times")
    size_b = sentencepiece.SentencePieceProcessor(model_proto=_file(spark, pieces)).get_piece_size()
    return weigh_links(stored(found, "aligned_documents"), size_b)
