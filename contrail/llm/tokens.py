"""Byte-level BPE: encode text with a published rank file, decode ids back to bytes.

The merging is done by sentencepiece. Its model is written straight from the rank file:
each token becomes a piece in which every byte stands as one character, scored by its
negative rank, so that the merge of the lowest rank always comes first. Text is split by
the vocabulary's pattern before, and each match is encoded by itself.
"""

import base64
import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.common import batch_function
from contrail.sources.tables import read_table

#: The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space between two other characters always begins a match, so text is cut there first.
_WORDS = re.compile(r" (?<=\S )(?=\S)")
# How many words a task remembers with their ids, and the characters of the longest one.
_MEMORY, _LONGEST = 500_000, 40


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id. Ids run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _as_text(token: bytes) -> str:
    """Byte b as the character of code point b; 0, which a piece may not hold, as 256."""
    return token.decode("latin-1").replace("\0", "\u0100")


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""
    def varint(n):
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out + bytes([n]))

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def serialised_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are those of ``tokens``; the unknown piece that
    the format asks for comes last and is never used."""
    pieces = [_field(1, _field(1, _as_text(t).encode()) + _field(2, float(-i))) for i, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)))  # model type 2 is BPE
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normaliser


def _encoder(model, tokens):
    """A function from UTF-8 texts to ids. Words seen lately are looked up."""
    def make():
        bpe = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        split = regex.compile(PATTERN).findall
        whole = {_as_text(t): [i] for i, t in enumerate(tokens.value)}
        seen: dict[str, bytes] = {}

        def encode(words: list[str]) -> list[bytes]:
            """A match that is a token needs no merging, as in the vocabulary's own library."""
            letters = lambda w: w[1:].isalpha() and (w[0] == " " or w[0].isalpha())  # one match, no need to split
            matches = [[_as_text(m.encode()) for m in ((w,) if letters(w) else split(w))] for w in words]
            rest = list({m for found in matches for m in found if m not in whole})
            merged = dict(zip(rest, bpe.encode(rest, num_threads=1))) if rest else {}
            return [array("i", [i for m in found for i in whole.get(m) or merged[m]]).tobytes() for found in matches]

        def run(texts):
            parts = [_WORDS.split(t.decode()) if t else [""] for t in texts]
            found = [list(map(seen.get, p[1:])) for p in parts]
            rest = list({w for p, ids in zip(parts, found) if None in ids for w, x in zip(p[1:], ids) if x is None})
            new = dict(zip(rest, encode([" " + w for w in rest])))
            out = []
            for head, p, ids in zip(encode([p[0] for p in parts]), parts, found):
                if None in ids:
                    ids = [new[w] if x is None else x for w, x in zip(p[1:], ids)]
                out.append(np.frombuffer(head + b"".join(ids), np.int32))
            if len(seen) + len(new) > _MEMORY:
                seen.clear()
            seen.update((w, ids) for w, ids in new.items() if len(w) <= _LONGEST)
            return out
        return run
    return make


def text_encoder(spark: SparkSession, tokens: list[bytes]):
    """A function that each task calls once. It gives a function from a list of UTF-8 texts
    (None is empty) to their token ids. The vocabulary is sent to the tasks."""
    context = spark.sparkContext
    return _encoder(context.broadcast(serialised_model(tokens)), context.broadcast(tokens))


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """The rows of ``docs`` with the text's token ids in ``ids_col`` (which replaces a column
    of that name). There are no special tokens: their strings are ordinary text. NULL and
    empty texts have no ids; repeated rows are encoded alike and all kept. The rank file is read once, here, and sent to the tasks."""
    make = text_encoder(docs.sparkSession, read_ranks(ranks_path))
    return docs.withColumn(ids_col, batch_function(make, "array<int>")(F.col(text_col).cast("binary")))


def decode_ids(rows: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """The rows with the bytes that the ids stand for in ``bytes_col``. NULL gives no bytes."""
    tokens = rows.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(tokens.value, pa.binary())
        for ids in batches:
            starts = pc.subtract(ids.offsets, ids.offsets[0])
            yield pc.binary_join(pa.ListArray.from_arrays(starts, table.take(ids.flatten())), b"")

    return rows.withColumn(bytes_col, F.arrow_udf(decode, "binary")(F.col(ids_col)))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    path = ranks_path or default_ranks()
    rows = decode_ids(encode_texts(read_table(spark, base_dir, "documents").select("doc_id", "text"), path), path)
    return rows.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
