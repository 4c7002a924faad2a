"""Chat formatting: conversations merged into prefix trees and packed as tokens for training.

Conversations that begin with the same turns share them. Sorted by their turns, they are in
the depth-first order of the tree, and each one adds only the turns that the one before it
lacks. The result is a series of packs: token ids in which shared turns stand once, the
position of every token in its conversation, and for every turn the earlier tokens that it
may attend to.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. The two marks are single tokens that follow the vocabulary's own ids, and roles and
texts are encoded apart from them, so a turn has the same ids wherever it stands. Within
roles and texts ``<|`` is written ``<||``, and a line break in a role ``<|n|>``, so nothing
that a text says can pass for a mark, not even once the ids are decoded.
"""

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contrail.llm.tokens import default_ranks, read_ranks, text_encoder

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\|(?:\||n\|>)")

_RANGES = "array<struct<start:long,end:long>>"
PACKS = (f"token_ids array<int>, position_ids array<int>, turns array<struct<start:long,end:long,position:long,attends:{_RANGES}>>, "
         f"loss {_RANGES}, conversations array<struct<conv_id:long,turn:long>>")
READ = "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"
# Conversations whose new turns are encoded together, and conversations read back together.
_TOGETHER = 50


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "<|" if m[0] == "<||" else "\n", text)


def with_marks(tokens: list[bytes]) -> list[bytes]:
    """The vocabulary of packs: the tokens, then the marks that begin and end a turn."""
    return [*tokens, START.encode(), END.encode()]


class _Pack:
    """Tokens under construction. ``path`` holds the turns of the last conversation and where they are."""

    def __init__(self):
        self.ids, self.positions, self.size, self.path = [], [], 0, []
        self.turns, self.loss, self.conversations = [], [], []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int, turns: list[tuple[str, str]], written: dict, learn: str) -> None:
        del self.path[self.shared(turns):]
        for turn in turns[len(self.path):]:
            ids, text_size = written[turn]
            start, end = self.size, self.size + len(ids)
            attends, position = [], 0
            if self.path:
                above = self.turns[self.path[-1][1]]
                attends, position = list(above["attends"]), above["position"] + above["end"] - above["start"]
                first = attends.pop()["start"] if attends and attends[-1]["end"] == above["start"] else above["start"]
                attends.append({"start": first, "end": above["end"]})
            if turn[0] == learn:
                self.loss.append({"start": end - 1 - text_size, "end": end - 1})
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": end, "position": position, "attends": attends})
            self.ids.append(ids)
            self.positions.append(np.arange(position, position + len(ids), dtype=np.int32))
            self.size = end
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def row(self) -> dict:
        return {"token_ids": np.concatenate(self.ids), "position_ids": np.concatenate(self.positions), "turns": self.turns,
                "loss": self.loss, "conversations": self.conversations}


def _written(turns: list[tuple[str, str]], encode, marks: int) -> dict:
    """The token ids of every turn, and how many of them are its text's."""
    roles = encode([(escape(role).replace("\n", "<|n|>") + "\n").encode() for role, _ in turns])
    texts = encode([escape(text).encode() for _, text in turns])
    start, end = np.array([marks], np.int32), np.array([marks + 1], np.int32)
    return {turn: (np.concatenate([start, role, text, end]), len(text)) for turn, role, text in zip(turns, roles, texts)}


def pack_conversations(rows: DataFrame, ranks_path: str, max_tokens: int = 32_768, max_conversations: int = 500, learn: str = "assistant") -> DataFrame:
    """Packs of the conversations in ``rows`` (conv_id, turn, role, text; one row a turn).

    Each pack has its ``token_ids`` by the rank file at ``ranks_path`` (see ``with_marks``);
    ``position_ids``, the place of each token in its conversation; its ``turns`` (where they
    stand, the ``position`` of their first token, and the ranges of earlier tokens they
    ``attend`` to, beside their own tokens up to each one); the ``loss`` ranges, which hold
    the texts of role ``learn``; and its ``conversations``, each with its last turn. All
    ranges count tokens, with the end exclusive.

    A pack ends when it would exceed ``max_tokens`` (a single longer conversation is a pack of
    its own) or ``max_conversations``; the next one begins with the shared turns again. So a
    first turn that very many conversations share is spread over many packs and tasks.

    NULL roles and texts are empty. Turns of a conversation with equal numbers are ordered by
    role and text, and all are kept; a NULL number comes first. Rows without a conv_id form
    one conversation. Other columns are ignored.
    """
    schema, tokens = to_arrow_schema(StructType.fromDDL(PACKS)), read_ranks(ranks_path)
    make, marks = text_encoder(rows.sparkSession, tokens), len(tokens)
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", text("role"), text("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    key = F.transform("turns", lambda t: F.xxhash64(t.role, t.text))
    ordered = turns.withColumn("key", key).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").select("conv_id", "turns")

    def pack(batches):
        encode, current = make(), _Pack()
        for batch in batches:
            for at in range(0, batch.num_rows, _TOGETHER):
                told = [(r["conv_id"], [(t["role"], t["text"]) for t in r["turns"]]) for r in batch.slice(at, _TOGETHER).to_pylist()]
                written = _written(list({turn: None for _, turns in told for turn in turns}), encode, marks)
                for conv_id, turns in told:
                    more = sum(len(written[t][0]) for t in turns[current.shared(turns):])
                    if current.conversations and (current.size + more > max_tokens or len(current.conversations) >= max_conversations):
                        yield pa.RecordBatch.from_pylist([current.row()], schema)
                        current = _Pack()
                    current.add(conv_id, turns, written, learn)
        if current.conversations:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return ordered.mapInArrow(pack, PACKS)


def read_packs(packs: DataFrame, ranks_path: str) -> DataFrame:
    """The conversations that packs hold, decoded from the tokens that their last turns attend
    to: ``turns`` as they were, the ``loss_text`` and the length of the formatted text."""
    schema = to_arrow_schema(StructType.fromDDL(READ))
    vocabulary = packs.sparkSession.sparkContext.broadcast(with_marks(read_ranks(ranks_path)))

    def read(batches):
        tokens = vocabulary.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, turns, loss, conversations = (batch.column(i)[row].as_py() for i in range(4))
                parts = [tokens[i] for i in ids]
                data, at = b"".join(parts), np.cumsum([0, *map(len, parts)])
                text = lambda ranges: b"".join(data[at[x["start"]]:at[x["end"]]] for x in ranges).decode()
                starts, out = [x["start"] for x in loss], []
                for n, conversation in enumerate(conversations, 1):
                    last = turns[conversation["turn"]]
                    seen = [*last["attends"], last]
                    formatted = text(seen)
                    learned = [loss[i] for x in seen for i in range(bisect_left(starts, x["start"]), bisect_left(starts, x["end"]))]
                    out.append({"conv_id": conversation["conv_id"], "turns": [{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(formatted)],
                                "loss_text": "".join(unescape(text([x])) for x in learned), "formatted_chars": len(formatted)})
                    if len(out) == _TOGETHER or n == len(conversations):
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []

    return packs.select("token_ids", "turns", "loss", "conversations").mapInArrow(read, READ)


def conversation_digests(rows: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Every conversation after formatting and reading back: its turns, the text under the
    loss mask, and their digests."""
    path = ranks_path or default_ranks()
    found = read_packs(pack_conversations(rows, path), path)
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
