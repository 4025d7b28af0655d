"""Chat training sequences that hold shared beginnings of conversations once.

A turn is written as ``<s>role[INST]text</s>``; marks that occur inside a role or text are
escaped, so that the turns can be read back exactly. Conversations are sorted by the chain of
their turns' hashes, which is the depth-first order of their prefix tree. A sequence is filled by
walking down that order: turns that a conversation shares with the one before it are there
already, and only the rest is added, as new nodes of the tree.

Each node carries the position id of its first token, counted along its own conversation, and the
intervals of the sequence that its tokens may attend to besides their own node: its ancestors. A
sequence is bounded, and a beginning that more conversations share than fit is written once in
each sequence, since attention doesn't reach from one to another. So a very common first turn
spreads over many tasks. Equal conversations are one path of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.byte_bpe import load_encoder
from tidewater.llm.common import cut_lineage

OPEN, BODY, CLOSE = "<s>", "[INST]", "</s>"
_MARK = regex.compile(r"(?<=[<\[])(\\*)(?=/?(?:s>|INST\]))")
_TURN = regex.compile(r"<s>(.*?)\[INST\](.*?)</s>", regex.DOTALL)

_SPAN = "struct<start: int, end: int>"
SEQUENCE_SCHEMA = (
    f"sequence_id bigint, ids binary, nodes array<struct<start: int, end: int, position: int, loss: {_SPAN}, attends: array<{_SPAN}>>>, "
    "conversations array<struct<chat: string, node: int>>"
)
_span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FIELDS = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("nodes", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("loss", _span), ("attends", pa.list_(_span))]))),
        ("conversations", pa.list_(pa.struct([("chat", pa.string()), ("node", pa.int32())]))),
    ]
)


def escape(text: str) -> str:
    """``text`` with a backslash more inside everything that looks like a mark."""
    return _MARK.sub(lambda m: "\\" + m[1], text)


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[1][1:], text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``turns`` in order, their hash chain ``path`` and ``chat``.

    ``chat`` names what is said: conversations with equal roles and texts share it.
    """
    said = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    told = turns.groupBy("conv_id").agg(F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, names = [], []
            for said in batch.column(1).to_pylist():
                digest, path = b"", []
                for turn in said:
                    digest = hashlib.sha256(digest + f"{len(turn['role'])} {turn['role']}{turn['text']}".encode("utf-8", "replace")).digest()
                    path.append(digest[:8])
                paths.append(b"".join(path))
                names.append(digest.hex())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.binary()), pa.array(names, pa.string())], [*batch.schema.names, "path", "chat"])

    return told.mapInArrow(chained, "conv_id bigint, turns array<struct<role: string, text: string>>, path binary, chat string")


class TreeWriter:
    """Fills sequences with conversations that come in the order of their paths."""

    def __init__(self, encoder, learned: str, max_tokens: int, first_id: int):
        self.encode, self.learned, self.max_tokens, self.next_id = encoder.encode_ordinary, learned, max_tokens, first_id
        self._clear()

    def _clear(self) -> None:
        self.ids: list[int] = []
        self.nodes: list[dict] = []
        self.held: list[dict] = []
        self.stack: list[tuple[bytes, int]] = []  # turn hash and node number along the latest conversation

    def close(self) -> tuple | None:
        row = (self.next_id, np.array(self.ids, "<u4").tobytes(), self.nodes, self.held) if self.held else None
        self.next_id += row is not None
        self._clear()
        return row

    def add(self, chat: str, path: bytes, turns: list[dict]) -> tuple | None:
        """Add a conversation; returns a finished sequence if it had no room left."""
        keys = [path[i : i + 8] for i in range(0, len(path), 8)]
        shared = 0
        while shared < min(len(keys), len(self.stack)) and self.stack[shared][0] == keys[shared]:
            shared += 1
        coded = [self._turn(t["role"], t["text"]) for t in turns[shared:]]
        done = None
        if self.ids and len(self.ids) + sum(len(a) + len(b) + len(c) for a, b, c in coded) > self.max_tokens:
            done = self.close()
            coded, shared = [self._turn(t["role"], t["text"]) for t in turns[:shared]] + coded, 0
        del self.stack[shared:]
        for key, turn, (head, body, tail) in zip(keys[shared:], turns[shared:], coded):
            start, attends, position = len(self.ids), [], 0
            if self.stack:
                parent = self.nodes[self.stack[-1][1]]
                attends = [dict(span) for span in parent["attends"]]
                if attends and attends[-1]["end"] == parent["start"]:
                    attends[-1]["end"] = parent["end"]
                else:
                    attends.append({"start": parent["start"], "end": parent["end"]})
                position = parent["position"] + parent["end"] - parent["start"]
            self.ids += head + body + tail
            text = start + len(head)
            loss = {"start": text, "end": text + len(body) if turn["role"] == self.learned else text}
            self.stack.append((key, len(self.nodes)))
            self.nodes.append({"start": start, "end": len(self.ids), "position": position, "loss": loss, "attends": attends})
        self.held.append({"chat": chat, "node": self.stack[-1][1]})
        return done

    def _turn(self, role: str, text: str) -> tuple[list[int], list[int], list[int]]:
        return self.encode(OPEN + escape(role) + BODY), self.encode(escape(text)), self.encode(CLOSE)


def chat_sequences(told: DataFrame, tokenizer: str, max_tokens: int = 16384, learned: str = "assistant") -> DataFrame:
    """Training sequences over the distinct conversations of ``told``, a result of ``chats``.

    ``ids`` are a sequence's tokens. Of each node in ``nodes``, ``start`` and ``end`` bound its
    tokens, ``loss`` those to learn from (the texts of role ``learned``), and ``attends`` its
    ancestors' intervals. ``conversations`` names the last node of each conversation. A sequence
    has at most ``max_tokens`` ids unless a single conversation has more.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = TreeWriter(load_encoder(tokenizer), learned, max_tokens, TaskContext.get().partitionId() << 33)
        ready = lambda row: pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _FIELDS)], schema=_FIELDS)
        for batch in batches:
            for at in range(batch.num_rows):
                if row := writer.add(*(c[at].as_py() for c in batch.columns)):
                    yield ready(row)
        if row := writer.close():
            yield ready(row)

    distinct = told.groupBy("chat").agg(F.first("path").alias("path"), F.first("turns").alias("turns"))
    return distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(write, SEQUENCE_SCHEMA)


def read_chats(sequences: DataFrame, tokenizer: str) -> DataFrame:
    """Conversations as a model sees them: ``chat``, ``formatted`` text, ``turns`` and ``loss_text``.

    A conversation's tokens are those of its last node and of the intervals that node attends to.
    ``loss_text`` joins the texts to learn from, with nothing between them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_encoder(tokenizer).decode
        for batch in batches:
            for at in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[at].as_py(), "<u4")
                nodes, rows = batch.column("nodes")[at].as_py(), []
                learned = [(n["loss"]["start"], n["loss"]["end"]) for n in nodes]
                starts = [n["start"] for n in nodes]
                for chat in batch.column("conversations")[at].as_py():
                    last = nodes[chat["node"]]
                    spans = [(s["start"], s["end"]) for s in [*last["attends"], last]]
                    text = decode(np.concatenate([ids[a:b] for a, b in spans]).tolist())
                    inside = [learned[i] for a, b in spans for i in range(*np.searchsorted(starts, (a, b)))]
                    loss = "".join(unescape(decode(ids[a:b].tolist())) for a, b in inside)
                    rows.append((chat["chat"], text, [{"role": r, "text": t} for r, t in parse_turns(text)], loss))
                turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                kinds = (pa.string(), pa.string(), turn, pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["chat", "formatted", "turns", "loss_text"])

    return sequences.mapInArrow(read, "chat string, formatted string, turns array<struct<role: string, text: string>>, loss_text string")


def format_chats(turns: DataFrame, tokenizer: str, max_tokens: int = 16384) -> DataFrame:
    """``conv_id`` with ``formatted``, ``turns`` and ``loss_text``, read back from the sequences.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A null role or text
    counts as empty. Turns of one conversation are ordered by ``turn``, nulls first, then by role
    and text; repeated rows are repeated turns. An empty table gives no rows.
    """
    told = chats(turns)
    sequences = chat_sequences(told, tokenizer, max_tokens).transform(cut_lineage)
    return told.select("conv_id", "chat").join(read_chats(sequences, tokenizer), "chat").drop("chat")
