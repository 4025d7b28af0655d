"""Pack tokenized documents into training sequences of several lengths.

Each document's ids are cut at the longest window; what is left of it goes to the tier of the
smallest window that holds it. Every tier packs its own pieces. A window's gap is filled from
shorter tiers first, largest fitting piece first, and by cutting one piece when none fits, so
that a sequence ends up exactly full. Full sequences of one tier are dealt into step groups of
equal token count.

Packing runs inside each input partition over a bounded pool of pieces: there is no shuffle, and
neither a long document nor a frequent source gathers anywhere. At most one sequence per
partition is left unfilled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidewater.llm.byte_bpe import encode_document, load_encoder

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window int, step_id bigint"
)
_FIELDS = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length")]
    + [("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step_id", pa.int64())]
)
#: Sequence and step numbers of a partition start at its index times this.
_SPAN = 1 << 33


class Packer:
    """Packs pieces ``(length, n, doc_id, start, ids, doc_tokens)`` of one partition into sequences.

    ``windows`` are the tier sizes in ascending order. ``rows`` gathers finished pieces.
    """

    def __init__(self, windows: tuple[int, ...], step_tokens: int, first_id: int):
        self.windows, self.step_tokens = windows, step_tokens
        self.tiers: list[list[tuple]] = [[] for _ in windows]
        self.rows: list[tuple] = []
        self.sequence = self.next_step = first_id
        self.steps: dict[int, tuple[int, int]] = {}
        self.pooled = self.pieces = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        top, n = self.windows[-1], len(ids)
        whole = n - n % top
        for start in range(0, whole, top):
            self._emit(top, [self._piece(doc_id, start, ids[start : start + top], n)])
        if n > whole:
            self._pool(self._piece(doc_id, whole, ids[whole:].copy(), n))  # a view would hold the whole text's ids

    def _piece(self, doc_id, start, ids, doc_tokens) -> tuple:
        self.pieces += 1  # unique, so that sorting never compares arrays
        return len(ids), self.pieces, doc_id, start, ids, doc_tokens

    def _pool(self, piece: tuple) -> None:
        tier = next(i for i, w in enumerate(self.windows) if piece[0] <= w)
        insort(self.tiers[tier], piece)
        self.pooled += 1

    def _take(self, tier: int, gap: int) -> tuple | None:
        """The largest pooled piece of this tier or a shorter one that fits ``gap``."""
        for pieces in reversed(self.tiers[: tier + 1]):
            if at := bisect_right(pieces, gap, key=lambda p: p[0]):
                self.pooled -= 1
                return pieces.pop(at - 1)
        return None

    def _cut(self, tier: int, gap: int) -> tuple | None:
        """The first ``gap`` ids of the smallest pooled piece; its rest returns to the pool."""
        for pieces in self.tiers[: tier + 1]:
            if pieces:
                n, _, doc_id, start, ids, total = pieces.pop(0)
                self.pooled -= 1
                self._pool(self._piece(doc_id, start + gap, ids[gap:], total))
                return self._piece(doc_id, start, ids[:gap], total)
        return None

    def pack(self, keep: int = 0) -> None:
        """Fill sequences, longest tier first, until at most ``keep`` pieces are pooled."""
        for tier in reversed(range(len(self.windows))):
            while self.tiers[tier] and self.pooled > keep:
                gap, parts = self.windows[tier], []
                while gap and (piece := self._take(tier, gap) or self._cut(tier, gap)):
                    parts.append(piece)
                    gap -= piece[0]
                if gap:  # the pool is empty: these wait for more, or end the partition
                    for piece in parts:
                        self._pool(piece)
                    return
                self._emit(self.windows[tier], parts)

    def finish(self) -> None:
        self.pack()
        if rest := [p for tier in self.tiers for p in tier]:
            self._emit(self.windows[-1], rest)
            self.tiers = [[] for _ in self.windows]

    def _emit(self, window: int, parts: list[tuple]) -> None:
        step, room = self.steps.get(window, (0, 0))
        if room < window:
            step, room = self.next_step, self.step_tokens
            self.next_step += 1
        self.steps[window] = step, room - window
        offset = 0
        for n, _, doc_id, start, ids, total in parts:
            self.rows.append((doc_id, start, n, ids.tobytes(), total, self.sequence, offset, window, step))
            offset += n
        self.sequence += 1


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    windows: tuple[int, ...] = (128, 256, 512, 1024),
    step_tokens: int = 65536,
    end_id: int = 0,
    pool: int = 4096,
) -> DataFrame:
    """One row per packed piece of a document, with its ids and its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text gives
    the end id alone. Repeated rows are packed as often as they occur. An empty table gives no
    rows. ``pool`` bounds the pieces a task holds back to choose from. All ids of a document are
    covered once by its pieces; ``window`` is the sequence's tier and ``step_id`` its step group,
    which holds ``step_tokens`` ids of one tier (the last group of a partition fewer).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        packer = Packer(tuple(sorted(windows)), step_tokens, TaskContext.get().partitionId() * _SPAN)

        def ready() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode_document(encoder, text.as_py(), end_id))
                if packer.pooled > pool:
                    packer.pack(pool // 2)
                if len(packer.rows) > pool:
                    yield ready()
        packer.finish()
        if packer.rows:
            yield ready()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
