"""BPE encoding and decoding with a deterministic automaton over tokens.

The automaton's arcs carry tokens, and a path from its start spells a text as exactly one token
sequence: that which the merge rules produce. It begins as one state with an arc back to itself
for every single letter. Each merge rule ``u v -> t``, in order of priority, then adds a gadget:

* arcs labelled ``u`` lead to a copy of the state they led to, from which the arc ``v`` is cut;
* an arc ``t`` goes from every state that has an arc ``u`` to where ``v`` led.

All arcs with one label lead to the same state, so a state is named by that label, and a gadget
costs two table entries: the cut, and where ``t`` comes from. Whether a state has an arc follows
from those entries and is kept in a transition table once it has been asked for.

A word is encoded by moving over its letters: a token that spells the next letters is taken if the
state reached so far has an arc for it. Only one token sequence reaches each letter. Decoding
emits the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewater.llm.byte_bpe import byte_letters

#: Words and transitions that a task remembers at most, each.
_REMEMBER = 800_000
_END = 1 << 60


class MergeAutomaton:
    """Token automaton of ``merges`` (pairs of token texts, by priority) over ``vocab`` (text to id).

    ``end`` is a mark that the last token of a word carries.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.end = end
        self.cut: dict[tuple[int, int], int] = {}
        self.leads: dict[int, tuple[int, int]] = {}
        self.leaves: dict[int, tuple[int, int]] = {}
        self.table: dict[tuple[int, int], bool] = {}
        made = {a + b for a, b in merges}
        self.tokens = {text: i for text, i in vocab.items() if text not in made}
        for time, (a, b) in enumerate(merges):
            u, v, t = vocab.get(a), vocab.get(b), vocab.get(a + b)
            if a in self.tokens and b in self.tokens and t is not None and self._has_arc(u, v):
                self.cut[u, v] = time
                if a + b not in self.tokens:
                    self.tokens[a + b] = t
                    self.leads[t], self.leaves[t] = (v, time), (u, time)
        self.reach: dict[str, int] = {}  # letters of the longest token that begins with these four
        for text in self.tokens:
            size = len(text.removesuffix(end) if end else text)
            if size > 3:
                self.reach[text[:4]] = max(size, self.reach.get(text[:4], 0))

    def _has_arc(self, last: int, label: int) -> bool:
        """Whether the state that ``last`` leads to has an arc ``label``."""
        until = _END
        while True:
            state, before = last, until
            while True:  # this state, and those that it was copied from
                if self.cut.get((state, label), _END) < before:
                    return False
                if state not in self.leads:
                    break
                state, time = self.leads[state]
                before = min(before, time)
            if label not in self.leaves:
                return True
            label, time = self.leaves[label]  # the arc was added where this one was, at that time
            until = min(until, time + 1)

    def follows(self, last: int, label: int) -> bool:
        known = self.table.get((last, label))
        if known is None:
            if len(self.table) >= _REMEMBER:
                self.table.clear()
            known = self.table[last, label] = self._has_arc(last, label)
        return known

    def encode(self, letters: str) -> list[int]:
        """The token ids of one word.

        Longer tokens are tried first. No letter is reached twice, so going back stays cheap.
        """
        size, tokens, table, reach, end = len(letters), self.tokens, self.table, self.reach, self.end
        ids: list[int] = []
        starts: list[int] = []
        seen: set[int] = set()
        at, stop = 0, min(size, reach.get(letters[:4], 3))
        while at < size:
            while stop > at:
                if stop not in seen:
                    token = tokens.get(letters[at:stop] if stop < size else letters[at:] + end)
                    if token is not None and (not ids or table.get((ids[-1], token)) or self.follows(ids[-1], token)):
                        break
                stop -= 1
            if stop > at:
                seen.add(stop)
                ids.append(token)
                starts.append(at)
                at, stop = stop, min(size, stop + reach.get(letters[stop : stop + 4], 3))
            elif ids:
                ids.pop()
                at, stop = starts.pop(), at - 1
            else:
                raise ValueError(f"the vocabulary cannot spell {letters!r}")
        return ids


class WordTokenizer:
    """Tokenizer file with lower-cased text, a split pattern and marked word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: text for text, i in [*model["vocab"].items(), *self.special.items()]}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = {b: c for c, b in byte_letters().items()}
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() and word.isprintable() else word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return array("I", self.automaton.encode(spelled)).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a text between two spaces: a word, or several."""
        if (ids := self.known.get(piece)) is None:
            if len(self.known) >= _REMEMBER:
                self.known.clear()
            words = self.words.findall(piece)
            ids = self._word(piece) if words == [piece] else b"".join(map(self._piece, words))
            self.known[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.apart.split(text or "") if self.special else [text or ""]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            if not part.isascii():  # lower case letter by letter: no sigma of its own at a word's end
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # no word has a space, so pieces between spaces are looked up whole; the separators
            # 28 to 31 are spaces to split() but not to the pattern
            pieces = [part] if regex.search("[\x1c-\x1f]", part) else part.split()
            known = self.known
            out += [known.get(p) or self._piece(p) for p in pieces]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, with a space between two."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of ``docs``.

    Null and empty texts have no ids and decode to an empty text. Repeated rows are kept; other
    columns than ``doc_id`` and ``text`` are ignored. An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_tokenizer(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [words.encode(t.as_py()) for t in part.column(1)]
                texts = [words.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
