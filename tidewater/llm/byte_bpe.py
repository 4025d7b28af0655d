"""Byte-level BPE token ids, as the ``tokenizers`` file of a vocabulary defines them."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, to that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points
    from 256 on, in byte order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def load_encoder(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE file whose token ids follow its merge order."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("byte-bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode_document(encoder: tiktoken.Encoding, text: str | None, end_id: int) -> np.ndarray:
    """Ids of one whole text, then ``end_id``; a null text counts as empty."""
    text = text or ""
    special = {mark for mark in encoder.special_tokens_set if mark in text}
    ids = encoder.encode_to_numpy(text, allowed_special=special, disallowed_special=())
    return np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
