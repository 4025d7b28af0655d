"""Hashes of a text's words and word runs, computed on whole byte arrays with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. The letters A-Z count as a-z. Equal words have equal 64-bit hashes in every
process; unequal ones collide with negligible probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_FOLD]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of UTF-8 text begin and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word: its letters' codes times powers of an odd number, summed and mixed."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    letters = _LETTER[data[np.repeat(starts, sizes) + place]]
    return mix(np.add.reduceat(letters * powers[place], first))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... n - 1, modulo 2 to the power of 64."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size > 16:  # the same sums, as differences of sums from the first word on
        sums = np.append(np.uint64(0), np.cumsum(words * _powers(_INVERSE, len(words))))
        return mix((sums[size:] - sums[:n]) * _powers(_BASE, len(words))[size - 1 :])
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + words[j : j + n]
    return mix(out)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


#: Bytes of text hashed together: few enough for a processor's cache.
_TOGETHER = 100_000


def hash_texts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Some texts after the other: which ones, the hashes of all their words, and the number of words of each."""
    until = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    for a, b in pairwise([*np.flatnonzero(np.diff(until // _TOGETHER, prepend=-1)).tolist(), len(texts)]):
        own = [t or b"" for t in texts[a:b].cast(pa.binary()).to_pylist()]
        data = np.frombuffer(b" ".join(own), np.uint8)
        starts, ends = word_spans(data)
        behind = np.cumsum([len(t) + 1 for t in own])
        yield slice(a, b), hash_words(data, starts, ends), np.diff(np.searchsorted(starts, behind), prepend=0)
