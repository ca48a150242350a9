"""Vectorized words of text batches.

A word is a longest run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
All work is done on the UTF-8 bytes of a whole Arrow batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from catlogit.llm.tables import text_buffers

_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
#: Longer words are hashed one by one instead of byte column by byte column.
_LONG = 48


@dataclass
class Words:
    """The words of a batch: byte ranges, 64-bit hashes and the row of each word."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.offsets) - 1)


def mix(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Fold ``value`` into 64-bit hash states."""
    state = (state ^ value) * _STEP
    return state ^ (state >> _SHIFT)


def split_words(texts: pa.Array, fold: np.ndarray | None = None) -> Words:
    """Find and hash the words of every text of a column.

    ``fold`` maps each byte value to the one it is read as.
    """
    data, offsets = text_buffers(texts)
    if fold is not None:
        data = fold[data]
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    row_ends = offsets[1:][offsets[1:] > 0] - 1
    last[row_ends] = inside[row_ends]
    ends = np.flatnonzero(last) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, offsets, starts, ends, _hashes(data, starts, ends), rows)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    out = lengths.astype(np.uint64)
    active = np.flatnonzero(lengths <= _LONG)
    step = 0
    while len(active):
        out[active] = mix(out[active], data[starts[active] + step].astype(np.uint64))
        step += 1
        active = active[lengths[active] > step]
    for i in np.flatnonzero(lengths > _LONG):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one row, and the index of each one's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.rows[:n] == words.rows[size - 1 :])
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out, words.hashes[k : k + n])
    return out[at], at
