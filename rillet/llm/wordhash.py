"""Cut UTF-8 text columns into words and hash them with array arithmetic, a whole batch at a time.

Per-word Python is too slow for a corpus: these helpers look at the bytes of all
texts of an Arrow batch at once.  ``words`` cuts at ASCII white space;
``pieces`` also cuts between letters, digits and punctuation wherever a
tokenizer's pattern is sure to cut too, so that an encoder needs to see every
distinct piece only once.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE, LETTER, DIGIT, MARK, GLUE = range(5)


class Spans(NamedTuple):
    """Byte spans inside one text buffer: ``text[i]`` is the row that span ``i`` belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


@lru_cache(maxsize=1)
def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    base = int(MULTIPLIER) | 1
    inverse = pow(base, -1, 1 << 64)
    out = []
    for factor in (base, inverse):
        p = np.full(n, factor, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row offsets into them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (a polynomial over random byte values)."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    size = 1 << max(12, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def words(column: pa.Array) -> Spans:
    """White-space separated words of every text, ASCII capitals read as small letters."""
    data, offsets = text_buffer(column)
    data = _lower_table()[data]
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    inside = np.ones(len(data) + 2, bool)
    inside[1:-1] = ~gap
    inside[0] = inside[-1] = False
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside[1:-1] & (~inside[:-2] | first[:-1])
    ends = inside[1:-1] & (~inside[2:] | first[1:])
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    return Spans(data, start, end, text, span_hashes(data, start, end))


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    table = np.full(256, MARK, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    table[48:58] = DIGIT
    table[65:91] = table[97:123] = LETTER
    table[0:9] = table[14:32] = table[127:] = GLUE
    table[39] = GLUE
    return table


def pieces(column: pa.Array, keep_space: bool) -> Spans:
    """Runs that any Unicode word pattern splits apart, in order and without gaps.

    A cut is made between ASCII or Latin-1 letters, digits and punctuation.
    Apostrophes (contractions) and all other characters stay glued to their
    neighbours, so their treatment is left to the tokenizer.  With
    ``keep_space`` the last white-space character before a word begins the
    word's piece, as byte-level patterns have it, and other white space keeps
    its own place; without it, pieces are cut at white space, which they lose,
    and ASCII capitals become small letters.
    """
    data, offsets = text_buffer(column)
    if not keep_space:
        data = _lower_table()[data]
    n = len(data)
    if n == 0:
        return Spans(data, *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    kind = _classes()[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    sign = (data[lead + 1] == 0x97) | (data[lead + 1] == 0xB7)
    letters = lead[~sign]
    kind[letters] = kind[letters + 1] = LETTER
    before, after = kind[:-1], kind[1:]
    cut = np.zeros(n + 1, bool)
    apart = (before != after) & (before != GLUE) & (after != GLUE) & (before != SPACE)
    if keep_space:
        # A piece starts at the last space of a run; a rare wide space may follow, then only at the run's start.
        wide = np.zeros(256, bool)
        wide[[0xC2, 0xE1, 0xE2, 0xE3]] = True
        last = np.zeros(n, bool)
        last[:-1] = (before == SPACE) & (after != SPACE)
        fresh = np.ones(n, bool)
        fresh[1:] = (before != SPACE) & (data[:-1] < 128)
        unclear = np.zeros(n, bool)
        unclear[:-1] = wide[data[1:]]
        apart &= after != SPACE
        cut[1:n] = apart
        cut[:n] |= last & (~unclear | fresh)
    else:
        cut[1:n] = apart | ((before == SPACE) != (after == SPACE))
    cut[offsets] = True
    cut[n] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    if not keep_space:
        solid = kind[start] != SPACE
        start, end = start[solid], end[solid]
    text = np.searchsorted(offsets, start, side="right") - 1
    return Spans(data, start, end, text, span_hashes(data, start, end))
