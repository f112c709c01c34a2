"""Token ids of whole texts, encoding every distinct piece of text once per Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rillet.llm.wordhash import pieces

#: An encoder gets distinct pieces of UTF-8 text and returns the number of ids of each, and all ids in order.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class HashIndex:
    """Maps 64-bit hashes to row numbers with array operations; open addressing."""

    def __init__(self, bits: int = 16):
        self.size = 0
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.mask = np.uint64((1 << bits) - 1)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.rows = np.full(1 << bits, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, or -1."""
        slot = (hashes & self.mask).astype(np.int64)
        out = self.rows[slot]
        open_ = np.flatnonzero((self.keys[slot] != hashes) & (out >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & int(self.mask)
            at = slot[open_]
            out[open_] = self.rows[at]
            open_ = open_[(self.keys[at] != hashes[open_]) & (out[open_] >= 0)]
        return out

    def add(self, hashes: np.ndarray) -> None:
        """Give new, distinct hashes the next row numbers."""
        rows = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        if self.size * 2 > len(self.keys):
            used = self.rows >= 0
            hashes, rows = np.concatenate([self.keys[used], hashes]), np.concatenate([self.rows[used], rows])
            self._clear(int(self.size * 3).bit_length())
        slot = (hashes & self.mask).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            at = slot[left]
            free = self.rows[at] < 0
            self.rows[at[free]] = rows[left[free]]
            self.keys[at[free]] = hashes[left[free]]
            left = left[self.rows[at] != rows[left]]
            slot[left] = (slot[left] + 1) & int(self.mask)


class PieceCache:
    """Encodes text columns; remembers the ids of up to ``limit`` pieces, then starts anew."""

    def __init__(self, encoder: Encoder, keep_space: bool, limit: int = 3_000_000):
        self.encoder, self.keep_space, self.limit = encoder, keep_space, limit
        self._reset()

    def _reset(self) -> None:
        self.index = HashIndex()
        self.length = np.zeros(0, np.int32)
        self.start = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and the offset of each text in them."""
        spans = pieces(column, self.keep_space)
        if self.index.size > self.limit:
            self._reset()
        row = self.index.find(spans.hash)
        unknown = np.flatnonzero(row < 0)
        if len(unknown):
            new, first = np.unique(spans.hash[unknown], return_index=True)
            at = unknown[first]
            raw = spans.data.tobytes()
            length, ids = self.encoder([raw[a:b] for a, b in zip(spans.start[at].tolist(), spans.end[at].tolist())])
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length.astype(np.int32)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.index.add(new)
            row[unknown] = self.index.find(spans.hash[unknown])
        length = self.length[row].astype(np.int64)
        stop = np.cumsum(length)
        total = int(stop[-1]) if len(stop) else 0
        ids = self.ids[np.repeat(self.start[row] - (stop - length), length) + np.arange(total)]
        counts = np.bincount(spans.text, weights=length, minlength=len(column)).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(counts)])
