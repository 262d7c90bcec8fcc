"""A compressed full-text index over integer sequences, searched in bulk.

Sequences are joined with separators, sorted by suffix and stored as their
Burrows-Wheeler transform in a wavelet matrix of packed bits. A backward step
puts one more symbol before each of many patterns at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling."""
    rank, width, size = codes.astype(np.int64), 1, len(codes)
    while True:
        after = np.zeros(size, np.int64)
        after[: max(0, size - width)] = rank[width:] + 1
        key = rank * (max(size, int(rank.max(initial=0)) + 1) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        if size < 2 or new[-1] == size - 1:
            return order
        rank[order] = new
        width *= 2


class FmIndex:
    """Index of ``codes``, where 0 separates sequences; each position carries
    an ``owner``, of which searches tell the smallest."""

    def __init__(self, codes: np.ndarray, owner: np.ndarray):
        order = suffix_array(codes)
        transform = codes[order - 1]
        self.symbols = int(codes.max(initial=0)) + 1
        self.size = len(codes)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=self.symbols))))[:-1]
        self.levels = []
        for shift in reversed(range(max(1, (self.symbols - 1).bit_length()))):
            bits = (transform >> shift) & 1
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            words = np.frombuffer(np.pad(packed, (0, 8 + -len(packed) % 8)).tobytes(), np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((shift, words, before, self.size - int(bits.sum())))
            transform = np.concatenate((transform[bits == 0], transform[bits == 1]))
        self.origin = self._follow(np.arange(self.symbols), np.zeros(self.symbols, np.int64))
        # the smallest owner of every range of 1, 2, 4, ... suffixes
        self.smallest = np.empty((self.size.bit_length(), self.size), owner.dtype)
        self.smallest[0] = owner[order]
        for level in range(1, len(self.smallest)):
            half, last = 2 ** (level - 1), self.smallest[level - 1]
            self.smallest[level] = last
            np.minimum(last[:-half], last[half:], out=self.smallest[level, :-half])

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            block, offset = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(words[block] & ((np.uint64(1) << offset) - np.uint64(1)))
            at = np.where((symbol >> shift) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after putting ``symbol`` before each pattern."""
        ends = self._follow(np.concatenate((symbol, symbol)), np.concatenate((low, high)))
        base = self.first[symbol] - self.origin[symbol]
        return base + ends[: len(symbol)], base + ends[len(symbol) :]

    def owners(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner in each non-empty suffix range."""
        level = np.frexp((high - low).astype(float))[1] - 1
        return np.minimum(self.smallest[level, low], self.smallest[level, high - (1 << level)])
