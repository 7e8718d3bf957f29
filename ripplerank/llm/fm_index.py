"""A compressed full-text index over sequences of words."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` sorted by at least the ``depth`` symbols that follow, by doubling the sorted length."""
    rank, length = text.astype(np.int64), 1
    while True:
        later = np.zeros_like(rank)
        later[:-length or None] = rank[length:] + 1
        key = rank * (len(text) + int(text.max(initial=0)) + 2) + later
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.r_[False, key[1:] != key[:-1]])
        length *= 2
        if length >= depth or rank[order[-1]] == len(text) - 1:
            return order


class WaveletTree:
    """Counts of every symbol in every prefix of a sequence, one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for level in reversed(range(self.depth)):
            bits = (symbols >> level) & 1
            packed = np.packbits(np.pad(bits.astype(np.uint8), (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]].astype(np.int32)
            self.levels.append((level, packed, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place, among the sequence regrouped by symbol, that each symbol's occurrences before ``ends`` reach."""
        for level, packed, before, zeros in self.levels:
            block, within = ends >> 6, (ends & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << within) - np.uint64(1)))
            ends = np.where((symbols >> level) & 1, zeros + ones, ends - ones)
        return ends


class FMIndex:
    """Backward search over a text of symbols from 0, for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        self.places = suffix_order(text, depth + 1)
        self.tree = WaveletTree(text[self.places - 1])
        every = np.arange(int(text.max(initial=0)) + 1)
        starts = np.r_[0, np.cumsum(np.bincount(text))[:-1]]
        self.shift = starts - self.tree.descend(every, np.zeros(len(every), np.int64))

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the patterns ``text[start : start + length]`` occur at least twice, and the interval of ``places`` of each.

        All patterns are extended to the left together, a symbol at a time; one
        that is down to a single occurrence is given up.
        """
        left = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(text), np.int64)
        for back in reversed(range(length)):
            symbols = text[starts[left] + back]
            low = self.shift[symbols] + self.tree.descend(symbols, low)
            high = self.shift[symbols] + self.tree.descend(symbols, high)
            several = high - low > 1
            left, low, high = left[several], low[several], high[several]
        return left, low, high
