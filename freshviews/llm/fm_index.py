"""An FM-index over many short sequences, with a wavelet matrix for its ranks.

All searches of a batch advance together, one symbol at a time, so the cost per
step is a few array operations.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with constant-time counts: 64 to a word, and the ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        word = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks of symbols from 0 to ``2 ** depth - 1`` in a sequence, in ``depth`` bits a symbol."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.levels = []
        for shift in range(depth - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(1 << depth)
        self.start = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its ``end``."""
        return self._descend(symbol, end) - self.start[symbol]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions sorted by the ``depth`` (a power of two) symbols that follow, by prefix doubling."""
    rank, size = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-size] = rank[size:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        size *= 2
        if size >= depth or new[-1] == len(new) - 1 or size >= len(rank):
            return order


class FMIndex:
    """Counts of patterns of up to ``depth`` symbols. Symbol 0 separates sequences and is in no pattern."""

    def __init__(self, text: np.ndarray, depth: int = 64):
        """``text`` ends with a separator."""
        self.text, self.size = text, len(text)
        order = suffix_order(text, depth)
        self.ranks = WaveletMatrix(text[order - 1], max(1, int(text.max()).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with ``symbol`` put before them."""
        first = self.smaller[symbol]
        return first + self.ranks.rank(symbol, low), first + self.ranks.rank(symbol, high)

    def repeated(self, start: np.ndarray, end: np.ndarray, least: int) -> np.ndarray:
        """Positions of the text covered by a run of ``least`` symbols that occurs twice or more.

        Looks at the given stretches of the text only. From each end it goes
        back as far as the pattern still occurs twice, which is the matching
        statistic there. What ends before the next symbol can't be part of a
        longer match, so the next end to try is ``least - 1`` after it at most.
        """
        covered = np.zeros(self.size + 1, np.int64)
        active = np.flatnonzero(end - start >= least)
        start, stop = start[active], end[active]
        at, low, high = stop.copy(), np.zeros(len(stop), np.int64), np.full(len(stop), self.size)
        while len(start):
            new_low, new_high = self.extend(self.text[at - 1], low, high)
            going = new_high - new_low >= 2
            at = at - going
            low, high = new_low, new_high
            ended = ~going | (at == start)
            if not ended.any():
                continue
            found = ended & (stop - at >= least)
            np.add.at(covered, at[found], 1)
            np.add.at(covered, stop[found], -1)
            stop = np.where(ended, np.minimum(stop - 1, at + least - 1), stop)
            at, low, high = np.where(ended, stop, at), np.where(ended, 0, low), np.where(ended, self.size, high)
            left = stop - start >= least
            start, stop, at, low, high = start[left], stop[left], at[left], low[left], high[left]
        return np.cumsum(covered[:-1]) > 0
