"""An FM-index over a sequence of word numbers, searched for many phrases at once.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix
whose bit ranks drive backward search.  Occurrences are located by walking
back to the nearest sampled suffix position.  Zero separates stretches of
words; phrases never hold it.
"""

from __future__ import annotations

import numpy as np

#: A suffix position is kept for each multiple of this, and at the start of each stretch.
SAMPLE = 8


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; each zero counts as a sign of its own, by position."""
    n = len(words)
    rank = words.astype(np.int64) + n
    rank[words == 0] = np.arange((words == 0).sum())
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1])))
        rank[order] = new
        if not n or new[-1] == n - 1:
            return order
        step *= 2


class BitRanks:
    """Ones before each position of a bit vector, from 64-bit words and their running sums."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def __call__(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)


class FMIndex:
    """Build with an int array that ends in 0."""

    def __init__(self, words: np.ndarray):
        suffixes = suffix_array(words)
        self.transform = words[suffixes - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(words))))
        self.levels: list[tuple[int, BitRanks, int]] = []
        row = self.transform
        for bit in reversed(range(max(1, int(words.max(initial=0)).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), int((~ones).sum())))
            row = np.concatenate([row[~ones], row[ones]])
        kept = (suffixes % SAMPLE == 0) | (self.transform == 0)
        self.is_kept, self.kept_before, self.kept = kept, BitRanks(kept), suffixes[kept]

    def rank(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word occurs in the transform before its position."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (word >> bit & 1).astype(bool)
            start, at = (np.where(one, zeros + ones(x), x - ones(x)) for x in (start, at))
        return at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix rows [low, high) that start with each phrase; phrases are rows padded at the end."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform))
        known = len(self.first) - 1
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            word = phrases[live, lengths[live] - back]
            there = word < known
            high[live[~there]] = low[live[~there]]
            live, word = live[there], word[there]
            low[live] = self.first[word] + self.rank(word, low[live])
            high[live] = self.first[word] + self.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the sequence of the given suffix rows."""
        steps = np.zeros(len(rows), np.int64)
        rows = rows.copy()
        while True:
            walking = np.flatnonzero(~self.is_kept[rows])
            if not len(walking):
                return self.kept[self.kept_before(rows)] + steps
            word = self.transform[rows[walking]]
            rows[walking] = self.first[word] + self.rank(word, rows[walking])
            steps[walking] += 1
