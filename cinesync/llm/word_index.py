"""A full-text index over word numbers: Burrows-Wheeler transform, wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; every 0 counts as an end of its own."""
    n, ends = len(words), words == 0
    rank = np.where(ends, np.cumsum(ends) - 1, words.astype(np.int64) + int(ends.sum()))
    step = 0
    while True:
        key = rank * np.int64(2 * n + int(words.max(initial=0)) + 2)
        if step:
            key[: n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ranked = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = ranked
        if ranked[-1] == n - 1:
            return order
        step = max(1, 2 * step)


class WordIndex:
    """Finds word sequences in an array of positive word numbers; 0 separates stretches and ends the array."""

    def __init__(self, words: np.ndarray):
        order = suffix_order(words)
        before = words[order - 1]  # the word in front of each suffix
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words))])
        self.levels, self.zeros = [], []
        rest = before
        for bit in reversed(range(max(1, int(words.max()).bit_length()))):
            ones = rest >> bit & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            self.zeros.append(len(rest) - int(self.levels[-1][-1]))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])
        # A position is kept every few words and at the start of each stretch, so that walking
        # back from any suffix meets one before it would cross a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])
        self.positions = order[sampled]

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``word`` stands in front of the first ``row`` suffixes."""
        start = np.zeros_like(row)
        for bit, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            high = word >> (len(self.levels) - 1 - bit) & 1
            row = np.where(high, zeros + ones[row], row - ones[row])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return row - start

    def back(self, row: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that are one word longer."""
        word, at, start = np.zeros_like(row), row, np.zeros_like(row)
        for ones, zeros in zip(self.levels, self.zeros):
            high = ones[at + 1] - ones[at]
            word = word << 1 | high
            at = np.where(high, zeros + ones[at], at - ones[at])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return self.smaller[word] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``phrases``, one per row and filled up with 0 in front: phrase and position."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.smaller[-1])
        for word in phrases.T[::-1]:
            step = word[which] > 0
            now = np.where(word[which] < len(self.smaller) - 1, word[which], 0)
            low = np.where(step, self.smaller[now] + self.rank(now, low), low)
            high = np.where(step, np.where(now > 0, self.smaller[now] + self.rank(now, high), low), high)
            alive = high > low
            which, low, high = which[alive], low[alive], high[alive]
        found = np.repeat(which, high - low)
        row = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        return found, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by walking back to the nearest sampled one."""
        position, left, steps = np.zeros(len(row), dtype=np.int64), np.arange(len(row)), 0
        while len(left):
            hit = self.sampled[row + 1] > self.sampled[row]
            position[left[hit]] = self.positions[self.sampled[row[hit]]] + steps
            left, row, steps = left[~hit], self.back(row[~hit]), steps + 1
        return position
