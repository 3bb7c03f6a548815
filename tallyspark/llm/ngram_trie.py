"""An n-gram language model in a trie whose sorted lists are Elias-Fano coded.

A level holds all n-grams of one length, sorted by their context (the node of all words but the last) and
then by the last word. Two monotone lists describe it: the words, each raised by its context's place so that the
whole level ascends, and the pointers to where each context's words begin. To find a word after a
context, the pointers give the context's stretch, and a successor search stays inside it.
Probabilities are stored as 16-bit steps of a logarithm. All arrays lie in anonymous memory maps, which
go back to the system as soon as the trie is dropped.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Steps of a quantised probability in one power of ten; 16 bits reach down to 10 to the power -32.
STEPS = 2048


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of ``values`` in a memory map of its own."""
    if not values.nbytes:
        return values
    copy = np.frombuffer(mmap.mmap(-1, values.nbytes), dtype=values.dtype)
    copy[:] = values
    return copy


def quantised(log10: np.ndarray) -> np.ndarray:
    return mapped(np.rint(-log10 * STEPS).clip(0, 65535).astype(np.uint16))


class Bits:
    """A bit vector that finds its k-th set bit."""

    def __init__(self, flags: np.ndarray) -> None:
        packed = np.packbits(flags, bitorder="little")
        self.words = mapped(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
        self.before = mapped(np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]))

    def select(self, k: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, k, side="right") - 1
        left, bits, at = k - self.before[word], self.words[word], word * 64
        for step in (32, 16, 8, 4, 2, 1):
            low = np.bitwise_count(bits & np.uint64((1 << step) - 1))
            beyond = left >= low
            left = left - low * beyond
            bits = bits >> (beyond * np.uint64(step))
            at = at + beyond * step
        return at


class EliasFano:
    """An ascending list of non-negative integers: low halves as they are, high halves in unary."""

    def __init__(self, values: np.ndarray) -> None:
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.shift = next(s for s in (0, 8, 16, 32) if top >> s <= 4 * n + 64 or s == 32)
        self.low = mapped((values & ((1 << self.shift) - 1)).astype(f"u{max(1, self.shift // 8)}"))
        high = values >> self.shift
        flags = np.zeros(n + (top >> self.shift) + 1, dtype=bool)
        flags[high + np.arange(n)] = True
        self.ones, self.zeros = Bits(flags), Bits(~flags)
        self.top = top >> self.shift

    def __getitem__(self, k: np.ndarray) -> np.ndarray:
        return (self.ones.select(k) - k) << self.shift | self.low[k].astype(np.int64)

    def successor(self, value: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first place from ``start`` on, before ``stop``, whose entry is not below ``value``; and whether it equals it."""
        high, low = np.minimum(value >> self.shift, self.top), value & ((1 << self.shift) - 1)
        first = np.where(high > 0, self.zeros.select(np.maximum(high - 1, 0)) - high + 1, 0)
        end = np.minimum(self.zeros.select(high) - high, stop)
        lo, hi = np.maximum(first, start), end.copy()
        open_ = np.flatnonzero(lo < hi)
        while len(open_):
            middle = (lo[open_] + hi[open_]) >> 1
            less = self.low[middle] < low[open_]
            lo[open_[less]] = middle[less] + 1
            hi[open_[~less]] = middle[~less]
            open_ = open_[lo[open_] < hi[open_]]
        found = (lo < end) & (value >> self.shift == high)
        found[found] = self.low[lo[found]] == low[found]
        return lo, found


class Level:
    """The n-grams of one length: where each context's words stand, their probabilities and counts."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, n_contexts: int, n_words: int, log10: np.ndarray) -> None:
        """The n-grams must be sorted by context and word."""
        self.n_contexts, self.n_words = n_contexts, n_words
        self.words = EliasFano(contexts * n_words + words)
        self.pointers = EliasFano(np.searchsorted(contexts, np.arange(n_contexts + 1)))
        self.codes = quantised(log10)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The node of each word after its context, or -1."""
        bounds = self.pointers[np.arange(self.n_contexts + 1)]  # far fewer than questions
        place, found = self.words.successor(contexts * self.n_words + words, bounds[contexts], bounds[contexts + 1])
        return np.where(found, place, -1)

    def log10(self, nodes: np.ndarray) -> np.ndarray:
        return self.codes[nodes] / -STEPS
