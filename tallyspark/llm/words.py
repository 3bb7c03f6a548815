"""Words of many texts at once, as 64-bit hashes in flat arrays.

A word is a run of bytes other than ASCII white space. Hashing all
texts of a batch in a few array operations costs a few nanoseconds a byte, where a
Python loop over words costs that a hundred times over. Two different words share a hash with a
probability of about 2 to the power -60, so counts of hashes are counts of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] += np.uint64(32)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]

#: Texts are worked on in slices of about so many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20
#: So many texts at most in a slice, which bounds arrays that have a row for each text.
SLICE_TEXTS = 1024


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins and ends; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Neighbouring texts of about SLICE_BYTES together: index of the first, bytes, offsets."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, first + SLICE_TEXTS)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, at: np.ndarray, outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and at which word each text begins (one more entry than texts)."""
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[:-1] = outside[data]
    inside = ~gap[:-1]
    starts = inside.copy()
    starts[1:] &= gap[:-2]
    ends = inside & gap[1:]
    borders = at[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, at)


class SpanHasher:
    """Hashes any spans of ``data``; equal bytes give equal hashes (with ``fold``, A-Z as a-z)."""

    def __init__(self, data: np.ndarray, fold: bool = True) -> None:
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED if fold else _EXACT)[data] * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in order, A-Z as a-z, and at which word each text begins."""
    starts, ends, first = word_spans(data, at)
    return SpanHasher(data)(starts, ends), first


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, by the position of its first word."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + n]
    return mix(total)
