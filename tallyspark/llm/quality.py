"""Quality rules: counts of words, symbols and repeats, and bands of compression ratios.

Text that repeats itself compresses too well, and text without structure (keys, encoded
bytes, random characters) hardly at all. Each text is compressed whole and in chunks of fixed size with
zstandard, and the ratios must lie in a band that depends on the length, since short texts
compress less. A chunk out of its band shows a bad passage that the rest of a long text would hide. The
last chunk may be shorter and has the band of its own length.

Defined results for odd rows: a null text counts as empty, has zero for every count and is not kept;
repeated rows get the same answer; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyspark.llm.frames import keep_texts, per_text
from tallyspark.llm.words import SpanHasher, mix, slices, window_hashes, word_spans

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[0x0A] = True
WINDOW_WORDS = 8

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "ratio double, lowest_chunk_ratio double, highest_chunk_ratio double, kept boolean"
)


@dataclass(frozen=True)
class CompressionBands:
    """Limits of original size over compressed size.

    ``limits`` holds (length in bytes from which the band holds, lowest ratio, highest ratio), by
    rising length. ``chunk_share`` is the share of a text's bytes that may lie in chunks outside their band.
    """

    limits: tuple[tuple[int, float, float], ...] = ((0, 0.0, 4.0), (256, 1.1, 4.0), (1024, 1.35, 4.0), (4096, 1.5, 5.0), (65536, 1.5, 8.0))
    chunk_bytes: int = 4096
    chunk_share: float = 0.05
    level: int = 3

    def within(self, n_bytes: np.ndarray, ratio: np.ndarray) -> np.ndarray:
        from_length, lowest, highest = map(np.array, zip(*self.limits, strict=True))
        band = np.searchsorted(from_length, n_bytes, side="right") - 1
        return (ratio >= lowest[band]) & (ratio <= highest[band])


def _occurs_again(keys: np.ndarray) -> np.ndarray:
    """True where a key is found at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])


def text_counts(data: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """The counts behind the rules, one entry per text."""
    n, hashes = len(at) - 1, SpanHasher(data, fold=False)
    starts, ends, first = word_spans(data, at)
    in_words = np.zeros(len(data) + 1, dtype=np.int64)
    in_words[starts] += 1
    np.subtract.at(in_words, ends, 1)
    in_words = np.cumsum(in_words[:-1]).astype(bool)

    owner = np.repeat(np.arange(n), np.diff(first))
    windows = window_hashes(hashes(starts, ends), WINDOW_WORDS)
    whole = owner[: len(windows)] == owner[WINDOW_WORDS - 1 :] if len(windows) else np.zeros(0, dtype=bool)
    places = np.flatnonzero(whole)
    places = places[_occurs_again(mix(windows[places] + owner[places].astype(np.uint64)))]
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, places, 1)
    np.subtract.at(cover, places + WINDOW_WORDS, 1)

    line_starts, line_ends, line_first = word_spans(data, at, _NEWLINE)  # empty lines hold no word anyway
    words_before = np.concatenate([[0], np.cumsum(in_words)])
    line_owner = np.repeat(np.arange(n), np.diff(line_first))
    written = words_before[line_ends] > words_before[line_starts]
    keys = mix(hashes(line_starts, line_ends) + line_owner.astype(np.uint64))[written]
    _, earliest = np.unique(keys, return_index=True)
    repeated = np.ones(len(keys), dtype=bool)
    repeated[earliest] = False
    return {
        "n_words": np.diff(first),
        "word_chars": _sums(in_words & ((data & 0xC0) != 0x80), at),
        "n_symbols": _sums(_SYMBOL[data], at),
        "n_dup_lines": np.bincount(line_owner[written][repeated], minlength=n),
        "n_repeat_words": _sums(np.cumsum(cover[:-1]) > 0, first),
    }


def judge(texts: pa.Array, bands: CompressionBands) -> dict[str, np.ndarray]:
    """Counts, compression ratios and verdict of each text."""
    packer = zstandard.ZstdCompressor(level=bands.level)
    parts = []
    for _, data, at in slices(texts):
        part = text_counts(data, at)
        n = len(at) - 1
        ratio, low, high, fits = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n, dtype=bool)
        for k in range(n):
            text = data[at[k] : at[k + 1]].tobytes()
            if not text:
                continue
            ratio[k] = len(text) / len(packer.compress(text))
            step = bands.chunk_bytes
            sizes = np.diff([*range(0, len(text), step), len(text)])
            chunks = np.array([size / len(packer.compress(text[i * step : (i + 1) * step])) for i, size in enumerate(sizes)]) if len(text) > step else ratio[k : k + 1]
            whole = chunks[: max(1, len(text) // step)]  # the ratio of a short rest says little beside them
            low[k], high[k] = whole.min(), whole.max()
            outside = sizes[~bands.within(sizes, chunks)].sum()
            fits[k] = bands.within(np.array([len(text)]), ratio[k : k + 1])[0] and outside <= bands.chunk_share * len(text)
        part["base_failed"] = (part["n_words"] < 20) | (100 * part["n_repeat_words"] > 30 * part["n_words"])
        part |= {"ratio": ratio, "lowest_chunk_ratio": low, "highest_chunk_ratio": high, "kept": fits & ~part["base_failed"]}
        parts.append(part)
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: CompressionBands | None = None) -> DataFrame:
    """Counts, compression ratios and verdict for each row, over its whole text."""
    bands = bands or CompressionBands()
    return per_text(docs, id_col, text_col, COLUMNS, lambda texts: judge(texts, bands))


def keep_good(docs: DataFrame, text_col: str = "text", bands: CompressionBands | None = None) -> DataFrame:
    """The rows whose text passes the rules, all columns unchanged."""
    bands = bands or CompressionBands()
    return keep_texts(docs, text_col, lambda texts: judge(texts, bands)["kept"])
