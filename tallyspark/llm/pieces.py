"""SentencePiece encoding by a single-pass Viterbi over an Aho-Corasick automaton, and decoding.

The automaton reports, at each position, every piece that ends there (it follows its output links), and each
one relaxes the best score of that position. No piece crosses the start of a word, so words are
encoded on their own and each task keeps the ids of the words it has met.

A unigram model has a log-probability for each piece. A BPE model only has the order in which its pieces were merged, which says nothing
about how likely they are together. Its pieces all count as equally likely, so the fewest pieces win, and among
equally few the earlier merged ones.

Defined results for odd rows: a null or empty text has no ids and score 0; among equal scores the longest last
piece wins; characters without a piece become bytes; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GAP = "▁"
_WORD = re.compile(f"{_GAP}*[^{_GAP}]+|{_GAP}+")
#: Words remembered by a task before it starts afresh.
REMEMBERED = 1_000_000
_LONGEST_REMEMBERED = 64


def log_probabilities(scores: list[float]) -> list[float]:
    """The scores of a model's pieces, or equal ones with a slight lead for early merges if they are just merge ranks."""
    if any(s != int(s) for s in scores):
        return scores
    last, each = min(scores), float(np.log(max(len(scores), 2)))  # the lead stays below one piece's share for words of up to 1000 pieces
    return [-each * (1 + s / last / 1000) if s else -each for s in scores]


class PieceCoder:
    """Encodes and decodes texts with the pieces and scores of a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pieces = [own.id_to_piece(k) for k in range(len(own))]
        self._bytes = {int(self._pieces[k][3:5], 16): k for k in range(len(own)) if own.is_byte(k)}
        self._byte_ids = {k: b for b, k in self._bytes.items()}
        plain = [p.replace(_GAP, " ").encode() for p in self._pieces]
        self._written = [bytes([self._byte_ids[k]]) if k in self._byte_ids else b"" if own.is_control(k) else plain[k] for k in range(len(own))]
        self._unknown = own.unk_id()
        self._automaton = ahocorasick.Automaton()
        used = [k for k in range(len(own)) if not (own.is_byte(k) or own.is_control(k) or own.is_unknown(k) or own.is_unused(k))]
        scores = log_probabilities([own.get_score(k) for k in used])
        for k, score in zip(used, scores, strict=True):
            self._automaton.add_word(self._pieces[k], (len(self._pieces[k]), score, k))
        self._automaton.make_automaton()
        self._no_piece = min(scores) - 10
        self._apart = not any(_GAP in piece.lstrip(_GAP) for piece in self._pieces)
        self._known: dict[str, tuple[list[int], float]] = {}

    def _best(self, word: str) -> tuple[list[int], float]:
        """The ids of the best segmentation, and its score."""
        best, back = [0.0] + [float("-inf")] * len(word), [(0, -1)] * (len(word) + 1)
        settled = 0

        def settle(upto: int) -> None:
            nonlocal settled
            while settled < upto:
                if best[settled] + self._no_piece > best[settled + 1]:
                    best[settled + 1], back[settled + 1] = best[settled] + self._no_piece, (settled, -1)
                settled += 1

        for last, (size, score, k) in self._automaton.iter(word):
            settle(last + 1)
            start = last + 1 - size
            if best[start] + score > best[last + 1]:
                best[last + 1], back[last + 1] = best[start] + score, (start, k)
        settle(len(word))
        ids, at = [], len(word)
        while at:
            start, k = back[at]
            ids += [k] if k >= 0 else [self._bytes.get(b, self._unknown) for b in reversed(word[start:at].encode())]
            at = start
        return ids[::-1], best[-1]

    def encode(self, text: str) -> tuple[list[int], float]:
        if not text:
            return [], 0.0
        text = _GAP + text.replace(" ", _GAP)
        ids, total, known = [], 0.0, self._known
        for word in _WORD.findall(text) if self._apart else [text]:
            found = known.get(word)
            if found is None:
                found = self._best(word)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(word) <= _LONGEST_REMEMBERED:
                    known[word] = found
            ids += found[0]
            total += found[1]
        return ids, total

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._written.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def piece_coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _model(model_file: str | None) -> bytes:
    return Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` and ``score`` (sum of the pieces' scores) of each row's whole text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(_model(model_file))  # one model file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [coder.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *(len(ids) for ids, _ in found)]).astype(np.int32)
                flat = np.concatenate([np.array(ids, dtype=np.int32) for ids, _ in found])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, flat), pa.array([s for _, s in found])], [id_col, "ids", "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, ids array<int>, score double")


def decode_pieces(encoded: DataFrame, model_file: str | None = None, id_col: str = "doc_id", ids_col: str = "ids", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``text`` of each row's ids, and the columns to ``keep``; null ids give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"), *keep)
    model = encoded.sparkSession.sparkContext.broadcast(_model(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([coder.decode(x.as_py() or []) for x in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), texts, *part.columns[2:]], [id_col, "text", *keep])

    kept = "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, text string{kept}")
