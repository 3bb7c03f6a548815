"""Best-fit packing of documents into token sequences of one length, by exact complements.

Only the lengths matter for a plan, and there are no more lengths than ``capacity``. So the plan is
made from one counter per length, whatever the size of the corpus: take the longest length left, look up one, two or
three lengths that fill its gap exactly, and use that combination as many times as its
counts allow. Where nothing fills the gap exactly, the best fitting length goes in and the rest is
looked up again. Documents then find their place in the plan by their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.bpe import byte_bpe
from tallyspark.session import new_run_dir, write_table

CAPACITY = 2048
END_ID = 0


class _Stock:
    """How many pieces of each length are left, with a lookup of exact sums."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()

    def take(self, lengths: list[int]) -> int:
        """Use the combination as often as the counts allow; returns how often."""
        needed = Counter(lengths)
        times = min(int(self.left[n]) // k for n, k in needed.items())
        for n, k in needed.items():
            self.left[n] -= k * times
        return times

    def _pair(self, total: int, free: np.ndarray) -> list[int] | None:
        """Two lengths of exactly ``total``, the larger as large as can be."""
        if total < 2:
            return None
        half = total // 2
        small = np.arange(1, half + 1)
        fits = free[small] & free[total - small]
        if total % 2 == 0:
            fits[-1] = self._spare[half] > 1
        found = np.flatnonzero(fits)
        return [total - int(small[found[0]]), int(small[found[0]])] if len(found) else None

    def filling(self, gap: int, used: list[int]) -> list[int] | None:
        """One, two or three lengths that fill ``gap`` exactly, beside those ``used`` already."""
        self._spare = self.left.copy()
        for n in used:
            self._spare[n] -= 1
        free = self._spare > 0
        if free[gap]:
            return [gap]
        if pair := self._pair(gap, free):
            return pair
        for first in np.flatnonzero(free[: max(gap - 1, 0)])[::-1]:
            if 3 * first < gap:
                break
            self._spare[first] -= 1
            pair = self._pair(gap - int(first), self._spare > 0)
            self._spare[first] += 1
            if pair:
                return [int(first), *pair]
        return None

    def best_fit(self, gap: int, used: list[int]) -> int | None:
        """The longest length of at most ``gap``, beside those ``used`` already."""
        spare = self.left[: gap + 1].copy()
        for n in used:
            if n <= gap:
                spare[n] -= 1
        found = np.flatnonzero(spare > 0)
        return int(found[-1]) if len(found) else None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n; the capacity is the last index.

    Each entry is (length, first rank, how many, first sequence, offset): the piece of that length
    with the k-th rank from the first goes to the k-th sequence from the first, at the offset.
    """
    capacity, stock, places = len(counts) - 1, _Stock(counts), []
    ranks, sequence = np.zeros(len(counts), dtype=np.int64), 0
    for longest in range(capacity, 0, -1):
        while stock.left[longest] > 0:
            content, gap = [longest], capacity - longest
            while gap:
                if filling := stock.filling(gap, content):
                    content += filling
                    break
                if not (fit := stock.best_fit(gap, content)):
                    break
                content.append(fit)
                gap -= fit
            times, offset = stock.take(content), 0
            for n in content:
                places.append((n, int(ranks[n]), times, sequence, offset))
                ranks[n] += times
                offset += n
            sequence += times
    return places


def token_pieces(docs: DataFrame, definition: str, id_col: str, text_col: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document with their length and checksum, and their rank in the task.

    A document is its token ids, then ``END_ID``. One longer than ``capacity`` is cut so that all pieces
    but the first are full.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one tokenizer file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = byte_bpe(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    found.append((row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), seen[end - start]))
                    seen[end - start] += 1
            if found:
                row, *columns = np.array(found, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, columns), pa.array(np.full(len(row), task))],
                    ["id", "piece", "start", "length", "ids_crc32", "nth", "task"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece long, start long, length long, ids_crc32 long, nth long, task long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    out_root: str | None = None,
) -> DataFrame:
    """The sequence and offset of every piece of every document.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. A null text
    is an empty one and takes one token, its end. Rows that repeat an id are packed each on its own. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_run_dir(spark, "packing", out_root)
    pieces = write_table(token_pieces(docs, Path(tokenizer_file).read_text(), id_col, text_col, capacity), f"{folder}/pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # capacity rows at most
        counts[row.length] = row.pieces
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    plan = spark.createDataFrame(plan_sequences(counts), "length long, first long, times long, sequence long, offset long")
    return ranked.join(F.broadcast(plan), "length").where("rank >= first and rank < first + times").select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
