"""A table of fixed size that tells which values cannot be in a column.

It thins out a large table before a join with a smaller one, which still decides. Two
megabytes go to every task, whatever the data; when the column has too many values for them, fewer rows
are dropped early and the join does more of the work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
_BUCKET = 32768


def slot(value: Column) -> Column:
    """The place of a value in the table."""
    return F.pmod(F.xxhash64(value), F.lit(BITS))


def slots_taken(column: DataFrame) -> np.ndarray:
    """A flag for each slot: true if any value of the one column in ``column`` has it."""
    place = slot(F.col(column.columns[0])) + 1
    rows = column.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("at"))
    taken = np.zeros((BITS // _BUCKET, _BUCKET), dtype=bool)
    for row in rows.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).collect():  # BITS / 32768 rows at most
        taken[row.bucket - 1] = np.unpackbits(np.frombuffer(bytes(row.bits), dtype=np.uint8), bitorder="little")
    return np.packbits(taken.ravel())


def may_hold(taken: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """False where a value with that slot is surely not in the column."""
    return (taken[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
