"""Positions in a total order over a whole DataFrame, without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here rows are
range-partitioned by the order, sorted within partitions, and numbered locally with
``monotonically_increasing_id`` (partition index in the high bits, position in the
low bits).  Per-partition row counts, one row per partition, give each partition its
starting offset, the same scheme ``zipWithIndex`` uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import cut_lineage

_POS_BITS = 33


def with_global_index(df: DataFrame, order: list[Column], idx_col: str = "idx") -> tuple[DataFrame, DataFrame]:
    """Add ``idx_col``, the 0-based position of each row in ``order`` (which must be total).

    Returns ``(indexed, partition_offsets)``; the second is one row per partition and is
    what is broadcast back, so nothing grows with the data but the partition count.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Partition and position are stored once (checkpoint), so the per-partition counts
    # and the rows they are joined back to come from the very same partitions.
    tagged = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _POS_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
    ).drop("_mid"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        "_n",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off"),
    )
    indexed = tagged.join(F.broadcast(offsets), "_part").select(
        "*", (F.col("_off") + F.col("_pos")).alias(idx_col)
    ).drop("_part", "_pos", "_off", "_n")
    return indexed, offsets
