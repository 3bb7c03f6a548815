"""Running sums per key that stay balanced when one key holds a large share of rows.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one task, so a
key holding a third of the data becomes one enormous sort.  Here rows are
range-partitioned on ``(key, order)`` first, which cuts a hot key into consecutive
slices.  Sums run within each slice, a window group of its own, and start from the
total of the key's earlier slices.  Only keys that cross a partition border have such
totals, at most two per partition, so that table is small and goes to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import cut_lineage

# A key with at most this many rows is summed by one window task.
WINDOW_ROWS_PER_KEY = 1_000_000


def has_hot_key(df: DataFrame, key: str) -> bool:
    """True when some key has more rows than one window task should sort."""
    return not df.groupBy(key).count().where(F.col("count") > WINDOW_ROWS_PER_KEY).isEmpty()


def running_sums(df: DataFrame, key: str, order: list[str], values: list[str], prefix: str = "run_",
                 split: bool = True) -> DataFrame:
    """Add ``prefix + v``: the inclusive running sum of each non-NULL numeric ``v`` per
    ``key`` in ``order`` (which must be total within a key).  NULL keys form one group.
    Without ``split`` each key is one window group, which suits keys of bounded size."""
    sort = [F.col(c).asc_nulls_first() for c in order]
    to_here = (Window.unboundedPreceding, 0)
    if not split:
        w = Window.partitionBy(key).orderBy(*sort).rowsBetween(*to_here)
        return df.select("*", *[F.sum(v).over(w).alias(prefix + v) for v in values])
    ranged = df.repartitionByRange(F.col(key).asc_nulls_first(), *sort).withColumn("_slice", F.spark_partition_id())
    ranged = cut_lineage(ranged)  # both uses must see the same slices
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(key, "_slice").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    starts = totals.select(F.col(key).alias("_key"), F.col("_slice").alias("_at"),
                           *[F.sum(f"_total_{v}").over(earlier).alias(f"_start_{v}") for v in values])
    starts = starts.where(F.coalesce(*[F.col(f"_start_{v}") for v in values]).isNotNull())
    within = Window.partitionBy(key, "_slice").orderBy(*sort).rowsBetween(*to_here)
    summed = ranged.select("*", *[F.sum(v).over(within).alias(f"_sum_{v}") for v in values])
    joined = summed.join(F.broadcast(starts), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_at")), "left")
    types = {v: df.schema[v].dataType for v in values}
    return joined.select(*df.columns, *[
        (F.col(f"_sum_{v}") + F.coalesce(F.col(f"_start_{v}"), F.lit(0))).cast(types[v]).alias(prefix + v) for v in values
    ])
