"""Validity intervals: predicates, the intervals that hold an instant, and overlaps.

A row is valid at instant ``t`` under one of four bound kinds:

* ``closed``    ``start <= t <= stop``
* ``half_open`` ``start <= t <  stop``
* ``open``      ``start <  t <  stop``
* ``ignored``   always

A NULL bound (an open-ended ``stop``) makes every bounded test fail, as SQL
comparison with NULL does; the predicates return NULL there, which ``filter``
and join conditions treat as false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOUNDS = ("closed", "half_open", "open", "ignored")


def valid_at(start: Column, stop: Column, t: Column, bounds: str) -> Column:
    """Predicate: the interval ``[start, stop]`` holds instant ``t`` under ``bounds``."""
    if bounds == "closed":
        return (start <= t) & (t <= stop)
    if bounds == "half_open":
        return (start <= t) & (t < stop)
    if bounds == "open":
        return (start < t) & (t < stop)
    if bounds == "ignored":
        return F.lit(True)
    raise ValueError(f"bounds must be one of {BOUNDS}, got {bounds!r}")


def intervals_at(points: DataFrame, intervals: DataFrame, bounds: str) -> DataFrame:
    """``points`` (``key, at``) joined with the ``intervals`` (``key, start, stop, ...``) of their key that hold them.

    A key may have very many intervals: each lies in slices of time as long as itself, rounded up to a power of two
    seconds, so in two slices at most.  A point looks into one slice for each length that occurs.  Slices are joined by
    equality, and no point meets intervals far from it.
    """
    first, last = F.unix_seconds("start"), F.unix_seconds("stop")
    sized = intervals.filter(F.col("start") <= F.col("stop")).withColumn("_bits", F.length(F.bin(last - first)))
    lengths = sorted(r[0] for r in sized.select("_bits").distinct().collect())  # at most one for each bit of a long
    sliced = sized.withColumn("_slice", F.explode(F.sequence(
        F.call_function("shiftright", first, F.col("_bits")), F.call_function("shiftright", last, F.col("_bits")))))
    looked = points.withColumn("_bits", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
    looked = looked.withColumn("_slice", F.call_function("shiftright", F.unix_seconds("at"), F.col("_bits")))
    found = looked.join(sliced, ["key", "_bits", "_slice"])
    return found.filter(valid_at(F.col("start"), F.col("stop"), F.col("at"), bounds)).drop("_bits", "_slice")


def overlapping(df: DataFrame, keys: list[str], start: str, stop: str, row_id: str) -> DataFrame:
    """The rows whose period overlaps that of another row with the same ``keys``; ``row_id`` is unique.

    Two periods overlap if each starts before the other stops.  A NULL ``stop`` lies after every date.  A period that stops
    before it starts is overlapped by those that hold both its ends.  Rows are sorted, not paired.
    """
    end = F.coalesce(F.col(stop), F.lit("9999-12-31T00:00:00Z").cast("timestamp"))
    rows = df.withColumns({"_end": end, "_forward": F.col(start) < end, "_at": F.least(F.col(start), end)})
    # At one instant backward periods come first: neither kind then sees the other, as they only touch.
    order = ("_at", "_forward", row_id)
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_earlier_end": F.max(F.when(F.col("_forward"), F.col("_end"))).over(before),
        "_later_start": F.min(start).over(after),
    })
    met = (F.col("_earlier_end") > F.col(start)) | (F.col("_forward") & (F.col("_later_start") < F.col("_end")))
    return rows.filter(met).select(df.columns)
