"""Broadcast only what is proven small.

``fits(df)`` counts the rows of ``df`` and estimates their bytes, one partial sum per task.  Callers broadcast when both
are within bounds and fall back to a shuffle plan when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Default bounds on a table that may be broadcast.  Lookup tables (leases, sites,
# tariffs, codes) are far below them; both stay well under the executor broadcast limit.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 512 << 20


def _has_texts(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_has_texts(f.dataType) for f in kind.fields)
    return isinstance(kind, (StringType, BinaryType, ArrayType, MapType))


def value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value of type ``kind`` takes in a row; NULL counts as empty."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.lit(8) + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(kind, StructType):
        return sum((value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8).cast("long"))
    if isinstance(kind, MapType):
        kind, value = ArrayType(StructType().add("key", kind.keyType).add("value", kind.valueType)), F.map_entries(value)
    if isinstance(kind, ArrayType):
        element = kind.elementType
        if _has_texts(element):
            parts = F.aggregate(value, F.lit(0).cast("long"), lambda total, v: total + value_bytes(v, element))
        else:
            parts = F.size(value).cast("long") * 16 * (len(element) if isinstance(element, StructType) else 1)
        return F.lit(16) + F.greatest(F.coalesce(parts, F.lit(0)), F.lit(0))
    return F.lit(16).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes each row of ``df`` takes."""
    return sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(16).cast("long"))


def fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of together about ``max_bytes`` at most."""
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes(df))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it ``fits``; else ``df`` unchanged.

    Unchanged means the planner (with AQE) chooses a shuffle join, with skew-join
    splitting for hot keys.
    """
    return F.broadcast(df) if fits(df, max_rows) else df
