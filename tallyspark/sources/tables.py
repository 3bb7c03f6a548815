"""Typed scans of the source tables.

Every table is read with its declared schema; nothing is inferred.  For
self-describing formats (Parquet) the schema of every file is checked against the declared
one first, and a missing column or a column of another type fails the job instead
of being cast silently.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tallyspark.schemas import TABLE_DDL, schema_of


class SchemaMismatch(ValueError):
    """A stored file does not hold the declared columns and types."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _strip_nullability(dt: DataType) -> DataType:
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, MapType):
        return MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its declared type."""
    by_name = {f.name: f for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(got.dataType) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, name: str, declared: StructType) -> None:
    """``check_schema`` for every Parquet file of a table; only footers are read, several at a time."""
    files = spark.read.schema(declared).parquet(path).inputFiles()
    if len(files) < 2:
        check_schema(name, spark.read.parquet(path).schema, declared)
        return
    reader = spark.read.option("basePath", path)
    with ThreadPoolExecutor(16) as pool:
        for file, found in zip(files, pool.map(lambda f: reader.parquet(unquote(f)).schema, files), strict=True):
            check_schema(f"{name} ({file})", found, declared)


# Local files already validated in this process, by (path, modification time, size):
# a file that changes is validated again.
_VALIDATED: set[tuple] = set()


def _local_stamp(path: str):
    if "://" in path or path.startswith("file:"):
        return None
    try:
        st = os.stat(path)
    except OSError:
        return None
    return (path, st.st_mtime_ns, st.st_size)


def load_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", validate: bool = True
) -> DataFrame:
    """Scan table ``name`` stored under ``root`` with its declared schema.

    Only Parquet footers are read for validation (no data); column pruning and filter
    pushdown still reach the scan because the declared schema is a plain read schema.
    """
    declared = schema_of(name)
    path = table_path(root, name, fmt)
    if validate and fmt == "parquet":
        stamp = _local_stamp(path)
        if stamp is None or (stamp, name) not in _VALIDATED:
            check_files(spark, path, name, declared)
            if stamp is not None:
                _VALIDATED.add((stamp, name))
    reader = spark.read.schema(declared).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def load_tables(
    spark: SparkSession, root: str, names: list[str] | tuple[str, ...], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """``load_table`` for several tables, by name."""
    return {n: load_table(spark, root, n, fmt) for n in names}


def load_typed_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Validate and count every source table: ``table_name, rows``.

    Each count is a partial aggregate over its scan; the union runs as one job.
    """
    names = list(names or TABLE_DDL)
    parts = [
        load_table(spark, root, n).groupBy().count().select(
            F.lit(n).alias("table_name"), F.col("count").cast("bigint").alias("rows")
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def clone_table(spark: SparkSession, root: str, name: str, path: str) -> DataFrame:
    """Copy table ``name`` (schema and rows) to a new Parquet table at ``path``; returns the copy."""
    from tallyspark.session import write_table

    return write_table(load_table(spark, root, name), path)
