"""Streaming scans of source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schemas import schema_of
from tallyspark.sources.tables import table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``root`` with its declared schema, files in arrival order.

    A table stored as a folder of files is watched as that folder.  A table stored as a
    single file is watched through its parent folder with a file-name filter, so files
    of the same name pattern landing later are picked up too.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = "://" not in path and not path.startswith("file:")
    if local and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
