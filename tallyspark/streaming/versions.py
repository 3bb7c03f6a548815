"""Tables that a streaming job republishes once per micro-batch.

Each micro-batch writes a complete new version under ``<table>/v=<batch id>``; a
re-run of the same batch after a failure rewrites exactly that version, so
publishing is idempotent.  The file commit protocol only moves a version's files
into place when its write commits, and readers take the highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException


def version_path(table_dir: str, batch_id: int) -> str:
    """Folder of version ``batch_id`` of a published table."""
    return f"{table_dir.rstrip('/')}/v={batch_id}"


def publish(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` of the table (replacing a half-written one)."""
    df.write.mode("overwrite").parquet(version_path(table_dir, batch_id))


def latest(spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """The newest version (below ``before`` if given), or None when there is none yet."""
    with_v = StructType(schema.fields + [StructField("v", LongType())])
    try:
        all_versions = spark.read.schema(with_v).parquet(table_dir)
        vs = all_versions.select("v").distinct()
        if before is not None:
            vs = vs.filter(F.col("v") < before)
        top = vs.agg(F.max("v")).first()[0]
    except AnalysisException:
        return None
    if top is None:
        return None
    return all_versions.filter(F.col("v") == F.lit(top)).drop("v")
