"""Where jobs write their outputs.

Jobs never write next to their inputs.  Each run writes into a fresh folder under
the shared folder the cluster names in ``spark.checkpoint.dir`` (or under an
explicit output root given by the caller).  The same folder backs
``DataFrame.checkpoint()``, which the iterative jobs use to cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root and _is_local(spark):
        # A single-machine session has no shared storage to name; its own scratch folder is it.
        root = tempfile.mkdtemp(prefix="tallyspark-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder (for example on HDFS or "
            "object storage) or pass an explicit output root"
        )
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def new_run_dir(spark: SparkSession, job: str, out_root: str | None = None) -> str:
    """A fresh, unique folder for one run of ``job``; nothing is ever written there twice."""
    base = (out_root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/tallyspark-runs/{job}-{uuid.uuid4().hex[:16]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a scan of it.

    Mode ``errorifexists`` guarantees that no existing table, and in particular no input
    being read, is overwritten.  Reading the written table back cuts the lineage, so a lost
    executor later recomputes from the table rather than from the whole upstream plan.
    ``compression`` names a Parquet codec in place of the session's.
    """
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
