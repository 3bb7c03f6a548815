"""Connected components of a graph held as a table of links.

Each round points every node's neighbours at the smallest node around it (the large-star and
small-star steps of Kiveris and others, "Connected Components in MapReduce and Beyond"). The links shrink to one
star per component within a few rounds, whatever the shape of the graph. Rounds are Spark
joins and aggregates over tables in the run's folder; the driver sees one checksum a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_run_dir, write_table


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("root").alias("b")).where("a != b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("root"))
    moved = down.join(least, "node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    return moved.where("a != b").union(least.toDF("a", "b")).distinct()


def connected_components(links: DataFrame, out_root: str | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``links`` but the smallest of its component.

    ``links`` has two columns of ids, in any order, with repeats and self-links allowed; links with a
    null end join nothing. ``component`` is the smallest id that can be reached. An empty table
    gives an empty result.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components", out_root)
    stars = write_table(links.toDF("a", "b").where("a != b").distinct(), f"{folder}/0")
    known, step = None, 0
    while True:
        step += 1
        stars = write_table(_small_star(_large_star(stars)), f"{folder}/{step}")
        found = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == known or not found[0]:
            return stars.toDF("node", "component")
        known = found
