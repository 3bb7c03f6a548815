"""Global positions computed across partitions equal a single-task row number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.ordering import with_global_index


def test_positions_match_a_global_row_number(spark):
    rows = [(i % 37 if i % 11 else None, f"n{i % 101}", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b string, id int").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        order = [F.col("a").asc_nulls_last(), F.col("b").desc(), F.col("id").asc()]
        got, offsets = with_global_index(df, order, "idx")
        got = {r.id: r.idx for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert offsets.count() > 1
    w = Window.orderBy(*order)
    want = {r.id: r.rn - 1 for r in df.select("id", F.row_number().over(w).alias("rn")).collect()}
    assert got == want
