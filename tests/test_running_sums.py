"""Per-key running sums split across tasks equal the single-task window result."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.running import running_sums


def test_matches_window_with_a_hot_key(spark):
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 97}"
        if i % 251 == 0:
            key = None
        rows.append((key, i, Decimal(i % 13) / 4, i % 5))
    df = spark.createDataFrame(rows, "k string, t int, amount decimal(31,2), n bigint").repartition(16)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_sums(df, "k", ["t"], ["amount", "n"]).collect()
        hot_parts = running_sums(df, "k", ["t"], ["amount"]).filter(F.col("k") == "hot").select(
            F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert hot_parts > 1
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "t", F.sum("amount").over(w).alias("a"), F.sum("n").over(w).alias("b")).collect()
    assert sorted((r.k or "", r.t, r.run_amount, r.run_n) for r in got) == sorted(
        (r.k or "", r.t, r.a, r.b) for r in want
    )
