"""Typed scans refuse files whose columns or types differ from the declared schema."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tallyspark.sources.tables import SchemaMismatch, clone_table, load_table, load_typed_tables


def test_counts_every_table(spark):
    rows = {r.table_name: r.rows for r in load_typed_tables(spark, sf_dir("sf0.001")).collect()}
    assert len(rows) == 14 and {"order_transactions", "deliveries"} < set(rows) and all(n > 0 for n in rows.values())


def test_refuses_a_retyped_or_missing_column(spark):
    root = tempfile.mkdtemp(prefix="typed-")
    good = load_table(spark, sf_dir("sf0.001"), "site")
    good.withColumn("rate_t", F.col("rate_t").cast("string")).write.parquet(f"{root}/site.parquet")
    with pytest.raises(SchemaMismatch, match="rate_t"):
        load_table(spark, root, "site")
    good.drop("oper_id").write.parquet(f"{root}/operators.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, root, "operators")


def test_clone_keeps_rows_and_schema(spark):
    out = tempfile.mkdtemp(prefix="clone-") + "/oper_ip"
    copy = clone_table(spark, sf_dir("sf0.001"), "oper_ip", out)
    src = load_table(spark, sf_dir("sf0.001"), "oper_ip")
    assert copy.schema == src.schema and sorted(copy.collect()) == sorted(src.collect())


def test_refuses_a_table_with_one_bad_file(spark):
    root = tempfile.mkdtemp(prefix="files-")
    good = load_table(spark, sf_dir("sf0.001"), "site").coalesce(1)
    for name, bad in (("site", good.drop("rate_t")), ("rates", good.withColumn("rate_t", F.col("rate_t").cast("string")))):
        good.write.parquet(f"{root}/{name}/site.parquet")
        assert load_table(spark, f"{root}/{name}", "site").count() == good.count()
        bad.write.mode("append").parquet(f"{root}/{name}/site.parquet")
        with pytest.raises(SchemaMismatch, match="rate_t"):
            load_table(spark, f"{root}/{name}", "site")
