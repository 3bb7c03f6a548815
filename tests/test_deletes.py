"""Rows that cannot be deleted, for the table and the ids that a caller names."""

from __future__ import annotations

from conftest import sf_dir
from tallyspark.plans.shop import jobs
from tallyspark.sources.tables import load_table


def test_orders_with_lines_cannot_be_deleted(spark):
    root = sf_dir("odd")
    orders = {r.id for r in load_table(spark, root, "shop_orders").select("id").collect()}
    named = {r.order_id for r in load_table(spark, root, "order_lists").select("order_id").collect()}
    got = [tuple(r) for r in jobs.check_deletes(spark, root, "shop_orders").collect()]
    assert sorted(got) == [("shop_orders", i, "order_lists") for i in sorted(orders & named)] and got

    some = sorted(orders)[:20]
    ids = spark.createDataFrame([(i,) for i in [*some, some[0], None]], "id string")
    got = [r.id for r in jobs.check_deletes(spark, root, "shop_orders", ids).collect()]
    assert sorted(got) == sorted(set(some) & named)
