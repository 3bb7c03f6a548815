"""Jobs whose results no SQL statement pins down, checked by brute force or round trips."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from conftest import rows_of, sf_dir
from tallyspark.plans.shop import catalog
from tallyspark.plans.shop import jobs as shop
from tallyspark.plans.shop.catalog import pair_with_all
from tallyspark.plans.telecom import jobs as telecom
from tallyspark.sources.tables import load_table
from tallyspark.streaming import ledger as ledger_streams


def test_offer_matrix_pairs_every_product_with_every_supplier(spark):
    root = sf_dir("sf0.001")
    win = catalog.winning_rows(load_table(spark, root, "catalog_feed"))
    products = {r.product_id for r in win.select("product_id").collect()}
    suppliers = {r.supplier_id for r in catalog.offers_table(win).collect() if r.supplier_id is not None}
    got = shop.offer_matrix(spark, root, seed=7).collect()
    assert {(r.product_id, r.supplier_id) for r in got} == {(p, s) for p in products for s in suppliers}
    assert len(got) == len(products) * len(suppliers)
    assert len({r.id for r in got}) == len(got)
    assert all(Decimal("1") <= r.price < Decimal("1001") and 0 <= r.available_count <= 100 for r in got)
    again = {(r.product_id, r.supplier_id): (r.price, r.available_count) for r in shop.offer_matrix(spark, root, 7).collect()}
    assert again == {(r.product_id, r.supplier_id): (r.price, r.available_count) for r in got}
    other = {(r.product_id, r.supplier_id): r.price for r in shop.offer_matrix(spark, root, 8).collect()}
    assert other != {k: v[0] for k, v in again.items()}


def test_append_rows_keeps_stored_rows(spark):
    root = sf_dir("odd")
    stored = load_table(spark, root, "recharge_transactions")
    accounts = load_table(spark, root, "accounts")
    table = shop.append_rows(spark, root, as_of="2025-02-01T00:00:00Z")
    new = table.join(stored.select("id"), "id", "left_anti")
    assert rows_of(table.join(stored.select("id"), "id", "left_semi")) == rows_of(stored)
    n_clients = accounts.select("id").distinct().count()
    assert new.count() == n_clients and new.select("client_id").distinct().count() == n_clients
    assert new.filter((F.col("sum") != 10) | (F.col("status") != 1) | F.col("date_accepted").isNotNull()).count() == 0


def test_seed_shop_balances_are_the_sum_of_seeded_topups(spark):
    root = sf_dir("sf0.001")
    balances = shop.seed_shop(spark, root, seed=3, out_root=None)
    run = balances.inputFiles()[0].split("/accounts/")[0]
    topups = spark.read.parquet(f"{run}/recharge_transactions")
    sums = {r.client_id: r.s for r in topups.groupBy("client_id").agg(F.sum("sum").alias("s")).collect()}
    got = {r.id: r.balance for r in balances.collect()}
    assert got == {k: sums.get(k) for k in got}
    assert all(n == 5 for n in (r["count"] for r in topups.groupBy("client_id").count().collect()))
    offers = spark.read.parquet(f"{run}/product_offers")
    products = spark.read.parquet(f"{run}/products").count()
    suppliers = spark.read.parquet(f"{run}/suppliers").count()
    assert offers.count() == products * suppliers
    values = spark.read.parquet(f"{run}/product_offer_attributes")
    assert values.count() == 3 * offers.count()


def test_seed_shop_values_belong_to_their_offers_and_are_stored_small(spark):
    import glob

    import pyarrow.parquet as pq

    run = shop.seed_shop(spark, sf_dir("sf0.001"), seed=3).inputFiles()[0].split("/accounts/")[0]
    read = {n: spark.read.parquet(f"{run}/{n}") for n in ("product_offers", "products", "category_attributes", "product_offer_attributes")}
    leaf = read["products"].select(F.col("id").alias("product_id"), "category_id")
    attributes = read["category_attributes"].select(F.col("id").alias("category_attribute_id"), "name", "category_id")
    text = F.when(F.col("name") == "Color", '"green"').when(F.col("name") == "Length", "123").otherwise("true")
    expected = read["product_offers"].join(leaf, "product_id").join(attributes, "category_id").select(
        F.col("id").alias("offer_id"), "category_attribute_id", text.alias("category_attribute_value"))
    assert rows_of(read["product_offer_attributes"]) == rows_of(expected)
    for name in ("product_offers", "product_offer_attributes"):
        files = glob.glob(f"{run.removeprefix('file:').replace('///', '/')}/{name}/*.parquet")
        assert files
        for file in files:
            groups = pq.ParquetFile(file).metadata
            assert all(groups.row_group(k).column(0).compression == "ZSTD" for k in range(groups.num_row_groups))


def test_report_views_count_what_the_queries_return(spark):
    root = sf_dir("sf0.01")
    counts = {r.view_name: r.rows for r in telecom.register_report_views(spark, root).collect()}
    assert counts["rated_calls"] == telecom.rate_termination_calls(spark, root).count()
    assert counts["operator_109_calls"] == telecom.operator_call_view(spark, root).count()
    assert counts["country_traffic"] == load_table(spark, root, "countries").count()
    assert rows_of(spark.sql("SELECT * FROM country_traffic")) == rows_of(telecom.country_traffic_report(spark, root))


def test_stream_settlement_equals_batch(spark):
    root = sf_dir("sf0.001")
    assert rows_of(ledger_streams.stream_settle_orders(spark, root)) == rows_of(shop.settle_orders(spark, root))


def test_billing_run_side_outputs_equal_their_reports_when_an_operator_is_missing(spark, tmp_path):
    """One operator row is left out, so that its sites name an unknown operator."""
    import os

    from conftest import rows_of, sf_dir
    from tallyspark.plans.telecom import jobs as telecom

    source, folder, out = sf_dir("sf0.001"), str(tmp_path / "tables"), str(tmp_path / "out")
    os.makedirs(folder)
    for name in os.listdir(source):
        if name != "operators.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    operators = spark.read.parquet(f"{source}/operators.parquet")
    busiest = telecom.rate_termination_calls(spark, source).groupBy("operator_id").count().orderBy("count", ascending=False).first()[0]
    operators.where(f"id <> {busiest}").coalesce(1).write.parquet(f"{folder}/operators.parquet")

    rated = telecom.termination_billing_run(spark, folder, out)
    run = os.path.join(out, "tallyspark-runs", os.listdir(os.path.join(out, "tallyspark-runs"))[0])
    assert rows_of(spark.read.parquet(f"{run}/rated_calls")) == rows_of(rated) == rows_of(telecom.rate_termination_calls(spark, folder))
    for stored, report in {
        "country_traffic": telecom.country_traffic_report,
        "country_call_count": telecom.country_call_count_report,
        "country_zero_calls": telecom.country_zero_call_report,
        "top2_costs_per_operator": telecom.top2_costs_per_operator,
        "monthly_cost_pivot": telecom.monthly_cost_pivot,
    }.items():
        assert rows_of(spark.read.parquet(f"{run}/{stored}")) == rows_of(report(spark, folder)), stored


def test_long_lists_are_paired_in_blocks(spark):
    rows, listed = spark.range(30).toDF("a"), spark.range(50).toDF("b")
    for block_rows in (7, 50):
        found = [tuple(r) for r in pair_with_all(rows, listed, block_rows=block_rows, parts=3).collect()]
        assert sorted(found) == [(a, b) for a in range(30) for b in range(50)]
