"""Shop queries against independent DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, duck_rows, rows_of, sf_dir
from tallyspark.plans.shop import catalog_sql as csql
from tallyspark.plans.shop import exports_sql as esql
from tallyspark.plans.shop import insights_sql as isql
from tallyspark.plans.shop import jobs
from tallyspark.plans.shop import ledger_sql as lsql
from tallyspark.plans.shop import orders_sql as osql
from tallyspark.plans.shop import quality_sql as qsql
from tallyspark.sources.tables import load_typed_tables
from tallyspark.sources.tables_sql import TABLE_ROW_COUNTS_SQL

CASES = [
    ("refresh_catalog", jobs.refresh_catalog, csql.LATEST_OFFERS_SQL),
    ("merge_catalog", jobs.merge_catalog, esql.OFFER_CHANGES_SINCE_2022_12_15_SQL),
    ("offer_price_history", jobs.offer_price_history, esql.OFFER_PRICE_PERIODS_SQL),
    ("check_offer_deletes", jobs.check_offer_deletes, esql.UNDELETABLE_OFFERS_SQL),
    ("root_categories", jobs.root_categories, csql.ROOT_CATEGORIES_SQL),
    ("child_categories", jobs.child_categories, csql.CHILDREN_OF_BUSIEST_ROOT_SQL),
    ("search_products", jobs.search_products, csql.WIDGET_PRODUCTS_SQL),
    ("offers_in_category", jobs.offers_in_category, csql.BUSIEST_CATEGORY_OFFERS_SQL),
    ("offers_by_manufacturer", jobs.offers_by_manufacturer, csql.BUSIEST_CATEGORY_TOP_MAKER_OFFERS_SQL),
    ("offers_by_price", jobs.offers_by_price, csql.BUSIEST_CATEGORY_OFFERS_20_TO_200_SQL),
    ("define_attributes", jobs.define_attributes, csql.BUSIEST_CATEGORY_NAMED_SPECS_SQL),
    ("offers_by_attribute", jobs.offers_by_attribute, csql.BUSIEST_CATEGORY_COMMON_ATTRIBUTE_OFFERS_SQL),
    ("offers_by_attributes", jobs.offers_by_attributes, csql.BUSIEST_CATEGORY_OFFER_PAIRS_SQL),
    ("catalog_browse", jobs.catalog_browse, csql.BUSIEST_CATEGORY_COMBINED_FILTERS_SQL),
    ("assign_attributes", jobs.assign_attributes, csql.SHADE_SIZE_BOXED_VALUES_SQL),
    ("resolve_keys", jobs.resolve_keys, csql.MANUFACTURER_IDS_BY_NAME_SQL),
    ("all_orders", jobs.all_orders, osql.NON_CART_ORDERS_SQL),
    ("orders_by_status", jobs.orders_by_status, osql.CART_ORDERS_SQL),
    ("client_orders", jobs.client_orders, osql.BUSIEST_CLIENT_ORDERS_SQL),
    ("order_items", jobs.order_items, osql.BUSIEST_ORDER_ITEMS_SQL),
    ("all_payments", jobs.all_payments, osql.ALL_PAYMENTS_SQL),
    ("payments_total", jobs.payments_total, osql.PAYMENTS_GRAND_TOTAL_SQL),
    ("order_payments", jobs.order_payments, osql.BUSIEST_ORDER_PAYMENTS_SQL),
    ("reconcile_order_payments", jobs.reconcile_order_payments, osql.PAYMENTS_THAT_DIFFER_FROM_DUE_SQL),
    ("cart_reminders", jobs.cart_reminders, osql.BUYABLE_CARTS_SQL),
    ("client_statements", jobs.client_statements, isql.MOVEMENTS_WITH_BALANCES_SQL),
    ("audit_order_prices", jobs.audit_order_prices, isql.LINES_CHARGED_OFF_THE_CATALOG_SQL),
    ("bought_together", jobs.bought_together, isql.FIVE_BEST_COMPANIONS_PER_OFFER_SQL),
    ("all_recharges", jobs.all_recharges, osql.ALL_TOPUPS_SQL),
    ("recharges_total", jobs.recharges_total, osql.TOPUPS_GRAND_TOTAL_SQL),
    ("client_recharges", jobs.client_recharges, osql.BUSIEST_TOPUP_CLIENT_HISTORY_SQL),
    ("recompute_balances", jobs.recompute_balances, lsql.RECOMPUTED_BALANCES_SQL),
    ("apply_recharges", jobs.apply_recharges, lsql.BALANCES_AFTER_PENDING_TOPUPS_SQL),
    ("restock_offers", jobs.restock_offers, lsql.STOCK_AFTER_RETURNS_SQL),
    ("ledger_reconciliation", jobs.ledger_reconciliation, lsql.LEDGER_RECONCILIATION_SQL),
    ("check_orders", jobs.check_orders, lsql.CART_PRECHECK_SQL),
    ("check_unique", jobs.check_unique, qsql.DUPLICATE_KEYS_SQL),
    ("check_not_null", jobs.check_not_null, qsql.NULLS_IN_REQUIRED_COLUMNS_SQL),
    ("check_foreign_keys", jobs.check_foreign_keys, qsql.ORPHAN_REFERENCES_SQL),
    ("check_values", jobs.check_values, qsql.VALUE_CHECK_FAILURES_SQL),
    ("check_types", jobs.check_types, qsql.OVERLONG_STRINGS_SQL),
    ("check_deletes", jobs.check_deletes, qsql.UNDELETABLE_ACCOUNTS_SQL),
    ("integrity_report", jobs.integrity_report, qsql.VIOLATIONS_SQL),
    ("load_typed_tables", load_typed_tables, TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, job, sql):
    root = sf_dir(folder)
    expected = duck_rows(duck(root), sql)
    actual = rows_of(job(spark, root))
    assert_same(actual, expected)
    if name not in ("check_not_null",) and not (name == "catalog_browse" and folder == "odd"):
        assert expected, "the statement should select rows on these tables"
