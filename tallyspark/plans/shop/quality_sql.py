"""DuckDB statements of the data-quality checks, used to test them."""

from tallyspark.plans.shop.catalog_sql import WINNING_ROWS_CTE

_OFFERS_CTE = f"""
{WINNING_ROWS_CTE},
offers AS (SELECT o.* FROM (SELECT unnest(offers) AS o FROM win)),
attrs AS (SELECT a.* FROM (SELECT unnest(o.attributes) AS a FROM (SELECT unnest(offers) AS o FROM win)))"""

DUPLICATE_KEYS_SQL = f"""
WITH {_OFFERS_CTE}
SELECT 'accounts' AS table_name, id, count(*) AS rows FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders', id, count(*) FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'order_lists', id, count(*) FROM order_lists WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'recharge_transactions', id, count(*) FROM recharge_transactions WHERE id IS NOT NULL
    GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'product_offers', id, count(*) FROM offers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

NULLS_IN_REQUIRED_COLUMNS_SQL = f"""
WITH {_OFFERS_CTE},
counts AS (
    SELECT 'accounts' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM accounts
    UNION ALL SELECT 'shop_orders', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_orders
    UNION ALL SELECT 'order_lists', 'id', count(*) FILTER (WHERE id IS NULL) FROM order_lists
    UNION ALL SELECT 'recharge_transactions', 'id', count(*) FILTER (WHERE id IS NULL) FROM recharge_transactions
    UNION ALL SELECT 'product_offers', 'id', count(*) FILTER (WHERE id IS NULL) FROM offers
    UNION ALL SELECT 'category_attributes', 'type', count(*) FILTER (WHERE type IS NULL) FROM attrs
)
SELECT * FROM counts WHERE null_rows > 0
"""

ORPHAN_REFERENCES_SQL = f"""
WITH {_OFFERS_CTE}
SELECT 'shop_orders' AS table_name, 'client_id' AS column_name, id, client_id AS missing_value
FROM shop_orders WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'recharge_transactions', 'client_id', id, client_id
FROM recharge_transactions WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'order_lists', 'order_id', id, order_id
FROM order_lists WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
UNION ALL
SELECT 'order_lists', 'product_offer_id', id, product_offer_id
FROM order_lists WHERE product_offer_id IS NOT NULL AND product_offer_id NOT IN (SELECT id FROM offers WHERE id IS NOT NULL)
"""

VALUE_CHECK_FAILURES_SQL = f"""
WITH {_OFFERS_CTE}
SELECT DISTINCT * FROM (
    SELECT 'product_offers' AS table_name, 'price' AS column_name, id FROM offers WHERE price < 0
    UNION ALL SELECT 'accounts', 'balance', id FROM accounts WHERE balance < 0
    UNION ALL SELECT 'recharge_transactions', 'sum', id FROM recharge_transactions WHERE sum <= 0
)
"""

OVERLONG_STRINGS_SQL = f"""
WITH {_OFFERS_CTE}
SELECT DISTINCT * FROM (
    SELECT 'accounts' AS table_name, 'name' AS column_name, id FROM accounts WHERE length(name) > 150
    UNION ALL SELECT 'products', 'name', product_id FROM win WHERE length(name) > 150
    UNION ALL SELECT 'categories', 'name', c.id FROM (SELECT unnest(category_path) AS c FROM win)
        WHERE length(c.name) > 150
    UNION ALL SELECT 'manufacturers', 'name', manufacturer.id FROM win WHERE length(manufacturer.name) > 150
    UNION ALL SELECT 'suppliers', 'name', supplier_id FROM offers WHERE length(supplier_name) > 150
    UNION ALL SELECT 'category_attributes', 'type', category_attribute_id FROM attrs WHERE length(type) > 10
)
"""

UNDELETABLE_ACCOUNTS_SQL = """
SELECT DISTINCT 'accounts' AS table_name, a.id, 'shop_orders' AS child_table
FROM accounts a WHERE a.id IS NOT NULL AND a.id IN (SELECT client_id FROM shop_orders)
UNION ALL
SELECT DISTINCT 'accounts', a.id, 'recharge_transactions'
FROM accounts a WHERE a.id IS NOT NULL AND a.id IN (SELECT client_id FROM recharge_transactions)
"""

VIOLATIONS_SQL = f"""
WITH dup AS ({DUPLICATE_KEYS_SQL}),
nul AS ({NULLS_IN_REQUIRED_COLUMNS_SQL}),
fk AS ({ORPHAN_REFERENCES_SQL}),
val AS ({VALUE_CHECK_FAILURES_SQL}),
typ AS ({OVERLONG_STRINGS_SQL})
SELECT DISTINCT * FROM (
    SELECT 'unique' AS check_name, table_name, 'id' AS column_name, id FROM dup
    UNION ALL SELECT 'not_null', table_name, column_name, CAST(NULL AS VARCHAR) FROM nul
    UNION ALL SELECT 'foreign_key', table_name, column_name, id FROM fk
    UNION ALL SELECT 'value', table_name, column_name, id FROM val
    UNION ALL SELECT 'type', table_name, column_name, id FROM typ
)
"""
