"""DuckDB statement of the typed-table report, used to test it."""

TABLE_ROW_COUNTS_SQL = """
SELECT 'cdr' AS table_name, count(*) AS rows FROM cdr
UNION ALL SELECT 'oper_ip', count(*) FROM oper_ip
UNION ALL SELECT 'site', count(*) FROM site
UNION ALL SELECT 'operators', count(*) FROM operators
UNION ALL SELECT 'rates', count(*) FROM rates
UNION ALL SELECT 'dest_code', count(*) FROM dest_code
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'catalog_feed', count(*) FROM catalog_feed
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lists', count(*) FROM order_lists
UNION ALL SELECT 'recharge_transactions', count(*) FROM recharge_transactions
UNION ALL SELECT 'order_transactions', count(*) FROM order_transactions
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
"""
