"""DuckDB statements of the batch ledger jobs and the cart pre-check, used to test them."""

from tallyspark.plans.shop.catalog_sql import WINNING_ROWS_CTE

RECOMPUTED_BALANCES_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
s AS (SELECT client_id, sum(sum) AS total, count(*) AS n FROM recharge_transactions GROUP BY client_id)
SELECT a.id, a.name,
       CAST(CASE WHEN s.n IS NOT NULL THEN s.total ELSE a.balance END AS DECIMAL(20, 2)) AS balance
FROM acc a LEFT JOIN s ON s.client_id = a.id
"""

BALANCES_AFTER_PENDING_TOPUPS_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
applied AS (
    SELECT client_id, sum(sum) AS added FROM recharge_transactions
    WHERE status = 1 AND sum > 0 AND client_id IN (SELECT id FROM accounts)
    GROUP BY client_id
)
SELECT a.id, a.name,
       CAST(CASE WHEN p.added IS NOT NULL THEN a.balance + p.added ELSE a.balance END AS DECIMAL(20, 2)) AS balance
FROM acc a LEFT JOIN applied p ON p.client_id = a.id
"""

STOCK_AFTER_RETURNS_SQL = f"""
WITH {WINNING_ROWS_CTE},
offers AS (SELECT o.id, o.available_count FROM (SELECT unnest(offers) AS o FROM win)),
returned AS (
    SELECT product_offer_id, sum(count) AS q FROM order_lists
    WHERE order_id IN (SELECT id FROM shop_orders WHERE status = 3)
    GROUP BY product_offer_id
)
SELECT f.id, CAST(f.available_count AS BIGINT) + CAST(coalesce(r.q, 0) AS BIGINT) AS available_count
FROM offers f LEFT JOIN returned r ON r.product_offer_id = f.id
"""

CART_PRECHECK_SQL = f"""
WITH {WINNING_ROWS_CTE},
stock AS (
    SELECT o.id, min(o.available_count) AS stock FROM (SELECT unnest(offers) AS o FROM win)
    WHERE o.id IS NOT NULL GROUP BY o.id
),
requests AS (
    SELECT id AS order_id, client_id FROM shop_orders
    WHERE status = 1 AND id IN (SELECT order_id FROM order_lists WHERE order_id IS NOT NULL)
),
lines AS (SELECT * FROM order_lists WHERE order_id IN (SELECT order_id FROM requests)),
per_order AS (
    SELECT order_id,
           CAST(CASE WHEN bool_and(count IS NOT NULL AND actual_unit_price IS NOT NULL)
                     THEN sum(count * actual_unit_price) END AS DECIMAL(31, 2)) AS total,
           bool_and(count IS NOT NULL) AS counts_ok
    FROM lines GROUP BY order_id
),
per_offer AS (
    SELECT d.order_id, bool_and(coalesce(s.stock IS NOT NULL AND s.stock >= d.demand, false)) AS fit
    FROM (SELECT order_id, product_offer_id, sum(count) AS demand FROM lines GROUP BY 1, 2) d
    LEFT JOIN stock s ON s.id = d.product_offer_id
    GROUP BY d.order_id
),
balances AS (SELECT DISTINCT id, balance FROM accounts)
SELECT r.order_id, p.total,
       coalesce(b.balance IS NOT NULL AND p.total IS NOT NULL AND b.balance >= p.total, false) AS balance_ok,
       coalesce(p.counts_ok AND f.fit, false) AS stock_ok
FROM requests r
JOIN per_order p ON p.order_id = r.order_id
LEFT JOIN per_offer f ON f.order_id = r.order_id
LEFT JOIN balances b ON b.id = r.client_id
"""

LEDGER_RECONCILIATION_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
topups AS (SELECT client_id, sum(sum) AS t FROM recharge_transactions WHERE status = 5 GROUP BY client_id),
line_totals AS (
    SELECT order_id, sum(count * actual_unit_price) AS t FROM order_lists WHERE order_id IS NOT NULL GROUP BY order_id
),
payments AS (
    SELECT o.client_id, sum(l.t) AS p FROM shop_orders o JOIN line_totals l ON l.order_id = o.id
    WHERE o.status = 2 GROUP BY o.client_id
)
SELECT a.id, a.name, a.balance,
       CAST(coalesce(t.t, 0) AS DECIMAL(20, 2)) AS topups,
       CAST(coalesce(p.p, 0) AS DECIMAL(38, 2)) AS payments,
       CAST(coalesce(t.t, 0) - coalesce(p.p, 0) AS DECIMAL(38, 2)) AS expected,
       CAST(a.balance - (coalesce(t.t, 0) - coalesce(p.p, 0)) AS DECIMAL(38, 2)) AS difference
FROM acc a
LEFT JOIN topups t ON t.client_id = a.id
LEFT JOIN payments p ON p.client_id = a.id
"""
