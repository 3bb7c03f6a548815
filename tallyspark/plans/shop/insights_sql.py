"""DuckDB statements of client statements, price audits and companions of offers, used to test them."""

from tallyspark.plans.shop.exports_sql import OFFER_PRICE_PERIODS_SQL

MOVEMENTS_WITH_BALANCES_SQL = """
WITH moved AS (
    SELECT client_id, 'recharge' AS kind, id, coalesce(date_accepted, date_created) AS moved_at, sum AS amount
    FROM recharge_transactions WHERE status = 5
    UNION ALL
    SELECT o.client_id, 'payment', t.id, coalesce(t.date_accepted, t.date_created), -t.sum
    FROM order_transactions t JOIN shop_orders o ON o.id = t.order_id WHERE t.status = 5
)
SELECT client_id, kind, id, moved_at, amount, CAST(sum(amount) OVER (
    PARTITION BY client_id ORDER BY moved_at, kind DESC, id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38, 2)) AS balance_after
FROM moved WHERE amount IS NOT NULL AND client_id IN (SELECT id FROM accounts)
"""

LINES_CHARGED_OFF_THE_CATALOG_SQL = f"""
WITH periods AS ({OFFER_PRICE_PERIODS_SQL}),
lines AS (
    SELECT l.*, coalesce(o.date_paid, o.date_created) AS bought
    FROM order_lists l JOIN shop_orders o ON o.id = l.order_id WHERE o.status = 2
),
priced AS (
    SELECT DISTINCT ON (l.id) l.*, p.price AS catalog_price
    FROM lines l LEFT JOIN periods p
        ON p.product_offer_id = l.product_offer_id AND p.date_start <= l.bought AND (p.date_end IS NULL OR l.bought < p.date_end)
    ORDER BY l.id, p.product_id
)
SELECT id, order_id, product_offer_id, count, actual_unit_price, catalog_price,
       CAST(count * (actual_unit_price - catalog_price) AS DECIMAL(31, 2)) AS difference
FROM priced WHERE actual_unit_price IS DISTINCT FROM catalog_price
"""

FIVE_BEST_COMPANIONS_PER_OFFER_SQL = """
WITH held AS (
    SELECT DISTINCT order_id, product_offer_id AS offer FROM order_lists
    WHERE product_offer_id IS NOT NULL AND order_id IN (SELECT id FROM shop_orders WHERE status = 2)
),
popular AS (SELECT offer, count(*) AS n FROM held GROUP BY offer),
shared AS (
    SELECT a.offer AS offer_id, b.offer AS companion_id, count(*) AS shared_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.offer <> b.offer GROUP BY ALL
)
SELECT offer_id, CAST(row_number() OVER w AS INTEGER) AS rank, companion_id, shared_orders, n AS companion_orders
FROM shared JOIN popular ON offer = companion_id
WINDOW w AS (PARTITION BY offer_id ORDER BY shared_orders DESC, n, companion_id)
QUALIFY row_number() OVER w <= 5
"""
