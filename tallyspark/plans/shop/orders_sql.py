"""DuckDB statements of the order, payment and top-up queries, used to test them.

Default entities are picked by the jobs' rules: the client with the most paid or
cancelled orders, the paid or cancelled order with the most lines, the client with
the most top-ups; ties go to the smallest id.
"""

from tallyspark.plans.shop.catalog_sql import WINNING_ROWS_CTE

ORDER_TOTALS_CTE = """
totals AS (
    SELECT order_id, CAST(sum(count * actual_unit_price) AS DECIMAL(31, 2)) AS total
    FROM order_lists WHERE order_id IS NOT NULL GROUP BY order_id
)"""

PAYMENTS_CTE = f"""
{ORDER_TOTALS_CTE},
payments AS (
    SELECT o.id AS order_id, o.date_created, CASE WHEN o.status = 2 THEN 5 ELSE 9 END AS status, t.total AS sum
    FROM shop_orders o JOIN totals t ON t.order_id = o.id
    WHERE o.status IN (2, 3)
)"""

BUSIEST_ORDER_CTE = """
chosen_order AS (
    SELECT l.order_id FROM order_lists l
    WHERE l.order_id IN (SELECT id FROM shop_orders WHERE status IN (2, 3))
    GROUP BY l.order_id ORDER BY count(*) DESC, l.order_id LIMIT 1
)"""

NON_CART_ORDERS_SQL = f"""
WITH {ORDER_TOTALS_CTE}
SELECT o.id, o.date_created, o.status, o.date_paid, t.total
FROM shop_orders o JOIN totals t ON t.order_id = o.id
WHERE o.status IS NOT NULL AND o.status <> 1
"""

CART_ORDERS_SQL = f"""
WITH {ORDER_TOTALS_CTE}
SELECT o.id, o.date_created, o.status, o.date_paid, t.total
FROM shop_orders o JOIN totals t ON t.order_id = o.id
WHERE o.status = 1
"""

BUSIEST_CLIENT_ORDERS_SQL = f"""
WITH {ORDER_TOTALS_CTE},
chosen AS (
    SELECT client_id FROM shop_orders WHERE status IN (2, 3) AND client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
)
SELECT o.id, o.date_created, o.status, o.date_paid, t.total
FROM shop_orders o JOIN totals t ON t.order_id = o.id
WHERE o.client_id = (SELECT client_id FROM chosen) AND o.status IS NOT NULL AND o.status <> 1
"""

BUSIEST_ORDER_ITEMS_SQL = f"""
WITH {WINNING_ROWS_CTE},
{BUSIEST_ORDER_CTE},
offer_names AS (
    SELECT o.id AS offer_id, max(name) AS product_name
    FROM (SELECT name, unnest(offers) AS o FROM win) GROUP BY 1
)
SELECT l.id AS line_id, n.product_name, l.count, l.actual_unit_price
FROM order_lists l LEFT JOIN offer_names n ON n.offer_id = l.product_offer_id
WHERE l.order_id = (SELECT order_id FROM chosen_order)
"""

ALL_PAYMENTS_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT date_created, status, sum FROM payments
"""

PAYMENTS_GRAND_TOTAL_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT CAST(sum(sum) AS DECIMAL(38, 2)) AS total FROM payments
"""

BUSIEST_ORDER_PAYMENTS_SQL = f"""
WITH {PAYMENTS_CTE},
{BUSIEST_ORDER_CTE}
SELECT date_created, status, sum FROM payments WHERE order_id = (SELECT order_id FROM chosen_order)
"""

PAYMENTS_THAT_DIFFER_FROM_DUE_SQL = """
WITH got AS (
    SELECT order_id, coalesce(sum(sum), 0) AS received, count(*) AS payments
    FROM order_transactions WHERE status = 5 GROUP BY order_id
),
want AS (
    SELECT o.id, o.status, CASE WHEN o.status = 2 THEN coalesce((
        SELECT sum(l.count * l.actual_unit_price) FROM order_lists l WHERE l.order_id = o.id), 0) ELSE 0 END AS due
    FROM shop_orders o
)
SELECT coalesce(w.id, g.order_id) AS order_id, w.status, CAST(coalesce(w.due, 0) AS DECIMAL(31, 2)) AS due,
       CAST(coalesce(g.received, 0) AS DECIMAL(20, 2)) AS received,
       CAST(coalesce(g.received, 0) - coalesce(w.due, 0) AS DECIMAL(38, 2)) AS difference,
       CAST(coalesce(g.payments, 0) AS BIGINT) AS payments
FROM want w FULL JOIN got g ON g.order_id = w.id
WHERE coalesce(g.received, 0) <> coalesce(w.due, 0)
"""

BUYABLE_CARTS_SQL = f"""
WITH {WINNING_ROWS_CTE},
stock AS (
    SELECT id, first(price ORDER BY product_id) AS price, first(available_count ORDER BY product_id) AS available_count
    FROM (SELECT product_id, o.id AS id, o.price AS price, o.available_count AS available_count
          FROM (SELECT product_id, unnest(offers) AS o FROM win))
    WHERE id IS NOT NULL GROUP BY id
),
lines AS (
    SELECT l.order_id, l.count * s.price AS value,
           coalesce(l.count > 0 AND s.price >= 0 AND s.available_count >= l.count, false) AS buyable
    FROM order_lists l LEFT JOIN stock s ON s.id = l.product_offer_id
)
SELECT c.id AS order_id, c.client_id, a.name AS client_name, c.date_created, count(*) AS lines,
       count(*) FILTER (buyable) AS buyable_lines, CAST(sum(value) FILTER (buyable) AS DECIMAL(31, 2)) AS total_now
FROM shop_orders c
JOIN (SELECT DISTINCT * FROM accounts) a ON a.id = c.client_id
JOIN lines l ON l.order_id = c.id
WHERE c.status = 1
GROUP BY ALL HAVING count(*) FILTER (buyable) > 0
"""

ALL_TOPUPS_SQL = """
SELECT date_created, status, sum FROM recharge_transactions
"""

TOPUPS_GRAND_TOTAL_SQL = """
SELECT CAST(sum(sum) AS DECIMAL(20, 2)) AS total FROM recharge_transactions
"""

BUSIEST_TOPUP_CLIENT_HISTORY_SQL = """
WITH chosen AS (
    SELECT client_id FROM recharge_transactions WHERE client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
)
SELECT date_created, status, sum FROM recharge_transactions WHERE client_id = (SELECT client_id FROM chosen)
"""
