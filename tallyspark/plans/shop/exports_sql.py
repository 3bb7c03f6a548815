"""DuckDB statements of the queries on successive catalog exports, used to test them."""

from tallyspark.plans.shop.catalog_sql import WINNING_ROWS_CTE

OFFER_PRICE_PERIODS_SQL = """
WITH versions AS (
    SELECT product_id, exported_at, any_value(offers) AS offers,
           lead(exported_at) OVER (PARTITION BY product_id ORDER BY exported_at) AS next_at
    FROM catalog_feed GROUP BY product_id, exported_at
),
listed AS (
    SELECT DISTINCT product_id, exported_at, next_at, o.id AS offer_id, o.price
    FROM (SELECT product_id, exported_at, next_at, unnest(offers) AS o FROM versions)
),
marked AS (
    SELECT *, CASE WHEN lag(next_at) OVER w = exported_at AND lag(price) OVER w IS NOT DISTINCT FROM price
                   THEN 0 ELSE 1 END AS starts
    FROM listed WINDOW w AS (PARTITION BY product_id, offer_id ORDER BY exported_at)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY product_id, offer_id ORDER BY exported_at) AS run FROM marked
)
SELECT product_id, offer_id AS product_offer_id, any_value(price) AS price, min(exported_at) AS date_start,
       CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS date_end
FROM numbered GROUP BY product_id, offer_id, run
"""

OFFER_CHANGES_SINCE_2022_12_15_SQL = f"""
WITH {WINNING_ROWS_CTE},
earlier AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY exported_at DESC) AS rn
        FROM catalog_feed WHERE exported_at < TIMESTAMPTZ '2022-12-15 00:00:00+00'
    ) WHERE rn = 1
),
old AS (SELECT product_id, o.id, o.price, o.supplier_id, o.available_count, true AS here
        FROM (SELECT product_id, unnest(offers) AS o FROM earlier)),
new AS (SELECT product_id, o.id, o.price, o.supplier_id, o.available_count, true AS here
        FROM (SELECT product_id, unnest(offers) AS o FROM win))
SELECT coalesce(old.product_id, new.product_id) AS product_id, coalesce(old.id, new.id) AS offer_id,
       CASE WHEN old.here IS NULL THEN 'added' WHEN new.here IS NULL THEN 'removed'
            WHEN old.price IS DISTINCT FROM new.price OR old.supplier_id IS DISTINCT FROM new.supplier_id
                 OR old.available_count IS DISTINCT FROM new.available_count THEN 'changed'
            ELSE 'unchanged' END AS change,
       old.price AS old_price, new.price AS new_price, old.available_count AS old_count, new.available_count AS new_count
FROM old FULL JOIN new ON old.product_id = new.product_id AND old.id IS NOT DISTINCT FROM new.id
"""

UNDELETABLE_OFFERS_SQL = f"""
WITH {WINNING_ROWS_CTE},
offers AS (SELECT o.id, o.attributes FROM (SELECT unnest(offers) AS o FROM win) WHERE o.id IS NOT NULL)
SELECT product_offer_id AS id, 'order_lists' AS child_table, count(*) AS child_rows
FROM order_lists WHERE product_offer_id IN (SELECT id FROM offers) GROUP BY 1
UNION ALL
SELECT id, 'product_offer_attributes', count(*) FROM (SELECT id, unnest(attributes) FROM offers) GROUP BY 1
"""
