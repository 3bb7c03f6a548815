"""DuckDB statements of the catalog queries, used to test them.

Parameters left to their defaults are picked by the same rules as the jobs: the
leaf category with the most offers, the root with the most children, the busiest
manufacturer of the category; ties go to the smallest id.
"""

# Latest export per product.
WINNING_ROWS_CTE = """
win AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY exported_at DESC) AS rn FROM catalog_feed
    ) WHERE rn = 1
)"""

CATEGORY_CTES = f"""
{WINNING_ROWS_CTE},
path_items AS (
    SELECT exported_at, category_path, generate_subscripts(category_path, 1) AS i FROM win
),
edges AS (
    SELECT DISTINCT category_path[i].id AS id,
           CASE WHEN i > 1 THEN category_path[i - 1].id END AS parent_id
    FROM path_items
),
names AS (
    SELECT category_path[i].id AS id, arg_max(category_path[i].name, exported_at) AS name
    FROM path_items GROUP BY 1
)"""

BUSIEST_CATEGORY_CTE = """
chosen AS (
    SELECT c AS category_id FROM (
        SELECT category_path[-1].id AS c, sum(len(offers)) AS n FROM win GROUP BY 1
    ) WHERE c IS NOT NULL ORDER BY n DESC, c LIMIT 1
)"""

BROWSE_ROWS_CTE = f"""
{BUSIEST_CATEGORY_CTE},
browse AS (
    SELECT w.product_id, w.name, w.manufacturer, unnest(w.offers) AS o
    FROM win w JOIN chosen ON w.category_path[-1].id = chosen.category_id
)"""

BROWSE_SELECT = """
SELECT o.id AS offer_id, o.price, o.available_count,
       CASE WHEN o.supplier_id IS NOT NULL THEN o.supplier_name END AS supplier_name,
       manufacturer.name AS manufacturer_name, name AS product_name
FROM browse"""

LATEST_OFFERS_SQL = f"""
WITH {WINNING_ROWS_CTE}
SELECT o.id, product_id, o.price, o.supplier_id, o.available_count
FROM (SELECT product_id, unnest(offers) AS o FROM win)
"""

ROOT_CATEGORIES_SQL = f"""
WITH {CATEGORY_CTES}
SELECT DISTINCT e.id, n.name FROM edges e JOIN names n ON n.id = e.id WHERE e.parent_id IS NULL
"""

CHILDREN_OF_BUSIEST_ROOT_SQL = f"""
WITH {CATEGORY_CTES},
chosen AS (
    SELECT e.parent_id FROM edges e
    JOIN (SELECT id FROM edges WHERE parent_id IS NULL) r ON r.id = e.parent_id
    GROUP BY e.parent_id ORDER BY count(*) DESC, e.parent_id LIMIT 1
)
SELECT DISTINCT e.id, n.name
FROM edges e JOIN chosen c ON e.parent_id = c.parent_id JOIN names n ON n.id = e.id
"""

# Search for 'widgets': lower-case, split on runs of letters and digits, drop stop words,
# strip one final s from tokens longer than three characters not ending in ss.
WIDGET_PRODUCTS_SQL = f"""
WITH {WINNING_ROWS_CTE},
tokens AS (
    SELECT product_id, name,
           list_transform(
               list_filter(regexp_extract_all(lower(name), '[\\p{{L}}\\p{{Nd}}]+'),
                           lambda t: NOT list_contains(['a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from',
                                                   'in', 'is', 'it', 'of', 'on', 'or', 'the', 'to', 'with'], t)),
               lambda t: CASE WHEN length(t) > 3 AND suffix(t, 's') AND NOT suffix(t, 'ss')
                         THEN t[1:length(t) - 1] ELSE t END) AS toks
    FROM win
)
SELECT product_id, name FROM tokens WHERE list_contains(toks, 'widget')
"""

BUSIEST_CATEGORY_OFFERS_SQL = f"""
WITH {WINNING_ROWS_CTE},
{BROWSE_ROWS_CTE}
{BROWSE_SELECT}
"""

BUSIEST_CATEGORY_TOP_MAKER_OFFERS_SQL = f"""
WITH {WINNING_ROWS_CTE},
{BROWSE_ROWS_CTE},
maker AS (
    SELECT manufacturer.id AS m FROM browse WHERE manufacturer.id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
{BROWSE_SELECT}
WHERE manufacturer.id = (SELECT m FROM maker)
"""

BUSIEST_CATEGORY_OFFERS_20_TO_200_SQL = f"""
WITH {WINNING_ROWS_CTE},
{BROWSE_ROWS_CTE}
{BROWSE_SELECT}
WHERE o.price BETWEEN 20.00 AND 200.00
"""

BUSIEST_CATEGORY_NAMED_SPECS_SQL = f"""
WITH {CATEGORY_CTES},
{BUSIEST_CATEGORY_CTE},
target AS (SELECT name FROM names WHERE id = (SELECT category_id FROM chosen)),
specs(name, type) AS (VALUES ('Color', 'string'), ('Length', 'number'), ('With box', 'bool'))
SELECT DISTINCT s.name, s.type, n.id AS category_id
FROM names n JOIN target t ON n.name = t.name CROSS JOIN specs s
"""

SHADE_SIZE_BOXED_VALUES_SQL = f"""
WITH {WINNING_ROWS_CTE},
offers AS (SELECT unnest(offers) AS o FROM win),
attrs AS (
    SELECT DISTINCT a.category_attribute_id, a.name
    FROM (SELECT unnest(o.attributes) AS a FROM offers)
    WHERE a.name IN ('Shade', 'Size', 'Boxed') AND a.category_attribute_id IS NOT NULL
)
SELECT DISTINCT f.o.id AS offer_id, a.category_attribute_id,
       CASE a.name WHEN 'Shade' THEN '"green"' WHEN 'Size' THEN '123' ELSE 'true' END AS category_attribute_value
FROM offers f CROSS JOIN attrs a
WHERE f.o.id IS NOT NULL
"""

MANUFACTURER_IDS_BY_NAME_SQL = f"""
WITH {WINNING_ROWS_CTE},
lookup AS (SELECT DISTINCT manufacturer.id AS id, manufacturer.name AS name FROM win WHERE manufacturer.id IS NOT NULL)
SELECT w.product_id, l.id AS manufacturer_id
FROM win w LEFT JOIN lookup l ON l.name = w.manufacturer.name
"""


def json_value_key(expr: str) -> str:
    """SQL text of the by-value key of a JSON scalar held as text in ``expr``."""
    v = f"trim({expr})"
    return (
        f"CASE WHEN NOT coalesce(json_valid({v}), false) THEN NULL "
        f"WHEN {v} LIKE '\"%' THEN 's:' || json_extract_string({v}, '$') "
        f"WHEN {v} IN ('true', 'false') THEN 'b:' || {v} "
        f"WHEN {v} = 'null' THEN 'null' "
        f"WHEN TRY_CAST({v} AS DOUBLE) IS NOT NULL THEN 'n:' || CAST(CAST({v} AS DOUBLE) AS VARCHAR) END"
    )


# Offers of the busiest category with their attribute elements.
_OFFER_ATTRS_CTE = f"""
{BUSIEST_CATEGORY_CTE},
browse AS (
    SELECT w.product_id, w.name, w.manufacturer, unnest(w.offers) AS o
    FROM win w JOIN chosen ON w.category_path[-1].id = chosen.category_id
),
offer_attrs AS (
    SELECT o.id AS offer, a.category_attribute_id AS attr, a.value AS value, {json_value_key("a.value")} AS vkey
    FROM (SELECT o, unnest(o.attributes) AS a FROM browse)
)"""

# The most common (attribute, stored value) pair of the category; ties: smallest attribute, larger value.
_COMMON_PAIR_CTE = """
common_pair AS (
    SELECT attr, value FROM offer_attrs WHERE attr IS NOT NULL AND value IS NOT NULL
    GROUP BY attr, value ORDER BY count(*) DESC, attr ASC, value DESC LIMIT 1
)"""

BUSIEST_CATEGORY_COMMON_ATTRIBUTE_OFFERS_SQL = f"""
WITH {WINNING_ROWS_CTE},
{_OFFER_ATTRS_CTE},
{_COMMON_PAIR_CTE},
hits AS (
    SELECT DISTINCT a.offer FROM offer_attrs a, common_pair p
    WHERE a.attr = p.attr AND a.vkey = {json_value_key("p.value")}
)
{BROWSE_SELECT}
WHERE o.id IN (SELECT offer FROM hits)
"""

# Two pairs carried by one offer: the smallest offer id with two attributes, its two smallest attributes.
BUSIEST_CATEGORY_OFFER_PAIRS_SQL = f"""
WITH {WINNING_ROWS_CTE},
{_OFFER_ATTRS_CTE},
per_offer AS (
    SELECT offer, attr, min(value) AS value FROM offer_attrs
    WHERE offer IS NOT NULL AND attr IS NOT NULL AND value IS NOT NULL GROUP BY offer, attr
),
chosen_offer AS (SELECT min(offer) AS offer FROM (SELECT offer FROM per_offer GROUP BY offer HAVING count(*) >= 2)),
pairs AS (
    SELECT attr, value FROM per_offer WHERE offer = (SELECT offer FROM chosen_offer) ORDER BY attr LIMIT 2
),
hits AS (
    SELECT a.offer FROM offer_attrs a JOIN pairs p ON a.attr = p.attr AND a.vkey = {json_value_key("p.value")}
    GROUP BY a.offer HAVING count(DISTINCT p.attr) = (SELECT count(*) FROM pairs)
)
{BROWSE_SELECT}
WHERE o.id IN (SELECT offer FROM hits)
"""

BUSIEST_CATEGORY_COMBINED_FILTERS_SQL = f"""
WITH {WINNING_ROWS_CTE},
{_OFFER_ATTRS_CTE},
{_COMMON_PAIR_CTE},
maker AS (
    SELECT manufacturer.id AS m FROM browse WHERE manufacturer.id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
hits AS (
    SELECT DISTINCT a.offer FROM offer_attrs a, common_pair p
    WHERE a.attr = p.attr AND a.vkey = {json_value_key("p.value")}
)
{BROWSE_SELECT}
WHERE o.id IN (SELECT offer FROM hits)
  AND manufacturer.id = (SELECT m FROM maker)
  AND o.price <= 500.00
"""
