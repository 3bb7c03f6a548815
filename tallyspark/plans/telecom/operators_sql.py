"""DuckDB statements of the operator listings, written with ordinary SQL windows."""

OPERATOR_LISTING_SQL = """
SELECT id, opername,
       CAST(row_number() OVER (PARTITION BY left(opername, 1) ORDER BY opername ASC NULLS LAST, id) AS INTEGER)
           AS row_in_letter,
       count(*) OVER () AS total_operators,
       count(*) OVER (PARTITION BY left(opername, 1)) AS letter_operators,
       lead(id) OVER w AS next_operator_id,
       lag(id) OVER w AS previous_operator_id,
       lag(opername, 2) OVER w AS opername_two_back
FROM operators
WINDOW w AS (ORDER BY opername ASC NULLS LAST, id)
"""

OPERATOR_THREE_GROUPS_SQL = """
SELECT id, opername, orgname, tels, CAST(ntile(3) OVER (ORDER BY id DESC) AS INTEGER) AS group_no
FROM operators
"""
