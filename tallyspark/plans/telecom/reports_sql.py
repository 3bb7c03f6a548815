"""DuckDB statements of the reports over termination-rated calls, used to test them.

The country reports join each rated leg to every code row of its destination, as
the reports are defined, instead of weighting destinations as the library does.
"""

from tallyspark.plans.telecom.rating_sql import RATED_CALLS_CTE, TERMINATION_LEGS_CTES

# Rated legs joined to every dest_code row of the chosen destination, then to countries.
_PER_CODE_ROWS = f"""
WITH {TERMINATION_LEGS_CTES},
per_code AS (
    SELECT r.elapsed_time, r.dst_number_bill, dc.country_code
    FROM rated_legs r
    JOIN dest_code dc ON dc.dest_id = r.dest_id
    JOIN countries k ON k.country_code = dc.country_code
)"""

COUNTRY_TRAFFIC_TOTALS_SQL = f"""
{_PER_CODE_ROWS}
SELECT co.country_name, co.country_code, CAST(coalesce(sum(p.elapsed_time), 0) AS BIGINT) AS total
FROM countries co LEFT JOIN per_code p ON p.country_code = co.country_code
GROUP BY co.country_name, co.country_code
"""

COUNTRY_CALL_COUNTS_SQL = f"""
{_PER_CODE_ROWS}
SELECT co.country_name, co.country_code, CAST(count(p.dst_number_bill) AS BIGINT) AS calls
FROM countries co LEFT JOIN per_code p ON p.country_code = co.country_code
GROUP BY co.country_name, co.country_code
"""

COUNTRY_ONE_SECOND_CALL_COUNTS_SQL = f"""
{_PER_CODE_ROWS}
SELECT co.country_name, co.country_code,
       CAST(count(p.dst_number_bill) FILTER (WHERE p.elapsed_time = 1) AS BIGINT) AS calls
FROM countries co LEFT JOIN per_code p ON p.country_code = co.country_code
GROUP BY co.country_name, co.country_code
"""

COUNTRY_TRAFFIC_PER_CALL_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
dest_country AS (SELECT DISTINCT dest_id, country_code FROM dest_code),
per_call AS (
    SELECT r.elapsed_time, dc.country_code
    FROM rated_legs r
    JOIN dest_country dc ON dc.dest_id = r.dest_id
    JOIN countries k ON k.country_code = dc.country_code
)
SELECT co.country_name, co.country_code,
       CAST(coalesce(sum(p.elapsed_time), 0) AS BIGINT) AS total,
       CAST(count(p.country_code) AS BIGINT) AS calls
FROM countries co LEFT JOIN per_call p ON p.country_code = co.country_code
GROUP BY co.country_name, co.country_code
"""

TOP2_COSTS_RANKED_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE},
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY operator_id ORDER BY cost DESC NULLS FIRST) AS rnk
    FROM rated_calls
)
SELECT CAST(rnk AS INTEGER) AS rnk, cid, bill_date, opername, operator_id, cost,
       CASE WHEN rnk = 1 THEN 'max_cost' ELSE 'second_max_cost' END AS label
FROM ranked WHERE rnk <= 2
"""

TOP2_COSTS_BY_MAXIMA_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE},
m AS (SELECT operator_id, max(cost) AS top FROM rated_calls GROUP BY operator_id),
s AS (
    SELECT r.operator_id, max(r.cost) AS second
    FROM rated_calls r JOIN m ON m.operator_id = r.operator_id
    WHERE r.cost < m.top
    GROUP BY r.operator_id
)
SELECT r.cost, r.operator_id, r.opername, r.bill_date, 'max_cost' AS label
FROM rated_calls r JOIN m ON m.operator_id = r.operator_id AND r.cost = m.top
UNION ALL
SELECT r.cost, r.operator_id, r.opername, r.bill_date, 'second_max_cost' AS label
FROM rated_calls r JOIN s ON s.operator_id = r.operator_id AND r.cost = s.second
"""

_MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

MONTHLY_COST_CALENDAR_PIVOT_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE}
SELECT CAST(year(bill_date) AS INTEGER) AS year,
       {", ".join(f"CAST(sum(cost) FILTER (WHERE month(bill_date) = {i + 1}) AS DECIMAL(38, 6)) AS {m}"
                  for i, m in enumerate(_MONTH_NAMES))}
FROM rated_calls
GROUP BY year(bill_date)
"""

MONTHLY_COST_LEFT_PACKED_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE},
months AS (
    SELECT year(bill_date) AS y, month(bill_date) AS m, sum(cost) AS cost FROM rated_calls GROUP BY 1, 2
),
packed AS (SELECT y, list(cost ORDER BY m) AS v FROM months GROUP BY y)
SELECT CAST(y AS INTEGER) AS year,
       {", ".join(f"CAST(v[{i + 1}] AS DECIMAL(38, 6)) AS {m}" for i, m in enumerate(_MONTH_NAMES))}
FROM packed
"""

MONTHLY_COST_PER_MONTH_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE}
SELECT CAST(year(bill_date) AS INTEGER) AS year, CAST(month(bill_date) AS INTEGER) AS month,
       CAST(sum(cost) AS DECIMAL(38, 6)) AS cost
FROM rated_calls
GROUP BY 1, 2
"""

OPERATOR_MONTHLY_REVENUE_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE}
SELECT operator_id, opername, CAST(year(bill_date) AS INTEGER) AS year, CAST(month(bill_date) AS INTEGER) AS month,
       count(*) AS calls, CAST(sum(elapsed_time) AS BIGINT) AS seconds, CAST(sum(cost) AS DECIMAL(38, 6)) AS cost
FROM rated_calls
GROUP BY 1, 2, 3, 4
"""
