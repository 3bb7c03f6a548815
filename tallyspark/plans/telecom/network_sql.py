"""DuckDB statements of the network planning jobs, used to test them."""

from tallyspark.plans.telecom.rating_sql import (
    CALL_SITES_HALF_OPEN_SQL,
    KEPT_LEASES_CTE,
    LONGEST_CODE_PER_CALL_SQL,
    SHORT_CODES_CTE,
    TERMINATION_LEGS_CTES,
)

CHEAPEST_OPERATORS_PER_CODE_SQL = f"""
WITH {SHORT_CODES_CTE},
offers AS (
    SELECT c.code, s.id AS site_id, s.oper_id, r.price,
           row_number() OVER (PARTITION BY c.code, s.id ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
    FROM (SELECT DISTINCT code FROM dest_code WHERE code <> '') c
    JOIN short_codes d ON starts_with(c.code, d.code)
    JOIN rates r ON r.code_id = d.dest_id
        AND r.rate_date < TIMESTAMPTZ '2024-01-15 00:00:00+00' AND r.stop_date > TIMESTAMPTZ '2024-01-15 00:00:00+00'
    JOIN site s ON s.rate_t = r.rate_id AND s.oper_id IN (SELECT id FROM operators)
),
best AS (
    SELECT DISTINCT ON (code, oper_id) code, oper_id, site_id, price FROM offers WHERE rn = 1 ORDER BY code, oper_id, price, site_id
)
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY price, oper_id) AS INTEGER) AS priority,
       oper_id AS operator_id, site_id, price
FROM best
"""

COST_AGAINST_CHEAPEST_PLAN_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
calls AS (
    SELECT oper_id, dst_number_bill, bill_date, count(*) AS calls, sum(elapsed_time) AS seconds, sum(price * elapsed_time) AS cost
    FROM rated_legs WHERE oper_id IN (SELECT id FROM operators) GROUP BY ALL
),
in_plan AS (
    SELECT c.dst_number_bill, c.bill_date, r.price, row_number() OVER (
        PARTITION BY c.dst_number_bill, c.bill_date, r.rate_id ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
    FROM (SELECT DISTINCT dst_number_bill, bill_date FROM calls) c
    JOIN short_codes d ON starts_with(c.dst_number_bill, d.code)
    JOIN rates r ON r.code_id = d.dest_id AND r.rate_date < c.bill_date AND c.bill_date < r.stop_date
    WHERE r.rate_id IN (SELECT rate_t FROM site WHERE oper_id IN (SELECT id FROM operators))
),
best AS (SELECT dst_number_bill, bill_date, min(price) AS price FROM in_plan WHERE rn = 1 GROUP BY ALL)
SELECT oper_id AS operator_id, CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(seconds) AS BIGINT) AS seconds,
       CAST(sum(cost) AS DECIMAL(38, 6)) AS cost, CAST(sum(price * seconds) AS DECIMAL(38, 6)) AS best_cost,
       CAST(sum(cost) - sum(price * seconds) AS DECIMAL(38, 6)) AS saving
FROM calls JOIN best USING (dst_number_bill, bill_date) GROUP BY oper_id
"""

_FINAL_RECORDS = """(
    SELECT * EXCLUDE rn FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cid ORDER BY bill_date DESC, elapsed_time DESC, dst_ip DESC NULLS LAST, dst_number_bill DESC NULLS LAST) AS rn
        FROM cdr
    ) WHERE rn = 1
)"""

ANSWERED_CALLS_PER_OPERATOR_AND_COUNTRY_SQL = f"""
WITH final AS {_FINAL_RECORDS},
sites AS ({CALL_SITES_HALF_OPEN_SQL.replace("FROM cdr", "FROM final")}),
codes AS ({LONGEST_CODE_PER_CALL_SQL.replace("FROM cdr", "FROM final")}),
calls AS (
    SELECT DISTINCT f.cid, f.elapsed_time, s.operator_id, d.country_code
    FROM final f
    JOIN sites s ON s.cid = f.cid AND s.operator_id IS NOT NULL
    JOIN codes c ON c.cid = f.cid
    LEFT JOIN dest_code d ON d.code = c.longest_code
)
SELECT operator_id, country_code, count(*) AS attempts, count(*) FILTER (elapsed_time > 0) AS answered,
       count(*) FILTER (elapsed_time > 0) / count(*) AS answer_ratio, avg(elapsed_time) FILTER (elapsed_time > 0) AS mean_seconds
FROM calls GROUP BY operator_id, country_code
"""

BUSIEST_MOMENT_PER_GATEWAY_AND_DAY_SQL = """
WITH uses AS (
    SELECT DISTINCT 'source' AS side, src_ip AS ip, cid, setup_time, disconnect_time FROM cdr
    UNION ALL
    SELECT DISTINCT 'destination', dst_ip, cid, setup_time, disconnect_time FROM cdr
),
held AS (SELECT * FROM uses WHERE ip IS NOT NULL AND disconnect_time > setup_time),
begun AS (SELECT ip, setup_time, count(*) AS n FROM held GROUP BY ALL),
load AS (
    SELECT b.ip, b.setup_time, b.n, count(*) AS busy
    FROM begun b JOIN held h ON h.ip = b.ip AND h.setup_time <= b.setup_time AND h.disconnect_time > b.setup_time
    GROUP BY ALL
)
SELECT ip, CAST(setup_time AS DATE) AS day, CAST(sum(n) AS BIGINT) AS calls, max(busy) AS peak,
       first(setup_time ORDER BY busy DESC, setup_time) AS peak_at
FROM load GROUP BY ip, day
"""


def _overlaps(table: str, keys: str, start: str, stop: str) -> str:
    return f"""SELECT a.id FROM {table} a JOIN {table} b USING ({keys})
    WHERE a.id <> b.id AND a.{start} < coalesce(b.{stop}, 'infinity') AND b.{start} < coalesce(a.{stop}, 'infinity')"""


FAULTS_OF_RATING_TABLES_SQL = f"""
WITH {KEPT_LEASES_CTE},
codes AS (SELECT * FROM dest_code WHERE code <> '')
SELECT 'duplicate_lease' AS check_name, 'oper_ip' AS table_name, id FROM oper_ip WHERE id NOT IN (SELECT id FROM kept_leases)
UNION SELECT 'lease_overlap', 'oper_ip', id FROM ({_overlaps("kept_leases", "ip_op", "start_date", "stop_date")})
UNION SELECT 'unknown_site', 'oper_ip', id FROM oper_ip WHERE op_id NOT IN (SELECT id FROM site)
UNION SELECT 'unknown_operator', 'site', id FROM site WHERE oper_id NOT IN (SELECT id FROM operators)
UNION SELECT 'no_plan', 'site', id FROM site
    WHERE coalesce(rate_o NOT IN (SELECT rate_id FROM rates), true) OR coalesce(rate_t NOT IN (SELECT rate_id FROM rates), true)
UNION SELECT 'no_code', 'rates', id FROM rates WHERE code_id NOT IN (SELECT dest_id FROM codes)
UNION SELECT 'never_in_force', 'rates', id FROM rates WHERE stop_date IS NULL OR stop_date <= rate_date
UNION SELECT 'tariff_overlap', 'rates', id FROM ({_overlaps("rates", "rate_id, code_id", "rate_date", "stop_date")})
UNION SELECT 'shared_code', 'dest_code', dest_id FROM codes
    WHERE code IN (SELECT code FROM codes GROUP BY code HAVING count(DISTINCT country_code) > 1)
UNION SELECT 'unknown_country', 'dest_code', dest_id FROM dest_code WHERE country_code NOT IN (SELECT country_code FROM countries)
"""
