"""DuckDB statements of the unrated calls and the credits for repeated records, used to test them."""

from tallyspark.plans.telecom.rating_sql import KEPT_LEASES_CTE, RATED_CALLS_CTE, TERMINATION_LEGS_CTES

CALLS_WITHOUT_A_PRICE_SQL = f"""
WITH {KEPT_LEASES_CTE},
ip_sites AS (
    SELECT l.ip_op, s.rate_t, s.id IS NOT NULL AND s.oper_id IN (SELECT id FROM operators) AS known
    FROM kept_leases l LEFT JOIN site s ON s.id = l.op_id
),
priced AS (
    SELECT DISTINCT c.dst_ip, c.dst_number_bill, c.bill_date
    FROM cdr c
    JOIN ip_sites i ON i.ip_op = c.dst_ip AND i.known
    JOIN rates r ON r.rate_id = i.rate_t AND r.rate_date < c.bill_date AND c.bill_date < r.stop_date
    JOIN dest_code d ON d.dest_id = r.code_id AND length(d.code) BETWEEN 1 AND 6 AND starts_with(c.dst_number_bill, d.code)
)
SELECT c.cid, c.dst_ip, c.dst_number_bill, c.bill_date, c.elapsed_time,
       CASE WHEN NOT EXISTS (SELECT 1 FROM oper_ip o WHERE o.ip_op = c.dst_ip) THEN 'no_lease'
            WHEN NOT EXISTS (SELECT 1 FROM ip_sites i WHERE i.ip_op = c.dst_ip AND i.known) THEN 'no_operator'
            WHEN NOT EXISTS (SELECT 1 FROM ip_sites i WHERE i.ip_op = c.dst_ip AND i.known AND i.rate_t IN (SELECT rate_id FROM rates))
                THEN 'no_plan'
            WHEN NOT EXISTS (SELECT 1 FROM dest_code d WHERE length(d.code) BETWEEN 1 AND 6 AND starts_with(c.dst_number_bill, d.code))
                THEN 'no_code'
            ELSE 'no_tariff' END AS reason
FROM cdr c LEFT JOIN priced p
    ON p.dst_ip = c.dst_ip AND p.dst_number_bill = c.dst_number_bill AND p.bill_date = c.bill_date
WHERE p.dst_ip IS NULL
"""

_TOTALS = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE}
SELECT operator_id, count(*) AS n, sum(cost) AS cost FROM rated_calls GROUP BY operator_id"""

CREDITS_FOR_REPEATED_RECORDS_SQL = f"""
WITH charged AS ({_TOTALS}),
final AS (
    SELECT * EXCLUDE rn FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cid ORDER BY bill_date DESC, elapsed_time DESC, dst_ip DESC NULLS LAST, dst_number_bill DESC NULLS LAST) AS rn
        FROM cdr
    ) WHERE rn = 1
),
due AS ({_TOTALS.replace("FROM cdr c", "FROM final c")})
SELECT c.operator_id, CAST(c.n AS BIGINT) AS charged_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS due_rows,
       CAST(c.cost AS DECIMAL(38, 6)) AS charged, CAST(coalesce(d.cost, 0) AS DECIMAL(38, 6)) AS due,
       CAST(c.cost - coalesce(d.cost, 0) AS DECIMAL(38, 6)) AS credit
FROM charged c LEFT JOIN due d USING (operator_id)
"""
