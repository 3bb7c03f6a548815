"""DuckDB statements of the rating queries, used to test them.

Each statement picks tariffs with a per-row top-1 over ``starts_with`` matches, a
formulation independent of the broadcast prefix lookups the library runs.  Tables
are expected as views under their source names.
"""

# Deduplicated leases: highest id per (ip_op, start_date, stop_date), NULLs equal.
KEPT_LEASES_CTE = """
kept_leases AS (
    SELECT id, ip_op, op_id, start_date, stop_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ip_op, start_date, stop_date ORDER BY id DESC) AS rn
        FROM oper_ip
    )
    WHERE rn = 1
)"""

# Distinct non-empty codes of up to six characters.
SHORT_CODES_CTE = """
short_codes AS (
    SELECT DISTINCT dest_id, code FROM dest_code
    WHERE code IS NOT NULL AND code <> '' AND length(code) <= 6
)"""

# One row per (cdr row, kept lease of dst_ip) with the chosen termination tariff.
TERMINATION_LEGS_CTES = f"""
{KEPT_LEASES_CTE},
{SHORT_CODES_CTE},
legs AS (
    SELECT c.cid, c.dst_number_bill, c.elapsed_time, c.bill_date, s.rate_t AS plan, s.oper_id,
           row_number() OVER () AS leg_key
    FROM cdr c
    JOIN kept_leases l ON l.ip_op = c.dst_ip
    JOIN site s ON s.id = l.op_id
),
candidates AS (
    SELECT g.*, r.price, r.code_id AS dest_id, r.rate_date, r.id AS rate_row_id, length(d.code) AS code_len
    FROM legs g
    JOIN rates r ON r.rate_id = g.plan AND r.rate_date < g.bill_date AND g.bill_date < r.stop_date
    JOIN short_codes d ON d.dest_id = r.code_id AND starts_with(g.dst_number_bill, d.code)
),
rated_legs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY leg_key ORDER BY code_len DESC, rate_date DESC, rate_row_id DESC) AS rn
        FROM candidates
    )
    WHERE rn = 1
)"""

# Termination-rated calls with operator names (the operator must exist).
RATED_CALLS_CTE = """
rated_calls AS (
    SELECT r.cid, r.dst_number_bill, r.elapsed_time, r.price,
           CAST(r.price * r.elapsed_time AS DECIMAL(23, 6)) AS cost,
           r.bill_date, o.opername, o.id AS operator_id
    FROM rated_legs r
    JOIN operators o ON o.id = r.oper_id
)"""

KEPT_LEASES_SQL = f"""
WITH {KEPT_LEASES_CTE}
SELECT id, ip_op, op_id, start_date, stop_date FROM kept_leases
"""

TERMINATION_RATED_CALLS_SQL = f"""
WITH {TERMINATION_LEGS_CTES},
{RATED_CALLS_CTE}
SELECT * FROM rated_calls
"""

# Origination matches (every code row of any length) and, per call id and country,
# the longest matching code length.
ORIGINATION_MATCH_CTES = f"""
{KEPT_LEASES_CTE},
matches AS (
    SELECT c.cid, c.src_ip, c.src_number_out, c.dst_number_out, c.setup_time, c.connect_time,
           c.disconnect_time, c.elapsed_time, l.stop_date AS lease_stop_date, l.start_date AS lease_start_date,
           r.id AS rate_row_id, r.rate_date, r.stop_date AS rate_stop_date, r.time_id, r.price,
           d.country_code, length(d.code) AS code_len
    FROM cdr c
    JOIN kept_leases l ON l.ip_op = c.src_ip AND l.start_date <= c.setup_time AND c.setup_time <= l.stop_date
    JOIN site s ON s.id = l.op_id
    JOIN rates r ON r.rate_id = s.rate_o AND r.rate_date <= c.setup_time AND c.setup_time <= r.stop_date
    JOIN dest_code d ON d.dest_id = r.code_id AND d.code IS NOT NULL AND starts_with(c.dst_number_out, d.code)
),
longest AS (
    SELECT cid, country_code, max(code_len) AS longest_len FROM matches GROUP BY cid, country_code
),
origination AS (
    SELECT m.*, CAST(m.price * m.elapsed_time AS DECIMAL(23, 6)) AS call_cost
    FROM matches m
    JOIN longest g ON g.cid = m.cid AND g.longest_len = m.code_len
)"""

ORIGINATION_RATED_CALLS_SQL = f"""
WITH {ORIGINATION_MATCH_CTES}
SELECT cid, src_ip, src_number_out, dst_number_out, setup_time, connect_time, disconnect_time,
       elapsed_time, lease_stop_date, lease_start_date, rate_row_id, rate_date, rate_stop_date,
       time_id, price, call_cost
FROM origination
"""

ORIGINATION_TOTALS_PER_COUNTRY_SQL = f"""
WITH {ORIGINATION_MATCH_CTES},
charged AS (
    SELECT DISTINCT ON (cid, src_ip, dst_number_out, setup_time, elapsed_time, lease_start_date, lease_stop_date) *
    FROM origination
    ORDER BY code_len DESC, rate_date DESC, rate_row_id DESC, country_code
)
SELECT c.country_name, c.country_code, count(o.country_code) AS calls,
       CAST(coalesce(sum(o.elapsed_time), 0) AS BIGINT) AS total,
       CAST(coalesce(sum(o.call_cost), 0) AS DECIMAL(38, 6)) AS cost
FROM countries c LEFT JOIN charged o ON o.country_code = c.country_code
GROUP BY c.country_name, c.country_code
"""

# Both legs rated: destination by dst_ip/rate_t/dst_number_bill, source by src_ip/rate_o/src_number_bill.
BOTH_LEGS_CTES = f"""
{KEPT_LEASES_CTE},
{SHORT_CODES_CTE},
pairs AS (
    SELECT c.cid, c.dst_number_bill, c.src_number_bill, c.dst_ip, c.src_ip, c.elapsed_time, c.bill_date,
           sd.rate_t AS dst_plan, ss.rate_o AS src_plan,
           ss.oper_id AS source_operator_id, sd.oper_id AS destination_operator_id, row_number() OVER () AS pair_key
    FROM cdr c
    JOIN kept_leases ld ON ld.ip_op = c.dst_ip JOIN site sd ON sd.id = ld.op_id
    JOIN kept_leases ls ON ls.ip_op = c.src_ip JOIN site ss ON ss.id = ls.op_id
),
dst_pick AS (
    SELECT g.pair_key, r.price, row_number() OVER (
        PARTITION BY g.pair_key ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
    FROM pairs g
    JOIN rates r ON r.rate_id = g.dst_plan AND r.rate_date < g.bill_date AND g.bill_date < r.stop_date
    JOIN short_codes d ON d.dest_id = r.code_id AND starts_with(g.dst_number_bill, d.code)
),
src_pick AS (
    SELECT g.pair_key, r.price, row_number() OVER (
        PARTITION BY g.pair_key ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
    FROM pairs g
    JOIN rates r ON r.rate_id = g.src_plan AND r.rate_date < g.bill_date AND g.bill_date < r.stop_date
    JOIN short_codes d ON d.dest_id = r.code_id AND starts_with(g.src_number_bill, d.code)
),
both_legs AS (
    SELECT g.cid, g.dst_number_bill, g.dst_ip, g.src_ip, g.elapsed_time,
           dp.price AS price_dst, sp.price AS price_src, g.source_operator_id, g.destination_operator_id,
           CAST(dp.price * g.elapsed_time AS DECIMAL(23, 6)) AS cost_dst,
           CAST(sp.price * g.elapsed_time AS DECIMAL(23, 6)) AS cost_src
    FROM pairs g
    JOIN dst_pick dp ON dp.pair_key = g.pair_key AND dp.rn = 1
    JOIN src_pick sp ON sp.pair_key = g.pair_key AND sp.rn = 1
)"""

BOTH_LEGS_SQL = f"""
WITH {BOTH_LEGS_CTES}
SELECT * EXCLUDE (source_operator_id, destination_operator_id) FROM both_legs
"""

OPERATOR_PAIR_TOTALS_SQL = f"""
WITH {BOTH_LEGS_CTES}
SELECT source_operator_id, destination_operator_id, count(*) AS calls, CAST(sum(elapsed_time) AS BIGINT) AS seconds,
       sum(cost_src) AS cost_src, sum(cost_dst) AS cost_dst, sum(cost_src) - sum(cost_dst) AS difference
FROM both_legs GROUP BY ALL
"""

# Each operator with each call, then only the pairs where the operator owns an end.
EVERY_OPERATORS_OWN_CALLS_SQL = f"""
WITH {BOTH_LEGS_CTES},
own AS (
    SELECT DISTINCT o.id AS operator_id, l.ip_op
    FROM kept_leases l JOIN site s ON s.id = l.op_id JOIN operators o ON o.id = s.oper_id
),
seen AS (
    SELECT o.id AS operator_id, b.*, (o.id, b.dst_ip) IN (SELECT (operator_id, ip_op) FROM own) AS own_dst,
           (o.id, b.src_ip) IN (SELECT (operator_id, ip_op) FROM own) AS own_src
    FROM both_legs b, (SELECT DISTINCT id FROM operators) o
)
SELECT operator_id, cid, dst_number_bill, if(own_dst, dst_ip, NULL) AS dst_ip, if(own_src, src_ip, NULL) AS src_ip,
       elapsed_time, if(own_dst, price_dst, NULL) AS price_dst, if(own_src, price_src, NULL) AS price_src,
       if(own_dst, cost_dst, NULL) AS cost_dst, if(own_src, cost_src, NULL) AS cost_src
FROM seen WHERE own_dst OR own_src
"""

# Operator 109's masked view of doubly-rated calls; rows are not filtered.
OPERATOR_109_VIEW_CTES = f"""
{BOTH_LEGS_CTES},
own AS (
    SELECT DISTINCT l.ip_op FROM kept_leases l JOIN site s ON s.id = l.op_id WHERE s.oper_id = 109
),
flagged AS (
    SELECT b.*, d.ip_op IS NOT NULL AS own_dst, s.ip_op IS NOT NULL AS own_src
    FROM both_legs b LEFT JOIN own d ON d.ip_op = b.dst_ip LEFT JOIN own s ON s.ip_op = b.src_ip
),
masked AS (
    SELECT cid, dst_number_bill, if(own_dst, dst_ip, NULL) AS dst_ip, if(own_src, src_ip, NULL) AS src_ip, elapsed_time,
           if(own_dst, price_dst, NULL) AS price_dst, if(own_src, price_src, NULL) AS price_src,
           if(own_dst, cost_dst, NULL) AS cost_dst, if(own_src, cost_src, NULL) AS cost_src
    FROM flagged
)"""

OPERATOR_109_CALL_VIEW_SQL = f"""
WITH {OPERATOR_109_VIEW_CTES}
SELECT * FROM masked
"""

OPERATOR_109_OWN_CALLS_SQL = f"""
WITH {OPERATOR_109_VIEW_CTES}
SELECT * FROM masked WHERE dst_ip IS NOT NULL OR src_ip IS NOT NULL
"""

OPERATOR_109_IPS_SQL = f"""
WITH {KEPT_LEASES_CTE}
SELECT l.ip_op
FROM kept_leases l
JOIN site s ON s.id = l.op_id
WHERE s.oper_id = 109 AND EXISTS (SELECT 1 FROM operators o WHERE o.id = s.oper_id)
"""

TERMINATION_PRICE_PER_CALL_SQL = """
WITH calls AS (SELECT *, row_number() OVER () AS rk FROM cdr),
lease AS (
    SELECT c.rk, l.op_id, row_number() OVER (PARTITION BY c.rk ORDER BY l.id DESC) AS rn
    FROM calls c
    JOIN oper_ip l ON l.ip_op = c.dst_ip AND l.start_date <= c.bill_date AND c.bill_date < l.stop_date
),
plan AS (
    SELECT lease.rk, s.rate_t AS plan FROM lease JOIN site s ON s.id = lease.op_id
    WHERE lease.rn = 1 AND s.rate_t > 0
),
codes AS (
    SELECT DISTINCT dest_id, code FROM dest_code WHERE code IS NOT NULL AND code <> '' AND length(code) <= 12
),
pick AS (
    SELECT c.rk, r.price, row_number() OVER (
        PARTITION BY c.rk ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
    FROM calls c
    JOIN plan p ON p.rk = c.rk
    JOIN rates r ON r.rate_id = p.plan AND r.rate_date <= c.bill_date AND c.bill_date <= r.stop_date
    JOIN codes d ON d.dest_id = r.code_id AND starts_with(c.dst_number_bill, d.code)
)
SELECT c.cid, c.dst_number_bill, c.dst_ip, c.bill_date, p.price
FROM calls c LEFT JOIN pick p ON p.rk = c.rk AND p.rn = 1
"""

LONGEST_CODE_PER_CALL_SQL = """
WITH calls AS (SELECT *, row_number() OVER () AS rk FROM cdr),
codes AS (SELECT DISTINCT code FROM dest_code WHERE code IS NOT NULL AND code <> '' AND length(code) <= 12),
best AS (
    SELECT c.rk, arg_max(d.code, length(d.code)) AS longest_code
    FROM calls c JOIN codes d ON starts_with(c.dst_number_bill, d.code)
    GROUP BY c.rk
)
SELECT c.cid, c.dst_number_bill, b.longest_code FROM calls c LEFT JOIN best b ON b.rk = c.rk
"""

PLAN_1_PRICE_PER_CALL_SQL = """
WITH calls AS (SELECT *, row_number() OVER () AS rk FROM cdr),
codes AS (
    SELECT DISTINCT dest_id, code FROM dest_code WHERE code IS NOT NULL AND code <> '' AND length(code) <= 12
),
pick AS (
    SELECT c.rk, r.price, row_number() OVER (
        PARTITION BY c.rk ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
    FROM calls c
    JOIN rates r ON r.rate_id = 1 AND r.rate_date <= c.bill_date AND c.bill_date <= r.stop_date
    JOIN codes d ON d.dest_id = r.code_id AND starts_with(c.dst_number_bill, d.code)
)
SELECT c.cid, c.dst_number_bill, c.bill_date, p.price
FROM calls c LEFT JOIN pick p ON p.rk = c.rk AND p.rn = 1
"""

CALL_SITES_HALF_OPEN_SQL = """
SELECT c.cid, c.dst_ip, c.bill_date, l.id AS lease_id, l.op_id AS site_id, s.oper_id AS operator_id
FROM cdr c
LEFT JOIN (oper_ip l LEFT JOIN site s ON s.id = l.op_id)
    ON l.ip_op = c.dst_ip AND l.start_date <= c.bill_date AND c.bill_date < l.stop_date
"""

TARIFFS_IN_FORCE_2024_01_15_SQL = """
WITH codes AS (SELECT DISTINCT dest_id, code FROM dest_code WHERE code IS NOT NULL)
SELECT r.rate_id AS plan_id, d.code, d.dest_id, r.id AS rate_row_id, r.price, r.rate_date, r.stop_date
FROM rates r
JOIN codes d ON d.dest_id = r.code_id
WHERE r.rate_date <= TIMESTAMPTZ '2024-01-15 00:00:00+00' AND TIMESTAMPTZ '2024-01-15 00:00:00+00' <= r.stop_date
"""

# Generic join with its defaults: dialled number, plan 1, setup time, codes up to 8, half-open.
PLAN_1_DIALLED_PREFIX_SQL = """
WITH calls AS (SELECT *, row_number() OVER () AS rk FROM cdr),
codes AS (
    SELECT DISTINCT dest_id, code FROM dest_code WHERE code IS NOT NULL AND code <> '' AND length(code) <= 8
),
pick AS (
    SELECT c.rk, d.code, r.code_id AS dest_id, r.id AS rate_row_id, r.price, row_number() OVER (
        PARTITION BY c.rk ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
    FROM calls c
    JOIN rates r ON r.rate_id = 1 AND r.rate_date <= c.setup_time AND c.setup_time < r.stop_date
    JOIN codes d ON d.dest_id = r.code_id AND starts_with(c.dst_number_out, d.code)
)
SELECT c.cid, c.dst_number_out AS number, CAST(1 AS BIGINT) AS plan, c.setup_time AS ts,
       p.code, p.dest_id, p.rate_row_id, p.price
FROM calls c LEFT JOIN pick p ON p.rk = c.rk AND p.rn = 1
"""

