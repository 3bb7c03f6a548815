"""Non-default parameters of the rating lookups against DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, duck_rows, rows_of, sf_dir
from tallyspark.plans.telecom import jobs

LEASE_CONDITION = {
    "half_open": "AND l.start_date <= c.bill_date AND c.bill_date < l.stop_date",
    "closed": "AND l.start_date <= c.bill_date AND c.bill_date <= l.stop_date",
    "ignored": "",
}

TARIFF_CONDITION = {
    "closed": "r.rate_date <= TIMESTAMPTZ '2023-09-01 00:00:00+00' AND TIMESTAMPTZ '2023-09-01 00:00:00+00' <= r.stop_date",
    "open": "r.rate_date < TIMESTAMPTZ '2023-09-01 00:00:00+00' AND TIMESTAMPTZ '2023-09-01 00:00:00+00' < r.stop_date",
}


@pytest.mark.parametrize("bounds", sorted(LEASE_CONDITION))
def test_call_sites_under_each_bound(spark, bounds):
    root = sf_dir("odd")
    sql = f"""
        SELECT c.cid, c.dst_ip, c.bill_date, l.id, l.op_id, s.oper_id
        FROM cdr c LEFT JOIN (oper_ip l LEFT JOIN site s ON s.id = l.op_id)
            ON l.ip_op = c.dst_ip {LEASE_CONDITION[bounds]}
    """
    assert_same(rows_of(jobs.resolve_call_site(spark, root, bounds)), duck_rows(duck(root), sql))


@pytest.mark.parametrize("bounds", sorted(TARIFF_CONDITION))
def test_tariff_snapshot_under_each_bound(spark, bounds):
    root = sf_dir("odd")
    sql = f"""
        WITH codes AS (SELECT DISTINCT dest_id, code FROM dest_code WHERE code IS NOT NULL)
        SELECT r.rate_id, d.code, d.dest_id, r.id, r.price, r.rate_date, r.stop_date
        FROM rates r JOIN codes d ON d.dest_id = r.code_id
        WHERE {TARIFF_CONDITION[bounds]}
    """
    got = jobs.tariff_snapshot(spark, root, at="2023-09-01T00:00:00Z", bounds=bounds)
    assert_same(rows_of(got), duck_rows(duck(root), sql))


@pytest.mark.parametrize("plan", [2, 3])
def test_plan_price_for_other_plans(spark, plan):
    root = sf_dir("sf0.01")
    sql = f"""
        WITH calls AS (SELECT *, row_number() OVER () AS rk FROM cdr),
        codes AS (SELECT DISTINCT dest_id, code FROM dest_code WHERE code IS NOT NULL AND code <> ''
                  AND length(code) <= 12),
        pick AS (
            SELECT c.rk, r.price, row_number() OVER (
                PARTITION BY c.rk ORDER BY length(d.code) DESC, r.rate_date DESC, r.id DESC) AS rn
            FROM calls c
            JOIN rates r ON r.rate_id = {plan} AND r.rate_date <= c.bill_date AND c.bill_date <= r.stop_date
            JOIN codes d ON d.dest_id = r.code_id AND starts_with(c.dst_number_bill, d.code)
        )
        SELECT c.cid, c.dst_number_bill, c.bill_date, p.price FROM calls c LEFT JOIN pick p ON p.rk = c.rk AND p.rn = 1
    """
    assert_same(rows_of(jobs.with_plan_price(spark, root, plan)), duck_rows(duck(root), sql))


def test_zero_calls_with_another_threshold(spark):
    from tallyspark.plans.telecom import reports_sql

    root = sf_dir("sf0.01")
    sql = reports_sql.COUNTRY_ONE_SECOND_CALL_COUNTS_SQL.replace("p.elapsed_time = 1", "p.elapsed_time = 30")
    assert "p.elapsed_time = 30" in sql
    assert_same(rows_of(jobs.country_zero_call_report(spark, root, zero_seconds=30)), duck_rows(duck(root), sql))


FROM_, TO_ = "2023-06-01T00:00:00Z", "2024-03-31T23:59:59Z"
PERIOD = ("date_created BETWEEN TIMESTAMPTZ '2023-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:59:59+00'")


def test_period_and_status_filters(spark):
    from tallyspark.plans.shop import jobs as shop
    from tallyspark.plans.shop import orders_sql

    root = sf_dir("odd")
    con = duck(root)
    got = shop.all_recharges(spark, root, date_from=FROM_, date_to=TO_, status=5)
    assert_same(rows_of(got), duck_rows(con, f"SELECT date_created, status, sum FROM recharge_transactions "
                                             f"WHERE {PERIOD} AND status = 5"))
    got = shop.recharges_total(spark, root, date_from=FROM_, date_to=TO_, status=9)
    assert_same(rows_of(got), duck_rows(con, f"SELECT CAST(sum(sum) AS DECIMAL(20, 2)) FROM recharge_transactions "
                                             f"WHERE {PERIOD} AND status = 9"))
    got = shop.payments_total(spark, root, status=9)
    sql = f"WITH {orders_sql.PAYMENTS_CTE} SELECT CAST(sum(sum) AS DECIMAL(38, 2)) FROM payments WHERE status = 9"
    assert_same(rows_of(got), duck_rows(con, sql))
    got = shop.all_orders(spark, root, date_from=FROM_, date_to=TO_)
    sql = (f"WITH {orders_sql.ORDER_TOTALS_CTE} SELECT o.id, o.date_created, o.status, o.date_paid, t.total "
           f"FROM shop_orders o JOIN totals t ON t.order_id = o.id "
           f"WHERE o.status IS NOT NULL AND o.status <> 1 AND o.{PERIOD}")
    assert_same(rows_of(got), duck_rows(con, sql))
    got = shop.orders_by_status(spark, root, status=3)
    sql = (f"WITH {orders_sql.ORDER_TOTALS_CTE} SELECT o.id, o.date_created, o.status, o.date_paid, t.total "
           f"FROM shop_orders o JOIN totals t ON t.order_id = o.id WHERE o.status = 3")
    assert_same(rows_of(got), duck_rows(con, sql))
