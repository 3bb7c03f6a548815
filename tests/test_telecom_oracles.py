"""Telecom queries against independent DuckDB statements, on clean and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, duck_rows, rows_of, sf_dir
from tallyspark.plans.telecom import jobs
from tallyspark.plans.telecom import leakage_sql as lsql
from tallyspark.plans.telecom import network_sql as nsql
from tallyspark.plans.telecom import operators_sql as osql
from tallyspark.plans.telecom import rating_sql as rsql
from tallyspark.plans.telecom import reports_sql as qsql
from tallyspark.sources.tables import load_table

CASES = [
    ("dedup_leases", jobs.dedup_leases, rsql.KEPT_LEASES_SQL),
    ("rate_termination_calls", jobs.rate_termination_calls, rsql.TERMINATION_RATED_CALLS_SQL),
    ("rate_origination_calls", jobs.rate_origination_calls, rsql.ORIGINATION_RATED_CALLS_SQL),
    ("origination_country_report", jobs.origination_country_report, rsql.ORIGINATION_TOTALS_PER_COUNTRY_SQL),
    ("rate_both_legs", jobs.rate_both_legs, rsql.BOTH_LEGS_SQL),
    ("operator_call_view", jobs.operator_call_view, rsql.OPERATOR_109_CALL_VIEW_SQL),
    ("operator_own_calls", jobs.operator_own_calls, rsql.OPERATOR_109_OWN_CALLS_SQL),
    ("publish_operator_views", jobs.publish_operator_views, rsql.EVERY_OPERATORS_OWN_CALLS_SQL),
    ("operator_traffic_matrix", jobs.operator_traffic_matrix, rsql.OPERATOR_PAIR_TOTALS_SQL),
    ("operator_ips", jobs.operator_ips, rsql.OPERATOR_109_IPS_SQL),
    ("termination_price_per_call", jobs.termination_price_per_call, rsql.TERMINATION_PRICE_PER_CALL_SQL),
    ("with_longest_code", jobs.with_longest_code, rsql.LONGEST_CODE_PER_CALL_SQL),
    ("with_plan_price", jobs.with_plan_price, rsql.PLAN_1_PRICE_PER_CALL_SQL),
    ("resolve_call_site", jobs.resolve_call_site, rsql.CALL_SITES_HALF_OPEN_SQL),
    ("tariff_snapshot", jobs.tariff_snapshot, rsql.TARIFFS_IN_FORCE_2024_01_15_SQL),
    ("longest_prefix_match", jobs.longest_prefix_match, rsql.PLAN_1_DIALLED_PREFIX_SQL),
    ("country_traffic_report", jobs.country_traffic_report, qsql.COUNTRY_TRAFFIC_TOTALS_SQL),
    ("country_traffic_unweighted", jobs.country_traffic_unweighted, qsql.COUNTRY_TRAFFIC_PER_CALL_SQL),
    ("country_call_count_report", jobs.country_call_count_report, qsql.COUNTRY_CALL_COUNTS_SQL),
    ("country_zero_call_report", jobs.country_zero_call_report, qsql.COUNTRY_ONE_SECOND_CALL_COUNTS_SQL),
    ("top2_costs_per_operator", jobs.top2_costs_per_operator, qsql.TOP2_COSTS_RANKED_SQL),
    ("top2_costs_without_windows", jobs.top2_costs_without_windows, qsql.TOP2_COSTS_BY_MAXIMA_SQL),
    ("monthly_cost_pivot", jobs.monthly_cost_pivot, qsql.MONTHLY_COST_CALENDAR_PIVOT_SQL),
    ("positional_cost_pivot", jobs.positional_cost_pivot, qsql.MONTHLY_COST_LEFT_PACKED_SQL),
    ("operator_monthly_revenue", jobs.operator_monthly_revenue, qsql.OPERATOR_MONTHLY_REVENUE_SQL),
    ("termination_billing_run", jobs.termination_billing_run, rsql.TERMINATION_RATED_CALLS_SQL),
    ("unrated_calls", jobs.unrated_calls, lsql.CALLS_WITHOUT_A_PRICE_SQL),
    ("resent_call_credits", jobs.resent_call_credits, lsql.CREDITS_FOR_REPEATED_RECORDS_SQL),
    ("least_cost_routes", jobs.least_cost_routes, nsql.CHEAPEST_OPERATORS_PER_CODE_SQL),
    ("reroute_savings", jobs.reroute_savings, nsql.COST_AGAINST_CHEAPEST_PLAN_SQL),
    ("route_quality_report", jobs.route_quality_report, nsql.ANSWERED_CALLS_PER_OPERATOR_AND_COUNTRY_SQL),
    ("gateway_peak_load", jobs.gateway_peak_load, nsql.BUSIEST_MOMENT_PER_GATEWAY_AND_DAY_SQL),
    ("rating_data_report", jobs.rating_data_report, nsql.FAULTS_OF_RATING_TABLES_SQL),
    ("operator_listing", jobs.operator_listing, osql.OPERATOR_LISTING_SQL),
    ("operator_groups", jobs.operator_groups, osql.OPERATOR_THREE_GROUPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, job, sql):
    root = sf_dir(folder)
    assert_same(rows_of(job(spark, root)), duck_rows(duck(root), sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_record_is_rated_or_listed_as_unrated(spark, folder):
    root, calls = sf_dir(folder), ["cid", "dst_number_bill", "bill_date", "elapsed_time"]
    cdr = load_table(spark, root, "cdr").select(calls)
    unrated = jobs.unrated_calls(spark, root).select(calls)
    rated = jobs.rate_termination_calls(spark, root).select(calls)
    assert rows_of(cdr.subtract(unrated)) == rows_of(rated.distinct().subtract(unrated))
    assert unrated.exceptAll(cdr).count() == 0 and 0 < unrated.count() < cdr.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shuffle_fallback_matches_duckdb(spark, folder):
    from tallyspark.plans.telecom import rating
    from tallyspark.schemas import TELECOM_TABLES
    from tallyspark.sources.tables import load_tables

    root = sf_dir(folder)
    t = load_tables(spark, root, TELECOM_TABLES)
    leases = rating.dedup_leases(t["oper_ip"])
    rated = rating.rate_termination_calls(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"],
                                          strategy="shuffle")
    assert_same(rows_of(rated), duck_rows(duck(root), rsql.TERMINATION_RATED_CALLS_SQL))
    priced = rating.termination_price_per_call(t["cdr"], t["oper_ip"], t["site"], t["rates"], t["dest_code"],
                                               strategy="shuffle")
    assert_same(rows_of(priced), duck_rows(duck(root), rsql.TERMINATION_PRICE_PER_CALL_SQL))
