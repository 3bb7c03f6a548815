"""Physical plans: rating streams the call table without a shuffle or a nested loop."""

from __future__ import annotations

import re

import pytest

from conftest import sf_dir
from tallyspark.plans.shop import catalog, settlement
from tallyspark.plans.telecom import rating, reports
from tallyspark.schemas import SHOP_TABLES, TELECOM_TABLES
from tallyspark.sources.tables import load_tables

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def _ancestors_of_scan(plan: str, table: str) -> list[str]:
    lines = plan.split("\n")
    idx = next(i for i, ln in enumerate(lines) if f"{table}.parquet" in ln or f"Scan parquet {table}" in ln
               or re.search(rf"\b{table}\b.*Scan|Scan.*\b{table}\b", ln))
    depth = len(lines[idx]) - len(lines[idx].lstrip(" :|+-"))
    out = []
    for ln in reversed(lines[:idx]):
        d = len(ln) - len(ln.lstrip(" :|+-"))
        if d < depth:
            out.append(ln.strip())
            depth = d
    return out


@pytest.fixture(scope="module")
def t(spark):
    tables = load_tables(spark, sf_dir("sf0.01"), TELECOM_TABLES)
    tables["leases"] = rating.dedup_leases(tables["oper_ip"])
    return tables


def _check_no_shuffle_of_calls(df):
    plan = _final_plan(df)
    for word in FORBIDDEN:
        assert word not in plan
    above = _ancestors_of_scan(plan, "cdr")
    assert above, "call scan not found in the plan"
    assert not [ln for ln in above if "Exchange" in ln or "SortMergeJoin" in ln], above


def test_termination_rating_never_shuffles_calls(t):
    df = rating.rate_termination_calls(t["cdr"], t["leases"], t["site"], t["operators"], t["rates"], t["dest_code"])
    _check_no_shuffle_of_calls(df)


def test_both_legs_never_shuffle_calls(t):
    _check_no_shuffle_of_calls(rating.rate_both_legs(t["cdr"], t["leases"], t["site"], t["rates"], t["dest_code"]))


def test_price_per_call_never_shuffles_calls(t):
    _check_no_shuffle_of_calls(
        rating.termination_price_per_call(t["cdr"], t["oper_ip"], t["site"], t["rates"], t["dest_code"])
    )


def test_top2_limits_rows_before_the_shuffle(t):
    rated = rating.rate_termination_calls(t["cdr"], t["leases"], t["site"], t["operators"], t["rates"], t["dest_code"])
    plan = _final_plan(reports.top2_costs_per_operator(rated))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_origination_shuffles_matches_once(t):
    df = rating.rate_origination_calls(t["cdr"], t["leases"], t["site"], t["rates"], t["dest_code"])
    plan = _final_plan(df)
    for word in FORBIDDEN:
        assert word not in plan
    above = _ancestors_of_scan(plan, "cdr")
    assert len([ln for ln in above if "Exchange hashpartitioning" in ln]) <= 1, above


def test_settlement_stores_its_steps_between_joins(spark):
    t = load_tables(spark, sf_dir("sf0.001"), SHOP_TABLES)
    offers = catalog.offers_table(catalog.winning_rows(t["catalog_feed"]))
    requests = settlement.cart_requests(t["shop_orders"], t["order_lists"])
    for table in settlement.order_demands(requests, t["order_lists"], t["accounts"], offers):
        # A task that runs many joins at once holds the sorted rows of all of them.
        assert table._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 1
