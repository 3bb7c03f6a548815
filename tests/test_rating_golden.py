"""A hand-computed rating case that separates the three rating variants.

Codes: destination 10 '7', destination 11 '78' and '79', destination 12 '7912345'
(country 1), destination 20 '77' (country 2).  IP b is leased twice for the same
period (deduplication keeps lease 3); IP c belongs to a site without a plan.
Every call comes from IP a with source number 7000.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.telecom import operators as ops
from tallyspark.plans.telecom import rating, reports
from tallyspark.schemas import schema_of


def ts(month, day=1, year=2020):
    return datetime(year, month, day, tzinfo=timezone.utc)


END = datetime(2021, 1, 1, tzinfo=timezone.utc)
D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    def mk(name, rows):
        return spark.createDataFrame(rows, schema_of(name))

    calls = [
        (1, "b", "7900", ts(3), 10),
        (2, "b", "7900", ts(6), 10),
        (3, "b", "79123456", ts(3), 10),
        (4, "b", "7700", ts(3), 1),
        (5, "b", "7000", ts(7), 30),
        (6, "c", "7000", ts(3), 10),
        (7, "b", "9000", ts(3), 10),
    ]
    cdr = [
        (cid, "a", ip, "7000", num, "7000", num, when, when, when, el, when, "00:00:00")
        for cid, ip, num, when, el in calls
    ]
    return {
        "cdr": mk("cdr", cdr),
        "countries": mk("countries", [(1, "A"), (2, "B"), (3, "C")]),
        "dest_code": mk("dest_code", [(10, "7", 1), (11, "78", 1), (11, "79", 1), (12, "7912345", 1), (20, "77", 2)]),
        "operators": mk("operators", [(109, "Alpha", None, None), (110, "Beta", None, None), (111, "Gamma", None, None)]),
        "site": mk("site", [(1, 109, 1, 1), (2, 110, 1, 1), (3, 111, 0, 0)]),
        "oper_ip": mk("oper_ip", [
            (1, "a", 1, ts(1), END), (2, "b", 2, ts(1), ts(7)), (3, "b", 2, ts(1), ts(7)), (4, "c", 3, ts(1), END),
        ]),
        "rates": mk("rates", [
            (1, 1, 10, D("1.0"), ts(1), END, 1), (2, 1, 11, D("2.0"), ts(1), ts(6), 1),
            (3, 1, 11, D("3.0"), ts(6), END, 1), (4, 1, 20, D("5.0"), ts(1), END, 1),
            (5, 1, 12, D("7.0"), ts(1), END, 1),
        ]),
    }


def _legs(t, strategy="auto"):
    leases = rating.dedup_leases(t["oper_ip"])
    return rating.termination_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"], strategy=strategy)


def _rated(t, strategy="auto"):
    leases = rating.dedup_leases(t["oper_ip"])
    return rating.rate_termination_calls(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"],
                                         strategy=strategy)


def test_dedup_keeps_highest_lease_and_is_idempotent(t):
    kept = rating.dedup_leases(t["oper_ip"])
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]
    again = rating.dedup_leases(kept)
    assert sorted(again.collect()) == sorted(kept.collect())
    assert [r.id for r in rating.removed_leases(t["oper_ip"], kept).collect()] == [2]


@pytest.mark.parametrize("strategy", ["lookup", "shuffle"])
def test_termination_prices(t, strategy):
    got = {r.cid: r.price for r in _rated(t, strategy).collect()}
    assert got == {1: D("2"), 2: D("1"), 3: D("2"), 4: D("5"), 5: D("1")}


def test_termination_price_per_call_keeps_every_row(t):
    got = {r.cid: r.price for r in rating.termination_price_per_call(
        t["cdr"], t["oper_ip"], t["site"], t["rates"], t["dest_code"]).collect()}
    assert got == {1: D("2"), 2: D("3"), 3: D("7"), 4: D("5"), 5: None, 6: None, 7: None}


def test_origination_keeps_every_maximal_code(t):
    leases = rating.dedup_leases(t["oper_ip"])
    rows = rating.rate_origination_calls(t["cdr"], leases, t["site"], t["rates"], t["dest_code"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.cid, []).append(r.price)
    assert {k: sorted(v) for k, v in got.items()} == {
        1: [D("2")], 2: [D("2"), D("3")], 3: [D("7")], 4: [D("1"), D("5")], 5: [D("1")], 6: [D("1")],
    }


def test_country_reports(t):
    legs = _legs(t)
    weighted = {r.country_name: (r.total, r.calls) for r in reports.country_totals(
        legs, t["dest_code"], t["countries"]).collect()}
    assert weighted == {"A": (80, 6), "B": (1, 1), "C": (0, 0)}
    zero = {r.country_name: r.calls for r in reports.country_zero_call_report(
        legs, t["dest_code"], t["countries"]).collect()}
    assert zero == {"A": 0, "B": 1, "C": 0}
    plain = {r.country_name: (r.total, r.calls) for r in reports.country_traffic_unweighted(
        legs, t["dest_code"], t["countries"]).collect()}
    assert plain == {"A": (60, 4), "B": (1, 1), "C": (0, 0)}


def test_top2_by_rank_and_by_maxima_agree(t):
    rated = _rated(t)
    ranked = reports.top2_costs_per_operator(rated).filter(F.col("operator_id") == 110).collect()
    assert sorted((r.rnk, r.cid) for r in ranked) == [(1, 5), (2, 1), (2, 3)]
    by_max = reports.top2_costs_without_windows(rated).collect()
    assert sorted((r.cost, r.operator_id, r.label) for r in by_max) == sorted(
        (r.cost, r.operator_id, r.label) for r in reports.top2_costs_per_operator(rated).collect()
    )


def test_pivots(t):
    rated = _rated(t)
    cal = reports.monthly_cost_pivot(rated).collect()[0]
    assert (cal.march, cal.june, cal.july, cal.january) == (D("45"), D("10"), D("30"), None)
    pos = reports.positional_cost_pivot(rated).collect()[0]
    assert (pos.january, pos.february, pos.march, pos.april) == (D("45"), D("10"), D("30"), None)
    total = rated.agg(F.sum("cost")).first()[0]
    assert sum(v for v in cal.asDict().values() if isinstance(v, Decimal)) == total


def test_operator_views(t):
    leases = rating.dedup_leases(t["oper_ip"])
    both = rating.rate_both_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"])
    mine = rating.operator_call_view(both, rating.own_ips(leases, t["site"], 109)).collect()
    assert sorted((r.cid, r.dst_ip, r.src_ip, r.cost_dst, r.cost_src) for r in mine) == [
        (1, None, "a", None, D("10")), (2, None, "a", None, D("10")), (3, None, "a", None, D("10")),
        (4, None, "a", None, D("1")), (5, None, "a", None, D("30")),
    ]
    other = rating.operator_call_view(both, rating.own_ips(leases, t["site"], 111)).collect()
    assert len(other) == 5 and all(r.dst_ip is None and r.src_ip is None for r in other)
    assert rating.operator_call_view(both, rating.own_ips(leases, t["site"], 111), own_only=True).count() == 0


def test_longest_code_ignores_plan_and_date(t):
    got = {r.cid: r.longest_code for r in rating.with_longest_code(t["cdr"], t["dest_code"]).collect()}
    assert got == {1: "79", 2: "79", 3: "7912345", 4: "77", 5: "7", 6: "7", 7: None}


def test_operator_groups_and_listing(spark):
    people = spark.createDataFrame(
        [(1, "beta", None, None), (2, "Beta", None, None), (3, None, None, None), (4, " alpha", None, None),
         (5, "bravo", None, None)],
        schema_of("operators"),
    )
    groups = {r.id: r.group_no for r in ops.operator_groups(people, 3).collect()}
    assert groups == {5: 1, 4: 1, 3: 2, 2: 2, 1: 3}
    two = {r.id: r.group_no for r in ops.operator_groups(people.filter("id <= 2"), 3).collect()}
    assert two == {2: 1, 1: 2}
    rows = {r.id: r for r in ops.operator_listing(people).collect()}
    # order: ' alpha'(4), 'Beta'(2), 'beta'(1), 'bravo'(5), NULL(3)
    assert [rows[i].next_operator_id for i in (4, 2, 1, 5, 3)] == [2, 1, 5, 3, None]
    assert [rows[i].opername_two_back for i in (4, 2, 1, 5, 3)] == [None, None, " alpha", "Beta", "beta"]
    assert (rows[1].row_in_letter, rows[5].row_in_letter, rows[1].letter_operators) == (1, 2, 2)
    assert rows[3].letter_operators == 1 and rows[3].total_operators == 5
