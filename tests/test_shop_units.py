"""Shop operators on small hand-made inputs, and settlement against a serial replay."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import sf_dir
from tallyspark.functions.jsonvalue import json_value_key
from tallyspark.functions.text import reduce_terms
from tallyspark.plans.shop import catalog, jobs, settlement
from tallyspark.plans.shop.exports import offer_price_history
from tallyspark.schemas import schema_of
from tallyspark.sources.tables import load_table

D = Decimal
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _feed(spark, products):
    """Catalog rows: (product_id, name, leaf id, manufacturer, offers[(id, price, attrs)])."""
    rows = []
    for pid, name, leaf, maker, offers in products:
        rows.append((
            pid, T0, name,
            [("root", "Root"), (leaf, leaf.upper())],
            None if maker is None else (maker, maker.title()),
            [(oid, "s1", "Supplier", price, 5, [(a, a, "string", v) for a, v in attrs]) for oid, price, attrs in offers],
        ))
    return spark.createDataFrame(rows, schema_of("catalog_feed"))


def test_json_values_compare_by_value(spark):
    feed = _feed(spark, [
        ("p1", "Widget", "leaf", "m", [
            ("o1", D("1.00"), [("len", "123")]),
            ("o2", D("2.00"), [("len", "123.0")]),
            ("o3", D("3.00"), [("len", '"123"')]),
            ("o4", D("4.00"), [("box", "true")]),
            ("o5", D("5.00"), [("box", '"true"')]),
            ("o6", D("6.00"), [("len", "124"), ("box", "true")]),
        ]),
    ])
    win = catalog.winning_rows(feed)

    def ids(df):
        return sorted(r.offer_id for r in df.collect())

    assert ids(catalog.offers_by_attribute(win, "leaf", "len", "123")) == ["o1", "o2"]
    assert ids(catalog.offers_by_attribute(win, "leaf", "len", '"123"')) == ["o3"]
    assert ids(catalog.offers_by_attribute(win, "leaf", "box", "true")) == ["o4", "o6"]
    assert ids(catalog.offers_by_attributes(win, "leaf", [("box", "true"), ("len", "124"), ("box", "true")])) == ["o6"]
    assert ids(catalog.catalog_browse(win, "leaf", lo="2.00", hi="4.00")) == ["o2", "o3", "o4"]
    assert ids(catalog.catalog_browse(win, "leaf", manufacturer_id="nobody")) == []


def test_json_numbers_compare_exactly(spark):
    texts = ["9007199254740993", "9007199254740992", "1200", "1.2e3", "12E+2", "-0.0", "0", "0.10", "1e-1", "01", "x"]
    keys = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(json_value_key(F.col("t"))).collect()]
    assert keys[0] != keys[1] and len(set(keys[2:5])) == 1 and keys[5] == keys[6] and keys[7] == keys[8]
    assert keys[9:] == [None, None]


def test_a_term_of_two_words_needs_both(spark):
    feed = _feed(spark, [("p1", "Red box", "leaf", None, []), ("p2", "Blue box", "leaf", None, []), ("p3", "Red widget", "leaf", None, [])])

    def found(**kw):
        return sorted(r.product_id for r in catalog.search_products(catalog.winning_rows(feed), **kw).collect())

    assert found(any_of=["red boxes", "red box"]) == ["p1"]
    assert found(none_of=["red box"]) == ["p2", "p3"]


def test_price_periods_of_an_offer(spark):
    def export(day, *offers):
        return _feed(spark, [("p1", "Widget", "leaf", None, [(o, None if p is None else D(p), []) for o, p in offers])]).withColumn(
            "exported_at", F.lit(T0 + timedelta(days=day))
        )

    exports = [export(0, ("a", "1.00"), ("b", "5.00")), export(1, ("a", "1.00")), export(1, ("a", "1.00")),
               export(2, ("a", "2.00"), ("b", "5.00")), export(3, ("a", "1.00"), ("b", None))]
    day = {T0.replace(tzinfo=None) + timedelta(days=k): k for k in range(4)} | {None: None}
    rows = offer_price_history(reduce(DataFrame.unionByName, exports)).withColumns(
        {c: F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss")) for c in ("date_start", "date_end")}
    ).collect()
    assert {(r.product_offer_id, r.price, day[r.date_start], day[r.date_end]) for r in rows} == {
        ("a", D("1.00"), 0, 2), ("a", D("2.00"), 2, 3), ("a", D("1.00"), 3, None),
        ("b", D("5.00"), 0, 1), ("b", D("5.00"), 2, 3), ("b", None, 3, None),
    }


def test_category_lists_do_not_read_offers(spark):
    plan = jobs.root_categories(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema") == 1 and "offers" not in plan


def test_appending_leaves_stored_files_alone(spark, tmp_path):
    stored = load_table(spark, sf_dir("sf0.001"), "recharge_transactions")
    whole = jobs.append_rows(spark, sf_dir("sf0.001"), out_root=str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/tallyspark-runs/*/recharge_transactions")
    assert 0 < written.count() == whole.count() - stored.count()
    assert set(stored.inputFiles()) < set(whole.inputFiles())


def test_search_folds_case_stop_words_and_plurals(spark):
    feed = _feed(spark, [
        ("p1", "The Widgets", "leaf", None, []),
        ("p2", "widget-box for glass", "leaf", None, []),
        ("p3", "Bus class", "leaf", None, []),
        ("p4", "Gadgets and Widgets", "leaf", None, []),
        ("p5", None, "leaf", None, []),
    ])
    win = catalog.winning_rows(feed)

    def found(**kw):
        return sorted(r.product_id for r in catalog.search_products(win, **kw).collect())

    assert reduce_terms(["Widgets", "the", "CLASS", "bus"]) == ["widget", "class", "bus"]
    assert found(all_of=["widgets"]) == ["p1", "p2", "p4"]
    assert found(all_of=["widgets"], none_of=["gadget"]) == ["p1", "p2"]
    assert found(any_of=["glasses", "class"]) == ["p3"]
    assert found(all_of=["the", "widget"]) == ["p1", "p2", "p4"]
    assert found(any_of=["and"]) == []


def test_latest_export_wins(spark):
    old = _feed(spark, [("p1", "Old", "leaf", "m", [("o1", D("1.00"), []), ("o2", D("2.00"), [])])])
    new = _feed(spark, [("p1", "New", "leaf2", "m", [("o3", D("3.00"), [])])]).withColumn(
        "exported_at", F.lit(T0 + timedelta(days=1))
    )
    win = catalog.winning_rows(old.unionByName(new).unionByName(new))
    assert [r.id for r in catalog.offers_table(win).collect()] == ["o3"]
    assert [r.name for r in catalog.products_table(win).collect()] == ["New"]
    feed = old.unionByName(new)
    assert catalog.latest_rows_matching(feed, catalog.leaf_is("leaf")).count() == 0
    assert [r.name for r in catalog.latest_rows_matching(feed, catalog.leaf_is("leaf2")).collect()] == ["New"]


def test_upsert_keeps_untouched_products_and_takes_later_exports(spark):
    stored = catalog.winning_rows(_feed(spark, [
        ("p1", "One", "leaf", None, [("o1", D("1.00"), [])]),
        ("p2", "Two", "leaf", None, [("o2", D("2.00"), [])]),
    ]))
    later = _feed(spark, [("p2", "Two v2", "leaf", None, [("o3", D("3.00"), [])])]).withColumn(
        "exported_at", F.lit(T0 + timedelta(days=2))
    )
    merged = {r.product_id: r.name for r in catalog.upsert_latest(stored, later).collect()}
    assert merged == {"p1": "One", "p2": "Two v2"}


def test_resolve_keys_fails_on_ambiguous_names(spark):
    rows = spark.createDataFrame([("p1", "Acme"), ("p2", "Solo"), ("p3", None)], "product_id string, maker string")
    lookup = spark.createDataFrame([("m1", "Solo"), ("m2", "Other")], "id string, name string")
    got = {r.product_id: r.manufacturer_id for r in catalog.resolve_keys(rows, lookup, "maker", "manufacturer_id").collect()}
    assert got == {"p1": None, "p2": "m1", "p3": None}
    twice = lookup.unionByName(spark.createDataFrame([("m3", "Solo")], "id string, name string"))
    with pytest.raises(Exception, match="ambiguous"):
        catalog.resolve_keys(rows, twice, "maker", "manufacturer_id").collect()


# --------------------------------------------------------------------------- settlement


def _settle_case(spark):
    orders = [("1", "X"), ("2", "X"), ("3", "Y"), ("4", "X"), ("5", "Y")]
    requests = spark.createDataFrame(
        [(oid, cid, T0 + timedelta(minutes=i)) for i, (oid, cid) in enumerate(orders)],
        "order_id string, client_id string, date_created timestamp",
    )
    lines = spark.createDataFrame(
        [("l1", "1", "p", 3, D("10")), ("l2", "2", "q", 8, D("10")), ("l3", "3", "p", 3, D("10")),
         ("l4", "3", "q", 1, D("10")), ("l5", "4", "q", 7, D("10")), ("l6", "5", "p", 1, D("10")),
         ("l7", "5", "p", 1, D("10"))],
        schema_of("order_lists"),
    )
    accounts = spark.createDataFrame([("X", "x", D("100")), ("Y", "y", D("100"))], schema_of("accounts"))
    offers = spark.createDataFrame([("p", 5), ("q", 10)], "id string, available_count int")
    return requests, lines, accounts, offers


@pytest.mark.parametrize("split", [True, False])
def test_settlement_matches_hand_computed_case(spark, split):
    requests, lines, accounts, offers = _settle_case(spark)
    got = {r.order_id: r.paid for r in settlement.settle(requests, lines, accounts, offers, split=split).collect()}
    assert got == {"1": True, "2": False, "3": False, "4": True, "5": True}
    checks = settlement.check_orders(requests, lines, accounts, offers).collect()
    assert all(r.balance_ok and r.stock_ok for r in checks) and len(checks) == 5
    decisions = settlement.settle(requests, lines, accounts, offers)
    orders = spark.createDataFrame([(o, c, T0, 1, None, None) for o, c in [("1", "X"), ("2", "X"), ("3", "Y"),
                                    ("4", "X"), ("5", "Y")]], schema_of("shop_orders"))
    eff = settlement.settlement_effects(decisions, requests, lines, accounts, offers, orders, "2025-01-01T00:00:00Z")
    assert {r.id: r.balance for r in eff["accounts"].collect()} == {"X": D("0"), "Y": D("80")}
    assert {r.id: r.available_count for r in eff["offer_stock"].collect()} == {"p": 0, "q": 3}
    assert sorted(r.id for r in eff["shop_orders"].collect() if r.status == 2) == ["1", "4", "5"]
    assert eff["payments"].count() == 3


def _serial_replay(requests, lines, accounts, offers):
    """Pay requests one by one in (date_created, id) order, as the definition says."""
    balance = {}
    for r in accounts:
        balance.setdefault(r.id, r.balance)
    counts = {}
    for r in offers:
        if r.id is not None:
            counts.setdefault(r.id, []).append(r.available_count)
    stock = {k: min((c for c in v if c is not None), default=None) for k, v in counts.items()}
    by_order = {}
    for ln in lines:
        by_order.setdefault(ln.order_id, []).append(ln)
    out = {}
    for req in sorted(requests, key=lambda q: (q.date_created, q.order_id)):
        ls = by_order[req.order_id]
        ok = all(ln["count"] is not None and ln["count"] > 0 and ln.actual_unit_price is not None
                 and ln.product_offer_id is not None for ln in ls)
        total = sum((ln["count"] * ln.actual_unit_price for ln in ls), Decimal(0)) if ok else None
        demand = {}
        for ln in ls:
            demand[ln.product_offer_id] = demand.get(ln.product_offer_id, 0) + (ln["count"] or 0)
        ok = ok and total > 0 and balance.get(req.client_id) is not None and balance[req.client_id] >= total
        ok = ok and all(stock.get(o) is not None and stock[o] >= d for o, d in demand.items())
        if ok:
            balance[req.client_id] -= total
            for o, d in demand.items():
                stock[o] -= d
        out[req.order_id] = ok
    return out


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settlement_equals_serial_replay(spark, folder, split):
    root = sf_dir(folder)
    orders, lines = load_table(spark, root, "shop_orders"), load_table(spark, root, "order_lists")
    accounts = load_table(spark, root, "accounts")
    offers = catalog.offers_table(catalog.winning_rows(load_table(spark, root, "catalog_feed")))
    requests = settlement.cart_requests(orders, lines)
    got = {r.order_id: r.paid for r in settlement.settle(requests, lines, accounts, offers, split=split).collect()}
    req_rows = requests.collect()
    ids = {r.order_id for r in req_rows}
    expected = _serial_replay(
        req_rows, [ln for ln in lines.collect() if ln.order_id in ids], accounts.collect(), offers.collect()
    )
    assert got == expected
    assert any(expected.values()) and not all(expected.values())


@pytest.mark.parametrize("seed", [5, 6])
def test_settlement_with_hot_resources_split_across_tasks(spark, seed):
    import random

    rnd = random.Random(seed)
    n_orders = 600
    requests, lines = [], []
    for i in range(n_orders):
        client = "reseller" if rnd.random() < 0.4 else f"c{rnd.randint(0, 40)}"
        requests.append((f"o{i:04d}", client, T0 + timedelta(seconds=rnd.randint(0, 5000))))
        for j in range(rnd.randint(1, 3)):
            offer = "hot" if rnd.random() < 0.5 else f"f{rnd.randint(0, 30)}"
            count = rnd.choice([1, 1, 2, 3, 0]) if rnd.random() > 0.02 else None
            lines.append((f"l{i}-{j}", f"o{i:04d}", offer, count, D(rnd.randint(1, 50))))
    req_df = spark.createDataFrame(requests, "order_id string, client_id string, date_created timestamp")
    line_df = spark.createDataFrame(lines, schema_of("order_lists"))
    accounts = [("reseller", "r", D(20000))] + [(f"c{k}", "c", D(rnd.randint(0, 300))) for k in range(40)]
    acc_df = spark.createDataFrame(accounts, schema_of("accounts"))
    offers = [("hot", 300)] + [(f"f{k}", rnd.randint(0, 20)) for k in range(31)]
    off_df = spark.createDataFrame(offers, "id string, available_count int")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.order_id: r.paid for r in settlement.settle(req_df, line_df, acc_df, off_df, split=True).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = _serial_replay(req_df.collect(), line_df.collect(), acc_df.collect(), off_df.collect())
    assert got == want
    assert any(want.values()) and not all(want.values())
