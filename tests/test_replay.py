"""Allocation in turn and the replay of shop events, against a plain loop over events."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal as D

import pytest

from conftest import sf_dir
from tallyspark.operators.allocation import serve_in_turn
from tallyspark.plans.shop import catalog, ledger, replay, settlement
from tallyspark.plans.shop import jobs as shop
from tallyspark.schemas import schema_of
from tallyspark.sources.tables import load_table

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
DEMANDS = "order_id string, date_created timestamp, res string, amt decimal(31,2), cap decimal(31,2)"


def in_turn(demands: list) -> set:
    """Serve the orders one by one."""
    orders, used, served = defaultdict(list), defaultdict(D), set()
    for order, at, res, amt, cap in demands:
        orders[at, order].append((res, amt, cap))
    for (_, order), own in sorted(orders.items()):
        if all(amt is not None and cap is not None and used[res] + amt <= cap for res, amt, cap in own):
            served.add(order)
            for res, amt, _ in own:
                used[res] += amt
    return served


def test_a_chain_of_orders_is_served_in_turn(spark):
    # Each order needs the last unit of its own and of the next resource, so every other one is refused.
    chain = [(f"{k:04d}", T0 + timedelta(seconds=k), f"r{j}", D(1), D(1)) for k in range(1000) for j in (k, k + 1)]
    table = spark.createDataFrame(chain, DEMANDS)
    for replay_rows in (200_000, 2500):
        assert {r.order_id for r in serve_in_turn(table, replay_rows=replay_rows).collect()} == {f"{k:04d}" for k in range(0, 1000, 2)}


@pytest.mark.parametrize("replay_rows", [1, 40, 200_000])
def test_random_orders_are_served_in_turn(spark, replay_rows):
    draw, demands = random.Random(replay_rows), []
    for k in range(240):
        at = draw.randint(0, 90)
        for res in draw.sample(range(60), draw.randint(1, 3)) if k % 3 else [0]:
            cap = {0: D(20) + at // 9}.get(res, D(3 + res % 5) + at // 30)  # grows with time, as credits come in
            demands.append((f"o{k}", T0 + timedelta(seconds=at), f"r{res}", D(draw.randint(1, 9)) / 2 if k != 7 else None, cap))
    served = {r.order_id for r in serve_in_turn(spark.createDataFrame(demands, DEMANDS), replay_rows=replay_rows).collect()}
    assert served == in_turn(demands) and 0 < len(served) < 240


def serial_replay(requests, lines, accounts, offers, recharges, deliveries) -> dict:
    """``order id -> (paid, total, balance after)``, one event after another."""
    balance, stock, own = {a.id: a.balance for a in accounts}, {}, defaultdict(list)
    for o in sorted(offers, key=lambda o: (o.product_id, o.available_count is not None, o.available_count or 0)):
        stock.setdefault(o.id, o.available_count)
    for line in lines:
        own[line.order_id].append(line)
    events = [(r.date_created, 0, r.id, r) for r in recharges if r.status == 1 and r.sum and r.sum > 0]
    events += [(d.delivered_at, 1, d.id, d) for d in deliveries if d.quantity and d.quantity > 0]
    events += [(r.date_created, 2, r.order_id, r) for r in requests]
    found = {}
    for _, kind, _, e in sorted(events, key=lambda e: e[:3]):
        if kind == 0:
            if balance.get(e.client_id) is not None:
                balance[e.client_id] += e.sum
        elif kind == 1:
            if stock.get(e.offer_id) is not None:
                stock[e.offer_id] += e.quantity
        else:
            known = all(x["count"] is not None and x.actual_unit_price is not None for x in own[e.order_id])
            total = sum((x["count"] * x.actual_unit_price for x in own[e.order_id]), D(0)) if known else None
            demand = defaultdict(int)
            for x in own[e.order_id]:
                demand[x.product_offer_id] += x["count"] or 0
            paid = known and total > 0 and all(x["count"] > 0 for x in own[e.order_id])
            paid = paid and balance.get(e.client_id) is not None and balance[e.client_id] >= total
            paid = paid and all(o is not None and stock.get(o) is not None and stock[o] >= n for o, n in demand.items())
            if paid:
                balance[e.client_id] -= total
                for o, n in demand.items():
                    stock[o] -= n
            found[e.order_id] = (bool(paid), total, balance.get(e.client_id))
    return found | {"balances": balance, "stock": stock}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_events_of_stored_tables_equal_a_serial_replay(spark, folder, tmp_path):
    root = sf_dir(folder)
    t = {n: load_table(spark, root, n) for n in ("shop_orders", "order_lists", "accounts", "recharge_transactions", "deliveries", "catalog_feed")}
    offers = catalog.offers_table(catalog.winning_rows(t["catalog_feed"])).where("id is not null")
    requests = settlement.cart_requests(t["shop_orders"], t["order_lists"])
    want = serial_replay(*(x.collect() for x in (requests, t["order_lists"], t["accounts"], offers, t["recharge_transactions"], t["deliveries"])))
    balances, stock = want.pop("balances"), want.pop("stock")
    got = shop.replay_shop_events(spark, root, str(tmp_path))
    assert got.schema.simpleString() == "struct<order_id:string,paid:boolean,total:decimal(31,2),balance_after:decimal(38,2)>"
    assert {r.order_id: (r.paid, r.total, r.balance_after) for r in got.collect()} == want
    assert len({paid for paid, *_ in want.values()}) == 2

    run = os.path.join(tmp_path, "tallyspark-runs", os.listdir(tmp_path / "tallyspark-runs")[0])
    after = {n: spark.read.parquet(f"{run}/{n}") for n in ("accounts", "offer_stock", "shop_orders", "payments", "recharge_transactions")}
    assert {r.id: r.balance for r in after["accounts"].collect()} == balances
    assert {r.id: r.available_count for r in after["offer_stock"].collect()} == stock
    paid = {i for i, (p, *_) in want.items() if p}
    assert {r.order_id for r in after["payments"].collect()} == paid
    assert after["shop_orders"].where("status = 2").count() == t["shop_orders"].where("status = 2").count() + len(paid)
    assert after["recharge_transactions"].where("status = 1 and sum > 0").join(t["accounts"], t["accounts"]["id"] == after["recharge_transactions"]["client_id"]).count() == 0


@pytest.mark.parametrize("split", [True, False])
def test_a_reseller_topped_up_between_payments(spark, split):
    draw = random.Random(11)

    def when() -> datetime:
        return T0 + timedelta(seconds=draw.randint(0, 300))

    requests = [(f"o{k:03d}", "reseller" if k % 3 else f"c{k % 20}", when()) for k in range(300)]
    lines = [(f"l{k}{j}", o, "hot" if draw.random() < 0.5 else f"f{draw.randint(0, 9)}", draw.randint(1, 3), D(draw.randint(1, 30))) for k, (o, *_) in enumerate(requests) for j in range(2)]
    accounts = [("reseller", "r", D(500))] + [(f"c{k}", "c", D(20) if k else None) for k in range(20)]
    topups = [(f"t{k:03d}", "reseller" if k % 2 else f"c{k % 25}", D(draw.randint(1, 80)), 1, when(), None) for k in range(200)]
    goods = [(f"d{k:03d}", "hot" if k % 2 else f"f{k % 12}", draw.randint(1, 5), when()) for k in range(100)]
    offers = [("hot", "p", 20)] + [(f"f{k}", "p", 5 * k if k != 3 else None) for k in range(10)]
    tables = [spark.createDataFrame(requests, "order_id string, client_id string, date_created timestamp")]
    tables += [spark.createDataFrame(rows, schema_of(n)) for rows, n in ((lines, "order_lists"), (accounts, "accounts"))]
    tables += [spark.createDataFrame(offers, "id string, product_id string, available_count int")]
    tables += [spark.createDataFrame(rows, schema_of(n)) for rows, n in ((topups, "recharge_transactions"), (goods, "deliveries"))]
    want = serial_replay(*(x.collect() for x in tables))
    applied = ledger.applicable_recharges(tables[4], tables[2])
    got = replay.replay(*tables[:3], catalog.listed_offers(tables[3], "available_count"), applied, tables[5], split=split)
    assert {r.order_id: (r.paid, r.total, r.balance_after) for r in got.collect()} == {k: v for k, v in want.items() if k not in ("balances", "stock")}
