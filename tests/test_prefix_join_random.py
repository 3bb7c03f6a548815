"""The longest-prefix join against a brute-force rule on seeded random decks and calls."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.prefix_join import longest_prefix_join, tariff_deck
from tallyspark.schemas import schema_of

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _case(seed: int):
    rnd = random.Random(seed)
    digits = "0123"
    codes = []
    for dest in range(1, 16):
        for _ in range(rnd.randint(1, 3)):
            n = rnd.randint(0, 5)
            codes.append((dest, "".join(rnd.choice(digits) for _ in range(n)) if rnd.random() > 0.05 else None,
                          dest % 4))
    rates = []
    for rid in range(1, 80):
        start = T0 + timedelta(days=rnd.randint(0, 60))
        stop = None if rnd.random() < 0.1 else start + timedelta(days=rnd.randint(0, 60))
        rates.append((rid, rnd.randint(1, 3), rnd.randint(1, 15), Decimal(rnd.randint(1, 999)) / 1000, start, stop, 1))
    calls = []
    for i in range(400):
        number = None if rnd.random() < 0.03 else "".join(rnd.choice(digits) for _ in range(rnd.randint(0, 9)))
        when = T0 + timedelta(days=rnd.randint(0, 100))
        calls.append((i, number, rnd.randint(0, 3) or None, when))
    return codes, rates, calls


def _brute(codes, rates, calls, max_len, bounds):
    by_dest = {}
    for dest, code, _ in codes:
        if code:
            by_dest.setdefault(dest, set()).add(code)
    out = {}
    for cid, number, plan, when in calls:
        best = None
        for rid, rplan, dest, price, start, stop, _ in rates:
            if rplan != plan or number is None:
                continue
            if bounds == "closed":
                ok = stop is not None and start <= when <= stop
            else:
                ok = stop is not None and start < when < stop
            if not ok:
                continue
            for code in by_dest.get(dest, ()):
                if len(code) <= max_len and number.startswith(code):
                    key = (len(code), start, rid)
                    if best is None or key > best[0]:
                        best = (key, price)
        out[cid] = None if best is None else best[1]
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("strategy", ["lookup", "shuffle"])
def test_random_decks(spark, seed, strategy):
    codes, rates, calls = _case(seed)
    deck = tariff_deck(spark.createDataFrame(rates, schema_of("rates")),
                       spark.createDataFrame(codes, schema_of("dest_code")))
    rows = spark.createDataFrame(calls, "cid int, number string, plan bigint, ts timestamp")
    for bounds, max_len in (("closed", 4), ("open", 6)):
        want = _brute(codes, rates, calls, max_len, bounds)
        got = longest_prefix_join(rows, deck, "number", "plan", "ts", max_len, bounds, "left", "t", strategy)
        assert {r.cid: r.t.price if r.t else None for r in got.collect()} == want
        inner = longest_prefix_join(rows, deck, "number", "plan", "ts", max_len, bounds, "inner", "t", strategy)
        assert sorted(r.cid for r in inner.collect()) == sorted(k for k, v in want.items() if v is not None)


def test_a_hot_number_is_cut_across_tasks_and_a_large_deck_needs_no_broadcast(spark):
    codes, rates, calls = _case(9)
    calls = [(*c[:3], c[3]) for c in calls] + [(1000 + k, "1203", 1, T0 + timedelta(days=k % 60)) for k in range(3000)]
    dest_code = spark.createDataFrame(codes, schema_of("dest_code"))
    deck = tariff_deck(spark.createDataFrame(rates, schema_of("rates")), dest_code)
    rows = spark.createDataFrame(calls, "cid bigint, number string, plan bigint, ts timestamp")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = longest_prefix_join(rows, deck, "number", "plan", "ts", 5, "open", "left", max_broadcast_rows=0)
        slices = joined.where("number = '1203'").select(F.spark_partition_id()).distinct().count()
        got = {r.cid: r.tariff.price if r.tariff else None for r in joined.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = _brute(codes, rates, calls, 5, "open")
    assert len(got) == len(calls) and got == {c[0]: found.get(c[0]) for c in calls} and slices > 1
