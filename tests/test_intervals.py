"""Interval lookups and overlaps against brute force on random periods, also backward, empty and open ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of, sf_dir
from tallyspark.operators.intervals import intervals_at, overlapping
from tallyspark.plans.telecom import rating
from tallyspark.sources.tables import load_tables

HOUR = dt.timedelta(hours=1)
DAY_0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _periods(n: int):
    """Made-up periods; one key holds half of them, and about a tenth stop before they start or never."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        start = rng.randrange(200)
        stop = None if rng.random() < 0.05 else start + rng.choice([-3, 0, 1, 2, 5, 60])
        rows.append((i, "hot" if i % 2 else f"k{i % 40}", DAY_0 + start * HOUR, None if stop is None else DAY_0 + stop * HOUR))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, key string, start timestamp, stop timestamp")


@pytest.mark.parametrize("bounds", ["closed", "half_open", "open"])
def test_intervals_at_equals_comparing_all(spark, bounds):
    rows = _periods(300)
    points = [(k, DAY_0 + h * HOUR) for k in ("hot", "k0", "k2", "none") for h in range(0, 260, 7)]
    got = intervals_at(spark.createDataFrame(points, "key string, at timestamp"), _frame(spark, rows), bounds)
    holds = {"closed": lambda a, t, b: a <= t <= b, "half_open": lambda a, t, b: a <= t < b, "open": lambda a, t, b: a < t < b}[bounds]
    want = sorted((k, int((t - DAY_0) / HOUR), i) for k, t in points for i, key, a, b in rows if key == k and b and holds(a, t, b))
    hours = ((F.unix_seconds("at") - int(DAY_0.timestamp())) / 3600).cast("int")
    assert sorted(map(tuple, got.select("key", hours, "id").collect())) == want and want


@pytest.mark.parametrize("n", [60, 300])
def test_overlapping_equals_comparing_all(spark, n):
    rows = _periods(n)
    far = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)
    want = {i for i, k, a, b in rows for j, other, c, d in rows if i != j and k == other and a < (d or far) and c < (b or far)}
    got = {r.id for r in overlapping(_frame(spark, rows), ["key"], "start", "stop", "id").collect()}
    assert got == want and 0 < len(want) < n


@pytest.mark.parametrize("bounds", ["closed", "half_open", "open"])
def test_call_sites_are_the_same_when_leases_are_too_many_to_broadcast(spark, bounds):
    t = load_tables(spark, sf_dir("odd"), ["cdr", "oper_ip", "site"])
    hot = t["cdr"].groupBy("dst_ip").count().orderBy(F.desc("count")).where("dst_ip is not null").first()[0]
    more = t["oper_ip"].withColumns({"id": F.col("id") + 10_000_000, "ip_op": F.lit(hot)})  # this gateway then holds over half of all leases
    leases = t["oper_ip"].unionByName(more)
    expected = rating.resolve_call_site(t["cdr"], leases, t["site"], bounds)
    assert_same(rows_of(rating.resolve_call_site(t["cdr"], leases, t["site"], bounds, max_broadcast_rows=1)), rows_of(expected))
