"""Streaming jobs stopped and restarted on the same checkpoints lose and repeat nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same, rows_of, sf_dir
from tallyspark.plans.shop import ledger
from tallyspark.plans.telecom import rating, reports
from tallyspark.schemas import TELECOM_TABLES
from tallyspark.sources.tables import load_table, load_tables
from tallyspark.streaming import calls, versions
from tallyspark.streaming import ledger as ledger_streams

CUT = "2024-07-01T00:00:00Z"


def _land(df, landing, name, first: bool):
    """Append one arrival of rows to the landing folder of a table: rows set before or after CUT."""
    col = "date_created" if name == "recharge_transactions" else "setup_time"
    part = df.filter(F.col(col) < F.lit(CUT).cast("timestamp")) if first else df.filter(
        ~(F.col(col) < F.lit(CUT).cast("timestamp"))
    )
    part.write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def test_rating_and_totals_resume(spark):
    root = sf_dir("sf0.01")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    cdr = load_table(spark, root, "cdr")
    _land(cdr, landing, "cdr", first=True)
    calls.start_rated_calls(spark, root, out, stream_root=landing)
    calls.start_country_traffic(spark, root, out, stream_root=landing)
    calls.start_monthly_cost(spark, root, out, stream_root=landing)
    _land(cdr, landing, "cdr", first=False)
    for _ in range(2):  # the second restart finds nothing new
        calls.start_rated_calls(spark, root, out, stream_root=landing)
        calls.start_country_traffic(spark, root, out, stream_root=landing)
        calls.start_monthly_cost(spark, root, out, stream_root=landing)

    t = load_tables(spark, root, TELECOM_TABLES)
    leases = rating.dedup_leases(t["oper_ip"])
    rated = rating.rate_termination_calls(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"])
    assert_same(rows_of(spark.read.schema(calls.RATED_SCHEMA).parquet(f"{out}/rated_calls")), rows_of(rated))
    legs = rating.termination_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"])
    report = reports.country_traffic_report(legs, t["dest_code"], t["countries"])
    assert_same(rows_of(versions.latest(spark, f"{out}/country_traffic", calls.reports_schema())), rows_of(report))
    assert_same(rows_of(versions.latest(spark, f"{out}/monthly_cost", calls.monthly_schema())),
                rows_of(reports.monthly_cost(rated)))


def test_topups_resume(spark):
    root = sf_dir("sf0.01")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    topups = load_table(spark, root, "recharge_transactions")
    _land(topups, landing, "recharge_transactions", first=True)
    ledger_streams.start_recharges(spark, root, out, "2025-01-01T00:00:00Z", stream_root=landing)
    _land(topups, landing, "recharge_transactions", first=False)
    for _ in range(2):
        ledger_streams.start_recharges(spark, root, out, "2025-01-01T00:00:00Z", stream_root=landing)
    accounts = load_table(spark, root, "accounts")
    want, marked = ledger.apply_recharges(topups, accounts, "2025-01-01T00:00:00Z")
    got = versions.latest(spark, f"{out}/accounts", want.schema)
    assert_same(rows_of(got), rows_of(want))
    completed = spark.read.parquet(f"{out}/completed_topups")
    assert completed.count() == ledger.applicable_recharges(topups, accounts).count()
    assert completed.select("id").distinct().count() == completed.count()
