"""Monthly reports read the UTC calendar whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from tallyspark.plans.telecom import reports


def test_month_of_bill_date_is_utc(spark):
    calls = spark.createDataFrame(
        [(datetime(2024, 1, 31, 23, 30, tzinfo=timezone.utc), Decimal("1.000000")),
         (datetime(2024, 2, 1, 0, 30, tzinfo=timezone.utc), Decimal("2.000000"))],
        "bill_date timestamp, cost decimal(23,6)",
    )
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {(r.year, r.month): r.cost for r in reports.monthly_cost(calls).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == {(2024, 1): Decimal("1"), (2024, 2): Decimal("2")}, zone
