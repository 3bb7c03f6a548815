"""Calendar parts of an instant in UTC, whatever the session time zone.

``year()`` and ``month()`` of a timestamp follow ``spark.sql.session.timeZone``.
Shifting the instant by the session zone's offset first makes them read the UTC
calendar, so monthly reports do not depend on how a session is configured.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _in_utc(ts: Column, spark: SparkSession) -> Column:
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return ts if zone in ("UTC", "Z", "+00:00", "Etc/UTC", "GMT") else F.to_utc_timestamp(ts, zone)


def utc_year(ts: Column, spark: SparkSession) -> Column:
    """Calendar year of ``ts`` in UTC."""
    return F.year(_in_utc(ts, spark))


def utc_month(ts: Column, spark: SparkSession) -> Column:
    """Calendar month (1-12) of ``ts`` in UTC."""
    return F.month(_in_utc(ts, spark))
