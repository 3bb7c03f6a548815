"""Call rating and traffic reports as Structured Streaming queries.

Call records stream in from the ``cdr`` landing folder; the lookup tables are
static and broadcast (each proven small), so every micro-batch is rated map-side
with the same plan as the batch job.  Rated rows go to an append-only Parquet sink
whose commit log makes each file land exactly once.  Running totals keep their
state in Spark's state store, keyed by destination or by month (a few thousand keys
at most), and every micro-batch publishes the complete report as a new table
version.  No watermark is set: a record billed weeks late still updates its own
month, and the state cannot grow beyond the number of destinations and months.

Every query checkpoints to a folder under the run directory; starting it again on
the same folders resumes where it stopped, without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.timeparts import utc_month, utc_year
from tallyspark.plans.telecom import rating, reports
from tallyspark.schemas import TELECOM_TABLES
from tallyspark.session import new_run_dir, write_table
from tallyspark.sources.tables import load_tables
from tallyspark.streaming import versions
from tallyspark.streaming.sources import read_stream

RATED_SCHEMA = (
    "cid bigint, dst_number_bill string, elapsed_time int, price decimal(12,6), cost decimal(23,6), "
    "bill_date timestamp, opername string, operator_id bigint"
)


def _static(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    t = load_tables(spark, root, [n for n in TELECOM_TABLES if n != "cdr"])
    t["leases"] = write_table(rating.dedup_leases(t["oper_ip"]), f"{out}/oper_ip")
    return t


def _run(query, available_now: bool) -> None:
    if available_now:
        query.awaitTermination()


def start_rated_calls(spark: SparkSession, root: str, out: str, stream_root: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream-rate calls into ``<out>/rated_calls`` (append).  Returns the started query."""
    t = _static(spark, root, out) if not _exists(spark, f"{out}/oper_ip") else _reload(spark, root, out)
    calls = read_stream(spark, stream_root or root, "cdr", max_files_per_trigger)
    rated = rating.rate_termination_calls(calls, t["leases"], t["site"], t["operators"], t["rates"], t["dest_code"])
    writer = rated.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{out}/_checkpoints/rated_calls"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start(f"{out}/rated_calls")
    _run(q, available_now)
    return q


def start_country_traffic(spark: SparkSession, root: str, out: str, stream_root: str | None = None,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep per-country billed seconds in ``<out>/country_traffic`` (one version per batch)."""
    t = _static(spark, root, out) if not _exists(spark, f"{out}/oper_ip") else _reload(spark, root, out)
    calls = read_stream(spark, stream_root or root, "cdr", max_files_per_trigger)
    legs = rating.termination_legs(calls, t["leases"], t["site"], t["rates"], t["dest_code"])
    per_dest = reports.dest_totals(legs)
    table = f"{out}/country_traffic"

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = reports.countries_from_dest_totals(batch, t["dest_code"], t["countries"]).select(
            "country_name", "country_code", "total"
        )
        versions.publish(report, table, batch_id)

    writer = per_dest.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", f"{out}/_checkpoints/country_traffic"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    _run(q, available_now)
    return q


def start_monthly_cost(spark: SparkSession, root: str, out: str, stream_root: str | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep cost per (year, month) of ``bill_date`` in ``<out>/monthly_cost`` (one version per batch)."""
    t = _static(spark, root, out) if not _exists(spark, f"{out}/oper_ip") else _reload(spark, root, out)
    calls = read_stream(spark, stream_root or root, "cdr", max_files_per_trigger)
    rated = rating.rate_termination_calls(calls, t["leases"], t["site"], t["operators"], t["rates"], t["dest_code"])
    per_month = rated.groupBy(
        utc_year(F.col("bill_date"), spark).alias("year"), utc_month(F.col("bill_date"), spark).alias("month")
    ).agg(F.sum("cost").alias("cost"))
    table = f"{out}/monthly_cost"

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(
            batch.select(
                F.col("year").cast("int").alias("year"),
                F.col("month").cast("int").alias("month"),
                F.col("cost").cast("decimal(38,6)").alias("cost"),
            ),
            table,
            batch_id,
        )

    writer = per_month.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", f"{out}/_checkpoints/monthly_cost"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    _run(q, available_now)
    return q


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def _reload(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Static tables for a resumed run: the deduplicated leases written by the first run."""
    t = load_tables(spark, root, [n for n in TELECOM_TABLES if n != "cdr"])
    t["leases"] = spark.read.parquet(f"{out}/oper_ip")
    return t


# --------------------------------------------------------------------------- jobs on (spark, root)


def stream_rate_termination_calls(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rate the whole ``cdr`` stream to completion; return the stored rated calls."""
    out = new_run_dir(spark, "stream_rate_termination_calls", out_root)
    start_rated_calls(spark, root, out)
    return spark.read.schema(RATED_SCHEMA).parquet(f"{out}/rated_calls")


def stream_country_traffic(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Consume the whole ``cdr`` stream; return the latest published country totals."""
    out = new_run_dir(spark, "stream_country_traffic", out_root)
    start_country_traffic(spark, root, out)
    return versions.latest(spark, f"{out}/country_traffic", reports_schema())


def stream_monthly_cost(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Consume the whole ``cdr`` stream; return the latest published monthly costs."""
    out = new_run_dir(spark, "stream_monthly_cost", out_root)
    start_monthly_cost(spark, root, out)
    return versions.latest(spark, f"{out}/monthly_cost", monthly_schema())


def reports_schema():
    """Schema of the published country totals."""
    from pyspark.sql.types import StructType

    return StructType.fromDDL("country_name string, country_code bigint, total bigint")


def monthly_schema():
    """Schema of the published monthly costs."""
    from pyspark.sql.types import StructType

    return StructType.fromDDL("year int, month int, cost decimal(38,6)")
