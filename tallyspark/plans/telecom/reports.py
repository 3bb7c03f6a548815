"""Reports over termination-rated calls: per country, per operator, per month.

All aggregations pre-aggregate map-side on a small key (destination, operator,
year-month) before any shuffle, so the shuffled volume is bounded by the number of
keys, not by the number of calls, and a hot gateway or operator adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timeparts import utc_month, utc_year
from tallyspark.operators.sizing import bounded_broadcast

MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _dest_weights(dest_code: DataFrame, per_code: bool) -> DataFrame:
    """``dest_id, country_code, w``: how many times a rated call of the destination counts.

    With ``per_code`` a call counts once per code row of its destination (repeats and
    NULL codes included); otherwise once.
    """
    if per_code:
        return dest_code.groupBy("dest_id", "country_code").agg(F.count(F.lit(1)).alias("w"))
    return dest_code.select("dest_id", "country_code").distinct().withColumn("w", F.lit(1).cast("bigint"))


def dest_totals(rated: DataFrame) -> DataFrame:
    """Per chosen destination: ``dest_id, _secs, _calls, _rows`` (billed seconds, calls
    with a number, rated rows).  The partial aggregate every country report starts from."""
    return rated.groupBy(F.col("tariff.dest_id").alias("dest_id")).agg(
        F.sum(F.col("elapsed_time").cast("bigint")).alias("_secs"),
        F.count("dst_number_bill").alias("_calls"),
        F.count(F.lit(1)).alias("_rows"),
    )


def countries_from_dest_totals(per_dest: DataFrame, dest_code: DataFrame, countries: DataFrame,
                               per_code: bool = True) -> DataFrame:
    """Spread destination totals over countries; every ``countries`` row appears."""
    per_country = (
        per_dest.join(bounded_broadcast(_dest_weights(dest_code, per_code)), "dest_id")
        .groupBy("country_code")
        .agg(
            F.sum(F.col("_secs") * F.col("w")).alias("_total"),
            F.sum(F.col("_calls") * F.col("w")).alias("_ncalls"),
            F.sum(F.col("_rows") * F.col("w")).alias("_nrows"),
        )
    )
    return countries.join(per_country, "country_code", "left").select(
        "country_name",
        "country_code",
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("_ncalls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce("_nrows", F.lit(0)).cast("bigint").alias("rows"),
    )


def country_totals(rated: DataFrame, dest_code: DataFrame, countries: DataFrame, per_code: bool = True,
                   zero_seconds: int | None = None) -> DataFrame:
    """Per country: ``total`` billed seconds, ``calls`` (non-NULL numbers) and ``rows``.

    ``rated`` are termination legs carrying struct ``tariff`` (see ``termination_legs``).
    Every ``countries`` row appears, with zeros when it has no traffic.  With
    ``zero_seconds`` only calls billed exactly that many seconds count.  Legs are first
    summed per destination (partial aggregation before a shuffle of one row per
    destination and task), then spread over countries.
    """
    if zero_seconds is not None:
        rated = rated.filter(F.col("elapsed_time") == F.lit(zero_seconds))
    return countries_from_dest_totals(dest_totals(rated), dest_code, countries, per_code)


def country_traffic_report(rated, dest_code, countries) -> DataFrame:
    """Billed seconds per country, a call counting once per code of its destination."""
    return country_totals(rated, dest_code, countries).select("country_name", "country_code", "total")


def country_traffic_unweighted(rated, dest_code, countries) -> DataFrame:
    """Billed seconds and calls per country, each rated call counted once."""
    return country_totals(rated, dest_code, countries, per_code=False).select(
        "country_name", "country_code", "total", F.col("rows").alias("calls")
    )


def country_call_count_report(rated, dest_code, countries) -> DataFrame:
    """Rated calls per country, once per code of the destination."""
    return country_totals(rated, dest_code, countries).select("country_name", "country_code", "calls")


def country_zero_call_report(rated, dest_code, countries, zero_seconds: int = 1) -> DataFrame:
    """'Zero' calls (billed exactly ``zero_seconds``) per country, once per code."""
    return country_totals(rated, dest_code, countries, zero_seconds=zero_seconds).select(
        "country_name", "country_code", "calls"
    )


# --------------------------------------------------------------------------- per operator


def top2_costs_per_operator(calls: DataFrame) -> DataFrame:
    """Calls at each operator's two highest distinct costs, ties kept; NULL cost ranks first.

    ``dense_rank() <= 2`` lets Spark insert a partial ``WindowGroupLimit`` before the
    shuffle: every map task forwards only its own top-two-cost rows per operator, so
    even an operator holding a third of all calls sends a handful of rows per task.
    """
    w = Window.partitionBy("operator_id").orderBy(F.col("cost").desc_nulls_first())
    ranked = calls.withColumn("rnk", F.dense_rank().over(w)).filter(F.col("rnk") <= 2)
    return ranked.select(
        F.col("rnk").cast("int").alias("rnk"),
        "cid",
        "bill_date",
        "opername",
        "operator_id",
        "cost",
        F.when(F.col("rnk") == 1, F.lit("max_cost")).otherwise(F.lit("second_max_cost")).alias("label"),
    )


def top2_costs_without_windows(calls: DataFrame) -> DataFrame:
    """The same calls found by maximum and second maximum per operator, without ranking.

    Two hash aggregates (partial before the shuffle) give ``M`` and ``S`` per operator;
    the calls are then matched against that two-rows-per-operator table with a
    bounded broadcast join.  NULL costs never match.
    """
    m = calls.groupBy(F.col("operator_id").alias("_op")).agg(F.max("cost").alias("_m"))
    below = calls.join(bounded_broadcast(m), F.col("operator_id") == F.col("_op")).filter(F.col("cost") < F.col("_m"))
    s = below.groupBy("_op").agg(F.max("cost").alias("_s"))
    targets = (
        m.select("_op", F.col("_m").alias("_target"), F.lit("max_cost").alias("label"))
        .unionByName(s.select("_op", F.col("_s").alias("_target"), F.lit("second_max_cost").alias("label")))
        .filter(F.col("_target").isNotNull())
        .withColumnRenamed("_op", "_top")
    )
    out = calls.join(
        bounded_broadcast(targets),
        (F.col("operator_id") == F.col("_top")) & (F.col("cost") == F.col("_target")),
    )
    return out.select("cost", "operator_id", "opername", "bill_date", "label")


# --------------------------------------------------------------------------- per month


def _month_sums(calls: DataFrame) -> DataFrame:
    """Exact cost per (year, month) of ``bill_date`` in UTC."""
    spark = calls.sparkSession
    return calls.groupBy(
        utc_year(F.col("bill_date"), spark).alias("year"), utc_month(F.col("bill_date"), spark).alias("month")
    ).agg(F.sum("cost").cast("decimal(38,6)").alias("cost"))


def monthly_cost_pivot(calls: DataFrame) -> DataFrame:
    """Year-by-month cost table: a row per year, columns January to December, NULL when empty.

    Aggregates by (year, month) first, then pivots the small result.
    """
    sums = _month_sums(calls)
    pivoted = sums.groupBy("year").pivot("month", list(range(1, 13))).agg(F.first("cost"))
    return pivoted.select(
        F.col("year").cast("int").alias("year"),
        *[F.col(str(i + 1)).cast("decimal(38,6)").alias(name) for i, name in enumerate(MONTHS)],
    )


def positional_cost_pivot(calls: DataFrame) -> DataFrame:
    """The year-by-month table filled left to right: a year's non-empty months, in month
    order, occupy the first columns whatever their month."""
    sums = _month_sums(calls)
    per_year = sums.groupBy("year").agg(F.sort_array(F.collect_list(F.struct("month", "cost"))).alias("_m"))
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        *[F.get(F.col("_m"), i)["cost"].cast("decimal(38,6)").alias(name) for i, name in enumerate(MONTHS)],
    )


def monthly_cost(calls: DataFrame) -> DataFrame:
    """Cost per (year, month) of ``bill_date``: ``year, month, cost``."""
    return _month_sums(calls).select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "cost"
    )


def operator_monthly_revenue(calls: DataFrame) -> DataFrame:
    """Termination revenue per operator and calendar month of ``bill_date`` (UTC).

    ``operator_id, opername, year, month, calls, seconds, cost``: rated rows, billed
    seconds and exact summed cost.  One hash aggregate, partial before the shuffle, so
    an operator carrying a third of all calls adds one row per task and month.
    """
    spark = calls.sparkSession
    return calls.groupBy(
        "operator_id", "opername",
        utc_year(F.col("bill_date"), spark).alias("year"), utc_month(F.col("bill_date"), spark).alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("elapsed_time").cast("bigint")).alias("seconds"),
        F.sum("cost").cast("decimal(38,6)").alias("cost"),
    ).select(
        "operator_id", "opername", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "calls", "seconds", "cost",
    )


def origination_country_report(origination: DataFrame, countries: DataFrame) -> DataFrame:
    """Origination-rated calls per country, each charged once.

    ``origination`` comes from ``rate_origination_calls(with_country=True)``, which repeats a call for every
    country that it matches.  Here a call under one lease counts only for its best tariff: longest code, then
    latest date, highest tariff id, lowest country.  Identical records of a call count once.  One row per
    ``countries`` row: ``country_name, country_code, calls``, ``total`` (billed seconds) and ``cost``; zeros when none.
    """
    best = F.max_by(
        F.struct("country_code", "call_cost"), F.struct("code_length", "rate_date", "rate_row_id", -F.col("country_code"))
    )
    call = ["cid", "src_ip", "dst_number_out", "setup_time", "elapsed_time", "lease_start_date", "lease_stop_date"]
    charged = origination.groupBy(*call).agg(best.alias("best")).select("elapsed_time", "best.*")
    per_country = charged.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("_calls"),
        F.sum(F.col("elapsed_time").cast("bigint")).alias("_total"),
        F.sum("call_cost").alias("_cost"),
    )
    return countries.join(per_country, "country_code", "left").select(
        "country_name",
        "country_code",
        F.coalesce("_calls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce("_total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("_cost", F.lit(0)).cast("decimal(38,6)").alias("cost"),
    )
