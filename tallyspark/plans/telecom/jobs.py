"""Runnable telecom jobs: each takes a session and the folder holding the source tables.

Jobs that publish tables write them into a fresh run folder (``out_root`` or the
session's checkpoint folder) and return a scan of what they wrote, so later steps
read the stored result instead of recomputing the lineage.  Inputs are never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.prefix_join import longest_prefix_join as _lpj
from tallyspark.operators.prefix_join import tariff_deck
from tallyspark.operators.sizing import bounded_broadcast
from tallyspark.plans.telecom import operators as ops
from tallyspark.plans.telecom import leakage, network, rating, reports
from tallyspark.schemas import TELECOM_TABLES
from tallyspark.session import new_run_dir, write_table
from tallyspark.sources.tables import load_tables

DEFAULT_OPERATOR = 109
DEFAULT_SNAPSHOT_AT = "2024-01-15T00:00:00Z"


def _tables(spark: SparkSession, root: str, names=TELECOM_TABLES) -> dict[str, DataFrame]:
    return load_tables(spark, root, names)


def _termination_inputs(spark, root):
    t = _tables(spark, root)
    return t, rating.dedup_leases(t["oper_ip"])


# --------------------------------------------------------------------------- leases and rating


def dedup_leases(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the deduplicated lease table and the removed rows; return the new lease table."""
    t = _tables(spark, root, ["oper_ip"])
    out = new_run_dir(spark, "dedup_leases", out_root)
    kept = write_table(rating.dedup_leases(t["oper_ip"]), f"{out}/oper_ip")
    write_table(rating.removed_leases(t["oper_ip"], kept), f"{out}/removed_leases")
    return kept


def rate_termination_calls(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Deduplicate leases, rate every call on termination, write both; return the rated calls."""
    t = _tables(spark, root)
    out = new_run_dir(spark, "rate_termination_calls", out_root)
    leases = write_table(rating.dedup_leases(t["oper_ip"]), f"{out}/oper_ip")
    rated = rating.rate_termination_calls(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"])
    return write_table(rated, f"{out}/rated_calls")


def rate_origination_calls(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rate calls on origination (all maximal codes per call and country); write the result."""
    t = _tables(spark, root)
    out = new_run_dir(spark, "rate_origination_calls", out_root)
    leases = write_table(rating.dedup_leases(t["oper_ip"]), f"{out}/oper_ip")
    rated = rating.rate_origination_calls(t["cdr"], leases, t["site"], t["rates"], t["dest_code"])
    return write_table(rated, f"{out}/origination_calls")


def origination_country_report(spark: SparkSession, root: str) -> DataFrame:
    """Origination-rated calls, billed seconds and cost per country of the matched code."""
    t, leases = _termination_inputs(spark, root)
    rated = rating.rate_origination_calls(t["cdr"], leases, t["site"], t["rates"], t["dest_code"], with_country=True)
    return reports.origination_country_report(rated, t["countries"])


def rate_both_legs(spark: SparkSession, root: str) -> DataFrame:
    """Calls rated on both legs (termination and origination)."""
    t, leases = _termination_inputs(spark, root)
    return rating.rate_both_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"])


def termination_price_per_call(spark: SparkSession, root: str) -> DataFrame:
    """Termination unit price of every call row, NULL when none applies."""
    t = _tables(spark, root)
    return rating.termination_price_per_call(t["cdr"], t["oper_ip"], t["site"], t["rates"], t["dest_code"])


def with_longest_code(spark: SparkSession, root: str) -> DataFrame:
    """Longest code of the deck that begins each billing number."""
    t = _tables(spark, root, ["cdr", "dest_code"])
    return rating.with_longest_code(t["cdr"], t["dest_code"])


def with_plan_price(spark: SparkSession, root: str, plan: int = 1) -> DataFrame:
    """Unit price of every call row in one plan at its billing date."""
    t = _tables(spark, root, ["cdr", "rates", "dest_code"])
    return rating.with_plan_price(t["cdr"], t["rates"], t["dest_code"], plan)


def resolve_call_site(spark: SparkSession, root: str, bounds: str = "half_open") -> DataFrame:
    """Leases, sites and operators of each call's destination IP."""
    t = _tables(spark, root, ["cdr", "oper_ip", "site"])
    return rating.resolve_call_site(t["cdr"], t["oper_ip"], t["site"], bounds)


def tariff_snapshot(spark: SparkSession, root: str, at: str = DEFAULT_SNAPSHOT_AT, bounds: str = "closed") -> DataFrame:
    """Tariff rows and codes in force at one instant."""
    t = _tables(spark, root, ["rates", "dest_code"])
    return rating.tariff_snapshot(t["rates"], t["dest_code"], at, bounds)


def longest_prefix_match(
    spark: SparkSession,
    root: str,
    number_col: str = "dst_number_out",
    plan: int = 1,
    ts_col: str = "setup_time",
    max_len: int = 8,
    bounds: str = "half_open",
    how: str = "left",
) -> DataFrame:
    """The generic join on the call table: every call against one plan's tariffs.

    Returns ``cid, number, plan, ts, code, dest_id, rate_row_id, price``.
    """
    t = _tables(spark, root, ["cdr", "rates", "dest_code"])
    rows = t["cdr"].select(
        "cid", F.col(number_col).alias("number"), F.lit(plan).cast("bigint").alias("plan"), F.col(ts_col).alias("ts")
    )
    j = _lpj(rows, tariff_deck(t["rates"], t["dest_code"]), "number", "plan", "ts", max_len, bounds, how)
    return j.select(
        "cid", "number", "plan", "ts",
        F.col("tariff.code").alias("code"),
        F.col("tariff.dest_id").alias("dest_id"),
        F.col("tariff.rate_row_id").alias("rate_row_id"),
        F.col("tariff.price").alias("price"),
    )


# --------------------------------------------------------------------------- reports


def _legs(spark, root):
    t, leases = _termination_inputs(spark, root)
    return t, rating.termination_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"])


def country_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Billed seconds per country, once per code of the destination."""
    t, legs = _legs(spark, root)
    return reports.country_traffic_report(legs, t["dest_code"], t["countries"])


def country_traffic_unweighted(spark: SparkSession, root: str) -> DataFrame:
    """Billed seconds and calls per country, each rated call once."""
    t, legs = _legs(spark, root)
    return reports.country_traffic_unweighted(legs, t["dest_code"], t["countries"])


def country_call_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Rated calls per country, once per code of the destination."""
    t, legs = _legs(spark, root)
    return reports.country_call_count_report(legs, t["dest_code"], t["countries"])


def country_zero_call_report(spark: SparkSession, root: str, zero_seconds: int = 1) -> DataFrame:
    """Calls billed exactly ``zero_seconds`` per country."""
    t, legs = _legs(spark, root)
    return reports.country_zero_call_report(legs, t["dest_code"], t["countries"], zero_seconds)


def _rated(spark, root):
    t, leases = _termination_inputs(spark, root)
    return rating.rate_termination_calls(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"])


def top2_costs_per_operator(spark: SparkSession, root: str) -> DataFrame:
    """Calls at each operator's two highest distinct costs, ranked."""
    return reports.top2_costs_per_operator(_rated(spark, root))


def top2_costs_without_windows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Maximum and second maximum per operator.  The rated calls are read three times
    (two aggregates and the final match), so they are stored once first instead of
    being rated three times."""
    out = new_run_dir(spark, "top2_costs_without_windows", out_root)
    return reports.top2_costs_without_windows(write_table(_rated(spark, root), f"{out}/rated_calls"))


def operator_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Termination calls, seconds and cost per operator and calendar month."""
    return reports.operator_monthly_revenue(_rated(spark, root))


def monthly_cost_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Termination cost by year and calendar month."""
    return reports.monthly_cost_pivot(_rated(spark, root))


def positional_cost_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Termination cost by year, non-empty months packed from the left."""
    return reports.positional_cost_pivot(_rated(spark, root))


def operator_call_view(spark: SparkSession, root: str, operator_id: int = DEFAULT_OPERATOR,
                       own_only: bool = False) -> DataFrame:
    """The operator's masked view of doubly-rated calls, also registered as a temp view
    ``operator_<id>_calls`` (``operator_<id>_own_calls`` with ``own_only``, where only
    calls through the operator's IPs are rated)."""
    t, leases = _termination_inputs(spark, root)
    own = rating.own_ips(leases, t["site"], operator_id)
    calls = rating.calls_through(t["cdr"], own) if own_only else t["cdr"]
    both = rating.rate_both_legs(calls, leases, t["site"], t["rates"], t["dest_code"])
    view = rating.operator_call_view(both, own, own_only)
    view.createOrReplaceTempView(f"operator_{operator_id}_{'own_calls' if own_only else 'calls'}")
    return view


def operator_own_calls(spark: SparkSession, root: str, operator_id: int = DEFAULT_OPERATOR) -> DataFrame:
    """``operator_call_view`` keeping only calls through the operator's IPs."""
    return operator_call_view(spark, root, operator_id, own_only=True)


def publish_operator_views(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every operator's own calls, masked for it, from one rating of all calls.

    The table has one folder per operator, so each can read its rows without the others'.
    Rows are dealt by operator and call id, which keeps files few and divides a large operator's rows.
    """
    t, leases = _termination_inputs(spark, root)
    out = new_run_dir(spark, "publish_operator_views", out_root)
    both = write_table(rating.rate_both_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"]), f"{out}/both_legs")
    views = rating.operators_own_calls(both, leases, t["site"], t["operators"])
    stored = write_table(views.repartitionByRange("operator_id", "cid"), f"{out}/operator_calls", ["operator_id"])
    return stored.select(views.columns)


def operator_traffic_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Calls between every pair of operators with the cost of both legs, for settling accounts between them."""
    t, leases = _termination_inputs(spark, root)
    both = rating.rate_both_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"], with_operators=True)
    return rating.operator_traffic_matrix(both)


def operator_ips(spark: SparkSession, root: str, operator_id: int = DEFAULT_OPERATOR) -> DataFrame:
    """IP of every deduplicated lease of one operator's sites."""
    t, leases = _termination_inputs(spark, root)
    return rating.operator_ips(leases, t["site"], t["operators"], operator_id)


def operator_listing(spark: SparkSession, root: str) -> DataFrame:
    """Operators numbered per first letter, with counts and neighbours."""
    return ops.operator_listing(_tables(spark, root, ["operators"])["operators"])


def operator_groups(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Operators split by descending id into ``n`` near-equal groups."""
    return ops.operator_groups(_tables(spark, root, ["operators"])["operators"], n)


# --------------------------------------------------------------------------- the billing run


def _stored_legs(t: dict[str, DataFrame], leases: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """All termination legs and the rated calls among them, each stored once.

    The country reports count every leg.  Rated calls name their operator, so legs of a site whose
    operator is unknown are not among them.
    """
    legs = rating.termination_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"])
    legs = write_table(
        legs.select(
            "cid", "dst_number_bill", "elapsed_time", "bill_date",
            F.col("tariff.price").alias("price"),
            (F.col("tariff.price") * F.col("elapsed_time")).alias("cost"),
            F.col("t_operator_id").alias("operator_id"),
            F.struct(F.col("tariff.dest_id").alias("dest_id")).alias("tariff"),
        ),
        f"{out}/rated_legs",
    )
    names = t["operators"].select(F.col("id").alias("operator_id"), "opername")
    rated = legs.join(bounded_broadcast(names), "operator_id").select(
        "cid", "dst_number_bill", "elapsed_time", "price", "cost", "bill_date", "opername", "operator_id"
    )
    return legs, write_table(rated, f"{out}/rated_calls")


def termination_billing_run(spark: SparkSession, root: str, out_root: str | None = None,
                            zero_seconds: int = 1) -> DataFrame:
    """The periodic billing job.

    Deduplicates leases, rates every call on termination **once** into a stored table,
    then computes every report from stored tables: the three country reports, the
    per-operator top-2 costs and the year-by-month pivot.  The reports read the stored
    rated legs, so the rating plan runs once however many reports follow.  Returns the
    rated calls.
    """
    t = _tables(spark, root)
    out = new_run_dir(spark, "termination_billing_run", out_root)
    leases = write_table(rating.dedup_leases(t["oper_ip"]), f"{out}/oper_ip")
    legs, rated = _stored_legs(t, leases, out)
    dc, co = t["dest_code"], t["countries"]
    write_table(reports.country_traffic_report(legs, dc, co), f"{out}/country_traffic")
    write_table(reports.country_call_count_report(legs, dc, co), f"{out}/country_call_count")
    write_table(reports.country_zero_call_report(legs, dc, co, zero_seconds), f"{out}/country_zero_calls")
    write_table(reports.top2_costs_per_operator(rated), f"{out}/top2_costs_per_operator")
    write_table(reports.monthly_cost_pivot(rated), f"{out}/monthly_cost_pivot")
    return rated


def unrated_calls(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and return every call record that termination rating drops, with the reason."""
    t, leases = _termination_inputs(spark, root)
    out = new_run_dir(spark, "unrated_calls", out_root)
    found = leakage.unrated_calls(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"], out)
    return write_table(found, f"{out}/unrated_calls")


def resent_call_credits(spark: SparkSession, root: str) -> DataFrame:
    """What each operator was charged too much because switches resend call records."""
    t, leases = _termination_inputs(spark, root)
    return leakage.resent_call_credits(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"])


# --------------------------------------------------------------------------- network planning


def least_cost_routes(spark: SparkSession, root: str, at: str = DEFAULT_SNAPSHOT_AT, out_root: str | None = None) -> DataFrame:
    """Write and return the routing table: for each dialling code, the operators that can terminate it at ``at``, cheapest first."""
    t = _tables(spark, root, ["site", "operators", "rates", "dest_code"])
    routes = network.least_cost_routes(t["site"], t["operators"], t["rates"], t["dest_code"], at)
    return write_table(routes, f"{new_run_dir(spark, 'least_cost_routes', out_root)}/routes")


def reroute_savings(spark: SparkSession, root: str) -> DataFrame:
    """What each operator's termination traffic would have cost less if every call had gone by the cheapest plan on offer."""
    t, leases = _termination_inputs(spark, root)
    return network.reroute_savings(t["cdr"], leases, t["site"], t["operators"], t["rates"], t["dest_code"])


def route_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, answered calls and their mean length for each operator and country."""
    t = _tables(spark, root, ["cdr", "oper_ip", "site", "dest_code"])
    return network.route_quality_report(t["cdr"], t["oper_ip"], t["site"], t["dest_code"])


def gateway_peak_load(spark: SparkSession, root: str) -> DataFrame:
    """The most calls that each gateway carried at once on each day."""
    return network.gateway_peak_load(_tables(spark, root, ["cdr"])["cdr"])


def rating_data_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and return the faults of the rating tables, to be mended before a billing run."""
    t = _tables(spark, root, ["oper_ip", "site", "operators", "rates", "dest_code", "countries"])
    return write_table(network.rating_data_report(**t), f"{new_run_dir(spark, 'rating_data_report', out_root)}/faults")


# --------------------------------------------------------------------------- SQL access


def register_report_views(spark: SparkSession, root: str, operator_id: int = DEFAULT_OPERATOR,
                          out_root: str | None = None) -> DataFrame:
    """Register the rated calls, the three country reports and the operator view as SQL views.

    Views: ``rated_calls``, ``country_traffic``, ``country_call_count``,
    ``country_zero_calls``, ``operator_<id>_calls``.  The termination legs and the
    doubly-rated calls are stored once, so every view reads stored tables however often
    it is queried.  Returns, through SQL over those views, one row per view with its
    row count.
    """
    t, leases = _termination_inputs(spark, root)
    out = new_run_dir(spark, "register_report_views", out_root)
    legs, rated = _stored_legs(t, leases, out)
    rated.createOrReplaceTempView("rated_calls")
    reports.country_traffic_report(legs, t["dest_code"], t["countries"]).createOrReplaceTempView("country_traffic")
    reports.country_call_count_report(legs, t["dest_code"], t["countries"]).createOrReplaceTempView("country_call_count")
    reports.country_zero_call_report(legs, t["dest_code"], t["countries"]).createOrReplaceTempView("country_zero_calls")
    both = write_table(rating.rate_both_legs(t["cdr"], leases, t["site"], t["rates"], t["dest_code"]),
                       f"{out}/both_legs")
    view = f"operator_{operator_id}_calls"
    rating.operator_call_view(both, rating.own_ips(leases, t["site"], operator_id)).createOrReplaceTempView(view)
    names = ["rated_calls", "country_traffic", "country_call_count", "country_zero_calls", view]
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names)
    )
