"""Planning the network: where calls should go, how well they went, and whether the rating tables are sound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.intervals import overlapping, valid_at
from tallyspark.operators.prefix_join import longest_prefix_join, tariff_deck
from tallyspark.plans.telecom import rating
from tallyspark.session import cut_lineage

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def _known_sites(site: DataFrame, operators: DataFrame) -> DataFrame:
    return site.join(operators.select(F.col("id").alias("oper_id")), "oper_id", "left_semi")


def prices_in_every_plan(numbers: DataFrame, rates: DataFrame, dest_code: DataFrame) -> DataFrame:
    """``code, at, plan, price``: what each plan charges on termination for a number ``code`` at the instant ``at``.

    ``numbers`` holds distinct pairs of ``code`` and ``at``.  Each number is cut into its beginnings, which are joined with the tariffs by
    equality; the longest one that a plan has in force decides.
    """
    begins = numbers.withColumn("_k", F.explode(F.sequence(F.lit(1), F.least(F.length("code"), F.lit(rating.TERMINATION_MAX_CODE)))))
    begins = begins.select("code", "at", F.substring(F.col("code"), F.lit(1), F.col("_k")).alias("_prefix"))
    deck = tariff_deck(rates, dest_code).select(
        "plan", F.col("code").alias("_prefix"), "rate_date", "stop_date", F.struct("code_len", "rate_date", "rate_row_id", "price").alias("tariff"))
    found = begins.join(deck, "_prefix").filter(valid_at(F.col("rate_date"), F.col("stop_date"), F.col("at"), "open"))
    return found.groupBy("code", "at", "plan").agg(F.max("tariff")["price"].alias("price"))


def least_cost_routes(site: DataFrame, operators: DataFrame, rates: DataFrame, dest_code: DataFrame, at: str) -> DataFrame:
    """``code, priority, operator_id, site_id, price``: who can terminate each dialling code at instant ``at``, cheapest first.

    An operator offers the lowest price of its sites, whose termination plans price the code as a call to it would be priced.  Ties go to
    the lowest site and operator id.
    """
    codes = dest_code.filter(F.length("code") > 0).select("code", F.lit(at).cast("timestamp").alias("at")).distinct()
    offers = _known_sites(site, operators).groupBy(F.col("oper_id").alias("operator_id"), F.col("rate_t").alias("plan")).agg(F.min("id").alias("site_id"))
    best = prices_in_every_plan(codes, rates, dest_code).join(offers, "plan").groupBy("code", "operator_id").agg(F.min(F.struct("price", "site_id")).alias("o"))
    ranked = Window.partitionBy("code").orderBy("o.price", "operator_id")
    return best.select("code", F.row_number().over(ranked).alias("priority"), "operator_id", "o.site_id", "o.price")


def reroute_savings(cdr: DataFrame, leases: DataFrame, site: DataFrame, operators: DataFrame, rates: DataFrame, dest_code: DataFrame) -> DataFrame:
    """``operator_id, calls, seconds, cost, best_cost, saving``: termination cost against that of the cheapest plan for each call.

    All numbers that begin with the same longest dialling code cost the same, so rated calls are summed by operator, code and billing date
    first, and only these few sums are priced in every plan.
    """
    legs = rating.termination_legs(cdr, leases, site, rates, dest_code, operators).withColumn("_all", F.lit(0).cast("long"))
    coded = longest_prefix_join(legs, rating.code_deck(dest_code), "dst_number_bill", "_all", "bill_date", rating.TERMINATION_MAX_CODE,
                                "ignored", "inner", "known")
    sums = cut_lineage(coded.groupBy(F.col("t_operator_id").alias("operator_id"), F.col("known.code").alias("code"), F.col("bill_date").alias("at")).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("elapsed_time").alias("seconds"),
        F.sum(F.col("tariff.price") * F.col("elapsed_time")).cast("decimal(38,6)").alias("cost")))
    on_offer = rates.join(_known_sites(site, operators).select(F.col("rate_t").alias("rate_id")).distinct(), "rate_id", "left_semi")
    best = prices_in_every_plan(sums.select("code", "at").distinct(), on_offer, dest_code).groupBy("code", "at").agg(F.min("price").alias("best"))
    total = sums.join(best, ["code", "at"]).groupBy("operator_id").agg(
        F.sum("calls").alias("calls"), F.sum("seconds").alias("seconds"), F.sum("cost").cast("decimal(38,6)").alias("cost"),
        F.sum(F.col("best") * F.col("seconds").cast("decimal(19,0)")).cast("decimal(38,6)").alias("best_cost"))
    return total.select("*", (F.col("cost") - F.col("best_cost")).cast("decimal(38,6)").alias("saving"))


def route_quality_report(cdr: DataFrame, oper_ip: DataFrame, site: DataFrame, dest_code: DataFrame) -> DataFrame:
    """``operator_id, country_code, attempts, answered, answer_ratio, mean_seconds``: how well operators complete calls to countries.

    Each call counts once, by its final record: the one billed last, then the longest.  It counts for every operator that held its
    destination IP at billing time, and for every country of its longest dialling code (NULL without one).
    """
    last = F.max(F.struct("bill_date", "elapsed_time", "dst_ip", "dst_number_bill"))
    final = cdr.groupBy("cid").agg(last.alias("r")).select("cid", "r.*")
    sited = rating.resolve_call_site(final, oper_ip, site, keep=("elapsed_time", "dst_number_bill")).filter(F.col("operator_id").isNotNull())
    calls = sited.select("cid", "operator_id", "elapsed_time", "dst_number_bill").distinct()
    answered = F.col("elapsed_time") > 0
    sums = rating.with_longest_code(calls, dest_code, keep=("operator_id", "elapsed_time")).groupBy("operator_id", "longest_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(answered).alias("answered"), F.sum(F.when(answered, F.col("elapsed_time"))).alias("seconds"))
    countries = dest_code.select(F.col("code").alias("longest_code"), "country_code").distinct()
    total = sums.join(countries, "longest_code", "left").groupBy("operator_id", "country_code").agg(*(F.sum(c).alias(c) for c in ("attempts", "answered", "seconds")))
    return total.select("operator_id", "country_code", "attempts", "answered", (F.col("answered") / F.col("attempts")).alias("answer_ratio"),
                        F.try_divide("seconds", "answered").alias("mean_seconds"))


def gateway_peak_load(cdr: DataFrame) -> DataFrame:
    """``ip, day, calls, peak, peak_at``: the most calls that each gateway carried at once on each UTC day.

    A call holds a line at both its gateways from setup until just before it is disconnected; records sent again hold none of their own.
    Lines taken and given back are summed by hour, so that a busy gateway is divided, and each hour starts from the lines still held.
    """
    ends = F.array(*(F.struct(F.lit(end).alias("end"), F.col(f"{end}_ip").alias("ip")) for end in ("src", "dst")))
    uses = cdr.filter(F.col("disconnect_time") > F.col("setup_time")).select("cid", "setup_time", "disconnect_time", F.inline(ends))
    uses = uses.filter(F.col("ip").isNotNull()).distinct()
    changes = F.array(
        F.struct(F.unix_micros("setup_time").alias("at"), F.lit(1).alias("lines"), F.lit(1).alias("begun")),
        F.struct(F.unix_micros("disconnect_time").alias("at"), F.lit(-1).alias("lines"), F.lit(0).alias("begun")))
    hour = F.floor(F.col("at") / F.lit(HOUR_MICROS))
    changes = uses.select("ip", F.inline(changes)).groupBy("ip", hour.alias("hour"), "at").agg(F.sum("lines").alias("lines"), F.sum("begun").alias("begun"))
    earlier = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    held = changes.groupBy("ip", "hour").agg(F.sum("lines").alias("_net")).select("ip", "hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("held"))
    so_far = Window.partitionBy("ip", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    busy = changes.withColumn("busy", F.sum("lines").over(so_far)).filter(F.col("begun") > 0).join(held, ["ip", "hour"])
    # The greatest number first, then the earliest instant.
    top = F.max(F.struct((F.col("busy") + F.col("held")).alias("peak"), (-F.col("at")).alias("before")))
    days = busy.groupBy("ip", F.floor(F.col("at") / F.lit(DAY_MICROS)).cast("int").alias("day")).agg(F.sum("begun").alias("calls"), top.alias("top"))
    return days.select("ip", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"), "calls", "top.peak",
                       F.timestamp_micros(-F.col("top.before")).alias("peak_at"))


def rating_data_report(oper_ip: DataFrame, site: DataFrame, operators: DataFrame, rates: DataFrame, dest_code: DataFrame,
                       countries: DataFrame) -> DataFrame:
    """``check_name, table_name, id``: rows of the rating tables that lose, double or misprice calls, each fault once.

    Leases: ``duplicate_lease`` (removed before rating), ``lease_overlap`` (a call would be rated twice), ``unknown_site``.  Sites:
    ``unknown_operator``, ``no_plan``.  Tariffs: ``no_code``, ``never_in_force``, ``tariff_overlap``.  Destinations:
    ``shared_code`` (a code of several countries), ``unknown_country``.
    """
    def without(df: DataFrame, column: str, holders: DataFrame, holder: str) -> DataFrame:
        return df.join(holders.select(F.col(holder).alias("_held")).distinct(), F.col(column) == F.col("_held"), "left_anti")

    leases = rating.dedup_leases(oper_ip)
    codes = dest_code.filter(F.length("code") > 0)
    shared = codes.groupBy("code").agg(F.min("country_code").alias("_low"), F.max("country_code").alias("_high")).filter("_low < _high")
    faults = [
        ("duplicate_lease", "oper_ip", rating.removed_leases(oper_ip, leases)),
        ("lease_overlap", "oper_ip", overlapping(leases, ["ip_op"], "start_date", "stop_date", "id")),
        ("unknown_site", "oper_ip", without(oper_ip, "op_id", site, "id")),
        ("unknown_operator", "site", without(site, "oper_id", operators, "id")),
        ("no_plan", "site", without(site, "rate_o", rates, "rate_id").unionByName(without(site, "rate_t", rates, "rate_id"))),
        ("no_code", "rates", without(rates, "code_id", codes, "dest_id")),
        ("never_in_force", "rates", rates.filter(F.col("stop_date").isNull() | (F.col("stop_date") <= F.col("rate_date")))),
        ("tariff_overlap", "rates", overlapping(rates, ["rate_id", "code_id"], "rate_date", "stop_date", "id")),
        ("shared_code", "dest_code", codes.join(shared, "code", "left_semi").select(F.col("dest_id").alias("id"))),
        ("unknown_country", "dest_code", without(dest_code, "country_code", countries, "country_code").select(F.col("dest_id").alias("id"))),
    ]
    rows = [df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "id") for check, table, df in faults]
    return reduce(DataFrame.unionByName, rows).distinct()
