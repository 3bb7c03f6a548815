"""Call rating: leases, sites, plans and the longest dialled prefix.

Three rating variants exist and disagree on purpose:

========================  =====================  ====================  ======================
                          termination (reports)  origination           per-call price
========================  =====================  ====================  ======================
leases                    deduplicated           deduplicated          as given, one lease
lease validity            not checked            closed on setup_time  half-open on bill_date
tariff validity           open on bill_date      closed on setup_time  closed on bill_date
longest code              up to 6 characters     any length            up to 12 characters
ties                      one tariff per lease   all kept              one
no match                  row dropped            row dropped           NULL
========================  =====================  ====================  ======================

Every plan here streams the call table once through broadcast hash joins against
the small lookup tables (each proven small before it is broadcast); the call
table itself is never shuffled except where a result is defined per call id
(origination).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.intervals import intervals_at, valid_at
from tallyspark.operators.prefix_join import (
    VERSION_FIELDS,
    keyed_deck,
    longest_prefix_join,
    prefix_matches,
    tariff_deck,
)
from tallyspark.operators.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast, fits

TERMINATION_MAX_CODE = 6
PRICE_MAX_CODE = 12


# --------------------------------------------------------------------------- leases


def dedup_leases(oper_ip: DataFrame) -> DataFrame:
    """Keep, per ``(ip_op, start_date, stop_date)`` (NULLs equal), the lease with the highest id.

    ``op_id`` is not part of the key, so the surviving row decides the site.  A hash
    aggregate with map-side partial aggregation; idempotent.
    """
    return oper_ip.groupBy("ip_op", "start_date", "stop_date").agg(
        F.max("id").alias("id"), F.max_by("op_id", "id").alias("op_id")
    ).select("id", "ip_op", "op_id", "start_date", "stop_date")


def removed_leases(oper_ip: DataFrame, kept: DataFrame) -> DataFrame:
    """Lease rows that deduplication removes."""
    return oper_ip.join(kept.select("id"), "id", "left_anti")


def _lease_plans(leases: DataFrame, site: DataFrame, plan_col: str, operators: DataFrame | None,
                 prefix: str) -> DataFrame:
    """Small side table ``ip -> (lease, site, plan[, operator])``; inner joins throughout."""
    s = site.select(
        F.col("id").alias("_site_id"), F.col("oper_id").alias("_oper_id"), F.col(plan_col).alias("_plan")
    )
    out = leases.select(
        F.col("ip_op").alias(f"{prefix}ip"),
        F.col("id").alias(f"{prefix}lease_id"),
        F.col("op_id").alias("_op_id"),
        F.col("start_date").alias(f"{prefix}start"),
        F.col("stop_date").alias(f"{prefix}stop"),
    ).join(s, F.col("_op_id") == F.col("_site_id"))
    cols = [f"{prefix}ip", f"{prefix}lease_id", f"{prefix}start", f"{prefix}stop",
            F.col("_plan").alias(f"{prefix}plan"), F.col("_oper_id").alias(f"{prefix}operator_id")]
    if operators is not None:
        ops = operators.select(F.col("id").alias("_opr_id"), F.col("opername").alias(f"{prefix}opername"))
        out = out.join(ops, F.col("_oper_id") == F.col("_opr_id"))
        cols.append(f"{prefix}opername")
    return out.select(*cols)


# --------------------------------------------------------------------------- termination


def termination_legs(
    cdr: DataFrame,
    leases: DataFrame,
    site: DataFrame,
    rates: DataFrame,
    dest_code: DataFrame,
    operators: DataFrame | None = None,
    max_len: int = TERMINATION_MAX_CODE,
    strategy: str = "auto",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rated termination rows with the chosen tariff as struct ``tariff`` and the ``keep`` columns of ``cdr``.

    One row per (call row, lease of ``dst_ip``) that finds a tariff: lease dates are
    not checked, so an IP leased over two periods rates its calls twice.  The tariff
    must be in force strictly inside its period at ``bill_date``.
    """
    legs = bounded_broadcast(_lease_plans(leases, site, "rate_t", operators, "t_"))
    calls = cdr.select("cid", "dst_ip", "dst_number_bill", "elapsed_time", "bill_date", *keep)
    j = calls.join(legs, F.col("dst_ip") == F.col("t_ip"))
    deck = tariff_deck(rates, dest_code)
    return longest_prefix_join(
        j, deck, "dst_number_bill", "t_plan", "bill_date", max_len, "open", "inner", "tariff", strategy
    )


def rate_termination_calls(cdr, leases, site, operators, rates, dest_code, strategy: str = "auto") -> DataFrame:
    """Termination-rated calls: ``cid, dst_number_bill, elapsed_time, price, cost, bill_date,
    opername, operator_id``; ``cost = price * elapsed_time`` exactly (decimal(23,6)).

    ``leases`` are the deduplicated leases (see ``dedup_leases``).
    """
    rated = termination_legs(cdr, leases, site, rates, dest_code, operators, strategy=strategy)
    return rated.select(
        "cid",
        "dst_number_bill",
        "elapsed_time",
        F.col("tariff.price").alias("price"),
        (F.col("tariff.price") * F.col("elapsed_time")).alias("cost"),
        "bill_date",
        F.col("t_opername").alias("opername"),
        F.col("t_operator_id").alias("operator_id"),
    )


# --------------------------------------------------------------------------- both legs


def rate_both_legs(cdr, leases, site, rates, dest_code, strategy: str = "auto", with_operators: bool = False) -> DataFrame:
    """Rate each call on both legs; a call needs both rated.

    Destination leg: ``dst_ip``, the site's ``rate_t``, ``dst_number_bill``.  Source leg:
    ``src_ip``, ``rate_o``, ``src_number_bill``.  One row per (call row, destination
    lease, source lease).  Both legs are four broadcast lookups chained in one stage.

    ``with_operators`` adds ``source_operator_id`` and ``destination_operator_id``, the owners of the leases' sites.
    """
    dst = bounded_broadcast(_lease_plans(leases, site, "rate_t", None, "d_"))
    src = bounded_broadcast(_lease_plans(leases, site, "rate_o", None, "s_"))
    deck = tariff_deck(rates, dest_code)
    calls = cdr.select("cid", "dst_ip", "src_ip", "dst_number_bill", "src_number_bill", "elapsed_time", "bill_date")
    j = calls.join(dst, F.col("dst_ip") == F.col("d_ip"))
    j = longest_prefix_join(j, deck, "dst_number_bill", "d_plan", "bill_date", TERMINATION_MAX_CODE,
                            "open", "inner", "t_dst", strategy)
    j = j.join(src, F.col("src_ip") == F.col("s_ip"))
    j = longest_prefix_join(j, deck, "src_number_bill", "s_plan", "bill_date", TERMINATION_MAX_CODE,
                            "open", "inner", "t_src", strategy)
    return j.select(
        "cid",
        "dst_number_bill",
        "dst_ip",
        "src_ip",
        "elapsed_time",
        F.col("t_dst.price").alias("price_dst"),
        F.col("t_src.price").alias("price_src"),
        (F.col("t_dst.price") * F.col("elapsed_time")).alias("cost_dst"),
        (F.col("t_src.price") * F.col("elapsed_time")).alias("cost_src"),
        *([F.col("s_operator_id").alias("source_operator_id"), F.col("d_operator_id").alias("destination_operator_id")]
          if with_operators else []),
    )


def calls_through(cdr: DataFrame, own: DataFrame) -> DataFrame:
    """The call rows with at least one leg through an IP of ``own``, which holds each IP once."""
    ips = bounded_broadcast(own)
    d, s = (ips.select(F.col("ip_op").alias(name)) for name in ("_own_dst", "_own_src"))
    flagged = cdr.join(d, F.col("dst_ip") == F.col("_own_dst"), "left").join(s, F.col("src_ip") == F.col("_own_src"), "left")
    return flagged.filter(F.col("_own_dst").isNotNull() | F.col("_own_src").isNotNull()).select(cdr.columns)


def operators_own_calls(both_legs: DataFrame, leases: DataFrame, site: DataFrame, operators: DataFrame) -> DataFrame:
    """``operator_call_view(..., own_only=True)`` of every operator at once, with ``operator_id`` in front.

    A row goes first to the owners of its destination IP, then to those owners of its source IP
    who do not own the destination IP, so each operator gets it once.
    """
    sites = site.join(operators.select(F.col("id").alias("oper_id")).distinct(), "oper_id", "left_semi")
    own = leases.join(sites.select(F.col("id").alias("op_id"), F.col("oper_id").alias("operator_id")), "op_id")
    own = bounded_broadcast(own.filter(F.col("ip_op").isNotNull()).select("operator_id", "ip_op").distinct())
    d = own.withColumnRenamed("ip_op", "dst_ip")
    s = own.withColumnRenamed("ip_op", "src_ip")
    rows = both_legs.join(d, "dst_ip").join(s.withColumn("_src", F.lit(True)), ["operator_id", "src_ip"], "left").withColumn("_dst", F.lit(True))
    rows = rows.unionByName(
        both_legs.join(s, "src_ip").join(d, ["operator_id", "dst_ip"], "left_anti")
        .withColumns({"_src": F.lit(True), "_dst": F.lit(False)})
    )
    masked = [F.when(F.col(f"_{end}"), F.col(c)).alias(c)
              for c, end in (("dst_ip", "dst"), ("src_ip", "src"), ("price_dst", "dst"), ("price_src", "src"), ("cost_dst", "dst"), ("cost_src", "src"))]
    return rows.select("operator_id", "cid", "dst_number_bill", *masked[:2], "elapsed_time", *masked[2:])


def operator_traffic_matrix(both_legs: DataFrame) -> DataFrame:
    """Calls, seconds and cost of both legs per pair of source and destination operator.

    ``both_legs`` comes from ``rate_both_legs(..., with_operators=True)``.
    """
    sums = both_legs.groupBy("source_operator_id", "destination_operator_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("elapsed_time").alias("seconds"),
        *(F.sum(F.col(c).cast("decimal(28,6)")).alias(c) for c in ("cost_src", "cost_dst")),
    )
    return sums.withColumn("difference", (F.col("cost_src") - F.col("cost_dst")).cast("decimal(38,6)"))


def own_ips(leases: DataFrame, site: DataFrame, operator_id: int) -> DataFrame:
    """Distinct IPs of deduplicated leases whose site belongs to ``operator_id``."""
    s = site.filter(F.col("oper_id") == F.lit(operator_id)).select(F.col("id").alias("_sid"))
    return leases.join(s, F.col("op_id") == F.col("_sid")).select("ip_op").distinct()


def operator_call_view(both_legs: DataFrame, own: DataFrame, own_only: bool = False) -> DataFrame:
    """Mask the legs that do not pass through the operator's own IPs.

    Rows are **not** filtered by default: other carriers' numbers and durations stay
    visible, only IPs, prices and costs of foreign legs are NULL.  ``own_only=True``
    keeps only rows with at least one own leg.  The own-IP set is joined twice as a
    flag (broadcast, bounded), never as a filter.
    """
    ips = bounded_broadcast(own)
    d = ips.select(F.col("ip_op").alias("_own_dst"))
    s = ips.select(F.col("ip_op").alias("_own_src"))
    j = both_legs.join(d, F.col("dst_ip") == F.col("_own_dst"), "left").join(
        s, F.col("src_ip") == F.col("_own_src"), "left"
    )
    dst_own = F.col("_own_dst").isNotNull()
    src_own = F.col("_own_src").isNotNull()
    if own_only:
        j = j.filter(dst_own | src_own)

    def mask(flag, c):
        return F.when(flag, F.col(c))

    return j.select(
        "cid",
        "dst_number_bill",
        mask(dst_own, "dst_ip").alias("dst_ip"),
        mask(src_own, "src_ip").alias("src_ip"),
        "elapsed_time",
        mask(dst_own, "price_dst").alias("price_dst"),
        mask(src_own, "price_src").alias("price_src"),
        mask(dst_own, "cost_dst").alias("cost_dst"),
        mask(src_own, "cost_src").alias("cost_src"),
    )


def operator_ips(leases: DataFrame, site: DataFrame, operators: DataFrame, operator_id: int) -> DataFrame:
    """IP of every deduplicated lease of the operator's sites; one row per lease."""
    s = site.filter(F.col("oper_id") == F.lit(operator_id)).select(
        F.col("id").alias("_sid"), F.col("oper_id").alias("_oid")
    )
    ops = operators.filter(F.col("id") == F.lit(operator_id)).select(F.col("id").alias("_opid")).distinct()
    return (
        leases.join(s, F.col("op_id") == F.col("_sid"))
        .join(ops, F.col("_oid") == F.col("_opid"), "left_semi")
        .select("ip_op")
    )


# --------------------------------------------------------------------------- origination


def rate_origination_calls(cdr, leases, site, rates, dest_code,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, with_country: bool = False) -> DataFrame:
    """Origination rating by ``src_ip``, ``rate_o`` and ``dst_number_out``.

    A lease applies if ``start <= setup_time <= stop``, a tariff if
    ``rate_date <= setup_time <= stop_date``.  Every code row of any length (an empty
    code matches everything) that prefixes the number is a match.  Per call id and
    country, ``L`` is the longest matching code; a match is output once per country of
    its call id whose ``L`` equals the match's code length, so ties and cross-country
    equal lengths all appear.  Unmatched calls vanish.

    ``with_country`` adds ``country_code`` and ``code_length`` of the matched code.

    Matching is map-side (broadcast lookups per code length); the per-call-id rule
    needs one shuffle of the matches by ``cid``, shared by two windows (call ids repeat
    only for resent records, so the groups stay small).
    """
    legs = bounded_broadcast(
        leases.select(
            F.col("ip_op").alias("_ip"),
            F.col("op_id").alias("_op"),
            F.col("start_date").alias("lease_start_date"),
            F.col("stop_date").alias("lease_stop_date"),
        ).join(site.select(F.col("id").alias("_sid"), F.col("rate_o").alias("_plan")),
               F.col("_op") == F.col("_sid"))
        .drop("_op", "_sid")
    )
    calls = cdr.select(
        "cid", "src_ip", "src_number_out", "dst_number_out", "setup_time", "connect_time",
        "disconnect_time", "elapsed_time",
    )
    j = calls.join(
        legs,
        (F.col("src_ip") == F.col("_ip"))
        & valid_at(F.col("lease_start_date"), F.col("lease_stop_date"), F.col("setup_time"), "closed"),
    )
    deck = tariff_deck(rates, dest_code, distinct_codes=False, keep_empty_codes=True)
    if fits(keyed_deck(deck), max_broadcast_rows):
        m = prefix_matches(j, deck, "dst_number_out", "_plan", "setup_time", "closed", "_m")
        matches = m.select("*", F.explode("_m").alias("t")).drop("_m")
    else:
        matches = _shuffled_matches(j, deck)
    # One shuffle by call id serves both windows: each match learns its own country's
    # longest length, and the call's (country, longest length) pairs; it is then emitted
    # once per country whose longest length equals its own.
    matches = matches.withColumn("_len", F.length("t.code")).withColumn("_cc", F.col("t.country_code"))
    matches = matches.repartition("cid")
    per_country = matches.withColumn("_L", F.max("_len").over(Window.partitionBy("cid", "_cc")))
    per_call = per_country.withColumn(
        "_lengths", F.collect_set(F.struct("_cc", "_L")).over(Window.partitionBy("cid"))
    )
    copies = F.size(F.filter(F.col("_lengths"), lambda x: x["_L"] == F.col("_len")))
    out = per_call.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    return out.select(
        "cid", "src_ip", "src_number_out", "dst_number_out", "setup_time", "connect_time",
        "disconnect_time", "elapsed_time", "lease_stop_date", "lease_start_date",
        F.col("t.rate_row_id").alias("rate_row_id"),
        F.col("t.rate_date").alias("rate_date"),
        F.col("t.stop_date").alias("rate_stop_date"),
        F.col("t.time_id").alias("time_id"),
        F.col("t.price").alias("price"),
        (F.col("t.price") * F.col("elapsed_time")).alias("call_cost"),
        *([F.col("t.country_code").alias("country_code"), F.col("_len").alias("code_length")] if with_country else []),
    )


def _shuffled_matches(j: DataFrame, deck: DataFrame) -> DataFrame:
    """All matches by exploding every prefix (length 0 up) and one shuffle equi-join."""
    n = F.coalesce(F.length("dst_number_out"), F.lit(-1))
    probes = j.withColumn(
        "_k", F.explode(F.when(n >= 0, F.sequence(F.lit(0), n)))
    ).withColumn("_prefix", F.expr("substring(dst_number_out, 1, _k)"))
    d = deck.select(F.col("plan").alias("_dplan"), "code", F.struct(*VERSION_FIELDS).alias("t"))
    return probes.join(
        d,
        (F.col("_plan") == F.col("_dplan")) & (F.col("_prefix") == F.col("code"))
        & valid_at(F.col("t.rate_date"), F.col("t.stop_date"), F.col("setup_time"), "closed"),
    ).drop("_k", "_prefix", "_dplan", "code")


# --------------------------------------------------------------------------- per-call lookups


def _keyed_leases(oper_ip: DataFrame) -> DataFrame:
    """``ip -> leases sorted by id descending`` (small; one row per IP)."""
    return oper_ip.groupBy(F.col("ip_op").alias("_ip")).agg(
        F.sort_array(F.collect_list(F.struct("id", "start_date", "stop_date", "op_id")), asc=False).alias("_leases")
    )


def termination_price_per_call(cdr, oper_ip, site, rates, dest_code, strategy: str = "auto") -> DataFrame:
    """Termination unit price of every call row (row count preserved), NULL when none applies.

    Lease: the highest-id lease of ``dst_ip`` (as given, not deduplicated) with
    ``start <= bill_date < stop``.  Plan: its site's ``rate_t`` when above 0.  Price:
    longest code of up to 12 characters in force (closed bounds) in that plan.
    Every step is a broadcast left lookup; the call table is never shuffled.
    """
    keyed = bounded_broadcast(_keyed_leases(oper_ip))
    s = bounded_broadcast(site.select(F.col("id").alias("_sid"), F.col("rate_t").alias("_rate_t")))
    calls = cdr.select("cid", "dst_number_bill", "dst_ip", "bill_date")
    j = calls.join(keyed, F.col("dst_ip") == F.col("_ip"), "left")
    lease = F.get(
        F.filter(F.col("_leases"), lambda l: valid_at(l["start_date"], l["stop_date"], F.col("bill_date"), "half_open")),
        0,
    )
    j = j.withColumn("_site", lease["op_id"]).drop("_ip", "_leases")
    j = j.join(s, F.col("_site") == F.col("_sid"), "left")
    j = j.withColumn("_plan", F.when(F.col("_rate_t") > 0, F.col("_rate_t")))
    deck = tariff_deck(rates, dest_code)
    j = longest_prefix_join(j, deck, "dst_number_bill", "_plan", "bill_date", PRICE_MAX_CODE,
                            "closed", "left", "tariff", strategy)
    return j.select("cid", "dst_number_bill", "dst_ip", "bill_date", F.col("tariff.price").alias("price"))


def with_plan_price(cdr, rates, dest_code, plan: int = 1, strategy: str = "auto") -> DataFrame:
    """Unit price of every call row's billing number in one plan at its billing date (NULL if none)."""
    calls = cdr.select("cid", "dst_number_bill", "bill_date").withColumn("_plan", F.lit(plan).cast("bigint"))
    deck = tariff_deck(rates, dest_code)
    j = longest_prefix_join(calls, deck, "dst_number_bill", "_plan", "bill_date", PRICE_MAX_CODE,
                            "closed", "left", "tariff", strategy)
    return j.select("cid", "dst_number_bill", "bill_date", F.col("tariff.price").alias("price"))


def code_deck(dest_code: DataFrame) -> DataFrame:
    """The code deck alone as a timeless, plan-less deck (plan 0, no validity)."""
    codes = dest_code.filter(F.col("code").isNotNull() & (F.length("code") > 0)).select("code").distinct()
    return codes.select(
        F.lit(0).cast("bigint").alias("plan"),
        "code",
        F.length("code").alias("code_len"),
        F.lit(None).cast("timestamp").alias("rate_date"),
        F.lit(None).cast("bigint").alias("rate_row_id"),
        F.lit(None).cast("timestamp").alias("stop_date"),
        F.lit(None).cast("decimal(12,6)").alias("price"),
        F.lit(None).cast("bigint").alias("dest_id"),
        F.lit(None).cast("bigint").alias("country_code"),
        F.lit(None).cast("int").alias("time_id"),
    )


def with_longest_code(cdr, dest_code, max_len: int = PRICE_MAX_CODE, strategy: str = "auto", keep: tuple[str, ...] = ()) -> DataFrame:
    """Longest code of the deck (1 to ``max_len`` characters) that begins each billing number, with the ``keep`` columns of ``cdr``."""
    calls = cdr.select("cid", "dst_number_bill", *keep).withColumn("_plan", F.lit(0).cast("bigint"))
    j = longest_prefix_join(calls, code_deck(dest_code), "dst_number_bill", "_plan", "cid", max_len,
                            "ignored", "left", "tariff", strategy)
    return j.select("cid", "dst_number_bill", *keep, F.col("tariff.code").alias("longest_code"))


def resolve_call_site(cdr, oper_ip, site, bounds: str = "half_open", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Leases of each call's ``dst_ip`` covering ``bill_date`` (``bounds``), with site and operator.

    A call without a matching lease keeps one row of NULLs.  Leases are as given.  ``keep`` names further columns of
    ``cdr`` to return.

    Leases too many to broadcast are looked up once for each IP and billing date that occur, by slices of time, so that a
    gateway with very many leases is divided; calls then take what was found for theirs.
    """
    ls = oper_ip.select(
        F.col("ip_op").alias("key"),
        F.col("id").alias("lease_id"),
        F.col("op_id").alias("site_id"),
        F.col("start_date").alias("start"),
        F.col("stop_date").alias("stop"),
    ).join(site.select(F.col("id").alias("_sid"), F.col("oper_id").alias("operator_id")),
           F.col("site_id") == F.col("_sid"), "left").drop("_sid")
    calls = cdr.select("cid", "dst_ip", "bill_date", *keep)
    on = F.col("dst_ip") == F.col("key")
    if bounds == "ignored" or fits(ls, max_broadcast_rows):
        j = calls.join(bounded_broadcast(ls, max_broadcast_rows), on & valid_at(F.col("start"), F.col("stop"), F.col("bill_date"), bounds), "left")
    else:
        asked = calls.select(F.col("dst_ip").alias("key"), F.col("bill_date").alias("at")).filter(F.col("key").isNotNull()).distinct()
        j = calls.join(intervals_at(asked, ls, bounds), on & (F.col("bill_date") == F.col("at")), "left")
    return j.select("cid", "dst_ip", "bill_date", *keep, "lease_id", "site_id", "operator_id")


def tariff_snapshot(rates, dest_code, at, bounds: str = "closed") -> DataFrame:
    """Every (tariff row in force at ``at``, distinct non-NULL code of its destination)."""
    t = F.lit(at).cast("timestamp")
    r = rates.filter(valid_at(F.col("rate_date"), F.col("stop_date"), t, bounds))
    codes = dest_code.filter(F.col("code").isNotNull()).select("dest_id", "code").distinct()
    return r.join(bounded_broadcast(codes), F.col("code_id") == F.col("dest_id")).select(
        F.col("rate_id").alias("plan_id"),
        "code",
        "dest_id",
        F.col("id").alias("rate_row_id"),
        "price",
        "rate_date",
        "stop_date",
    )
