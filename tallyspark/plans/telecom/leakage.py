"""Money lost or charged wrongly between the switches and the bill.

Termination rating joins calls with leases, sites, operators and tariffs, and a call that finds
no partner in one of them is silently missing from every report.  Switches also send records again, and each
repeat is charged.  These jobs list the first and credit the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.prefix_join import longest_prefix_join, tariff_deck
from tallyspark.operators.sizing import bounded_broadcast
from tallyspark.plans.telecom import rating
from tallyspark.session import write_table

_CALL = ["cid", "dst_ip", "dst_number_bill", "bill_date", "elapsed_time"]


def _plans_of_ips(leases: DataFrame, site: DataFrame, operators: DataFrame, rates: DataFrame) -> DataFrame:
    """``ip, has_operator, plans``: whether a lease of the IP leads to a known operator, and the priced plans these sites use."""
    known = site.join(operators.select(F.col("id").alias("_operator")), F.col("oper_id") == F.col("_operator"), "left_semi")
    priced = rates.select(F.col("rate_id").alias("_priced")).distinct()
    sites = known.join(priced, F.col("rate_t") == F.col("_priced"), "left").select(F.col("id").alias("_site"), "_priced")
    return leases.where("ip_op is not null").join(sites, F.col("op_id") == F.col("_site"), "left").groupBy(F.col("ip_op").alias("ip")).agg(
        F.bool_or(F.col("_site").isNotNull()).alias("has_operator"), F.collect_set("_priced").alias("plans"))


def unrated_calls(cdr: DataFrame, leases: DataFrame, site: DataFrame, operators: DataFrame, rates: DataFrame,
                  dest_code: DataFrame, folder: str) -> DataFrame:
    """Call records that termination rating drops, repeats kept, with the first ``reason`` that holds.

    ``no_lease``: the IP was never leased.  ``no_operator``: no lease of it leads to a known operator.  ``no_plan``: none of these
    sites has a plan with tariffs.  ``no_code``: no dialling code begins the number.  ``no_tariff``: no price was in force.

    The call table is read once and not shuffled, except for calls to IPs that changed plans, which are
    tried under each plan.  Calls that stay unrated, and those tried several times, are stored in ``folder``.
    """
    ips = bounded_broadcast(_plans_of_ips(leases, site, operators, rates))
    tried = cdr.select(_CALL).join(ips, F.col("dst_ip") == F.col("ip"), "left").select(
        *_CALL, "has_operator", F.greatest(F.coalesce(F.size("plans"), F.lit(0)), F.lit(1)).alias("tries"), F.explode_outer("plans").alias("plan"))
    tried = longest_prefix_join(tried, tariff_deck(rates, dest_code), "dst_number_bill", "plan", "bill_date",
                                rating.TERMINATION_MAX_CODE, "open", "left", "tariff")
    doubtful = tried.where("tries > 1 or tariff is null").select(*_CALL, "has_operator", "tries", "plan", F.col("tariff").isNotNull().alias("rated"))
    doubtful = write_table(doubtful, f"{folder}/doubtful_calls")
    # Equal records are tried equally often, so their number follows from that of the tries.
    several = doubtful.where("tries > 1").groupBy(*_CALL, "has_operator", "tries").agg(F.bool_or("rated").alias("rated"), F.max("plan").alias("plan"), F.count(F.lit(1)).alias("n"))
    several = several.where("not rated").select(*_CALL, "has_operator", "plan", F.explode(F.sequence(F.lit(1), (F.col("n") / F.col("tries")).cast("int"))).alias("_copy"))
    unrated = doubtful.where("tries = 1").select(*_CALL, "has_operator", "plan").union(several.drop("_copy"))

    coded = longest_prefix_join(unrated.withColumn("_all", F.lit(0).cast("long")), rating.code_deck(dest_code), "dst_number_bill", "_all", "bill_date",
                                rating.TERMINATION_MAX_CODE, "ignored", "left", "known")
    reason = F.when(F.col("has_operator").isNull(), "no_lease").when(~F.col("has_operator"), "no_operator").when(
        F.col("plan").isNull(), "no_plan").when(F.col("known").isNull(), "no_code").otherwise("no_tariff")
    return coded.select(*_CALL, reason.alias("reason"))


def resent_call_credits(cdr: DataFrame, leases: DataFrame, site: DataFrame, operators: DataFrame, rates: DataFrame,
                        dest_code: DataFrame) -> DataFrame:
    """What each operator was charged for all records, and what is due for the final record of each call.

    The final record is the one billed last; ties go to the longest, then to the highest IP and number.  Calls are rated once, each
    record marked as final or not, so both sums come from the same rows.
    """
    order = F.struct("bill_date", "elapsed_time", "dst_ip", "dst_number_bill")
    # Of equal records, one is final: they are counted, and only the first copy is due.
    records = cdr.groupBy("cid", "bill_date", "elapsed_time", "dst_ip", "dst_number_bill").agg(F.count(F.lit(1)).alias("copies"))
    last = cdr.groupBy("cid").agg(F.max(order).alias("last"))
    marked = records.join(last, "cid").withColumn("due", (order == F.col("last")).cast("int"))
    rated = rating.termination_legs(marked, leases, site, rates, dest_code, operators, keep=("copies", "due"))
    cost = F.col("tariff.price") * F.col("elapsed_time")
    sums = rated.groupBy(F.col("t_operator_id").alias("operator_id")).agg(
        F.sum("copies").alias("charged_rows"), F.sum("due").alias("due_rows"),
        F.coalesce(F.sum(cost * F.col("copies")), F.lit(0)).cast("decimal(38,6)").alias("charged"),
        F.coalesce(F.sum(cost * F.col("due")), F.lit(0)).cast("decimal(38,6)").alias("due"))
    return sums.select("*", (F.col("charged") - F.col("due")).cast("decimal(38,6)").alias("credit"))
