"""Top-ups, deliveries and order payments replayed together in time order.

Settling carts against fixed balances refuses a client whose top-up came before the
purchase, and ignores goods delivered before it.  Here money and stock also rise
between payments, and each payment is judged by what was there at its moment.

Credits do not depend on any decision, so one running sum per resource gives what each
request would find if nothing were ever paid.  Who is served from that is decided by
``operators.allocation``, as in settlement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.allocation import serve_in_turn
from tallyspark.operators.running import has_hot_key, running_sums
from tallyspark.plans.shop import ledger, settlement
from tallyspark.session import cut_lineage

_CREDIT, _REQUEST = 0, 1  # at one instant, credits come before payment requests


def received_goods(deliveries: DataFrame) -> DataFrame:
    """Deliveries that raise a stock: those of a positive quantity."""
    return deliveries.where("quantity > 0")


def _changes(res: str, name: str, at: str, kind: int, change) -> list:
    return [F.concat(F.lit(res), F.col(name)).alias("res"), F.col(at).alias("date_created"), F.lit(kind).alias("kind"),
            F.col("id"), change.cast("decimal(31,2)").alias("change")]


def _sums_so_far(events: DataFrame, split: bool | None) -> DataFrame:
    """What each request finds of all changes up to it: ``res, order_id, so_far``."""
    if split is None:
        events = cut_lineage(events)
        split = has_hot_key(events, "res")
    summed = running_sums(events, "res", ["date_created", "kind", "id"], ["change"], split=split)
    return summed.where(F.col("kind") == _REQUEST).select("res", F.col("id").alias("order_id"), F.col("run_change").alias("so_far"))


def replay(requests: DataFrame, order_lists: DataFrame, accounts: DataFrame, stock: DataFrame, topups: DataFrame,
           deliveries: DataFrame, split: bool | None = None) -> DataFrame:
    """Decide every payment request: ``order_id, paid, total, balance_after``; equals a serial replay of all events.

    ``stock`` has one row per offer, ``topups`` are applicable ones (``ledger.applicable_recharges``).  ``total`` is NULL if a
    line lacks its count or price.  ``balance_after`` is the client's balance right after the decision, NULL without one.
    """
    orders, demands = settlement.order_demands(requests, order_lists, accounts, stock)
    valid = cut_lineage(demands.join(orders.where("valid"), "order_id", "left_semi"))
    credits = topups.select(_changes("c:", "client_id", "date_created", _CREDIT, F.col("sum"))).union(
        received_goods(deliveries).select(_changes("o:", "offer_id", "delivered_at", _CREDIT, F.col("quantity"))))
    asked = valid.select("res", "date_created", F.lit(_REQUEST).alias("kind"), F.col("order_id").alias("id"),
                         F.lit(0).cast("decimal(31,2)").alias("change"))
    # Credits to clients and offers that no request needs are left out before the shuffle by order.
    gained = _sums_so_far(credits.join(asked.select("res").distinct(), "res", "left_semi").union(asked), split)
    served = serve_in_turn(valid.join(gained, ["res", "order_id"]).withColumn("cap", F.col("cap") + F.col("so_far")), split)

    exact = settlement.exact_totals(requests, order_lists)
    decided = cut_lineage(requests.join(exact, "order_id", "left").join(served.withColumn("paid", F.lit(True)), "order_id", "left").select(
        "order_id", "client_id", "date_created", F.coalesce("paid", F.lit(False)).alias("paid"), "total"))
    spent = F.when(F.col("paid"), -F.col("total")).otherwise(0)
    money = topups.select(_changes("c:", "client_id", "date_created", _CREDIT, F.col("sum"))).union(
        decided.where("client_id is not null").withColumnRenamed("order_id", "id").select(
            _changes("c:", "client_id", "date_created", _REQUEST, spent)))
    balances = accounts.dropDuplicates(["id"]).select(F.col("id").alias("client_id"), "balance")
    moved = _sums_so_far(money, split).drop("res")
    return decided.join(moved, "order_id", "left").join(balances, "client_id", "left").select(
        "order_id", "paid", "total", (F.col("balance") + F.col("so_far")).cast("decimal(38,2)").alias("balance_after"))


def replay_effects(decisions: DataFrame, requests: DataFrame, order_lists: DataFrame, accounts: DataFrame, stock: DataFrame,
                   recharges: DataFrame, deliveries: DataFrame, shop_orders: DataFrame) -> dict[str, DataFrame]:
    """The shop's tables after the replay: ``accounts, offer_stock, shop_orders, payments, recharge_transactions``.

    Top-ups are accepted and orders paid at the moment of their event.
    """
    moment = F.col("date_created")
    credited, completed = ledger.apply_recharges(recharges, accounts, moment)
    effects = settlement.settlement_effects(decisions.select("order_id", "paid", "total"), requests, order_lists, credited,
                                            ledger.restock(stock, received_goods(deliveries)), shop_orders, moment)
    return effects | {"recharge_transactions": completed}
