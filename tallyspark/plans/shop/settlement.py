"""Paying a batch of carts all-or-nothing, with the result of a one-by-one replay.

Orders compete for two kinds of resource: their client's balance and the stock of
each offer they need.  This module turns orders into demands on these resources and
decisions into new tables; ``operators.allocation`` decides who is served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.allocation import serve_in_turn
from tallyspark.schemas import ORDER_CART, ORDER_PAID, TX_COMPLETED
from tallyspark.session import cut_lineage


def cart_requests(shop_orders: DataFrame, order_lists: DataFrame) -> DataFrame:
    """Carts with at least one line: ``order_id, client_id, date_created``."""
    carts = shop_orders.filter(F.col("status") == F.lit(ORDER_CART))
    has_lines = order_lists.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_oid"))
    return carts.join(has_lines, F.col("id") == F.col("_oid"), "left_semi").select(
        F.col("id").alias("order_id"), "client_id", "date_created"
    )


def order_demands(requests: DataFrame, order_lists: DataFrame, accounts: DataFrame, offers: DataFrame):
    """Per request: ``total`` and a validity flag; per (request, resource): amount and capacity.

    Returns ``(orders, demands)``.  ``orders``: ``order_id, seq, total, valid``.
    ``demands``: ``order_id, date_created, res, amt, cap`` with one row for the client's balance
    and one per demanded offer.
    """
    lines = order_lists.join(requests.select(F.col("order_id").alias("_rid")),
                             F.col("order_id") == F.col("_rid"), "left_semi")
    line_ok = (F.col("count").isNotNull() & (F.col("count") > 0) & F.col("actual_unit_price").isNotNull()
               & F.col("product_offer_id").isNotNull())
    per_offer = lines.groupBy("order_id", "product_offer_id").agg(
        F.sum("count").cast("decimal(31,2)").alias("amt"),
        F.sum(F.col("count") * F.col("actual_unit_price")).alias("_part"),
        F.bool_and(line_ok).alias("_ok"),
    )
    stock = offers.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("_ofid")).agg(
        F.min("available_count").alias("_stock")
    )
    # Stored between the joins, so that no task holds the sorted rows of all of them at once.
    per_offer = cut_lineage(cut_lineage(per_offer).join(stock, F.col("product_offer_id") == F.col("_ofid"), "left").drop("_ofid"))
    per_order = per_offer.groupBy("order_id").agg(
        F.sum("_part").cast("decimal(31,2)").alias("total"),
        F.bool_and(F.col("_ok") & F.col("_stock").isNotNull()).alias("_lines_ok"),
    )
    balances = accounts.dropDuplicates(["id"]).select(F.col("id").alias("_cid"), F.col("balance").alias("_bal"))
    orders = cut_lineage(requests.join(per_order, "order_id")).join(balances, F.col("client_id") == F.col("_cid"), "left")
    orders = cut_lineage(orders.select(
        "order_id",
        F.struct("date_created", "order_id").alias("seq"),
        "total",
        "client_id",
        (
            F.coalesce(F.col("_lines_ok"), F.lit(False))
            & F.col("total").isNotNull() & (F.col("total") > 0)
            & F.col("_bal").isNotNull()
        ).alias("valid"),
        F.col("_bal").alias("balance"),
    ))
    client_demand = orders.select(
        "order_id", F.col("seq.date_created").alias("date_created"), F.concat(F.lit("c:"), F.col("client_id")).alias("res"),
        F.col("total").alias("amt"), F.col("balance").cast("decimal(31,2)").alias("cap"),
    )
    offer_demand = per_offer.where("product_offer_id is not null").join(orders.select("order_id", "seq"), "order_id").select(
        "order_id", F.col("seq.date_created").alias("date_created"),
        F.concat(F.lit("o:"), F.col("product_offer_id")).alias("res"),
        "amt", F.col("_stock").cast("decimal(31,2)").alias("cap"),
    )
    return orders.drop("client_id", "balance"), client_demand.unionByName(offer_demand)


def settle(requests: DataFrame, order_lists: DataFrame, accounts: DataFrame, offers: DataFrame,
           split: bool | None = None) -> DataFrame:
    """Decide every request: ``order_id, paid, total``; equals paying them one by one.

    ``split`` is passed on to ``serve_in_turn``.
    """
    orders, demands = order_demands(requests, order_lists, accounts, offers)
    served = serve_in_turn(demands.join(orders.filter("valid"), "order_id", "left_semi"), split)
    return orders.join(served.withColumn("paid", F.lit(True)), "order_id", "left").select(
        "order_id", F.coalesce("paid", F.lit(False)).alias("paid"), "total"
    )


def settlement_effects(decisions: DataFrame, requests: DataFrame, order_lists: DataFrame,
                       accounts: DataFrame, offers: DataFrame, shop_orders: DataFrame, as_of):
    """New balances, stock, orders and payments implied by the decisions.

    Returns a dict of DataFrames: ``accounts``, ``offer_stock``, ``shop_orders``, ``payments``.
    """
    paid = decisions.filter("paid").join(requests, "order_id")
    charge = paid.groupBy(F.col("client_id").alias("_cid")).agg(F.sum("total").alias("_charge"))
    acc = accounts.dropDuplicates()
    new_accounts = acc.join(charge, acc["id"] == charge["_cid"], "left").select(
        "id", "name",
        (F.col("balance") - F.coalesce(F.col("_charge"), F.lit(0))).cast("decimal(20,2)").alias("balance"),
    )
    taken = order_lists.join(paid.select(F.col("order_id").alias("_pid")), F.col("order_id") == F.col("_pid"),
                             "left_semi").groupBy(F.col("product_offer_id").alias("_ofid")).agg(F.sum("count").alias("_q"))
    new_stock = offers.join(taken, offers["id"] == taken["_ofid"], "left").select(
        "id", (F.col("available_count").cast("bigint") - F.coalesce(F.col("_q"), F.lit(0))).alias("available_count")
    )
    flag = paid.select(F.col("order_id").alias("_paid"))
    o = shop_orders.join(flag, shop_orders["id"] == flag["_paid"], "left")
    hit = F.col("_paid").isNotNull()
    new_orders = o.select(
        "id", "client_id", "date_created",
        F.when(hit, F.lit(ORDER_PAID)).otherwise(F.col("status")).cast("int").alias("status"),
        F.when(hit, F.lit(as_of).cast("timestamp")).otherwise(F.col("date_paid")).alias("date_paid"),
        "date_cancelled",
    )
    payments = paid.select(
        F.concat(F.lit("pay-"), F.col("order_id")).alias("id"),
        "order_id",
        F.col("total").alias("sum"),
        F.lit(TX_COMPLETED).cast("int").alias("status"),
        F.lit(as_of).cast("timestamp").alias("date_created"),
        F.lit(as_of).cast("timestamp").alias("date_accepted"),
        F.lit(None).cast("timestamp").alias("date_canceled"),
    )
    return {"accounts": new_accounts, "offer_stock": new_stock, "shop_orders": new_orders, "payments": payments}


def exact_totals(requests: DataFrame, order_lists: DataFrame) -> DataFrame:
    """``order_id, total`` of every request; ``total`` is NULL if any line has a NULL count or price."""
    known = F.bool_and(F.col("count").isNotNull() & F.col("actual_unit_price").isNotNull())
    return order_lists.join(requests.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.when(known, F.sum(F.col("count") * F.col("actual_unit_price"))).cast("decimal(31,2)").alias("total"))


def check_orders(requests: DataFrame, order_lists: DataFrame, accounts: DataFrame, offers: DataFrame) -> DataFrame:
    """Judge every request alone against the starting balances and stock.

    ``order_id, total, balance_ok, stock_ok``: ``total`` is NULL if any line has a NULL
    count or price.
    """
    lines = order_lists.join(requests.select(F.col("order_id").alias("_rid")),
                             F.col("order_id") == F.col("_rid"), "left_semi")
    per_order = lines.groupBy("order_id").agg(
        F.when(
            F.bool_and(F.col("count").isNotNull() & F.col("actual_unit_price").isNotNull()),
            F.sum(F.col("count") * F.col("actual_unit_price")),
        ).cast("decimal(31,2)").alias("total"),
        F.bool_and(F.col("count").isNotNull()).alias("_counts_ok"),
    )
    stock = offers.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("_ofid")).agg(
        F.min("available_count").alias("_stock")
    )
    per_offer = lines.groupBy("order_id", "product_offer_id").agg(F.sum("count").alias("_d")).join(
        stock, F.col("product_offer_id") == F.col("_ofid"), "left"
    ).groupBy("order_id").agg(
        F.bool_and(F.coalesce(F.col("_stock").isNotNull() & (F.col("_stock") >= F.col("_d")), F.lit(False))).alias("_fit")
    )
    balances = accounts.dropDuplicates(["id"]).select(F.col("id").alias("_cid"), F.col("balance").alias("_bal"))
    j = requests.join(per_order, "order_id").join(per_offer, "order_id", "left").join(
        balances, F.col("client_id") == F.col("_cid"), "left"
    )
    return j.select(
        "order_id",
        "total",
        F.coalesce(F.col("_bal").isNotNull() & F.col("total").isNotNull() & (F.col("_bal") >= F.col("total")),
                   F.lit(False)).alias("balance_ok"),
        F.coalesce(F.col("_counts_ok") & F.col("_fit"), F.lit(False)).alias("stock_ok"),
    )
