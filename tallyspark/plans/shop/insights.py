"""What orders, payments and catalog exports tell together: statements, price audits and companions of offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.intervals import valid_at
from tallyspark.operators.running import has_hot_key, running_sums
from tallyspark.plans.shop.exports import offer_price_history
from tallyspark.schemas import ORDER_PAID, TX_COMPLETED


def client_movements(accounts: DataFrame, recharges: DataFrame, payments: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """``client_id, kind, id, moved_at, amount``: completed top-ups, and completed order payments as negative amounts, of known clients."""
    moved = F.coalesce("date_accepted", "date_created").alias("moved_at")
    done = (F.col("status") == TX_COMPLETED) & F.col("sum").isNotNull()
    orders = shop_orders.select(F.col("id").alias("order_id"), "client_id")
    topups = recharges.filter(done).select("client_id", F.lit("recharge").alias("kind"), "id", moved, F.col("sum").alias("amount"))
    paid = payments.filter(done).select("order_id", F.lit("payment").alias("kind"), "id", moved, (-F.col("sum")).cast("decimal(10,2)").alias("amount"))
    both = topups.unionByName(paid.join(orders, "order_id").drop("order_id"))
    return both.join(accounts.select(F.col("id").alias("client_id")).distinct(), "client_id", "left_semi")


def client_statements(movements: DataFrame) -> DataFrame:
    """``movements`` with ``balance_after``: each client's sum up to and including the movement, in time order from 0.

    At one instant top-ups come before payments, then the lower id first.  A reseller's movements are divided among tasks.
    """
    rows = movements.withColumns({"_payment": F.col("kind") == "payment", "_sum": F.col("amount").cast("decimal(38,2)")})
    rows = running_sums(rows, "client_id", ["moved_at", "_payment", "id"], ["_sum"], split=has_hot_key(movements, "client_id"))
    return rows.select("client_id", "kind", "id", "moved_at", "amount", F.col("run__sum").alias("balance_after"))


def audit_order_prices(shop_orders: DataFrame, order_lists: DataFrame, catalog_feed: DataFrame) -> DataFrame:
    """Lines of paid orders charged another unit price than the catalog had at the purchase; NULL equals NULL.

    ``id, order_id, product_offer_id, count, actual_unit_price, catalog_price, difference``.  If several products list the offer, the lowest
    product id counts; without any, ``catalog_price`` is NULL.  Each offer's prices travel as one short list, so a line meets its offer once.
    """
    prices = offer_price_history(catalog_feed).filter(F.col("product_offer_id").isNotNull()).groupBy("product_offer_id").agg(
        F.collect_list(F.struct("product_id", "price", "date_start", "date_end")).alias("_prices"))
    orders = shop_orders.filter(F.col("status") == ORDER_PAID).select(F.col("id").alias("order_id"), F.coalesce("date_paid", "date_created").alias("_bought"))
    lines = order_lists.join(orders, "order_id").join(prices, "product_offer_id", "left")
    no_end = F.lit("9999-12-31T00:00:00Z").cast("timestamp")
    in_force = F.filter("_prices", lambda p: valid_at(p["date_start"], F.coalesce(p["date_end"], no_end), F.col("_bought"), "half_open"))
    lines = lines.withColumn("catalog_price", F.array_min(in_force)["price"])
    gain = F.col("count").cast("decimal(10,0)") * (F.col("actual_unit_price") - F.col("catalog_price"))
    return lines.filter(~F.col("actual_unit_price").eqNullSafe(F.col("catalog_price"))).select(
        "id", "order_id", "product_offer_id", "count", "actual_unit_price", "catalog_price", gain.cast("decimal(31,2)").alias("difference"))


def bought_together(shop_orders: DataFrame, order_lists: DataFrame, k: int = 5) -> DataFrame:
    """``offer_id, rank, companion_id, shared_orders, companion_orders``: the ``k`` offers most often bought in the same order.

    Ties go to the companion found in fewer orders, then to the lower id.  Each pair of an order is counted once and
    mirrored after counting, when a pair is one row however often it was bought.  Only the best ``k`` of each task are
    shuffled for the ranking.
    """
    paid = shop_orders.filter(F.col("status") == ORDER_PAID).select(F.col("id").alias("order_id"))
    held = order_lists.filter(F.col("product_offer_id").isNotNull()).join(paid, "order_id", "left_semi").select("order_id", F.col("product_offer_id").alias("offer")).distinct()
    pairs = held.join(held.withColumnRenamed("offer", "other"), "order_id").filter(F.col("offer") < F.col("other"))
    shared = pairs.groupBy("offer", "other").agg(F.count(F.lit(1)).alias("shared_orders"))
    sides = F.array(F.struct(F.col("offer").alias("offer_id"), F.col("other").alias("companion_id")),
                    F.struct(F.col("other").alias("offer_id"), F.col("offer").alias("companion_id")))
    popular = held.groupBy(F.col("offer").alias("companion_id")).agg(F.count(F.lit(1)).alias("companion_orders"))
    both = shared.select("shared_orders", F.inline(sides)).join(popular, "companion_id")
    best = Window.partitionBy("offer_id").orderBy(F.desc("shared_orders"), "companion_orders", "companion_id")
    return both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "offer_id", "rank", "companion_id", "shared_orders", "companion_orders")
