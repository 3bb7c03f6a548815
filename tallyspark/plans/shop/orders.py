"""Order lists, order payments and top-up ledgers.

An order's total is the exact sum of ``count * actual_unit_price`` over its lines
(terms with a NULL factor skipped; NULL when all are).  Totals are aggregated by
``order_id`` with map-side partial aggregation; when only a few orders are wanted
(one client, one order) the lines are first cut down by a semi-join against the
selected orders, broadcast only when proven small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.sizing import fits
from tallyspark.schemas import ORDER_CANCELLED, ORDER_CART, ORDER_PAID, TX_CANCELLED, TX_COMPLETED

# Orders selected by id are few enough to broadcast below this many rows.
SELECTIVE_ROWS = 1_000_000

ORDER_COLUMNS = ("id", "date_created", "status", "date_paid", "total")
LEDGER_COLUMNS = ("date_created", "status", "sum")


def period_filter(date_from=None, date_to=None, status: int | None = None, date_col: str = "date_created") -> Column:
    """Inclusive ``date_created`` range and optional status, as one predicate."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col(date_col) >= F.lit(_ts(date_from)).cast("timestamp"))
    if date_to is not None:
        cond = cond & (F.col(date_col) <= F.lit(_ts(date_to)).cast("timestamp"))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return cond


def _ts(v):
    return v.isoformat() if isinstance(v, datetime) else v


def line_totals(order_lists: DataFrame) -> DataFrame:
    """``order_id, total`` for every order id that has at least one line."""
    return order_lists.groupBy("order_id").agg(
        F.sum(F.col("count") * F.col("actual_unit_price")).cast("decimal(31,2)").alias("total")
    )


def orders_with_totals(shop_orders: DataFrame, order_lists: DataFrame, cond: Column) -> DataFrame:
    """Orders passing ``cond`` that have at least one line, with their totals."""
    sel = shop_orders.filter(cond)
    lines = order_lists.filter(F.col("order_id").isNotNull())
    ids = sel.select(F.col("id").alias("_oid"))
    if fits(ids, SELECTIVE_ROWS):
        lines = lines.join(F.broadcast(ids), F.col("order_id") == F.col("_oid"), "left_semi")
    tot = line_totals(lines)
    return sel.join(tot, sel["id"] == tot["order_id"]).select(
        "id", "date_created", "status", "date_paid", "total"
    )


def not_cart() -> Column:
    """Predicate: a known order status other than cart."""
    return F.col("status").isNotNull() & (F.col("status") != F.lit(ORDER_CART))


def client_orders(shop_orders, order_lists, client_id: str, date_from=None, date_to=None,
                  status: int | None = None) -> DataFrame:
    """A client's own non-cart orders with lines: ``id, date_created, status, date_paid, total``."""
    cond = (F.col("client_id") == F.lit(client_id)) & not_cart() & period_filter(date_from, date_to, status)
    return orders_with_totals(shop_orders, order_lists, cond)


def all_orders(shop_orders, order_lists, date_from=None, date_to=None) -> DataFrame:
    """Every non-cart order with lines, whatever its client."""
    return orders_with_totals(shop_orders, order_lists, not_cart() & period_filter(date_from, date_to))


def orders_by_status(shop_orders, order_lists, status: int = ORDER_CART, date_from=None, date_to=None) -> DataFrame:
    """Orders in one chosen status (carts included) that have lines."""
    return orders_with_totals(shop_orders, order_lists, period_filter(date_from, date_to, status))


def order_items(order_lists: DataFrame, offer_products: DataFrame, order_id: str) -> DataFrame:
    """Lines of one order: ``line_id, product_name, count, actual_unit_price``.

    ``offer_products`` maps offer ids to product names (from the winning catalog rows);
    it is cut to the order's offers by a semi-join before the lookup.
    """
    lines = order_lists.filter(F.col("order_id") == F.lit(order_id))
    wanted = lines.select(F.col("product_offer_id").alias("_want")).distinct()
    names = offer_products.join(
        F.broadcast(wanted) if fits(wanted, SELECTIVE_ROWS) else wanted,
        F.col("offer_id") == F.col("_want"), "left_semi",
    ).groupBy("offer_id").agg(F.max("product_name").alias("product_name"))
    return lines.join(names, F.col("product_offer_id") == F.col("offer_id"), "left").select(
        F.col("id").alias("line_id"), "product_name", "count", "actual_unit_price"
    )


# --------------------------------------------------------------------------- payments


def order_payment_rows(shop_orders: DataFrame, order_lists: DataFrame, cond: Column | None = None) -> DataFrame:
    """One payment per paid or cancelled order with lines: ``order_id, date_created, status, sum``.

    Completed (5) when the order is paid, cancelled (9) when it is cancelled; the
    amount is the order total and the date the order's creation date.
    """
    base = F.col("status").isin(ORDER_PAID, ORDER_CANCELLED)
    if cond is not None:
        base = base & cond
    o = orders_with_totals(shop_orders, order_lists, base)
    return o.select(
        F.col("id").alias("order_id"),
        "date_created",
        F.when(F.col("status") == ORDER_PAID, F.lit(TX_COMPLETED)).otherwise(F.lit(TX_CANCELLED)).cast("int").alias("status"),
        F.col("total").alias("sum"),
    )


def order_payments(shop_orders, order_lists, order_id: str, date_from=None, date_to=None,
                   status: int | None = None) -> DataFrame:
    """Payments of one order: ``date_created, status, sum``."""
    p = order_payment_rows(shop_orders, order_lists, F.col("id") == F.lit(order_id))
    return p.filter(period_filter(date_from, date_to, status)).select(*LEDGER_COLUMNS)


def all_payments(shop_orders, order_lists, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Every order payment: ``date_created, status, sum``."""
    p = order_payment_rows(shop_orders, order_lists)
    return p.filter(period_filter(date_from, date_to, status)).select(*LEDGER_COLUMNS)


def payments_total(shop_orders, order_lists, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Exactly one row: the total of matching payments, NULL when none match."""
    p = order_payment_rows(shop_orders, order_lists).filter(period_filter(date_from, date_to, status))
    return p.agg(F.sum("sum").cast("decimal(38,2)").alias("total"))


def reconcile_order_payments(shop_orders: DataFrame, order_lists: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose completed payments differ from what they should have brought in.

    ``order_id, status, due, received, difference, payments``.  Only paid orders owe anything: the exact total of their lines.  Payments that
    name no known order form a group for each id they name, and one for none, with nothing due.  So the differences of all
    rows add up to the money received minus the money due.  Both ledgers are summed before they meet in one join.
    """
    received = payments.where(F.col("status") == TX_COMPLETED).groupBy(F.col("order_id").alias("_paid_id")).agg(
        F.coalesce(F.sum("sum"), F.lit(0)).cast("decimal(20,2)").alias("_received"), F.count(F.lit(1)).alias("_payments"))
    owed = order_lists.where("order_id is not null").groupBy(F.col("order_id").alias("_owed_id")).agg(
        F.sum(F.col("count") * F.col("actual_unit_price")).alias("_owed"))
    orders = shop_orders.select("id", "status").join(owed, F.col("id") == F.col("_owed_id"), "left")
    due = F.when(F.col("status") == ORDER_PAID, F.coalesce("_owed", F.lit(0))).otherwise(0)
    both = orders.join(received, F.col("id") == F.col("_paid_id"), "full").select(
        F.coalesce("id", "_paid_id").alias("order_id"), "status", due.cast("decimal(31,2)").alias("due"),
        F.coalesce("_received", F.lit(0)).cast("decimal(20,2)").alias("received"), F.coalesce("_payments", F.lit(0)).cast("long").alias("payments"))
    return both.where("received <> due").select(
        "order_id", "status", "due", "received", (F.col("received") - F.col("due")).cast("decimal(38,2)").alias("difference"), "payments")


def cart_reminders(shop_orders: DataFrame, order_lists: DataFrame, accounts: DataFrame, offers: DataFrame, created_before=None) -> DataFrame:
    """Carts of known clients of which something could be bought now, with its value at today's prices.

    ``offers`` has one row per offer (``id, price, available_count``).  Each line is judged alone: its count must be positive and in stock.
    """
    carts = shop_orders.where(F.col("status") == ORDER_CART)
    if created_before is not None:
        carts = carts.where(F.col("date_created") < F.lit(created_before).cast("timestamp"))
    clients = accounts.dropDuplicates(["id"]).select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    carts = carts.join(clients, "client_id").select(F.col("id").alias("order_id"), "client_id", "client_name", "date_created")
    stock = offers.select(F.col("id").alias("product_offer_id"), "price", "available_count")
    lines = order_lists.join(carts.select("order_id"), "order_id", "left_semi").join(stock, "product_offer_id", "left")
    buyable = F.coalesce((F.col("count") > 0) & (F.col("price") >= 0) & (F.col("available_count") >= F.col("count")), F.lit(False))
    value = F.sum(F.when(buyable, F.col("count") * F.col("price"))).cast("decimal(31,2)")
    per_cart = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(buyable).alias("buyable_lines"), value.alias("total_now"))
    return carts.join(per_cart.where("buyable_lines > 0"), "order_id").select(
        "order_id", "client_id", "client_name", "date_created", "lines", "buyable_lines", "total_now")


# --------------------------------------------------------------------------- top-ups


def client_recharges(recharges: DataFrame, client_id: str, date_from=None, date_to=None,
                     status: int | None = None) -> DataFrame:
    """One client's top-ups: ``date_created, status, sum``."""
    return recharges.filter(
        (F.col("client_id") == F.lit(client_id)) & period_filter(date_from, date_to, status)
    ).select(*LEDGER_COLUMNS)


def all_recharges(recharges: DataFrame, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Every top-up: ``date_created, status, sum``."""
    return recharges.filter(period_filter(date_from, date_to, status)).select(*LEDGER_COLUMNS)


def recharges_total(recharges: DataFrame, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Exactly one row: the total of matching top-ups (zero and negative sums included)."""
    return recharges.filter(period_filter(date_from, date_to, status)).agg(
        F.sum("sum").cast("decimal(20,2)").alias("total")
    )
