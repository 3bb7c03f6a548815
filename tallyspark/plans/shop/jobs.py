"""Runnable shop jobs: each takes a session and the folder holding the source tables.

Parameters that name an entity (a category, a client, an order) default to one picked
from the data by a stated rule, computed by Spark as a small aggregate: the busiest
entity, ties to the smallest id.  Jobs that publish tables write into a fresh run
folder and never over their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.jsonvalue import to_json_text
from tallyspark.plans.shop import catalog, exports, insights, ledger, orders, quality, replay, settlement
from tallyspark.operators.sizing import bounded_broadcast
from tallyspark.schemas import SHOP_TABLES, schema_of
from tallyspark.session import cut_lineage, new_run_dir, write_table
from tallyspark.sources.tables import load_table, load_tables

DEFAULT_AS_OF = "2025-01-01T00:00:00Z"
DEFAULT_SINCE = "2022-12-15T00:00:00Z"
DEFAULT_SPECS = (("Color", "string"), ("Length", "number"), ("With box", "bool"))
DEFAULT_VALUES = {"Shade": "green", "Size": 123, "Boxed": True}


def _win(spark, root, offers: bool = True) -> DataFrame:
    """The latest export of every product; without ``offers`` the scan does not read them."""
    feed = load_table(spark, root, "catalog_feed")
    return catalog.winning_rows(feed if offers else feed.drop("offers"))


def _tables(spark, root, names=SHOP_TABLES) -> dict[str, DataFrame]:
    return load_tables(spark, root, names)


# --------------------------------------------------------------------------- default picks


def busiest_category(win: DataFrame) -> str:
    """Leaf category with the most offers in winning rows (ties: smallest id)."""
    r = win.groupBy(F.element_at("category_path", -1)["id"].alias("c")).agg(
        F.sum(F.size("offers")).alias("n")
    ).filter(F.col("c").isNotNull()).orderBy(F.desc("n"), "c").first()
    return r["c"]


def busiest_root(win: DataFrame) -> str:
    """Root category with the most direct children (ties: smallest id)."""
    e = catalog.category_edges(win)
    r = e.filter(F.col("parent_id").isNotNull()).join(
        e.filter(F.col("parent_id").isNull()).select(F.col("id").alias("parent_id")), "parent_id"
    ).groupBy("parent_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "parent_id").first()
    return r["parent_id"]


def busiest_manufacturer(win: DataFrame, category_id: str) -> str:
    """Manufacturer with the most offers in the category (ties: smallest id)."""
    leaf = F.element_at("category_path", -1)["id"]
    r = win.filter((leaf == F.lit(category_id)) & F.col("manufacturer.id").isNotNull()).groupBy(
        F.col("manufacturer.id").alias("m")
    ).agg(F.sum(F.size("offers")).alias("n")).orderBy(F.desc("n"), "m").first()
    return r["m"]


def common_pairs(win: DataFrame, category_id: str, k: int) -> list[tuple[str, str]]:
    """The ``k`` most common (attribute id, stored JSON value) pairs of the category's
    offers, one per attribute id (ties: smallest id, then value)."""
    leaf = F.element_at("category_path", -1)["id"]
    a = win.filter(leaf == F.lit(category_id)).select(F.explode("offers").alias("o")).select(
        F.explode("o.attributes").alias("a")
    ).select(F.col("a.category_attribute_id").alias("attr"), F.col("a.value").alias("value"))
    counts = a.filter(F.col("attr").isNotNull() & F.col("value").isNotNull()).groupBy("attr", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.groupBy("attr").agg(F.max_by(F.struct("value", "n"), F.struct("n", F.col("value"))).alias("b"))
    rows = best.select("attr", "b.value", "b.n").orderBy(F.desc("n"), "attr").limit(k).collect()
    return [(r["attr"], r["value"]) for r in rows]


def offer_pairs(win: DataFrame, category_id: str, k: int) -> list[tuple[str, str]]:
    """``k`` (attribute id, JSON value) pairs carried together by one offer of the category:
    the smallest offer id with at least ``k`` distinct attributes, its smallest attribute ids."""
    leaf = F.element_at("category_path", -1)["id"]
    a = win.filter(leaf == F.lit(category_id)).select(F.explode("offers").alias("o")).select(
        F.col("o.id").alias("offer"), F.explode("o.attributes").alias("a")
    ).select("offer", F.col("a.category_attribute_id").alias("attr"), F.col("a.value").alias("value")).filter(
        F.col("offer").isNotNull() & F.col("attr").isNotNull() & F.col("value").isNotNull()
    )
    per_offer = a.groupBy("offer", "attr").agg(F.min("value").alias("value"))
    chosen = per_offer.groupBy("offer").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k).agg(
        F.min("offer")
    ).first()[0]
    if chosen is None:
        return common_pairs(win, category_id, k)
    rows = per_offer.filter(F.col("offer") == F.lit(chosen)).orderBy("attr").limit(k).collect()
    return [(r["attr"], r["value"]) for r in rows]


def busiest_client(shop_orders: DataFrame) -> str:
    """Client with the most paid or cancelled orders (ties: smallest id)."""
    r = shop_orders.filter(F.col("status").isin(2, 3) & F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n")
    ).orderBy(F.desc("n"), "client_id").first()
    return r["client_id"]


def busiest_order(order_lists: DataFrame, shop_orders: DataFrame, statuses=(2, 3)) -> str:
    """Order (of the given statuses) with the most lines (ties: smallest id)."""
    o = shop_orders.filter(F.col("status").isin(*statuses)).select(F.col("id").alias("order_id"))
    r = order_lists.join(o, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n")
    ).orderBy(F.desc("n"), "order_id").first()
    return r["order_id"]


def topup_client(recharges: DataFrame) -> str:
    """Client with the most top-ups (ties: smallest id)."""
    r = recharges.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n")
    ).orderBy(F.desc("n"), "client_id").first()
    return r["client_id"]


# --------------------------------------------------------------------------- catalog


def refresh_catalog(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Normalise the catalog files (latest export per product wins) into seven tables.

    Parents are written before children: categories, manufacturers, suppliers,
    products, category attributes, offers, offer attributes.  The winning rows are
    written first and every table is derived from that stored copy.  Returns offers.
    """
    return _store_catalog(_win(spark, root), new_run_dir(spark, "refresh_catalog", out_root))[1]


def _store_catalog(win: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the latest rows and the seven tables derived from them; returns the rows and the offers."""
    win = write_table(win, f"{out}/winning_rows")
    write_table(catalog.categories_table(win), f"{out}/categories")
    write_table(catalog.manufacturers_table(win), f"{out}/manufacturers")
    write_table(catalog.suppliers_table(win), f"{out}/suppliers")
    write_table(catalog.products_table(win), f"{out}/products")
    write_table(catalog.category_attributes_table(win), f"{out}/category_attributes")
    offers = write_table(catalog.offers_table(win), f"{out}/product_offers")
    write_table(catalog.offer_attributes_table(win), f"{out}/product_offer_attributes")
    return win, offers


def merge_catalog(spark: SparkSession, root: str, since: str = DEFAULT_SINCE, out_root: str | None = None) -> DataFrame:
    """Merge catalog exports from ``since`` on into the catalog stored from the earlier ones.

    Writes the tables of ``refresh_catalog`` for the stored and for the merged catalog and
    returns what the merge changed for each offer (see ``exports.offer_changes``).
    """
    out = new_run_dir(spark, "merge_catalog", out_root)
    feed, arrived = load_table(spark, root, "catalog_feed"), F.col("exported_at") >= F.lit(since).cast("timestamp")
    stored, before = _store_catalog(catalog.winning_rows(feed.filter(~arrived)), f"{out}/stored")
    _, after = _store_catalog(catalog.upsert_latest(stored, feed.filter(arrived)), f"{out}/merged")
    return exports.offer_changes(before, after)


def offer_price_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and return each price of every offer with the period in which it applied."""
    history = exports.offer_price_history(load_table(spark, root, "catalog_feed"))
    return write_table(history, f"{new_run_dir(spark, 'offer_price_history', out_root)}/prices_history")


def check_offer_deletes(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Offers that order lines or attribute values still refer to (default: of all offers)."""
    return exports.check_offer_deletes(_win(spark, root), load_table(spark, root, "order_lists"), ids)


def root_categories(spark: SparkSession, root: str) -> DataFrame:
    """Top-level categories of the latest catalog: ``id, name``."""
    return catalog.root_categories(_win(spark, root, offers=False))


def child_categories(spark: SparkSession, root: str, parent_id: str | None = None) -> DataFrame:
    """Direct children of ``parent_id`` (default: the root with most children)."""
    win = _win(spark, root, offers=False)
    return catalog.child_categories(win, parent_id or busiest_root(win))


def search_products(spark: SparkSession, root: str, all_of=("widgets",), any_of=(), none_of=()) -> DataFrame:
    """Products whose names match the terms: ``product_id, name``."""
    feed = load_table(spark, root, "catalog_feed").drop("offers")
    cond = catalog.search_predicate(F.col("name"), list(all_of), list(any_of), list(none_of))
    return catalog.latest_rows_matching(feed, cond).select("product_id", "name")


def _category_rows(spark, root, category_id):
    """``(feed, category, winning rows in that category)``; the category defaults to the busiest."""
    feed = load_table(spark, root, "catalog_feed")
    cat = category_id or busiest_category(catalog.winning_rows(feed))
    return feed, cat, catalog.latest_rows_matching(feed, catalog.leaf_is(cat))


def offers_in_category(spark: SparkSession, root: str, category_id: str | None = None) -> DataFrame:
    """Offers of one leaf category (default: the busiest)."""
    _, cat, rows = _category_rows(spark, root, category_id)
    return catalog.offers_in_category(rows, cat)


def offers_by_manufacturer(spark: SparkSession, root: str, category_id: str | None = None,
                           manufacturer_id: str | None = None) -> DataFrame:
    """Offers of one category and one manufacturer (defaults: the busiest)."""
    _, cat, rows = _category_rows(spark, root, category_id)
    return catalog.offers_by_manufacturer(rows, cat, manufacturer_id or busiest_manufacturer(rows, cat))


def offers_by_price(spark: SparkSession, root: str, category_id: str | None = None, lo="20.00",
                    hi="200.00") -> DataFrame:
    """Offers of one category within an inclusive price range."""
    _, cat, rows = _category_rows(spark, root, category_id)
    return catalog.offers_by_price(rows, cat, lo, hi)


def offers_by_attribute(spark: SparkSession, root: str, category_id: str | None = None,
                        attribute_id: str | None = None, value: str | None = None) -> DataFrame:
    """Offers of one category carrying one attribute value (default: the most common)."""
    _, cat, rows = _category_rows(spark, root, category_id)
    if attribute_id is None:
        attribute_id, value = common_pairs(rows, cat, 1)[0]
    return catalog.offers_by_attribute(rows, cat, attribute_id, value)


def offers_by_attributes(spark: SparkSession, root: str, category_id: str | None = None,
                         pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Offers of one category carrying several attribute values together."""
    _, cat, rows = _category_rows(spark, root, category_id)
    return catalog.offers_by_attributes(rows, cat, pairs or offer_pairs(rows, cat, 2))


def catalog_browse(spark: SparkSession, root: str, category_id: str | None = None, all_of=(), any_of=(),
                   none_of=(), manufacturer_id: str | None = None, lo=None, hi=None, pairs=None) -> DataFrame:
    """Browse with every filter combined; by default the busiest category, its busiest
    manufacturer, prices up to 500.00 and its most common attribute value."""
    _, cat, rows = _category_rows(spark, root, category_id)
    if category_id is None and manufacturer_id is None and pairs is None and hi is None:
        manufacturer_id = busiest_manufacturer(rows, cat)
        hi = "500.00"
        pairs = common_pairs(rows, cat, 1)
    return catalog.catalog_browse(rows, cat, list(all_of), list(any_of), list(none_of), manufacturer_id, lo, hi, pairs)


def define_attributes(spark: SparkSession, root: str, category_name: str | None = None,
                      specs=DEFAULT_SPECS) -> DataFrame:
    """Typed attribute declarations for every category of a given name."""
    win = _win(spark, root, offers=False)
    if category_name is None:
        cat = busiest_category(_win(spark, root))
        category_name = catalog.category_names(win).filter(F.col("id") == F.lit(cat)).first()["name"]
    return catalog.define_attributes(win, category_name, list(specs))


def assign_attributes(spark: SparkSession, root: str, values: dict | None = None) -> DataFrame:
    """Every offer paired with every attribute named in ``values``, value stored as JSON text."""
    values = values or DEFAULT_VALUES
    win = _win(spark, root)
    offers = catalog.offers_table(win).select(F.col("id").alias("offer_id")).filter(F.col("offer_id").isNotNull()).distinct()
    attrs = catalog.category_attributes_table(win).filter(F.col("name").isin(list(values))).select(
        F.col("id").alias("category_attribute_id"), "name"
    ).filter(F.col("category_attribute_id").isNotNull())
    text = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(to_json_text(v)))])
    return catalog.pair_with_all(offers, attrs.select(
        "category_attribute_id", text[F.col("name")].alias("category_attribute_value")
    ).distinct())


def offer_matrix(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One seeded offer for every product and supplier pair."""
    win = _win(spark, root)
    products = win.select("product_id").distinct()
    suppliers = catalog.offers_table(win).filter(F.col("supplier_id").isNotNull()).select("supplier_id").distinct()
    return catalog.offer_matrix(products, suppliers, seed)


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    """Manufacturer ids looked up by manufacturer name for every product."""
    win = _win(spark, root, offers=False)
    rows = win.select("product_id", F.col("manufacturer.name").alias("_mname"))
    lookup = catalog.manufacturers_lookup(win)
    return catalog.resolve_keys(rows, lookup, "_mname", "manufacturer_id").select("product_id", "manufacturer_id")


# --------------------------------------------------------------------------- orders and ledgers


def client_orders(spark: SparkSession, root: str, client_id: str | None = None, date_from=None, date_to=None,
                  status: int | None = None) -> DataFrame:
    """A client's non-cart orders with totals (default: the busiest client)."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    cid = client_id or busiest_client(t["shop_orders"])
    return orders.client_orders(t["shop_orders"], t["order_lists"], cid, date_from, date_to, status)


def all_orders(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    """Every non-cart order with lines, with its total."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    return orders.all_orders(t["shop_orders"], t["order_lists"], date_from, date_to)


def orders_by_status(spark: SparkSession, root: str, status: int = 1, date_from=None, date_to=None) -> DataFrame:
    """Orders of one status (default: carts) with their totals."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    return orders.orders_by_status(t["shop_orders"], t["order_lists"], status, date_from, date_to)


def order_items(spark: SparkSession, root: str, order_id: str | None = None) -> DataFrame:
    """Lines of one order with product names (default: the order with most lines)."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    oid = order_id or busiest_order(t["order_lists"], t["shop_orders"])
    feed = load_table(spark, root, "catalog_feed")
    wanted = t["order_lists"].filter(F.col("order_id") == F.lit(oid)).select(F.col("product_offer_id").alias("_want"))
    # Only products that ever listed one of the order's offers can name them.
    listed = feed.select("product_id", F.explode("offers.id").alias("_oid")).join(
        bounded_broadcast(wanted.distinct()), F.col("_oid") == F.col("_want"), "left_semi"
    ).select("product_id").distinct()
    win = catalog.winning_rows(feed.join(bounded_broadcast(listed), "product_id", "left_semi"))
    offer_products = win.select(F.explode("offers.id").alias("offer_id"), F.col("name").alias("product_name"))
    return orders.order_items(t["order_lists"], offer_products, oid)


def client_recharges(spark: SparkSession, root: str, client_id: str | None = None, date_from=None,
                     date_to=None, status: int | None = None) -> DataFrame:
    """A client's top-up history (default: the client with most top-ups)."""
    r = load_table(spark, root, "recharge_transactions")
    return orders.client_recharges(r, client_id or topup_client(r), date_from, date_to, status)


def all_recharges(spark: SparkSession, root: str, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Every top-up, optionally within a period and one status."""
    return orders.all_recharges(load_table(spark, root, "recharge_transactions"), date_from, date_to, status)


def recharges_total(spark: SparkSession, root: str, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Total of top-ups, optionally within a period and one status."""
    return orders.recharges_total(load_table(spark, root, "recharge_transactions"), date_from, date_to, status)


def order_payments(spark: SparkSession, root: str, order_id: str | None = None, date_from=None, date_to=None,
                   status: int | None = None) -> DataFrame:
    """Payments of one order (default: the paid or cancelled order with most lines)."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    oid = order_id or busiest_order(t["order_lists"], t["shop_orders"])
    return orders.order_payments(t["shop_orders"], t["order_lists"], oid, date_from, date_to, status)


def all_payments(spark: SparkSession, root: str, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Every order payment, optionally within a period and one status."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    return orders.all_payments(t["shop_orders"], t["order_lists"], date_from, date_to, status)


def payments_total(spark: SparkSession, root: str, date_from=None, date_to=None, status: int | None = None) -> DataFrame:
    """Total of order payments, optionally within a period and one status."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    return orders.payments_total(t["shop_orders"], t["order_lists"], date_from, date_to, status)


def reconcile_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders that are unpaid, paid twice or paid another sum than their total, and payments without an order."""
    t = _tables(spark, root, ["shop_orders", "order_lists", "order_transactions"])
    return orders.reconcile_order_payments(t["shop_orders"], t["order_lists"], t["order_transactions"])


def cart_reminders(spark: SparkSession, root: str, created_before=None) -> DataFrame:
    """Abandoned carts that could be bought now, for a mailing to their clients."""
    t = _tables(spark, root, ["shop_orders", "order_lists", "accounts"])
    offers = catalog.listed_offers(catalog.offers_table(_win(spark, root)), "price", "available_count")
    return orders.cart_reminders(t["shop_orders"], t["order_lists"], t["accounts"], offers, created_before)


def recompute_balances(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write accounts whose balances are the sums of all their top-ups."""
    t = _tables(spark, root, ["accounts", "recharge_transactions"])
    out = new_run_dir(spark, "recompute_balances", out_root)
    return write_table(ledger.recompute_balances(t["accounts"], t["recharge_transactions"]), f"{out}/accounts")


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each client's stored balance against completed top-ups minus paid order totals."""
    t = _tables(spark, root, ["accounts", "recharge_transactions", "shop_orders", "order_lists"])
    return ledger.ledger_reconciliation(t["accounts"], t["recharge_transactions"], t["shop_orders"], t["order_lists"])


def apply_recharges(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Complete pending top-ups; write the new top-ups and accounts tables."""
    t = _tables(spark, root, ["accounts", "recharge_transactions"])
    out = new_run_dir(spark, "apply_recharges", out_root)
    new_accounts, new_recharges = ledger.apply_recharges(t["recharge_transactions"], t["accounts"], as_of)
    write_table(new_recharges, f"{out}/recharge_transactions")
    return write_table(new_accounts, f"{out}/accounts")


def restock_offers(spark: SparkSession, root: str, deliveries_path: str | None = None, fmt: str = "csv",
                   out_root: str | None = None) -> DataFrame:
    """Add delivered quantities to offer stock.

    The delivery file is read from ``deliveries_path``; without one, the lines of
    cancelled (returned) orders are written out as the delivery file first and read
    back, so the job always reads a file.
    """
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    out = new_run_dir(spark, "restock_offers", out_root)
    if deliveries_path is None:
        deliveries_path = f"{out}/deliveries"
        ledger.returned_goods(t["order_lists"], t["shop_orders"]).write.mode("errorifexists").option(
            "header", "true"
        ).csv(deliveries_path)
    deliveries = ledger.read_deliveries(spark, deliveries_path, fmt)
    offers = catalog.offers_table(_win(spark, root))
    return write_table(ledger.restock(offers, deliveries), f"{out}/offer_stock")


def append_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Append one pending 10.00 top-up per client to the top-up table.

    Only the new rows are written, as files of their own in the run folder; stored files
    are neither copied nor changed.  Returns the whole table, a scan of both places.
    """
    t = _tables(spark, root, ["accounts", "recharge_transactions"])
    target = f"{new_run_dir(spark, 'append_rows', out_root)}/recharge_transactions"
    ledger.append_rows(target, ledger.new_topups(t["accounts"], as_of), schema_of("recharge_transactions"))
    return t["recharge_transactions"].unionByName(spark.read.schema(schema_of("recharge_transactions")).parquet(target))


def _settlement_inputs(spark, root):
    t = _tables(spark, root, ["shop_orders", "order_lists", "accounts"])
    offers = catalog.offers_table(_win(spark, root))
    requests = settlement.cart_requests(t["shop_orders"], t["order_lists"])
    return t, offers, requests


def check_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each cart judged alone: total, balance covered, stock covered."""
    t, offers, requests = _settlement_inputs(spark, root)
    return settlement.check_orders(requests, t["order_lists"], t["accounts"], offers)


def settle_orders(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Settle every cart with lines; write balances, stock, orders and payments; return decisions."""
    t, offers, requests = _settlement_inputs(spark, root)
    offers, requests = cut_lineage(offers.select("id", "available_count")), cut_lineage(requests)
    out = new_run_dir(spark, "settle_orders", out_root)
    decisions = write_table(settlement.settle(requests, t["order_lists"], t["accounts"], offers), f"{out}/decisions")
    effects = settlement.settlement_effects(decisions, requests, t["order_lists"], t["accounts"], offers,
                                            t["shop_orders"], as_of)
    for name, df in effects.items():
        write_table(df, f"{out}/{name}")
    return decisions


def replay_shop_events(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replay pending top-ups, deliveries and cart payments in time order; write the shop's new tables; return the decisions."""
    t, offers, requests = _settlement_inputs(spark, root)
    recharges, deliveries = load_table(spark, root, "recharge_transactions"), load_table(spark, root, "deliveries")
    out = new_run_dir(spark, "replay_shop_events", out_root)
    stock = write_table(catalog.listed_offers(offers, "available_count"), f"{out}/stock_before")
    topups = ledger.applicable_recharges(recharges, t["accounts"])
    decisions = write_table(replay.replay(requests, t["order_lists"], t["accounts"], stock, topups, deliveries), f"{out}/decisions")
    effects = replay.replay_effects(decisions, requests, t["order_lists"], t["accounts"], stock, recharges, deliveries, t["shop_orders"])
    for name, df in effects.items():
        write_table(df, f"{out}/{name}")
    return decisions


# --------------------------------------------------------------------------- statements, audits, companions


def client_statements(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write and return all clients' account statements: top-ups and order payments in time order, with the balance after each."""
    t = _tables(spark, root, ["accounts", "recharge_transactions", "order_transactions", "shop_orders"])
    out = new_run_dir(spark, "client_statements", out_root)
    moved = write_table(insights.client_movements(
        t["accounts"], t["recharge_transactions"], t["order_transactions"], t["shop_orders"]), f"{out}/movements")
    return write_table(insights.client_statements(moved), f"{out}/statements")


def audit_order_prices(spark: SparkSession, root: str) -> DataFrame:
    """Paid order lines charged another unit price than the catalog had at the moment of purchase."""
    t = _tables(spark, root, ["shop_orders", "order_lists", "catalog_feed"])
    return insights.audit_order_prices(t["shop_orders"], t["order_lists"], t["catalog_feed"])


def bought_together(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every offer, the ``k`` offers most often bought in the same order."""
    t = _tables(spark, root, ["shop_orders", "order_lists"])
    return insights.bought_together(t["shop_orders"], t["order_lists"], k)


# --------------------------------------------------------------------------- integrity


def _quality_inputs(spark, root):
    t = _tables(spark, root, ["accounts", "shop_orders", "order_lists", "recharge_transactions"])
    return t["accounts"], t["shop_orders"], t["order_lists"], t["recharge_transactions"], _win(spark, root)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate ids in the shop tables."""
    return quality.check_unique(*_quality_inputs(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in columns declared NOT NULL."""
    return quality.check_not_null(*_quality_inputs(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose reference names no parent."""
    return quality.check_foreign_keys(*_quality_inputs(spark, root))


def check_values(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a value check (negative price or balance, non-positive top-up)."""
    a, _, _, r, win = _quality_inputs(spark, root)
    return quality.check_values(a, r, win)


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Strings longer than their declared length."""
    a, _, _, _, win = _quality_inputs(spark, root)
    return quality.check_types(a, win)


def check_deletes(spark: SparkSession, root: str, table: str = "accounts", ids: DataFrame | None = None) -> DataFrame:
    """Rows that child rows still refer to (default table: accounts)."""
    a, o, l, r, _ = _quality_inputs(spark, root)
    return quality.check_deletes(table, a, o, l, r, ids)


def integrity_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """All checks in one job.  The latest catalog rows, read by four of the checks, are
    stored once first; the violations are written as one table."""
    out = new_run_dir(spark, "integrity_report", out_root)
    a, o, l, r, win = _quality_inputs(spark, root)
    win = write_table(win, f"{out}/winning_rows")
    return write_table(quality.integrity_report(a, o, l, r, win), f"{out}/violations")


# --------------------------------------------------------------------------- initial load

SEED_VALUES = {"Color": "green", "Length": 123, "With box": True}
SEED_TOPUPS_PER_CLIENT = 5


def seed_shop(spark: SparkSession, root: str, seed: int = 42, as_of: str = DEFAULT_AS_OF,
              out_root: str | None = None) -> DataFrame:
    """Initial load of a fresh shop from the catalog files and the client list.

    Writes, parents first: clients, manufacturers, suppliers, categories, products,
    category attributes (Color, Length and With box declared on every leaf category),
    one offer per product and supplier with seeded price and stock, each offer's values
    for its own leaf's three attributes, five completed top-ups per client, and
    finally the clients with balances recomputed from their top-ups.  Every random
    value is a hash of the seed and the row's keys, so a rerun or a retried task
    writes the same shop.  Returns the clients with their balances.
    """
    out = new_run_dir(spark, "seed_shop", out_root)
    win = write_table(_win(spark, root), f"{out}/winning_rows")
    clients = ledger.distinct_accounts(load_table(spark, root, "accounts")).select(
        "id", "name", F.lit(None).cast("decimal(10,2)").alias("balance")
    )
    clients = write_table(clients, f"{out}/clients")
    write_table(catalog.manufacturers_table(win), f"{out}/manufacturers")
    suppliers = write_table(catalog.suppliers_table(win), f"{out}/suppliers")
    write_table(catalog.categories_table(win), f"{out}/categories")
    products = write_table(catalog.products_table(win), f"{out}/products")

    specs = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in DEFAULT_SPECS])
    leaves = products.select("category_id").filter(F.col("category_id").isNotNull()).distinct()
    attrs = leaves.select("category_id", F.explode(specs).alias("s")).select(
        catalog.digest_id(F.lit("attribute"), F.col("category_id"), F.col("s.name")).alias("id"),
        "s.name", "s.type", "category_id",
    )
    attrs = write_table(attrs, f"{out}/category_attributes")

    # Offers are by far the most rows. Their ids are hexadecimal digits, which this codec halves.
    supplier_ids = suppliers.select(F.col("id").alias("supplier_id"))
    offers = catalog.offer_matrix(products.select(F.col("id").alias("product_id")), supplier_ids, seed)
    write_table(offers, f"{out}/product_offers", compression="zstd")
    text = F.create_map(*[x for k, v in SEED_VALUES.items() for x in (F.lit(k), F.lit(to_json_text(v)))])
    value = F.struct(F.col("id").alias("category_attribute_id"), text[F.col("name")].alias("category_attribute_value"))
    # Products meet their category's few attributes before the suppliers, so that no offer is shuffled.
    described = products.select(F.col("id").alias("product_id"), "category_id").join(
        attrs.groupBy("category_id").agg(F.collect_list(value).alias("values")), "category_id"
    ).select("product_id", "values")
    values = catalog.pair_with_all(described, supplier_ids).select(
        catalog.matrix_offer_id(seed).alias("offer_id"), F.explode("values").alias("v")).select("offer_id", "v.*")
    write_table(values, f"{out}/product_offer_attributes", compression="zstd")

    n = F.explode(F.sequence(F.lit(1), F.lit(SEED_TOPUPS_PER_CLIENT))).alias("k")
    topups = clients.select(F.col("id").alias("client_id"), n).select(
        catalog.digest_id(F.lit(str(seed)), F.lit("topup"), F.col("client_id"), F.col("k").cast("string")).alias("id"),
        "client_id",
        (F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), F.col("client_id"), F.col("k")), F.lit(10_000)) / 100)
        .cast("decimal(10,2)").alias("sum"),
        F.lit(5).cast("int").alias("status"),
        F.lit(as_of).cast("timestamp").alias("date_created"),
        F.lit(as_of).cast("timestamp").alias("date_accepted"),
    )
    topups = write_table(topups, f"{out}/recharge_transactions")
    return write_table(ledger.recompute_balances(clients, topups), f"{out}/accounts")
