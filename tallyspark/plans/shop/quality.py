"""Data-quality jobs: the shop schema's constraints checked over whole tables.

Plain Parquet tables enforce no key, NULL, reference or value constraint, so each
constraint becomes a job that returns its violations.  Checks of keys share one shuffle: every
id that a table holds and every reference to it meet in one group (``key_uses``).  Every
other check is one filter per table; all checks of a report run as one union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.sizing import bounded_broadcast
from tallyspark.plans.shop.catalog import offers_table
from tallyspark.session import cut_lineage

NAME_LIMIT = 150
TYPE_LIMIT = 10
# Which column of which table refers to the ids of which other table: parent, child, column.
REFERENCES = (
    ("accounts", "shop_orders", "client_id"),
    ("accounts", "recharge_transactions", "client_id"),
    ("shop_orders", "order_lists", "order_id"),
    ("product_offers", "order_lists", "product_offer_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _keyed_tables(accounts, shop_orders, order_lists, recharges, win) -> dict[str, DataFrame]:
    return {
        "accounts": accounts,
        "shop_orders": shop_orders,
        "order_lists": order_lists,
        "recharge_transactions": recharges,
        "product_offers": offers_table(win),
    }


def key_uses(parents: dict[str, DataFrame], children: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id, rows, used_by``: each non-NULL id that a table of ``parents`` holds or ``children`` refer to.

    ``rows`` counts the rows that hold the id; bit k of ``used_by`` is set if column k of ``REFERENCES`` names it.  All
    tables go through one shuffle, and each task sends a hot key once.
    """
    def tagged(table: str, df: DataFrame, column: str, held: int, bit: int) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(column).alias("id"), F.lit(held).alias("held"), F.lit(bit).alias("bit"))

    rows = [tagged(name, df, "id", 1, 0) for name, df in parents.items()]
    rows += [tagged(parent, children[child], column, 0, 1 << k)
             for k, (parent, child, column) in enumerate(REFERENCES) if parent in parents and child in children]
    return _union(rows).filter(F.col("id").isNotNull()).groupBy("table_name", "id").agg(
        F.sum("held").alias("rows"), F.bit_or("bit").alias("used_by"))


def _repeated(uses: DataFrame) -> DataFrame:
    return uses.filter(F.col("rows") > 1).select("table_name", "id", "rows")


def check_unique(accounts, shop_orders, order_lists, recharges, win) -> DataFrame:
    """``table_name, id, rows`` for every non-NULL id held by more than one row."""
    return _repeated(key_uses(_keyed_tables(accounts, shop_orders, order_lists, recharges, win), {}))


def _flat(*arrays: Column) -> Column:
    """One array of the elements of all arrays that are not NULL."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def _attributes() -> Column:
    """The attributes of all offers of a catalog row."""
    return F.flatten(F.array_compact(F.col("offers.attributes")))


def check_not_null(accounts, shop_orders, order_lists, recharges, win) -> DataFrame:
    """``table_name, column_name, null_rows`` for declared NOT NULL columns holding NULLs."""
    checks = [
        ("accounts", "id", accounts, "id"),
        ("shop_orders", "id", shop_orders, "id"),
        ("order_lists", "id", order_lists, "id"),
        ("recharge_transactions", "id", recharges, "id"),
    ]
    parts = [
        df.agg(F.count_if(F.col(col).isNull()).alias("null_rows")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "null_rows"
        )
        for t, c, df, col in checks
    ]
    nulls = win.agg(
        F.sum(F.size(F.filter("offers", lambda o: o["id"].isNull()))).alias("offers"),
        F.sum(F.size(F.filter(_attributes(), lambda a: a["type"].isNull()))).alias("attributes"),
    )
    parts.append(nulls.select(F.inline(F.array(*(
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(n).alias("null_rows"))
        for t, c, n in (("product_offers", "id", "offers"), ("category_attributes", "type", "attributes"))
    )))))
    return _union(parts).filter(F.col("null_rows") > 0)


def _orphans(children: dict[str, DataFrame], uses: DataFrame) -> DataFrame:
    """The rows of ``children`` behind the ids that ``uses`` (a stored table) lists without a holder."""
    missing = bounded_broadcast(uses.filter(F.col("rows") == 0).select(F.col("table_name").alias("_parent"), F.col("id").alias("missing_value")))
    return _union([
        children[child].select("id", F.col(column).alias("_value")).join(
            missing, (F.col("_parent") == parent) & (F.col("_value") == F.col("missing_value"))
        ).select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "id", "missing_value")
        for parent, child, column in REFERENCES
    ])


def check_foreign_keys(accounts, shop_orders, order_lists, recharges, win) -> DataFrame:
    """``table_name, column_name, id, missing_value`` per child row naming no parent.

    The ids without a parent are found first and stored; child rows are then matched with them where they lie.
    """
    tables = _keyed_tables(accounts, shop_orders, order_lists, recharges, win)
    parents = {name: tables[name].select("id") for name in {r[0] for r in REFERENCES}}
    return _orphans(tables, cut_lineage(key_uses(parents, tables).filter(F.col("rows") == 0)))


def check_values(accounts, recharges, win) -> DataFrame:
    """``table_name, column_name, id`` of rows failing a value check (NULL passes)."""
    checks = [
        ("product_offers", "price", offers_table(win), F.col("price") < 0),
        ("accounts", "balance", accounts, F.col("balance") < 0),
        ("recharge_transactions", "sum", recharges, F.col("sum") <= 0),
    ]
    parts = [
        df.filter(bad).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "id")
        for t, c, df, bad in checks
    ]
    return _union(parts).distinct()


def check_types(accounts, win) -> DataFrame:
    """``table_name, column_name, id`` of strings longer than their declared length.

    All strings of a catalog row are checked together, so the catalog is scanned once.
    """

    def entry(table: str, column: str, id_: Column, text: Column, limit: int = NAME_LIMIT) -> Column:
        return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), id_.alias("id"),
                        (F.char_length(text) > limit).alias("too_long"))

    strings = _flat(
        F.array(entry("products", "name", F.col("product_id"), F.col("name")),
                entry("manufacturers", "name", F.col("manufacturer.id"), F.col("manufacturer.name"))),
        F.transform("category_path", lambda c: entry("categories", "name", c["id"], c["name"])),
        F.transform("offers", lambda o: entry("suppliers", "name", o["supplier_id"], o["supplier_name"])),
        F.transform(_attributes(), lambda a: entry("category_attributes", "type", a["category_attribute_id"], a["type"], TYPE_LIMIT)),
    )
    found = accounts.select(F.inline(F.array(entry("accounts", "name", F.col("id"), F.col("name")))))
    found = found.unionByName(win.select(F.inline(F.filter(strings, lambda s: s["too_long"]))))
    return found.filter("too_long").drop("too_long").distinct()


def check_deletes(table: str, accounts, shop_orders, order_lists, recharges, ids: DataFrame | None = None) -> DataFrame:
    """``table_name, id, child_table`` for rows that child rows still refer to.

    ``ids`` (column ``id``) restricts the candidates; by default every id of the table.
    """
    tables = {"accounts": accounts, "shop_orders": shop_orders, "order_lists": order_lists, "recharge_transactions": recharges}
    if table not in ("accounts", "shop_orders"):
        raise ValueError("table must be 'accounts' or 'shop_orders'")
    uses = key_uses({table: tables[table] if ids is None else ids}, tables).filter((F.col("rows") > 0) & (F.col("used_by") > 0))
    users = F.array_compact(F.array(*(
        F.when(F.col("used_by").bitwiseAND(1 << k) > 0, F.lit(child)) for k, (parent, child, _) in enumerate(REFERENCES) if parent == table)))
    return uses.select("table_name", "id", F.explode(users).alias("child_table"))


def integrity_report(accounts, shop_orders, order_lists, recharges, win) -> DataFrame:
    """Distinct union of all checks: ``check_name, table_name, column_name, id``."""
    tables = _keyed_tables(accounts, shop_orders, order_lists, recharges, win)
    faulty = cut_lineage(key_uses(tables, tables).filter(F.col("rows") != 1))
    parts = [
        _repeated(faulty).select(
            F.lit("unique").alias("check_name"), "table_name", F.lit("id").alias("column_name"), "id"
        ),
        check_not_null(accounts, shop_orders, order_lists, recharges, win).select(
            F.lit("not_null").alias("check_name"), "table_name", "column_name", F.lit(None).cast("string").alias("id")
        ),
        _orphans(tables, faulty).select(
            F.lit("foreign_key").alias("check_name"), "table_name", "column_name", "id"
        ),
        check_values(accounts, recharges, win).select(
            F.lit("value").alias("check_name"), "table_name", "column_name", "id"
        ),
        check_types(accounts, win).select(F.lit("type").alias("check_name"), "table_name", "column_name", "id"),
    ]
    return _union(parts).distinct()
