"""What successive catalog exports say about offers: price periods, changes, remaining references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.plans.shop.catalog import latest_first


def offer_price_history(catalog_feed: DataFrame) -> DataFrame:
    """``product_id, product_offer_id, price, date_start, date_end``: each price of an offer and its period.

    A price applies from the export that sets it to the product's first later export that
    changes it or leaves the offer out; ``date_end`` is NULL while it still applies.  Of several exports of a
    product at one time the one that ``winning_rows`` would pick counts.  All steps
    group by product first, so the feed is shuffled once.
    """
    w = latest_first(catalog_feed)
    versions = catalog_feed.select(
        "product_id", "exported_at", "offers", F.lag("exported_at").over(w).alias("next_at"), F.dense_rank().over(
            Window.partitionBy("product_id").orderBy(F.col("exported_at").desc())
        ).alias("version"),
    ).filter(F.col("next_at").isNull() | (F.col("next_at") > F.col("exported_at")))
    listed = versions.select("product_id", "exported_at", "next_at", "version", F.explode("offers").alias("o")).select(
        "product_id", F.col("o.id").alias("product_offer_id"), F.col("o.price").alias("price"), "exported_at", "next_at", "version"
    ).distinct()
    # Versions in a row keep the same distance to their row numbers; a gap changes it.
    price = ["product_id", "product_offer_id", "price"]
    run = F.col("version") - F.row_number().over(Window.partitionBy(*price).orderBy("version"))
    return listed.withColumn("run", run).groupBy(*price, "run").agg(
        F.min("exported_at").alias("date_start"), F.max_by("next_at", "exported_at").alias("date_end")
    ).drop("run")


def offer_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two offer tables, one row per product and offer in either.

    ``product_id, offer_id, change, old_price, new_price, old_count, new_count``; ``change`` is
    added, removed, changed (price, supplier or stock; NULL equals NULL) or unchanged.
    """
    def side(offers: DataFrame) -> DataFrame:
        return offers.select("product_id", "id", F.struct("price", "supplier_id", "available_count").alias("offer"))

    old, new = side(before).alias("old"), side(after).alias("new")
    both = old.join(new, (F.col("old.product_id") == F.col("new.product_id")) & F.col("old.id").eqNullSafe(F.col("new.id")), "full")
    change = (
        F.when(F.col("old.offer").isNull(), "added").when(F.col("new.offer").isNull(), "removed")
        .when(F.col("old.offer").eqNullSafe(F.col("new.offer")), "unchanged").otherwise("changed")
    )
    return both.select(
        F.coalesce("old.product_id", "new.product_id").alias("product_id"),
        F.coalesce("old.id", "new.id").alias("offer_id"),
        change.alias("change"),
        F.col("old.offer.price").alias("old_price"),
        F.col("new.offer.price").alias("new_price"),
        F.col("old.offer.available_count").alias("old_count"),
        F.col("new.offer.available_count").alias("new_count"),
    )


def check_offer_deletes(win: DataFrame, order_lists: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``id, child_table, child_rows`` for offers that other rows still refer to.

    ``win`` holds the latest catalog rows; ``ids`` (column ``id``) restricts the offers.  Order
    lines are counted per offer before the join, so a best-seller adds one row.
    """
    offers = win.select(F.explode("offers").alias("o")).filter(F.col("o.id").isNotNull()).groupBy(
        F.col("o.id").alias("id")
    ).agg(F.sum(F.coalesce(F.size("o.attributes"), F.lit(0))).alias("_values"))
    if ids is not None:
        offers = offers.join(ids.select("id").distinct(), "id", "left_semi")
    lines = order_lists.groupBy(F.col("product_offer_id").alias("id")).agg(F.count(F.lit(1)).alias("_lines"))
    children = F.array(*(
        F.struct(F.lit(t).alias("child_table"), F.col(n).alias("child_rows"))
        for t, n in (("order_lists", "_lines"), ("product_offer_attributes", "_values"))
    ))
    return offers.join(lines, "id", "left").select("id", F.inline(children)).filter(F.col("child_rows") > 0)
