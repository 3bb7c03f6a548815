"""The shop catalog: normalising catalog exports, browsing, filtering and search.

Catalog files carry one nested row per product per export.  For each product only
its latest export counts (``winning_rows``); every normalised table (categories,
manufacturers, suppliers, products, attributes, offers, offer attributes) derives
from those rows, so an offer dropped from the latest export is gone.

Browsing a category never joins the normalised tables back together: a product's
winning row already holds its offers, names and path, so a browse is one filter on
the leaf category followed by an ``explode``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyspark.functions.jsonvalue import json_value_key
from tallyspark.functions.text import name_tokens, reduce_terms
from tallyspark.operators.sizing import bounded_broadcast


def winning_rows(catalog_feed: DataFrame) -> DataFrame:
    """One row per ``product_id``: its latest export.

    A window partitioned by product (one shuffle, groups of a few versions each).
    Ties on ``exported_at`` are broken by a hash of the row, so the choice is
    the same on every recomputation and exact repeats collapse to one row.  A feed
    without its ``offers`` column gives the same rows, so jobs that need no offers
    drop them first and never read them.
    """
    w = latest_first(catalog_feed)
    return catalog_feed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_first(catalog_feed: DataFrame) -> WindowSpec:
    """Each product's exports, latest first; ties by a hash of all columns but the offers, then of these."""
    heads = [c for c in catalog_feed.columns if c != "offers"]
    ties = [F.xxhash64(*heads).desc()]
    if "offers" in catalog_feed.columns:
        ties.append(F.xxhash64("offers").desc())
    return Window.partitionBy("product_id").orderBy(F.col("exported_at").desc(), *ties)


def upsert_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newly arrived catalog exports into the stored latest rows, by product id.

    ``current`` holds one latest row per product (a previous ``winning_rows`` result)
    and ``incoming`` the rows of new export files; a product's row is replaced when an
    incoming export is later, and products absent from the new files are kept.
    """
    return winning_rows(current.unionByName(incoming))


def latest_rows_matching(catalog_feed: DataFrame, cond: Column) -> DataFrame:
    """The winning rows that satisfy ``cond``, shuffling only products that could qualify.

    A product whose latest export satisfies ``cond`` has at least one export that does,
    so the candidates are found by a map-side filter, the feed is cut to their rows with
    a broadcast semi-join when the candidate list is proven small, and only those rows
    go through ``winning_rows``.  The result equals ``winning_rows(feed).filter(cond)``.
    """
    from tallyspark.operators.sizing import fits

    candidates = catalog_feed.filter(cond).select("product_id").distinct()
    if fits(candidates):
        catalog_feed = catalog_feed.join(F.broadcast(candidates), "product_id", "left_semi")
    # Too many candidates to broadcast: a shuffled semi-join would cost as much as the
    # window itself, so the whole feed goes through it once instead.
    return winning_rows(catalog_feed).filter(cond)


def leaf_is(category_id: str) -> Column:
    """Predicate on catalog rows: the product's leaf category is ``category_id``."""
    return F.element_at("category_path", -1)["id"] == F.lit(category_id)


def _offers_exploded(win: DataFrame) -> DataFrame:
    return win.select("product_id", "exported_at", F.explode("offers").alias("o"))


def offers_table(win: DataFrame) -> DataFrame:
    """``id, product_id, price, supplier_id, available_count`` as carried."""
    return _offers_exploded(win).select(
        F.col("o.id").alias("id"),
        "product_id",
        F.col("o.price").alias("price"),
        F.col("o.supplier_id").alias("supplier_id"),
        F.col("o.available_count").alias("available_count"),
    )


def listed_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns``, one row per offer; if several products list an offer, the lowest product id counts."""
    listed = F.min(F.struct("product_id", *columns)).alias("listed")
    return offers.where("id is not null").groupBy("id").agg(listed).select("id", *[F.col(f"listed.{c}") for c in columns])


def _path_elements(win: DataFrame) -> DataFrame:
    """``id, name, parent_id, exported_at`` of every category in every path."""
    return win.select(
        "exported_at", F.posexplode("category_path").alias("pos", "c"), "category_path"
    ).select(
        F.col("c.id").alias("id"),
        F.col("c.name").alias("name"),
        F.when(F.col("pos") > 0, F.col("category_path")[F.col("pos") - 1]["id"]).alias("parent_id"),
        "exported_at",
    )


def _latest(name: str) -> Column:
    """The value of ``name`` in the latest row; of several latest rows, the greatest value."""
    return F.max_by(F.col(name), F.struct(F.col("exported_at"), F.col(name).alias("tie")))


def category_edges(win: DataFrame) -> DataFrame:
    """Distinct ``(id, parent_id)``: each path element and the element before it."""
    return _path_elements(win).select("id", "parent_id").distinct()


def category_names(win: DataFrame) -> DataFrame:
    """``id, name``: each category's name from the latest winning row containing it."""
    return _path_elements(win).groupBy("id").agg(_latest("name").alias("name"))


def _categories_where(win: DataFrame, cond: Column) -> DataFrame:
    """``id, name`` of categories with a path element that satisfies ``cond``, in one pass."""
    found = _path_elements(win).filter(F.col("id").isNotNull()).groupBy("id").agg(
        _latest("name").alias("name"), F.bool_or(cond).alias("_found")
    )
    return found.filter(F.col("_found")).select("id", "name")


def categories_table(win: DataFrame) -> DataFrame:
    """``id, name, parent_id``; one row per (category, parent) seen in winning paths."""
    return category_edges(win).join(category_names(win), "id").select("id", "name", "parent_id")


def root_categories(win: DataFrame) -> DataFrame:
    """Categories that open some path: ``id, name``."""
    return _categories_where(win, F.col("parent_id").isNull())


def child_categories(win: DataFrame, parent_id: str) -> DataFrame:
    """Direct children of ``parent_id``: ``id, name``."""
    return _categories_where(win, F.col("parent_id") == F.lit(parent_id))


def manufacturers_table(win: DataFrame) -> DataFrame:
    """``id, name`` of manufacturers named by winning rows; name from the latest row."""
    return win.filter(F.col("manufacturer.id").isNotNull()).groupBy(
        F.col("manufacturer.id").alias("id")
    ).agg(_latest("manufacturer.name").alias("name"))


def suppliers_table(win: DataFrame) -> DataFrame:
    """``id, name`` of suppliers named by winning offers; name from the latest row."""
    return _offers_exploded(win).filter(F.col("o.supplier_id").isNotNull()).groupBy(
        F.col("o.supplier_id").alias("id")
    ).agg(_latest("o.supplier_name").alias("name"))


def products_table(win: DataFrame) -> DataFrame:
    """``id, name, category_id`` (leaf), ``manufacturer_id`` of every winning row."""
    return win.select(
        F.col("product_id").alias("id"),
        "name",
        F.element_at("category_path", -1)["id"].alias("category_id"),
        F.col("manufacturer.id").alias("manufacturer_id"),
    )


def _attributes_exploded(win: DataFrame) -> DataFrame:
    return _offers_exploded(win).select(
        "product_id",
        F.col("o.id").alias("offer_id"),
        F.explode("o.attributes").alias("a"),
    )


def category_attributes_table(win: DataFrame) -> DataFrame:
    """Distinct ``id, name, type, category_id`` (the product's leaf) of offer attributes."""
    leaf = win.select("product_id", F.element_at("category_path", -1)["id"].alias("category_id"))
    return _attributes_exploded(win).join(leaf, "product_id").select(
        F.col("a.category_attribute_id").alias("id"),
        F.col("a.name").alias("name"),
        F.col("a.type").alias("type"),
        "category_id",
    ).distinct()


def offer_attributes_table(win: DataFrame) -> DataFrame:
    """``offer_id, category_attribute_id, category_attribute_value`` (JSON text as carried)."""
    return _attributes_exploded(win).select(
        "offer_id",
        F.col("a.category_attribute_id").alias("category_attribute_id"),
        F.col("a.value").alias("category_attribute_value"),
    )


# --------------------------------------------------------------------------- browsing

BROWSE_COLUMNS = ("offer_id", "price", "available_count", "supplier_name", "manufacturer_name", "product_name")


def _browse_rows(win: DataFrame, category_id: str) -> DataFrame:
    """Offers of products whose leaf category is ``category_id`` (not its subtree)."""
    leaf = F.element_at("category_path", -1)["id"]
    return win.filter(leaf == F.lit(category_id)).select(
        "product_id", "name", "manufacturer", F.explode("offers").alias("o")
    )


def _browse_select(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("o.id").alias("offer_id"),
        F.col("o.price").alias("price"),
        F.col("o.available_count").alias("available_count"),
        F.when(F.col("o.supplier_id").isNotNull(), F.col("o.supplier_name")).alias("supplier_name"),
        F.col("manufacturer.name").alias("manufacturer_name"),
        F.col("name").alias("product_name"),
    )


def _carries(attr_id: str, value: str) -> Column:
    """True when offer ``o`` has an attribute ``attr_id`` whose JSON value equals ``value``."""
    want = json_value_key(F.lit(value))
    return F.exists(
        F.col("o.attributes"),
        lambda a: (a["category_attribute_id"] == F.lit(attr_id)) & (json_value_key(a["value"]) == want),
    )


def _has_all_pairs(pairs: list[tuple[str, str]]) -> Column:
    """True when the offer ``o`` carries every distinct (attribute id, JSON value) pair."""
    out = F.lit(True)
    for attr_id, value in dict.fromkeys((a, v) for a, v in pairs):
        out = out & F.coalesce(_carries(attr_id, value), F.lit(False))
    return out


def catalog_browse(
    win: DataFrame,
    category_id: str,
    all_of: list[str] | None = None,
    any_of: list[str] | None = None,
    none_of: list[str] | None = None,
    manufacturer_id: str | None = None,
    lo=None,
    hi=None,
    pairs: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """One category's offers with any combination of filters applied together.

    Every filter is a predicate on the winning row or on the exploded offer, so the
    whole browse is one narrow map stage after ``winning_rows``.
    """
    rows = _browse_rows(win, category_id)
    if all_of or any_of or none_of:
        rows = rows.filter(search_predicate(F.col("name"), all_of or [], any_of or [], none_of or []))
    if manufacturer_id is not None:
        rows = rows.filter(F.col("manufacturer.id") == F.lit(manufacturer_id))
    if lo is not None:
        rows = rows.filter(F.col("o.price") >= F.lit(lo).cast("decimal(10,2)"))
    if hi is not None:
        rows = rows.filter(F.col("o.price") <= F.lit(hi).cast("decimal(10,2)"))
    if pairs:
        rows = rows.filter(_has_all_pairs(pairs))
    return _browse_select(rows)


def offers_in_category(win: DataFrame, category_id: str) -> DataFrame:
    """Offers of products whose leaf category is ``category_id``."""
    return catalog_browse(win, category_id)


def offers_by_manufacturer(win: DataFrame, category_id: str, manufacturer_id: str) -> DataFrame:
    """``offers_in_category`` restricted to one manufacturer."""
    return catalog_browse(win, category_id, manufacturer_id=manufacturer_id)


def offers_by_price(win: DataFrame, category_id: str, lo, hi) -> DataFrame:
    """``offers_in_category`` restricted to ``lo <= price <= hi``."""
    return catalog_browse(win, category_id, lo=lo, hi=hi)


def offers_by_attribute(win: DataFrame, category_id: str, attribute_id: str, value: str) -> DataFrame:
    """``offers_in_category`` restricted to offers carrying one attribute value."""
    return catalog_browse(win, category_id, pairs=[(attribute_id, value)])


def offers_by_attributes(win: DataFrame, category_id: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """``offers_in_category`` restricted to offers carrying every attribute value given."""
    if not pairs:
        raise ValueError("pairs must not be empty")
    return catalog_browse(win, category_id, pairs=pairs)


# --------------------------------------------------------------------------- search


def search_predicate(name: Column, all_of: list[str], any_of: list[str], none_of: list[str]) -> Column:
    """Full-text match of ``name`` against reduced term lists (see ``functions.text``)."""
    tokens = name_tokens(name)

    def holds(term: str) -> Column:
        return reduce(Column.__and__, (F.array_contains(tokens, F.lit(t)) for t in term.split(" ")))

    cond = name.isNotNull()
    for term in reduce_terms(all_of):
        cond = cond & holds(term)
    if any_of:
        cond = cond & reduce(Column.__or__, map(holds, reduce_terms(any_of)), F.lit(False))
    for term in reduce_terms(none_of):
        cond = cond & ~holds(term)
    return F.coalesce(cond, F.lit(False))


def search_products(win: DataFrame, all_of: list[str] | None = None, any_of: list[str] | None = None,
                    none_of: list[str] | None = None) -> DataFrame:
    """Products whose names match the terms: ``product_id, name``."""
    return win.filter(search_predicate(F.col("name"), all_of or [], any_of or [], none_of or [])).select(
        "product_id", "name"
    )


# --------------------------------------------------------------------------- seeding helpers


def define_attributes(win: DataFrame, category_name: str, specs: list[tuple[str, str]]) -> DataFrame:
    """Distinct ``(name, type, category_id)`` for each spec and each category named exactly so.

    The specs are a short literal list expanded on every matching category row, so no
    join is involved.
    """
    unique = list(dict.fromkeys((n, t) for n, t in specs))
    if not unique:
        raise ValueError("specs must not be empty")
    spec_arr = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in unique])
    cats = category_names(win).filter(F.col("name") == F.lit(category_name))
    return cats.select(F.explode(spec_arr).alias("s"), F.col("id").alias("category_id")).select(
        "s.name", "s.type", "category_id"
    ).distinct()


def resolve_keys(rows: DataFrame, lookup: DataFrame, name_col: str, out_col: str) -> DataFrame:
    """Replace ``name_col`` by the id of the lookup entry of that exact name.

    No match (or a NULL name) gives NULL.  A name matching several ids fails the job
    through ``raise_error`` when the offending row is evaluated, as a scalar subquery
    returning more than one row does.
    """
    grouped = lookup.groupBy(F.col("name").alias("_name")).agg(
        F.min("id").alias("_id"), F.count_distinct("id").alias("_n")
    )
    j = rows.join(bounded_broadcast(grouped), F.col(name_col) == F.col("_name"), "left")
    value = F.when(
        F.col("_n") > 1, F.raise_error(F.concat(F.lit("ambiguous name: "), F.col("_name")))
    ).otherwise(F.col("_id"))
    return j.withColumn(out_col, value.cast("string")).drop("_name", "_id", "_n")


def manufacturers_lookup(win: DataFrame) -> DataFrame:
    """Distinct ``(id, name)`` of manufacturers named by winning rows."""
    return win.select(F.col("manufacturer.id").alias("id"), F.col("manufacturer.name").alias("name")).filter(
        F.col("id").isNotNull()
    ).distinct()


def pair_with_all(rows: DataFrame, small: DataFrame, block_rows: int = 100_000, parts: int = 64) -> DataFrame:
    """Every row of ``rows`` with every row of ``small``, a list without repeats.

    ``small`` is packed into arrays that are exploded on each row of ``rows``. A list of at most ``block_rows``
    rows is one broadcast array, and ``rows`` is not shuffled. A longer list is cut into blocks; each row of ``rows``
    then meets every block, in one of ``parts`` tasks per block.
    """
    from tallyspark.operators.sizing import fits

    item, keep = F.struct(*small.columns), rows.columns
    if fits(small, block_rows):
        packed = F.broadcast(small.agg(F.collect_list(item).alias("_all")).select("_all", F.lit(0).alias("_block"), F.lit(0).alias("_part")))
        keyed = rows.select("*", F.lit(0).alias("_block"), F.lit(0).alias("_part"))
    else:
        blocks = -(-small.count() // block_rows)
        block = F.pmod(F.xxhash64(*small.columns), F.lit(blocks)).cast("int")
        packed = small.groupBy(block.alias("_block")).agg(F.collect_list(item).alias("_all"))
        packed = packed.select("_all", "_block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
        part = F.pmod(F.xxhash64(*keep), F.lit(parts)).cast("int")
        keyed = rows.select("*", part.alias("_part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    return keyed.join(packed, ["_block", "_part"]).select(*keep, F.explode("_all").alias("_s")).select(*keep, "_s.*")


def offer_matrix(products: DataFrame, suppliers: DataFrame, seed: int) -> DataFrame:
    """One offer per (product, supplier): ``product_id, supplier_id, id, price, available_count``.

    Price in [1, 1001) with cents and stock in 0..100 are pseudo-random but derived
    from a 64-bit hash of (seed, product, supplier), so the same seed gives the same
    values on any partitioning and after any task retry.  The id is a UUID-shaped
    digest of the same triple.
    """
    pairs = pair_with_all(products.select("product_id"), suppliers.select("supplier_id"))
    h1 = F.xxhash64(F.lit(seed), F.lit("price"), "product_id", "supplier_id")
    h2 = F.xxhash64(F.lit(seed), F.lit("stock"), "product_id", "supplier_id")
    return pairs.select(
        "product_id",
        "supplier_id",
        matrix_offer_id(seed).alias("id"),
        (F.lit(1) + F.pmod(h1, F.lit(100_000)) / 100).cast("decimal(10,2)").alias("price"),
        F.pmod(h2, F.lit(101)).cast("int").alias("available_count"),
    )


def matrix_offer_id(seed: int) -> Column:
    """The id that ``offer_matrix`` gives the offer of ``product_id`` and ``supplier_id``."""
    return digest_id(F.lit(str(seed)), F.col("product_id"), F.col("supplier_id"))


def digest_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from an MD5 digest of ``parts``: stable across reruns."""
    digest = F.md5(F.concat_ws("|", *parts))
    return F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )
