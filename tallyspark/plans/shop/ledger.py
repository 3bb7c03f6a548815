"""Batch ledger maintenance: balances, top-ups, restocking, appended rows.

Each job takes the request rows as a DataFrame and returns new versions of the
affected tables; nothing is updated in place.  Per-client and per-offer sums are
hash aggregates with partial aggregation before the shuffle, so a reseller account
with a huge number of top-ups or a best-selling offer costs one partial sum per map
task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.schemas import ORDER_CANCELLED, ORDER_PAID, TX_COMPLETED, TX_IN_PROGRESS


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with exact repeats collapsed."""
    return accounts.dropDuplicates()


def recompute_balances(accounts: DataFrame, recharges: DataFrame) -> DataFrame:
    """Overwrite each balance with the sum of all the client's top-ups, whatever their status.

    Clients without top-ups keep their balance; payments are not subtracted.  Idempotent.
    """
    sums = recharges.groupBy(F.col("client_id").alias("_cid")).agg(
        F.sum("sum").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    acc = distinct_accounts(accounts)
    j = acc.join(sums, acc["id"] == sums["_cid"], "left")
    return j.select(
        "id",
        "name",
        F.when(F.col("_n").isNotNull(), F.col("_sum")).otherwise(F.col("balance")).cast("decimal(20,2)").alias("balance"),
    )


def applicable_recharges(recharges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pending top-ups (status 1) with a positive sum and a known client."""
    ids = distinct_accounts(accounts).select(F.col("id").alias("_aid")).distinct()
    return recharges.filter(
        (F.col("status") == F.lit(TX_IN_PROGRESS)) & (F.col("sum") > 0)
    ).join(ids, F.col("client_id") == F.col("_aid"), "left_semi")


def add_to_balances(accounts: DataFrame, applied: DataFrame) -> DataFrame:
    """Accounts with the sums of ``applied`` top-ups added (a NULL balance stays NULL)."""
    sums = applied.groupBy(F.col("client_id").alias("_cid")).agg(F.sum("sum").alias("_add"))
    acc = distinct_accounts(accounts)
    j = acc.join(sums, acc["id"] == sums["_cid"], "left")
    return j.select(
        "id",
        "name",
        F.when(F.col("_add").isNotNull(), F.col("balance") + F.col("_add"))
        .otherwise(F.col("balance"))
        .cast("decimal(20,2)")
        .alias("balance"),
    )


def apply_recharges(recharges: DataFrame, accounts: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Complete pending top-ups and add them to balances.

    Returns ``(new_accounts, new_recharges)``: applied top-ups get status 5 and
    ``date_accepted = as_of``; all other rows are unchanged.  Double submissions have
    distinct ids and are both applied.
    """
    applied = applicable_recharges(recharges, accounts)
    new_accounts = add_to_balances(accounts, applied)
    flag = applied.select(F.col("id").alias("_applied"))
    marked = recharges.join(flag, recharges["id"] == flag["_applied"], "left")
    hit = F.col("_applied").isNotNull()
    new_recharges = marked.select(
        "id",
        "client_id",
        "sum",
        F.when(hit, F.lit(TX_COMPLETED)).otherwise(F.col("status")).cast("int").alias("status"),
        "date_created",
        F.when(hit, F.lit(as_of).cast("timestamp")).otherwise(F.col("date_accepted")).alias("date_accepted"),
    )
    return new_accounts, new_recharges


def returned_goods(order_lists: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Deliveries stand-in: ``offer_id, quantity`` per line of a cancelled (returned) order."""
    returned = shop_orders.filter(F.col("status") == F.lit(ORDER_CANCELLED)).select(F.col("id").alias("_oid"))
    return order_lists.join(returned, F.col("order_id") == F.col("_oid"), "left_semi").select(
        F.col("product_offer_id").alias("offer_id"), F.col("count").alias("quantity")
    )


def restock(offers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Offers with delivered quantities added: ``id, available_count`` (bigint).

    NULL quantities are skipped; a NULL stored count stays NULL; deliveries naming
    no offer change nothing.
    """
    add = deliveries.groupBy(F.col("offer_id").alias("_oid")).agg(F.sum("quantity").alias("_q"))
    j = offers.join(add, offers["id"] == add["_oid"], "left")
    return j.select(
        "id",
        (F.col("available_count").cast("bigint") + F.coalesce(F.col("_q"), F.lit(0)).cast("bigint")).alias("available_count"),
    )


def read_deliveries(spark, path: str, fmt: str = "csv") -> DataFrame:
    """A delivery file: ``offer_id string, quantity bigint`` (CSV with a header, JSON or Parquet)."""
    reader = spark.read.schema("offer_id string, quantity bigint").format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def new_topups(accounts: DataFrame, as_of, amount: str = "10.00") -> DataFrame:
    """One pending top-up per distinct account, with a generated id and no acceptance date.

    Ids are a deterministic UUID-shaped digest of (client, time), so a recomputed task
    regenerates the same ids.
    """
    from tallyspark.plans.shop.catalog import digest_id

    ids = distinct_accounts(accounts).select(F.col("id").alias("client_id")).distinct()
    return ids.select(
        digest_id(F.lit("topup"), F.col("client_id"), F.lit(str(as_of))).alias("id"),
        "client_id",
        F.lit(amount).cast("decimal(10,2)").alias("sum"),
        F.lit(TX_IN_PROGRESS).cast("int").alias("status"),
        F.lit(as_of).cast("timestamp").alias("date_created"),
    )


def conform_to(rows: DataFrame, schema) -> DataFrame:
    """Cast ``rows`` to ``schema``: matching columns cast, omitted columns NULL, extras refused."""
    extra = set(rows.columns) - set(schema.fieldNames())
    if extra:
        raise ValueError(f"columns not in the target table: {sorted(extra)}")
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def append_rows(target_path: str, rows: DataFrame, schema) -> None:
    """Append ``rows``, cast to the table's types, as new files; stored files are not rewritten."""
    conform_to(rows, schema).write.mode("append").parquet(target_path)


def ledger_reconciliation(accounts: DataFrame, recharges: DataFrame, shop_orders: DataFrame,
                          order_lists: DataFrame) -> DataFrame:
    """Stored balance against the ledgers, per distinct account.

    ``id, name, balance, topups, payments, expected, difference``: ``topups`` sums the
    client's completed top-ups, ``payments`` the totals of its paid orders (exact sums of
    ``count * actual_unit_price``, NULL terms skipped), ``expected = topups - payments``
    and ``difference = balance - expected`` (NULL when the balance is NULL).  Every sum is
    a hash aggregate with partial aggregation, so a reseller account with a huge number
    of orders adds one partial row per task.
    """
    topups = recharges.filter(F.col("status") == F.lit(TX_COMPLETED)).groupBy(
        F.col("client_id").alias("_tc")
    ).agg(F.sum("sum").alias("_topups"))
    line_totals = order_lists.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.col("count") * F.col("actual_unit_price")).alias("_t")
    )
    paid = shop_orders.filter(F.col("status") == F.lit(ORDER_PAID)).select(F.col("id").alias("_oid"), "client_id")
    payments = paid.join(line_totals, F.col("_oid") == F.col("order_id")).groupBy(
        F.col("client_id").alias("_pc")
    ).agg(F.sum("_t").alias("_payments"))
    acc = distinct_accounts(accounts)
    j = acc.join(topups, acc["id"] == topups["_tc"], "left").join(payments, acc["id"] == payments["_pc"], "left")
    t = F.coalesce(F.col("_topups"), F.lit(0)).cast("decimal(20,2)")
    p = F.coalesce(F.col("_payments"), F.lit(0)).cast("decimal(38,2)")
    expected = (t - p).cast("decimal(38,2)")
    return j.select(
        "id", "name", "balance",
        t.alias("topups"),
        p.alias("payments"),
        expected.alias("expected"),
        (F.col("balance") - expected).cast("decimal(38,2)").alias("difference"),
    )
