"""Top-ups and payments applied continuously as Structured Streaming queries.

Top-ups: pending top-ups with a positive sum and a known client are summed per
client in the state store (one key per client); every micro-batch publishes the
accounts with those sums added as a new table version, and a second query appends
each applied top-up, marked completed, to an append-only sink.  Both resume from
their checkpoints, so a top-up counts exactly once however often the job stops.

Payments: each micro-batch of arriving carts is settled all-or-nothing, in
``(date_created, id)`` order, against the balances and stock left by the previous
batch, with the same round-based settlement as the batch job.  A re-run of a batch
reads the version before it, so the result does not depend on retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.plans.shop import catalog, ledger, settlement
from tallyspark.schemas import TX_COMPLETED
from tallyspark.session import cut_lineage, new_run_dir
from tallyspark.sources.tables import load_table
from tallyspark.streaming import versions
from tallyspark.streaming.sources import read_stream

ACCOUNTS_DDL = "id string, name string, balance decimal(20,2)"
STOCK_DDL = "id string, available_count bigint"
DECISIONS_DDL = "order_id string, paid boolean, total decimal(31,2)"


def start_recharges(spark: SparkSession, root: str, out: str, as_of, stream_root: str | None = None,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the two top-up queries; returns them.  Accounts go to ``<out>/accounts``."""
    accounts = load_table(spark, root, "accounts")
    topups = read_stream(spark, stream_root or root, "recharge_transactions", max_files_per_trigger)
    applied = ledger.applicable_recharges(topups, accounts)

    sums = applied.groupBy("client_id").agg(F.sum("sum").alias("sum"))
    table = f"{out}/accounts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(ledger.add_to_balances(accounts, batch), table, batch_id)

    w1 = sums.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", f"{out}/_checkpoints/balances"
    )
    marked = applied.select(
        "id", "client_id", "sum",
        F.lit(TX_COMPLETED).cast("int").alias("status"),
        "date_created",
        F.lit(as_of).cast("timestamp").alias("date_accepted"),
    )
    w2 = marked.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{out}/_checkpoints/completed_topups"
    )
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    q1, q2 = w1.start(), w2.start(f"{out}/completed_topups")
    if available_now:
        q1.awaitTermination()
        q2.awaitTermination()
    return q1, q2


def stream_apply_recharges(spark: SparkSession, root: str, as_of: str = "2025-01-01T00:00:00Z",
                           out_root: str | None = None) -> DataFrame:
    """Consume the whole top-up stream; return the maintained accounts.

    Accounts with no applied top-up keep their balance (the published version only
    exists once a batch ran, so an empty stream returns the starting accounts).
    """
    out = new_run_dir(spark, "stream_apply_recharges", out_root)
    start_recharges(spark, root, out, as_of)
    got = versions.latest(spark, f"{out}/accounts", StructType.fromDDL(ACCOUNTS_DDL))
    if got is None:
        return ledger.add_to_balances(load_table(spark, root, "accounts"),
                                      spark.createDataFrame([], "client_id string, sum decimal(10,2)"))
    return got


def start_settlement(spark: SparkSession, root: str, out: str, as_of, stream_root: str | None = None,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start settling carts as they arrive; decisions go to ``<out>/decisions``."""
    order_lists = load_table(spark, root, "order_lists")
    accounts0 = load_table(spark, root, "accounts")
    offers0 = catalog.offers_table(catalog.winning_rows(load_table(spark, root, "catalog_feed")))
    orders = read_stream(spark, stream_root or root, "shop_orders", max_files_per_trigger)

    def settle_batch(batch: DataFrame, batch_id: int) -> None:
        acc = versions.latest(spark, f"{out}/balances", StructType.fromDDL(ACCOUNTS_DDL), before=batch_id)
        stock = versions.latest(spark, f"{out}/stock", StructType.fromDDL(STOCK_DDL), before=batch_id)
        acc = accounts0 if acc is None else acc
        stock = offers0.select("id", F.col("available_count").cast("bigint").alias("available_count")) \
            if stock is None else stock
        stock, requests = cut_lineage(stock), cut_lineage(settlement.cart_requests(batch, order_lists))
        decisions = settlement.settle(requests, order_lists, acc, stock)
        effects = settlement.settlement_effects(decisions, requests, order_lists, acc, stock, batch, as_of)
        versions.publish(decisions, f"{out}/decisions", batch_id)
        versions.publish(effects["accounts"], f"{out}/balances", batch_id)
        versions.publish(effects["offer_stock"], f"{out}/stock", batch_id)
        versions.publish(effects["payments"], f"{out}/payments", batch_id)

    w = orders.writeStream.foreachBatch(settle_batch).option("checkpointLocation", f"{out}/_checkpoints/settle")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_settle_orders(spark: SparkSession, root: str, as_of: str = "2025-01-01T00:00:00Z",
                         out_root: str | None = None) -> DataFrame:
    """Consume the whole order stream; return every decision (one row per cart with lines)."""
    out = new_run_dir(spark, "stream_settle_orders", out_root)
    start_settlement(spark, root, out, as_of)
    decisions = spark.read.parquet(f"{out}/decisions")
    return decisions.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(DECISIONS_DDL).fields])
