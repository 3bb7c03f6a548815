"""Serving orders all-or-nothing from shared resources, with the result of serving them one by one.

Each order demands amounts of one or more resources (a client's money, the stock of an offer) and is served
only if every one still holds enough at the order's moment.  Done one at a time this is serial, and a single
running sum is wrong, because a refused order takes nothing.  Here orders are decided in rounds:

* An order is **served** when it fits even if all earlier open orders are served, and **refused** when it
  does not fit beside those already served before it.  Both follow from running sums per resource.
* A resource that holds enough for all its open orders cannot refuse any, so its rows are dropped.
* Open orders that share no scarce resource, not even through others, cannot affect each other.  Such
  independent groups are replayed one by one inside a task, many groups to a task.  Only groups too large
  for a task go through another round, which always decides at least their earliest order.

A long chain of orders, each sharing a resource with the next, is thus one group and needs no round for each.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.operators.running import has_hot_key, running_sums
from tallyspark.session import cut_lineage

# Demand rows of independent groups that one task replays.
REPLAY_ROWS = 200_000


def _replay(rows: pa.Table) -> pa.Table:
    """Serve the open orders of whole groups in turn; ``taken`` are amounts of orders served before."""
    rows = rows.sort_by([("date_created", "ascending"), ("order_id", "ascending")])
    used: dict[str, int] = defaultdict(int)
    demands: dict[str, list[tuple[str, int, int, int]]] = defaultdict(list)
    for order, *demand in zip(*(rows.column(c).to_pylist() for c in ("order_id", "res", "amt", "taken", "cap")), strict=True):
        demands[order].append(tuple(demand))
    ids, served = [], []
    for order, own in demands.items():
        is_open = not any(taken for _, _, taken, _ in own)
        fits = all(used[res] + amt <= cap for res, amt, _, cap in own)
        for res, amt, taken, _ in own:
            used[res] += taken if not is_open else amt if fits else 0
        if is_open:
            ids.append(order)
            served.append(fits)
    return pa.table({"order_id": pa.array(ids, pa.string()), "served": pa.array(served, pa.bool_())})


def _replayed(rows: DataFrame, n_rows: int, group: str) -> DataFrame:
    tasks = -(-n_rows // REPLAY_ROWS)
    return rows.withColumn("_task", F.pmod(F.xxhash64(group), F.lit(tasks))).groupBy("_task").applyInArrow(
        _replay, "order_id string, served boolean")


def serve_in_turn(demands: DataFrame, split: bool | None = None, replay_rows: int = REPLAY_ROWS) -> DataFrame:
    """The orders that are served, as ``order_id``.

    ``demands``: one row per order and resource, ``order_id, date_created, res, amt, cap``.  ``amt`` is positive, with at
    most two decimals; ``cap`` is what the resource would hold at the order's moment if none of the orders were served, and
    may change between them.  Orders take their turn by ``(date_created, order_id)``.  A NULL amount or cap refuses the order.
    ``split`` tells whether running sums cut hot resources across tasks; by default one count decides.  Groups of up to
    ``replay_rows`` demand rows are replayed in a task.
    """
    demands = cut_lineage(demands.select("order_id", "date_created", "res", "amt", "cap"))
    if split is None:
        split = has_hot_key(demands, "res")
    hopeless = demands.where(~F.coalesce(F.col("amt") <= F.col("cap"), F.lit(False))).select("order_id")
    cents = [F.ceil(F.col("amt") * 100).cast("long").alias("amt"), F.lit(0).cast("long").alias("taken")]
    # What is left fits its resource, so it fits a long as well as stored money and stock do.
    rows = demands.join(hopeless, "order_id", "left_anti").select(
        "order_id", "date_created", "res", *cents, F.floor(F.col("cap") * 100).cast("long").alias("cap"))
    found: list[DataFrame] = []
    while True:
        # Rows of served orders stay, with amt 0, as long as open orders compete for the resource.
        summed = cut_lineage(running_sums(rows, "res", ["date_created", "order_id"], ["amt", "taken"], split=split))
        is_open, fits = F.col("taken") == 0, F.col("run_amt") + F.col("run_taken") <= F.col("cap")
        decided = summed.where(is_open).groupBy("order_id").agg(
            F.bool_and(fits).alias("served"), F.bool_or(F.col("amt") + F.col("run_taken") > F.col("cap")).alias("_refused")
        ).where("served or _refused").select("order_id", "served")
        decided = cut_lineage(decided)
        found.append(decided)
        scarce = summed.where(is_open & ~fits).select("res").distinct()
        left = summed.join(scarce, "res", "left_semi").join(decided, "order_id", "left").where("served is null or served")
        now_served = F.coalesce("served", F.lit(False))
        rows = cut_lineage(left.select(
            "order_id", "date_created", "res", F.when(now_served, 0).otherwise(F.col("amt")).cast("long").alias("amt"),
            F.when(now_served, F.col("amt")).otherwise(F.col("taken")).alias("taken"), "cap"))
        n_open, n_rows = rows.agg(F.count_if(F.col("taken") == 0), F.count(F.lit(1))).first()
        if not n_open:
            break
        if n_rows <= replay_rows:
            found.append(cut_lineage(_replayed(rows.withColumn("_all", F.lit(0)), n_rows, "_all")))
            break
        links = rows.where("taken = 0").select(F.concat(F.lit("order "), "order_id"), F.concat(F.lit("res "), "res"))
        groups = connected_components(links).select(F.col("node").alias("_node"), F.col("component").alias("_group"))
        grouped = rows.withColumn("_node", F.concat(F.lit("res "), "res")).join(groups, "_node").drop("_node")
        sizes = grouped.groupBy("_group").count()
        small = sizes.where(F.col("count") <= replay_rows).select("_group")
        n_small = sizes.where(F.col("count") <= replay_rows).agg(F.sum("count")).first()[0]
        if n_small:
            found.append(cut_lineage(_replayed(grouped.join(small, "_group", "left_semi"), n_small, "_group")))
            rows = cut_lineage(grouped.join(small, "_group", "left_anti").select(rows.columns))
            if rows.isEmpty():
                break
    served = found[0]
    for more in found[1:]:
        served = served.union(more)
    return served.where("served").select("order_id")
