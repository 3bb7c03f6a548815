"""Shards of near-equal size that keep linked documents together.

Documents with one text form a group, and a group moves as a whole. Groups that share a line are linked: each has a few
links, the least hashes of its lines, so that near copies most likely share one. Labels spread along the links. In
each round a link favours the shard that holds most of its bytes, and a group moves to the shard its links favour, as far as
that shard's quota allows. A link counts the less the more groups share it; one that holds over a quarter of a shard counts for nothing.

Then the shards are evened. Linked groups are dealt into cells by their rarest link, other groups by their text. Shards above the
mean give up cells, and these and the cells without links go to the emptiest shards, largest first. The
driver decides over sums per shard and cell only, a table of fixed size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import new_run_dir, write_table

BUCKETS = 4096
CELLS = 4096  # for each shard


def line_links(text: Column, links: int = 2) -> Column:
    """The least hashes of the text's lines under several hash functions; lines without a word do not count."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x)) > 0)
    return F.array_compact(F.array(*[F.array_min(F.transform(lines, lambda x, k=k: F.xxhash64(x, F.lit(k)))) for k in range(links)]))


def even_shards(cells: list[tuple[int, bool, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(old shard, cell, new shard) of each cell, given as (bytes, linked, shard, cell)."""
    mean = sum(size for size, *_ in cells) / shards
    loads, placed, waiting = [0] * shards, [], []
    for size, linked, shard, _ in cells:
        loads[shard] += size if linked else 0
    for size, linked, shard, cell in sorted(cells):
        if linked and loads[shard] <= mean:
            placed.append((shard, cell, shard))
        else:
            loads[shard] -= size if linked else 0
            waiting.append((size, shard, cell))
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for size, old, cell in sorted(waiting, reverse=True):
        load, shard = emptiest[0]
        heapq.heapreplace(emptiest, (load + size, shard))
        placed.append((old, cell, shard))
    return placed


def _propagated(links: DataFrame, shards: int, quota: float, rounds: int, folder: str) -> DataFrame:
    """The shard of each linked unit after labels have spread along ``links`` (unit, bytes, link, members)."""
    state = links.select("unit", "bytes", F.pmod("unit", F.lit(shards)).cast("int").alias("shard")).distinct()
    for step in range(rounds):
        state = write_table(state, f"{folder}/round-{step}")
        around = links.select("unit", "link", "members").join(state, "unit")
        held = around.groupBy("link", "shard").agg(F.sum("bytes").alias("held"))
        favoured = held.groupBy("link").agg(F.max_by("shard", F.struct("held", F.xxhash64("link", "shard"))).alias("wish"))
        votes = around.join(favoured, "link").groupBy("unit", "wish").agg(F.sum(1 / F.col("members")).alias("weight"))
        wishes = votes.groupBy("unit").agg(F.max_by("wish", F.struct("weight", F.xxhash64("wish"))).alias("wish"))
        moves = state.join(wishes, "unit").withColumn("bucket", F.when(F.col("wish") != F.col("shard"), F.pmod(F.xxhash64("unit"), F.lit(BUCKETS))))
        moves = write_table(moves, f"{folder}/moves-{step}")
        if moves.where("bucket IS NOT NULL").isEmpty():
            break
        loads = state.groupBy("shard").agg(F.sum("bytes").alias("load")).withColumnRenamed("shard", "wish")
        wanted = moves.where("bucket IS NOT NULL").groupBy("wish", "bucket").agg(F.sum("bytes").alias("bytes"))
        wanted = wanted.withColumn("inflow", F.sum("bytes").over(Window.partitionBy("wish").orderBy("bucket"))).join(loads, "wish", "left")
        admitted = wanted.where(F.col("inflow") + F.coalesce("load", F.lit(0)) <= quota).select("wish", "bucket", F.lit(True).alias("moves"))
        state = moves.join(F.broadcast(admitted), ["wish", "bucket"], "left").select("unit", "bytes", F.when(F.col("moves"), F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return write_table(state, f"{folder}/propagated")


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", slack: float = 0.02, rounds: int = 4, out_root: str | None = None
) -> DataFrame:
    """The shard of each document and its slot there; equal texts go together, documents that share lines mostly do.

    The size of a document is the bytes of its text plus one; a null text has none. A group that exceeds the mean size of a
    shard by more than ``slack`` is divided. Rows that repeat an id get slots of their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "sharding", out_root)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    data = text.cast("binary")
    nodes = docs.select(
        F.col(id_col).alias("id"), (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("hash"), line_links(text).alias("links")
    )
    nodes = write_table(nodes, f"{folder}/nodes")
    key = ["hash", "text_crc32", "size"]
    mean = (nodes.agg(F.sum("size")).first()[0] or 0) / shards
    groups = nodes.groupBy(key).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"), F.first("links").alias("links"))
    large = groups.where(F.col("bytes") > mean * (1 + slack)).select(*key, F.lit(True).alias("divided"))  # fewer than there are shards

    whole = groups.where(F.col("bytes") <= mean * (1 + slack)).select(F.xxhash64(*key).alias("unit"), "bytes", F.explode(F.array_distinct("links")).alias("link"))
    whole = write_table(whole, f"{folder}/links")
    shared = write_table(whole.groupBy("link").agg(F.count(F.lit(1)).alias("members"), F.sum("bytes").alias("held")).where("members > 1"), f"{folder}/shared")
    common = shared.where(F.col("held") > mean / 4).select("link")  # fewer than eight a shard, as a group has two links
    rarer = whole.join(F.broadcast(common), "link", "left_anti")
    links = write_table(rarer.join(shared.drop("held"), "link"), f"{folder}/rarer")
    spread = _propagated(links, shards, mean * 1.25, rounds, folder).select("unit", "shard")
    rarest = links.groupBy("unit").agg(F.min_by("link", F.struct("members", "link")).alias("link"))
    linked = spread.join(rarest, "unit").select("unit", "shard", (F.pmod("link", F.lit(CELLS)) + CELLS).cast("int").alias("cell"))

    unit = F.when(F.col("divided"), F.xxhash64("id", "hash")).otherwise(F.xxhash64(*key))
    units = nodes.join(F.broadcast(large), key, "left").select("id", "size", "text_crc32", unit.alias("unit"))
    free_cell = F.pmod(F.xxhash64("unit"), F.lit(CELLS)).cast("int")
    celled = units.join(linked, "unit", "left").select(
        "id", "size", "text_crc32", F.coalesce("shard", F.pmod("unit", F.lit(shards)).cast("int")).alias("old"), F.coalesce("cell", free_cell).alias("cell")
    )
    celled = write_table(celled, f"{folder}/cells")
    sums = celled.groupBy("old", "cell").agg(F.sum("size").alias("bytes")).collect()  # 2 * CELLS rows a shard at most
    moved = even_shards([(r.bytes, r.cell >= CELLS, r.old, r.cell) for r in sums], shards)
    placed = celled.join(F.broadcast(spark.createDataFrame(moved, "old int, cell int, shard int")), ["old", "cell"])
    bucketed = placed.withColumn("bucket", F.pmod(F.xxhash64("id", F.lit(0)), F.lit(BUCKETS)).cast("int"))
    counts = bucketed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32"))
    return bucketed.withColumn("nth", nth).join(F.broadcast(offsets), ["shard", "bucket"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot")
    )
