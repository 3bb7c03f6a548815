"""Choosing documents so that every source holds its weight in a training mix.

A source's target is its share of all words by weight, up to ``most_repeats`` times its own words. All its documents are taken as often as
they fit whole, and the rest of the target is met by the documents whose hash lies under a threshold. The threshold comes from histograms: words are summed
by source and range of hashes, and only the range in which the target is reached is divided further, until one hash is left.
So nothing is sorted, and a source with a third of all documents costs each task one partial sum for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.ordering import with_global_index
from tallyspark.operators.sizing import bounded_broadcast
from tallyspark.session import new_run_dir, write_table

#: Hashes have 60 bits and are divided 12 bits at a time, so a source has at most 4096 sums at once.
_HASH_BITS = 60
_STEP_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """``target`` of each source, given its ``key`` and ``source_size``.

    Weights go to the sources in the order of their keys and start again after the last. What a source cannot take, because its target
    would exceed ``most_repeats`` times its size, is shared among the others by weight.
    """
    numbered, _ = with_global_index(sizes, [F.col("key")])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("idx") % len(weights) + 1).cast("int"))
    weighted = numbered.select("key", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most"))
    share, n_full = 0.0, -1
    while True:  # the share only grows, and so does the number of full sources
        full = F.col("most") <= F.col("weight") * share
        total, taken, open_weight, now_full = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if now_full == n_full or not open_weight:
            return weighted.select("key", "source_size", F.when(full, F.col("most")).otherwise(F.col("weight") * share).cast("double").alias("target"))
        share, n_full = (total - taken) / open_weight, now_full


def _thresholds(docs: DataFrame, budgets: DataFrame, folder: str) -> DataFrame:
    """``key, edge, edge_taken``: under the hash ``edge`` lie documents of about ``budget`` words; those at the edge are taken if that comes nearer."""
    open_ranges, found, left_bits = budgets.select("key", "budget", F.lit(0).cast("long").alias("range")), None, _HASH_BITS
    while left_bits:
        inside = docs.join(bounded_broadcast(open_ranges), "key").where(F.shiftright("hash", left_bits) == F.col("range"))
        left_bits -= _STEP_BITS
        sums = inside.groupBy("key", "budget", F.shiftright("hash", left_bits).alias("range")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("edge"), (F.min("hash") == F.max("hash")).alias("single")
        )
        so_far = F.sum("words").over(Window.partitionBy("key").orderBy("range"))
        reached = sums.withColumn("rest", F.col("budget") - (so_far - F.col("words"))).where("rest > 0 and rest <= words")
        reached = write_table(reached.select("key", "range", "rest", "words", "edge", "single"), f"{folder}/{left_bits}")
        edges = reached.where("single").select("key", "edge", (F.col("rest") * 2 >= F.col("words")).alias("edge_taken"))
        found = edges if found is None else found.union(edges)
        open_ranges = reached.where("not single").select("key", F.col("rest").alias("budget"), "range")
        if open_ranges.isEmpty():
            break
    return found


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most_repeats: int = 3,
    out_root: str | None = None,
) -> DataFrame:
    """``size``, ``source_size``, ``target`` and ``taken`` of each row: words of its text, of its source, wanted of its source, and taken of it.

    ``taken`` is a multiple of ``size``: documents are taken whole, so a source misses its target by half a document at most. The choice depends on the ids
    alone; a smaller target takes a part of what a larger one takes.

    A null text has no words. Null sources are one source, the last. Rows with one id are taken together, which may
    widen the miss to half of their words. An empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "mix", out_root)
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("~"))  # never null; null sorts last
    hashed = F.shiftrightunsigned(F.xxhash64(id_col), 64 - _HASH_BITS)
    sized = write_table(docs.select(F.col(id_col).alias("id"), key.alias("key"), words.alias("size"), hashed.alias("hash")), f"{folder}/sizes")

    targets = source_targets(sized.groupBy("key").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("repeats", repeats).withColumn("budget", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long"))
    targets = write_table(targets, f"{folder}/targets")
    edges = _thresholds(sized, targets.where("budget > 0"), f"{folder}/ranges")
    plan = targets.join(edges, "key", "left")

    once_more = F.coalesce((F.col("hash") < F.col("edge")) | ((F.col("hash") == F.col("edge")) & F.col("edge_taken")), F.lit(False))
    taken = F.col("size") * (F.col("repeats") + once_more.cast("long"))
    return sized.join(bounded_broadcast(plan), "key").select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))
