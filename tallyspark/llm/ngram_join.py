"""Exact Jaccard self-join of texts on word n-grams, by prefix filters under several token orders.

A text is the set of its distinct word n-grams (shingles). If two sets are similar enough, then
under *any* total order of all shingles they share one among the first few of each set, its prefix. One
order finds candidates by a join on prefix shingles; a candidate must then share prefix
shingles under every other order too, and only pairs that pass all filters are verified on
the full sets. A few parity bits of each set drop most pairs that differ too much before the sets are built. All orders put rare shingles first, so that stock phrases and passages found in many
documents bring no candidates. Rarity is estimated from counts over the whole corpus in two tables of fixed size:
one of words, whose shares multiply to that of a shingle, and one of shingles, which shows frequent ones made of rare words.

Only connected groups are wanted, so pairs inside a group are not all compared. Equal sets are one
candidate. First every set is compared with one leader per shared shingle, the set where it comes earliest.
After that, only pairs of different groups are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.llm.membership import may_hold, slot, slots_taken
from tallyspark.llm.words import mix, slices, window_hashes, word_hashes
from tallyspark.session import new_run_dir, write_table

#: Words and shingles are counted in so many counters each, by the highest bits of their hash.
COUNTER_BITS = 20
_COUNTERS = 1 << COUNTER_BITS
_BLOCK = 4096
#: A shingle is one number: its frequency class in the highest byte, then 56 bits of its hash.
_CLASS_BITS = np.uint64(56)


def prefix_length(percent: int, n: int) -> int:
    """So many first shingles of a set of ``n`` hold one of any similar set."""
    return n - -(-percent * n // 100) + 1


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Rarity:
    """Estimated shares of words and shingles in the corpus, as binary logarithms."""

    words: np.ndarray
    #: -128 for counters that no frequent shingle stands out of.
    shingles: np.ndarray

    def shingles_of(self, words: np.ndarray, width: int) -> np.ndarray:
        """All windows of ``width`` words as numbers that sort by frequency class, then by hash."""
        hashes, shares = window_hashes(words, width), self.words[_counter(words)].astype(np.int16)
        share = sum(shares[k : k + len(hashes)] for k in range(width))
        share = np.maximum(share, self.shingles[_counter(hashes)])
        return (share + 127).clip(0, 127).astype(np.uint64) << _CLASS_BITS | hashes >> np.uint64(8)

    def sets(self, texts: pa.Array, width: int) -> Iterator[np.ndarray]:
        """The sorted distinct shingles of each text; a text of fewer words is one shingle."""
        for _, data, at in slices(texts):
            words, first = word_hashes(data, at)
            whole = self.shingles_of(words, width)
            for start, end in zip(first, first[1:], strict=False):
                found = np.sort(whole[start : end - width + 1] if end - start >= width else self.shingles_of(words[start:end], end - start) if end > start else whole[:0])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def corpus_rarity(texts: DataFrame, width: int) -> Rarity:
    """Count all words and shingles of the corpus; each task sends its counters once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _COUNTERS), dtype=np.uint32)
        for batch in batches:
            for _, data, at in slices(batch.column(1)):
                words, _ = word_hashes(data, at)
                # Windows over the border of two texts are counted too: any order is a right one.
                for k, hashes in enumerate((words, window_hashes(words, width))):
                    total[k] += np.bincount(_counter(hashes), minlength=_COUNTERS).astype(np.uint32)
        if total.any():
            blocks = [b.tobytes() for b in total.reshape(-1, _BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    total = np.zeros((2 * _COUNTERS // _BLOCK, _BLOCK), dtype=np.uint64)
    for row in texts.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():  # 512 rows at most
        total[row.block] = np.frombuffer(bytes(row.counts), dtype=np.uint64)
    total = total.reshape(2, _COUNTERS)
    share = np.log2(np.maximum(total, 1) / np.maximum(total.sum(axis=1, keepdims=True), 1))
    share[1][total[1] <= 2 * total[1].mean()] = -128
    return Rarity(*np.floor(share).astype(np.int8))


def _prefix(shingles: np.ndarray, order: int, length: int) -> np.ndarray:
    """The first shingles of a sorted set under one order: by frequency class, then by a hash of its own."""
    if order:
        low = (np.uint64(1) << _CLASS_BITS) - np.uint64(1)
        own = shingles & ~low | mix((shingles & low) + np.uint64(order)) >> np.uint64(8)
        shingles = shingles[np.argsort(own)]
    return shingles[:length]


def parities(shingles: np.ndarray, buckets: int = 512) -> np.ndarray:
    """Whether each bucket holds an odd number of the shingles, as 64-bit numbers.

    A shingle in only one of two sets changes one bit, so the sets differ in at least as many shingles as bits.
    """
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def fine_parities(shingles: np.ndarray) -> np.ndarray:
    """Parities in at least as many buckets as shingles, for sets that 512 buckets tell little about; else none."""
    return parities(shingles, 1 << (len(shingles) - 1).bit_length()) if len(shingles) > 512 else np.zeros(0, np.int64)


def differing_bits(a: Column, b: Column) -> Column:
    """How many fine parities differ; 0 where they can't be compared. The longer list is folded onto half its buckets."""
    short = F.least(F.size(a), F.size(b))

    def folded(p: Column) -> Column:
        return F.when(F.size(p) > short, F.zip_with(F.slice(p, 1, short), F.slice(p, short + 1, short), Column.bitwiseXOR)).otherwise(p)

    differing = F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), Column.__add__)
    return F.when((short > 0) & (F.greatest(F.size(a), F.size(b)) <= 2 * short), differing).otherwise(0)


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64))


def _in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that what is made of long texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class NgramJoin:
    """One run of the join over the texts of ``docs``; see ``similar_groups``."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, percent: int, width: int, orders: int, out_root: str | None) -> None:
        self.spark, self.percent, self.width, self.orders = docs.sparkSession, percent, width, orders
        self.texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        self.id_type = self.texts.schema["id"].dataType.simpleString()
        self.folder = new_run_dir(self.spark, "ngram-join", out_root)
        self.rarity = self.spark.sparkContext.broadcast(corpus_rarity(self.texts, width))  # two megabytes

    def least_common(self) -> Column:
        """The fewest common shingles of two sets of ``n`` and ``m`` that are similar enough."""
        return F.ceil(F.lit(self.percent) * (F.col("n") + F.col("m")) / F.lit(100 + self.percent))

    def placed_alike(self) -> Column:
        """Whether two sets can be similar enough, seen from where a common shingle stands.

        Before the first common shingle nothing is common, which bounds what they share.
        """
        return F.least(F.col("n") - F.col("at"), F.col("m") - F.col("at2")) >= self.least_common()

    def differ_little(self) -> Column:
        """Whether two sets can be similar enough, seen from their parities."""
        differing = reduce(Column.__add__, (F.bit_count(F.col("parities")[k].bitwiseXOR(F.col("parities2")[k])) for k in range(8)))
        return differing <= F.col("n") + F.col("m") - 2 * self.least_common()

    def signatures(self) -> DataFrame:
        """Size, digest, parities and first prefix of each text's set."""
        width, rarity, percent = self.width, self.rarity, self.percent

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _in_pieces(batches):
                sets = list(rarity.value.sets(batch.column(1), width))
                digests = np.array([[mix(s).sum(), mix(s ^ np.uint64(width)).sum()] for s in sets], dtype=np.uint64).view(np.int64)
                prefixes = [_prefix(s, 0, prefix_length(percent, len(s))) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), _list_array([parities(s) for s in sets]), _list_array([fine_parities(s) for s in sets]), _list_array(prefixes)],
                    ["id", "n", "digest", "digest2", "parities", "fine", "prefix"],
                )

        return self.texts.mapInArrow(run, f"id {self.id_type}, n long, digest long, digest2 long, parities array<long>, fine array<long>, prefix array<long>")

    def full_sets(self, ids: DataFrame) -> DataFrame:
        """The whole set, and its prefix under each further order, of all texts named and maybe of some others."""
        width, rarity, percent, orders = self.width, self.rarity, self.percent, range(1, self.orders)
        taken = self.spark.sparkContext.broadcast(slots_taken(ids))  # two megabytes

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wanted = may_hold(taken.value, batch.column(2).to_numpy(zero_copy_only=False))
                for part in _in_pieces([batch.filter(pa.array(wanted))]):
                    sets = list(rarity.value.sets(part.column(1), width))
                    prefixes = [_list_array([_prefix(s, k, prefix_length(percent, len(s))) for s in sets]) for k in orders]
                    yield pa.RecordBatch.from_arrays([part.column(0), _list_array(sets), *prefixes], ["id", "members", *(f"prefix{k}" for k in orders)])

        columns = "".join(f", prefix{k} array<long>" for k in orders)
        return self.texts.where("id is not null").withColumn("slot", slot(F.col("id"))).mapInArrow(run, f"id {self.id_type}, members array<long>{columns}")

    def differ_finely(self, pairs: DataFrame, signed: DataFrame) -> DataFrame:
        """The pairs that can be similar enough, seen from their fine parities. Ids of several rows always can."""
        fine = signed.where("id is not null").groupBy("id").agg(F.first("n").alias("n"), F.first("fine").alias("fine"), F.count(F.lit(1)).alias("rows"))
        fine = fine.where("rows = 1 and size(fine) > 0")
        pairs = pairs.join(fine.select(F.col("id").alias("a"), "n", "fine"), "a", "left")
        pairs = pairs.join(fine.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("fine").alias("fine2")), "b", "left")
        differ = differing_bits(F.col("fine"), F.col("fine2")) > F.col("n") + F.col("m") - 2 * self.least_common()
        return pairs.where(~F.coalesce(differ, F.lit(False))).select("a", "b")

    def linked(self, pairs: DataFrame, signed: DataFrame, step: str) -> DataFrame:
        """Those of the candidate pairs ``(a, b)`` that pass the filters of all orders and are similar enough."""
        pairs = write_table(self.differ_finely(pairs.distinct(), signed), f"{self.folder}/{step}-pairs")
        ids = pairs.select("a").union(pairs.select("b")).toDF("id").distinct()
        sets = write_table(self.full_sets(ids), f"{self.folder}/{step}-sets")

        def with_both(pairs: DataFrame, *columns: str) -> DataFrame:
            for end in ("a", "b"):
                pairs = pairs.join(sets.select(F.col("id").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in columns)), end)
            return pairs

        prefixes = [f"prefix{k}" for k in range(1, self.orders)]
        if prefixes:
            shared = reduce(Column.__and__, (F.arrays_overlap(f"a_{p}", f"b_{p}") for p in prefixes))
            pairs = with_both(pairs, *prefixes).where(shared).select("a", "b")
        both = with_both(pairs, "members").select("a", "b", F.size("a_members").alias("n"), F.size("b_members").alias("m"), F.size(F.array_intersect("a_members", "b_members")).alias("common"))
        return both.where(F.col("common") >= self.least_common()).select("a", "b")

    def shared_places(self, prefixes: DataFrame, repeated: DataFrame) -> DataFrame:
        """Where in which prefix each repeated shingle stands, and maybe some others."""
        taken = self.spark.sparkContext.broadcast(slots_taken(repeated))  # two megabytes
        places = prefixes.select("id", "n", F.posexplode("prefix").alias("at", "shingle"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(taken.value, batch.column(4).to_numpy()))).select([0, 1, 2, 3])

        return places.withColumn("slot", slot(F.col("shingle"))).mapInArrow(run, f"id {self.id_type}, n long, at int, shingle long")

    def groups(self) -> DataFrame:
        signed = write_table(self.signatures(), f"{self.folder}/signatures")
        sets = signed.where("n > 0 and id is not null")
        first = sets.groupBy("digest", "digest2").agg(F.min("id").alias("first"))
        copies = sets.select("id", "digest", "digest2").join(first, ["digest", "digest2"]).where("id != first").select("id", "first")
        copies = write_table(copies, f"{self.folder}/copies")

        prefixes = sets.join(copies, "id", "left_anti").select("id", "n", "prefix")
        repeated = prefixes.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().where("count > 1").select("shingle")
        places = write_table(self.shared_places(prefixes, repeated), f"{self.folder}/places")
        leaders = places.groupBy("shingle").agg(F.min(F.struct("at", "id", "n")).alias("lead"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
        shared = write_table(places.join(leaders.select("shingle", "lead"), "shingle"), f"{self.folder}/shared")
        stars = shared.select("id", "n", "at", *(F.col(f"lead.{c}").alias(d) for c, d in (("id", "other"), ("n", "m"), ("at", "at2")))).where("id != other")
        stars = stars.where(self.placed_alike()).select("id", "n", "other", "m").distinct()
        bits = signed.where("id is not null").groupBy("id").agg(F.first("parities").alias("parities"))
        stars = stars.join(bits, "id").join(bits.toDF("other", "parities2"), "other").where(self.differ_little())
        near = write_table(self.linked(stars.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")), signed, "leaders"), f"{self.folder}/near")

        group = connected_components(near, self.folder)
        placed = shared.drop("lead").join(group.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        # Shingles that stand in exactly the same sets bring the same pairs; the first of them stands before the others in each set.
        sets_of = [F.sum(F.xxhash64(F.lit(k), "id", "n").cast("decimal(20,0)")).alias(f"sets{k}") for k in range(2)]
        mixed = placed.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), *sets_of).where("low < high")
        mixed = mixed.groupBy("sets0", "sets1").agg(F.min("shingle").alias("shingle")).select("shingle")
        placed = write_table(placed.join(mixed, "shingle").join(bits, "id"), f"{self.folder}/apart")
        other = placed.select("shingle", F.col("id").alias("other"), F.col("n").alias("m"), F.col("at").alias("at2"), F.col("parities").alias("parities2"), F.col("group").alias("group2"))
        apart = placed.join(other, "shingle").where((F.col("group") < F.col("group2")) & self.placed_alike() & self.differ_little())
        rest = self.linked(apart.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")), signed, "rest")

        links = group.union(rest).union(copies)  # the groups found so far stand for their links
        found = connected_components(links, self.folder).toDF("id", "component_id")
        return signed.select("id", F.col("n").alias("n_shingles")).join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5, orders: int = 3, out_root: str | None = None
) -> DataFrame:
    """The group of each row: texts linked by a Jaccard similarity of ``percent`` / 100 or more.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that can be reached by
    links. A-Z count as a-z. A text with fewer than ``width`` words has one shingle, all its words. A
    text without words, or null, has none and links with nothing. Rows with a null id link with nothing
    but keep their row; rows that repeat an id are one node. An empty table gives an empty result.
    """
    return NgramJoin(docs, id_col, text_col, percent, width, orders, out_root).groups().withColumnRenamed("id", id_col)


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5, orders: int = 3) -> DataFrame:
    """``docs`` with one row of each group of ``similar_groups``, the one with the smallest id, all columns unchanged.

    Of rows that repeat an id, one stays. Rows with a null id stay.
    """
    groups = similar_groups(docs, id_col, text_col, percent, width, orders).withColumnRenamed(id_col, "id").where("id is not null")
    dropped = groups.where("id != component_id").select(F.col("id").alias(id_col))
    repeated = groups.groupBy("id").count().where("count > 1").select(F.col("id").alias(id_col))
    kept = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").select(docs.columns).union(once)
