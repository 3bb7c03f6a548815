"""Near-duplicate vectors by sorted projection passes.

Each pass gives a vector a code: the sides of many random planes on which it lies, one bit a plane. Close vectors
agree in most bits. The vectors of a label are sorted by their codes, and each is compared with a window of neighbours.
Where the window ends but the codes still begin alike, as in a dense group, the search goes on until they differ,
block by block, so no group is cut off. The links of all passes are united.

The number of passes follows from the size of the largest label and the share of links that may be missed. A link that
several passes find is counted in the first one. Tasks return a count and one link for each vector instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.operators.ordering import with_global_index
from tallyspark.session import new_run_dir, write_table

_CODE_BITS = 48


def _rows(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def plan_passes(largest: int, block_rows: int, least_cosine: float, miss_rate: float) -> tuple[int, int]:
    """The number of leading bits in which codes must agree, and the number of passes.

    The bits divide a label of ``largest`` vectors into runs of about a quarter of a block. A pair just at ``least_cosine``
    then stays apart in all passes with a chance of at most ``miss_rate``; at 0 one pass compares all pairs.
    """
    bits = min(_CODE_BITS, max(0, math.ceil(math.log2(max(1, 4 * largest / block_rows))))) if miss_rate > 0 else 0
    agree = (1 - math.acos(max(-1.0, min(1.0, least_cosine))) / math.pi) ** bits
    return bits, 1 if agree == 1 else math.ceil(math.log(miss_rate) / math.log1p(-agree))


def _codes(vectors: np.ndarray, passes: int) -> np.ndarray:
    """The code of each vector in each pass."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((passes, vectors.shape[1], _CODE_BITS))
    weights = 1 << np.arange(_CODE_BITS - 1, -1, -1, dtype=np.int64)
    return np.stack([(vectors @ plane > 0) @ weights for plane in planes], axis=1)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest member of each member's group, after the links from ``a`` to ``b`` are added."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        joined = np.arange(len(root))
        np.minimum.at(joined, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (joined[joined] != joined).any():
            joined = joined[joined]
        root = joined[root]
    return root


def _near(a: np.ndarray, b: np.ndarray, block_rows: int, window: int) -> np.ndarray:
    """Whether the places are in one block, or the later one is in the window behind the other's block."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    return high < (low // block_rows + 1) * block_rows + window


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least_cosine: float = 0.98,
    miss_rate: float = 0.001,
    block_rows: int = 2048,
    window: int = 256,
    out_root: str | None = None,
) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of each vector; only vectors of one label link.

    Every link has at least ``least_cosine``. Of the pairs just at that limit, about ``miss_rate`` are missed, of closer ones
    fewer; with 0 none is, and the work grows with the square of a label's size. ``window`` is at most ``block_rows``.

    A vector that is null, empty, zero or holds a null or non-finite component, or whose label or id is null, links with
    nothing. Vectors of different length do not link. Equal vectors are compared as one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector-dedup", out_root)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    fit = finite & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    usable = rows.where(fit)
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = write_table(classes.select("*", F.size("vector").alias("dims"), F.monotonically_increasing_id().alias("node")), f"{folder}/classes")
    largest = classes.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    bits, passes = plan_passes(largest, block_rows, least_cosine, miss_rate)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("dims").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                codes = _codes(_rows(part.column("vector"), width), passes)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, passes, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([part.column("node"), part.column("label"), part.column("dims"), lists], ["node", "label", "dims", "codes"])

    coded = classes.select("node", "label", "dims", "vector").mapInArrow(encode, f"node long, label {label_type}, dims int, codes array<long>")
    coded = coded.select("node", "label", "dims", F.posexplode("codes").alias("pass", "code"))
    placed, _ = with_global_index(coded, [F.col(c) for c in ("pass", "label", "dims", "code", "node")], "place")
    placed = placed.withColumn("run", F.shiftright("code", _CODE_BITS - bits)).withColumn("block", F.floor(F.col("place") / block_rows))
    placed = write_table(placed.drop("code"), f"{folder}/places")

    group = ["pass", "label", "dims"]
    at_start = (F.col("place") % block_rows < window) & (F.col("block") > 0)
    own = F.when(at_start, F.array(F.col("block"), F.col("block") - 1)).otherwise(F.array("block"))
    windows = placed.select("node", *group, F.explode(own).alias("low")).withColumn("high", F.col("low"))
    runs = placed.groupBy(*group, "run").agg(F.min("block").alias("begin"), F.max("block").alias("end")).where(F.col("begin") < F.col("end"))
    runs = runs.withColumn("block", F.explode(F.sequence("begin", "end")))  # a row for each block, so that a long run is no hot key
    across = placed.join(runs, [*group, "run", "block"]).withColumn("other", F.explode(F.sequence("begin", "end"))).where(F.col("other") != F.col("block"))
    across = across.select("node", *group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tracks = placed.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("pass", "place", "run"))).alias("track"))
    known = classes.select("node", "first", "copies", "vector").join(tracks.select("node", F.col("track.place").alias("places"), F.col("track.run").alias("runs")), "node")

    def compare(table: pa.Table) -> pa.Table:
        now, low, high, dims = (table.column(c)[0].as_py() for c in ("pass", "low", "high", "dims"))
        places, run = _rows(table.column("places"), passes), _rows(table.column("runs"), passes)
        unit, copies = _rows(table.column("vector"), dims), table.column("copies").to_numpy()
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        block = places[:, now] // block_rows
        left, right = np.flatnonzero(block == low), np.flatnonzero(block >= high)
        a, b = np.nonzero(unit[left] @ unit[right].T >= least_cosine)
        a, b = left[a], right[b]
        new = places[a, now] < places[b, now]
        if low != high:
            new &= (run[a, now] == run[b, now]) & ~_near(places[a, now], places[b, now], block_rows, window)
        for before in range(now):
            new &= (run[a, before] != run[b, before]) & ~_near(places[a, before], places[b, before], block_rows, window)
        a, b = a[new], b[new]
        others = np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit))
        root, linked, first = _join(np.arange(len(unit)), a, b), np.flatnonzero(others), table.column("first")
        return pa.table({
            "node": table.column("node").take(pa.array(linked)), "first": first.take(pa.array(linked)),
            "root": first.take(pa.array(root[linked])), "others": pa.array(others[linked].astype(np.int64)),
        })

    jobs = windows.union(across).join(known, "node")
    found = jobs.groupBy(*group, "low", "high").applyInArrow(compare, f"node long, first {id_type}, root {id_type}, others long")
    found = write_table(found, f"{folder}/links")
    linked = found.groupBy("node").agg(F.sum("others").alias("others"))
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")), folder).toDF("first", "component")
    counted = classes.join(linked, "node", "left").join(groups, "first", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    result = usable.join(counted, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(fit, F.lit(False)))
    result = result.union(alone.select("id", F.lit(0).cast("long"), "id"))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
