"""A Merkle tree over a dataset, with a new version of the tree for every row that changed.

Each group of rows has a tree of its own: its rows are leaves in the order of their ids, and every ``FAN`` neighbours
become the digest of their digests, until one node is left. The groups' roots are leaves of a last tree, whose root
stands for the dataset. Trees are cut into aligned blocks of ``BLOCK`` nodes, each one Spark task's work, and the
blocks' tops are nodes of the next, much smaller table. So no task and no driver holds a whole tree.

A changed row makes a version of the tree that shares all nodes with the first one but the row's ancestors.
Only these are copied: first those within the row's block, then those above it, along the siblings that the block's top has there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frames import group_key
from tallyspark.operators.ordering import with_global_index
from tallyspark.operators.sizing import bounded_broadcast
from tallyspark.session import new_run_dir, write_table

FAN = 8
BLOCK = FAN**4

_NODES = "tree string, position long, size long, digest string"
_PATHS = "tree string, position long, subroot string, root string, above array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values as text, each after its length in bytes, so that no two rows read alike; ``-`` is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(block: pa.Table) -> list[list[str]]:
    """The nodes of a block, level by level. The block of a larger tree ends at its top, also where few nodes lead there."""
    levels, larger = [block.column("digest").to_pylist()], block.column("size")[0].as_py() > BLOCK
    while len(levels[-1]) > 1 or (larger and FAN ** (len(levels) - 1) < BLOCK):
        levels.append([_digest(levels[-1][k : k + FAN]) for k in range(0, len(levels[-1]), FAN)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands left and right of a node and of each of its ancestors below the top, each joined to one text."""
    found = []
    for level in levels[:-1]:
        run = at - at % FAN
        found.append(("".join(level[run:at]), "".join(level[at + 1 : run + FAN])))
        at //= FAN
    return found


def _copied(digest: str, siblings: list[tuple[str, str]]) -> list[str]:
    """The new ancestors, bottom up, of a node that became ``digest``."""
    path = []
    for left, right in siblings:
        digest = _digest([left, digest, right])
        path.append(digest)
    return path


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK).cast("long"))


def _tops(nodes: DataFrame) -> DataFrame:
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, at, size = (block.column(c)[0].as_py() for c in ("tree", "block", "size"))
        return pa.table({"tree": [tree], "position": [at], "size": [-(-size // BLOCK)], "digest": [_levels(block)[-1][0]]})

    return _blocks(nodes.select("tree", "position", "size", "digest")).groupBy("tree", "block").applyInArrow(top, _NODES)


def _up_to_roots(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of blocks of those, and so on, up to one node for each tree."""
    tables = [nodes]
    while len(tables) == 1 or not tables[-1].where("size > 1").isEmpty():
        tables.append(write_table(_tops(tables[-1]), f"{folder}/{len(tables)}"))
    return tables


def _sides(block: pa.Table, path: dict) -> list[list[tuple[str, str]]]:
    """The siblings of each node of a block on its whole way to the root, given the path of the block's top."""
    levels, above = _levels(block), [(s["left"], s["right"]) for s in path["above"]]
    return [_siblings(levels, k) + above for k in range(block.num_rows)]


def _with_tops(nodes: DataFrame, tops: DataFrame, work: Callable[[pa.Table, dict], pa.Table], schema: str) -> DataFrame:
    """``work`` on each block of ``nodes``, in order, with the path of the block's top."""

    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        return work(block.sort_by("position"), top.to_pylist()[0])

    higher = tops.withColumnRenamed("position", "block")
    return _blocks(nodes).groupBy("tree", "block").cogroup(higher.groupBy("tree", "block")).applyInArrow(run, schema)


def _paths(heights: list[DataFrame], paths: DataFrame, folder: str) -> DataFrame:
    """The paths to the root of the lowest nodes in ``heights``, from those of the tops of the highest ones."""

    def extend(block: pa.Table, path: dict) -> pa.Table:
        above = [[{"left": left, "right": right} for left, right in side] for side in _sides(block, path)]
        kept = {c: pa.array([path[c]] * block.num_rows, pa.string()) for c in ("subroot", "root")}
        sides = pa.array(above, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return pa.table({"tree": block.column("tree"), "position": block.column("position"), **kept, "above": sides})

    for k, nodes in reversed(list(enumerate(heights))):
        paths = write_table(_with_tops(nodes.select("tree", "position", "size", "digest"), paths, extend, _PATHS), f"{folder}/paths-{k}")
    return paths


def _versions(block: pa.Table, path: dict) -> pa.Table:
    found = block.column("found").to_pylist()
    sides = _sides(block, path)
    copied = [_copied(digest, side) for digest, side in zip(found, sides, strict=True)]
    folded = [nodes[-1] if nodes else digest for nodes, digest in zip(copied, found, strict=True)]
    return pa.table({
        "id": block.column("id"),
        "leaf": block.column("digest"),
        "subroot": pa.array([path["subroot"]] * block.num_rows, pa.string()),
        "root": pa.array([path["root"]] * block.num_rows, pa.string()),
        "proof": ["".join(left + right for left, right in side) for side in sides],
        "copied": pa.array([nodes if new != old else [] for nodes, new, old in zip(copied, found, block.column("digest").to_pylist(), strict=True)], pa.list_(pa.string())),
        "folded_root": folded,
        "verified": [root == path["root"] for root in folded],
    })


def manifest_versions(
    rows: DataFrame,
    id_col: str = "doc_id",
    group_col: str = "lang",
    leaf_col: str = "leaf",
    found_col: str = "found_leaf",
    out_root: str | None = None,
) -> DataFrame:
    """Each row's place in the manifest of the stored leaves, and the version of the tree that its present leaf makes.

    ``leaf_col`` is the digest of the row as it was stored, ``found_col`` that of the row as it was found (see ``row_digest``). Returns
    the id and ``leaf``, ``subroot`` (the root of its group), ``root``, ``proof`` (the digests of all siblings on the way to the root, joined),
    ``copied`` (the new ancestors of a changed row, bottom up; else empty), ``folded_root`` (recomputed from the present leaf) and ``verified``.

    Null ids come first in their group, and null groups are one group, before the others. Rows with one id are ordered by their leaves;
    repeated rows have a leaf each. A null digest counts as an empty text. An empty table gives an empty result.
    """
    folder = new_run_dir(rows.sparkSession, "manifest", out_root)
    leaves = write_table(rows.select(
        F.col(id_col).alias("id"), group_key(F.col(group_col)).alias("tree"),
        F.coalesce(leaf_col, F.lit("")).alias("digest"), F.coalesce(found_col, F.lit("")).alias("found"),
    ), f"{folder}/leaves")
    placed, _ = with_global_index(leaves, [F.col("tree"), F.col("id").asc_nulls_first(), F.col("digest"), F.col("found")])
    trees = placed.groupBy("tree").agg(F.min("idx").alias("first"), F.count(F.lit(1)).alias("size"))
    placed = placed.join(bounded_broadcast(trees), "tree").withColumn("position", F.col("idx") - F.col("first")).drop("idx", "first")
    heights = _up_to_roots(write_table(placed, f"{folder}/placed"), f"{folder}/groups")

    subroots, _ = with_global_index(heights[-1].select(F.col("tree").alias("group"), "digest"), [F.col("group")])
    subroots = write_table(subroots.select("group", F.lit("").alias("tree"), F.col("idx").alias("position"), F.lit(heights[-1].count()).alias("size"), "digest"), f"{folder}/subroots")
    last = _up_to_roots(subroots, f"{folder}/dataset")
    nothing_above = F.array().cast("array<struct<left: string, right: string>>")
    root = last[-1].select("tree", "position", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), nothing_above.alias("above"))
    paths = _paths(last[:-1], root, f"{folder}/dataset")
    paths = subroots.join(paths.drop("tree", "subroot"), "position").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "root", "above")
    paths = _paths(heights[1:-1], paths, f"{folder}/groups")
    id_type = leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof string, copied array<string>, folded_root string, verified boolean"
    return _with_tops(heights[0], paths, _versions, schema).withColumnRenamed("id", id_col)
