"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.manifest import manifest_versions, row_digest


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf on the way there."""
    proofs, owner, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, at in enumerate(owner):
            run = at - at % 8
            proofs[k] += level[run:at] + level[at + 1 : run + 8]
        owner, level = [at // 8 for at in owner], [digest(level[k : k + 8]) for k in range(0, len(level), 8)]
    return level[0], proofs


def leaf_of(*values) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "": 1, "de": 70, "é": 9}, {"en": 4097, "de": 8, "fr": 4096}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(k * 7 % 100_003, f"Text {k}" if k % 5 else None, lang) for k, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    found = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    result = manifest_versions(table.select("doc_id", "lang", row_digest(F.col("doc_id"), F.col("text")).alias("leaf"), row_digest(F.col("doc_id"), found).alias("found_leaf"), F.lit(1).alias("root")))
    result = {r.doc_id: r for r in result.collect()}
    assert len(result) == len(rows)

    by_lang = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    groups = [[(i, leaf_of(i, t), t) for i, t, _ in g] for _, g in groupby(by_lang, key=lambda r: r[2])]
    trees = [tree([leaf for _, leaf, _ in g]) for g in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), above in zip(groups, trees, upper, strict=True):
        for (i, leaf, text), proof in zip(group, proofs, strict=True):
            r, changed = result[i], text is not None and i % 3 == 0
            assert (r.leaf, r.subroot, r.root, r.proof) == (leaf, subroot, root, "".join(proof + above))
            assert r.verified == (not changed) and (r.folded_root == root) == r.verified and bool(r.copied) == (changed and root != leaf)
    # one changed leaf, followed by a tree built anew
    k, (i, leaf, text) = next((k, row) for k, row in enumerate(groups[-1]) if row[2] and (row[0] % 3 == 0 or len(rows) == 1) or k == len(groups[-1]) - 1)
    leaves = [leaf for _, leaf, _ in groups[-1]]
    leaves[k] = leaf_of(i, text.lower() if text and i % 3 == 0 else text)
    assert result[i].folded_root == tree([s for s, _ in trees[:-1]] + [tree(leaves)[0]])[0]


def test_manifest_of_repeated_rows_nulls_and_no_rows(spark):
    schema = "doc_id long, lang string, leaf string, found_leaf string"
    rows = manifest_versions(spark.createDataFrame([(1, "a", "x", "x"), (1, "a", "x", "x"), (None, None, None, "y")], schema)).collect()
    assert sorted(r.verified for r in rows) == [False, True, True] and len({r.root for r in rows}) == 1
    assert manifest_versions(spark.createDataFrame([], schema)).count() == 0


