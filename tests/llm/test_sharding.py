"""Sharding of documents that share lines, on texts made up here."""

from __future__ import annotations

import random
from collections import Counter

from tallyspark.llm.sharding import even_shards, shard_documents


def test_documents_that_share_lines_mostly_share_a_shard(spark):
    pick = random.Random(4)

    def line() -> str:
        return " ".join(pick.choice("river stone lamp garden winter paper".split()) for _ in range(12))

    families = [[line() for _ in range(6)] for _ in range(150)]
    texts = ["\n".join([*family[:5], line()]) for family in families for _ in range(4)] + [line() * 3 for _ in range(300)]
    rows = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).collect()
    shard = {r.doc_id: r.shard for r in rows}
    together = sum(max(Counter(shard[4 * f + k] for k in range(4)).values()) for f in range(150))
    assert together >= 0.85 * 600  # by chance it would be about half
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    assert len(rows) == len(texts) and max(loads.values()) <= 1.02 * min(loads.values())


def test_full_shards_give_up_linked_cells():
    cells = [(10, True, 0, k) for k in range(8)] + [(5, False, 1, k) for k in range(8)]
    placed = even_shards(cells, 3)
    size = {(shard, cell): size for size, _, shard, cell in cells}
    loads = Counter()
    for old, cell, new in placed:
        loads[new] += size[old, cell]
    assert len(placed) == 16 and sorted(loads.values()) == [40, 40, 40]
