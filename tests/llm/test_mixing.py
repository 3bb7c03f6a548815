"""Source mixing against targets shared out by plain rounds, and the words each source gets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tallyspark.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string"  # one column named like a result


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = left / (sum(w for s, w in weight.items() if s not in full) or 1)
        above = {s for s in order if s not in full and share * weight[s] > most * sizes[s]}
        if not above:
            return {s: float(most * sizes[s]) if s in full else share * weight[s] for s in order}
        full |= above


def test_every_source_comes_near_its_target(spark):
    draw = random.Random(3)
    of_source = {"web": 900, "books": 40, "": 60, None: 80, "tiny": 3, "éa": 200, "zero": 2}
    rows = [(s, None if s == "zero" else " ".join(["w x", "b"] * draw.randint(0, 60)) + "\t\n ") for s, n in of_source.items() for _ in range(n)]
    draw.shuffle(rows)
    rows.append(("web", "word " * 3000))
    table = spark.createDataFrame([(k, t, s, "x") for k, (s, t) in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r for r in mix_sources(table).collect()}
    sizes, words, taken = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in rows], defaultdict(int), defaultdict(int)
    for k, (s, _) in enumerate(rows):
        words[s] += sizes[k]
        taken[s] += found[k].taken
    targets = plain_targets(words)
    assert len(found) == len(rows) and targets["tiny"] == 3 * words["tiny"]
    for k, (s, _) in enumerate(rows):
        r = found[k]
        assert (r.size, r.source_size) == (sizes[k], words[s]) and abs(r.target - targets[s]) < 1e-6 * (1 + targets[s])
        assert r.taken <= 3 * r.size and (r.taken == 0 or r.taken % r.size == 0)
    for s in of_source:
        assert abs(taken[s] - targets[s]) <= max(sizes[k] for k, (own, _) in enumerate(rows) if own == s) / 2 + 1
    assert found == {r.doc_id: r for r in mix_sources(table.repartition(7)).collect()}


def test_repeated_and_odd_rows(spark):
    rows = [(1, "a b", "s", "x")] * 4 + [(None, None, None, None), (2, "", "s", "x")]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 6 and {r.taken for r in found if r.doc_id == 1} <= {0, 2, 4, 6}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_plan_runs_without_python_workers(spark, tmp_path):
    table = spark.createDataFrame([(1, "a b", "s", "x")], SCHEMA)
    table.write.parquet(str(tmp_path / "t"))
    plan = mix_sources(spark.read.parquet(str(tmp_path / "t")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
