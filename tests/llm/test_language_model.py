"""The n-gram language model against a plain Python one, on small rows made up here."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm.language_model import packed, score_texts, unpacked
from tallyspark.llm.ngram_trie import EliasFano


@pytest.mark.parametrize("top", [5, 300, 10**6, 10**12])
def test_coded_lists_keep_their_entries_and_find_successors(top):
    rng = np.random.default_rng(top)
    values = np.unique(rng.integers(0, top, 500))
    coded, places = EliasFano(values), np.arange(len(values))
    assert (coded[places] == values).all()
    asked = np.concatenate([values, rng.integers(0, top + 10, 500)])
    start = rng.integers(0, len(values), len(asked))
    stop = np.minimum(start + rng.integers(0, 200, len(asked)), len(values))
    _, found = coded.successor(asked, start, stop)
    assert found.tolist() == [x in set(values[a:b].tolist()) for x, a, b in zip(asked.tolist(), start, stop, strict=True)]


@pytest.mark.parametrize("n", [1, 2, 1000])
def test_packed_integers_come_back(n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64))
    assert (unpacked(packed(values), len(values)) == values).all()


def plain_scores(texts: list[str], learn: list[bool], order: int, prior: float) -> list[tuple]:
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for t in texts]
    seen = Counter(tuple(t[i : i + k]) for t, used in zip(tokens, learn, strict=True) if used for k in range(1, order + 1) for i in range(len(t) - k + 1))
    total = sum(n for gram, n in seen.items() if len(gram) == 1)
    places = total + sum(len(gram) == 1 for gram in seen) + 1
    scores = []
    for t in tokens:
        score = 0.0
        for i in range(len(t)):
            p = (seen[(t[i],)] + 1) / places
            for k in range(1, min(order - 1, i) + 1):
                context = tuple(t[i - k : i])
                p = (seen[(*context, t[i])] + prior * p) / (seen[context] + prior)
            score += math.log10(p)
        scores.append((len(t), sum(seen[(w,)] > 0 for w in t), total, sum(math.log10((seen[(w,)] + 1) / places) for w in t), score))
    return scores


@pytest.mark.parametrize(("order", "block_bytes", "learning"), [(3, 400, True), (2, 1 << 20, True), (1, 400, True), (3, 400, False)])
def test_scores_equal_a_plain_model(spark, order, block_bytes, learning):
    rng = np.random.default_rng(1)
    words = np.array(["The", "red", "é", "river", "stone", "b", "漢字", "|"])
    texts = [" ".join(rng.choice(words, n)) for n in (*range(1, 30), 3000)] + [None, "", " \n", "unseen words", "the red", "The\tRED"]
    learn = [learning and k % 7 != 3 and t != "unseen words" for k, t in enumerate(texts)]
    rows = [(k, t, used, "x") for k, (t, used) in enumerate(zip(texts, learn, strict=True))]
    table = spark.createDataFrame(rows, "doc_id long, text string, used boolean, score string")
    found = {r.doc_id: r for r in score_texts(table, F.col("used"), order=order, prior=5.0, block_bytes=block_bytes).collect()}
    assert len(found) == len(rows)
    for k, (n, known, total, base, score) in enumerate(plain_scores([t or "" for t in texts], learn, order, 5.0)):
        r = found[k]
        assert (r.learnt, r.n_tokens, r.n_known, r.train_tokens) == (learn[k], n, known, total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert r.score == pytest.approx(score, abs=0.001 * n)


def test_odd_rows(spark):
    table = spark.createDataFrame([(None, "a b", None), (1, "a b", True), (1, "a b", True)], "doc_id long, text string, used boolean")
    assert score_texts(table, F.col("used")).count() == 3
    assert score_texts(table.where("false"), F.col("used")).count() == 0
