"""The whole corpus pipeline on small rows made up here, odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline


def test_clean_documents_are_packed_and_copies_and_odd_rows_go(spark, tmp_path):
    words = {"en": "the river runs past old stone houses where people meet and talk about weather work music food travel".split(),
             "de": "der Fluss fließt an alten Häusern vorbei wo Leute sich treffen und über Wetter Arbeit Musik Essen reden".split()}
    draw = random.Random(4)

    def text(lang: str) -> str:
        return " ".join(draw.choice(words[lang]) + draw.choice(["", "", "s", "er", "en", "ing"]) + str(draw.randint(0, 99)) * (draw.random() < 0.1) for _ in range(150))

    rows = [(k, text(lang), lang, "s", 1) for k, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, rows[0][1], "en", "s", 1), (101, None, None, None, None), (102, "", "en", "s", 0), (103, "12 34 !", None, "s", 7), (104, "same line\n" * 200, "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert not packed & {100, 101, 102, 103, 104} and len(packed) >= 76


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
