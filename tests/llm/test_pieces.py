"""Piece encoding against all segmentations of short words and against the model's own encoder."""

from __future__ import annotations

import os
import zlib
from functools import cache
from pathlib import Path

import pytest
import sentencepiece

from tallyspark.llm.jobs import encoded_documents
from tallyspark.llm.pieces import PieceCoder, log_probabilities


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_short_words_get_the_best_of_all_segmentations(model):
    coder, own = PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    used = [k for k in range(len(own)) if not (own.is_byte(k) or own.is_control(k) or own.is_unknown(k))]
    score = dict(zip((own.id_to_piece(k) for k in used), log_probabilities([own.get_score(k) for k in used])))

    @cache
    def best(word: str) -> float:
        return max((score[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in score), default=-1e9) if word else 0.0

    for word in "the river Thessaloniki unbelievable qzx wintergardens aaaaaaa straße".split():
        ids, total = coder.encode(word)
        assert total == pytest.approx(best("▁" + word)) and total == pytest.approx(sum(score[own.id_to_piece(k)] for k in ids))
    assert [own.id_to_piece(k) for k in coder.encode("The river")[0]] == ["▁The", "▁river"]


def test_scores_of_a_unigram_model_stay():
    assert log_probabilities([-1.5, -2.25, -2.25]) == [-1.5, -2.25, -2.25]
    ranks = log_probabilities([0.0, -1.0, -2.0])
    assert ranks == sorted(ranks, reverse=True) and 2 * ranks[0] < ranks[-1]


def test_documents_survive_and_take_no_more_ids_than_with_the_own_encoder(spark, tmp_path, model):
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["The winter garden lay by the river, unbelievably quiet.", "ein  Straßenfest\n\tim Süden ", "漢字 and ½ 🙂", "x" * 300, "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in encoded_documents(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        assert r.text_crc32 == zlib.crc32(text.encode()) and r.n_ids <= len(own.encode(text))
