"""The corpus operators on small rows made up here, against brute force, round trips and held-out rows."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.operators.components import connected_components
from tallyspark.llm.embedding_dedup import similar_vectors
from tallyspark.llm.language_id import fit_languages, identify_languages
from tallyspark.llm.licenses import evaluate, scan_licenses
from tallyspark.llm.ngram_join import keep_one_per_group, similar_groups
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.pieces import decode_pieces, encode_pieces
from tallyspark.llm.quality import quality_report
from tallyspark.llm.sharding import shard_documents
from tallyspark.llm.warc import derive_records, split_response

SCHEMA = "doc_id long, text string, lang string, score string"  # one column named like a result


def prose(seed: int, n: int, words: str = "river stone lamp garden winter paper simple yellow travel music") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(words.split()) + pick.choice(["", "s", "ed", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: copies, near copies, nulls, empty, very short and very long texts, repeated lines."""
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    texts = [base, base, near, None, "", " \n\t ", "a", "one two", "MIT  License, see below", prose(2, 20_000), "same line\n" * 40, "é漢字 ½ <|endoftext|>\x00x", base.upper()]
    texts += [prose(k, 60) for k in range(3, 30)]
    return spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], SCHEMA).repartition(4).cache()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert identify_languages(none, fit_languages(none)).count() == 0
    for operator in (quality_report, similar_groups, keep_one_per_group, pack_documents, shard_documents, scan_licenses, encode_pieces):
        assert operator(none).count() == 0, operator.__name__


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "karo milu tase vono reki", "bb": "xyzzy qwark flurb snozz griph"}
    rows = [(k, prose(k, 30, kinds[lang]), lang, "x") for k, lang in enumerate(list(kinds) * 40)]
    table = spark.createDataFrame(rows + [(998, None, "aa", "x"), (999, "123 !", None, "x")], SCHEMA)
    found = {r.doc_id: r for r in identify_languages(table, fit_languages(table.where("doc_id < 40"))).collect()}
    assert all(found[k].lang_pred == lang and found[k].accepted for k, _, lang, _ in rows)
    assert [(found[k].lang_pred, found[k].score, found[k].accepted) for k in (998, 999)] == [("und", 0, False)] * 2


def test_texts_of_an_unknown_language_are_rejected(spark):
    words = {
        "en": "the of and to in that is was he for it with as his on be at by had not are but from or have an they which one you were all her she there would their",
        "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie",
        "pl": "nie to się w na i z że do jest jak o co tak za ale mnie po ma czy mi tylko być przez wszystko jego kiedy bardzo teraz może dlaczego gdzie jeszcze już który",
    }
    rows = [(k, " ".join(random.Random(k).choices(words[lang].split(), k=20 + k % 60)), lang, "x") for k, lang in enumerate(list(words) * 100)]
    odd = (999, "qqq zzz 0 xxx", "en", "x")  # a wrongly labelled row, made up
    table = spark.createDataFrame([*rows, odd], SCHEMA)
    model = fit_languages(table.where("lang != 'pl' and (doc_id < 200 or doc_id = 999)"))
    found = {r.doc_id: r.accepted for r in identify_languages(table, model).collect()}
    assert all(found[k] == (lang != "pl") for k, _, lang, _ in rows)


def test_quality_counts_equal_a_plain_count(docs):
    found = {r.doc_id: r for r in quality_report(docs).collect()}
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        again = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = found[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
    assert found[13].kept and not found[10].kept


def test_long_texts_with_encoded_passages_are_not_kept(spark):
    draw = random.Random(7)
    letters = "".join(map(chr, range(97, 123)))
    words = ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(1500)]
    clean = " ".join(draw.choices(words, k=8000))
    code = base64.b64encode(draw.randbytes(20_000)).decode()  # made-up bytes
    code = " ".join(code[k : k + 60] for k in range(0, len(code), 60))
    texts = [clean[:40_960], clean[:20_480] + code[:20_480], clean[:8192] + code[:4000]]
    found = {r.doc_id: r for r in quality_report(spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], SCHEMA)).collect()}
    assert [found[k].kept for k in range(3)] == [True, False, False]
    assert found[1].ratio > 1.5  # as a whole it looks like prose


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (90, 3)])
def test_similar_groups_equal_brute_force(spark, percent, width):
    texts = []
    for k in range(12):
        words = prose(100 + k, 80 + k).split()
        for changes in (0, 0, 1, 2, 3, 6):
            own = list(words)
            for at in random.Random(k * 10 + changes).sample(range(len(own)), changes):
                own[at] = f"new{k}{at}"
            texts.append(" ".join(own))
    table = spark.createDataFrame([(k, t, None, "x") for k, t in enumerate([*texts, None, "", "one two", "One  two"])], SCHEMA)
    sets = []
    for t in [*texts, "", "", "one two", "one two"]:
        w = t.split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table, percent=percent, width=width).collect()}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    kept = keep_one_per_group(table, percent=percent, width=width)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(group)


def test_packing_covers_every_id_once(docs):
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for doc in docs.collect():
        ids, at, piece = np.array([*exact.encode(doc.text or "", add_special_tokens=False).ids, 0], dtype="<u4"), 0, 0
        while at < len(ids):
            r = pieces.pop((doc.doc_id, piece))
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at, piece = at + r.length, piece + 1
    assert not pieces
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_pieces_round_trip(docs):
    found = {r.doc_id: r.text for r in decode_pieces(encode_pieces(docs)).collect()}
    assert found == {r.doc_id: r.text or "" for r in docs.collect()}


def test_license_expressions_and_places(spark):
    assert evaluate("MIT OR (GPL-3.0-only AND Apache-2.0)") == ({"mit", "gpl", "apache"}, True)
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, False)
    for wrong in ("MIT OR", "(MIT", "MIT MIT", ")"):
        with pytest.raises(ValueError):
            evaluate(wrong)
    table = spark.createDataFrame([(1, "the MIT\n License. General Public License", None, "x"), (2, "SPDX-License-Identifier: BSD-3-Clause", None, "x"), (3, None, None, "x")], SCHEMA)
    one, two, three = sorted(scan_licenses(table).collect())
    assert (one.n_words, one.n_base, one.first_word, one.last_word, one.base_labels) == (6, 2, 1, 3, "gpl,mit")
    assert (two.labels, two.permitted, two.base_labels) == ("bsd", True, "") and (three.n_words, three.first_word) == (0, None)


def test_short_notices_and_tags_inside_other_text(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": ("cc", None),
        "Photos are CC-BY-SA.": ("cc", None),
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ("mit", None),
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": ("bsd", None),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ("isc", None),
        "<!-- SPDX-License-Identifier: MIT -->": ("mit", True),
        "SPDX-License-Identifier: (MIT OR GPL-2.0-only) and some notes (see below)": ("gpl,mit", True),
        "SPDX-License-Identifier: GPL-3.0-or-later. This file is part of it": ("gpl", False),
        "SPDX-License-Identifier: see below": ("", None),
        "They went home by car, cc by mail": ("", None),
    }
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], SCHEMA)).collect()}
    assert [(found[k].labels, found[k].permitted) for k in range(len(texts))] == list(texts.values())
    assert found[0].score > 0


def test_shards_are_even_and_slots_gapless(docs):
    rows = shard_documents(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_copies_share_a_shard_unless_they_exceed_it(spark):
    texts = [prose(k, 20 + k % 40) for k in range(1400)]
    texts += texts[:400] + ["same text " * 10] * 1500  # the last group is larger than a shard
    rows = shard_documents(spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], SCHEMA), shards=8).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert len(shard) == len(texts) and all(shard[k] == shard[1400 + k] for k in range(400))
    assert len({shard[k] for k in range(1800, len(texts))}) > 1
    loads = [sum(r.size for r in rows if r.shard == k) for k in range(8)]
    assert max(loads) <= 1.01 * min(loads)


def test_vector_groups_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((40, 16))
    vectors = np.repeat(centres, 5, axis=0) + 0.03 * draw.standard_normal((200, 16))
    vectors[1] = vectors[0]
    rows = [(k, v.tolist(), k // 5 % 3) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [None] * 16, 1)]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    expected = ((unit @ unit.T >= 0.98) & (labels == labels[:, None])).sum(axis=1) - 1
    assert [found[k].n_links for k in range(200)] == expected.tolist()
    assert all(found[k].kept and found[k].n_links == 0 for k, *_ in odd)


def test_vectors_of_a_large_dense_group_are_all_counted(spark):
    draw = np.random.default_rng(6)
    near = np.repeat(draw.standard_normal((1, 16)), 2000, axis=0) + 0.1 * draw.standard_normal((2000, 16))
    vectors = np.vstack([near, draw.standard_normal((500, 16))]).astype(np.float32).astype(float)
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.98
    group = np.arange(len(unit))
    while (lower := np.where(links, group, len(unit)).min(axis=1)).tolist() != group.tolist():
        group = lower
    exact = {k: (n - 1, g) for k, (n, g) in enumerate(zip(links.sum(axis=1).tolist(), group.tolist(), strict=True))}
    for block_rows in (4096, 1024):  # in one block, and in several
        found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table, miss_rate=0, block_rows=block_rows).collect()}
        assert found == exact
    passes = {r.vec_id: r.n_links for r in similar_vectors(table, block_rows=256, window=32).collect()}
    assert all(passes[k] <= n for k, (n, _) in exact.items())  # no link is counted twice
    assert sum(passes.values()) >= 0.99 * sum(n for n, _ in exact.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (101, 101), (None, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {101: 100}


def test_derived_records_refer_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T &amp; x</title><p>One<p>two<script>no()</script>"
    rows = derive_records(spark.createDataFrame([("r1", "http://a/", "2024-01-01T00:00:00Z", bytearray(block)), (None, None, None, None)], "record_id string, target_uri string, warc_date string, block binary")).collect()
    assert [r.warc_type for r in rows] == ["metadata", "conversion"] * 2
    assert rows[1].block == "One\ntwo" and "title: T & x\r\n" in rows[0].block
    head, _, body = bytes(rows[1].record).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: r1" in head and body == rows[1].block.encode() + b"\r\n\r\n"
    assert split_response(b"plain") == ({}, b"plain")
