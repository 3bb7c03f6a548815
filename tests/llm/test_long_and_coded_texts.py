"""Licence scans and derived web records on very long and on coded payloads, all made up here."""

from __future__ import annotations

import gzip
import random
import re
import time
import zlib

import pyarrow as pa
import pytest

from tallyspark.llm.licenses import LICENSE_NAMES, scan
from tallyspark.llm.warc import derived, visible_text


def test_license_places_equal_a_plain_scan():
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["mit", "MIT", "license", "apache", "general", "public", "é", "-", "x."]) for _ in range(60)) for _ in range(500)]
    found = scan(pa.array([*texts, None]))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        starts = [at for phrase in LICENSE_NAMES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        assert (found["n_words"][k], found["n_base"][k]) == (len(words), len(starts))
        assert (found["first_word"][k], found["last_word"][k]) == (min(starts, default=None), max(starts, default=None))


def test_time_grows_with_the_length_only():
    began = time.monotonic()
    assert scan(pa.array(["the mit license " * 100_000]))["last_word"] == [299_998]
    assert visible_text("<script>a " * 100_000 + "<!-- x --><p>end").endswith("end")
    assert visible_text("<a " * 100_000 + "x").startswith("<a <a")
    assert time.monotonic() - began < 20


def test_hidden_parts_leave_no_text():
    page = "<HEAD><title>t</title></HEAD>a<!-- b --><script>c</script >d<style>e<p>f</p><!-- g"
    assert visible_text(page) == "a d" + "e\nf\n<!-- g"


PAGE = b"<p>One</p><p>two</p>"


@pytest.mark.parametrize("headers, payload", [
    ("Content-Encoding: gzip", gzip.compress(PAGE[:8]) + gzip.compress(PAGE[8:])),
    ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: gzip", PAGE),  # decoded already
    ("Transfer-Encoding: chunked", b"5;x=y\r\n" + PAGE[:5] + b"\r\nf\r\n" + PAGE[5:] + b"\r\n0\r\n\r\n"),
    ("Transfer-Encoding: chunked", PAGE),
])
def test_coded_payloads_are_decoded(headers, payload):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    _, text = derived("r", None, None, block, "sha1:STATED")
    assert text[9] == "One\ntwo" and text[8] == "sha1:STATED" and b"WARC-Source-Payload-Digest: sha1:STATED" in text[10]
