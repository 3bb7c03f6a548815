"""Byte-level BPE ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

The ids are those of that library. Almost all texts get them from ``tiktoken``, which runs the same merges
over the same vocabulary several times faster. Texts holding a special token, or characters beyond
the Latin blocks, whose classes may differ between the two libraries' Unicode versions, are
encoded by ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level tokenizer splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encodes texts under the tokenizer whose file holds ``definition``."""

    def __init__(self, definition: str) -> None:
        self._exact = Tokenizer.from_str(definition)
        model, own = json.loads(definition), _byte_of_char()
        special = [t["content"] for t in model["added_tokens"]]
        self._rare = re.compile("|".join(["[^\x00-ɏ]", *map(re.escape, special)]))
        ranks = {bytes(own[c] for c in piece): k for piece, k in model["model"]["vocab"].items() if piece not in special}
        self._fast = tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self._rare.search(text):
            return np.array(self._exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.uint32, copy=False)


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    """One encoder per process and tokenizer, as building it takes a while."""
    return ByteBpe(definition)
