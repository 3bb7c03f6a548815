"""License scans: notice phrases and identifier tags found by one Aho-Corasick automaton.

The automaton runs over the words of the whole text, so white space and punctuation inside a phrase do not
matter. Where it finds an identifier tag, the licence expression behind the tag is parsed (and, or, with,
parentheses) and evaluated against the licences that are allowed. The expression ends where the text after it, such as
the end of a comment or prose, no longer fits.

Defined results for odd rows: a null text counts as empty; a tag without a valid expression gives no label and
``permitted`` null; overlapping places all count; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.frames import per_text

#: Phrases that name a licence by themselves, and its label.
LICENSE_NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices.
NOTICES = {
    "bsd license": "bsd", "mozilla public license": "mpl", "eclipse public license": "epl", "creative commons": "cc",
    "boost software license": "bsl", "dedicated to the public domain": "public-domain", "all rights reserved": "reserved",
    "isc license": "isc", "cc0": "public-domain", "under cc by": "cc", "creativecommons org licenses": "cc", "creativecommons org publicdomain": "public-domain",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted": "isc",
} | {f"cc by {part}": "cc" for part in ("nc", "nd", "sa", "1 0", "2 0", "2 5", "3 0", "4 0", "license", "licence")}
TAG = "spdx license identifier"
#: Labels of identifiers by how they begin; others are their own label.
FAMILIES = {"mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "gpl", "agpl": "gpl", "bsd": "bsd", "mpl": "mpl", "epl": "epl", "cc": "cc", "cc0": "public-domain", "bsl": "bsl"}
PERMISSIVE = frozenset({"mit", "apache", "bsd", "bsl", "isc", "public-domain"})
#: Identifiers without a digit, hyphen or second capital, which look like plain words.
PLAIN_IDENTIFIERS = frozenset(
    "abstyles afmparse aladdin baekmuk bahyph barr beerware borceux caldera crossword cube curl diffmark dotseqn dvipdfm entessa eurosym fair giftware "
    "glide glulxe gnuplot imatix intel isc json latex2e leptonica libpng libtiff makeindex mit motosoto multics mup naumen ncsa newsletr nokia noweb ntp "
    "openssl plexus postgresql psfrag psutils qhull rdisc ruby saxpath sendmail sleepycat spencer tcl unlicense upl vim vostrom wsuipa xerox xinetd xnet xpp xskat zed zlib".split()
)

_TAGGED = re.compile(r"spdx[\W_]+license[\W_]+identifier[ \t]*:[ \t]*([^\r\n*/#]+)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
#: Word characters are digits, letters and all beyond ASCII; letters are lower-cased, the rest is a gap.
_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def family(identifier: str) -> str:
    name = identifier.lower().rstrip("+.:-")
    return FAMILIES.get(re.split(r"[-.]", name)[0], name)


def postfix(expression: str) -> list[str]:
    """The expression in postfix order (shunting-yard); raises ValueError if malformed."""
    output, waiting, operand_next = [], [], True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next != (word == "(" or word not in _BINDS and word != ")"):
            raise ValueError(f"unexpected {token}")
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError("unmatched )")
            waiting.pop()
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError("incomplete expression")
    return output + waiting[::-1]


def _is_identifier(token: str) -> bool:
    name = token.rstrip("+.:-")
    return name.lower() in PLAIN_IDENTIFIERS or bool(re.search(r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]|[A-Za-z]-[A-Za-z]|[A-Z].*[A-Z]", name))


def leading_expression(text: str) -> str:
    """The longest valid expression that the text begins with; empty if there is none."""
    end = seen = depth = 0
    operand_next = True
    for token in _TOKEN.finditer(text):
        word = token[0].lower()
        operand = word not in _BINDS and word not in "()"
        if operand_next != (operand or word == "(") or operand and not _is_identifier(token[0]) or seen and text[seen : token.start()].strip():
            break
        depth += (word == "(") - (word == ")")
        if depth < 0:
            break
        operand_next, seen = word == "(" or word in _BINDS, token.end()
        if not operand_next and not depth:
            end = seen
    return text[:end]


def evaluate(expression: str, allowed: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool]:
    """The labels in an expression, and whether its terms can be met with allowed licences.

    An exception after ``with`` only adds permissions, so the licence before it decides.
    """
    labels, values = set(), []
    for token in postfix(expression):
        if token in _BINDS:
            (right, exception), (left, name) = values.pop(), values.pop()
            values.append((left if token == "with" else left and right if token == "and" else left or right, name))
            if token == "with":
                labels.discard(exception)
        else:
            labels.add(family(token))
            values.append((family(token) in allowed, family(token)))
    return labels, values[0][0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (LICENSE_NAMES | NOTICES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(texts: pa.Array) -> dict[str, list]:
    """What each text says about its licence."""
    rows = []
    for item in texts:
        text = item.as_py() or ""
        words = text.encode().translate(_WORDS).split()
        plain = f" {b' '.join(words).decode()} "
        base, labels, permitted = [], set(), None
        tagged = False
        places = gaps = seen = 0
        for end, (phrase, label) in _automaton().iter(plain):
            places += 1
            gaps, seen = gaps + plain.count(" ", seen, end), end
            tagged |= phrase == TAG
            if label:
                labels.add(label)
            if phrase in LICENSE_NAMES:
                base.append((gaps - phrase.count(" ") - 1, label))
        for expression in filter(None, map(leading_expression, _TAGGED.findall(text) if tagged else ())):
            named, fine = evaluate(expression)
            labels |= named
            permitted = fine if permitted is None else permitted and fine
        starts = [at for at, _ in base]
        rows.append((
            len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in base})),
            ",".join(sorted(labels)), 1.0 if permitted is not None else 1 - 0.5**places, permitted,
        ))
    return dict(zip(("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permitted"), map(list, zip(*rows, strict=True)), strict=True))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Labels and places of licence notices in each row's whole text.

    ``score`` is 1 with a parsed identifier tag, else it rises with the number of notices. ``permitted`` tells
    whether all parsed expressions can be met with permissive licences; null without any.
    """
    columns = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permitted boolean"
    types = {"first_word": pa.int64(), "last_word": pa.int64(), "permitted": pa.bool_()}
    return per_text(docs, id_col, text_col, columns, lambda texts: {k: pa.array(v, types.get(k)) for k, v in scan(texts).items()})
