"""English-like full-text reduction of product names and search terms.

A name is lower-cased and split into maximal runs of Unicode letters and decimal
digits; stop words are dropped; then one final ``s`` is removed from a token longer
than three characters that does not end in ``ss``.  This is a small, documented
approximation of a stemmer: it folds plurals (``widgets`` -> ``widget``) and nothing
else.  Names are reduced with Spark expressions; search terms, a short parameter
list, are reduced in Python with the same rules.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words dropped from names and terms.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from",
    "in", "is", "it", "of", "on", "or", "the", "to", "with",
)

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
_TOKEN_RE = regex.compile(TOKEN_PATTERN)


def _strip_plural_py(t: str) -> str:
    return t[:-1] if len(t) > 3 and t.endswith("s") and not t.endswith("ss") else t


def reduce_text(text: str) -> list[str]:
    """Tokens of one string, reduced as names are."""
    return [_strip_plural_py(t) for t in _TOKEN_RE.findall(text.lower()) if t not in STOP_WORDS]


def reduce_terms(terms: list[str]) -> list[str]:
    """Distinct search terms, each reduced to its tokens with a space between them.

    A term of several words stays one term: a name holds it when it holds all its words.
    Terms that vanish are dropped.
    """
    return [t for t in dict.fromkeys(" ".join(reduce_text(term)) for term in terms) if t]


def name_tokens(name: Column) -> Column:
    """``array<string>`` of reduced tokens of a name column (NULL name gives NULL)."""
    raw = F.regexp_extract_all(F.lower(name), F.lit(TOKEN_PATTERN), 0)
    kept = F.array_except(raw, F.array(*[F.lit(w) for w in STOP_WORDS]))
    # array_except also removes duplicate tokens, which does not change set membership.
    return F.transform(
        kept,
        lambda t: F.when(
            (F.length(t) > 3) & t.endswith("s") & ~t.endswith("ss"), F.regexp_replace(t, "s$", "")
        ).otherwise(t),
    )
