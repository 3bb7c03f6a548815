"""Comparing JSON scalars by value.

Attribute values are stored as JSON text.  Two values are equal when they are the
same JSON value: numbers numerically (``123`` equals ``123.0``), strings by exact
characters, booleans as booleans; a string never equals a number or a boolean.
``json_value_key`` maps JSON text to a tagged string key with exactly that equality.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A JSON number: sign, whole digits, decimals, exponent.
JSON_NUMBER = r"^(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"


def _number_key(number: Column) -> Column:
    """Digits and power of ten of a JSON number, the same for every way to write it, of any length."""
    sign, whole, decimals, power = (F.regexp_extract(number, JSON_NUMBER, k) for k in range(1, 5))
    digits = F.regexp_replace(F.concat(whole, decimals), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    power = F.coalesce(F.nullif(power, F.lit("")), F.lit("0")).try_cast("bigint")
    power = power - F.length(decimals) + F.length(digits) - F.length(short)
    return F.when(short == "", F.lit("n:0")).otherwise(F.concat(F.lit("n:"), sign, short, F.lit("e"), power.cast("string")))


def json_value_key(text: Column) -> Column:
    """Canonical key of a JSON scalar: ``s:<chars>``, ``n:<digits>e<power>``, ``b:true|false``, ``null``.

    Invalid JSON gives NULL, which equals nothing.
    """
    trimmed = F.trim(text)
    wrapped = F.concat(F.lit('{"v":'), trimmed, F.lit("}"))
    return (
        F.when(trimmed.startswith('"'), F.concat(F.lit("s:"), F.get_json_object(wrapped, "$.v")))
        .when(trimmed.isin("true", "false"), F.concat(F.lit("b:"), trimmed))
        .when(trimmed == "null", F.lit("null"))
        .when(trimmed.rlike(JSON_NUMBER), _number_key(trimmed))
    )


def to_json_text(value) -> str:
    """JSON text of a Python scalar: strings quoted, integers plain, booleans true/false."""
    return json.dumps(value, ensure_ascii=False)
