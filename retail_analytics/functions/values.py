"""Integers typed at a terminal console, and the fallbacks computed from them.

A value parses when, after surrounding whitespace is removed, it is an optional sign
followed by decimal digits of any script, with single underscores allowed between
digits, and fits in a signed 64-bit integer. Everything else is NULL.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_ZEROS_LABEL = "Введены все нули!"  # printed when every value is zero
NO_ZEROS_LABEL = "Нет нулевых значений!!!"  # printed when no value is zero

_INTEGER = r"(?U)^\s*([+-]?)(\d+(?:_\d+)*)\s*\z"

# Non-ASCII decimal digits (Unicode category Nd) and their ASCII values, by rule.
_DIGITS = [chr(c) for c in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
UNICODE_DIGITS = "".join(_DIGITS)
ASCII_DIGITS = "".join(str(unicodedata.digit(d)) for d in _DIGITS)


def parse_integer(value: Column) -> Column:
    """The signed 64-bit integer ``value`` spells, or NULL."""
    sign = F.regexp_extract(value, _INTEGER, 1)
    digits = F.translate(F.replace(F.regexp_extract(value, _INTEGER, 2), F.lit("_"), F.lit("")),
                         UNICODE_DIGITS, ASCII_DIGITS)
    return F.when(value.rlike(_INTEGER), F.concat(sign, digits).try_cast("bigint"))


def first_nonzero(values: list[Column], label: str = ALL_ZEROS_LABEL) -> Column:
    """The first non-zero value as plain decimal text, ``label`` when all are zero, and
    NULL when any value is NULL. Negative values count as non-zero."""
    any_null = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
    first = F.coalesce(*[F.nullif(v, F.lit(0)) for v in values])
    return F.when(~any_null, F.coalesce(first.cast("string"), F.lit(label)))


def all_nonzero(values: list[Column], label: str = NO_ZEROS_LABEL) -> Column:
    """``label`` when no value is zero, ``'0'`` otherwise, NULL when any value is NULL."""
    any_null = F.lit(False)
    any_zero = F.lit(False)
    for v in values:
        any_null = any_null | v.isNull()
        any_zero = any_zero | (v == 0)
    return F.when(~any_null, F.when(any_zero, F.lit("0")).otherwise(F.lit(label)))
