"""Decoding of the packed lot record held in ``measure_name``.

A lot record packs four fields into one string, separated by U+00A0:
``date_end SEP date_open SEP cell SEP series``, dates written day.month.year. An older
layout has no cell. Fields are peeled off one at a time: ``head`` is the text before
the first separator and ``tail`` at most 30 characters after it. The 30-character cap
applies at every step, so it is not the same as splitting on the separator: after
``tail(measure_name)`` only 30 characters of the last three fields survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\u00a0"  # character 160, the field separator of packed lot records
TAIL_LENGTH = 30  # characters kept after each separator
_DATE_SHAPE = r"^\d{1,2}\.\d{1,2}\.\d{4}\z"  # one- or two-digit day and month, four-digit year


def head(s: Column, sep: str = SEPARATOR) -> Column:
    """Text before the first ``sep``; NULL when ``s`` has none."""
    return F.when(F.instr(s, sep) > 0, F.substring_index(s, sep, 1))


def tail(s: Column, sep: str = SEPARATOR, length: int = TAIL_LENGTH) -> Column:
    """At most ``length`` characters after the first ``sep``; the first ``length``
    characters of ``s`` when it has none."""
    return F.substring(s, F.instr(s, sep) + 1, F.lit(length))


def parse_lot_date(s: Column) -> Column:
    """Midnight of a day.month.year date, or NULL unless ``s`` is exactly such a date.

    The shape test rejects padded, ISO, two-digit-year and over-long fields, which the
    lenient pattern parser would otherwise accept; the parser then rejects impossible
    calendar dates such as 31.02.
    """
    shaped = s.rlike(_DATE_SHAPE) & ~s.endswith(".0000")
    return F.when(shaped, F.try_to_date(s, "d.M.yyyy")).cast("timestamp_ntz")


def lot_fields(measure_name: Column) -> dict[str, Column]:
    """The decoded fields of the current four-field layout, by output name."""
    series1 = tail(measure_name)
    series2 = tail(series1)
    return {
        "series1": series1,
        "date_end": parse_lot_date(head(measure_name)),
        "date_open": parse_lot_date(head(series1)),
        "series2": series2,
        "cell_number": head(series2),
        "series": tail(series2),
    }


def legacy_lot_fields(measure_name: Column) -> dict[str, Column]:
    """The decoded fields of the older three-field layout (no storage cell)."""
    series1 = tail(measure_name)
    return {
        "date_end": parse_lot_date(head(measure_name)),
        "date_open": parse_lot_date(head(series1)),
        "series": tail(series1),
    }
