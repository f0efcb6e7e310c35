"""Console entries of three integers typed at a terminal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions import values as fn

TRIPLE = ("a", "b", "c")


def _parsed() -> list:
    return [fn.parse_integer(F.col(c)) for c in TRIPLE]


def first_nonzero(triples: DataFrame, label: str = fn.ALL_ZEROS_LABEL) -> DataFrame:
    return triples.select("entry_id", fn.first_nonzero(_parsed(), label).alias("result"))


def all_nonzero(triples: DataFrame, label: str = fn.NO_ZEROS_LABEL) -> DataFrame:
    return triples.select("entry_id", fn.all_nonzero(_parsed(), label).alias("result"))


def triple_rejects(triples: DataFrame) -> DataFrame:
    """Entries in which at least one value is not a 64-bit integer, as typed."""
    bad = F.lit(False)
    for v in _parsed():
        bad = bad | v.isNull()
    return triples.filter(bad).select("entry_id", "host", *TRIPLE)
