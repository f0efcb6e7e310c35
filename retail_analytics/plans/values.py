"""Jobs over console entries of three integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_analytics.functions.values import ALL_ZEROS_LABEL, ASCII_DIGITS, NO_ZEROS_LABEL, UNICODE_DIGITS
from retail_analytics.operators import values as vl
from retail_analytics.sources.tables import load_tables


def first_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    (triples,) = load_tables(spark, tables_dir, "triples")
    return vl.first_nonzero(triples)


def all_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    (triples,) = load_tables(spark, tables_dir, "triples")
    return vl.all_nonzero(triples)


def triple_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    (triples,) = load_tables(spark, tables_dir, "triples")
    return vl.triple_rejects(triples)


# ------------------------------------------------------------------ reference SQL

_WS = "[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]"
_INT = f"^{_WS}*([+-]?)(\\p{{Nd}}+(?:_\\p{{Nd}}+)*){_WS}*$"


def _parse(c: str) -> str:
    digits = f"translate(replace(regexp_extract({c}, '{_INT}', 2), '_', ''), '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"
    return (
        f"CASE WHEN regexp_matches({c}, '{_INT}') "
        f"THEN TRY_CAST(regexp_extract({c}, '{_INT}', 1) || {digits} AS BIGINT) END"
    )


PARSED_TRIPLES_SQL = (
    f"SELECT entry_id, host, a, b, c, {_parse('a')} AS x, {_parse('b')} AS y, {_parse('c')} AS z FROM triples"
)

FIRST_NONZERO_SQL = f"""
SELECT entry_id, CASE WHEN x IS NULL OR y IS NULL OR z IS NULL THEN NULL
                      ELSE coalesce(CAST(coalesce(nullif(x, 0), nullif(y, 0), nullif(z, 0)) AS VARCHAR),
                                    '{ALL_ZEROS_LABEL}') END AS result
FROM ({PARSED_TRIPLES_SQL})
"""

ALL_NONZERO_SQL = f"""
SELECT entry_id, CASE WHEN x IS NULL OR y IS NULL OR z IS NULL THEN NULL
                      WHEN x = 0 OR y = 0 OR z = 0 THEN '0' ELSE '{NO_ZEROS_LABEL}' END AS result
FROM ({PARSED_TRIPLES_SQL})
"""

TRIPLE_REJECTS_SQL = (
    f"SELECT entry_id, host, a, b, c FROM ({PARSED_TRIPLES_SQL}) WHERE x IS NULL OR y IS NULL OR z IS NULL"
)
