"""Reading the text tables and keeping intermediate tables on the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.sources.storage import output_path
from retail_analytics.sources.tables import table_path

FILTER_BITS = 1 << 24


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one text table; Spark opens the path, so any store it knows will do."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which all executors can reach."""
    return output_path(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, survives lost executors, and tells the planner the table's true
    size, so it broadcasts the table only when it is small.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``row``, a number of its own for each row, and ``document``, the row's columns, written and read back.

    So rows are told apart whatever their ids and columns, and keep their number if tasks run again.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.struct(*[df[c] for c in df.columns]).alias("document"))
    return written(rows, "numbered")


def with_likely(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``likely``: true wherever ``column`` is in the single column of ``ids``, and seldom elsewhere.

    Each id sets one of ``FILTER_BITS`` bits, so the broadcast table has at most a 64th as many rows,
    whatever the number of ids. With more ids more rows are likely, but none is ever missed; NULL is an id too.
    """
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    word = lambda c: F.shiftright(bit(c), 6)
    set_bits = F.expr("bit_or(shiftleft(1L, cast(place as int)))").alias("set_bits")
    words = ids.select(word(ids.columns[0]).alias("word"), (bit(ids.columns[0]) % 64).alias("place")).groupBy("word").agg(set_bits)
    is_set = F.getbit("set_bits", (bit(column) % 64).cast("int")) == 1
    return rows.join(F.broadcast(words), word(column) == F.col("word"), "left").select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("likely"))


def text_bytes(column: str = "text") -> F.Column:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))
