"""Tables laid out for keyed lookups.

Spark has no secondary indexes; the equivalent of a two-column ascending index is a
table sorted by the keys. The first key partitions the folders, so a lookup prunes to
one folder; within it files are range-partitioned and sorted by the remaining keys, so
Parquet min/max statistics skip every row group that cannot hold the key. A tie-breaker
column in the range key lets a hot key value span several files instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_clustered(
    df: DataFrame, path: str, keys: Sequence[str], tie_breaker: str | None = None
) -> None:
    """Write ``df`` at ``path`` ordered by ``keys`` ascending, NULL first, replacing an earlier run.

    The first key becomes the folder partitioning; the rest order the rows in files.
    """
    order = [F.col(k).asc_nulls_first() for k in [*keys, *([tie_breaker] if tie_breaker else [])]]
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy(keys[0])
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The clustered table with its original schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def lookup(table: DataFrame, **keys: object) -> DataFrame:
    """Rows whose columns equal ``keys``; NULL never matches. The equalities become a
    partition filter and pushed Parquet filters."""
    cond = F.lit(True)
    for name, value in keys.items():
        cond = cond & (F.col(name) == F.lit(value).cast(table.schema[name].dataType))
    return table.filter(cond)
