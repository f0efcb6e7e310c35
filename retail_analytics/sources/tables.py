"""Fixed schemas of the point-of-sale tables and their batch and stream readers.

Tables are read with an explicit schema, never inferred, so a malformed or drifting
file fails fast instead of silently changing column types. A table is stored as
``<tables_dir>/<name>.parquet``, which may be one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = "decimal(19,4)"

_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "binary": BinaryType(),
    "timestamp_ntz": TimestampNTZType(), MONEY: DecimalType(19, 4),
}

# Column names and types of each table, in stored order.
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "price_list": [
        ("idd", "bigint"), ("tmc_id", "bigint"), ("loc_warehouse_id", "bigint"), ("group_id", "bigint"),
        ("bar_code", "string"), ("name", "string"), ("price_p", MONEY), ("vat", MONEY), ("ware_cost", MONEY),
        ("ware_vat", MONEY), ("kind_round", "int"), ("min_quantity", MONEY), ("price_p_all", MONEY),
        ("tfs", "int"), ("type_tmc", "int"), ("measure_name", "string"), ("rest", MONEY), ("price_f", MONEY),
    ],
    "pos_orders": [("idd", "bigint"), ("status", "int"), ("kind", "int"), ("created_at", "timestamp_ntz")],
    "order_contents": [("orders_idd", "bigint"), ("tmc_id", "bigint"), ("measure_name", "string"), ("quantity", MONEY)],
    "add_tmc": [("tmc_id", "bigint"), ("stmc_id", "bigint"), ("quantity", MONEY)],
    "skko_document": [("doc_id", "bigint"), ("kind", "int"), ("source_id", "bigint"), ("created_at", "timestamp_ntz")],
    "access_log": [("log_file", "string"), ("line", "string")],
    "config_files": [("host", "string"), ("content", "binary"), ("captured_at", "timestamp_ntz")],
    "account_files": [("host", "string"), ("content", "string")],
    "triples": [
        ("entry_id", "bigint"), ("host", "string"), ("entered_at", "timestamp_ntz"),
        ("a", "string"), ("b", "string"), ("c", "string"),
    ],
}

# Columns of a stock lot, in table order; operators that return whole lots use them.
LOT_COLUMNS = [name for name, _ in COLUMNS["price_list"]]


def schema(name: str) -> StructType:
    """The fixed schema of table ``name``."""
    return StructType([StructField(c, _TYPES[t], True) for c, t in COLUMNS[name]])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its fixed schema; filters and projections reach the scan."""
    return spark.read.schema(schema(name)).parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream of appended Parquet files.

    A folder-backed table is watched as a folder; a single-file table is picked out of
    its parent folder by name, since file stream sources watch folders.
    """
    reader = spark.readStream.schema(schema(name)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir)
