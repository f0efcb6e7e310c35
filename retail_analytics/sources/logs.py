"""Access logs stored as plain text files.

``spark.read.text`` gives one row per line, blank lines included, and splits on LF,
CR LF and CR. Text files are splittable, so a large log is read by many tasks; no
line order is needed by any log job. A log kept in a folder ``log_file=<name>`` has that
name; other lines have the path of their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """``(log_file, line)`` for every line of the text files under ``path``."""
    def lines(schema: str) -> DataFrame:
        reader = spark.read.schema(schema).format("text")
        return (reader.option("pathGlobFilter", pattern) if pattern else reader).load(path)

    log = lines("value string")
    if "log_file" in log.columns:  # read as text, else a log named 0042 would be a number
        return lines("value string, log_file string").select("log_file", F.col("value").alias("line"))
    return log.select(F.col("_metadata.file_path").alias("log_file"), F.col("value").alias("line"))
