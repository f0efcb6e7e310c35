"""Access log analysis over log lines arriving as a stream.

* ``log_rejects_stream``: unparseable lines appended to a quarantine table by the
  exactly-once file sink.
* ``log_requests_by_browser_stream`` and ``log_requests_per_hour_stream``: stateful
  counts per key, updated rows written per micro-batch. The hourly count has no
  watermark on purpose: a line counts in the hour of its logged time however late it
  arrives, and the state is one counter per hour.
* ``log_summary_stream``: per micro-batch, the request counts and the distinct
  addresses and browsers seen in it; the summary over all batches is exact whatever
  the arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from retail_analytics.operators import logs as lg
from retail_analytics.plans.logs import PARSED_LOG_SQL
from retail_analytics.sources.tables import stream_table
from retail_analytics.streaming.runner import (
    COMPACT_EVERY, batch_sink, current_rows, latest, latest_per_key, run, stream_folder, summed,
)

SOURCE = "access_log"


def _lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, tables_dir, SOURCE, max_files_per_trigger)


def log_rejects_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every rejected line to the quarantine table exactly once; return it."""
    folder = stream_folder(spark, "log_rejects", tables_dir)
    rejects = lg.log_rejects(_lines(spark, tables_dir, max_files_per_trigger))
    run(rejects.writeStream.format("parquet").option("path", f"{folder}/sink").outputMode("append"), f"{folder}/checkpoint")
    return spark.read.schema(rejects.schema).parquet(f"{folder}/sink")


def _counted(
    spark: SparkSession, tables_dir: str, job: str, keyed: DataFrame, key: str, key_type, compact_every: int
) -> DataFrame:
    """Running count of non-NULL ``key`` values per key. Rows without a key fall into a
    NULL group counting 0, dropped on read, so no filter sits in front of the parse."""
    folder = stream_folder(spark, job, tables_dir)
    counts = keyed.groupBy(key).agg(F.count(key).alias("requests"))
    sink = batch_sink(f"{folder}/sink", merge=latest([key]), compact_every=compact_every)
    run(counts.writeStream.outputMode("update").foreachBatch(sink), f"{folder}/checkpoint")
    schema = StructType([StructField(key, key_type, True), StructField("requests", LongType(), True)])
    return latest_per_key(spark, f"{folder}/sink", schema, [key]).filter(F.col("requests") > 0)


def log_requests_by_browser_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Requests per browser token, kept current as lines stream in."""
    parsed = lg.parse_requests(_lines(spark, tables_dir, max_files_per_trigger))
    return _counted(spark, tables_dir, "log_requests_by_browser", parsed, "user_agent", StringType(), compact_every)


def log_requests_per_hour_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Valid requests per UTC hour of their logged time; late lines still count."""
    hours = lg.logged_hours(_lines(spark, tables_dir, max_files_per_trigger))
    return _counted(spark, tables_dir, "log_requests_per_hour", hours, "hour_start", TimestampNTZType(), compact_every)


def _summary_parts(batch: DataFrame):
    return [("parts", lg.summary_parts(batch, with_rejects=False))]


def log_summary_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Requests and exact distinct addresses and browsers over all arrived lines.

    Each micro-batch is folded in one pass into per-file counts and distinct values
    (``operators.logs.summary_parts``); the summary over all batches is read from them.
    """
    folder = stream_folder(spark, "log_summary", tables_dir)
    lines = _lines(spark, tables_dir, max_files_per_trigger)
    merge = {"parts": summed(["part", "log_file", "value"], "n")}
    sink = batch_sink(f"{folder}/sink", _summary_parts, merge=merge, compact_every=compact_every)
    run(lines.writeStream.foreachBatch(sink), f"{folder}/checkpoint")
    schema = StructType([
        StructField("part", StringType(), True), StructField("log_file", StringType(), True),
        StructField("value", StringType(), True), StructField("n", LongType(), True),
    ])
    return lg.summary_from_parts(current_rows(spark, f"{folder}/sink/parts", schema, merge["parts"]))
