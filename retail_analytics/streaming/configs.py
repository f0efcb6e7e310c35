"""Configuration files rewritten as the terminals upload them.

The rewrite is per file, so the stream is stateless: each micro-batch blanks the
promotion lines of its files, quarantines the undecodable ones and exports one file per
host. A host's file is its newest upload by ``captured_at``: an older upload that arrives
late changes neither the table nor the exported file. A replayed batch rewrites the same
bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType

from retail_analytics.functions import configs as rules
from retail_analytics.operators import configs as cfg
from retail_analytics.sources.configs import write_config_files
from retail_analytics.sources.storage import refuse_overlap
from retail_analytics.sources.tables import stream_table
from retail_analytics.streaming.runner import BATCH, COMPACT_EVERY, batch_sink, current_rows, latest, run, stream_folder

STAGED = StructType([
    StructField("host", StringType(), True),
    StructField("content", BinaryType(), True),
    StructField("content_bytes", LongType(), True),
    StructField("bad_bytes", LongType(), True),
    StructField("captured_at", TimestampNTZType(), True),
])
UPLOADS = StructType([STAGED["host"], STAGED["captured_at"]])
NEWEST = latest(["host"], by=["captured_at"])


def _rewrite_batch(folder: str, export_dir: str, compact_every: int):
    keep = batch_sink(f"{folder}/sink", merge=NEWEST, compact_every=compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = F.row_number().over(Window.partitionBy("host").orderBy(F.col("captured_at").desc_nulls_last(), "content"))
        batch = batch.withColumn("newest", newest).where("newest = 1").select("host", "content", "captured_at")
        keep(cfg.rewrite_or_reject(batch, rules.BLANK_PROMOTIONS, keep=["captured_at"]), batch_id)
        staged = batch.sparkSession.read.schema(STAGED).parquet(f"{folder}/sink/{BATCH}={batch_id}")
        cfg.rejected_files(staged).write.mode("overwrite").parquet(f"{folder}/quarantine/{BATCH}={batch_id}")
        current = current_rows(batch.sparkSession, f"{folder}/sink", UPLOADS, NEWEST).where(F.col(BATCH) == batch_id)
        current = current.select(F.col("host").alias("current_host"))
        fresh = staged.join(current, F.col("host").eqNullSafe(F.col("current_host")), "left_semi")
        write_config_files(cfg.rewritten_files(fresh), export_dir)

    return write


def config_rewrite_stream(
    spark: SparkSession,
    tables_dir: str,
    export_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    folder = stream_folder(spark, "config_rewrite", tables_dir)
    export_dir = export_dir or f"{folder}/files"
    files = stream_table(spark, tables_dir, "config_files", max_files_per_trigger).select("host", "content", "captured_at")
    refuse_overlap(spark, tables_dir, export_dir)
    run(files.writeStream.foreachBatch(_rewrite_batch(folder, export_dir, compact_every)), f"{folder}/checkpoint")
    return cfg.rewritten_files(current_rows(spark, f"{folder}/sink", STAGED, NEWEST))
